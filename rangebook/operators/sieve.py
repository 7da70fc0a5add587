"""Bloom filters that drop irrelevant rows at scan time, before any shuffle.

Each filter has a bounded size and is built by a scalar subquery of the plan that uses it. It allows
false positives but no false negatives, so it only affects what is shuffled, never the result.
Spark's own runtime filters do not propagate past an aggregate and cannot be requested explicitly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangebook.session import filter_limit

# Bits per key, giving false positive rates of about 1 in 100 and 1 in 6 respectively.
_AMPLE_BITS, _FEWEST_BITS = 16, 4

# Fraction of duplicate keys a filter is sized for. Exceeding it only adds false positives.
_DUPLICATE_FRACTION = 0.01


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter: an array of 64-bit words, where each key sets three bits in one word."""

    words: Column
    n_words: int

    @classmethod
    def of(cls, keys_df: DataFrame, expected: float) -> "Sieve | None":
        """Build a filter for about ``expected`` keys, or return None if it would be saturated."""
        max_bits = 8 * filter_limit(keys_df.sparkSession)
        if expected * _FEWEST_BITS >= max_bits:
            return None
        n_words = int(min(expected * _AMPLE_BITS + 4096, max_bits)) // 64 or 1
        zero_words = keys_df.sparkSession.range(n_words, numPartitions=1).select(
            "id", F.lit(0)
        )
        masks = (
            keys_df.select(_bloom_word_and_mask(keys_df.columns, n_words))
            .union(zero_words)
            .toDF("word", "bits")
        )
        words = masks.groupBy("word").agg(F.bit_or("bits").alias("bits"))
        sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))
        return cls(words.agg(sorted_words["bits"]).scalar(), n_words)

    def passes(self, *columns: str) -> Column:
        """Return a null-safe membership predicate. The column types must match the key types."""
        word_index, mask = _bloom_word_and_mask(columns, self.n_words)
        return F.bitwise_not(F.get(self.words, word_index)).bitwiseAND(mask) == 0


def _bloom_word_and_mask(columns: Sequence[str], n_words: int) -> list[Column]:
    hash_sql = f"xxhash64({', '.join(columns)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return [
        F.expr(f"int(pmod(shiftright({hash_sql}, 18), {n_words}))"),
        F.expr(mask_sql),
    ]


def might_contain(keys_df: DataFrame) -> Column:
    """Return a predicate for rows matching ``keys_df`` on all its columns, with false positives."""
    bloom_filter = Sieve.of(keys_df, keys_df.count())
    return bloom_filter.passes(*keys_df.columns) if bloom_filter else F.lit(True)


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*key_columns).count().where("count > 1").drop("count")


def deduplicate(
    df: DataFrame, key_columns: Sequence[str], estimated_rows: float
) -> DataFrame:
    """Keep one row per key, using a Bloom filter so that most unique rows shuffle only their key."""
    bloom_filter = Sieve.of(
        find_duplicate_keys(df, key_columns), estimated_rows * _DUPLICATE_FRACTION
    )
    if bloom_filter is None:
        return df.dropDuplicates(list(key_columns))
    maybe_duplicate = bloom_filter.passes(*key_columns)
    return df.where(~maybe_duplicate).union(
        df.where(maybe_duplicate).dropDuplicates(list(key_columns))
    )
