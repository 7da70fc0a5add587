"""Exact id sets stored as bitmaps, for selecting a large fraction of a table without a shuffle."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebook.operators.relational import skew_join
from rangebook.sources.scratch import materialize

# Maximum number of bitmap words to broadcast. Each takes two 64-bit integers.
MAX_BROADCAST_WORDS = 2_000_000


@dataclass(frozen=True)
class IdSet:
    """A sparse bitmap with one word per non-empty range of 64 consecutive ids.

    Sequential ids share words. Bitmaps too large to broadcast fall back to a shuffle join.
    """

    words: DataFrame

    @classmethod
    def of(cls, rows: DataFrame) -> "IdSet":
        """Build a set from the ``id`` column."""
        bitmask = F.expr("bit_or(shiftleft(1L, int(id & 63))) AS _bits")
        words = materialize(
            rows.groupBy(F.shiftright("id", 6).alias("_word")).agg(bitmask)
        )
        return cls(
            F.broadcast(words) if words.count() <= MAX_BROADCAST_WORDS else words
        )

    def pick(self, rows: DataFrame, column: str, inside: bool = True) -> DataFrame:
        """Filter to rows whose ``column`` is in the set, or to the rest if ``inside`` is false."""
        keyed = rows.withColumn("_word", F.shiftright(column, 6))
        is_member = F.expr(f"bit_get(_bits, int({column} & 63)) <=> 1")
        joined = skew_join(keyed, self.words, "_word", "left")
        return joined.where(is_member == inside).select(rows.columns)
