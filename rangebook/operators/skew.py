"""Hot key detection, so that only skewed keys incur the cost of being split."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LISTED_KEYS = 1000

# Expected number of sampled rows for a key that is exactly at the threshold.
_SAMPLES_PER_HOT_KEY = 200


class HotKeys(NamedTuple):
    """A predicate for the most frequent keys, and whether it covers every key over the threshold."""

    is_hot: Column
    complete: bool


def salt(*columns: str, salts: Column | int = 4096) -> Column:
    """Return a salt in ``[0, salts)``, hashed from the columns so it is stable across retries."""
    return F.pmod(F.hash(*columns), F.lit(salts))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[Column | str], threshold: int
) -> HotKeys | None:
    """Return the keys with more than about ``threshold`` rows, or None if there are none.

    Counts are estimated from a sample and err towards marking a key as hot. Use them only to
    decide how work is partitioned, never to determine results.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    key_hash = F.xxhash64(F.struct(*keys))
    sample_counts = (
        rows.select(key_hash.alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    frequent_keys = sample_counts.where(F.col("count") > threshold * fraction / 2)
    top_hashes = [
        row.key for row in frequent_keys.orderBy(F.desc("count")).take(MAX_LISTED_KEYS)
    ]
    return (
        HotKeys(key_hash.isin(top_hashes), len(top_hashes) < MAX_LISTED_KEYS)
        if top_hashes
        else None
    )
