"""Ranks and medians computed from value counts to avoid sorting the input rows.

A mark has at most 2,001 distinct values. Ranking those and joining the ranks back costs one small
aggregation, whereas a global window would move every row to a single partition.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebook.model import MARK_BOUNDS
from rangebook.operators.relational import skew_join
from rangebook.operators.scans import Order, with_preceding_aggregates
from rangebook.sources.scratch import materialize


def with_dense_rank(
    df: DataFrame, mark_col: str, output_col: str = "rank", within: Sequence[str] = ()
) -> DataFrame:
    """Add a dense rank by ``mark_col`` descending, with nulls first.

    A global rank lookup has at most 2,002 rows and is broadcast. A lookup partitioned by
    ``within`` is materialized so that Spark chooses the join strategy from its actual size.
    """
    keyed = df.withColumn(
        "_mark", F.expr(f"coalesce({mark_col}, {MARK_BOUNDS[1] + 1})")
    )
    ranks = (
        keyed.groupBy(*within)
        .agg(F.expr("sort_array(collect_set(_mark), false) AS marks"))
        .selectExpr(*within, "posexplode(marks) AS (better, _mark)")
        .selectExpr(*within, "_mark", f"better + 1L AS {output_col}")
    )
    rank_lookup = materialize(ranks) if within else F.broadcast(ranks)
    return skew_join(keyed, rank_lookup, [*within, "_mark"]).drop("_mark")


def with_rank(
    df: DataFrame, mark_col: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a rank by ``mark_col`` descending, with gaps after ties. Null marks get a null rank."""
    counts = df.dropna(subset=[*within, mark_col]).groupBy(*within, mark_col).count()
    cumulative = with_preceding_aggregates(
        counts, within, Order([F.negative(mark_col)]), sums={"better": "count"}
    )
    ranks = cumulative.selectExpr(*within, mark_col, f"better + 1 AS {output_col}")
    return skew_join(df, ranks, [*within, mark_col], "left")


def lower_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, order: Order
) -> DataFrame:
    """Return the median of ``value_col`` per key, using the lower middle value for even counts.

    ``counts`` has one row per key and value, with its ``count``. ``order`` sorts the values.
    """
    median_positions = counts.groupBy(*keys).agg(
        F.expr("(sum(count) + 1) div 2 AS middle")
    )
    cumulative = with_preceding_aggregates(counts, keys, order, sums={"below": "count"})
    return (
        skew_join(cumulative, median_positions, keys)
        .where("middle BETWEEN below + 1 AND below + count")
        .select(*keys, value_col)
    )
