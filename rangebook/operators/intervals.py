"""Sweep-line operators for overlapping periods that avoid pairwise joins.

Joining on the lab alone is quadratic for a busy lab, and time binning does not help when periods
are dense. These operators scan each key's endpoints in time order, splitting hot keys by hour.
The cost is near linear regardless of period density or length.

Periods are half-open, ``[start, end)``, so adjacent periods do not overlap. Unless stated
otherwise, inputs must have non-null keys and ``end_time > start_time``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebook.functions.periods import IS_VALID_PERIOD, LAST_INSTANT
from rangebook.operators.relational import skew_join, union_all
from rangebook.operators.scans import (
    order_by_timestamp_with_ties,
    order_by_timestamp,
    with_preceding_aggregates,
)
from rangebook.operators.skew import salt
from rangebook.sources.scratch import materialize


def filter_valid_periods(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that can overlap: those with a positive duration and non-null keys."""
    return rows.where(_can_overlap(keys))


def _filter_invalid_periods(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.where(f"({_can_overlap(keys)}) IS NOT TRUE")


def _can_overlap(keys: Sequence[str]) -> str:
    return " AND ".join([IS_VALID_PERIOD, *(f"{key} IS NOT NULL" for key in keys)])


def near(
    periods: DataFrame,
    reference: DataFrame,
    keys: Sequence[str],
    max_gap: str = "INTERVAL 0 SECONDS",
) -> DataFrame:
    """Return the periods within ``max_gap`` of their key's overall time span in ``reference``."""
    spans = reference.groupBy(*keys).agg(
        F.expr(f"min(start_time) - {max_gap} AS _from"),
        F.expr(f"max(end_time) + {max_gap} AS _until"),
    )
    in_range = skew_join(periods, spans, keys).where(
        "end_time >= _from AND start_time <= _until"
    )
    return in_range.drop("_from", "_until")


def explode_endpoints(periods: DataFrame) -> DataFrame:
    """Emit two rows per period: ``step`` 1 ``at`` its start and ``step`` -1 ``at`` its end."""
    return periods.selectExpr(
        "*", "stack(2, start_time, 1, end_time, -1) AS (at, step)"
    )


def count_endpoints(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count period ``starts`` and ``ends`` per key and endpoint timestamp ``at``."""
    counts = [
        F.expr("count_if(step = 1) AS starts"),
        F.expr("count_if(step = -1) AS ends"),
    ]
    return explode_endpoints(periods).groupBy(*keys, "at").agg(*counts)


def compute_occupancy(
    periods: DataFrame, keys: Sequence[str], predicates: Mapping[str, str]
) -> DataFrame:
    """Split each key's timeline at every endpoint and count the active periods per segment.

    ``predicates`` maps each count column to a SQL predicate selecting the periods to count. The
    result has the keys, the counts, and each segment's ``start_time`` and ``end_time``.
    """
    deltas = (
        explode_endpoints(periods)
        .groupBy(*keys, "at")
        .agg(
            *(
                F.expr(f"sum(if({predicate}, step, 0)) AS {name}")
                for name, predicate in predicates.items()
            )
        )
    )
    order = order_by_timestamp("at").cut_for_hot_keys(explode_endpoints(periods), keys)
    segments = with_preceding_aggregates(
        deltas, keys, order, {n: n for n in predicates}, {"start_time": "at"}
    )
    return segments.where("start_time IS NOT NULL").withColumnRenamed("at", "end_time")


def with_asof_aggregates(
    rows: DataFrame,
    asof_time: str,
    events: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add sums and maxima over the events of each row's key up to ``asof_time`` (an as-of join).

    ``events`` are timestamped by ``at``, and the cutoff is inclusive. ``asof_time`` is a SQL
    expression over ``rows``; ``sums`` and ``maxima`` map output columns to SQL expressions over
    ``events``. Keys and timestamps must be non-null.
    """
    sums, maxima = sums or {}, maxima or {}
    event_aggs = events.groupBy(*keys, F.expr("at AS _at")).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items()),
        *(F.expr(f"max({expr}) AS {name}") for name, expr in maxima.items()),
    )
    probes = rows.withColumns({"_at": F.expr(asof_time), "_part": salt(*rows.columns)})
    # A negative ``_part`` sorts events before probe rows with the same timestamp.
    combined = union_all([probes, event_aggs.withColumn("_part", F.lit(-1))])
    order = order_by_timestamp_with_ties(
        "_at", F.col("_part"), "_part"
    ).cut_for_hot_keys(
        probes.select(*keys, "_at").union(events.select(*keys, "at")), keys
    )
    scanned = with_preceding_aggregates(
        combined, keys, order, {n: n for n in sums}, {n: n for n in maxima}
    )
    return scanned.where("_part >= 0").drop("_at", "_part")


def with_max_end_time(
    rows: DataFrame,
    asof_time: str,
    periods: DataFrame,
    keys: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the latest end time of any ``periods`` starting at or before a row's ``asof_time``."""
    start_events = filter_valid_periods(periods, keys).withColumnRenamed(
        "start_time", "at"
    )
    return with_asof_aggregates(
        rows, asof_time, start_events, keys, maxima={output_col: "end_time"}
    )


def with_overlap_flag(
    rows: DataFrame, periods: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a ``flag`` for rows overlapping any of ``periods``. Both may contain invalid periods."""
    with_max_end = with_max_end_time(
        filter_valid_periods(rows, keys), LAST_INSTANT, periods, keys, flag
    )
    combined = union_all([with_max_end, _filter_invalid_periods(rows, keys)])
    return combined.withColumn(flag, F.expr(f"({flag} > start_time) IS TRUE"))


def with_overlap_count(
    rows: DataFrame, periods: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the number of ``periods`` that each row overlaps.

    The count is the periods that start before the row ends, minus those that have ended by its
    start. Invalid periods and null keys are allowed, but ``rows`` must be distinct.
    """
    endpoints = filter_valid_periods(rows, keys).selectExpr(
        "*",
        f"stack(2, {LAST_INSTANT}, true, start_time, false) AS (_instant, _is_last)",
    )
    sums = {"_started": "if(step = 1, 1, 0)", "_over": "if(step = -1, 1, 0)"}
    overlap_counts = (
        with_asof_aggregates(
            endpoints,
            "_instant",
            explode_endpoints(filter_valid_periods(periods, keys)),
            keys,
            sums,
        )
        .groupBy(rows.columns)
        .agg(F.expr(f"sum(if(_is_last, _started, -_over)) AS {output_col}"))
    )
    return union_all(
        [
            overlap_counts,
            _filter_invalid_periods(rows, keys).withColumn(output_col, F.lit(0)),
        ]
    )


def merge_periods(
    periods: DataFrame, keys: Sequence[str], max_gap: str, weight_col: str
) -> DataFrame:
    """Merge periods that overlap or are at most ``max_gap`` (a SQL interval) apart.

    The result has the keys, the merged ``start_time`` and ``end_time``, and the sum of
    ``weight_col``. Merging incrementally gives the same result as merging everything at once.
    """
    agg_exprs = [
        F.expr("max(end_time) AS end_time"),
        F.expr(f"sum({weight_col}) AS {weight_col}"),
    ]
    order = order_by_timestamp("start_time").cut_for_hot_keys(periods, keys)
    per_start = periods.groupBy(*keys, "start_time").agg(*agg_exprs)
    with_max_end = with_preceding_aggregates(
        per_start, keys, order, maxima={"reach": "end_time"}
    )
    if order.blocks:
        with_max_end = materialize(with_max_end)
    island_start = f"if(start_time <= reach + {max_gap}, NULL, start_time)"
    return (
        with_preceding_aggregates(
            with_max_end, keys, order, maxima={"opened": island_start}
        )
        .withColumn("start_time", F.expr(f"coalesce({island_start}, opened)"))
        .groupBy(*keys, "start_time")
        .agg(*agg_exprs)
    )


def build_overlap_edges(
    periods: DataFrame, keys: Sequence[str], node_col: str
) -> DataFrame:
    """Build edges ``(a, b)`` over ``node_col`` with the same connectivity as the overlap graph.

    Each period emits at most one edge, to the preceding period with the latest end time, provided
    the two overlap.
    """
    nodes = periods.selectExpr(*keys, "start_time", "end_time", f"{node_col} AS a")
    order = order_by_timestamp_with_ties(
        "start_time", salt("a", "end_time"), "a", "end_time"
    )
    with_predecessor = with_preceding_aggregates(
        nodes,
        keys,
        order.cut_for_hot_keys(nodes, keys),
        maxima={"earlier": "struct(end_time, a)"},
    )
    overlapping = with_predecessor.where(
        "earlier.end_time > start_time AND earlier.a <> a"
    )
    return overlapping.selectExpr("a", "earlier.a AS b")
