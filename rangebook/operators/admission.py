"""First-come, first-served admission of lab bookings.

A claim is one or more bookings accepted or rejected atomically; lower claim numbers take priority.
A claim is accepted unless it overlaps an earlier accepted claim, and rejected claims block nothing.
Each decision therefore depends on the previous ones, which a join or window cannot express.

Independent claims are grouped into separate queues, which Spark distributes across tasks. The
group limit caps how many rows of a queue one task processes. Larger queues are resolved across all
tasks in rounds of DataFrame operations: every claim that precedes all the claims it overlaps is
accepted, and the claims it overlaps are rejected. The result is identical to sequential processing
(Blelloch, Fineman and Shun, "Greedy sequential maximal independent set and matching are parallel
on average", SPAA 2012), and each round resolves most of a heavily contended calendar.

A chain, in which each claim overlaps the previous one, yields only one accepted claim per round.
Chains are instead split once into blocks that are resolved in order, carrying forward only the
accepted claims that overlap a later block.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rangebook.operators.components import connected_components
from rangebook.operators.intervals import (
    filter_valid_periods,
    build_overlap_edges,
    with_overlap_flag,
)
from rangebook.operators.kernels import refuse_latecomers
from rangebook.operators.overlaps import min_overlapping_value
from rangebook.operators.relational import skew_join, union_all
from rangebook.operators.scans import (
    order_by_integer,
    order_by_timestamp,
    with_preceding_aggregates,
)
from rangebook.session import group_limit
from rangebook.sources.scratch import materialize

_SLOT_COLUMNS = ["lab_id", "start_time", "end_time"]

# Each round rewrites all remaining rows, so continue only while at most this fraction remains.
_MOST_LEFT_BY_A_PASS = 0.9


def find_rejected_bookings(bookings: DataFrame, order_col: str) -> DataFrame:
    """Return the rejected bookings, treating each booking as a separate claim.

    ``order_col`` is a unique integer column; lower values take priority. The result contains
    ``order_col`` and ``blocked_by``, the lowest overlapping accepted booking. Rows without a lab
    or a valid period never conflict.
    """
    valid = filter_valid_periods(bookings, ["lab_id"])
    queued = materialize(
        valid.selectExpr("lab_id AS queue", f"{order_col} AS claim", *_SLOT_COLUMNS)
    )
    if not _count_oversized_queue_rows(queued):
        return _settle(queued).withColumnRenamed("claim", order_col)
    # Deduplicate by slot: a hot lab's slots mostly repeat, and only the first claim can be accepted.
    first_claims = materialize(
        queued.groupBy("queue", *_SLOT_COLUMNS).agg(F.expr("min(claim) AS claim"))
    )
    slot_blockers = first_claims.join(
        _resolve_in_passes(first_claims), "claim", "left"
    ).selectExpr(*_SLOT_COLUMNS, "coalesce(blocked_by, claim) AS blocked_by")
    return (
        skew_join(queued, slot_blockers, _SLOT_COLUMNS)
        .where("claim <> blocked_by")
        .selectExpr(f"claim AS {order_col}", "blocked_by")
    )


def find_rejected_claims(bookings: DataFrame, claim: str) -> DataFrame:
    """Return the rejected ``claim`` values, treating each claim's bookings as all-or-nothing.

    A claim is also rejected if two of its own bookings overlap.
    """
    requested = materialize(
        filter_valid_periods(bookings, ["lab_id"]).selectExpr(
            f"{claim} AS claim", *_SLOT_COLUMNS
        )
    )
    self_overlapping = materialize(_find_self_overlapping_claims(requested))
    queued = _with_queues(requested.join(self_overlapping, "claim", "left_anti"))
    return (
        _resolve_in_passes(queued).select("claim").union(self_overlapping).toDF(claim)
    )


def _count_oversized_queue_rows(queued: DataFrame) -> int:
    """Count the rows in queues that exceed the per-task group limit."""
    return _find_oversized_queues(queued).agg(F.sum("count")).first()[0] or 0


def _find_oversized_queues(queued: DataFrame) -> DataFrame:
    return (
        queued.groupBy("queue")
        .count()
        .where(f"count > {group_limit(queued.sparkSession)}")
    )


def _with_queue_position(queued: DataFrame) -> DataFrame:
    """Add each claim's row offset in its queue (``ahead``) and its ``block`` number.

    Even-numbered blocks fit in one task. A claim that spans a block boundary is placed alone in
    an odd-numbered block.
    """
    claim_sizes = queued.groupBy("queue", "claim").count()
    order = order_by_integer("claim").cut_for_hot_keys(queued, ["queue"])
    positions = with_preceding_aggregates(
        claim_sizes, ["queue"], order, sums={"ahead": "count"}
    )
    limit = group_limit(queued.sparkSession)
    block_expr = f"2 * (ahead div {limit}) + if(ahead % {limit} + count > {limit}, 1, 0) AS block"
    return skew_join(
        queued, positions.selectExpr("claim", "ahead", block_expr), "claim"
    )


def _find_self_overlapping_claims(wanted: DataFrame) -> DataFrame:
    keys = ["claim", "lab_id"]
    starts = wanted.groupBy(*keys, "start_time").agg(
        F.expr("count(*) AS together"), F.expr("max(end_time) AS end_time")
    )
    order = order_by_timestamp("start_time").cut_for_hot_keys(wanted, keys)
    with_max_end = with_preceding_aggregates(
        starts, keys, order, maxima={"reach": "end_time"}
    )
    return (
        with_max_end.where("together > 1 OR reach > start_time")
        .select("claim")
        .distinct()
    )


def _with_queues(wanted: DataFrame) -> DataFrame:
    """Assign one queue per connected component of overlaps, dropping conflict-free claims."""
    queues = connected_components(build_overlap_edges(wanted, ["lab_id"], "claim"))
    return materialize(skew_join(wanted, queues.toDF("claim", "queue"), "claim"))


def _settle(queued: DataFrame) -> DataFrame:
    return (
        _find_conflicting_bookings(queued)
        .sortWithinPartitions("queue", "claim")
        .mapInArrow(refuse_latecomers, "claim bigint, blocked_by bigint")
    )


def _find_conflicting_bookings(queued: DataFrame) -> DataFrame:
    """Return overlapping bookings, partitioned by queue. The rest need no conflict resolution."""
    window = Window.partitionBy("queue", "lab_id").orderBy("start_time")
    max_prev_end = F.max("end_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_overlap = (max_prev_end > F.col("start_time")) | (
        F.lead("start_time").over(window) < F.col("end_time")
    )
    return (
        queued.select("queue", "claim", *_SLOT_COLUMNS)
        .repartition("queue")
        .withColumn("meets", has_overlap)
        .where("meets")
        .drop("meets")
    )


def _resolve_in_passes(queued: DataFrame) -> DataFrame:
    """Return rejected claims like ``_settle``, but for queues of any size."""
    oversized_queues = materialize(_find_oversized_queues(queued).select("queue"))
    if oversized_queues.isEmpty():
        return _settle(queued)
    pending = materialize(
        skew_join(queued, oversized_queues, "queue", "left_semi").select(
            "claim", *_SLOT_COLUMNS
        )
    )
    accepted = materialize(union_all(_admit_in_rounds(pending)))
    # Look up blockers last: the lowest blocking claim is not necessarily the first one found.
    rejected = skew_join(
        pending, accepted.select("claim").distinct(), "claim", "left_anti"
    )
    return _settle(skew_join(queued, oversized_queues, "queue", "left_anti")).union(
        _find_blocked_claims(rejected, accepted)
    )


def _admit_in_rounds(pending: DataFrame) -> Iterator[DataFrame]:
    """Yield the bookings accepted in each round."""
    prev_count = float("inf")
    while row_count := pending.count():
        if row_count > _MOST_LEFT_BY_A_PASS * prev_count:
            chains = _with_queues(pending)
            oversized_count = _count_oversized_queue_rows(chains)
            rejected = (
                union_all(_resolve_by_block(chains))
                if oversized_count
                else _settle(chains)
            )
            yield skew_join(pending, rejected, "claim", "left_anti")
            return
        min_overlaps = min_overlapping_value(pending, ["lab_id"], "claim", "claim")
        earliest_claims = materialize(
            min_overlaps.where("lowest = claim").select("claim")
        )
        accepted, remaining = (
            skew_join(pending, earliest_claims, "claim", how)
            for how in ("semi", "anti")
        )
        blocked = with_overlap_flag(remaining, accepted, ["lab_id"], "is_beaten").where(
            "is_beaten"
        )
        pending = materialize(
            skew_join(remaining, blocked.select("claim").distinct(), "claim", "anti")
        )
        prev_count = row_count
        yield accepted


def _resolve_by_block(queued: DataFrame) -> Iterator[DataFrame]:
    """Yield each block's rejected claims.

    Rows are materialized in block order so that each iteration reads only its own block.
    """
    positioned = materialize(_with_queue_position(queued))
    last_overlaps = min_overlapping_value(positioned, ["lab_id"], "claim", "-block")
    with_last_block = skew_join(
        positioned, last_overlaps.selectExpr("claim", "-lowest AS reaches"), "claim"
    )
    blocks = materialize(with_last_block.orderBy("block", "claim"))
    carryover = blocks.limit(0)
    for (block_id,) in blocks.select("block").distinct().orderBy("block").collect():
        block_df = blocks.where(F.col("block") == block_id)
        rejected = _find_blocked_claims(block_df, carryover)
        if block_id % 2 == 0:
            rejected = materialize(
                rejected.union(_settle(block_df.join(rejected, "claim", "left_anti")))
            )
        accepted = carryover.unionByName(block_df.join(rejected, "claim", "left_anti"))
        carryover = materialize(accepted.where(F.col("reaches") > block_id))
        yield rejected


def _find_blocked_claims(pending: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return pending claims that overlap accepted ones, with the lowest as ``blocked_by``."""
    inputs = pending.select("claim", *_SLOT_COLUMNS), accepted.selectExpr(
        "claim AS winner", *_SLOT_COLUMNS
    )
    blocked = min_overlapping_value(union_all(inputs), ["lab_id"], "claim", "winner")
    return materialize(blocked.where("claim IS NOT NULL").toDF("claim", "blocked_by"))
