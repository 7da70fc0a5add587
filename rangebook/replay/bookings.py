"""Replay booking inserts and updates, accounting for slots released by updates and deletes.

As in ``operators.admission``, requests are partitioned into independent queues, along with the
existing bookings they could affect or conflict with. A queue too large for one task is bisected
by turn: the earlier half is resolved first and usually splits into small queues. An oversized
queue with a single statement needs no loop and is validated with joins and sweep-line scans.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.model import TABLES
from rangebook.operators.components import with_component
from rangebook.operators.intervals import filter_valid_periods, build_overlap_edges
from rangebook.operators.kernels import Booking, refuse_calendar_changes
from rangebook.operators.merges import merge_latest
from rangebook.operators.overlaps import min_overlapping_value
from rangebook.operators.relational import skew_join, union_all
from rangebook.operators.validation import check_values, reject_calendar_conflicts
from rangebook.operators.verdicts import ACCEPTED, REJECTED, reject, reject_matching
from rangebook.replay.lifetimes import ALWAYS, NEVER, Lifetimes
from rangebook.replay.values import (
    REQUEST_ORDER,
    IS_ERROR,
    validate_inserts,
    mark_failed_statements,
)
from rangebook.session import group_limit
from rangebook.sources.requests import filter_requests, parse_updates
from rangebook.sources.scratch import materialize

_TABLE = TABLES["lab_reservations"]
_SLOT_COLUMNS = ["lab_id", "start_time", "end_time"]
# A booking expires when its lab or instructor is deleted; these columns hold the deletion turns.
_EXPIRY_COLUMNS = {"lab_id": "lab_dies", "instructor_id": "instructor_dies"}
_EXPIRY_EXPR = f"least({', '.join(_EXPIRY_COLUMNS.values())})"
_VALUE_COLUMNS = [*_SLOT_COLUMNS, "instructor_id", *_EXPIRY_COLUMNS.values()]


def replay_bookings(db: Database, lifetimes: Lifetimes) -> tuple[DataFrame, DataFrame]:
    """Return the bookings after all inserts, updates and deletes, and the request outcomes."""
    log = lifetimes.log
    inserts = validate_inserts(db, log, _TABLE.name).selectExpr(
        "*", "true AS is_new", *(f"true AS sets_{name}" for name in _TABLE.columns[1:])
    )
    updates = parse_updates(
        filter_requests(log, "update", _TABLE.name),
        _TABLE.name,
        "turn",
        "absent",
        "false AS is_new",
    )
    updates = mark_failed_statements(reject(updates, [("not_found", "id IS NULL")]))
    requests = _with_expiry(union_all([inserts, updates]), lifetimes.deaths).selectExpr(
        "*",
        "size(absent) > 0 AS lacks_parent",
        *(
            f"sets_{fk} AS sets_{expiry_column}"
            for fk, expiry_column in _EXPIRY_COLUMNS.items()
        ),
    )
    requests = materialize(requests.drop("typed_in", "absent"))
    bookings = _with_expiry(db[_TABLE.name], lifetimes.deaths)
    validated = _settle(bookings, requests.where(ACCEPTED))
    active = _apply_accepted_requests(bookings, validated).where(
        f"{_EXPIRY_EXPR} = {NEVER}"
    )
    return active.select(_TABLE.columns), union_all(
        [validated, requests.where(REJECTED)]
    )


def _with_expiry(df: DataFrame, deletions: DataFrame) -> DataFrame:
    for fk, expiry_column in _EXPIRY_COLUMNS.items():
        parent_deletions = deletions.where(f"target_table = '{_TABLE[fk].parent}'")
        df = skew_join(
            df, parent_deletions.selectExpr(f"target_id AS {fk}", "died"), fk, "left"
        )
        df = df.withColumn(expiry_column, F.expr(f"coalesce(died, {NEVER})")).drop(
            "died"
        )
    return df


def _apply_accepted_requests(bookings: DataFrame, validated: DataFrame) -> DataFrame:
    accepted = validated.where(ACCEPTED)
    with_inserts = bookings.unionByName(
        accepted.where("is_new").select(bookings.columns)
    )
    return merge_latest(
        with_inserts, accepted.where("NOT is_new"), _VALUE_COLUMNS, REQUEST_ORDER
    )


def _settle(bookings: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve booking conflicts and return the requests with their final ``reason``."""
    queued = _assign_queues(bookings, requests)
    oversized_queues = materialize(_find_oversized_queues(queued))
    if oversized_queues.isEmpty():
        return _propagate_statement_failures(
            _with_rejections(requests, _run_queues(queued))
        )

    tagged = materialize(skew_join(queued, oversized_queues, "queue", "left"))
    rejections = _run_queues(tagged.where("midpoint IS NULL"))
    if not oversized_queues.where("NOT can_halve").isEmpty():
        statement_rejections = _validate_large_statements(
            tagged.where("NOT can_halve"), bookings, requests
        )
        rejections = rejections.unionByName(statement_rejections)
    pending = tagged.where("request_id IS NOT NULL")
    unsplit = pending.where("can_halve IS NOT TRUE").select(requests.columns)
    resolved = [_propagate_statement_failures(_with_rejections(unsplit, rejections))]
    if not oversized_queues.where("can_halve").isEmpty():
        existing = tagged.where("request_id IS NULL AND can_halve").select(
            bookings.columns
        )
        resolved += _resolve_by_bisection(
            existing, pending.where("can_halve"), requests.columns
        )
    return materialize(union_all(resolved))


def _find_oversized_queues(queued: DataFrame) -> DataFrame:
    """Return the queues that are too large for one task, each with its midpoint turn."""
    return (
        queued.groupBy("queue")
        .agg(
            F.expr("count(*) AS size"),
            F.expr(f"min(nullif(turn, {ALWAYS})) AS first"),
            F.expr("max(turn) AS last"),
        )
        .where(f"size > {group_limit(queued.sparkSession)}")
        .selectExpr(
            "queue",
            "first + (CAST(last AS decimal(20)) - first) div 2 AS midpoint",
            "first < last AS can_halve",
        )
    )


def _resolve_by_bisection(
    bookings: DataFrame, requests: DataFrame, columns: list[str]
) -> list[DataFrame]:
    # Reject early: most requests for a busy lab overlap a booking that is never updated or deleted.
    updates = requests.where("NOT is_new")
    non_expiring = bookings.where(f"instructor_dies = {NEVER}")
    unchanged = non_expiring.join(updates.select("id").distinct(), "id", "left_anti")
    inserts = _propagate_statement_failures(
        materialize(reject_calendar_conflicts(requests.where("is_new"), unchanged))
    )
    prechecked = materialize(union_all([inserts, updates]))

    earlier = _settle(
        bookings, prechecked.where(f"{ACCEPTED} AND turn <= midpoint").select(columns)
    )
    snapshot = materialize(_apply_accepted_requests(bookings, earlier))
    later = _settle(
        snapshot, prechecked.where(f"{ACCEPTED} AND turn > midpoint").select(columns)
    )
    return [prechecked.where(REJECTED).select(columns), earlier, later]


def _assign_queues(bookings: DataFrame, requests: DataFrame) -> DataFrame:
    """Assign requests and related existing bookings to one ``queue`` per connected component."""
    combined = union_all([requests, bookings.withColumn("turn", F.lit(ALWAYS))])
    min_ids = requests.groupBy("turn").agg(F.expr("min(id) AS b"))
    statement_edges = skew_join(
        requests.selectExpr("turn", "id AS a"), min_ids, "turn"
    ).where("a <> b")
    overlap_edges = build_overlap_edges(
        materialize(_bounding_periods(combined)), ["lab_id"], "id"
    )
    queued = with_component(combined, "id", union_all([overlap_edges, statement_edges]))
    request_components = (
        queued.where("request_id IS NOT NULL").select("component").distinct()
    )
    relevant = skew_join(queued, request_components, "component", "left_semi")
    return materialize(relevant.withColumnRenamed("component", "queue"))


def _bounding_periods(df: DataFrame) -> DataFrame:
    """Return periods that cover every slot each booking could occupy.

    With one update, the resulting slot is known exactly. With several, it depends on which ones
    succeed, so the range from earliest start to latest end is used in each of the booking's labs.
    """
    is_update = "is_new IS FALSE"
    original = df.where(f"NOT ({is_update})").select("id", *_SLOT_COLUMNS)
    updated_ids = df.where(is_update).select("id").distinct()
    history = skew_join(df, updated_ids, "id", "left_semi")
    slot_exprs = (
        f"coalesce(max({c}) FILTER (WHERE {is_update}), max({c})) AS {c}"
        for c in _SLOT_COLUMNS
    )
    bounds = history.groupBy("id").agg(
        F.expr(f"count_if({is_update}) AS updates"),
        *map(F.expr, slot_exprs),
        F.expr("min(start_time) AS earliest"),
        F.expr("max(end_time) AS latest"),
    )
    multi_update = bounds.where("updates > 1")
    spans = multi_update.selectExpr(
        "id", "earliest AS start_time", "latest AS end_time"
    )
    lab_spans = skew_join(history.select("id", "lab_id").distinct(), spans, "id")
    exact_slots = bounds.where("updates = 1").select("id", *_SLOT_COLUMNS)
    return filter_valid_periods(
        union_all([original, exact_slots, lab_spans]), ["lab_id"]
    )


def _run_queues(queued: DataFrame) -> DataFrame:
    """Replay queues that fit in one task, returning each rejected ``request_id`` and ``reason``."""
    meta_columns = ["queue", "turn", "request_id", "id", "is_new", "lacks_parent"]
    return (
        queued.select(
            *meta_columns,
            *Booking._fields,
            *(f"sets_{name}" for name in Booking._fields),
        )
        .repartition("queue")
        .sortWithinPartitions("queue", "turn", "request_id")
        .mapInArrow(refuse_calendar_changes, "request_id bigint, reason string")
    )


def _validate_large_statements(
    queued: DataFrame, bookings: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the rejections for single-statement queues of any size.

    Results match ``_run_queues`` up to the first error. Later results are ignored downstream.
    """
    per_booking = (
        queued.where("request_id IS NOT NULL").groupBy("queue", "turn", "id").count()
    )
    statements = per_booking.groupBy("queue").agg(
        F.expr("max(turn) AS asked_at"), F.expr("any(count > 1) AS repeats")
    )
    tagged = materialize(skew_join(queued, statements, "queue"))
    pending = tagged.where("request_id IS NOT NULL")
    active = tagged.where(f"request_id IS NULL AND {_EXPIRY_EXPR} >= asked_at")
    rejections = _sweep_statements(
        active.where("NOT repeats"), pending.where("NOT repeats")
    )
    if pending.where("repeats").isEmpty():
        return rejections
    # If a booking is updated repeatedly, replay each row as a statement, with no deletes in between.
    no_expiry = {
        expiry_column: F.lit(NEVER) for expiry_column in _EXPIRY_COLUMNS.values()
    }
    per_row_results = _settle(
        active.where("repeats").select(bookings.columns).withColumns(no_expiry),
        pending.where("repeats")
        .select(requests.columns)
        .withColumns(no_expiry | {"turn": F.col("request_id")}),
    )
    return rejections.unionByName(
        per_row_results.where(REJECTED).select(rejections.columns)
    )


def _sweep_statements(active: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the rejections for single-statement queues that target each booking at most once.

    A booking occupies its old period up to and including the request that changes it, and its
    new period after that request.
    """
    active = active.select("queue", "id", *_SLOT_COLUMNS)
    old_slots = active.select("id", F.struct(*_SLOT_COLUMNS).alias("old"))
    proposed = requests.join(old_slots, "id", "left").selectExpr(
        *("queue", "request_id", "id", "lacks_parent"),
        *(f"if(sets_{name}, {name}, old.{name}) AS {name}" for name in _SLOT_COLUMNS),
        "if(is_new OR old IS NOT NULL, NULL, 'not_found') AS reason",
    )
    checked = check_values(proposed, _TABLE, _SLOT_COLUMNS)
    validated = materialize(reject(checked, [("unknown_parent", "lacks_parent")]))
    new_slots = filter_valid_periods(validated.where(ACCEPTED), ["lab_id"])
    keys = ["queue", "lab_id"]

    # Bitwise NOT reverses the id order, so the minimum identifies the period released last.
    releases = active.join(
        requests.select("id", "request_id"), "id", "left"
    ).selectExpr("queue", *_SLOT_COLUMNS, f"~coalesce(request_id, {NEVER}) AS vacated")
    new_overlaps = min_overlapping_value(new_slots, keys, "request_id", "request_id")
    old_overlaps = min_overlapping_value(
        union_all([new_slots, releases]), keys, "request_id", "vacated"
    )
    conflicts = new_overlaps.where("lowest < request_id").union(
        old_overlaps.where("~lowest >= request_id")
    )
    results = reject_matching(
        validated, conflicts.select("request_id").distinct(), "overlap"
    )
    return results.where(REJECTED).select("request_id", "reason")


def _with_rejections(requests: DataFrame, rejections: DataFrame) -> DataFrame:
    return materialize(requests.drop("reason").join(rejections, "request_id", "left"))


def _propagate_statement_failures(validated: DataFrame) -> DataFrame:
    """Reject every row of a failed statement. An update aborts at its first error, so only that row
    keeps its own reason. All rows of a failed insert get ``overlap``, whichever row conflicted.
    """
    first_errors = (
        validated.where(IS_ERROR)
        .groupBy("turn")
        .agg(F.expr("min(request_id) AS stopped_at"))
    )
    reason = """CASE WHEN stopped_at IS NULL THEN reason
                     WHEN is_new THEN 'overlap'
                     WHEN request_id = stopped_at THEN reason
                     ELSE 'statement_failed' END"""
    with_first_error = skew_join(validated, first_errors, "turn", "left")
    return with_first_error.withColumn("reason", F.expr(reason)).drop("stopped_at")
