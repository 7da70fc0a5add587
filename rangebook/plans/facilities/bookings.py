"""Conflict reports for existing lab bookings and requested changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Source, open_database
from rangebook.functions.periods import IS_VALID_PERIOD
from rangebook.operators.components import with_component
from rangebook.operators.conflicts import with_conflicts, with_reschedule_conflicts
from rangebook.operators.intervals import filter_valid_periods, build_overlap_edges
from rangebook.operators.overlaps import find_cross_location_overlaps
from rangebook.operators.relational import skew_join, union_all, with_match_flag
from rangebook.sources.requests import (
    read_log,
    select_distinct_requests,
    parse_inserts,
    parse_updates,
)
from rangebook.sources.scratch import materialize

_BOOKINGS_TABLE = "lab_reservations"
_SLOT_COLUMNS = ("lab_id", "start_time", "end_time")


def reservation_conflicts(
    spark: SparkSession, data_dir: str, against: Source | None = None
) -> DataFrame:
    """Flag conflicting booking requests and the statements that would fail as a result.

    A request can conflict with a stored booking or an earlier request in the same statement;
    statements are evaluated independently. Requests without a valid period are excluded. Stored
    bookings are read from ``against``, which defaults to the export containing the requests.
    """
    calendar = open_database(spark, against or data_dir).submitted(_BOOKINGS_TABLE)
    requests = select_distinct_requests(
        read_log(spark, data_dir), "insert", _BOOKINGS_TABLE
    )
    bookings = parse_inserts(requests, _BOOKINGS_TABLE).select(
        "request_id", "statement_id", *_SLOT_COLUMNS
    )
    bookings = materialize(bookings).where(IS_VALID_PERIOD)
    flagged = materialize(
        with_conflicts(bookings, calendar, "request_id", ["statement_id"])
    )
    failed_statements = (
        flagged.where("hits_stored OR hits_batch").select("statement_id").distinct()
    )
    return with_match_flag(flagged, failed_statements, "statement_fails").drop(
        "start_time", "end_time"
    )


def reservation_reschedule(
    spark: SparkSession, data_dir: str, against: Source | None = None
) -> DataFrame:
    """Validate each requested booking update independently against the current bookings.

    Under the declared rule, a booking conflicts with its own previous period, so even changing only
    the instructor is an ``overlap``. ``outcome_excluding_self`` ignores these self-conflicts.
    """
    calendar = open_database(spark, against or data_dir)[_BOOKINGS_TABLE]
    requests = select_distinct_requests(
        read_log(spark, data_dir), "update", _BOOKINGS_TABLE
    )
    old_slots = calendar.select("id", F.struct(*_SLOT_COLUMNS).alias("old"))
    updated = skew_join(
        parse_updates(requests, _BOOKINGS_TABLE), old_slots, "id", "left"
    ).selectExpr(
        "request_id",
        "id",
        "old IS NOT NULL AS is_stored",
        *(f"if(sets_{name}, {name}, old.{name}) AS {name}" for name in _SLOT_COLUMNS),
    )

    def build_outcome_sql(overlap_condition: str) -> str:
        return f"""CASE WHEN NOT is_stored THEN 'not_found'
                        WHEN ({IS_VALID_PERIOD}) IS NOT TRUE THEN 'bad_period'
                        WHEN {overlap_condition} THEN 'overlap'
                        ELSE 'accepted' END"""

    return with_reschedule_conflicts(materialize(updated), calendar).selectExpr(
        "request_id",
        "id AS reservation_id",
        f"{build_outcome_sql('hits_other OR hits_self')} AS outcome",
        f"{build_outcome_sql('hits_other')} AS outcome_excluding_self",
    )


def instructor_double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return bookings that put an instructor in two labs at once, which the overlap rule allows.

    Each row includes the number of conflicting bookings and their lowest id.
    """
    is_complete = (
        f"{IS_VALID_PERIOD} AND lab_id IS NOT NULL AND instructor_id IS NOT NULL"
    )
    bookings = materialize(
        open_database(spark, source).table(_BOOKINGS_TABLE, is_complete)
    )
    conflicts = find_cross_location_overlaps(bookings, ["instructor_id"], "lab_id")
    return conflicts.toDF("id", "instructor_id", "clashes", "first_clash_id")


def reservation_conflict_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster bookings that overlap for the same lab or instructor, directly or transitively.

    Each cluster is a connected component, identified by its lowest booking id.
    """
    bookings = materialize(
        open_database(spark, source).table(_BOOKINGS_TABLE, IS_VALID_PERIOD)
    )
    resource_key = ["holder_kind", "holder_id"]
    resource_bookings = union_all(
        bookings.selectExpr("*", f"'{column}' AS holder_kind", f"{column} AS holder_id")
        for column in ("lab_id", "instructor_id")
    )
    edges = build_overlap_edges(
        filter_valid_periods(resource_bookings, resource_key), resource_key, "id"
    )
    components = with_component(bookings.select("id"), "id", edges)
    clusters = components.groupBy("component").agg(
        F.expr("min(id) AS cluster_id"), F.expr("count(*) AS cluster_size")
    )
    return skew_join(components, clusters, "component").drop("component")
