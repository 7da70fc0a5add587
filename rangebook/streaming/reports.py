"""Streaming jobs that track report status and overdue reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.functions.periods import IS_VALID_PERIOD
from rangebook.functions.text import is_one_of
from rangebook.model import STATUSES
from rangebook.operators.relational import union_all, with_match_flag
from rangebook.operators.verdicts import ACCEPTED, REJECTED, reject
from rangebook.sources.requests import filter_requests
from rangebook.sources.scratch import materialize
from rangebook.sources.store import open_store
from rangebook.streaming.sink import (
    DEFAULT_TRIGGER,
    Batch,
    KeyedTable,
    TriggerConfig,
    deduplicate_stream,
    run_stream,
)

REPORT_STATUS = KeyedTable("report_status", ("report_id",))
# due_day is part of the key so that tombstones carry it and filters on it are pushed down.
UNREPORTED = KeyedTable("exercises_without_timely_report", ("exercise_id", "due_day"))
OVERDUE = KeyedTable("overdue_reports", ("exercise_id",))
CLOCK_TABLE = "report_clock"


def stream_report_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain each report's current status, taken from the update with the highest request id.

    Late updates are counted but never overwrite newer ones. Updates with an unknown report or
    an invalid status are written to ``rejected_status_changes``.
    """
    store = open_store(spark, output_dir)
    if REPORT_STATUS.name not in store:
        initial_columns = (
            "status",
            "CAST(NULL AS bigint) AS last_request_id",
            "0L AS changes",
        )
        reports = Database.of_export(spark, data_dir).keyed(
            "reports", "report_id", *initial_columns
        )
        initial_batch = Batch(store)
        initial_batch.upsert(REPORT_STATUS, reports)
        initial_batch.commit()

    def process_batch(changes: DataFrame, batch: Batch) -> None:
        existing = REPORT_STATUS.read(store, changes.select("report_id").distinct())
        rules = [
            ("not_found", "NOT is_known"),
            ("bad_status", f"({is_one_of('status', STATUSES)}) IS NOT TRUE"),
        ]
        validated = reject(
            with_match_flag(changes, existing.select("report_id"), "is_known"), rules
        )
        batch.append(
            "rejected_status_changes", validated.where(REJECTED).drop("is_known")
        )
        accepted = validated.where(ACCEPTED).selectExpr(
            "report_id", "status", "request_id AS last_request_id", "1L AS changes"
        )
        by_report = union_all([existing, accepted]).groupBy("report_id")
        batch.upsert(
            REPORT_STATUS,
            by_report.agg(
                F.expr("max_by(status, struct(last_request_id)) AS status"),
                F.expr("max(last_request_id) AS last_request_id"),
                F.expr("sum(changes) AS changes"),
            ),
        )

    requests = filter_requests(
        pace.read(store, data_dir, "write_requests"), "update", "reports"
    )
    changes = deduplicate_stream(
        requests.select("request_id", "report_id", "status"), "request_id"
    )
    run_stream(store, changes, process_batch, pace)
    return REPORT_STATUS.read(store)


def stream_overdue_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    days_allowed: int = 7,
) -> DataFrame:
    """Return the exercises with no report submitted within ``days_allowed`` of their end time.

    Both streams feed one aggregate per exercise, so either side may arrive first, duplicates have
    no effect, and state does not grow with the number of reports per exercise. An exercise is
    stored while it has no on-time report and deleted when one arrives. It is also added to
    ``overdue_reports`` once the stored clock (the latest submission time seen) passes its deadline.
    Each batch scans only the stored exercises due on the days the clock has just advanced over.
    """
    store = open_store(spark, output_dir)
    exercises = pace.read(store, data_dir, "exercises").where(IS_VALID_PERIOD)
    deadlines = exercises.selectExpr(
        "id AS exercise_id",
        "group_id",
        f"end_time + INTERVAL {days_allowed:d} DAYS AS due_at",
    )
    reports = pace.read(store, data_dir, "reports").select(
        "exercise_id", "submitted_at"
    )
    exercise_state = (
        union_all([deadlines, reports])
        .groupBy("exercise_id")
        .agg(
            F.expr("max(group_id) AS group_id"),
            F.expr("max(due_at) AS due_at"),
            F.expr("min(submitted_at) AS first_report_at"),
            F.expr("max(submitted_at) AS clock"),
        )
    )

    def process_batch(updates: DataFrame, batch: Batch) -> None:
        old_clock = (
            store[CLOCK_TABLE]
            if CLOCK_TABLE in store
            else updates.select("clock").limit(0)
        )
        new_clock = batch.replace(
            CLOCK_TABLE,
            union_all([updates, old_clock]).agg(F.expr("max(clock) AS clock")),
        )
        is_unreported = "due_at IS NOT NULL AND (first_report_at <= due_at) IS NOT TRUE"
        unreported = updates.where(is_unreported).drop("clock")
        on_time_ids = updates.where("first_report_at <= due_at").select("exercise_id")
        deletes = (
            materialize(UNREPORTED.read(store, on_time_ids))
            if CLOCK_TABLE in store
            else None
        )
        batch.upsert(
            UNREPORTED, unreported.withColumn("due_day", F.to_date("due_at")), deletes
        )

        late_arrivals = unreported.where(F.col("due_at") < old_clock.scalar())
        newly_overdue = _filter_due_between(
            batch.read(UNREPORTED), old_clock, new_clock
        )
        batch.upsert(OVERDUE, late_arrivals.unionByName(newly_overdue), deletes)

    run_stream(store, exercise_state, process_batch, pace)
    return OVERDUE.read(store)


def _filter_due_between(
    unreported: DataFrame, old_clock: DataFrame, new_clock: DataFrame
) -> DataFrame:
    """Return exercises due in ``[old_clock, new_clock)``, ignoring the lower bound if unset."""
    first_day, last_day = (
        clock.agg(F.max(F.to_date("clock"))).first()[0]
        for clock in (old_clock, new_clock)
    )
    due_day = F.col("due_day")
    due_at = F.col("due_at")
    overdue = unreported.where((due_day <= last_day) & (due_at < new_clock.scalar()))
    if first_day:
        overdue = overdue.where((due_day >= first_day) & (due_at >= old_clock.scalar()))
    return overdue.drop("due_day")
