"""Streaming jobs for lab bookings, lab activity and group sessions."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.functions.periods import IS_VALID_PERIOD
from rangebook.operators.intervals import merge_periods, near, filter_valid_periods
from rangebook.operators.relational import skew_join, union_all
from rangebook.operators.validation import admit_bookings
from rangebook.operators.verdicts import ACCEPTED, reject
from rangebook.plans.facilities.labs import with_lab
from rangebook.session import group_limit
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

DECISIONS_TABLE = "booking_decisions"
VISITS_TABLE = "lab_visits"
LAB_WINDOWS = KeyedTable("lab_activity", ("lab_id", "window_start"))
SESSIONS = KeyedTable("group_sessions", ("group_id", "start_time"))


def stream_reservation_admit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Accept or reject each booking on arrival, so that no lab is ever double-booked.

    Decisions are final. Earlier batches take priority, then lower ids within a batch. The stored
    accepted bookings form the calendar, so it survives restarts and is never in one task's state.
    """
    store = open_store(spark, output_dir)

    def process_batch(bookings: DataFrame, batch: Batch) -> None:
        existing_bookings = None
        if DECISIONS_TABLE in store:
            start_day = F.col("start_time").cast("date")
            recent_decisions = _filter_to_lookback(
                store[DECISIONS_TABLE], "end_day", bookings, start_day
            )
            existing_bookings = near(
                recent_decisions.where("accepted"), bookings, ["lab_id"]
            )
        validated = reject(bookings, [("bad_period", "NOT valid_period")])
        decisions = admit_bookings(validated, existing_bookings, "id")
        end_day = "CAST(end_time AS date) AS end_day"
        batch.append(
            DECISIONS_TABLE,
            decisions.selectExpr("*", end_day, f"{ACCEPTED} AS accepted"),
        )

    booking_stream = deduplicate_stream(
        pace.read(store, data_dir, "lab_reservations"), "id"
    )
    flagged = booking_stream.selectExpr(
        "*", f"({IS_VALID_PERIOD}) IS TRUE AS valid_period"
    )
    run_stream(store, flagged, process_batch, pace)
    return store[DECISIONS_TABLE].select("id", "lab_id", "valid_period", "accepted")


def stream_lab_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    days: int = 7,
) -> DataFrame:
    """Count each lab's exercises and distinct groups in sliding windows of ``days`` days.

    A window starts every midnight. Exercises are pre-aggregated into visits, one per lab, group
    and day, before being exploded into windows. A group increments a window's group count only if
    none of its stored visits already falls in that window.
    """
    store = open_store(spark, output_dir)
    window_expr = f"explode(array({', '.join(f'day - {offset}' for offset in range(days))})) AS window_start"
    lab_group_key = ["lab_id", "group_id"]

    def aggregate_by_window(visits: DataFrame) -> DataFrame:
        # AQE sizes partitions by the input visits, not by the exploded window rows, so set the
        # partition count explicitly.
        n_partitions = ceil(visits.count() * days / group_limit(spark))
        # The groupBy below reuses this shuffle by lab and group (at most one row per key per day).
        repartitioned = visits.repartition(
            max(n_partitions, spark.sparkContext.defaultParallelism), *lab_group_key
        )
        exploded = repartitioned.selectExpr(
            *lab_group_key, window_expr, "exercises", "is_new"
        )
        return exploded.groupBy(*lab_group_key, "window_start").agg(
            F.expr("sum(if(is_new, exercises, 0)) AS exercises"),
            F.expr("every(is_new) AS is_first"),
        )

    def process_batch(exercises: DataFrame, batch: Batch) -> None:
        exercises_with_lab = with_lab(Database.of_export(spark, data_dir), exercises)
        daily_visits = exercises_with_lab.groupBy(*lab_group_key, "day").agg(
            F.expr("count(*) AS exercises")
        )
        manifest = store.write(VISITS_TABLE, daily_visits)
        visits = store.read(manifest).selectExpr("*", "true AS is_new")
        if VISITS_TABLE in store:
            recent_visits = _filter_to_lookback(
                store[VISITS_TABLE], "day", visits, F.date_sub("day", days - 1)
            )
            existing_visits = skew_join(
                recent_visits,
                visits.select(lab_group_key).distinct(),
                lab_group_key,
                "left_semi",
            )
            visits = union_all(
                [visits, existing_visits.selectExpr("*", "false AS is_new")]
            )
        increments = (
            aggregate_by_window(visits)
            .where("exercises > 0")
            .groupBy(*LAB_WINDOWS.key)
            .agg(
                F.expr("sum(exercises) AS exercise_count"),
                F.expr("count_if(is_first AND group_id IS NOT NULL) AS group_count"),
            )
        )
        batch.append(VISITS_TABLE, manifest)
        batch.accumulate(LAB_WINDOWS, increments)

    exercise_stream = pace.read(store, data_dir, "exercises").where(IS_VALID_PERIOD)
    exercise_starts = exercise_stream.selectExpr(
        "id", "vm_id", "group_id", "CAST(start_time AS date) AS day"
    )
    run_stream(
        store, deduplicate_stream(exercise_starts, "id").drop("id"), process_batch, pace
    )
    return LAB_WINDOWS.read(store)


def stream_group_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = DEFAULT_TRIGGER,
    gap_minutes: int = 60,
) -> DataFrame:
    """Sessionize each group's exercises, ending a session at a gap longer than ``gap_minutes``.

    Each micro-batch is merged with the stored sessions within that gap. When a late exercise
    bridges two sessions or moves a start time, the superseded rows are deleted. Spark's built-in
    session windows are unsuitable: they need a watermark, and they sort a whole group in one task.
    """
    store = open_store(spark, output_dir)
    gap = f"INTERVAL {gap_minutes:d} MINUTES"
    group_key = ["group_id"]

    def process_batch(exercises: DataFrame, batch: Batch) -> None:
        if SESSIONS.name not in store:
            batch.upsert(
                SESSIONS, merge_periods(exercises, group_key, gap, "exercise_count")
            )
            return
        existing_sessions = SESSIONS.read(store, exercises.select(group_key).distinct())
        affected_sessions = materialize(
            near(existing_sessions, exercises, group_key, gap)
        )
        combined = union_all([exercises, affected_sessions])
        merged = materialize(merge_periods(combined, group_key, gap, "exercise_count"))
        batch.upsert(
            SESSIONS,
            merged,
            affected_sessions.join(merged, list(SESSIONS.key), "left_anti"),
        )

    exercise_stream = deduplicate_stream(
        filter_valid_periods(pace.read(store, data_dir, "exercises"), group_key), "id"
    )
    periods = exercise_stream.selectExpr(
        *group_key, "start_time", "end_time", "1L AS exercise_count"
    )
    run_stream(store, periods, process_batch, pace)
    return SESSIONS.read(store).toDF(
        "group_id", "session_start", "session_end", "exercise_count"
    )


def _filter_to_lookback(
    stored: DataFrame, day: str, batch_rows: DataFrame, reach: Column
) -> DataFrame:
    """Return the ``stored`` rows whose ``day`` is on or after the batch's minimum ``reach`` date.

    Rows are stored in roughly chronological order, so the scan skips the files of older batches.
    This needs a date column: Spark does not push ``TIMESTAMP_NTZ`` filters down to Parquet.
    """
    return stored.where(F.col(day) >= batch_rows.agg(F.min(reach)).scalar())
