"""Reports comparing booked lab time with actual usage by exercises."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Database, Source, open_database
from rangebook.functions.periods import (
    IS_VALID_PERIOD,
    LAST_INSTANT,
    length,
    month_start,
    whole_seconds,
)
from rangebook.operators.intervals import (
    compute_occupancy,
    filter_valid_periods,
    with_max_end_time,
)
from rangebook.operators.relational import skew_join, union_all
from rangebook.sources.scratch import materialize


def with_lab(db: Database, exercises: DataFrame) -> DataFrame:
    """Add each exercise's ``lab_id``, dropping exercises whose VM is missing or has no lab."""
    return skew_join(exercises, db.keyed("vms", "vm_id", "lab_id").dropna(), "vm_id")


def lab_usage_periods(db: Database) -> DataFrame:
    """Return the ``lab_id`` and period of each exercise, deduplicated by VM and period."""
    vm_periods = (
        db.submitted("exercises")
        .where(IS_VALID_PERIOD)
        .select("vm_id", "start_time", "end_time")
    )
    return materialize(with_lab(db, vm_periods.distinct()).drop("vm_id"))


def exercise_booking_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each exercise by whether its lab was booked while it ran.

    ``own``: one booking by the group's instructor fully covers it. ``other``: someone else's
    booking fully covers it. ``partial``: bookings only overlap it. ``none``: no booking overlaps it.
    """
    db = open_database(spark, source)
    groups = db.keyed("student_groups", "group_id", "instructor_id")
    exercises = skew_join(
        with_lab(db, db.table("exercises", IS_VALID_PERIOD)), groups, "group_id", "left"
    )
    exercises = materialize(exercises.drop("group_id", "attack_scenario_id", "vm_id"))

    # Key bookings both by lab and by lab and instructor. Each exercise makes three as-of lookups,
    # each checking for a booking that starts by `started_by` and runs until at least `lasts_until`.
    calendar_key = ["lab_id", "is_personal", "holder"]
    bookings = db.submitted("lab_reservations").selectExpr(
        "*", "stack(2, true, instructor_id, false, 0L) AS (is_personal, holder)"
    )
    lookups = exercises.selectExpr(
        "id AS exercise_id",
        "lab_id",
        f"""stack(3,
            1, true, instructor_id, start_time, end_time,
            2, false, 0L, start_time, end_time,
            3, false, 0L, {LAST_INSTANT}, start_time + INTERVAL 1 MICROSECOND
        ) AS (question, is_personal, holder, started_by, lasts_until)""",
    )
    lookup_results = with_max_end_time(
        lookups.dropna(), "started_by", bookings, calendar_key, "reach"
    )
    coverage_rank = "min(if(reach >= lasts_until, question, 4))"
    return lookup_results.groupBy("exercise_id", "lab_id").agg(
        F.expr(f"elt({coverage_rank}, 'own', 'other', 'partial', 'none') AS coverage")
    )


def lab_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Return the seconds booked, in use, and booked but idle, per lab and month.

    Overlapping bookings or exercises count once, and time is split at month boundaries.
    """
    db = open_database(spark, source)
    slot_columns = ("lab_id", "start_time", "end_time")
    periods = union_all(
        [
            db.submitted("lab_reservations").selectExpr(
                *slot_columns, "true AS is_booking"
            ),
            lab_usage_periods(db).selectExpr(*slot_columns, "false AS is_booking"),
        ]
    )
    count_conditions = {"bookings": "is_booking", "exercises": "NOT is_booking"}
    segments = compute_occupancy(
        filter_valid_periods(periods, ["lab_id"]), ["lab_id"], count_conditions
    )
    metric_conditions = {
        "booked_seconds": "bookings > 0",
        "used_seconds": "exercises > 0",
        "idle_seconds": "bookings > 0 AND exercises = 0",
    }
    duration_aggs = (
        whole_seconds(F.sum(F.when(F.expr(condition), length()))).alias(name)
        for name, condition in metric_conditions.items()
    )
    return (
        _split_by_month(segments.where("bookings > 0 OR exercises > 0"))
        .groupBy("lab_id", "month_start")
        .agg(*duration_aggs)
        .fillna(0)
        .join(db.keyed("laboratories", "lab_id"), "lab_id")
    )


def _split_by_month(periods: DataFrame) -> DataFrame:
    first_month = month_start("start_time")
    last_month = month_start(LAST_INSTANT)
    month_offsets = F.sequence(
        F.lit(0), F.months_between(last_month, first_month).cast("int")
    )
    return (
        periods.withColumn("month_start", F.explode(month_offsets))
        .withColumn("month_start", F.add_months(first_month, "month_start"))
        .withColumns(
            {
                "start_time": F.expr(
                    "greatest(start_time, CAST(month_start AS timestamp_ntz))"
                ),
                "end_time": F.expr(
                    "least(end_time, CAST(add_months(month_start, 1) AS timestamp_ntz))"
                ),
            }
        )
    )
