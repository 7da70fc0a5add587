"""Reports on instructor workload and grading backlog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Source, open_database
from rangebook.functions.periods import IS_VALID_PERIOD, exact_seconds, length
from rangebook.operators.relational import skew_join, union_all

_WORKLOAD_COLUMNS = (
    "group_count",
    "student_count",
    "exercise_count",
    "scenario_count",
    "booking_count",
    "booked_seconds",
)


def grading_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each instructor's ungraded reports that are submitted or under review.

    A report is attributed to the instructor of the group that ran its exercise. Its age is measured
    from the latest submission in the data, so the result does not depend on the run date.
    """
    db = open_database(spark, source)
    is_open = "status IN ('submitted', 'under_review') AND submitted_at IS NOT NULL"
    graded_ids = db.submitted("grades").selectExpr("report_id AS id").distinct()
    pending = db.table("reports", is_open).join(graded_ids, "id", "left_anti")
    pending = skew_join(
        pending, db.keyed("exercises", "exercise_id", "group_id"), "exercise_id"
    )
    pending = skew_join(
        pending, db.keyed("student_groups", "group_id", "instructor_id"), "group_id"
    )
    return (
        pending.withColumn(
            "latest", db.submitted("reports").agg(F.max("submitted_at")).scalar()
        )
        .withColumn("is_old", F.expr("latest - submitted_at > INTERVAL 14 DAYS"))
        .groupBy("instructor_id")
        .agg(
            F.expr("count(*) AS waiting"),
            F.expr("count_if(status = 'under_review') AS in_review"),
            F.expr("count_if(is_old) AS over_14_days"),
            F.expr("min_by(id, struct(submitted_at, id)) AS oldest_report_id"),
            F.expr("min(submitted_at) AS oldest_submitted_at"),
        )
        .join(db.keyed("instructors", "instructor_id"), "instructor_id")
    )


def instructor_workload(spark: SparkSession, source: Source) -> DataFrame:
    """Return group, student, exercise, scenario and booking totals, one row per instructor.

    The metrics are unioned and summed rather than joined, so fan-out cannot inflate them.
    """
    db = open_database(spark, source)
    per_group = (
        union_all(
            [
                db["students"].selectExpr("group_id", "1 AS students"),
                db["exercises"].selectExpr("group_id", "1 AS exercises"),
            ]
        )
        .groupBy("group_id")
        .agg(
            F.expr("sum(students) AS student_count"),
            F.expr("sum(exercises) AS exercise_count"),
        )
    )
    groups = db.keyed("student_groups", "group_id", "instructor_id", "1 AS group_count")
    bookings = db.table("lab_reservations", IS_VALID_PERIOD).select(
        "instructor_id",
        F.expr("1 AS booking_count"),
        exact_seconds(length()).alias("booked_seconds"),
    )
    scenarios = db["attack_scenarios"].selectExpr(
        "instructor_id", "1 AS scenario_count"
    )
    totals = (
        union_all([groups.join(per_group, "group_id", "left"), scenarios, bookings])
        .groupBy("instructor_id")
        .agg(
            *(
                F.expr(f"CAST(sum({name}) AS bigint) AS {name}")
                for name in _WORKLOAD_COLUMNS
            )
        )
    )
    return (
        db.keyed("instructors", "instructor_id")
        .join(totals, "instructor_id", "left")
        .fillna(0)
    )
