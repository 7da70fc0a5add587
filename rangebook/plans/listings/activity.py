"""Listings of exercises, reports and bookings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Source, open_database
from rangebook.functions.periods import (
    IS_VALID_PERIOD,
    exact_seconds,
    length,
    month_start,
    whole_seconds,
)
from rangebook.operators.grading import scenario_budgets
from rangebook.operators.intervals import with_overlap_flag
from rangebook.operators.relational import skew_join
from rangebook.plans.facilities.labs import lab_usage_periods


def exercise_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deduplicated exercises, conformed to the model's schema."""
    return open_database(spark, source).scan("exercises")


def exercise_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the duration in whole seconds of each exercise that ends after it starts."""
    exercises = open_database(spark, source).table("exercises", IS_VALID_PERIOD)
    return exercises.select(
        F.expr("id AS exercise_id"), whole_seconds(length()).alias("seconds")
    )


def longest_exercises(spark: SparkSession, source: Source, k: int = 20) -> DataFrame:
    """Return the ``k`` longest exercises (likely left running), breaking ties by lowest id."""
    return (
        exercise_lengths(spark, source)
        .orderBy(F.desc("seconds"), "exercise_id")
        .limit(k)
    )


def exercise_pace(spark: SparkSession, source: Source) -> DataFrame:
    """Classify each exercise as ``early``, ``on_budget``, ``overrun`` or ``unknown``."""
    db = open_database(spark, source)
    pace = (
        F.when(F.expr("end_time <= start_time"), "unknown")
        .when(length() < F.col("budget"), "early")
        .when(length() == F.col("budget"), "on_budget")
        .when(length() > F.col("budget"), "overrun")
        .otherwise("unknown")
    )
    with_budget = skew_join(
        db["exercises"], scenario_budgets(db), "attack_scenario_id", "left"
    )
    return with_budget.select(F.expr("id AS exercise_id"), pace.alias("pace"))


def scenarios_tried_per_group(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact count of distinct scenarios attempted by each group."""
    exercises = (
        open_database(spark, source)
        .submitted("exercises")
        .where("group_id IS NOT NULL")
    )
    scenario_count = F.count_distinct("attack_scenario_id").alias("scenarios")
    return exercises.groupBy("group_id").agg(scenario_count)


def monthly_scenario_runs(spark: SparkSession, source: Source) -> DataFrame:
    """Count exercises by scenario and start month."""
    keys_not_null = "attack_scenario_id IS NOT NULL AND start_time IS NOT NULL"
    exercises = open_database(spark, source).table("exercises", keys_not_null)
    by_month = exercises.groupBy(
        "attack_scenario_id", month_start("start_time").alias("month_start")
    )
    return by_month.agg(F.expr("count(*) AS exercises"))


def frequent_retakes(
    spark: SparkSession, source: Source, at_least: int = 5
) -> DataFrame:
    """Find groups with ``at_least`` or more attempts at a scenario, as they may be stuck on it."""
    keys_not_null = "group_id IS NOT NULL AND attack_scenario_id IS NOT NULL"
    exercises = open_database(spark, source).table("exercises", keys_not_null)
    counts = exercises.groupBy("group_id", "attack_scenario_id").agg(
        F.expr("count(*) AS attempts")
    )
    return counts.where(F.col("attempts") >= at_least)


def report_index(spark: SparkSession, source: Source) -> DataFrame:
    """Return each report's author, submission date and length, omitting its content."""
    reports = open_database(spark, source).submitted("reports")
    return reports.selectExpr(
        "id AS report_id",
        "submitted_by AS student_id",
        "CAST(submitted_at AS date) AS submitted_on",
        "CAST(length(content) AS bigint) AS content_chars",
    ).distinct()


def reports_to_follow_up(spark: SparkSession, source: Source) -> DataFrame:
    """Return reports that have a null status, or are still open with null or empty content."""
    status = F.col("status")
    content = F.col("content")
    is_blank = content.isNull() | (content == "")
    needs_follow_up = status.isNull() | (
        status.isin("submitted", "under_review") & is_blank
    )
    reports = open_database(spark, source).table("reports", needs_follow_up)
    return reports.selectExpr("id AS report_id", "submitted_by AS student_id", "status")


def reports_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count reports by raw status value, both in total and with a non-null author."""
    by_status = open_database(spark, source)["reports"].groupBy("status")
    return by_status.agg(
        F.expr("count(*) AS reports"), F.expr("count(submitted_by) AS with_author")
    )


def author_bonus_claims(spark: SparkSession, source: Source) -> DataFrame:
    """Return each report with the highest bonus its author claimed on that exercise, if any."""
    db = open_database(spark, source)
    join_keys = ["student_id", "exercise_id"]
    highest_claim = F.expr("max(coalesce(claimed_bonus, bonus_grade)) AS highest_claim")
    claims = db.submitted("bonus_grades").groupBy(join_keys).agg(highest_claim)
    reports = db.keyed(
        "reports", "report_id", "submitted_by AS student_id", "exercise_id"
    )
    return skew_join(reports, claims, join_keys, "left")


def booking_sheet(spark: SparkSession, source: Source) -> DataFrame:
    """Return each booking with its lab's room code, which is null if the lab is unknown."""
    db = open_database(spark, source)
    labs = db.keyed("laboratories", "lab_id", "reference AS room")
    return skew_join(db["lab_reservations"], labs, "lab_id", "left")


def booked_hours_per_lab(spark: SparkSession, source: Source) -> DataFrame:
    """Sum booked hours per lab without merging overlaps, rounded half up to two decimals."""
    db = open_database(spark, source)
    bookings = db.table("lab_reservations", f"{IS_VALID_PERIOD} AND lab_id IS NOT NULL")
    hours = F.round(F.sum(exact_seconds(length())) / 3600, 2).cast("decimal(18,2)")
    return bookings.groupBy("lab_id").agg(hours.alias("hours"))


def used_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return bookings that overlap at least one exercise in the booked lab."""
    db = open_database(spark, source)
    flagged = with_overlap_flag(
        db["lab_reservations"], lab_usage_periods(db), ["lab_id"], "is_used"
    )
    return flagged.where("is_used").drop("is_used")
