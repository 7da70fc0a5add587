"""Listings of grades. Unless stated otherwise, only grades with valid marks are included."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Source, open_database
from rangebook.functions.marks import (
    EXERCISE_WEIGHT,
    TOTAL_TYPE,
    clamp_to_mark,
    mean_exceeds,
    rounded_mean,
    to_cents,
)
from rangebook.model import TABLES
from rangebook.operators.constraints import range_checks, find_violations
from rangebook.operators.grading import (
    HAS_FINAL_GRADE,
    awarded_bonuses,
    graded_exercises,
    roll_up_totals,
    valid_grades,
)
from rangebook.operators.ranking import with_dense_rank
from rangebook.operators.relational import (
    top_rows_per_group,
    skew_join,
    global_aggregates,
)
from rangebook.sources.scratch import materialize


def grade_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Return each grade's exact weighted exercise and report points, and their rounded sum."""
    return valid_grades(open_database(spark, source)).selectExpr(
        "id AS grade_id",
        f"CAST(exercise_grade * {EXERCISE_WEIGHT} * 0.01 AS decimal(6,4)) AS exercise_points",
        f"CAST(report_grade * {100 - EXERCISE_WEIGHT} * 0.01 AS decimal(6,4)) AS report_points",
        "final_grade",
    )


def weak_write_ups(
    spark: SparkSession, source: Source, pass_mark: int = 10
) -> DataFrame:
    """Return grades with an exercise mark of at least ``pass_mark`` and a report mark below it."""
    only_report_failed = (
        f"exercise_grade >= {pass_mark:d} AND report_grade < {pass_mark:d}"
    )
    grades = valid_grades(
        open_database(spark, source), f"{HAS_FINAL_GRADE} AND {only_report_failed}"
    )
    return grades.selectExpr(
        "id AS grade_id", "report_id", "exercise_grade", "report_grade"
    )


def nearest_valid_marks(spark: SparkSession, source: Source) -> DataFrame:
    """Find marks outside 0..20 and propose the nearest valid mark as a correction."""
    grades = open_database(spark, source).submitted("grades")
    violations = find_violations(grades, range_checks(TABLES["grades"]), "{}")
    nearest_mark = clamp_to_mark(F.col("value")).alias("nearest_mark")
    return violations.select(
        F.expr("id AS grade_id"), "column_name", nearest_mark
    ).distinct()


def grade_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return one summary row with the grade count and the min, mean and max final grade."""
    grades = valid_grades(open_database(spark, source)).withColumn(
        "cents", to_cents("final_grade")
    )
    return grades.agg(
        F.expr("count(*) AS grade_count"),
        F.expr("min(final_grade) AS lowest_grade"),
        rounded_mean("sum(cents)", "count(cents)").alias("average_grade"),
        F.expr("max(final_grade) AS highest_grade"),
    )


def grades_above_mean(spark: SparkSession, source: Source) -> DataFrame:
    """Return final grades strictly above the unrounded overall mean."""
    grades = valid_grades(open_database(spark, source), HAS_FINAL_GRADE)
    grades = grades.withColumn("cents", to_cents("final_grade"))
    return (
        grades.withColumn(
            "everyone",
            global_aggregates(grades, cents=F.sum("cents"), finals=F.count("*")),
        )
        .where(mean_exceeds("cents", "1", "everyone.cents", "everyone.finals"))
        .selectExpr("id AS grade_id", "exercise_id", "final_grade")
    )


def best_grade_per_exercise(spark: SparkSession, source: Source) -> DataFrame:
    """Return the highest final grade per exercise, the one to keep if it has several grades."""
    db = open_database(spark, source)
    grades = valid_grades(db, f"{HAS_FINAL_GRADE} AND exercise_id IS NOT NULL")
    return grades.groupBy("exercise_id").agg(F.expr("max(final_grade) AS best_grade"))


def scenario_means(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean final grade per graded scenario, or null if it has no report marks."""
    db = open_database(spark, source)
    graded = graded_exercises(db, valid_grades(db)).where(
        "attack_scenario_id IS NOT NULL"
    )
    mean = rounded_mean("cents", "finals").alias("average_grade")
    return roll_up_totals(graded, "attack_scenario_id").select(
        "attack_scenario_id", mean
    )


def scenario_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Dense-rank ``scenario_means`` in leaderboard order: descending, with nulls first."""
    return with_dense_rank(materialize(scenario_means(spark, source)), "average_grade")


def scenario_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the highest final grades per scenario, including ties, with their groups."""
    db = open_database(spark, source)
    exercises = db.keyed("exercises", "exercise_id", "attack_scenario_id", "group_id")
    final_grades = skew_join(
        valid_grades(db, HAS_FINAL_GRADE), exercises, "exercise_id"
    ).selectExpr("attack_scenario_id", "id AS grade_id", "group_id", "final_grade")
    return top_rows_per_group(
        materialize(final_grades), "attack_scenario_id", "final_grade"
    )


def bonus_per_exercise(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the awarded bonuses per exercise, including early-finish points."""
    per_exercise = awarded_bonuses(open_database(spark, source)).groupBy("exercise_id")
    return per_exercise.agg(F.sum("bonus_grade").cast(TOTAL_TYPE).alias("total_bonus"))
