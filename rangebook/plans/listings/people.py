"""Listings of instructors, groups and students."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Source, open_database
from rangebook.functions.text import full_name
from rangebook.operators.relational import relational_divide


def instructor_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return each instructor's full name, or null if the first or last name is null."""
    instructors = open_database(spark, source)["instructors"]
    return instructors.select(
        F.expr("id AS instructor_id"), full_name().alias("full_name")
    )


def student_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return all students sorted by first and last name, with nulls last."""
    db = open_database(spark, source)
    students = db.keyed("students", "student_id", "first_name", "last_name", "group_id")
    return students.orderBy(
        F.asc_nulls_last("first_name"), F.asc_nulls_last("last_name"), "student_id"
    )


def students_by_age(spark: SparkSession, source: Source) -> DataFrame:
    """Return all students, oldest first, without exposing their birth dates."""
    students = open_database(spark, source)["students"]
    oldest_first = students.orderBy(F.asc_nulls_last("date_birth"), "id")
    return oldest_first.selectExpr("id AS student_id", "first_name", "last_name")


def student_supervisors(spark: SparkSession, source: Source) -> DataFrame:
    """Return each supervised student with their group and its instructor's name."""
    db = open_database(spark, source)
    return (
        db.keyed("students", "student_id", "group_id")
        .join(db.keyed("student_groups", "group_id", "instructor_id"), "group_id")
        .join(instructor_names(spark, db), "instructor_id")
        .selectExpr(
            "student_id",
            "group_id",
            "instructor_id",
            "full_name AS instructor_full_name",
        )
    )


def group_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Count the students in each group, returning 0 for empty groups."""
    db = open_database(spark, source)
    counts = db["students"].groupBy("group_id").count()
    groups_with_counts = db.keyed("student_groups", "group_id").join(
        counts, "group_id", "left"
    )
    return groups_with_counts.selectExpr("group_id", "coalesce(count, 0) AS students")


def report_authors(spark: SparkSession, source: Source) -> DataFrame:
    """Return students who have submitted at least one report."""
    db = open_database(spark, source)
    authors = (
        db.submitted("reports").selectExpr("submitted_by AS student_id").distinct()
    )
    students = db.keyed("students", "student_id", "first_name", "last_name")
    return students.join(authors, "student_id", "left_semi")


def groups_through_level(
    spark: SparkSession, source: Source, level: str = "beginner"
) -> DataFrame:
    """Return groups that have attempted every scenario at ``level`` and so are ready to advance."""
    db = open_database(spark, source)
    scenarios = db.table("attack_scenarios", F.col("level") == level)
    required_scenarios = scenarios.selectExpr("id AS attack_scenario_id")
    eligible_groups = relational_divide(
        db.submitted("exercises"), "group_id", required_scenarios
    )
    return eligible_groups.join(db.keyed("student_groups", "group_id"), "group_id")
