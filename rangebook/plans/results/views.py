"""Spark SQL access to the tables and both reporting views through temporary views."""

from pyspark.sql import DataFrame, SparkSession

from rangebook.database import Database, Source, open_database
from rangebook.model import TABLES
from rangebook.operators.grading import valid_grades
from rangebook.plans.results.gradebook import student_scenario_final_grades
from rangebook.plans.results.leaderboards import group_totals, rank_groups

# In SQL, link tables also expose id_asset under an alias specific to the asset type.
_ASSET_ALIASES = {"attack_scenario_cves": "id_cve", "attack_scenario_vms": "id_vm"}

_RESULTS_BY_GROUP_SQL = """
    WITH per_student AS (
        SELECT student_id, max(final_scenario_grade) AS best, min(final_scenario_grade) AS worst
        FROM student_scenario_final_grades
        GROUP BY student_id
    ),
    per_group AS (
        SELECT group_id, count(*) AS graded, max(best) AS best_result, min(worst) AS worst_result
        FROM per_student JOIN {students} USING (student_id)
        GROUP BY group_id
    )
    SELECT group_id, rank, average_grade, coalesce(graded, 0) AS graded_students,
           best_result, worst_result
    FROM group_leaderboard LEFT JOIN per_group USING (group_id)
"""


def register_views(db: Database) -> None:
    """Register ``student_scenario_final_grades`` and ``group_leaderboard`` as temporary views.

    The views are not materialized. Calling this again replaces them.
    """
    gradebook = student_scenario_final_grades(db.spark, db)
    gradebook.createOrReplaceTempView("student_scenario_final_grades")
    rank_groups(group_totals(db, valid_grades(db))).createOrReplaceTempView(
        "group_leaderboard"
    )


def register_tables(db: Database) -> None:
    """Register the 14 tables as temporary views, with ``groups`` aliasing ``student_groups``."""
    for name in TABLES:
        aliases = (
            [f"id_asset AS {_ASSET_ALIASES[name]}"] if name in _ASSET_ALIASES else []
        )
        db[name].selectExpr("*", *aliases).createOrReplaceTempView(name)
    db["student_groups"].createOrReplaceTempView("groups")


def sql(spark: SparkSession, source: Source, query: str) -> DataFrame:
    """Run a Spark SQL query over the 14 tables and both views."""
    db = open_database(spark, source)
    register_tables(db)
    register_views(db)
    return spark.sql(query)


def named_views(spark: SparkSession, source: Source) -> DataFrame:
    """Register both views and query them for each group's rank and summary of student results."""
    db = open_database(spark, source)
    register_views(db)
    return spark.sql(
        _RESULTS_BY_GROUP_SQL, students=db.keyed("students", "student_id", "group_id")
    )
