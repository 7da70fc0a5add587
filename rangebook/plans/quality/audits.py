"""Audits of business rules that the declared constraints do not enforce."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Source, open_database
from rangebook.functions.text import normalize_name
from rangebook.operators.relational import skew_join, union_all, with_match_flag
from rangebook.plans.teaching.catalogue import vm_links
from rangebook.sources.scratch import materialize


def audit_report_grade_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Find exercises that do not have exactly one report and exactly one grade."""
    db = open_database(spark, source)
    exercises = db.keyed("exercises", "exercise_id", "group_id")
    for table, count_col in (("reports", "report_count"), ("grades", "grade_count")):
        counts = (
            db[table].groupBy("exercise_id").agg(F.expr(f"count(*) AS {count_col}"))
        )
        exercises = exercises.join(counts, "exercise_id", "left").fillna(0, [count_col])
    return exercises.where("report_count <> 1 OR grade_count <> 1")


def audit_group_membership(spark: SparkSession, source: Source) -> DataFrame:
    """Find reports and bonus claims from students outside the group that ran the exercise.

    Rows with a null group id on either side are also reported.
    """
    db = open_database(spark, source)
    submissions = union_all(
        db[table].selectExpr(
            f"'{table}' AS table_name",
            "id AS row_id",
            f"{student_col} AS student_id",
            "exercise_id",
        )
        for table, student_col in (
            ("reports", "submitted_by"),
            ("bonus_grades", "student_id"),
        )
    )
    students = db.keyed("students", "student_id", "group_id AS student_group_id")
    exercises = db.keyed("exercises", "exercise_id", "group_id AS exercise_group_id")
    joined = skew_join(
        skew_join(submissions, students, "student_id"), exercises, "exercise_id"
    )
    return joined.where("(student_group_id = exercise_group_id) IS NOT TRUE")


def audit_grade_report_match(spark: SparkSession, source: Source) -> DataFrame:
    """Find reports that are inconsistent with their grades, with one row per report and problem.

    ``other_exercise``: a grade referencing the report is for another exercise. ``status_behind``:
    the report has a grade but is still open. ``no_grade``: it is marked graded but has no grade.
    """
    db = open_database(spark, source)
    grade_counts = (
        db["grades"]
        .groupBy("report_id", F.expr("exercise_id AS graded_exercise"))
        .agg(F.expr("count(*) AS grades"))
    )
    reports = db.keyed("reports", "report_id", "exercise_id", "status")
    per_report = (
        skew_join(grade_counts, reports.drop("status"), "report_id")
        .groupBy("report_id")
        .agg(
            F.expr("sum(grades) AS grades"),
            F.expr("sum(if(graded_exercise <> exercise_id, grades, 0)) AS astray"),
        )
    )
    problems_expr = """stack(3,
        'other_exercise', astray, astray > 0,
        'status_behind', grades, grades > 0 AND status IN ('submitted', 'under_review'),
        'no_grade', 0L, grades IS NULL AND status = 'graded'
    ) AS (problem, grade_count, applies)"""
    flagged = reports.join(per_report, "report_id", "left").selectExpr(
        "report_id", problems_expr
    )
    return flagged.where("applies").drop("applies")


def audit_exercise_vms(spark: SparkSession, source: Source) -> DataFrame:
    """Find exercises run on a VM that is not linked to their scenario.

    ``linked_vms`` counts the VMs linked to the scenario, and ``same_lab`` indicates whether any of
    them is in the same lab as the VM that was used.
    """
    db = open_database(spark, source)
    links = materialize(vm_links(db))
    counts = links.groupBy("attack_scenario_id").agg(F.expr("count(*) AS linked_vms"))
    scenarios = db.keyed("attack_scenarios", "attack_scenario_id")
    exercises = db.keyed("exercises", "exercise_id", "attack_scenario_id", "vm_id")
    unmatched = skew_join(
        exercises, links, ["attack_scenario_id", "vm_id"], "left_anti"
    )
    unmatched = skew_join(unmatched, db.keyed("vms", "vm_id", "lab_id"), "vm_id")
    unmatched = skew_join(
        unmatched,
        scenarios.join(counts, "attack_scenario_id", "left").fillna(0),
        "attack_scenario_id",
    )
    labs = links.select("attack_scenario_id", "lab_id").distinct()
    return with_match_flag(unmatched, labs, "same_lab").drop("lab_id")


def duplicate_students(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate students by birth date, first and last name, ignoring case and padding."""
    match_keys = ["first", "last", "date_birth"]
    students = (
        open_database(spark, source)["students"]
        .withColumns(
            {"first": normalize_name("first_name"), "last": normalize_name("last_name")}
        )
        .dropna(subset=match_keys)
    )
    duplicates = (
        students.groupBy(match_keys)
        .agg(
            F.expr("min(id) AS first_id"),
            F.expr("count(*) AS registrations"),
            F.expr("count(DISTINCT group_id) AS group_count"),
        )
        .where("registrations > 1")
    )
    return skew_join(students, duplicates, match_keys).selectExpr(
        "id AS student_id", "first_id", "registrations", "group_count"
    )
