"""Reports on group and student progress: course completion, retakes and CVE coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Database, Source, open_database
from rangebook.operators.grading import HAS_FINAL_GRADE, VALID_MARKS, with_final_grade
from rangebook.operators.relational import (
    fan_out_join,
    skew_join,
    union_all,
    with_match_flag,
)
from rangebook.operators.scans import (
    order_by_integer,
    order_by_timestamp_with_ties,
    with_preceding_aggregates,
)
from rangebook.plans.results.gradebook import group_members
from rangebook.plans.teaching.catalogue import cve_links
from rangebook.sources.scratch import materialize

_GROUP_SCENARIO_KEY = ["group_id", "attack_scenario_id"]


def attempted_scenarios(db: Database) -> DataFrame:
    """Return the distinct (group, scenario) pairs that have at least one exercise."""
    return db.submitted("exercises").select(_GROUP_SCENARIO_KEY).dropna().distinct()


def group_course_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Return each supervised group's progress through its instructor's scenarios, in id order.

    The first unattempted scenario is either the first in the course or follows an attempted one.
    Generating only those candidates avoids joining each group to every scenario in its course.
    """
    db = open_database(spark, source)
    groups = skew_join(
        db.keyed("student_groups", "group_id", "instructor_id"),
        db.keyed("instructors", "instructor_id"),
        "instructor_id",
    )
    scenarios = db.keyed(
        "attack_scenarios", "attack_scenario_id", "instructor_id"
    ).dropna()
    courses = scenarios.groupBy("instructor_id").agg(
        F.expr("count(*) AS required"), F.expr("min(attack_scenario_id) AS candidate")
    )
    # Bitwise NOT reverses the id order, so the next id can be computed as a running maximum.
    inverted = scenarios.selectExpr("*", "~attack_scenario_id AS mirrored")
    order = order_by_integer("mirrored").cut_for_hot_keys(inverted, ["instructor_id"])
    with_next = with_preceding_aggregates(
        inverted, ["instructor_id"], order, maxima={"later": "mirrored"}
    )
    successors = with_next.selectExpr(
        "instructor_id", "attack_scenario_id", "~later AS candidate"
    )
    attempts = skew_join(attempted_scenarios(db), groups, "group_id")
    course_attempts = materialize(
        skew_join(attempts, successors, ["instructor_id", "attack_scenario_id"])
    )

    candidates = union_all(
        [course_attempts, skew_join(groups, courses, "instructor_id", "left")]
    )
    attempted_keys = course_attempts.selectExpr(
        "group_id", "attack_scenario_id AS candidate"
    )
    return (
        with_match_flag(candidates, attempted_keys, "is_done")
        .groupBy("group_id", "instructor_id")
        .agg(
            F.expr("coalesce(max(required), 0) AS required"),
            F.expr("count(attack_scenario_id) AS attempted"),
            F.expr("min(if(is_done, NULL, candidate)) AS next_scenario_id"),
        )
        .withColumn("completed", F.expr("required > 0 AND attempted = required"))
    )


def retake_improvement(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize score changes for each group and scenario with multiple graded attempts.

    An attempt's score is the final grade from its latest grade record. ``improved`` counts the
    attempts that scored higher than the previous one.
    """
    db = open_database(spark, source)
    scores = (
        with_final_grade(db.submitted("grades").where(HAS_FINAL_GRADE))
        .groupBy(F.expr("exercise_id AS id"))
        .agg(F.expr("max_by(final_grade, id) AS score"))
    )
    has_keys = "group_id IS NOT NULL AND attack_scenario_id IS NOT NULL AND start_time IS NOT NULL"
    attempts = db.table("exercises", has_keys).join(scores, "id")
    order = order_by_timestamp_with_ties("start_time", F.shiftright("id", 16), "id")
    order = order.cut_for_hot_keys(
        db.submitted("exercises").where(has_keys), _GROUP_SCENARIO_KEY
    )
    attempt_expr = "struct(start_time, id, score)"
    return (
        with_preceding_aggregates(
            attempts, _GROUP_SCENARIO_KEY, order, maxima={"previous": attempt_expr}
        )
        .groupBy(_GROUP_SCENARIO_KEY)
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr(f"min({attempt_expr}).score AS first_score"),
            F.expr(f"max({attempt_expr}).score AS last_score"),
            F.expr("max(score) AS best_score"),
            F.expr("count_if(score > previous.score) AS improved"),
        )
        .where("attempts > 1")
    )


def student_cve_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact counts of the distinct CVEs each student has practised and been graded on.

    Counts are computed per group. The group's scenario with the most CVEs contributes only its
    count; the other scenarios are expanded to CVEs and deduplicated against it. This limits
    fan-out: a popular scenario with many CVEs produces one row per group, not per (group, CVE).
    """
    db = open_database(spark, source)
    links = materialize(cve_links(db))
    cve_counts = links.groupBy("attack_scenario_id").agg(F.expr("count(*) AS cves"))
    practised = materialize(
        skew_join(_practised_scenarios(db), cve_counts, "attack_scenario_id")
    )
    largest = (
        practised.groupBy("group_id")
        .agg(F.expr("max(struct(cves, attack_scenario_id, graded)) AS top"))
        .selectExpr(
            "group_id",
            "top.attack_scenario_id AS richest",
            "top.cves AS richest_cves",
            "top.graded AS richest_graded",
        )
    )
    remaining = skew_join(practised, largest, "group_id").where(
        "attack_scenario_id <> richest"
    )
    remaining_cves = (
        fan_out_join(remaining, links, ["attack_scenario_id"])
        .groupBy("group_id", "richest", "richest_graded", "cve_id")
        .agg(F.expr("any(graded) AS graded"))
    )
    additional_counts = (
        with_match_flag(remaining_cves, links.toDF("richest", "cve_id"), "in_richest")
        .groupBy("group_id")
        .agg(
            F.expr("count_if(NOT in_richest) AS more_practised"),
            F.expr(
                "count_if(graded AND NOT (in_richest AND richest_graded)) AS more_graded"
            ),
        )
    )
    per_group = (
        largest.join(db.keyed("student_groups", "group_id"), "group_id")
        .join(additional_counts, "group_id", "left")
        .selectExpr(
            "group_id",
            "richest_cves + coalesce(more_practised, 0) AS cves_practised",
            "if(richest_graded, richest_cves, 0) + coalesce(more_graded, 0) AS cves_graded",
        )
    )
    students = skew_join(
        db.keyed("students", "student_id", "group_id"), per_group, "group_id", "left"
    )
    return students.drop("group_id").fillna(0)


def _practised_scenarios(db: Database) -> DataFrame:
    """Return attempted (group, scenario) pairs, with ``graded`` set if any exercise was graded."""
    graded_ids = (
        db.submitted("grades")
        .where(VALID_MARKS)
        .selectExpr("exercise_id AS id")
        .distinct()
    )
    exercises = db["exercises"].join(
        graded_ids.selectExpr("id", "true AS graded"), "id", "left"
    )
    return (
        exercises.groupBy(_GROUP_SCENARIO_KEY)
        .agg(F.expr("count(graded) > 0 AS graded"))
        .dropna()
    )


def approx_students_per_cve(
    spark: SparkSession, source: Source, precision: int = 13
) -> DataFrame:
    """Estimate the number of distinct students who have practised each CVE.

    Per-group HyperLogLog sketches are merged by scenario and then by CVE, which avoids joining
    individual students to either. A sketch has at most ``2 ** precision`` registers. The default
    gives a relative error of about 1.2%, and small counts are nearly exact.
    """
    db = open_database(spark, source)
    hll_union = F.hll_union_agg("students").alias("students")
    per_group = (
        group_members(db)
        .groupBy("group_id")
        .agg(F.hll_sketch_agg("student_id", precision).alias("students"))
    )
    attempts = skew_join(attempted_scenarios(db), per_group, "group_id")
    per_scenario = attempts.groupBy("attack_scenario_id").agg(hll_union)
    per_cve = (
        skew_join(cve_links(db), per_scenario, "attack_scenario_id")
        .groupBy("cve_id")
        .agg(hll_union)
    )
    return per_cve.select(
        "cve_id", F.hll_sketch_estimate("students").alias("student_estimate")
    )
