"""Reports on student results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Source, open_database
from rangebook.functions.marks import TOTAL_TYPE, mean_exceeds, rounded_mean, to_cents
from rangebook.functions.text import full_name
from rangebook.operators.ranking import with_rank
from rangebook.operators.relational import (
    relational_divide,
    skew_join,
    global_aggregates,
)
from rangebook.plans.results.gradebook import CompactGradebook, group_members
from rangebook.sources.scratch import materialize

_STUDENT_SCENARIO_COLUMNS = (
    "attack_scenario_id",
    "student_id",
    "first_name",
    "last_name",
)


def top_students(
    spark: SparkSession, source: Source, level: str = "advanced", k: int = 5
) -> DataFrame:
    """Return the top ``k`` results for a scenario level. A student can appear more than once.

    Ties are broken by ascending scenario id, then ascending student id.
    """
    gradebook = CompactGradebook(open_database(spark, source), level)
    sort_keys = [F.desc("final_scenario_grade"), "attack_scenario_id"]
    results = gradebook.results()
    ranked = results.orderBy(sort_keys).select(
        "final_scenario_grade", "attack_scenario_id"
    )
    candidates = results.join(F.broadcast(ranked.limit(k)), ranked.columns, "left_semi")
    return (
        gradebook.expand(candidates)
        .orderBy(*sort_keys, "student_id")
        .select(*_STUDENT_SCENARIO_COLUMNS, "scenario_type", "final_scenario_grade")
        .limit(k)
    )


def hard_scenario_masters(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top scorers on each hard scenario, including ties, by ascending mean grade.

    A scenario is hard if any student's mean grade on it is below the unrounded mean of the whole
    gradebook, which is weighted by group size.
    """
    gradebook = CompactGradebook(open_database(spark, source))
    results = gradebook.results().withColumn("cents", to_cents("scenario_grade"))
    scenario_stats = materialize(
        results.groupBy("attack_scenario_id").agg(
            F.expr("min(cents) AS lowest"),
            F.expr("max(final_scenario_grade) AS final_scenario_grade"),
            F.expr("sum(cents * students) AS cents"),
            F.expr("sum(if(cents IS NULL, 0, students)) AS students"),
        )
    )
    totals = global_aggregates(
        scenario_stats, cents=F.sum("cents"), students=F.sum("students")
    )
    top_grades = (
        scenario_stats.withColumn("everyone", totals)
        .where(mean_exceeds("everyone.cents", "everyone.students", "lowest", "1"))
        .select("attack_scenario_id", "final_scenario_grade")
    )
    return (
        gradebook.expand(
            skew_join(results, top_grades, top_grades.columns, "left_semi")
        )
        .orderBy(F.asc_nulls_last("scenario_grade"), "attack_scenario_id", "student_id")
        .select(*_STUDENT_SCENARIO_COLUMNS, "final_scenario_grade")
    )


def students_all_scenarios(spark: SparkSession, source: Source) -> DataFrame:
    """Return students whose group attempted every scenario, graded or not. Keeps duplicate names."""
    db = open_database(spark, source)
    scenarios = db.keyed("attack_scenarios", "attack_scenario_id")
    qualifying_groups = relational_divide(
        db.submitted("exercises"), "group_id", scenarios
    )
    members = skew_join(group_members(db), qualifying_groups, "group_id", "left_semi")
    return members.select(full_name().alias("student_full_name"))


def student_transcripts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one summary row per student, with their overall and within-group rank.

    Students without results have zero counts and a null mean and ranks.
    """
    db = open_database(spark, source)
    gradebook = CompactGradebook(db)
    per_group = (
        gradebook.group_results()
        .groupBy("group_id")
        .agg(
            F.expr("count(*) AS scenarios"),
            F.expr("count_if(scenario_level = 'advanced') AS advanced_scenarios"),
            F.sum(to_cents("final_scenario_grade")).alias("cents"),
        )
    )
    per_student = (
        gradebook.own_results()
        .groupBy("student_id")
        .agg(
            F.expr("sum(total_bonus) AS total_bonus"),
            F.sum(to_cents("(final_scenario_grade - group_result)")).alias("own_cents"),
        )
    )
    students = db.keyed("students", "student_id", "group_id").join(
        per_student, "student_id", "left"
    )
    transcripts = materialize(
        skew_join(students, per_group, "group_id", "left").select(
            "student_id",
            "group_id",
            F.expr("coalesce(scenarios, 0) AS scenarios"),
            F.expr("coalesce(advanced_scenarios, 0) AS advanced_scenarios"),
            F.expr(f"CAST(coalesce(total_bonus, 0) AS {TOTAL_TYPE}) AS total_bonus"),
            rounded_mean("cents + coalesce(own_cents, 0)", "scenarios").alias(
                "average_result"
            ),
        )
    )
    ranked = with_rank(transcripts, "average_result", "overall_rank")
    return with_rank(ranked, "average_result", "group_rank", within=["group_id"])
