"""Groups ranked by their mean final grade: overall, by month, and under alternative weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangebook.database import Database, Source, open_database
from rangebook.functions.marks import (
    EXERCISE_WEIGHT,
    mean_exceeds,
    rounded_mean,
    to_cents,
    weighted_grade,
)
from rangebook.functions.periods import month_start
from rangebook.functions.text import full_name
from rangebook.operators.grading import (
    HAS_FINAL_GRADE,
    exercise_totals,
    graded_exercises,
    roll_up_totals,
    valid_grades,
)
from rangebook.operators.ranking import with_dense_rank
from rangebook.operators.relational import skew_join, global_aggregates
from rangebook.sources.scratch import materialize


def group_totals(db: Database, grades: DataFrame) -> DataFrame:
    """Aggregate ``grades`` for each existing group with at least one grade."""
    totals = roll_up_totals(graded_exercises(db, grades), "group_id")
    return _filter_existing_groups(db, totals)


def rank_groups(totals: DataFrame) -> DataFrame:
    """Build the leaderboard from ``group_totals`` output. The input is read twice."""
    means = totals.select(
        "group_id",
        F.expr("grades AS exercises_completed"),
        rounded_mean("cents", "finals").alias("average_grade"),
    )
    return with_dense_rank(means, "average_grade")


def _filter_existing_groups(db: Database, rows: DataFrame) -> DataFrame:
    return rows.join(db.keyed("student_groups", "group_id"), "group_id")


def group_leaderboard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each graded group with its grade count, mean final grade and dense rank.

    An exercise graded twice counts twice. Groups whose grades all lack a report mark have a null
    mean, which ranks first.
    """
    db = open_database(spark, source)
    return rank_groups(materialize(group_totals(db, valid_grades(db))))


def top_instructor_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Filter to supervised groups whose unrounded mean exceeds the overall mean, then rank them.

    The overall mean also includes grades with no matching exercise, group or instructor.
    """
    db = open_database(spark, source)
    per_exercise = exercise_totals(valid_grades(db, HAS_FINAL_GRADE))
    exercises = db.keyed("exercises", "exercise_id", "group_id")
    totals = materialize(
        roll_up_totals(per_exercise.join(exercises, "exercise_id", "left"), "group_id")
    )
    above_mean = totals.withColumn(
        "everyone",
        global_aggregates(totals, cents=F.sum("cents"), finals=F.sum("finals")),
    ).where(mean_exceeds("cents", "finals", "everyone.cents", "everyone.finals"))
    supervised = above_mean.join(
        db.keyed("student_groups", "group_id", "instructor_id"), "group_id"
    )
    instructors = db.keyed("instructors", "instructor_id", "first_name", "last_name")
    with_instructor = skew_join(supervised, instructors, "instructor_id").select(
        full_name().alias("instructor_full_name"),
        "group_id",
        rounded_mean("cents", "finals").alias("average_grades"),
    )
    return with_dense_rank(with_instructor, "average_grades")


def reweighted_leaderboard(
    spark: SparkSession, source: Source, weights: Sequence[int] = (50, 60, 70)
) -> DataFrame:
    """Recompute the leaderboard for each exercise mark weight in ``weights``, given in percent.

    ``rank_gain`` is how many places a group would rise from its rank under the standard weight.
    All weights are aggregated as separate columns in a single pass over the grades.
    """
    if not weights or not all(isinstance(w, int) and 0 <= w <= 100 for w in weights):
        raise ValueError("Weights must be whole percentages from 0 to 100")
    db = open_database(spark, source)
    all_weights = sorted({*weights, EXERCISE_WEIGHT})
    final_grades = db.table("grades", HAS_FINAL_GRADE).withColumns(
        {f"final_{w}": weighted_grade(w) for w in all_weights}
    )
    per_exercise = final_grades.groupBy("exercise_id").agg(
        F.expr("count(*) AS finals"),
        *(F.sum(to_cents(f"final_{w}")).alias(f"cents_{w}") for w in all_weights),
    )
    per_group = (
        per_exercise.join(
            db.keyed("exercises", "exercise_id", "group_id"), "exercise_id"
        )
        .groupBy("group_id")
        .agg(
            *(
                rounded_mean(f"sum(cents_{w})", "sum(finals)").alias(f"mean_{w}")
                for w in all_weights
            )
        )
    )
    stack_args = ", ".join(f"{w}, mean_{w}" for w in all_weights)
    means = materialize(_filter_existing_groups(db, per_group)).selectExpr(
        f"stack({len(all_weights)}, {stack_args}) AS (exercise_weight, average_grade)",
        "group_id",
    )
    baseline_rank = F.expr(f"max(if(exercise_weight = {EXERCISE_WEIGHT}, rank, NULL))")
    return (
        with_dense_rank(means, "average_grade", within=["exercise_weight"])
        .withColumn(
            "rank_gain",
            baseline_rank.over(Window.partitionBy("group_id")) - F.col("rank"),
        )
        .where(F.col("exercise_weight").isin(*weights))
        .select("exercise_weight", "group_id", "average_grade", "rank", "rank_gain")
    )


def monthly_leaderboard(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cumulative leaderboard and rank changes for each month with a final grade.

    A grade belongs to the month in which its exercise started. A group appears from its first
    graded month on, with inactive months forward-filled. Window partitions hold one row per month.
    """
    db = open_database(spark, source)
    graded = graded_exercises(db, valid_grades(db, HAS_FINAL_GRADE)).where(
        "start_time IS NOT NULL"
    )
    with_month = graded.withColumn("month_start", month_start("start_time"))
    monthly = materialize(
        _filter_existing_groups(
            db, roll_up_totals(with_month, "group_id", "month_start")
        )
    )

    group_window = Window.partitionBy("group_id").orderBy("month_start")
    running_totals = monthly.select(
        "group_id",
        "month_start",
        F.lead("month_start").over(group_window).alias("next_graded"),
        F.sum("finals").over(group_window).alias("grade_count"),
        F.sum("cents").over(group_window).alias("cents"),
    )
    standings = running_totals.withColumn(
        "months", monthly.agg(F.collect_set("month_start")).scalar()
    )
    months_to_fill = (
        "filter(months, m -> m >= month_start AND (m < next_graded) IS NOT FALSE)"
    )
    forward_filled = standings.select(
        F.expr(f"explode({months_to_fill}) AS month_start"),
        "group_id",
        "grade_count",
        rounded_mean("cents", "grade_count").alias("average_grade"),
    )
    ranked = with_dense_rank(forward_filled, "average_grade", within=["month_start"])
    return ranked.withColumn(
        "rank_gain", F.lag("rank").over(group_window) - F.col("rank")
    )
