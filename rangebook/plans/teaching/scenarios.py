"""Grade and duration statistics for scenarios."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Source, open_database
from rangebook.functions.marks import from_cents, rounded_mean, to_cents
from rangebook.functions.periods import IS_VALID_PERIOD, length, whole_seconds
from rangebook.operators.grading import HAS_FINAL_GRADE, scenario_budgets, valid_grades
from rangebook.operators.ranking import lower_median
from rangebook.operators.relational import skew_join
from rangebook.operators.scans import Order
from rangebook.plans.teaching.catalogue import classified_scenarios
from rangebook.sources.scratch import materialize

_CATEGORY_COLUMNS = ["scenario_level", "scenario_type"]


def grade_summary_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count, mean and exact median of final grades by scenario level and type.

    Subtotal and grand total rows use ``all`` in place of a level or type. The cube is computed
    over pre-aggregated counts per grade value and distinct groups, not individual grade rows.
    """
    db = open_database(spark, source)
    exercises = skew_join(
        db.keyed("exercises", "exercise_id", "group_id", "attack_scenario_id"),
        classified_scenarios(db),
        "attack_scenario_id",
    )
    final_grades = materialize(
        skew_join(valid_grades(db, HAS_FINAL_GRADE), exercises, "exercise_id").select(
            *_CATEGORY_COLUMNS, "group_id", to_cents("final_grade").alias("cents")
        )
    )
    counts = (
        _with_subtotals(final_grades.groupBy(*_CATEGORY_COLUMNS, "cents").count())
        .groupBy(*_CATEGORY_COLUMNS, "cents")
        .agg(F.expr("sum(count) AS count"))
    )
    means = counts.groupBy(_CATEGORY_COLUMNS).agg(
        F.expr("sum(count) AS grade_count"),
        rounded_mean("sum(cents * count)", "sum(count)").alias("average_grade"),
    )
    group_counts = (
        _with_subtotals(final_grades.select(*_CATEGORY_COLUMNS, "group_id").distinct())
        .groupBy(_CATEGORY_COLUMNS)
        .agg(F.expr("count(DISTINCT group_id) AS group_count"))
    )
    medians = lower_median(counts, _CATEGORY_COLUMNS, "cents", Order(["cents"]))
    median = from_cents("cents").alias("median_grade")
    summary = means.join(group_counts, _CATEGORY_COLUMNS).join(
        medians, _CATEGORY_COLUMNS
    )
    return summary.select(
        *_CATEGORY_COLUMNS, "grade_count", "group_count", "average_grade", median
    )


def _with_subtotals(rows: DataFrame) -> DataFrame:
    for column in _CATEGORY_COLUMNS:
        rows = rows.withColumn(column, F.expr(f"explode(array({column}, 'all'))"))
    return rows


def scenario_time_budgets(spark: SparkSession, source: Source) -> DataFrame:
    """Return each scenario's median duration and attempt counts under, on and over its budget.

    The three counts are null if the budget cannot be parsed. The median is null with no attempts.
    """
    db = open_database(spark, source)
    keys = ["attack_scenario_id"]
    attempts = db.table(
        "exercises", f"{IS_VALID_PERIOD} AND attack_scenario_id IS NOT NULL"
    )
    # Budgets are whole seconds, so one-second buckets with an exact-match count lose no accuracy.
    counts = materialize(
        attempts.withColumns({"length": length(), "seconds": whole_seconds(length())})
        .groupBy(*keys, "seconds")
        .agg(
            F.expr("count(*) AS count"),
            F.expr("count_if(length = seconds * INTERVAL 1 SECOND) AS exact"),
        )
    )
    budgets = scenario_budgets(db).select(
        *keys, whole_seconds(F.expr("budget")).alias("budget_seconds")
    )
    budget_stats = (
        skew_join(counts, budgets, keys)
        .groupBy(keys)
        .agg(
            F.expr("sum(count) AS attempts"),
            F.expr("sum(if(seconds < budget_seconds, count, 0)) AS early"),
            F.expr("sum(if(seconds = budget_seconds, exact, 0)) AS on_budget"),
        )
    )
    order = Order(["seconds"], [F.shiftright("seconds", 12)]).cut_for_hot_keys(
        counts, keys
    )
    medians = lower_median(counts, keys, "seconds", order)
    return (
        budgets.join(budget_stats, keys, "left")
        .join(medians, keys, "left")
        .fillna(0, ["attempts", "early", "on_budget"])
        .selectExpr(
            *keys,
            "budget_seconds",
            "attempts",
            "nvl2(budget_seconds, early, NULL) AS early",
            "nvl2(budget_seconds, on_budget, NULL) AS on_budget",
            "nvl2(budget_seconds, attempts - early - on_budget, NULL) AS overrun",
            "seconds AS median_seconds",
        )
    )


def approx_duration_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 2000
) -> DataFrame:
    """Return approximate p50, p90 and p99 exercise durations by scenario level and type.

    Each value is an observed duration in whole seconds, with a relative rank error of at most
    ``1 / accuracy``. The aggregation shuffles mergeable summaries rather than individual rows.
    """
    db = open_database(spark, source)
    attempts = skew_join(
        db.table("exercises", IS_VALID_PERIOD),
        classified_scenarios(db),
        "attack_scenario_id",
    )
    percentiles = F.percentile_approx(
        whole_seconds(length()), [0.5, 0.9, 0.99], accuracy
    )
    return (
        attempts.groupBy(_CATEGORY_COLUMNS)
        .agg(F.expr("count(*) AS attempts"), percentiles.alias("seconds"))
        .selectExpr(
            *_CATEGORY_COLUMNS,
            "attempts",
            "seconds[0] AS p50_seconds",
            "seconds[1] AS p90_seconds",
            "seconds[2] AS p99_seconds",
        )
    )
