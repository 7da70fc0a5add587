"""Estimates of scenario and group effects on results, and forecasts based on them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Source, open_database
from rangebook.functions.periods import IS_VALID_PERIOD
from rangebook.model import MARK_BOUNDS
from rangebook.operators.effects import fit_effects
from rangebook.operators.grading import HAS_FINAL_GRADE, scenario_budgets, valid_grades
from rangebook.operators.relational import skew_join
from rangebook.sources.scratch import materialize

# By default, models are trained on exercises that start before this date.
TRAINING_END = date(2026, 5, 1)

_SCENARIO_FACTOR = ("attack_scenario_id",)
_GROUP_FACTOR = ("group_id",)
_GROUP_CATEGORY_FACTOR = ("group_id", "type")


def starts_before(day: date) -> str:
    """Return a SQL predicate for exercises that start before ``day``."""
    return f"start_time < TIMESTAMP_NTZ '{day.isoformat()}'"


def scenario_difficulty(
    spark: SparkSession, source: Source, sweeps: int = 10
) -> DataFrame:
    """Return each scenario's mean final grade, both raw and adjusted for group effects.

    The lower ``adjusted_mean`` is, the harder the scenario.
    """
    db = open_database(spark, source)
    exercises = db.keyed("exercises", "exercise_id", *_GROUP_FACTOR, *_SCENARIO_FACTOR)
    exercises = skew_join(
        exercises, db.keyed("student_groups", *_GROUP_FACTOR), _GROUP_FACTOR
    )
    exercises = skew_join(
        exercises, db.keyed("attack_scenarios", *_SCENARIO_FACTOR), _SCENARIO_FACTOR
    )
    final_grades = skew_join(
        valid_grades(db, HAS_FINAL_GRADE), exercises, "exercise_id"
    )
    model = fit_effects(
        final_grades, F.col("final_grade"), [_SCENARIO_FACTOR, _GROUP_FACTOR], sweeps
    )
    return model.effects[_SCENARIO_FACTOR].select(
        *_SCENARIO_FACTOR,
        F.expr("n AS grade_count"),
        F.expr("total / n AS raw_mean"),
        (F.col("effect") + model.mean).alias("adjusted_mean"),
    )


def predict_early_finish(
    spark: SparkSession, source: Source, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict the probability that each exercise from ``training_end`` onward finishes early.

    The prediction is the early finish rate before that date, adjusted for scenario and group
    effects, and is returned with the actual outcome. Early means under the scenario's time budget;
    exercises on scenarios without a budget are excluded.
    """
    db = open_database(spark, source)
    exercises = skew_join(
        db.table("exercises", IS_VALID_PERIOD),
        scenario_budgets(db).dropna(),
        _SCENARIO_FACTOR,
    )
    labelled = materialize(
        exercises.selectExpr(
            "id AS exercise_id",
            *_GROUP_FACTOR,
            *_SCENARIO_FACTOR,
            "end_time - start_time < budget AS early",
            f"{starts_before(training_end)} AS is_past",
        )
    )
    label = F.expr("CAST(early AS int)")
    model = fit_effects(
        labelled.where("is_past"),
        label,
        [_SCENARIO_FACTOR, _GROUP_FACTOR],
        2,
        default=0.5,
    )
    return model.with_prediction(labelled.where("NOT is_past"), "chance").selectExpr(
        "exercise_id", "early", "least(greatest(chance, 0), 1) AS probability"
    )


def predict_final_grade(
    spark: SparkSession, source: Source, training_end: date = TRAINING_END
) -> DataFrame:
    """Return predicted and actual final grades for exercises from ``training_end`` onward.

    The prediction is the mean grade before that date, adjusted for scenario difficulty, group
    strength, and the interaction between group and scenario category.
    """
    db = open_database(spark, source)
    exercises = db.table("exercises", "start_time IS NOT NULL").selectExpr(
        "id AS exercise_id",
        *_GROUP_FACTOR,
        *_SCENARIO_FACTOR,
        f"{starts_before(training_end)} AS is_past",
    )
    categories = db.keyed("attack_scenarios", *_SCENARIO_FACTOR, "type")
    exercises = skew_join(exercises, categories, _SCENARIO_FACTOR, "left")
    grades = valid_grades(db, HAS_FINAL_GRADE).selectExpr(
        "id AS grade_id", "exercise_id", "final_grade"
    )
    final_grades = materialize(skew_join(grades, exercises, "exercise_id"))
    min_grade, max_grade = MARK_BOUNDS
    model = fit_effects(
        final_grades.where("is_past"),
        F.col("final_grade"),
        [_SCENARIO_FACTOR, _GROUP_FACTOR, _GROUP_CATEGORY_FACTOR],
        sweeps=2,
        default=(min_grade + max_grade) / 2,
    )
    return model.with_prediction(
        final_grades.where("NOT is_past"), "forecast"
    ).selectExpr(
        "grade_id",
        "final_grade",
        f"least(greatest(forecast, {min_grade}), {max_grade}) AS predicted_grade",
    )
