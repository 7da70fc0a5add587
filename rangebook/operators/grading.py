"""Grading rules: the weighted final grade and the early-finish bonus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.functions.literals import read_text
from rangebook.functions.marks import to_cents, weighted_grade
from rangebook.functions.periods import IS_VALID_PERIOD
from rangebook.model import BONUS_BOUNDS, DURATION, MARK, MARK_BOUNDS, TEXT
from rangebook.operators.relational import skew_join, with_match_flag
from rangebook.operators.verdicts import reject

EARLY_FINISH_BONUS = 1

_IN_MARK_RANGE = "BETWEEN {} AND {}".format(*MARK_BOUNDS)

# SQL predicate: an exercise, joined to ``scenario_budgets``, finished under its time budget.
IS_EARLY = f"{IS_VALID_PERIOD} AND end_time - start_time < budget"

# SQL predicates on grades. A null report mark is valid but produces no final grade.
HAS_FINAL_GRADE = f"exercise_grade {_IN_MARK_RANGE} AND report_grade {_IN_MARK_RANGE}"
VALID_MARKS = f"exercise_grade {_IN_MARK_RANGE} AND (report_grade {_IN_MARK_RANGE} OR report_grade IS NULL)"


def with_final_grade(grades: DataFrame) -> DataFrame:
    """Compute ``final_grade`` from the two marks, overwriting any existing value."""
    return grades.withColumn("final_grade", weighted_grade())


def valid_grades(db: Database, predicate: str = VALID_MARKS) -> DataFrame:
    """Return the grades that satisfy ``predicate``, with ``final_grade`` computed."""
    return with_final_grade(db.table("grades", predicate))


def exercise_totals(grades: DataFrame) -> DataFrame:
    """Count ``grades`` and non-null ``finals`` per exercise, and sum final grades in ``cents``.

    Every mean in the library is derived from these totals, so grades are aggregated before joins.
    """
    return grades.groupBy("exercise_id").agg(
        F.expr("count(*) AS grades"),
        F.expr("count(final_grade) AS finals"),
        F.sum(to_cents("final_grade")).alias("cents"),
    )


def graded_exercises(db: Database, grades: DataFrame) -> DataFrame:
    """Return the exercises that appear in ``grades``, joined to their ``exercise_totals``."""
    exercises = db["exercises"].withColumnRenamed("id", "exercise_id")
    return exercises.join(exercise_totals(grades), "exercise_id")


def roll_up_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up ``exercise_totals`` to the grain of ``keys``."""
    sums = (F.expr(f"sum({name}) AS {name}") for name in ("grades", "finals", "cents"))
    return totals.groupBy(*keys).agg(*sums)


def scenario_budgets(db: Database, *extra_cols: str) -> DataFrame:
    """Return each ``attack_scenario_id`` with its time ``budget`` (null if unparseable)."""
    scenarios = db["attack_scenarios"]
    is_text = dict(scenarios.dtypes)["needed_time"] == TEXT
    budget = read_text("needed_time", DURATION) if is_text else F.col("needed_time")
    with_budget = scenarios.withColumn("budget", budget)
    return with_budget.selectExpr("id AS attack_scenario_id", "budget", *extra_cols)


def early_exercises(db: Database) -> DataFrame:
    """Return ``exercise_id`` and ``group_id`` for exercises strictly under their time budget."""
    with_budget = skew_join(
        db.table("exercises", IS_VALID_PERIOD),
        scenario_budgets(db),
        "attack_scenario_id",
    )
    return with_budget.where(IS_EARLY).selectExpr("id AS exercise_id", "group_id")


def can_add_early_bonus(bonus_col: str) -> str:
    """Build a SQL predicate that checks a bonus stays in range after the early-finish point."""
    min_bonus, max_bonus = BONUS_BOUNDS
    return f"{bonus_col} BETWEEN {min_bonus - EARLY_FINISH_BONUS} AND {max_bonus - EARLY_FINISH_BONUS}"


def add_early_bonus(claims: DataFrame, is_early: str) -> DataFrame:
    """Increment ``bonus_grade`` or reject the claim, keeping the original in ``claimed_bonus``.

    A claim at the maximum is rejected as ``max_reached``. Any other ineligible claim is rejected
    as ``not_early``, including a null or above-maximum claim on an early exercise. The new value
    is range-checked by the constraints, which run after this rule.
    """
    max_bonus = BONUS_BOUNDS[1]
    is_eligible = f"({is_early} AND bonus_grade < {max_bonus}) IS TRUE"
    rules = [
        ("max_reached", f"bonus_grade = {max_bonus}"),
        ("not_early", f"NOT ({is_eligible})"),
    ]
    new_bonus = (
        f"CAST(bonus_grade + if({is_eligible}, {EARLY_FINISH_BONUS}, 0) AS {MARK})"
    )
    return reject(claims, rules).withColumns(
        {"claimed_bonus": F.expr("bonus_grade"), "bonus_grade": F.expr(new_bonus)}
    )


def apply_bonus_rule(db: Database, claims: DataFrame) -> DataFrame:
    """Validate bonus claims against their exercise's time budget; see ``add_early_bonus``."""
    flagged = with_match_flag(
        claims, early_exercises(db).select("exercise_id"), "_early"
    )
    return add_early_bonus(flagged, "_early").drop("_early")


def possible_bonuses(db: Database) -> DataFrame:
    """Return bonuses that apply if the exercise was early, with the point in ``bonus_grade``.

    ``is_awarded`` flags bonuses that received the point at write time; these always apply.
    """
    is_awarded = "claimed_bonus IS NOT NULL"
    return db.table(
        "bonus_grades", f"{is_awarded} OR {can_add_early_bonus('bonus_grade')}"
    ).selectExpr(
        "student_id",
        "exercise_id",
        f"bonus_grade + if({is_awarded}, 0, {EARLY_FINISH_BONUS}) AS bonus_grade",
        f"{is_awarded} AS is_awarded",
    )


def awarded_bonuses(db: Database) -> DataFrame:
    """Return awarded bonuses, adding the early-finish point unless it was added at write time."""
    if db.validated:
        return db["bonus_grades"]
    claims = db.table(
        "bonus_grades",
        f"claimed_bonus IS NULL AND {can_add_early_bonus('bonus_grade')}",
    )
    early_claims = skew_join(claims, early_exercises(db), "exercise_id", "left_semi")
    already_awarded = db.table("bonus_grades", "claimed_bonus IS NOT NULL")
    return (
        add_early_bonus(early_claims, "true")
        .drop("reason")
        .unionByName(already_awarded)
    )
