"""The gradebook: each student's result on each scenario that their group was graded on.

A result is defined over the join of the group's grades with the student's own bonuses on the same
exercise. Two grades on an exercise therefore double a bonus, and two bonuses double the weight of
a grade. This many-to-many join is never computed. Instead, a group's grades are aggregated once
per scenario, and each student with bonuses gets an adjustment to those totals. This avoids fanning
out a group's exercises to all of its members.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Database, Source, open_database
from rangebook.functions.marks import (
    TOTAL_TYPE,
    clamp_to_mark,
    from_cents,
    rounded_mean,
    to_cents,
)
from rangebook.model import LEVELS
from rangebook.operators.grading import (
    IS_EARLY,
    graded_exercises,
    possible_bonuses,
    scenario_budgets,
    valid_grades,
)
from rangebook.operators.relational import (
    fan_out_join,
    skew_join,
    salts_per_key,
    union_all,
    with_salt_count,
)
from rangebook.operators.sieve import Sieve
from rangebook.operators.skew import salt
from rangebook.session import should_prefilter
from rangebook.sources.scratch import materialize

_GROUP_SCENARIO_KEY = ["group_id", "attack_scenario_id"]
_CATEGORY_COLUMNS = ["scenario_type", "scenario_level"]
_SUM_COLUMNS = ["finals", "cents", "bonus_cents"]
_RECIPIENT_JOIN_KEYS = ["group_id", "to_all", "to_student"]


def student_scenario_final_grades(spark: SparkSession, source: Source) -> DataFrame:
    """Return each student's mean grade, bonus total and final result per scenario, sorted by name.

    The final result is the mean plus the bonus, clamped to 0..20. It is 0 if none of the scenario's
    grades has a report mark. The plan materializes nothing, and only the sort shuffles all rows.
    """
    db = open_database(spark, source)
    return sort_by_name(expand_to_students(db, tallies_of(db)))


def sort_by_name(results: DataFrame) -> DataFrame:
    """Drop ``group_id`` from ``expand_to_students`` output and sort by name to match the view."""
    name_order = [F.asc_nulls_last("first_name"), F.asc_nulls_last("last_name")]
    # Include the ids in the sort key so that a common name does not skew one range partition.
    return results.drop("group_id").orderBy(
        *name_order, "student_id", "attack_scenario_id"
    )


def expand_to_students(db: Database, aggregates: DataFrame) -> DataFrame:
    """Expand aggregates from ``tallies_of`` into per-student results, including ``group_id``."""
    # Salt large groups by student. Group totals are replicated to every salt bucket, and student
    # adjustments go only to that student's bucket, so each result is complete in one partition.
    salts = salts_per_key(db.submitted("students"), ["group_id"])
    student_salt = salt("student_id", salts=F.col("_salts"))
    all_salts = F.sequence(F.lit(0), F.col("_salts") - 1)
    target_salts = F.when(F.col("student_id").isNull(), all_salts).otherwise(
        F.array(student_salt)
    )
    aggregates = with_salt_count(aggregates, salts).withColumn(
        "slice", F.explode(target_salts)
    )
    members = with_salt_count(group_members(db), salts).withColumn(
        "slice", student_salt
    )
    grouping_cols = [
        "group_id",
        "attack_scenario_id",
        "student_id",
        "first_name",
        "last_name",
        *_CATEGORY_COLUMNS,
    ]
    return (
        aggregates.withColumnRenamed("student_id", "only_for")
        .join(members.hint("shuffle_hash"), ["group_id", "slice"])
        .where("only_for IS NULL OR only_for = student_id")
        .groupBy("slice", *grouping_cols)
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .select(*grouping_cols, *_result_columns("cents", "finals"))
    )


def group_members(db: Database) -> DataFrame:
    """Return students who belong to an existing group."""
    students = db.keyed("students", "student_id", "group_id", "first_name", "last_name")
    return skew_join(
        students, db.keyed("student_groups", "group_id"), "group_id", "left_semi"
    )


class CompactGradebook:
    """The gradebook before expansion to per-student rows, optionally filtered to one ``level``.

    All members of a group who have no bonus on a scenario share one row, so the row count does not
    depend on group size. Reports aggregate this representation and ``expand`` only the rows that
    they return.
    """

    def __init__(self, db: Database, level: str | None = None):
        self._members = group_members(db)
        keys = ["group_id", "student_id"]
        member_counts = self._members.groupingSets([keys, ["group_id"]], *keys).count()
        member_counts = _with_recipient_keys(member_counts, "student_id").selectExpr(
            *_RECIPIENT_JOIN_KEYS, "count AS students"
        )
        joined = skew_join(
            _with_recipient_keys(tallies_of(db, level), "student_id"),
            member_counts,
            _RECIPIENT_JOIN_KEYS,
        )
        self._tallies = materialize(joined.drop("to_all", "to_student", "exercises"))
        self._totals = self._tallies.where("student_id IS NULL")
        self._corrections = self._tallies.where("student_id IS NOT NULL")

    def group_results(self) -> DataFrame:
        """Return the no-bonus result per group and scenario, and how many ``students`` share it."""
        totals = (
            F.expr(f"sum(if(student_id IS NULL, {name}, 0)) AS {name}")
            for name in _SUM_COLUMNS
        )
        return (
            self._tallies.groupBy(*_GROUP_SCENARIO_KEY, *_CATEGORY_COLUMNS)
            .agg(
                F.expr("sum(if(student_id IS NULL, students, -1)) AS students"), *totals
            )
            .select(
                *_GROUP_SCENARIO_KEY,
                *_CATEGORY_COLUMNS,
                "students",
                *_result_columns("cents", "finals"),
            )
        )

    def own_results(self) -> DataFrame:
        """Return bonus-adjusted student results, each with the ``group_result`` it overrides."""
        totals = self._totals.selectExpr(
            *_GROUP_SCENARIO_KEY, "cents AS group_cents", "finals AS group_finals"
        )
        return skew_join(self._corrections, totals, _GROUP_SCENARIO_KEY).select(
            *_GROUP_SCENARIO_KEY,
            *_CATEGORY_COLUMNS,
            "student_id",
            "students",
            *_result_columns("group_cents + cents", "group_finals + finals"),
            clamp_to_mark(rounded_mean("group_cents", "group_finals")).alias(
                "group_result"
            ),
        )

    def results(self) -> DataFrame:
        """Union the group and individual results that apply to at least one student."""
        return union_all(
            [self.group_results().where("students > 0"), self.own_results()]
        )

    def expand(self, selected: DataFrame) -> DataFrame:
        """Expand a subset of ``results`` into per-student gradebook rows with student names."""
        group_rows = selected.where("student_id IS NULL").drop("student_id")
        expanded = fan_out_join(group_rows, self._members, ["group_id"])
        without_bonus = expanded.join(
            self._corrections, ["student_id", "attack_scenario_id"], "left_anti"
        )
        with_bonus = selected.where("student_id IS NOT NULL")
        return without_bonus.unionByName(
            skew_join(with_bonus, self._members, ["student_id", "group_id"])
        )


def _with_recipient_keys(rows: DataFrame, student_col: str) -> DataFrame:
    """Add null-safe ``_RECIPIENT_JOIN_KEYS``. A null in ``student_col`` means the whole group."""
    return rows.selectExpr(
        "*",
        f"{student_col} IS NULL AS to_all",
        f"coalesce({student_col}, 0) AS to_student",
    )


def tallies_of(db: Database, level: str | None = None) -> DataFrame:
    """Aggregate grade totals and per-student bonus adjustments by group and scenario.

    Rows with a null ``student_id`` hold the group totals. Group membership is not validated at
    this stage. Each measure is summed over the exercises counted in ``exercises``.
    """
    scenarios = scenario_budgets(db, "type AS scenario_type", "level AS scenario_level")
    if level is not None:
        scenarios = scenarios.where(F.col("scenario_level") == level)
        db = _prefilter_by_scenario(db, scenarios.select("attack_scenario_id"))
    graded = skew_join(
        graded_exercises(db, valid_grades(db)), scenarios, "attack_scenario_id"
    )
    flagged = graded.withColumn("is_early", F.expr(IS_EARLY))
    weight = "if(student_id IS NULL, 1, earned.bonuses - 1)"
    return (
        skew_join(flagged, _bonus_totals(db), "exercise_id", "left")
        .withColumn("earned", F.expr("if(is_early, if_early, if_late)"))
        .where("student_id IS NULL OR earned.bonuses > 0")
        .groupBy(*_GROUP_SCENARIO_KEY, *_CATEGORY_COLUMNS, "student_id")
        .agg(
            F.expr("count(*) AS exercises"),
            F.expr(f"sum({weight} * finals) AS finals"),
            F.expr(f"sum({weight} * coalesce(cents, 0)) AS cents"),
            F.expr(
                "sum(if(student_id IS NULL, 0, earned.cents * grades)) AS bonus_cents"
            ),
        )
    )


def _prefilter_by_scenario(db: Database, scenarios: DataFrame) -> Database:
    """Prune nearly all rows of other scenarios at the scan, where only the exercise id is known."""
    if not should_prefilter(db.spark, n_exercises := db.row_estimate("exercises")):
        return db
    exercises = skew_join(
        db.submitted("exercises"), scenarios, "attack_scenario_id", "left_semi"
    )
    id_filter = Sieve.of(exercises.select("id"), n_exercises / len(LEVELS))
    if id_filter is None:
        return db
    may_match = id_filter.passes("exercise_id")
    return db.filtered(
        exercises=id_filter.passes("id"), grades=may_match, bonus_grades=may_match
    )


def _bonus_totals(db: Database) -> DataFrame:
    """Aggregate bonuses by exercise and student for both outcomes, ``if_early`` and ``if_late``.

    Each exercise also gets a subtotal row. After a left join, every exercise thus has exactly one
    row with a null student, whether or not it has bonuses, and that row holds the group's totals.
    """
    bonuses = possible_bonuses(db).where("student_id IS NOT NULL")
    keys = ["exercise_id", "student_id"]
    return (
        bonuses.withColumn("cents", to_cents("bonus_grade"))
        .withColumn("awarded", F.expr("if(is_awarded, cents, NULL)"))
        .groupingSets([keys, ["exercise_id"]], *keys)
        .agg(
            F.expr("struct(count(cents) AS bonuses, sum(cents) AS cents) AS if_early"),
            F.expr(
                "struct(count(awarded) AS bonuses, sum(awarded) AS cents) AS if_late"
            ),
        )
    )


def _result_columns(cents: str, finals: str) -> list[Column]:
    grade = rounded_mean(cents, finals)
    bonus = from_cents("bonus_cents", TOTAL_TYPE)
    return [
        grade.alias("scenario_grade"),
        bonus.alias("total_bonus"),
        clamp_to_mark(grade + bonus).alias("final_scenario_grade"),
    ]
