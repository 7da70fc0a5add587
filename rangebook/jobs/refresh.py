"""Incrementally refresh a stored gradebook by joining only the changed data.

Alongside the results, the store keeps their underlying aggregates, which are sums over exercises.
Rows changed since the last refresh identify the affected exercises. Only those are aggregated in
the old and new snapshots, and the delta is added to the stored aggregates. Per-student results are
then recomputed for the groups and scenarios whose aggregates changed, and for changed students.
Adding one grade to a large group therefore does not reprocess the group's other grades.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.jobs.changes import compute_net_changes
from rangebook.jobs.load import load_export
from rangebook.jobs.updates import merge_grade_corrections
from rangebook.operators.relational import skew_join, union_all
from rangebook.plans.results.gradebook import (
    sort_by_name,
    expand_to_students,
    tallies_of,
)
from rangebook.sources.revisions import Revision, commit_revisions, build_delete_edit
from rangebook.sources.scratch import materialize, materialize_all, scratch_scope
from rangebook.sources.store import Store, Written, open_existing_store, open_store

GRADEBOOK_TABLE = "gradebook"
AGGREGATES_TABLE = "gradebook_tallies"

_AS_OF_MARKER = "gradebook as of version"

# The gradebook's input columns. Group deletions are detected through students and exercises.
_INPUT_COLUMNS = {
    "students": ("first_name", "last_name", "group_id"),
    "attack_scenarios": ("level", "type"),
    "exercises": ("group_id", "attack_scenario_id"),
    "grades": ("exercise_id", "final_grade"),
    "bonus_grades": ("exercise_id", "student_id", "bonus_grade"),
}
_GROUP_SCENARIO_KEY = ["group_id", "attack_scenario_id"]
_AGGREGATE_KEY = [*_GROUP_SCENARIO_KEY, "scenario_type", "scenario_level", "student_id"]
_SUM_COLUMNS = ["exercises", "finals", "cents", "bonus_cents"]


def gradebook_after_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load an export and store its gradebook, then merge the grade corrections and refresh it."""
    store = open_store(spark, output_dir)
    load_export(store, data_dir)
    refresh_gradebook(spark, store.root)
    merge_grade_corrections(spark, data_dir, store.root)
    return refresh_gradebook(spark, store.root)


def refresh_gradebook(
    spark: SparkSession, store_dir: str, rebuild: bool = False
) -> DataFrame:
    """Update a store's ``gradebook`` table to reflect all writes since the last refresh.

    The result equals ``student_scenario_final_grades``. Only files containing stale rows are
    rewritten. A full rebuild happens on the first run, when ``rebuild`` is set, and for an
    unvalidated store, whose export may have changed without being tracked.
    """
    store = open_existing_store(spark, store_dir)
    db = Database.of_store(store)
    marks = {_AS_OF_MARKER: store.version}
    if rebuild or _AS_OF_MARKER not in store.marks or not db.validated:
        group_aggregates = tallies_of(db).dropna(subset="group_id")
        aggregates = store.write(
            AGGREGATES_TABLE, group_aggregates.hint("rebalance", "group_id")
        )
        store.commit(
            {
                AGGREGATES_TABLE: aggregates,
                GRADEBOOK_TABLE: expand_to_students(db, store.read(aggregates)),
            },
            marks=marks,
        )
    else:
        old_store = Store(spark, store_dir, store.marks[_AS_OF_MARKER])
        if any(
            old_store.tables.get(name) != store.tables.get(name)
            for name in _INPUT_COLUMNS
        ):
            with scratch_scope(spark):
                commit_revisions(
                    store, _refresh_incrementally(old_store, store), marks=marks
                )
    return sort_by_name(store[GRADEBOOK_TABLE])


def _refresh_incrementally(old_store: Store, new_store: Store) -> dict[str, Revision]:
    old_db = Database.of_store(old_store)
    new_db = Database.of_store(new_store)
    scenario_ids = _get_changed_ids(
        old_store, new_store, "attack_scenarios", "id"
    ).toDF("attack_scenario_id")
    affected_exercises = union_all(
        [
            skew_join(
                new_db["exercises"], scenario_ids, "attack_scenario_id", "semi"
            ).select("id"),
            _get_changed_ids(old_store, new_store, "exercises", "id"),
            *(
                _get_changed_ids(old_store, new_store, name, "exercise_id")
                for name in ("grades", "bonus_grades")
            ),
        ]
    ).distinct()
    exercises, student_ids = materialize_all(
        affected_exercises, _get_changed_ids(old_store, new_store, "students", "id")
    )

    reversals = tallies_of(_filter_to_exercises(old_db, exercises)).withColumns(
        {c: -F.col(c) for c in _SUM_COLUMNS}
    )
    deltas = _merge_aggregates(
        reversals, tallies_of(_filter_to_exercises(new_db, exercises))
    ).dropna(subset="group_id")
    deltas = materialize(
        deltas.where(" OR ".join(f"{name} <> 0" for name in _SUM_COLUMNS))
    )
    changed_keys = deltas.select(_GROUP_SCENARIO_KEY).distinct()
    updated_aggregates = _merge_aggregates(
        skew_join(
            new_store[AGGREGATES_TABLE], changed_keys, _GROUP_SCENARIO_KEY, "semi"
        ),
        deltas,
    )
    updated_aggregates = materialize(updated_aggregates.where("exercises > 0"))
    aggregates_revision = (
        Revision(new_store, new_store.tables[AGGREGATES_TABLE])
        .edited(build_delete_edit(changed_keys))
        .extended(updated_aggregates)
    )

    changed_students, unchanged_students = (
        new_db["students"].join(student_ids, "id", how) for how in ("semi", "anti")
    )
    changed_student_aggregates = skew_join(
        aggregates_revision.rows(),
        changed_students.select("group_id").distinct(),
        "group_id",
        "semi",
    )
    gradebook_revision = (
        Revision(new_store, new_store.tables[GRADEBOOK_TABLE])
        .edited(build_delete_edit(changed_keys))
        .edited(build_delete_edit(student_ids.toDF("student_id")))
        .extended(
            expand_to_students(
                new_db.with_tables(students=unchanged_students), updated_aggregates
            )
        )
        .extended(
            expand_to_students(
                new_db.with_tables(students=changed_students),
                changed_student_aggregates,
            )
        )
    )
    return {AGGREGATES_TABLE: aggregates_revision, GRADEBOOK_TABLE: gradebook_revision}


def _get_changed_ids(
    old_store: Store, new_store: Store, name: str, column: str
) -> DataFrame:
    """Return old and new ``column`` values as ``id``, for rows whose gradebook inputs changed."""
    changes = compute_net_changes(old_store, new_store, name)
    changes = new_store.read(changes) if isinstance(changes, Written) else changes
    inputs_unchanged = " AND ".join(
        f"old.{input_col} <=> new.{input_col}" for input_col in _INPUT_COLUMNS[name]
    )
    id_expr = f"explode(array_compact(array(old.{column}, new.{column}))) AS id"
    return (
        changes.where(f"change <> 'updated' OR NOT ({inputs_unchanged})")
        .selectExpr(id_expr)
        .distinct()
    )


def _filter_to_exercises(db: Database, exercises: DataFrame) -> Database:
    """Return the database with exercises, grades and bonuses filtered to the given exercise ids."""
    exercise_ids = exercises.toDF("exercise_id")
    return db.with_tables(
        exercises=db.near("exercises", exercises)["exercises"].join(
            exercises, "id", "semi"
        ),
        grades=db["grades"].join(exercise_ids, "exercise_id", "semi"),
        bonus_grades=skew_join(db["bonus_grades"], exercise_ids, "exercise_id", "semi"),
    )


def _merge_aggregates(*aggregates: DataFrame) -> DataFrame:
    return (
        union_all(aggregates)
        .groupBy(_AGGREGATE_KEY)
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
