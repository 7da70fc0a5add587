"""Apply delete requests from the request log, propagating them through all foreign keys.

Each target is evaluated independently against the current tables. All changed tables are published
in one commit, with every affected row in ``delete_effects``. ``browse.blocking_grades`` lists the
grades that blocked each rejected request.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.jobs.workspace import Workspace
from rangebook.operators.deletes import (
    TARGET_KEY,
    find_existing_targets,
    apply_delete_effects,
    trace_deletes,
    with_blocked,
)
from rangebook.operators.relational import skew_join, union_all
from rangebook.operators.writes import Selection, select_rows
from rangebook.sources.requests import parse_deletes
from rangebook.sources.scratch import materialize, scratch_scope

# Audit tables of processed requests and affected rows. ``run`` holds the run's store version.
DELETE_REQUESTS_TABLE = "delete_requests"
DELETE_EFFECTS_TABLE = "delete_effects"

RETIRED_ENTRIES_TABLE = "retired_entries"

_BLOCKING_GRADES = "count_if(effect = 'blocking') AS blocking_grades"
_OUTCOME = "if(any(blocked), 'blocked', 'deleted') AS outcome"


def delete_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete instructors, cascading to their bookings, scenarios and all dependent rows.

    The result lists each ``deleted`` row, each group whose supervisor is ``cleared``, and each
    instructor who is ``blocked`` because a remaining grade references a report in the cascade.
    """

    def summarize(effects: DataFrame, _: DataFrame) -> DataFrame:
        return effects.where("NOT blocked OR table_name = target_table").selectExpr(
            "table_name",
            "row_id",
            "asset_id",
            "if(blocked, 'blocked', effect) AS effect",
        )

    return _apply_delete_requests(
        Workspace(spark, data_dir, output_dir), ["instructors"], summarize
    )


def delete_set_null(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete student groups and VMs, and return each foreign key that is set to null.

    Their students and exercises are retained; the VMs' scenario links are deleted.
    """

    def summarize(effects: DataFrame, _: DataFrame) -> DataFrame:
        cleared = effects.where("effect = 'cleared'")
        return cleared.select("table_name", "row_id", "column_name", "old_value")

    workspace = Workspace(spark, data_dir, output_dir)
    return _apply_delete_requests(workspace, ["student_groups", "vms"], summarize)


def delete_set_default(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete reports and students, unless a grade would be left referencing a missing report.

    Each request is ``deleted``, ``blocked`` or ``not_found``. Deleting a student cascades to their
    reports and bonuses.
    """

    def summarize(effects: DataFrame, requests: DataFrame) -> DataFrame:
        per_target = effects.groupBy(TARGET_KEY).agg(
            F.expr(_OUTCOME),
            F.expr(_BLOCKING_GRADES),
            *_removed(reports="reports", bonuses="bonus_grades"),
        )
        outcomes = skew_join(
            requests.select("request_id", *TARGET_KEY), per_target, TARGET_KEY, "left"
        )
        return outcomes.drop("target_id").fillna("not_found").fillna(0)

    workspace = Workspace(spark, data_dir, output_dir)
    return _apply_delete_requests(workspace, ["students", "reports"], summarize)


def delete_laboratories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete labs with their bookings, VMs and VM links, and null out exercises' VM references."""

    def summarize(effects: DataFrame, _: DataFrame) -> DataFrame:
        return effects.groupBy(F.expr("target_id AS lab_id")).agg(
            *_removed(
                bookings="lab_reservations", vms="vms", links="attack_scenario_vms"
            ),
            F.expr("count_if(effect = 'cleared') AS exercises_cleared"),
        )

    return _apply_delete_requests(
        Workspace(spark, data_dir, output_dir), ["laboratories"], summarize
    )


def delete_exercises(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete exercises, cascading to their reports, grades and bonuses.

    An exercise is ``blocked`` if a grade of another exercise references one of its reports.
    """

    def summarize(effects: DataFrame, _: DataFrame) -> DataFrame:
        return effects.groupBy(F.expr("target_id AS exercise_id")).agg(
            F.expr(_OUTCOME),
            F.expr(_BLOCKING_GRADES),
            *_removed(reports="reports", grades="grades", bonuses="bonus_grades"),
        )

    return _apply_delete_requests(
        Workspace(spark, data_dir, output_dir), ["exercises"], summarize
    )


def retire_catalogue_entries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    unused_since: date = date(2026, 7, 1),
    scenarios: Selection | None = None,
    cves: Selection | None = None,
) -> DataFrame:
    """Delete scenarios with all their dependent rows, then CVEs with their links.

    By default, this targets scenarios with no exercise on or after ``unused_since``, and CVEs that
    no other scenario uses. If ``scenarios`` or ``cves`` is given, only the selected rows are
    targeted. A scenario is ``blocked`` if a remaining grade references one of its reports. The
    result lists all entries retired from the store so far, plus those blocked in this run.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    store, db = workspace.store, workspace.db
    if scenarios is None and cves is None:
        scenarios, cves = _find_unused_entries(db, unused_since)
    summaries = (
        [store[RETIRED_ENTRIES_TABLE].where("outcome = 'deleted'")]
        if RETIRED_ENTRIES_TABLE in store
        else []
    )
    is_link = "table_name IN ('attack_scenario_cves', 'attack_scenario_vms')"
    with scratch_scope(spark):
        for name, selection in (("attack_scenarios", scenarios), ("cves", cves)):
            if selection is None:
                continue
            effects = with_blocked(
                trace_deletes(db, {name: select_rows(db[name], selection)})
            )
            db = apply_delete_effects(db, effects.where("NOT blocked"))
            summary = effects.groupBy(TARGET_KEY).agg(
                F.expr(_OUTCOME),
                F.expr(_BLOCKING_GRADES),
                F.expr(f"count_if({is_link} AND NOT blocked) AS links_removed"),
                *_removed(exercises="exercises", reports="reports", grades="grades"),
                *_removed(bonuses="bonus_grades"),
            )
            summaries.append(summary.toDF("table_name", "row_id", *summary.columns[2:]))
        db.commit_to(store, replace={RETIRED_ENTRIES_TABLE: union_all(summaries)})
    return store[RETIRED_ENTRIES_TABLE]


def _find_unused_entries(db: Database, since: date) -> tuple[DataFrame, DataFrame]:
    """Return the ids of scenarios not run since a date, and of CVEs that no other scenario uses."""
    recent_exercises = db.submitted("exercises").where(
        f"start_time >= TIMESTAMP_NTZ '{since}'"
    )
    active_ids = materialize(
        recent_exercises.selectExpr("attack_scenario_id AS id").distinct()
    )
    scenarios = db.keyed("attack_scenarios", "id")
    active_scenarios = scenarios.join(active_ids, "id").toDF("id_attack_scenario")
    active_links = skew_join(
        db["attack_scenario_cves"], active_scenarios, "id_attack_scenario"
    )
    unused_cves = db.keyed("cves", "id").join(
        active_links.selectExpr("id_asset AS id").distinct(), "id", "anti"
    )
    return scenarios.join(active_ids, "id", "anti"), unused_cves


def _removed(**tables: str) -> list[Column]:
    is_removed = "effect = 'deleted' AND NOT blocked"
    return [
        F.expr(f"count_if({is_removed} AND table_name = '{table}') AS {label}_removed")
        for label, table in tables.items()
    ]


def _apply_delete_requests(
    workspace: Workspace,
    tables: Sequence[str],
    summarize: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply pending deletes to ``tables`` and return the ``summarize`` output of all runs so far."""
    store, db = workspace.store, workspace.db
    journal = f"{'_and_'.join(tables)}_deletes"
    pending = workspace.pending("delete", tables, [DELETE_REQUESTS_TABLE])
    if not workspace.is_done(pending, journal):
        with scratch_scope(workspace.spark):
            run_version = F.lit(store.version + 1)
            written_requests = store.write(
                DELETE_REQUESTS_TABLE,
                parse_deletes(pending).withColumn("run", run_version),
            )
            requests = store.read(written_requests)
            traced_effects = with_blocked(
                trace_deletes(db, find_existing_targets(db, requests, tables))
            )
            written_effects = store.write(
                DELETE_EFFECTS_TABLE, traced_effects.withColumn("run", run_version)
            )
            effects = store.read(written_effects)
            apply_delete_effects(db, effects.where("NOT blocked")).commit_to(
                store,
                append={
                    DELETE_REQUESTS_TABLE: written_requests,
                    DELETE_EFFECTS_TABLE: written_effects,
                    journal: summarize(effects, requests),
                },
            )
    return store[journal]
