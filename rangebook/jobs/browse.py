"""Inspect the output that batch and streaming jobs have written to a store."""

from pyspark.sql import DataFrame, SparkSession

from rangebook.database import EXPORT_MARKER, VALIDATED_MARKER, Database
from rangebook.jobs.deletes import DELETE_EFFECTS_TABLE, DELETE_REQUESTS_TABLE
from rangebook.operators.deletes import TARGET_KEY
from rangebook.operators.relational import fan_out_join
from rangebook.plans.results.gradebook import student_scenario_final_grades
from rangebook.plans.results.leaderboards import group_leaderboard
from rangebook.sources.store import open_existing_store
from rangebook.streaming.sink import read_current_rows

_VIEWS = {
    view.__name__: view for view in (student_scenario_final_grades, group_leaderboard)
}


def read_stored_table(
    spark: SparkSession, store_dir: str, name: str, version: int = 0
) -> DataFrame:
    """Read a stored table, quarantine table or report as of ``version`` (default: latest).

    A store of model tables also exposes the two views by name, computed from that version.
    Reading is safe while a batch or streaming job is writing to the store.
    """
    store = open_existing_store(spark, store_dir, version or None)
    if name in _VIEWS and store.marks.keys() & {VALIDATED_MARKER, EXPORT_MARKER}:
        return _VIEWS[name](spark, Database.of_store(store))
    if name not in store:
        raise KeyError(
            f"{store_dir} holds no {name}, only {', '.join(sorted(store.tables))}"
        )
    return read_current_rows(store, name)


def blocking_grades(spark: SparkSession, store_dir: str) -> DataFrame:
    """List each request rejected by a delete job, with every grade that blocked it."""
    store = open_existing_store(spark, store_dir)
    blockers = store[DELETE_EFFECTS_TABLE].where("effect = 'blocking'")
    grades = blockers.selectExpr(
        "run", *TARGET_KEY, "row_id AS grade_id", "old_value AS report_id"
    )
    rejected_requests = fan_out_join(
        store[DELETE_REQUESTS_TABLE], grades, ["run", *TARGET_KEY]
    )
    return rejected_requests.select("request_id", *TARGET_KEY, "grade_id", "report_id")
