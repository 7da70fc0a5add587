"""End-to-end job: load an export, publish the views and write the reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rangebook.database import Database
from rangebook.functions.marks import TOTAL_TYPE
from rangebook.jobs.load import load_export, get_load_markers
from rangebook.operators.relational import union_all
from rangebook.plans.results import leaderboards, students
from rangebook.plans.results.views import register_views
from rangebook.plans.teaching import catalogue
from rangebook.session import run_in_parallel
from rangebook.sources.store import Written, open_existing_store, open_store

REPORTS = {
    "top_students": students.top_students,
    "hard_scenario_masters": students.hard_scenario_masters,
    "top_instructor_groups": leaderboards.top_instructor_groups,
    "students_all_scenarios": students.students_all_scenarios,
    "scenarios_by_type": catalogue.scenarios_by_type,
    "scenarios_by_level": catalogue.scenarios_by_level,
    "cve_usage": catalogue.cve_usage,
    "vm_scenario_counts": catalogue.vm_scenario_counts,
}

# The expression summed as the control total of each view and report.
MEASURES = {
    "student_scenario_final_grades": "final_scenario_grade",
    "group_leaderboard": "average_grade",
    "top_students": "final_scenario_grade",
    "hard_scenario_masters": "final_scenario_grade",
    "top_instructor_groups": "average_grades",
    "students_all_scenarios": "0",
    "scenarios_by_type": "total",
    "scenarios_by_level": "total",
    "cve_usage": "times_used",
    "vm_scenario_counts": "scenarios",
}


def load_and_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load an export, then publish both views and write the eight reports from the accepted rows.

    Returns a ``row_count`` and a control total, ``measure_sum``, for each view and report.

    An interrupted load of the same files is resumed. Any other data in the store is replaced,
    but remains readable as an earlier version. To report on a store without reloading it, use
    ``refresh_reports``.
    """
    store = open_store(spark, output_dir)
    if store.marks.keys() - get_load_markers(store, data_dir):
        store.start_over(
            {name: store.tables[name] for name in REPORTS if name in store}
        )
    load_export(store, data_dir)
    return refresh_reports(spark, store.root)


def refresh_reports(spark: SparkSession, store_dir: str) -> DataFrame:
    """Publish the views over a store's tables, and replace its eight reports in one commit."""
    store = open_existing_store(spark, store_dir)
    db = Database.of_store(store)

    def write_report(name: str) -> Written:
        return store.write(name, REPORTS[name](spark, db))

    written = run_in_parallel(spark, [partial(write_report, name) for name in REPORTS])
    store.commit(replace=dict(zip(REPORTS, written)))
    register_views(db)
    return union_all(
        (store[name] if name in REPORTS else spark.table(name)).selectExpr(
            f"'{name}' AS result_name",
            "count(*) AS row_count",
            f"CAST(coalesce(sum(CAST({measure} AS {TOTAL_TYPE})), 0) AS {TOTAL_TYPE}) AS measure_sum",
        )
        for name, measure in MEASURES.items()
    )
