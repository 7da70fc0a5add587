"""Build a dashboard fact table with one row per exercise, partitioned and refreshed by month."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.functions.marks import TOTAL_TYPE, rounded_mean
from rangebook.functions.periods import length, month_start, whole_seconds
from rangebook.jobs.load import load_export
from rangebook.model import TABLES
from rangebook.operators.grading import IS_EARLY, exercise_totals, scenario_budgets
from rangebook.operators.relational import skew_join
from rangebook.sources.store import (
    Written,
    open_existing_store,
    open_store,
    get_partition_value,
)

FACTS_TABLE = "exercise_facts"


def build_exercise_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Collection[str] = (),
) -> DataFrame:
    """Load an export, and store each exercise with its scenario, lab, reports, marks and bonuses.

    The table is partitioned by month. If ``months`` (``YYYY-MM``) is given, only those partitions
    are overwritten; otherwise all are. Returns the full table; ``facts_of_month`` reads one month.
    """
    store = open_store(spark, output_dir)
    load_export(store, data_dir, tables=TABLES.keys() - {"lab_reservations"})
    db = Database.of_store(store)
    target_months = [_parse_month_start(month) for month in months]
    exercises = db.table(
        "exercises",
        month_start("start_time").isin(target_months) if target_months else None,
    )
    facts = _build_facts(db, exercises).hint("rebalance", "month_start")
    existing_folders = (
        store.tables[FACTS_TABLE].folders
        if target_months and FACTS_TABLE in store
        else ()
    )
    retained_partitions = Written(
        tuple(
            folder
            for folder in existing_folders
            if get_partition_value(folder) not in target_months
        ),
        facts.schema,
    )
    store.commit(
        replace={
            FACTS_TABLE: sum(
                store.write_parts(FACTS_TABLE, facts, "month_start").values(),
                retained_partitions,
            )
        }
    )
    return store[FACTS_TABLE]


def facts_of_month(spark: SparkSession, store_dir: str, month: str) -> DataFrame:
    """Return the exercise facts for ``month`` (``YYYY-MM``), reading only that partition."""
    store = open_existing_store(spark, store_dir)
    facts = store.tables[FACTS_TABLE]
    folders = tuple(
        folder
        for folder in facts.folders
        if get_partition_value(folder) == _parse_month_start(month)
    )
    return store.read(Written(folders, facts.schema))


def _parse_month_start(month: str) -> str:
    return date.fromisoformat(f"{month}-01").isoformat()


def _build_facts(db: Database, exercises: DataFrame) -> DataFrame:
    """Build the fact rows, pre-aggregating reports, grades and bonuses to avoid join fan-out."""
    reports = db["reports"].groupBy("exercise_id")
    exercise_aggregates = (
        reports.agg(
            F.count("*").alias("reports"),
            F.min("submitted_at").alias("first_report_at"),
        ),
        exercise_totals(db["grades"]),
        db["bonus_grades"]
        .groupBy("exercise_id")
        .agg(F.sum("bonus_grade").alias("bonus")),
    )
    facts = exercises.withColumnRenamed("id", "exercise_id")
    for totals in exercise_aggregates:
        facts = facts.join(totals, "exercise_id", "left")

    cve_links = db["attack_scenario_cves"].groupBy(
        F.expr("id_attack_scenario AS attack_scenario_id")
    )
    dimensions = (
        scenario_budgets(db, "level", "type").join(
            cve_links.count(), "attack_scenario_id", "left"
        ),
        db.keyed("student_groups", "group_id", "instructor_id"),
        db.keyed("vms", "vm_id", "lab_id"),
    )
    for dimension in dimensions:
        facts = skew_join(facts, dimension, dimension.columns[0], "left")
    return facts.select(
        "exercise_id",
        month_start("start_time").alias("month_start"),
        *("group_id", "attack_scenario_id", "instructor_id", "lab_id"),
        F.expr("level AS scenario_level"),
        F.expr("type AS scenario_type"),
        F.expr("coalesce(count, 0) AS cve_count"),
        whole_seconds(length()).alias("length_seconds"),
        F.expr(IS_EARLY).alias("early"),
        F.expr("coalesce(reports, 0) AS report_count"),
        F.expr("coalesce(grades, 0) AS grade_count"),
        "first_report_at",
        rounded_mean("cents", "finals").alias("average_grade"),
        F.expr(f"CAST(coalesce(bonus, 0) AS {TOTAL_TYPE}) AS total_bonus"),
    )
