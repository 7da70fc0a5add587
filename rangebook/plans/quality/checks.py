"""Validation of each declared constraint across all tables that define it.

Rows are filtered at the scan, so only the few remaining rows need to be deduplicated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rangebook.database import Database, Source, open_database
from rangebook.model import TABLES, Field, Table
from rangebook.operators import constraints
from rangebook.operators.constraints import Check, row_key_exprs, find_violations
from rangebook.operators.relational import union_all


def _run_table_checks(
    db: Database,
    get_checks: Callable[[Table], list[Check]],
    *detail_exprs: str,
    value: str = "NULL",
) -> DataFrame:
    violations = (
        find_violations(db.submitted(name), get_checks(table), value).selectExpr(
            f"'{name}' AS table_name", "id AS row_id", *detail_exprs
        )
        for name, table in TABLES.items()
        if table.key == ("id",) and get_checks(table)
    )
    return union_all(violations).distinct()


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in required columns. Key columns are covered by ``check_primary_key``."""
    return _run_table_checks(
        open_database(spark, source), constraints.null_checks, "column_name"
    )


def check_range(spark: SparkSession, source: Source) -> DataFrame:
    """Find marks outside 0..20 and bonuses outside -5..5, using the values as stored."""
    db = open_database(spark, source)
    detail_exprs = ("column_name", "value AS bad_value")
    return _run_table_checks(db, constraints.range_checks, *detail_exprs, value="{}")


def check_time_order(spark: SparkSession, source: Source) -> DataFrame:
    """Find exercises and bookings that end at or before their start time."""
    db = open_database(spark, source)
    return _run_table_checks(db, constraints.order_checks, "start_time", "end_time")


def check_length(spark: SparkSession, source: Source) -> DataFrame:
    """Find over-length strings: ``cut`` if the excess is only spaces, otherwise ``too_long``."""
    return _run_table_checks(
        open_database(spark, source),
        lambda table: constraints.length_checks(table)
        + constraints.padding_checks(table),
        "column_name",
        "value AS chars",
        "reason AS outcome",
        value="CAST(length({}) AS bigint)",
    )


def check_status(spark: SparkSession, source: Source) -> DataFrame:
    """Find reports whose status does not exactly match one of the three allowed values."""
    reports = open_database(spark, source).submitted("reports")
    violations = find_violations(reports, constraints.choice_checks(TABLES["reports"]))
    return violations.select("id", "status").distinct()


def check_enum(spark: SparkSession, source: Source) -> DataFrame:
    """Find scenario levels and types that do not exactly match an allowed value."""
    scenarios = open_database(spark, source)["attack_scenarios"]
    violations = find_violations(
        scenarios, constraints.choice_checks(TABLES["attack_scenarios"]), "{}"
    )
    return violations.selectExpr("id", "column_name", "value AS bad_value")


def check_primary_key(
    spark: SparkSession, source: Source, against: Source | None = None
) -> DataFrame:
    """Find primary keys that contain a null or are duplicated, counting exact duplicate rows.

    If ``source`` is a new batch, its keys are also checked against existing rows in ``against``.
    """

    def read_keys(key_source: Source, n_key_cols: int) -> DataFrame:
        db = open_database(spark, key_source)
        tables = (table for table in TABLES.values() if len(table.key) == n_key_cols)
        return union_all(
            db.submitted(t.name).selectExpr(*row_key_exprs(t)) for t in tables
        )

    def check_keys(*key_cols: str) -> DataFrame:
        existing = None if against is None else read_keys(against, len(key_cols))
        return constraints.find_key_violations(
            read_keys(source, len(key_cols)), ["table_name", *key_cols], existing
        )

    return union_all([check_keys("row_id", "asset_id"), check_keys("row_id")])


def check_unique(
    spark: SparkSession, source: Source, against: Source | None = None
) -> DataFrame:
    """Find rows that violate a unique constraint, with the lowest id that has the same value.

    If ``source`` is a new batch, existing rows in ``against`` always take precedence.
    """
    db = open_database(spark, source)

    def find_duplicates(name: str, field: Field) -> DataFrame:
        existing = None if against is None else open_database(spark, against)[name]
        return constraints.find_unique_violations(db[name], field, existing).selectExpr(
            f"'{name}' AS table_name",
            "id AS row_id",
            f"'{field.name}' AS column_name",
            "first_id",
        )

    return union_all(
        find_duplicates(t.name, f)
        for t in TABLES.values()
        for f in t.fields
        if f.unique
    )


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned foreign keys. A parent row counts as a match even if it is itself invalid."""
    db = open_database(spark, source)
    return union_all(
        constraints.find_orphans(
            db, db.submitted(name), table, table.foreign_keys
        ).selectExpr(*row_key_exprs(table), "column_name", "missing_id")
        for name, table in TABLES.items()
        if table.foreign_keys
    )
