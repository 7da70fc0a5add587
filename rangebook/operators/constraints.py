"""Batch checks for the schema's constraints. As in SQL, a check that evaluates to null passes."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.functions.text import is_one_of
from rangebook.model import Field, Table
from rangebook.operators.relational import skew_join, union_all


class Check(NamedTuple):
    """A row-level constraint: its column, reason code, and SQL predicate matching violations."""

    column: str
    reason: str
    broken: str


def null_checks(table: Table) -> list[Check]:
    """Build NOT NULL checks for required columns except ``id``, which new rows do not have yet."""
    fields = (f for f in table.fields if f.required and f.name != "id")
    return [Check(f.name, "missing_value", f"{f.name} IS NULL") for f in fields]


def length_checks(table: Table) -> list[Check]:
    """Build checks for text that exceeds its maximum length, ignoring trailing spaces."""
    fields = (f for f in table.fields if f.max_length)
    return [
        Check(f.name, "too_long", f"length(rtrim({f.name})) > {f.max_length}")
        for f in fields
    ]


def padding_checks(table: Table) -> list[Check]:
    """Build checks for text too long only due to trailing spaces; it is truncated, not rejected."""
    return [Check(f.name, "cut", _is_padded(f)) for f in table.fields if f.max_length]


def range_checks(table: Table) -> list[Check]:
    return [
        Check(
            f.name,
            "out_of_range",
            f"{f.name} NOT BETWEEN {f.bounds[0]} AND {f.bounds[1]}",
        )
        for f in table.fields
        if f.bounds
    ]


def choice_checks(table: Table) -> list[Check]:
    fields = (f for f in table.fields if f.choices)
    return [
        Check(f.name, f"bad_{f.name}", f"NOT {is_one_of(f.name, f.choices)}")
        for f in fields
    ]


def order_checks(table: Table) -> list[Check]:
    return [
        Check(f.name, "bad_period", f"{f.name} <= {f.after}")
        for f in table.fields
        if f.after
    ]


def value_checks(table: Table) -> list[Check]:
    """Return all row-level checks in evaluation order."""
    builders = (length_checks, null_checks, range_checks, choice_checks, order_checks)
    return [check for build_checks in builders for check in build_checks(table)]


def _is_padded(field: Field) -> str:
    limit = field.max_length
    return f"length({field.name}) > {limit} AND length(rtrim({field.name})) <= {limit}"


def trim_padding(field: Field) -> Column:
    """Trim trailing spaces beyond the column's maximum length, leaving other values unchanged."""
    return F.expr(
        f"if({_is_padded(field)}, left({field.name}, {field.max_length}), {field.name})"
    )


def find_violations(
    df: DataFrame, checks: Sequence[Check], value_template: str = "NULL"
) -> DataFrame:
    """Return each row once per failed check, with ``column_name``, ``reason`` and ``value``.

    ``value_template`` is a SQL expression with ``{}`` as a placeholder for the checked column.
    """
    stack_args = ", ".join(
        f"{check.broken}, '{check.column}', '{check.reason}', {value_template.format(check.column)}"
        for check in checks
    )
    return (
        df.where(" OR ".join(f"({check.broken})" for check in checks))
        .selectExpr(
            "*",
            f"stack({len(checks)}, {stack_args}) AS (broken, column_name, reason, value)",
        )
        .where("broken")
        .drop("broken")
    )


def find_key_violations(
    df: DataFrame, key_cols: Sequence[str], stored: DataFrame | None = None
) -> DataFrame:
    """Return keys in ``df`` that are duplicated or contain a null.

    The result includes ``problem`` and ``occurrences``. If ``stored`` is given, its rows also
    count as occurrences.
    """
    all_keys = df.selectExpr(*key_cols, "true AS is_new")
    if stored is not None:
        all_keys = union_all([all_keys, stored.select(*key_cols)])
    has_null = " OR ".join(f"{name} IS NULL" for name in key_cols)
    return (
        all_keys.groupBy(*key_cols)
        .agg(F.expr("count(*) AS occurrences"), F.expr("any(is_new) AS is_new"))
        .where(f"is_new AND ({has_null} OR occurrences > 1)")
        .selectExpr(
            *key_cols,
            f"if({has_null}, 'null_key', 'repeated_key') AS problem",
            "occurrences",
        )
    )


def find_unique_violations(
    df: DataFrame, field: Field, stored: DataFrame | None = None
) -> DataFrame:
    """Return rows that violate a unique constraint, with the conflicting id as ``first_id``.

    A ``stored`` row with the same value takes precedence; otherwise the lowest id does.
    """
    df = df.withColumn("_value", trim_padding(field))
    all_values = df.selectExpr("_value", "id AS new_id")
    first_id_expr = "min(new_id)"
    if stored is not None:
        stored_values = stored.select(
            trim_padding(field).alias("_value"), F.expr("id AS stored_id")
        )
        all_values = union_all([all_values, stored_values])
        first_id_expr = "coalesce(min(stored_id), min(new_id))"
    duplicates = (
        all_values.groupBy("_value")
        .agg(F.expr(f"{first_id_expr} AS first_id"), F.expr("count(*) AS holders"))
        .where("holders > 1")
        .drop("holders")
    )
    return skew_join(df, duplicates, "_value").where("id <> first_id").drop("_value")


def find_orphans(
    db: Database, children: DataFrame, table: Table, fields: Sequence[Field]
) -> DataFrame:
    """Return the key of each orphaned child row, with its ``column_name`` and ``missing_id``.

    All ``fields`` are checked in one scan and one join. Rows are deduplicated before the join:
    duplicates compress so well that adaptive query execution would not detect the skew.
    """
    columns = dict.fromkeys([*table.key, *(field.name for field in fields)])
    stack_args = ", ".join(f"'{field.name}', {field.name}" for field in fields)
    unpivot_expr = f"stack({len(fields)}, {stack_args}) AS (column_name, missing_id)"
    references = (
        children.select(*columns).distinct().selectExpr(*table.key, unpivot_expr)
    )
    parent_ids = union_all(
        db[field.parent].selectExpr(
            f"'{field.name}' AS column_name", "id AS missing_id"
        )
        for field in fields
    )
    return skew_join(
        references.where("missing_id IS NOT NULL"),
        parent_ids,
        parent_ids.columns,
        "left_anti",
    )


def find_missing_parents(db: Database, children: DataFrame, field: Field) -> DataFrame:
    """Return foreign key values missing from the parent table. Only distinct ids are shuffled."""
    referenced_ids = children.select(field.name).dropna().distinct()
    return referenced_ids.join(
        db.keyed(field.parent, field.name), field.name, "left_anti"
    )


def row_key_exprs(table: Table) -> list[str]:
    """Return SQL expressions identifying a row of any table. Link tables also need ``asset_id``."""
    asset_expr = table.key[1] if len(table.key) > 1 else "CAST(NULL AS bigint)"
    return [
        f"'{table.name}' AS table_name",
        f"{table.key[0]} AS row_id",
        f"{asset_expr} AS asset_id",
    ]
