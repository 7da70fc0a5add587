"""Validation stages for an incoming batch: type casts, defaults, business rule and constraints.

Each stage processes the whole batch and records failures in ``reason``, so no row is dropped
and bad data never fails a job. The business rule runs before the constraints: a bonus is
range-checked after its extra point is added.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.functions.literals import read_text
from rangebook.model import TEXT, Field, Table
from rangebook.operators import constraints
from rangebook.operators.admission import find_rejected_bookings
from rangebook.operators.grading import apply_bonus_rule, with_final_grade
from rangebook.operators.intervals import with_overlap_flag
from rangebook.operators.relational import skew_join, union_all
from rangebook.operators.verdicts import ACCEPTED, reject, reject_matching
from rangebook.sources.scratch import materialize


def rename_by_position(batch: DataFrame, table: Table) -> DataFrame:
    """Rename a batch's columns by position to match the table's leading columns."""
    names = [field.name for field in table.supplied]
    if len(batch.columns) > len(names):
        raise ValueError(f"{table.name} takes at most {len(names)} columns")
    return batch.toDF(*names[: len(batch.columns)])


def with_defaults(batch: DataFrame, table: Table) -> DataFrame:
    """Add missing columns, except ``id``, with their defaults. Explicit nulls are preserved."""
    missing_fields = (
        f for f in table.supplied if f.name not in batch.columns and f.name != "id"
    )
    return batch.withColumns(
        {f.name: F.lit(f.default).cast(f.type) for f in missing_fields}
    )


def cast_to_schema(batch: DataFrame, table: Table) -> DataFrame:
    """Cast a batch to the table's types, rejecting rows that fail to cast as ``unreadable``.

    ``unreadable_values`` holds the original values of those rows as JSON.
    """
    source_types = dict(batch.dtypes)
    fields = [f for f in table.supplied if source_types.get(f.name, f.type) != f.type]
    if not fields:
        return reject(batch, []).withColumn(
            "unreadable_values", F.expr("CAST(NULL AS string)")
        )
    casts = {
        field.name: _cast_field(field, source_types[field.name]) for field in fields
    }
    cast_failed = " OR ".join(
        f"(_given.{name} IS NOT NULL AND {name} IS NULL)" for name in casts
    )
    typed = batch.withColumns(casts | {"_given": F.struct(*casts)})
    return (
        reject(typed, [("unreadable", cast_failed)])
        .withColumn(
            "unreadable_values", F.expr(f"if({cast_failed}, to_json(_given), NULL)")
        )
        .drop("_given")
    )


def _cast_field(field: Field, source_type: str) -> Column:
    if source_type == TEXT:
        return read_text(field.name, field.type)
    return F.col(field.name).try_cast(field.type)


def check_values(
    rows: DataFrame, table: Table, only: Collection[str] | None = None
) -> DataFrame:
    """Apply row-level constraints to all columns, or to those listed in ``only``."""
    checks = constraints.value_checks(table)
    columns = table.columns if only is None else only
    length_limited_fields = (
        f for f in table.fields if f.max_length and f.name in columns
    )
    validated = reject(
        rows, ((c.reason, c.broken) for c in checks if c.column in columns)
    )
    return validated.withColumns(
        {f.name: constraints.trim_padding(f) for f in length_limited_fields}
    )


def check_foreign_keys(
    db: Database, rows: DataFrame, table: Table, only: Collection[str] | None = None
) -> DataFrame:
    """Reject rows that reference a parent row missing from ``db``."""
    fields = [
        field
        for field in unchecked_foreign_keys(table)
        if only is None or field.name in only
    ]
    flagged = with_orphan_flag(db, rows, fields)
    return reject(flagged, [("unknown_parent", "_orphan")]).drop("_orphan")


def with_orphan_flag(
    db: Database, rows: DataFrame, foreign_keys: Sequence[Field]
) -> DataFrame:
    """Add ``_orphan``, which is true if any foreign key references a parent missing from ``db``."""
    match_flags = {field.name: f"_knows_{field.name}" for field in foreign_keys}
    for field in foreign_keys:
        parents = db.keyed(
            field.parent, field.name, f"true AS {match_flags[field.name]}"
        )
        rows = skew_join(rows, parents, field.name, "left")
    orphan_conditions = (
        f"{name} IS NOT NULL AND {flag} IS NULL" for name, flag in match_flags.items()
    )
    return rows.withColumn(
        "_orphan", F.expr(" OR ".join(orphan_conditions) or "false")
    ).drop(*match_flags.values())


def prune_parent_tables(db: Database, rows: DataFrame, table: Table) -> Database:
    """Return a database with each parent table pruned to the id ranges that ``rows`` reference."""
    for field in table.foreign_keys:
        if field.name in rows.columns and db.has_ranges(field.parent):
            db = db.near(field.parent, rows.selectExpr(f"{field.name} AS id"))
    return db


def unchecked_foreign_keys(table: Table) -> list[Field]:
    """Return the foreign keys left to check. ``apply_business_rule`` checks a bonus's exercise."""
    already_checked = ("bonus_grades", "exercise_id")
    return [
        field
        for field in table.foreign_keys
        if (table.name, field.name) != already_checked
    ]


def apply_business_rule(db: Database, rows: DataFrame, table: Table) -> DataFrame:
    """Apply the business rule that computes a table's values, if it has one."""
    if table.name == "grades":
        return with_final_grade(rows)
    if table.name == "bonus_grades":
        return apply_bonus_rule(db, rows)
    return rows


def validate_rows(
    db: Database, rows: DataFrame, table: Table, changed: Collection[str] | None = None
) -> DataFrame:
    """Validate each typed row independently: business rule, value checks, then foreign keys.

    For an update, ``changed`` names the assigned columns, and only constraints on those apply.
    """
    affected_columns = set(table.columns if changed is None else changed)
    affected_columns |= {
        field.name for field in table.fields if field.after in affected_columns
    }
    if table.name == "bonus_grades":
        affected_columns.add("bonus_grade")
    db = prune_parent_tables(db, rows, table)
    validated = check_values(
        apply_business_rule(db, rows, table), table, affected_columns
    )
    return check_foreign_keys(db, validated, table, affected_columns)


def reject_duplicates(
    validated: DataFrame,
    existing: DataFrame,
    unique: Sequence[Sequence[str]],
    arrival: str,
) -> DataFrame:
    """Reject rows that duplicate a ``unique`` key of an existing row or an earlier accepted row.

    A row rejected on one unique key does not reserve its other unique values.
    """
    columns = sorted({column for columns in unique for column in columns})
    candidates = validated.where(ACCEPTED).selectExpr(*columns, f"{arrival} AS arrival")
    if len(unique) > 1:
        candidates = _resolve_unique_conflicts(candidates, existing, unique)
    for columns in unique:
        grouped = union_all([candidates, existing.select(*columns)]).groupBy(*columns)
        key_stats = grouped.agg(
            F.expr("min(arrival) AS _first"), F.expr("any(arrival IS NULL) AS _stored")
        )
        reason = "repeated_" + (
            "key" if len(columns) > 1 or "id" in columns else columns[0]
        )
        joined = skew_join(validated, key_stats, columns, "left")
        validated = reject(joined, [(reason, f"_stored OR _first < {arrival}")])
        validated = validated.drop("_first", "_stored")
    return validated


def _resolve_unique_conflicts(
    rows: DataFrame, existing: DataFrame, unique: Sequence[Sequence[str]]
) -> DataFrame:
    """Resolve unique key conflicts in ``arrival`` order and return the accepted conflicting rows.

    Each iteration accepts the rows that are earliest for all of their unique keys. Rows without a
    conflict cannot affect other rows, so they are never materialized.
    """
    conflicts, accepted_dfs = (
        _with_unique_conflict_flags(rows, unique, existing).where(
            "has_rival AND NOT is_taken"
        ),
        [],
    )
    while True:
        conflicts = materialize(conflicts.select(*rows.columns, "wins"))
        accepted, pending = (
            conflicts.where(condition).drop("wins")
            for condition in ("wins", "NOT wins")
        )
        accepted_dfs.append(accepted)
        if pending.isEmpty():
            return union_all(accepted_dfs)
        for columns in unique:
            pending = skew_join(
                pending, accepted.select(*columns), columns, "left_anti"
            )
        conflicts = _with_unique_conflict_flags(pending, unique)


def _with_unique_conflict_flags(
    rows: DataFrame, unique: Sequence[Sequence[str]], *existing_dfs: DataFrame
) -> DataFrame:
    """Add flags describing each row's unique key conflicts.

    ``wins``: the row is earliest for all of its keys. ``has_rival``: another row shares one of its
    keys. ``is_taken``: one of its keys is already stored.
    """
    flagged = rows.selectExpr(
        "*", "true AS wins", "false AS has_rival", "false AS is_taken"
    )
    for columns in unique:
        combined = union_all(
            [rows, *(existing.select(*columns) for existing in existing_dfs)]
        )
        key_stats = combined.groupBy(*columns).agg(
            F.expr("min(arrival) AS _first"),
            F.expr("count(*) > 1 AS _shared"),
            F.expr("any(arrival IS NULL) AS _stored"),
        )
        flagged = skew_join(flagged, key_stats, columns, "left").selectExpr(
            *rows.columns,
            "wins AND coalesce(_first = arrival, true) AS wins",
            "has_rival OR _shared IS TRUE AS has_rival",
            "is_taken OR _stored IS TRUE AS is_taken",
        )
    return flagged


def unique_columns(table: Table) -> list[list[str]]:
    """Return the table's unique columns in the format that ``reject_duplicates`` expects."""
    return [[field.name] for field in table.fields if field.unique]


def reject_calendar_conflicts(validated: DataFrame, calendar: DataFrame) -> DataFrame:
    """Reject bookings that overlap one in ``calendar``."""
    flagged = with_overlap_flag(validated, calendar, ["lab_id"], "_taken")
    return reject(flagged, [("overlap", "_taken")]).drop("_taken")


def admit_bookings(
    validated: DataFrame, calendar: DataFrame | None, arrival: str
) -> DataFrame:
    """Reject bookings that overlap one in ``calendar`` or an earlier accepted booking."""
    validated = materialize(validated)
    if calendar is not None:
        validated = materialize(reject_calendar_conflicts(validated, calendar))
    rejected = find_rejected_bookings(validated.where(ACCEPTED), arrival)
    return reject_matching(validated, rejected.select(arrival), "overlap")
