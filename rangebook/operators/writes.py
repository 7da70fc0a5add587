"""Inserts and updates. Both return a new database without modifying their input."""

from collections.abc import Mapping
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.model import TABLES, Table
from rangebook.operators import validation
from rangebook.operators.conflicts import with_reschedule_conflicts
from rangebook.operators.relational import skew_join
from rangebook.operators.scans import order_by_integer, with_new_ids
from rangebook.operators.verdicts import ACCEPTED, REJECTED, reject
from rangebook.sources.revisions import Edit
from rangebook.sources.scratch import materialize

# Rows are selected by a predicate, or by a semi join on all columns of a DataFrame.
Selection = Column | str | DataFrame


class OnError(StrEnum):
    """How to handle a batch that contains an invalid row."""

    ABORT = "abort"
    QUARANTINE = "quarantine"


class WriteRejected(Exception):
    """An atomic write was aborted with no changes. ``rejected`` holds the invalid rows."""

    def __init__(self, table_name: str, rejected: DataFrame):
        super().__init__(
            f"The write to {table_name} was rejected, and nothing was changed"
        )
        self.rejected = rejected


class WriteResult(NamedTuple):
    db: Database
    rejected: DataFrame


def insert(
    db: Database,
    table_name: str,
    batch: DataFrame,
    on_error: OnError | str = OnError.ABORT,
    order_by: str | None = None,
    by_position: bool = False,
) -> WriteResult:
    """Append a batch to a table, applying the table's business rule and all of its constraints.

    Values may be typed or strings, and missing columns take their defaults. Without an ``id``
    column, accepted rows get ids from the table's id sequence. ``order_by``, a unique integer
    column, determines id order and precedence in unique key or booking conflicts; the default is
    the order in which the batch is read.
    """
    table = TABLES[table_name]
    if by_position:
        batch = validation.rename_by_position(batch, table)
    _require_known_columns(table, set(batch.columns) - {order_by})
    arrival_order = (
        F.col(order_by).cast("bigint") if order_by else F.monotonically_increasing_id()
    )
    typed = validation.cast_to_schema(validation.with_defaults(batch, table), table)
    validated = materialize(
        validation.validate_rows(
            db, _materialize_arrival_order(typed, arrival_order), table
        )
    )

    has_key = set(table.key) <= set(validated.columns)
    unique_keys = ([table.key] if has_key else []) + validation.unique_columns(table)
    lookup_db = db.near(table_name, validated) if unique_keys == [table.key] else db
    validated = validation.reject_duplicates(
        validated, lookup_db[table_name], unique_keys, "_arrival"
    )
    if table_name == "lab_reservations":
        validated = validation.admit_bookings(
            validated, db.submitted(table_name), "_arrival"
        )
    validated = materialize(validated)

    rejected = _handle_rejections(table, validated.drop("_arrival"), on_error)
    accepted = validated.where(ACCEPTED)
    if not has_key:
        accepted = materialize(
            with_new_ids(
                accepted, db.used_ids(table_name), order_by_integer("_arrival")
            )
        )
    return WriteResult(
        db.extended(table_name, accepted.select(table.columns)), rejected
    )


def _materialize_arrival_order(df: DataFrame, arrival_order: Column) -> DataFrame:
    """Materialize the arrival order before any shuffle, so that a retry cannot change it."""
    return materialize(df.withColumn("_arrival", arrival_order))


def update(
    db: Database,
    table_name: str,
    where: Selection,
    assignments: Mapping[str, Column | str],
    on_error: OnError | str = OnError.ABORT,
    exclude_self: bool = False,
) -> WriteResult:
    """Update the selected rows, reapplying the table's business rule and constraints.

    A rejected row keeps its old values. Every updated bonus gets its extra point again, and a
    booking conflicts with its own previous period unless ``exclude_self`` is set.
    """
    validated = materialize(
        validate_update(db, table_name, where, assignments, exclude_self)
    )
    rejected = _handle_rejections(TABLES[table_name], validated, on_error)
    changes = validated.where(ACCEPTED).select(TABLES[table_name].columns)
    return WriteResult(
        db.edited(**{table_name: build_overwrite_edit(changes)}), rejected
    )


def validate_update(
    db: Database,
    table_name: str,
    where: Selection,
    assignments: Mapping[str, Column | str],
    exclude_self: bool = False,
) -> DataFrame:
    """Return the selected rows with their new values and a ``reason`` for any rejection.

    A unique value or lab slot is unavailable if any row held it before the update, or if it is
    assigned to an updated row with a lower id.
    """
    table = TABLES[table_name]
    _require_known_columns(table, set(assignments))
    if table.key != ("id",) or "id" in assignments:
        raise ValueError(
            f"The key of {table_name} cannot be updated; delete and insert instead"
        )
    new_values = {
        c: F.expr(v) if isinstance(v, str) else v for c, v in assignments.items()
    }
    typed = validation.cast_to_schema(
        select_rows(db[table_name], where).withColumns(new_values), table
    )
    validated = validation.validate_rows(db, typed, table, changed=assignments)
    for (column,) in validation.unique_columns(table):
        if column in assignments:
            other_rows = db[table_name].join(
                validated.where(ACCEPTED), ["id", column], "left_anti"
            )
            old_values = db[table_name].selectExpr("id", column, "true AS _keeps_value")
            joined = validated.join(old_values, ["id", column], "left")
            precedence = "struct(_keeps_value IS NULL AS moves, id)"
            validated = validation.reject_duplicates(
                joined, other_rows, [[column]], precedence
            )
            validated = materialize(validated.drop("_keeps_value"))
    if table_name == "lab_reservations":
        flagged = with_reschedule_conflicts(materialize(validated), db[table_name])
        has_conflict = "hits_other" if exclude_self else "hits_other OR hits_self"
        validated = reject(flagged, [("overlap", has_conflict)]).drop(
            "hits_other", "hits_self"
        )
        validated = validation.admit_bookings(validated, None, "id")
    return validated


def select_rows(df: DataFrame, where: Selection) -> DataFrame:
    if isinstance(where, DataFrame):
        return skew_join(df, where, where.columns, "left_semi")
    return df.where(where)


def build_overwrite_edit(changes: DataFrame) -> Edit:
    """Wrap ``apply_changes`` in a table ``Edit``."""
    return Edit(changes.select("id"), lambda df: apply_changes(df, changes))


def apply_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite the columns present in ``changes``, including nulls, on rows with a matching id."""
    changed_columns = [name for name in changes.columns if name != "id"]
    merged = df.join(
        changes.select("id", F.struct(*changed_columns).alias("_new")), "id", "left"
    )
    return merged.selectExpr(
        *(
            f"if(_new IS NULL, {c}, _new.{c}) AS {c}" if c in changed_columns else c
            for c in df.columns
        )
    )


def _require_known_columns(table: Table, columns: set[str]) -> None:
    if unknown := columns.difference(table.columns):
        raise ValueError(f"{table.name} has no column {', '.join(sorted(unknown))}")


def _handle_rejections(
    table: Table, validated: DataFrame, on_error: OnError | str
) -> DataFrame:
    rejected = validated.where(REJECTED)
    if OnError(on_error) is OnError.ABORT and not rejected.isEmpty():
        raise WriteRejected(table.name, rejected)
    return rejected
