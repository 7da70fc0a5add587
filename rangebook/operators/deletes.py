"""Delete propagation along foreign keys: cascade, set null, or block.

All targets are traced together, with one join per foreign key, and every effect records the target
that caused it. Targets are therefore evaluated independently, and a blocked one affects no other.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.model import TABLES, Field, OnDelete, Table
from rangebook.operators.constraints import row_key_exprs
from rangebook.operators.relational import skew_join, union_all, with_match_flag
from rangebook.operators.writes import Selection, WriteRejected, select_rows
from rangebook.sources.revisions import Edit
from rangebook.sources.scratch import materialize

TARGET_KEY = ["target_table", "target_id"]

# The only SET DEFAULT foreign key is required and has no default, so it blocks the delete.
_ON_DELETE_EFFECTS = {
    OnDelete.CASCADE: "deleted",
    OnDelete.SET_NULL: "cleared",
    OnDelete.SET_DEFAULT: "blocking",
}
_PARENT_TABLES = {
    field.parent for table in TABLES.values() for field in table.foreign_keys
}


def delete(db: Database, table_name: str, where: Selection) -> Database:
    """Delete the selected rows atomically, or raise ``WriteRejected`` with the blocking rows."""
    effects = _trace_statement(db, table_name, where)
    blockers = _find_statement_blockers(effects)
    if not blockers.isEmpty():
        raise WriteRejected(table_name, blockers)
    return apply_delete_effects(db, effects)


def delete_blockers(db: Database, table_name: str, where: Selection) -> DataFrame:
    """Return grades left referencing a missing report if all the selected rows were deleted."""
    return _find_statement_blockers(_trace_statement(db, table_name, where))


def _trace_statement(db: Database, table_name: str, where: Selection) -> DataFrame:
    return trace_deletes(db, {table_name: select_rows(db.submitted(table_name), where)})


def _find_statement_blockers(effects: DataFrame) -> DataFrame:
    deleted = effects.where("effect = 'deleted'").select("table_name", "row_id")
    return skew_join(
        effects.where("effect = 'blocking'"), deleted, deleted.columns, "left_anti"
    )


def find_existing_targets(
    db: Database, targets: DataFrame, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Return, per table, the existing ids among ``targets`` (``target_table``, ``target_id``)."""

    def get_target_ids(table: str) -> DataFrame:
        return (
            targets.where(f"target_table = '{table}'")
            .selectExpr("target_id AS id")
            .distinct()
        )

    return {
        table: db.keyed(table, "id").join(get_target_ids(table), "id", "semi")
        for table in tables
    }


def trace_deletes(db: Database, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the effects of deleting each target row independently.

    ``targets`` maps table names to the rows to delete. The result has one row per target
    (``target_table``, ``target_id``) and affected row (``table_name``, ``row_id``, ``asset_id``).
    ``effect`` is ``deleted``, ``cleared`` or ``blocking``; the last two record the foreign key in
    ``column_name`` and its value in ``old_value``. Cascades are resolved first, so a row deleted
    by a target is never also cleared or blocking for that target.
    """
    deleted: dict[str, DataFrame] = {}
    non_cascade_effects = []
    for name, table in TABLES.items():
        affected_fks = [
            field for field in table.foreign_keys if field.parent in deleted
        ]
        children_by_fk = {
            f: _find_child_rows(db, table, f, deleted[f.parent]) for f in affected_fks
        }
        to_delete = [
            df
            for field, df in children_by_fk.items()
            if field.on_delete is OnDelete.CASCADE
        ]
        if name in targets:
            target_exprs = (f"'{name}' AS target_table", f"{table.key[0]} AS target_id")
            to_delete.append(
                targets[name].selectExpr(*target_exprs, *row_key_exprs(table))
            )
        if to_delete:
            df = union_all(to_delete).selectExpr(
                *TARGET_KEY, "table_name", "row_id", "asset_id", "'deleted' AS effect"
            )
            deleted[name] = (
                materialize(df.distinct()) if name in _PARENT_TABLES else df.distinct()
            )
        for field, df in children_by_fk.items():
            if field.on_delete is not OnDelete.CASCADE:
                if name in deleted:
                    df = df.join(deleted[name], [*TARGET_KEY, "row_id"], "left_anti")
                non_cascade_effects.append(df)
    empty_effects = db.spark.range(0).selectExpr(
        *("'' AS target_table", "id AS target_id"),
        *("'' AS table_name", "id AS row_id", "id AS asset_id"),
        *("'' AS effect", "'' AS column_name", "id AS old_value"),
    )
    return materialize(
        union_all([empty_effects, *deleted.values(), *non_cascade_effects])
    )


def _find_child_rows(
    db: Database, table: Table, field: Field, parents: DataFrame
) -> DataFrame:
    """Return rows whose ``field`` references a deleted parent, once per originating target."""
    parent_keys = parents.selectExpr(*TARGET_KEY, "row_id AS old_value")
    children = db.submitted(table.name).selectExpr(
        *row_key_exprs(table), f"{field.name} AS old_value"
    )
    if table.name in db.with_copies:
        # Spark filters at the scan if it can broadcast the parents; otherwise it deduplicates first.
        children = skew_join(children.distinct(), parent_keys, "old_value", "left_semi")
    return skew_join(children, parent_keys, "old_value").selectExpr(
        "*",
        f"'{_ON_DELETE_EFFECTS[field.on_delete]}' AS effect",
        f"'{field.name}' AS column_name",
    )


def with_blocked(effects: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag that is true for every effect of a blocked target."""
    blocked_targets = effects.where("effect = 'blocking'").select(TARGET_KEY).distinct()
    return with_match_flag(effects, materialize(blocked_targets), "blocked")


def apply_delete_effects(db: Database, effects: DataFrame) -> Database:
    """Return the database with ``effects`` applied."""
    changes = effects.where("effect <> 'blocking'")
    (changed_tables,) = changes.agg(F.collect_set("table_name")).first()
    return db.edited(
        **{name: _build_edit(TABLES[name], changes) for name in changed_tables}
    )


def _build_edit(table: Table, effects: DataFrame) -> Edit:
    set_null_cols = [
        f.name for f in table.foreign_keys if f.on_delete is OnDelete.SET_NULL
    ]
    key_mapping = dict(zip(table.key, ("row_id", "asset_id")))
    table_effects = effects.where(f"table_name = '{table.name}'")
    row_actions = table_effects.groupBy(*key_mapping.values()).agg(
        F.expr("any(effect = 'deleted') AS deleted"),
        *(
            F.expr(f"any(column_name = '{name}') AS clear_{name}")
            for name in set_null_cols
        ),
    )
    # Use null-safe equality for link tables, whose unvalidated rows can have nulls in the key.
    eq_operator = "<=>" if len(key_mapping) > 1 else "="
    join_condition = " AND ".join(
        f"{key} {eq_operator} {name}" for key, name in key_mapping.items()
    )

    def apply(df: DataFrame) -> DataFrame:
        remaining = df.join(row_actions, F.expr(join_condition), "left").where(
            "deleted IS NOT TRUE"
        )
        return remaining.selectExpr(
            *(
                f"if(clear_{c}, NULL, {c}) AS {c}" if c in set_null_cols else c
                for c in df.columns
            )
        )

    return Edit(table_effects.select(*key_mapping.values()).toDF(*key_mapping), apply)
