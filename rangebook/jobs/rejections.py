"""Trace rows rejected for a missing parent back to their root causes.

A *missing parent* is referenced by a row but absent from the store. A *root cause* is a missing
parent that references no other missing parent. Root causes are propagated in dependency order,
with one join per table. The schema has few foreign key paths, so each row has few root causes,
even when a root cause has many dependent rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Database
from rangebook.jobs.load import load_export
from rangebook.jobs.workspace import run_in_dependency_order
from rangebook.model import TABLES, Table
from rangebook.operators.constraints import find_orphans, row_key_exprs, value_checks
from rangebook.operators.relational import skew_join, union_all, with_match_flag
from rangebook.sources.scratch import materialize, scratch_scope
from rangebook.sources.store import Store, open_existing_store, open_store

DEPENDENTS_TABLE = "rejection_dependents"
ROOT_CAUSES_TABLE = "rejection_roots"

_PARENT_TABLES = {
    field.parent for table in TABLES.values() for field in table.foreign_keys
}


def trace_rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load an export, then run ``trace_quarantine`` on the resulting store."""
    store = open_store(spark, output_dir)
    load_export(store, data_dir)
    return trace_quarantine(spark, store.root)


def trace_quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    """List the missing and invalid rows that block others from loading, most dependents first.

    The ``cause`` is ``missing``, ``duplicate`` if the row only violates a unique constraint, or
    otherwise ``invalid``. ``direct_rows`` counts the rows that reference it directly.
    ``dependent_rows`` counts its dependents at any depth, regardless of their other violations,
    and ``sole_rows`` counts those with no other root cause.

    Writes each dependent row with its root causes to ``rejection_dependents``, and each root cause
    with its ``broken_rules`` to ``rejection_roots``. After fixing a root cause, run
    ``retry_quarantined`` to load its dependents.
    """
    store = open_existing_store(spark, store_dir)
    db, traced_tables = Database.of_store(store), {}

    def trace_table(name: str) -> None:
        traced_tables[name] = materialize(
            _with_root_causes(
                db, _get_unresolved_rows(store, db, name), TABLES[name], traced_tables
            )
        )

    with scratch_scope(spark):
        run_in_dependency_order(
            spark, [name for name in TABLES if TABLES[name].foreign_keys], trace_table
        )
        dependents = store.write(DEPENDENTS_TABLE, union_all(traced_tables.values()))
    violations = union_all(
        _find_violations(db, _get_unresolved_rows(store, db, name), TABLES[name])
        for name in _PARENT_TABLES
    )
    root_causes = _count_dependents(store.read(dependents)).join(
        violations, ["table_name", "row_id"], "left"
    )
    count_columns = ("direct_rows", "dependent_rows", "dependent_grades", "sole_rows")
    summary = root_causes.selectExpr(
        *(
            "table_name",
            "row_id",
            "coalesce(cause, 'missing') AS cause",
            *count_columns,
        ),
        "coalesce(broken_rules, array()) AS broken_rules",
    )
    store.commit(replace={DEPENDENTS_TABLE: dependents, ROOT_CAUSES_TABLE: summary})
    sort_order = [F.desc("dependent_rows"), "table_name", "row_id"]
    return store[ROOT_CAUSES_TABLE].drop("broken_rules").orderBy(sort_order)


def _get_unresolved_rows(store: Store, db: Database, name: str) -> DataFrame:
    """Return the quarantined rows whose key is still absent from the table."""
    rows = store[f"{name}_quarantine"].where("reason <> 'repeated_row'")
    return rows.join(db[name], list(TABLES[name].key), "anti")


def _with_root_causes(
    db: Database, rows: DataFrame, table: Table, traced_tables: dict
) -> DataFrame:
    """Return orphaned rows with their ``roots``, propagating those found in ``traced_tables``."""
    parent_map_args = ", ".join(
        f"'{field.name}', '{field.parent}'" for field in table.foreign_keys
    )
    parent_expr = f"struct(map({parent_map_args})[column_name] AS table_name, missing_id AS row_id) AS parent"
    orphans = find_orphans(db, rows, table, table.foreign_keys).selectExpr(
        *table.key, parent_expr
    )
    traced_parents = [
        traced_tables[field.parent]
        for field in table.foreign_keys
        if field.parent in traced_tables
    ]
    roots_expr = "array(parent)"
    if traced_parents:
        inherited_roots = union_all(traced_parents).selectExpr(
            "struct(table_name, row_id) AS parent",
            "arrays_zip(roots.table_name, roots.row_id) AS inherited",
        )
        orphans = skew_join(orphans, inherited_roots, "parent", "left")
        roots_expr = f"nvl(inherited, {roots_expr})"
    root_struct = "struct(root.table_name, root.row_id, is_direct)"
    return (
        orphans.selectExpr("*", f"explode({roots_expr}) AS root")
        .repartition(*table.key)
        .groupBy(*table.key, "root")
        .agg(F.expr("any(root = parent) AS is_direct"))
        .groupBy(*table.key)
        .agg(F.expr(f"sort_array(collect_list({root_struct})) AS roots"))
        .selectExpr(*row_key_exprs(table), "roots")
    )


def _count_dependents(dependents: DataFrame) -> DataFrame:
    exploded_roots = dependents.selectExpr(
        "table_name = 'grades' AS is_grade",
        "size(roots) = 1 AS is_sole",
        "inline(roots)",
    )
    return exploded_roots.groupBy("table_name", "row_id").agg(
        F.expr("count_if(is_direct) AS direct_rows"),
        F.expr("count(*) AS dependent_rows"),
        F.expr("count_if(is_grade) AS dependent_grades"),
        F.expr("count_if(is_sole) AS sole_rows"),
    )


def _find_violations(db: Database, rows: DataFrame, table: Table) -> DataFrame:
    """Return each rejected row's ``cause`` and all its ``broken_rules`` as ``column:reason``."""
    unique_columns = [field.name for field in table.fields if field.unique]
    rule_exprs = ["if(reason = 'repeated_key', 'id:repeated_key', NULL)"]
    for column in unique_columns:
        rows = with_match_flag(rows, db[table.name].select(column), f"repeats_{column}")
        rule_exprs.append(f"if(repeats_{column}, '{column}:repeated', NULL)")
    for check in value_checks(table):
        raw_value = f"get_json_object(unreadable_values, '$.{check.column}')"
        reason = f"nvl2({raw_value}, 'unreadable', '{check.reason}')"
        rule_exprs.append(f"if({check.broken}, '{check.column}:' || {reason}, NULL)")
    is_duplicate = F.col("reason").isin(
        [f"repeated_{column}" for column in unique_columns]
    )
    violations_expr = (
        f"flatten(collect_set(array_compact(array({', '.join(rule_exprs)}))))"
    )
    return rows.groupBy(
        F.lit(table.name).alias("table_name"), F.expr("id AS row_id")
    ).agg(
        F.when(F.every(is_duplicate), "duplicate").otherwise("invalid").alias("cause"),
        F.expr(f"sort_array(array_distinct({violations_expr})) AS broken_rules"),
    )
