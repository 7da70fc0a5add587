"""Insert, update or delete rows in any store table, committing one new version per command.

Like SQL DML statements, commands are applied on every run and are not idempotent. Each returns
the tables that it changed, with their ``rows_before`` and ``rows_after``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import EXPORT_MARKER, VALIDATED_MARKER, Database
from rangebook.operators import deletes, writes
from rangebook.operators.relational import union_all
from rangebook.operators.writes import OnError
from rangebook.plans.results.views import register_tables
from rangebook.sources.store import Store, open_existing_store

QUARANTINE = "rejected_edits"


def insert(
    spark: SparkSession,
    store_dir: str,
    table: str,
    query: str,
    on_error: OnError | str = OnError.ABORT,
) -> DataFrame:
    """Insert the result of a SQL query, which may read files or the store's tables.

    Rows without an ``id`` are assigned one. The store is created if it does not exist. In
    quarantine mode, valid rows are stored and rejected rows are written to ``rejected_edits``.
    """
    store = Store(spark, store_dir)
    db = _open_database(store)
    return _commit_edit(
        store, table, *writes.insert(db, table, spark.sql(query), on_error)
    )


def update(
    spark: SparkSession,
    store_dir: str,
    table: str,
    where: str,
    assignments: Mapping[str, str],
    on_error: OnError | str = OnError.ABORT,
    exclude_self: bool = False,
) -> DataFrame:
    """Set columns to SQL expressions in rows matching ``where``, enforcing the table's rules."""
    store = open_existing_store(spark, store_dir)
    result = writes.update(
        _open_database(store), table, where, assignments, on_error, exclude_self
    )
    return _commit_edit(store, table, *result)


def delete(spark: SparkSession, store_dir: str, table: str, where: str) -> DataFrame:
    """Delete rows matching ``where`` and cascade to dependent rows, unless the delete is blocked."""
    store = open_existing_store(spark, store_dir)
    return _commit_edit(
        store, table, deletes.delete(_open_database(store), table, where)
    )


def _open_database(store: Store) -> Database:
    db = Database.of_store(store)
    register_tables(db)
    return db


def _commit_edit(
    store: Store, table: str, db: Database, rejected: DataFrame | None = None
) -> DataFrame:
    db_before, appends = Database.of_store(store), {}
    if rejected is not None:
        row_json = F.to_json(F.struct(*rejected.drop("reason").columns)).alias("row")
        appends[QUARANTINE] = rejected.select(
            F.lit(table).alias("table_name"), "reason", row_json
        )
    markers = {} if EXPORT_MARKER in store.marks else {VALIDATED_MARKER: True}
    db.commit_to(store, append=appends, marks=markers)
    db_after = Database.of_store(store)
    return union_all(
        db_after[name].select(
            F.lit(name).alias("table_name"),
            db_before[name].agg(F.count("*")).scalar().alias("rows_before"),
            F.count("*").alias("rows_after"),
        )
        for name in sorted(db.changed | {table})
    )
