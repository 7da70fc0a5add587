"""Dump and restore all model tables as CSV for a relational database, reconciling on restore."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import VALIDATED_MARKER, Database
from rangebook.functions.marks import weighted_grade
from rangebook.jobs.indexes import write_tables
from rangebook.jobs.load import load_export
from rangebook.model import MARK, TABLES, Table
from rangebook.operators import constraints
from rangebook.operators.controls import profile_columns, compute_control_totals
from rangebook.operators.grading import EARLY_FINISH_BONUS
from rangebook.operators.intervals import filter_valid_periods, build_overlap_edges
from rangebook.operators.relational import union_all
from rangebook.operators.validation import unique_columns
from rangebook.session import run_in_parallel
from rangebook.sources.dumps import InvalidDumpError, Dump
from rangebook.sources.scratch import new_scratch_path
from rangebook.sources.store import Store, open_existing_store


def dump_and_restore(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load an export, dump it, and restore a second store using only the dump.

    The steps write to ``loaded``, ``dump`` and ``restored`` under ``output_dir``. Returns the
    result of ``restore_dump``.
    """
    base_dir = output_dir or new_scratch_path(spark)
    load_export(Store(spark, f"{base_dir}/loaded"), data_dir)
    dump_store(spark, f"{base_dir}/loaded", f"{base_dir}/dump")
    return restore_dump(spark, f"{base_dir}/dump", f"{base_dir}/restored")


def dump_store(spark: SparkSession, store_dir: str, dump_dir: str) -> DataFrame:
    """Write a validated store's 14 tables as CSV, with a manifest of load order and control totals.

    The dump supersedes earlier ones in ``dump_dir`` without deleting their files. The result lists
    each table's ``folder`` and ``row_count``, parent tables first.
    """
    db = Database.of_store(open_existing_store(spark, store_dir))
    dump = Dump(spark, dump_dir)
    if not db.validated:
        raise ValueError(f"{store_dir} holds tables that were never validated")

    def dump_table(table: Table) -> dict:
        return dump.write(table, db[table.name]) | compute_control_totals(
            db[table.name], table
        )

    entries = run_in_parallel(
        spark, [partial(dump_table, table) for table in TABLES.values()]
    )
    dump.publish(entries)
    values_sql = ", ".join(
        f"('{entry['name']}', '{entry['folder']}', {entry['rows']}L)"
        for entry in entries
    )
    return spark.sql(f"VALUES {values_sql} AS dumped(table_name, folder, row_count)")


def restore_dump(spark: SparkSession, dump_dir: str, store_dir: str) -> DataFrame:
    """Restore a dump as a new store version containing only its tables, with values unchanged.

    Business rules are not reapplied, so the early-finish bonus is not added twice. A dump that is
    incomplete, differs from its manifest, or violates a key, foreign key or other constraint raises
    ``InvalidDumpError``, and nothing is committed. The result has the counts and the
    ``control_total`` of every column.
    """
    dump = Dump(spark, dump_dir)
    store = Store(spark, store_dir)
    entries = {entry["name"]: entry for entry in dump.manifest()}
    if missing := [name for name in TABLES if name not in entries]:
        raise InvalidDumpError(f"The manifest lacks {', '.join(missing)}")
    tables = {name: dump.read(table, entries[name]) for name, table in TABLES.items()}
    claimed_bonus = (F.col("bonus_grade") - EARLY_FINISH_BONUS).try_cast(MARK)
    tables["bonus_grades"] = tables["bonus_grades"].withColumn(
        "claimed_bonus", claimed_bonus
    )
    written = write_tables(
        store, tables, {name: entry["rows"] for name, entry in entries.items()}
    )
    db = Database(spark).with_tables(
        **{name: store.read(files) for name, files in written.items()}
    )
    run_in_parallel(
        spark,
        [
            partial(_verify_restored_table, db, TABLES[name], entries[name])
            for name in TABLES
        ],
    )
    store.start_over(written, {VALIDATED_MARKER: True})
    return union_all(profile_columns(db[name], table) for name, table in TABLES.items())


def _verify_restored_table(db: Database, table: Table, entry: dict) -> None:
    actual = compute_control_totals(db[table.name], table)
    mismatched_columns = [
        c
        for c, totals in actual["columns"].items()
        if totals != entry["columns"].get(c)
    ]
    if mismatched_columns or actual["rows"] != entry["rows"]:
        raise InvalidDumpError(
            f"{table.name} differs from the manifest in {', '.join(mismatched_columns) or 'rows'}"
        )
    if violations := sorted(
        reason
        for (reason,) in union_all(_find_violations(db, table)).distinct().collect()
    ):
        raise InvalidDumpError(
            f"{table.name} breaks the model: {', '.join(violations)}"
        )


def _find_violations(db: Database, table: Table) -> Iterator[DataFrame]:
    """Yield DataFrames with the ``reason`` for each violation that a load would have rejected."""
    rows = db[table.name]
    for key in (table.key, *unique_columns(table)):
        yield constraints.find_key_violations(rows, key).selectExpr("problem AS reason")
    if checks := constraints.value_checks(table):
        yield constraints.find_violations(rows, checks).select("reason")
    for field in table.foreign_keys:
        yield constraints.find_missing_parents(db, rows, field).selectExpr(
            "'unknown_parent' AS reason"
        )
    if table.name == "grades":
        incorrect_grades = rows.where(
            ~F.col("final_grade").eqNullSafe(weighted_grade())
        )
        yield incorrect_grades.selectExpr("'bad_final_grade' AS reason")
    if table.name == "lab_reservations":
        overlaps = build_overlap_edges(
            filter_valid_periods(rows, ["lab_id"]), ["lab_id"], "id"
        )
        yield overlaps.selectExpr("'overlap' AS reason")
