"""Move a closed term's activity to a self-contained archive, preserving referential integrity."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import VALIDATED_MARKER, Database
from rangebook.jobs.indexes import write_tables
from rangebook.jobs.load import load_export
from rangebook.model import TABLES
from rangebook.operators.components import connected_components
from rangebook.operators.constraints import row_key_exprs
from rangebook.operators.id_sets import IdSet
from rangebook.operators.relational import skew_join, union_all
from rangebook.sources.filesystem import Folder
from rangebook.sources.revisions import Edit
from rangebook.sources.scratch import (
    materialize,
    materialize_all,
    new_scratch_path,
    scratch_scope,
)
from rangebook.sources.store import Store, open_existing_store

END_OF_TERM = datetime(2026, 2, 1)

# Manifest table listing every row in an archive.
ARCHIVED_ROWS_TABLE = "archived_rows"

# Filters a DataFrame to the rows inside the term, or to the rest with ``inside=False``.
_RowFilter = Callable[..., DataFrame]


def archive_closed_term(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = END_OF_TERM,
) -> DataFrame:
    """Load an export into ``<output_dir>/live`` and archive a term to ``<output_dir>/archive``."""
    base_dir = output_dir or new_scratch_path(spark)
    load_export(Store(spark, f"{base_dir}/live"), data_dir)
    return archive_term(spark, f"{base_dir}/live", f"{base_dir}/archive", cutoff)


def archive_term(
    spark: SparkSession,
    store_dir: str,
    archive_dir: str,
    cutoff: datetime = END_OF_TERM,
) -> DataFrame:
    """Move exercises and bookings that ended by ``cutoff`` to a separate archive store.

    Reports, grades and bonuses move with their exercise. An exercise is retained if it is
    transitively linked to one that ends after the cutoff, through grades that reference another
    exercise's report. Referenced rows and the archived scenarios' link rows are also copied, so
    every query works on the archive. The result lists each archived row with an ``action`` of
    ``moved`` or ``copied``.

    The archive is committed first, then a new version of the live store. A run interrupted between
    the two commits is redone on retry, and rerunning a completed one is a no-op. Each term needs
    its own archive directory.
    """
    live = open_existing_store(spark, store_dir)
    archive = Store(spark, archive_dir)
    db = Database.of_store(live)
    term = f"{Folder(spark, store_dir).address} until {cutoff}"
    if not db.validated:
        raise ValueError(f"{store_dir} holds tables that were never validated")
    if archive.version and archive.marks.get("term") != term:
        raise ValueError(f"{archive_dir} is a store, but not the archive of {term}")
    if archive.marks.get("receipt") not in live.marks:
        with scratch_scope(spark):
            filters = _build_archive_filters(db, cutoff)
            commit_marker = f"archived {uuid4().hex}"
            keys_to_move = (
                row_filter(_select_key_columns(db, name))
                for name, row_filter in filters.items()
            )
            moved_keys = dict(zip(filters, materialize_all(*keys_to_move)))
            _write_archive(
                db,
                archive,
                filters,
                moved_keys,
                {"term": term, "receipt": commit_marker},
            )
            deletes = {
                name: Edit(
                    moved_keys[name].select("id"), partial(row_filter, inside=False)
                )
                for name, row_filter in filters.items()
            }
            db.edited(**deletes).commit_to(live, marks={commit_marker: archive.root})
    return archive[ARCHIVED_ROWS_TABLE]


def _write_archive(
    db: Database,
    archive: Store,
    filters: dict[str, _RowFilter],
    moved_keys: dict[str, DataFrame],
    marks: dict,
) -> None:
    archived_keys = _with_referenced_rows(db, moved_keys)
    tables = {name: row_filter(db[name]) for name, row_filter in filters.items()} | {
        name: db[name].join(df, list(TABLES[name].key), "semi")
        for name, df in archived_keys.items()
        if name not in moved_keys
    }
    written = write_tables(
        archive, tables, {name: df.count() for name, df in archived_keys.items()}
    )
    actions = dict.fromkeys(archived_keys, "copied") | dict.fromkeys(
        moved_keys, "moved"
    )
    manifest_df = union_all(
        df.selectExpr(*row_key_exprs(TABLES[name]), f"'{actions[name]}' AS action")
        for name, df in archived_keys.items()
    )
    written[ARCHIVED_ROWS_TABLE] = archive.write(ARCHIVED_ROWS_TABLE, manifest_df)
    archive.start_over(written, marks | {VALIDATED_MARKER: True})


def _build_archive_filters(db: Database, cutoff: datetime) -> dict[str, _RowFilter]:
    """Build per-table filters that separate archived rows from retained rows at scan time."""
    has_ended = f"end_time <= TIMESTAMP_NTZ '{cutoff}'"
    reports = db.keyed("reports", "report_id", "exercise_id AS b")
    edges = skew_join(
        db["grades"].selectExpr("report_id", "exercise_id AS a"), reports, "report_id"
    )
    components = connected_components(edges.where("a <> b").select("a", "b").distinct())
    active_nodes = db.table("exercises", f"NOT {has_ended}").selectExpr("id AS node")
    active_components = (
        components.join(active_nodes, "node", "semi").select("component").distinct()
    )
    retained_ids = skew_join(
        components, active_components, "component", "semi"
    ).selectExpr("node AS id")
    exercise_ids = IdSet.of(
        db.table("exercises", has_ended).join(retained_ids, "id", "anti")
    )

    def filter_bookings(df: DataFrame, inside: bool = True) -> DataFrame:
        return df.where(F.expr(has_ended) == inside)

    filter_by_exercise = partial(exercise_ids.pick, column="exercise_id")
    return {
        "exercises": partial(exercise_ids.pick, column="id"),
        **dict.fromkeys(("reports", "grades", "bonus_grades"), filter_by_exercise),
        "lab_reservations": filter_bookings,
    }


def _with_referenced_rows(
    db: Database, moved_keys: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Add the keys of referenced rows and of archived scenarios' link rows, child tables first."""
    archived_keys = dict(moved_keys)
    for table in reversed(TABLES.values()):
        if table.name in moved_keys:
            continue
        key_field = table[table.key[0]]
        referenced_ids = union_all(
            df.selectExpr(f"{field.name} AS {key_field.name}")
            for child, df in archived_keys.items()
            for field in TABLES[child].foreign_keys
            if field.parent == (key_field.parent or table.name)
        )
        keys_to_copy = skew_join(
            _select_key_columns(db, table.name),
            referenced_ids.distinct(),
            key_field.name,
            "semi",
        )
        archived_keys[table.name] = materialize(keys_to_copy)
    return archived_keys


def _select_key_columns(db: Database, name: str) -> DataFrame:
    """Select the primary and foreign key columns, which suffice to decide what to archive."""
    table = TABLES[name]
    columns = dict.fromkeys([*table.key, *(field.name for field in table.foreign_keys)])
    return db[name].select(*columns)
