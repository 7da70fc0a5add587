"""Storage-independent access to the lab's tables as DataFrames."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cache, partial
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.model import TABLES
from rangebook.operators.sieve import deduplicate
from rangebook.session import run_in_parallel, should_prefilter
from rangebook.sources.export import get_input_size, read_table
from rangebook.sources.revisions import Edit, Revision, commit_revisions
from rangebook.sources.sequences import IdSequence
from rangebook.sources.store import Changes, Store

# Export tables that may contain duplicates because rows can be sent more than once.
RESENT_TABLES = frozenset(
    {
        "attack_scenario_cves",
        "attack_scenario_vms",
        "bonus_grades",
        "exercises",
        "grades",
        "lab_reservations",
        "reports",
    }
)

_ID_KEYED_TABLES = tuple(name for name, table in TABLES.items() if table.key == ("id",))

# A store of model tables has one of two markers: either all rows were validated on write, or
# they were loaded as-is from the export that the marker points to.
VALIDATED_MARKER = "validated"
EXPORT_MARKER = "export"

# Approximate minimum size of a value in Parquet, so row count estimates err on the high side.
_BYTES_PER_VALUE = 3


@dataclass(frozen=True)
class Database:
    """An immutable set of lazily loaded model tables. Writes return a new instance.

    ``Database(spark)`` is empty. ``export`` is the source directory of unvalidated rows, if any,
    and ``with_copies`` names the tables that may still contain duplicates. ``changed`` names the
    tables that differ from the store and version in ``opened_at``. For tables in ``revisions``,
    only changed files need to be written. ``sequences`` tracks each table's id high-water mark
    as of when it was opened.
    """

    spark: SparkSession
    readers: Mapping[str, Callable[[], DataFrame]] = field(default_factory=dict)
    with_copies: frozenset[str] = frozenset()
    export: str | None = None
    opened_at: tuple[str, int] | None = None
    changed: frozenset[str] = frozenset()
    revisions: Mapping[str, Revision] = field(default_factory=dict)
    sequences: Mapping[str, IdSequence] = field(default_factory=dict)

    @classmethod
    def of_export(
        cls, spark: SparkSession, data_dir: str, by_position: bool = False
    ) -> "Database":
        readers = {
            name: cache(partial(read_table, spark, data_dir, table, by_position))
            for name, table in TABLES.items()
        }
        sequences = {name: IdSequence(name, readers[name]) for name in _ID_KEYED_TABLES}
        return cls(spark, readers, RESENT_TABLES, str(data_dir), sequences=sequences)

    @classmethod
    def of_store(cls, store: Store) -> "Database":
        """Open a store's tables, falling back to its source export for those it never modified."""
        export = store.marks.get(EXPORT_MARKER)
        base = cls.of_export(store.spark, export) if export else cls(store.spark)
        stored = {
            name: Revision(store, store.tables[name])
            for name in TABLES
            if name in store
        }
        sequences = {
            name: IdSequence.of_store(store, name)
            for name in _ID_KEYED_TABLES
            if name in stored
        }
        return replace(
            base._with_revisions(stored),
            opened_at=(store.root, store.version),
            sequences={**base.sequences, **sequences},
        )

    @property
    def validated(self) -> bool:
        """Whether every row was validated on write."""
        return self.export is None

    def __contains__(self, name: str) -> bool:
        return name in self.readers

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def table(self, name: str, where: Column | str | None = None) -> DataFrame:
        """Return one row per key. ``where`` is pushed down to the scan, before deduplication.

        Deduplication shuffles the selected columns by key, so a later join on the key needs no
        further shuffle. Use ``scan`` instead when passing full rows downstream.
        """
        df = self.submitted(name)
        if where is not None:
            df = df.where(where)
        return (
            df.dropDuplicates(list(TABLES[name].key))
            if name in self.with_copies
            else df
        )

    def scan(self, name: str) -> DataFrame:
        """Return the same rows as ``table``. Large tables shuffle full rows only for duplicates."""
        if name not in self.with_copies:
            return self.submitted(name)
        if not should_prefilter(self.spark, n_rows := self.row_estimate(name)):
            return self[name]
        return deduplicate(self.submitted(name), TABLES[name].key, n_rows)

    def row_estimate(self, name: str) -> float:
        """Estimate the row count from file sizes, erring high; infinite if there are no files."""
        if name in self.revisions:
            n_bytes = self.revisions[name].n_bytes()
        else:
            n_bytes = (
                get_input_size(self.spark, self.export, TABLES[name])
                if self.export
                else inf
            )
        return n_bytes / (_BYTES_PER_VALUE * len(TABLES[name].supplied))

    def submitted(self, name: str) -> DataFrame:
        """Return rows without deduplicating, which saves a shuffle when duplicates are harmless."""
        if name in self.readers:
            return self.readers[name]()
        null_exprs = (
            f"CAST(NULL AS {f.type}) AS {f.name}" for f in TABLES[name].fields
        )
        return self.spark.range(0).selectExpr(*null_exprs)

    def used_ids(self, name: str) -> DataFrame:
        """Return the ids that new ones must exceed: the last sequence value and uncommitted ids."""
        if name not in self.sequences:
            return self.submitted(name).select("id")
        last_id = F.lit(self.sequences[name].last).cast("bigint").alias("id")
        last_id_df = self.spark.range(0, 1, numPartitions=1).select(last_id)
        if name not in self.changed:
            return last_id_df
        pending_df = (
            self.revisions[name].fresh
            if name in self.revisions
            else self.submitted(name)
        )
        return (
            last_id_df
            if pending_df is None
            else last_id_df.union(pending_df.select("id"))
        )

    def sequence_marks(self, *names: str) -> dict:
        """Return the commit markers that persist these tables' id sequences."""
        tasks = [self.sequences[name].mark for name in names if name in self.sequences]
        return dict(run_in_parallel(self.spark, tasks))

    def keyed(self, name: str, join_key: str, *columns: str) -> DataFrame:
        """Prepare a table for a join: select its id aliased as ``join_key``, then ``columns``."""
        return self[name].selectExpr(f"id AS {join_key}", *columns)

    def with_tables(self, **tables: DataFrame) -> "Database":
        """Return a database with these tables replaced. The new tables must have no duplicates."""
        readers = {name: lambda df=df: df for name, df in tables.items()}
        return replace(self._with_readers(readers), changed=self.changed.union(tables))

    def filtered(self, **conditions: Column) -> "Database":
        """Return a read-only view with filters pushed down to the scans, before deduplication."""
        tables = {
            name: self.submitted(name).where(cond) for name, cond in conditions.items()
        }
        return replace(
            self.with_tables(**tables), with_copies=self.with_copies, opened_at=None
        )

    def has_ranges(self, name: str) -> bool:
        return name in self.revisions and self.revisions[name].has_ranges

    def near(self, name: str, ids: DataFrame) -> "Database":
        """Return a read-only view with a table's id ranges, if any, pruned to those of ``ids``."""
        if not self.has_ranges(name):
            return self
        return replace(
            self.with_tables(**{name: self.revisions[name].near(ids)}), opened_at=None
        )

    def extended(self, name: str, df: DataFrame) -> "Database":
        """Return a database with rows appended to a table. No stored files need rewriting."""
        if name not in self.revisions:
            return self.with_tables(**{name: self[name].unionByName(df)})
        db = self._with_revisions({name: self.revisions[name].extended(df)})
        return replace(db, changed=self.changed | {name})

    def edited(self, **edits: Edit) -> "Database":
        """Return a database with rows updated or deleted. Only affected files need rewriting."""
        stored = [name for name in edits if name in self.revisions]
        tasks = (partial(self.revisions[name].edited, edits[name]) for name in stored)
        revised = dict(zip(stored, run_in_parallel(self.spark, tasks)))
        rewritten = {
            name: edit.change(
                self.scan(name) if TABLES[name].has_long_text else self[name]
            )
            for name, edit in edits.items()
            if name not in stored
        }
        db = self._with_revisions(revised).with_tables(**rewritten)
        return replace(db, changed=self.changed.union(edits))

    def commit_to(
        self,
        store: Store,
        replace: Changes | None = None,
        append: Changes | None = None,
        marks: Mapping | None = None,
    ) -> None:
        """Commit the changed tables to their source store, along with any additional changes."""
        revised = {
            name: self.revisions[name]
            for name in self.changed
            if name in self.revisions
        }
        rewritten = {name: self[name] for name in self.changed if name not in revised}
        marks = self.sequence_marks(*self.changed) | dict(marks or {})
        commit_revisions(store, revised, rewritten | dict(replace or {}), append, marks)

    def save(self) -> "Database":
        """Commit the changed tables to their store, unless another writer has committed since."""
        if self.opened_at is None:
            raise ValueError("This database was not opened from a store; use save_as")
        store = Store(self.spark, *self.opened_at)
        self.commit_to(store)
        return Database.of_store(store)

    def save_as(self, output_dir: str) -> "Database":
        """Write all tables to a new store, preserving their id sequences."""
        store = Store(self.spark, output_dir, version=0)
        provenance = (
            {VALIDATED_MARKER: True} if self.validated else {EXPORT_MARKER: self.export}
        )
        store.commit(
            replace={name: self.scan(name) for name in self.readers},
            marks=provenance | self.sequence_marks(*self.readers),
        )
        return Database.of_store(store)

    def _with_readers(self, readers: dict[str, Callable[[], DataFrame]]) -> "Database":
        return replace(
            self,
            readers={**self.readers, **readers},
            with_copies=self.with_copies.difference(readers),
            revisions={
                name: rev for name, rev in self.revisions.items() if name not in readers
            },
        )

    def _with_revisions(self, revisions: dict[str, Revision]) -> "Database":
        db = self._with_readers(
            {name: cache(rev.rows) for name, rev in revisions.items()}
        )
        return replace(db, revisions={**db.revisions, **revisions})


Source = str | Database


def open_database(spark: SparkSession, source: Source) -> Database:
    """Open ``source``: an export directory, a store directory or an existing ``Database``."""
    if isinstance(source, Database):
        return source
    store = Store(spark, source)
    return (
        Database.of_store(store) if store.version else Database.of_export(spark, source)
    )
