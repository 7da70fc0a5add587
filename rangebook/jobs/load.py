"""Load an export into a store in dependency order, recording a validation result for every row."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rangebook.database import EXPORT_MARKER, VALIDATED_MARKER, Database
from rangebook.jobs.indexes import choose_layout, choose_append_layout
from rangebook.jobs.workspace import run_in_dependency_order
from rangebook.model import TABLES, Table
from rangebook.operators import deliveries
from rangebook.operators.deliveries import IS_PENDING, dedup_key
from rangebook.operators.relational import union_all
from rangebook.operators.verdicts import ACCEPTED, REJECTED, reject
from rangebook.operators.writes import OnError
from rangebook.sources.export import get_input_fingerprint
from rangebook.sources.layout import Layout
from rangebook.sources.revisions import Edit, Revision
from rangebook.sources.scratch import materialize, scratch_scope
from rangebook.sources.store import Store, Written, open_existing_store, open_store

_VALIDATION_RESULT_SCHEMA = "table_name string, reason string, copies bigint"


def load_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    on_error: OnError | str = OnError.QUARANTINE,
    by_position: bool = False,
) -> DataFrame:
    """Validate an export and append it to the 14 tables, creating them if needed.

    All constraints and business rules are enforced and ids are preserved. When rows conflict over
    a unique value or a lab, a stored row takes precedence, then the lowest id. Rejected rows go to
    ``<table>_quarantine`` with their reason. In abort mode, one invalid row rejects its table's
    whole batch, which is written to ``<table>_aborted`` with its reasons and retried on the next
    run. With ``by_position``, input columns are matched by position instead of by name.

    Each table is committed together with its quarantine, so a restart only reprocesses unfinished
    tables. Loads are idempotent because each row is validated once per store, regardless of its
    source file: copied or touched files have no effect, an added file loads only its new rows, and
    deleted rows are not reinserted. The exception is a row that arrives before its parent, which
    stays quarantined and is revalidated when the parent is loaded. Returns the export's
    ``input_rows``, ``accepted`` and ``rejected`` counts per table.
    """
    store = open_store(spark, output_dir)
    return _summarize_by_table(
        store.read(load_export(store, data_dir, on_error, by_position))
    )


def retry_quarantined(spark: SparkSession, store_dir: str) -> DataFrame:
    """Revalidate quarantined rows whose missing parents have since been inserted outside a load.

    Tables are processed in dependency order, so fixing one row can unblock all of its transitive
    dependents. Returns per-table counts of the rows validated in this run.
    """
    store = open_existing_store(spark, store_dir)
    with scratch_scope(spark):
        retried = run_in_dependency_order(
            spark, TABLES, lambda name: _TableLoader(store, TABLES[name]).retry()
        )
    return _summarize_by_table(
        store.read(_combine_validation_results(retried.values()))
    )


def load_export(
    store: Store,
    data_dir: str,
    on_error: OnError | str = OnError.QUARANTINE,
    by_position: bool = False,
    tables: Collection[str] = tuple(TABLES),
) -> Written:
    """Load each table once its parents are loaded, and return the written validation results."""
    if EXPORT_MARKER in store.marks:
        raise ValueError(
            f"{store.root} holds tables that were never validated; load elsewhere"
        )
    export = Database.of_export(store.spark, data_dir, by_position)

    def load_table(name: str) -> list[str]:
        return _TableLoader(store, TABLES[name]).load(export, OnError(on_error))

    with scratch_scope(store.spark):
        return _combine_validation_results(
            run_in_dependency_order(store.spark, tables, load_table).values()
        )


def get_load_markers(store: Store, data_dir: str) -> set[str]:
    """Return the marker keys a store would have after loading only the export's current files."""
    loaders = [_TableLoader(store, table) for table in TABLES.values()]
    return {VALIDATED_MARKER}.union(
        *({loader.step(data_dir), loader.parents_mark} for loader in loaders)
    )


def _combine_validation_results(folders_per_table: Collection[list[str]]) -> Written:
    folders = tuple(
        folder for table_folders in folders_per_table for folder in table_folders
    )
    return Written(folders, StructType.fromDDL(_VALIDATION_RESULT_SCHEMA))


def _summarize_by_table(validation_results: DataFrame) -> DataFrame:
    zero_counts = validation_results.sparkSession.range(1).select(
        F.explode(F.lit(list(TABLES))).alias("table_name"), F.expr("0L AS copies")
    )
    return (
        union_all([validation_results, zero_counts])
        .groupBy("table_name")
        .agg(
            F.expr("sum(copies) AS input_rows"),
            F.expr(f"sum(if({ACCEPTED}, copies, 0)) AS accepted"),
            F.expr(f"sum(if({REJECTED}, copies, 0)) AS rejected"),
        )
    )


@dataclass(frozen=True)
class _TableLoader:
    """Loads one table and maintains its quarantine and its ledger of all submitted rows."""

    store: Store
    table: Table

    @property
    def quarantine(self) -> str:
        return f"{self.table.name}_quarantine"

    @property
    def ledger(self) -> str:
        return f"{self.table.name}_loaded"

    @property
    def parents_mark(self) -> str:
        """Marker key for the parent tables' load progress as of the last foreign key check."""
        return f"parents of {self.table.name}"

    def step(self, data_dir: str) -> str:
        """Return the marker key locating the validation results for the export's current files."""
        fingerprint = get_input_fingerprint(self.store.spark, data_dir, self.table)
        return f"verdicts on {self.table.name} from {fingerprint}"

    def load(self, export: Database, on_error: OnError) -> list[str]:
        """Validate and load new and retryable rows, and return the validation result folders."""
        store = self.store
        table = self.table
        input_marker = self.step(export.export)
        parent_progress = [
            _TableLoader(store, TABLES[fk.parent])._progress()
            for fk in table.foreign_keys
        ]
        has_new_parents = store.marks.get(self.parents_mark) != parent_progress
        db = Database.of_store(store)
        marks = {self.parents_mark: parent_progress}
        retryable = self._ready_rows(db) if has_new_parents else None
        saved_progress, result_folders = store.marks.get(input_marker, (None, None))
        if retryable is None and saved_progress == self._progress():
            if has_new_parents:
                store.commit(marks=marks)
            return result_folders

        submitted = export.submitted(table.name)
        n_rows = export.row_estimate(table.name)
        input_rows = None
        if self.ledger in store:
            input_rows = deliveries.compare_with_ledger(
                submitted, table, store[self.ledger]
            )
        new_rows = deliveries.deduplicate_and_validate(
            db, table, submitted, n_rows, input_rows
        )
        validated = deliveries.resolve_conflicts(db, table, new_rows, retryable)
        if on_error is OnError.ABORT:
            validated = materialize(validated)
            if not validated.where(f"{REJECTED} AND NOT is_retried").isEmpty():
                return self._abort(
                    validated.where("NOT is_retried").drop("is_retried"), input_rows
                )
        batch = self._write(validated, self._layout(submitted, n_rows), retryable)
        result_folders = (
            batch.folders
            if input_rows is None
            else self._account(input_rows, batch.entries)
        )
        batch.commit(
            marks
            | {
                input_marker: [
                    self._progress() + len(batch.entries.folders),
                    result_folders,
                ]
            }
        )
        return result_folders

    def retry(self) -> list[str]:
        db = Database.of_store(self.store)
        if (retryable := self._ready_rows(db)) is None:
            return []
        batch = self._write(
            deliveries.resolve_conflicts(db, self.table, None, retryable),
            None,
            retryable,
        )
        batch.commit({})
        return batch.folders

    def _progress(self) -> int:
        """Return the ledger's folder count, which increases whenever rows are validated."""
        return (
            len(self.store.tables[self.ledger].folders)
            if self.ledger in self.store
            else 0
        )

    def _ready_rows(self, db: Database) -> DataFrame | None:
        if (
            self.quarantine not in self.store
            or not self.store.tables[self.quarantine].folders
        ):
            return None
        return deliveries.find_retryable_rows(
            db, self.table, self.store[self.quarantine]
        )

    def _layout(self, submitted: DataFrame, n_rows: float) -> Layout:
        stored, exercises = (
            self.store.tables.get(name) for name in (self.table.name, "exercises")
        )
        if stored and stored.folders:
            return choose_append_layout(stored.layout, submitted, n_rows)
        if self.table.has_long_text:
            return Layout()
        return choose_layout(
            self.table, submitted, n_rows, exercises and exercises.layout
        )

    def _write(
        self, validated: DataFrame, layout: Layout | None, retryable: DataFrame | None
    ) -> "_Batch":
        store = self.store
        table = self.table
        replaced = {}
        accepted, rejected = store.write_split(
            table.name, validated.drop("is_retried"), ACCEPTED, layout
        )
        entries = (accepted + rejected).select(
            [*table.key, "content_hash", "reason", "copies"]
        )
        result_folders = list(entries.folders)
        quarantined = rejected
        if retryable is not None:
            # The ledger is append-only, so a negative copy count reverses the previous result.
            reversals = retryable.withColumn("copies", -F.col("copies")).select(
                entries.schema.names
            )
            entries += store.write(self.ledger, reversals, Layout())
            revision = self._release(retryable)
            replaced = {self.quarantine: revision.kept}
            quarantined = (
                store.write(self.quarantine, revision.fresh, Layout()) + rejected
            )
        tables = {
            table.name: accepted.select(table.columns),
            self.quarantine: quarantined,
        }
        return _Batch(
            store, replaced, tables | {self.ledger: entries}, entries, result_folders
        )

    def _release(self, retryable: DataFrame) -> Revision:
        """Return a revision of the quarantine table with the retried rows removed."""

        def drop_retried_rows(df: DataFrame) -> DataFrame:
            pending_key = F.when(F.expr(IS_PENDING), dedup_key(self.table)).alias(
                "_row"
            )
            retried_keys = retryable.select(dedup_key(self.table))
            return (
                df.select("*", pending_key)
                .join(retried_keys, "_row", "anti")
                .select(df.columns)
            )

        revision = Revision(self.store, self.store.tables[self.quarantine])
        return revision.edited(
            Edit(retryable.select(*self.table.key), drop_retried_rows)
        )

    def _account(self, given: DataFrame, entries: Written | None = None) -> list[str]:
        """Write accepted and rejected counts for ``given``, from the ledger and new ``entries``."""
        ledger = self.store.tables[self.ledger]
        accepted = self.store.read(ledger + entries if entries else ledger).where(
            ACCEPTED
        )
        accepted_keys = accepted.select(dedup_key(self.table), F.expr("1L AS hit"))
        joined = given.join(accepted_keys, "_row", "left")
        totals = joined.selectExpr(
            "count(hit) AS hits", "coalesce(sum(copies), 0) AS copies"
        )
        unpivot_expr = (
            "stack(2, NULL, hits, 'rejected', copies - hits) AS (reason, copies)"
        )
        summary = totals.selectExpr(f"'{self.table.name}' AS table_name", unpivot_expr)
        return list(self.store.write(self.ledger, summary, Layout()).folders)

    def _abort(self, validated: DataFrame, given: DataFrame | None) -> list[str]:
        name = self.table.name
        batch = self.store.write(
            f"{name}_aborted", reject(validated, [("batch_aborted", "true")])
        )
        self.store.commit(
            replace={f"{name}_aborted": batch},
            append={name: Written((), batch.schema).select(self.table.columns)},
            marks={VALIDATED_MARKER: True},
        )
        return list(batch.folders) if given is None else self._account(given)


@dataclass(frozen=True)
class _Batch:
    """A written but uncommitted batch, with its ledger ``entries`` and result ``folders``."""

    store: Store
    replaced: dict[str, Written]
    appended: dict[str, Written]
    entries: Written
    folders: list[str]

    def commit(self, marks: dict) -> None:
        self.store.commit(
            self.replaced, self.appended, {VALIDATED_MARKER: True} | marks
        )
