"""Exactly-once delivery of micro-batches to a store.

A batch's changes are committed together with its batch id. If Spark replays a batch after a
failure, the store already has that id and nothing is applied twice.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebook.operators.relational import skew_join, union_all
from rangebook.session import STATE_SETTINGS, unless_set
from rangebook.sources.export import stream_input
from rangebook.sources.scratch import materialize, scratch_scope
from rangebook.sources.store import Store, Written

# Compaction threshold: this many folders in a tier are merged into one folder in the next tier.
# Each row is therefore rewritten once per tier, and older, larger folders are left untouched.
MAX_FOLDERS = 16

_BATCH_MARKER = "last batch"
_KEY_MARKER = "key of {}"
_TIERS_MARKER = "tiers of {}"


@dataclass(frozen=True)
class TriggerConfig:
    """Stream trigger settings. The default processes all available data in one batch and stops.

    With an ``interval`` such as ``"1 minute"``, the stream polls for new files until stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, store: Store, data_dir: str, name: str) -> DataFrame:
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return stream_input(store.spark, data_dir, name, **options)

    @property
    def trigger(self) -> dict:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


DEFAULT_TRIGGER = TriggerConfig()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key.

    A batch appends only the rows it changes, and readers take the latest version of each key, so
    the amount written per batch does not grow with the table.
    """

    name: str
    key: tuple[str, ...]

    def read(self, store: Store, key_filter: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``key_filter`` on its key columns."""
        return self.current(store, store.tables[self.name], key_filter)

    def current(
        self, store: Store, snapshot: Written, key_filter: DataFrame | None = None
    ) -> DataFrame:
        changes = store.read(snapshot)
        if key_filter is not None:
            # Compacted folders are sorted by key, so the scan skips files outside this range.
            leading_key = self.key[0]
            bounds = key_filter.agg(F.min(leading_key), F.max(leading_key)).first()
            in_range = changes.where(F.col(leading_key).between(*bounds))
            changes = skew_join(in_range, key_filter, key_filter.columns, "left_semi")
        if len(snapshot.folders) > 1:
            changes = self.newest(changes)
        return changes.where("NOT _removed").drop("_version", "_removed")

    def newest(self, changes: DataFrame) -> DataFrame:
        value_columns = (name for name in changes.columns if name not in self.key)
        latest_values = (
            F.expr(f"max_by({name}, _version) AS {name}") for name in value_columns
        )
        return changes.groupBy(*self.key).agg(*latest_values).select(changes.columns)


def read_current_rows(store: Store, name: str) -> DataFrame:
    """Return the current rows of a stored table, whether or not it is a ``KeyedTable``."""
    key = store.marks.get(_KEY_MARKER.format(name))
    return KeyedTable(name, tuple(key)).read(store) if key else store[name]


class Batch:
    """The changes of one micro-batch, staged until commit."""

    def __init__(self, store: Store):
        self.store = store
        self._tables: dict[str, Written] = {}
        self._marks = {}

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and return the written data."""
        self._tables[name] = self.store.write(name, rows)
        return self.store.read(self._tables[name])

    def append(self, name: str, rows: DataFrame | Written) -> None:
        self._add(name, rows, lambda merged, _: merged)

    def upsert(
        self, table: KeyedTable, rows: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key and delete the keys in ``deletes``."""

        def compact(merged: DataFrame, is_full_compaction: bool) -> DataFrame:
            # Tombstones must be kept as long as an older folder may still contain their keys.
            latest = table.newest(merged)
            return (
                latest.where("NOT _removed") if is_full_compaction else latest
            ).orderBy(*table.key)

        changes = rows.withColumn("_removed", F.lit(False))
        if deletes is not None:
            changes = union_all(
                [changes, deletes.selectExpr(*table.key, "true AS _removed")]
            )
        self._add(
            table.name,
            changes.withColumn("_version", F.lit(self.store.version)),
            compact,
        )
        self._marks[_KEY_MARKER.format(table.name)] = table.key

    def read(self, table: KeyedTable) -> DataFrame:
        """Read a table modified by this batch, including its uncommitted changes."""
        return table.current(self.store, self._tables[table.name])

    def accumulate(self, table: KeyedTable, sums: DataFrame) -> None:
        """Add partial sums, one row per key, to the stored totals."""
        if table.name in self.store:
            sums = materialize(sums)
            combined = union_all(
                [sums, table.read(self.store, sums.select(*table.key))]
            )
            value_fields = (
                field for field in sums.schema if field.name not in table.key
            )
            sum_exprs = (
                F.sum(f.name).cast(f.dataType).alias(f.name) for f in value_fields
            )
            sums = combined.groupBy(*table.key).agg(*sum_exprs)
        self.upsert(table, sums)

    def commit(self, marks: dict | None = None) -> None:
        self.store.commit(replace=self._tables, marks=self._marks | (marks or {}))

    def _add(
        self,
        name: str,
        rows: DataFrame | Written,
        compact: Callable[[DataFrame, bool], DataFrame],
    ) -> None:
        store = self.store
        tiers_marker = _TIERS_MARKER.format(name)
        added = store.write(name, rows)
        folders = (store.tables[name] + added if name in store else added).folders
        tiers = store.marks.get(tiers_marker, [])
        tiers = tiers + [0] * (len(folders) - len(tiers))
        while len(tiers) >= MAX_FOLDERS and tiers[-MAX_FOLDERS] == tiers[-1]:
            older = folders[:-MAX_FOLDERS]
            recent = Written(folders[-MAX_FOLDERS:], added.schema)
            folders = (
                older
                + store.write(name, compact(store.read(recent), not older)).folders
            )
            tiers = [*tiers[:-MAX_FOLDERS], tiers[-1] + 1]
        self._tables[name], self._marks[tiers_marker] = (
            Written(folders, added.schema),
            tiers,
        )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, emitting each row in the batch where its key first appears.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to the same task, whereas an
    aggregation combines them before the shuffle. A key is new if it has appeared in only one
    batch. Batches are identified by their timestamp, which Spark restores on replay.
    """
    first_values = [F.first(name).alias(name) for name in stream.columns if name != key]
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(key)
        .agg(*first_values, F.expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .where("_is_new")
        .select(stream.columns)
    )


def run_stream(
    store: Store,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Batch], None],
    trigger_config: TriggerConfig,
) -> None:
    """Pass each micro-batch's updated rows to ``process_batch`` and commit the staged changes.

    The stream uses the RocksDB state store unless the session configures another provider.
    """

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Materializing runs the stateful plan exactly once, even for a replayed batch.
            # Read it back in the store's session, as the stream's has no adaptive execution.
            rows = materialize(rows, store.spark)
            if (
                _BATCH_MARKER not in store.marks
                or batch_id > store.marks[_BATCH_MARKER]
            ):
                batch = Batch(store)
                process_batch(rows, batch)
                batch.commit({_BATCH_MARKER: batch_id})

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/stream")
        .trigger(**trigger_config.trigger)
        .foreachBatch(write_batch)
    )
    with unless_set(store.spark, STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if _BATCH_MARKER not in store.marks:
        # No input files have arrived yet, so write an empty batch to create the tables.
        write_batch(store.read(Written((), stream.schema)), -1)
