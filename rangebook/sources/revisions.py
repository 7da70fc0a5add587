"""File-level copy-on-write for stored tables, so that small changes rewrite little data.

Spark's ``_metadata`` column identifies the files that contain affected rows. Those files are
marked as retired, and their rows are rewritten. No file is deleted, so old versions stay readable.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangebook.operators.relational import skew_join
from rangebook.operators.sieve import Sieve
from rangebook.session import should_prefilter
from rangebook.sources.filesystem import Folder
from rangebook.sources.layout import (
    FILE_METADATA_EXPR,
    RANGE_COLUMN,
    DataFile,
    build_file_filter,
)
from rangebook.sources.store import Changes, Store, Written

# Maximum number of retired files per table. A change that exceeds it rewrites the whole table.
MAX_RETIRED_FILES = 10_000

# Above this ratio of keys to table rows, prefiltering saves less than its second scan costs.
_PREFILTER_FRACTION = 0.25


class Edit(NamedTuple):
    """A ``change`` to any subset of a table that only updates or deletes rows matching ``keys``."""

    keys: DataFrame
    change: Callable[[DataFrame], DataFrame]


def build_delete_edit(keys: DataFrame) -> Edit:
    """Build an edit that deletes the rows matching ``keys``, which must be distinct."""
    return Edit(keys, lambda rows: skew_join(rows, keys, keys.columns, "anti"))


@dataclass(frozen=True)
class Revision:
    """An uncommitted table version: retained files (``kept``) plus unwritten rows (``fresh``).

    Unwritten rows are either ``altered`` or ``carried``, that is, copied unchanged because they
    shared a file with altered rows.
    """

    store: Store
    kept: Written
    altered: DataFrame | None = None
    carried: DataFrame | None = None

    @property
    def fresh(self) -> DataFrame | None:
        return _union_frames(self.carried, self.altered)

    @cached_property
    def _stored(self) -> DataFrame:
        return self.store.read(self.kept, indexed=True)

    @property
    def has_ranges(self) -> bool:
        return bool(self.kept.folders and self.kept.layout.ids_per_range)

    def n_bytes(self) -> int:
        return sum(
            map(Folder(self.store.spark, self.store.root).size, self.kept.folders)
        )

    def rows(self) -> DataFrame:
        return self._with_fresh(self._stored)

    def near(self, ids: DataFrame) -> DataFrame:
        """Return a superset of the rows matching ``ids``, pruning other id range partitions."""
        return self._with_fresh(self._in_ranges(self._stored, ids))

    def extended(self, rows: DataFrame) -> "Revision":
        return replace(self, altered=_union_frames(self.altered, rows))

    def edited(self, edit: Edit) -> "Revision":
        """Apply an edit. In a large table, rows that cannot match skip the change and its joins."""
        prefilter = self._sieve(edit.keys)
        affected_files = self._files_holding(edit.keys, prefilter)
        if len(affected_files) + len(self.kept.retired) > MAX_RETIRED_FILES:
            empty_table = replace(self.kept, folders=(), retired=())
            return Revision(self.store, empty_table, edit.change(self.rows()))
        retained = self.kept
        candidate_rows = self.carried
        unchanged_rows = None
        if affected_files:
            rows_to_rewrite = self._stored.where(
                build_file_filter(affected_files)
            ).select(retained.schema.names)
            retained = self._retire(affected_files)
            candidate_rows = _union_frames(rows_to_rewrite, candidate_rows)
        if candidate_rows is not None and prefilter is not None:
            candidate_rows, unchanged_rows = candidate_rows.where(
                prefilter
            ), candidate_rows.where(~prefilter)
        rows_to_edit = _union_frames(candidate_rows, self.altered)
        if rows_to_edit is None:
            return self
        return Revision(self.store, retained, edit.change(rows_to_edit), unchanged_rows)

    def _sieve(self, keys: DataFrame) -> Column | None:
        """Build a prefilter for ``keys`` with no false negatives, if it would skip enough rows."""
        # Carried rows imply a large table, even if no retained files are left to show its size.
        schema = self.kept.schema
        needs_size_check = self.carried is None
        if needs_size_check and not should_prefilter(
            self.store.spark, self.n_bytes() / len(schema)
        ):
            return None
        n_keys = keys.count()
        if needs_size_check and n_keys >= _PREFILTER_FRACTION * self._stored.count():
            return None
        cast_columns = (
            F.col(name).try_cast(schema[name].dataType).alias(name)
            for name in keys.columns
        )
        key_filter = Sieve.of(keys.select(*cast_columns), n_keys)
        return key_filter.passes(*keys.columns) if key_filter else None

    def _with_fresh(self, stored: DataFrame) -> DataFrame:
        rows = stored.select(self.kept.schema.names)
        return rows if self.fresh is None else rows.unionByName(self.fresh)

    def _in_ranges(self, stored: DataFrame, keys: DataFrame) -> DataFrame:
        """Semi-join on the partition column to trigger dynamic partition pruning."""
        if not self.has_ranges or "id" not in keys.columns:
            return stored
        ranges = keys.groupBy(
            self.kept.layout.range_of("id").alias(RANGE_COLUMN)
        ).count()
        # At most MAX_RANGES rows are broadcast. Spark prunes only if that side has its own filter.
        return stored.join(F.broadcast(ranges.where("count > 0")), RANGE_COLUMN, "semi")

    def _files_holding(
        self, keys: DataFrame, prefilter: Column | None
    ) -> tuple[DataFile, ...]:
        if not self.kept.folders:
            return ()
        # Wrapping the key in a struct makes the join null-safe.
        join_key = F.struct(*keys.columns).alias("_key")
        candidate_rows = self._in_ranges(
            self._stored.select("*", F.expr(FILE_METADATA_EXPR), join_key), keys
        )
        if prefilter is not None:
            candidate_rows = candidate_rows.where(prefilter)
        files = skew_join(
            candidate_rows, keys.select(join_key).distinct(), "_key", "semi"
        ).select("_file.*")
        return tuple(
            DataFile(*row) for row in files.distinct().take(MAX_RETIRED_FILES + 1)
        )

    def _retire(self, files: tuple[DataFile, ...]) -> Written:
        """Return the table without ``files``, omitting folders that have no live files left."""
        root = Folder(self.store.spark, self.store.root)
        folders = []
        retired = []
        for folder in self.kept.folders:
            retired_in_folder = [
                f for f in self.kept.retired + files if f.path.startswith(f"{folder}/")
            ]
            if not retired_in_folder or sum(
                file.size for file in retired_in_folder
            ) < root.size(folder):
                folders.append(folder)
                retired += retired_in_folder
        return replace(self.kept, folders=tuple(folders), retired=tuple(retired))


def commit_revisions(
    store: Store,
    revisions: Mapping[str, Revision],
    replace: Changes | None = None,
    append: Changes | None = None,
    marks: Mapping | None = None,
) -> None:
    """Commit the revised tables and any other changes as a single version."""
    retained = {name: revision.kept for name, revision in revisions.items()}
    pending_rows = {
        name: revision.fresh
        for name, revision in revisions.items()
        if revision.fresh is not None
    }
    store.commit(
        retained | dict(replace or {}), pending_rows | dict(append or {}), marks
    )


def read_file_diff(store: Store, table: Written, other: Written) -> DataFrame:
    """Read the files that are in one version of a table but not in the ``other``."""
    shared_folders = tuple(
        folder for folder in table.folders if folder in other.folders
    )
    exclusive_folders = tuple(
        folder for folder in table.folders if folder not in shared_folders
    )
    rows = store.read(replace(table, folders=exclusive_folders))
    if shared_folders and (
        retired_in_other := sorted(set(other.retired) - set(table.retired))
    ):
        return rows.union(
            store.read(replace(table, folders=shared_folders)).where(
                build_file_filter(retired_in_other)
            )
        )
    return rows


def _union_frames(*parts: DataFrame | None) -> DataFrame | None:
    frames = [rows for rows in parts if rows is not None]
    return reduce(DataFrame.unionByName, frames) if frames else None
