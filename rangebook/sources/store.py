"""A versioned store of named Parquet tables under one folder, with atomic multi-table commits.

Rows are only ever written to new folders. A small commit file then lists the folders of every
table, so a job that fails midway leaves the last version intact, and old versions stay
readable. A commit also records markers (``marks``), which let a restarted job skip completed work.
Only one application may write to a store at a time.
"""

import dataclasses
import json
from collections.abc import Mapping, Sequence
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rangebook.session import run_in_parallel, rows_per_file
from rangebook.sources.filesystem import Folder
from rangebook.sources.layout import (
    FILES_PER_BUCKET,
    MAX_GROWTH_FACTOR,
    DataFile,
    Layout,
    count_rows_per_bucket,
    build_file_filter,
)
from rangebook.sources.scratch import new_scratch_path

# A store retains every version, so default to high compression unless the session sets a codec.
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_CODEC = "zstd"


@dataclasses.dataclass(frozen=True)
class Written:
    """A manifest of data folders, excluding ``retired`` files. A commit makes its rows visible."""

    folders: tuple[str, ...]
    schema: StructType
    layout: Layout = Layout()
    retired: tuple[DataFile, ...] = ()

    def select(self, columns: Sequence[str]) -> "Written":
        """Return the same files with the schema projected to ``columns``."""
        return dataclasses.replace(
            self, schema=StructType([self.schema[name] for name in columns])
        )

    def __add__(self, other: "Written") -> "Written":
        if self.schema.simpleString() != other.schema.simpleString():
            raise ValueError(
                f"Cannot append {other.schema.simpleString()} to {self.schema.simpleString()}"
            )
        layouts = [
            manifest.layout for manifest in (self, other) if manifest.folders
        ] or [self.layout]
        folders = self.folders + other.folders
        retired = self.retired + other.retired
        return Written(folders, self.schema, layouts[0] & layouts[-1], retired)


Changes = Mapping[str, DataFrame | Written]


class Store:
    """The tables under ``root`` at a given version, by default the latest."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self._folder = Folder(spark, root)
        self._lock = Lock()
        self.root = self._folder.path
        self.version = self._latest_version() if version is None else version
        self.tables: dict[str, Written] = {}
        self.marks: dict = {}
        if self.version:
            commit = json.loads(self._folder.read_text(_get_commit_path(self.version)))
            self.marks = commit["marks"]
            self.tables = {
                name: Written(
                    tuple(table["folders"]),
                    StructType.fromJson(table["schema"]),
                    Layout(**table.get("layout", {})),
                    tuple(DataFile(*file) for file in table.get("retired", ())),
                )
                for name, table in commit["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(self.tables[name])

    def read(self, manifest: Written, indexed: bool = False) -> DataFrame:
        """Read a manifest's rows. If ``indexed``, expose the bucketing and the id range column."""
        if not manifest.folders:
            null_columns = (
                F.lit(None).cast(f.dataType).alias(f.name) for f in manifest.schema
            )
            return self.spark.range(0).select(*null_columns)
        layout = manifest.layout if indexed else Layout()
        rows = layout.read(self.spark, manifest.schema, self.root, manifest.folders)
        return (
            rows.where(~build_file_filter(manifest.retired))
            if manifest.retired
            else rows
        )

    def write(
        self, name: str, rows: DataFrame | Written, layout: Layout | None = None
    ) -> Written:
        """Write rows to a new folder without committing them, by default in the table's layout."""
        return rows if isinstance(rows, Written) else self._write(name, rows, layout)

    def write_split(
        self, name: str, rows: DataFrame, condition: str, layout: Layout | None = None
    ) -> tuple[Written, Written]:
        """Write the rows that match ``condition`` separately from the rest, in a single pass."""
        partitions = self.write_parts(name, rows, f"({condition}) IS TRUE", layout)
        return tuple(
            partitions.get(value, Written((), rows.schema))
            for value in ("true", "false")
        )

    def write_parts(
        self,
        name: str,
        rows: DataFrame,
        partition_expr: str,
        layout: Layout | None = None,
    ) -> dict[str, Written]:
        """Write one folder per value of ``partition_expr``, a low-cardinality SQL expression."""
        manifest = self._write(name, rows, layout, part=F.expr(partition_expr))
        (folder,) = manifest.folders
        paths = (
            f"{folder}/{subfolder}"
            for subfolder in self._folder.names(f"{folder}/part=*")
        )
        return {
            get_partition_value(path): dataclasses.replace(manifest, folders=(path,))
            for path in paths
        }

    def _write(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout | None,
        **partition_columns: Column,
    ) -> Written:
        layout = layout or (self.tables[name].layout if name in self else Layout())
        folder = _new_data_path(name)
        rebalanced = layout.gather(rows).withColumns(partition_columns)
        codec = self.spark.conf.get(_CODEC_SETTING, None) or _CODEC
        layout.write(
            rebalanced, f"{self.root}/{folder}", *partition_columns, compression=codec
        )
        return Written((folder,), rows.schema, layout)

    def commit(
        self,
        replace: Changes | None = None,
        append: Changes | None = None,
        marks: Mapping | None = None,
    ) -> None:
        """Commit a new version, applying table replacements before appends.

        A table's bucketing is dropped once any bucket grows too large for a single task.
        """
        replace, append = replace or {}, append or {}
        changes = [*replace.items(), *append.items()]
        manifests = run_in_parallel(
            self.spark, [partial(self.write, *change) for change in changes]
        )
        with self._lock:
            tables = self.tables | dict(zip(replace, manifests))
            for name, rows in zip(append, manifests[len(replace) :]):
                tables[name] = tables[name] + rows if name in tables else rows
            for name in replace.keys() | append.keys():
                if name in self and self._overfills_a_bucket(
                    self.tables[name], tables[name]
                ):
                    unbucketed_layout = Layout(
                        ids_per_range=tables[name].layout.ids_per_range
                    )
                    tables[name] = dataclasses.replace(
                        tables[name], layout=unbucketed_layout
                    )
            self._publish(tables, self.marks | dict(marks or {}))

    def _overfills_a_bucket(self, before: Written, after: Written) -> bool:
        new_folders = tuple(sorted(set(after.folders).difference(before.folders)))
        if not new_folders or not after.layout.buckets:
            return False
        max_bucket_rows = (
            MAX_GROWTH_FACTOR * FILES_PER_BUCKET * rows_per_file(self.spark)
        )
        # Distinct rows take more than one bit each, so small tables can skip the row count.
        if 8 * sum(map(self._folder.size, after.folders)) <= max_bucket_rows:
            return False
        new_rows = self.read(dataclasses.replace(after, folders=new_folders))
        return (
            not count_rows_per_bucket(self.read(after), new_rows)
            .where(F.col("count") > max_bucket_rows)
            .isEmpty()
        )

    def start_over(
        self, tables: Mapping[str, Written], marks: Mapping | None = None
    ) -> None:
        """Commit a version that contains only the given tables and markers."""
        with self._lock:
            self._publish(dict(tables), dict(marks or {}))

    def _latest_version(self) -> int:
        commits = self._folder.names("commits/*.json", last=1)
        return int(commits[0].removesuffix(".json")) if commits else 0

    def _publish(self, tables: dict[str, Written], marks: dict) -> None:
        table_metadata = {
            name: vars(table)
            | {"schema": table.schema.jsonValue(), "layout": vars(table.layout)}
            for name, table in tables.items()
        }
        commit_json = json.dumps({"tables": table_metadata, "marks": marks})
        self._folder.publish_text(_get_commit_path(self.version + 1), commit_json)
        self.version, self.tables, self.marks = self.version + 1, tables, marks


def open_store(spark: SparkSession, output_dir: str | None) -> Store:
    """Open the store in ``output_dir``, or else a temporary one removed on application exit."""
    return Store(spark, output_dir or new_scratch_path(spark))


def open_existing_store(
    spark: SparkSession, folder: str, version: int | None = None
) -> Store:
    """Open the store in ``folder``, raising ``FileNotFoundError`` if it has no commits."""
    store = Store(spark, folder, version)
    if not store.version:
        raise FileNotFoundError(f"{folder} is not a store")
    return store


def get_partition_value(folder: str) -> str:
    """Return the partition value of a folder written by ``write_parts``."""
    return folder.rpartition("/part=")[2]


def _get_commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"


def _new_data_path(name: str) -> str:
    return f"tables/{name}/{uuid4().hex}"
