"""Physical table layout: bucketing and partitioning, which take the place of database indexes.

Tables with the same *bucketing* are joined and grouped on the bucket column without a shuffle.
*Id ranges* are partition folders, so a lookup of a few ids prunes the other partitions. Both
are native Spark formats, and a reader that is unaware of either still gets the same rows.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rangebook.session import unless_set
from rangebook.sources.filesystem import Folder

RANGE_COLUMN = "id_range"

# Further ranges wrap around to earlier partitions, which bounds their number even for sparse ids.
MAX_RANGES = 4096

# One task reads a whole bucket. Buckets are sized for at most this many full files, and may grow
# to a multiple of that.
FILES_PER_BUCKET = 16
MAX_GROWTH_FACTOR = 4

# SQL for the bucket id of a stored row, which Spark appends to the file name.
_BUCKET_ID_EXPR = (
    "int(substring_index(substring_index(_metadata.file_name, '_', -1), '.', 1))"
)

# SQL for the ``DataFile`` that a row of a stored table was read from.
_RELATIVE_PATH_EXPR = (
    "concat('tables/', substring_index(_metadata.file_path, '/tables/', -1))"
)
FILE_METADATA_EXPR = (
    f"struct({_RELATIVE_PATH_EXPR} AS path, _metadata.file_size AS size) AS _file"
)

# Without this, Spark looks for streaming sink metadata under a glob path and logs a warning.
_IGNORE_STREAM_METADATA_CONF = {
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"
}


class DataFile(NamedTuple):
    """A data file of a stored table, with its path relative to the store root."""

    path: str
    size: int


def build_file_filter(files: Sequence[DataFile]) -> Column:
    """Build a file-pruning predicate that matches ``files``, with the cheaper size check first."""
    paths, sizes = (", ".join(map(repr, values)) for values in zip(*files))
    return F.expr(
        f"_metadata.file_size IN ({sizes}) AND {_RELATIVE_PATH_EXPR} IN ({paths})"
    )


def count_rows_per_bucket(table: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return the table's row ``count`` for each ``bucket`` that contains any of ``new_rows``.

    Both inputs must be scans of bucketed files. No data columns are read, and the files of other
    buckets are skipped.
    """
    (bucket_ids,) = new_rows.agg(F.collect_set(F.expr(_BUCKET_ID_EXPR))).first()
    bucket_filter = (
        f"{_BUCKET_ID_EXPR} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
    )
    return (
        table.where(bucket_filter)
        .selectExpr(f"{_BUCKET_ID_EXPR} AS bucket")
        .groupBy("bucket")
        .count()
    )


@dataclass(frozen=True)
class Layout:
    """A table's bucketing and id range partitioning. Both are optional and off by default."""

    bucket_by: str | None = None
    buckets: int = 0
    ids_per_range: int = 0

    def range_of(self, id_column: str) -> Column:
        return F.expr(f"int(pmod({id_column} div {self.ids_per_range}, {MAX_RANGES}))")

    def __and__(self, other: "Layout") -> "Layout":
        """Return the common layout that can read folders written in either one."""
        same_bucketing = (self.bucket_by, self.buckets) == (
            other.bucket_by,
            other.buckets,
        )
        range_size = (
            self.ids_per_range if self.ids_per_range == other.ids_per_range else 0
        )
        return (
            Layout(self.bucket_by, self.buckets, range_size)
            if same_bucketing
            else Layout(ids_per_range=range_size)
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so each output file is in one task. AQE splits oversized partitions."""
        shuffle_keys = {"_range": self.range_of("id")} if self.ids_per_range else {}
        if self.buckets:
            shuffle_keys["_bucket"] = F.pmod(
                F.hash(self.bucket_by), F.lit(self.buckets)
            )
        return (
            rows.withColumns(shuffle_keys)
            .hint("rebalance", *shuffle_keys)
            .drop(*shuffle_keys)
            if shuffle_keys
            else rows
        )

    def write(self, rows: DataFrame, path: str, *parts: str, **options: str) -> None:
        """Write a new folder, partitioned by the ``parts`` columns into standalone tables."""
        if self.ids_per_range:
            rows = rows.withColumn(RANGE_COLUMN, self.range_of("id"))
            parts = (*parts, RANGE_COLUMN)
        writer = rows.write.format("parquet").options(**options).partitionBy(*parts)
        if not self.buckets:
            return writer.save(path)
        with _temporary_table(rows.sparkSession) as table_name:
            writer.bucketBy(self.buckets, self.bucket_by).sortBy(self.bucket_by)
            writer.saveAsTable(table_name, path=Folder(rows.sparkSession, path).address)

    def read(
        self, spark: SparkSession, schema: StructType, root: str, folders: Sequence[str]
    ) -> DataFrame:
        """Read folders under ``root`` as one table, with ``RANGE_COLUMN`` if range-partitioned.

        All folders must have been written in this layout. The default layout can read any folder.
        """
        reader = spark.read
        paths = [f"{root}/{folder}" for folder in folders]
        if self.ids_per_range:
            schema = StructType(list(schema)).add(RANGE_COLUMN, "integer")
        # The first option allows multiple base paths; the second disables partition discovery.
        option = (
            "ignoreInvalidPartitionPaths"
            if self.ids_per_range
            else "recursiveFileLookup"
        )
        if not self.buckets:
            return reader.schema(schema).option(option, True).parquet(*paths)
        escaped_root = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", Folder(spark, root).address)
        location = re.sub(
            r"[\\']", r"\\\g<0>", f"{escaped_root}/{{{','.join(folders)}}}"
        )
        with _temporary_table(spark) as table_name, unless_set(
            spark, _IGNORE_STREAM_METADATA_CONF
        ):
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet
                    OPTIONS ({option} true) LOCATION '{location}'
                    CLUSTERED BY ({self.bucket_by}) INTO {self.buckets} BUCKETS"""
            )
            return spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark keeps bucketing only in its catalog.

    Dropping the table on exit deletes no files, and DataFrames created from it remain valid.
    """
    table_name = f"rangebook_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
