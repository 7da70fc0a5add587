"""Intermediate tables, written to the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of iterative jobs, and gives the
optimizer true sizes and column pruning for everything that reads it.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rangebook.session import run_in_parallel
from rangebook.sources.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. The setting is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="rangebook-")).as_uri())
    return sc.getCheckpointDir()


@cache
def _get_application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that lasts until the application or the current scope ends."""
    folder = _current_scope.get() or _get_application_folder(
        spark, get_shared_folder(spark)
    )
    return f"{folder.path}/{uuid4().hex}"


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, path: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, in ``spark`` or else in their own session.

    To keep the result after a ``scratch_scope`` exits, pass a ``new_scratch_path`` created
    before entering it.
    """
    spark = spark or rows.sparkSession
    path = path or new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames in parallel."""
    return run_in_parallel(
        frames[0].sparkSession, [partial(materialize, rows) for rows in frames]
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's materialized tables on exit, so long-running jobs do not leak storage."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()
