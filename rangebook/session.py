"""Spark session configuration and helpers for running actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

GROUP_LIMIT_SETTING = "spark.rangebook.maxRowsPerGroup"
WINDOW_LIMIT_SETTING = "spark.rangebook.maxRowsPerWindow"
FILTER_LIMIT_SETTING = "spark.rangebook.maxFilterBytes"
FILTER_ROWS_SETTING = "spark.rangebook.minRowsToFilter"
FILE_ROWS_SETTING = "spark.rangebook.rowsPerFile"

# Settings that must be in place when the session starts.
STARTUP_SETTINGS = {
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load or replay generates more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.ui.enabled": "false",
}

# Streaming state retains every id seen, so keep it on disk in RocksDB.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Treat double-quoted text as an identifier, as in standard SQL.
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    # Write accepted and rejected rows concurrently to avoid sorting by the partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Create a session configured for the jobs. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("rangebook")
    builder = builder.config(map=STARTUP_SETTINGS | (settings or {}))
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``DEFAULTS`` to a running session without overriding user or cluster settings."""
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def group_limit(spark: SparkSession) -> int:
    """Return the maximum rows per group that a task may hold in memory; larger groups are split."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, "500000"))


def window_limit(spark: SparkSession) -> int:
    """Return the maximum rows per key a task may sort for a running total; hot keys are split."""
    return int(spark.conf.get(WINDOW_LIMIT_SETTING, "50000"))


def filter_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a key filter that is broadcast to every task."""
    return int(spark.conf.get(FILTER_LIMIT_SETTING, str(8 << 20)))


def should_prefilter(spark: SparkSession, n_rows: float) -> bool:
    """Return whether ``n_rows`` is large enough that prefiltering is faster than a full shuffle."""
    return n_rows >= int(spark.conf.get(FILTER_ROWS_SETTING, "2000000"))


def rows_per_file(spark: SparkSession) -> int:
    """Return the target rows per file, used to size a stored table's buckets and id ranges."""
    return int(spark.conf.get(FILE_ROWS_SETTING, "2000000"))


@contextmanager
def concurrently(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit`` function for concurrent Spark actions, so small jobs can use idle cores.

    Actions start in the order submitted and inherit the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(max_workers=16) as pool:
        yield lambda action, *args: pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action), *args
        )


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with concurrently(spark) as submit:
        futures = [submit(action) for action in actions]
        return [future.result() for future in futures]
