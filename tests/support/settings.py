"""Config overrides that trigger large-data code paths on small inputs, and fault injection."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count
from threading import Event, Thread
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from rangebook.session import (
    FILTER_ROWS_SETTING,
    GROUP_LIMIT_SETTING,
    WINDOW_LIMIT_SETTING,
)
from rangebook.sources.filesystem import Folder

LOW_LIMITS_CONF = {GROUP_LIMIT_SETTING: "25", WINDOW_LIMIT_SETTING: "40"}
ALWAYS_PREFILTER_CONF = {FILTER_ROWS_SETTING: "0"}


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def power_cut(after_commits: int) -> Iterator[None]:
    """Allow ``after_commits`` commits, then fail the job with its data written but uncommitted."""
    original_publish = Folder.publish_text
    attempts = count()

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if next(attempts) >= after_commits:
            raise OSError("power cut")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="power cut"):
            yield


@contextmanager
def losing_executors(spark: SparkSession, times: int = 20) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle map output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def remove_shuffle_outputs() -> None:
        for _ in range(times):
            if stop_event.wait(0.4):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_thread = Thread(target=remove_shuffle_outputs)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()
