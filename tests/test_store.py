"""Tests for store versioning and scratch storage of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from rangebook import Store
from rangebook.sources.scratch import materialize, scratch_scope, get_shared_folder
from tests.support.settings import power_cut


def test_commits_are_atomic_and_old_versions_remain_readable(spark, store_dir):
    store = Store(spark, store_dir)
    store.commit(replace={"a": spark.range(1), "b": spark.range(2)}, marks={"step": 1})
    changes = {"replace": {"a": spark.range(5)}, "append": {"b": spark.range(4)}}
    with power_cut(after_commits=0):
        store.commit(**changes, marks={"step": 2})

    def read_state(version: int | None = None) -> tuple:
        snapshot = Store(spark, store_dir, version)
        return snapshot["a"].count(), snapshot["b"].count(), snapshot.marks["step"]

    assert read_state() == (1, 2, 1)
    store.commit(**changes, marks={"step": 2})
    assert (read_state(), read_state(version=1)) == ((5, 6, 2), (1, 2, 1))


def test_second_concurrent_writer_fails_to_commit(spark, store_dir):
    first_writer = Store(spark, store_dir)
    second_writer = Store(spark, store_dir)
    first_writer.commit(marks={"writer": 1})
    with pytest.raises(FileExistsError):
        second_writer.commit(marks={"writer": 2})
    assert Store(spark, store_dir).marks == {"writer": 1}


def test_append_rejects_schema_mismatch(spark, store_dir):
    store = Store(spark, store_dir)
    store.commit(append={"a": spark.range(1)})
    with pytest.raises(ValueError, match="Cannot append"):
        store.commit(append={"a": spark.range(1).toDF("other")})


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def materialize_to_file(df) -> Path:
        return Path(urlparse(materialize(df).inputFiles()[0]).path)

    outer_file = materialize_to_file(spark.range(3))
    with scratch_scope(spark):
        scoped_file = materialize_to_file(spark.range(3))
        assert scoped_file.exists()
    assert outer_file.exists() and not scoped_file.exists()
    shared_dir = urlparse(get_shared_folder(spark)).path
    assert outer_file.is_relative_to(shared_dir) and scoped_file.is_relative_to(
        shared_dir
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
