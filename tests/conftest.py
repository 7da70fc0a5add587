"""Shared fixtures for the Spark session and test data directories."""

import os
import shutil
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rangebook import build_session
from rangebook.jobs.load import load_dataset
from tests.support.classroom import make_classroom_inputs
from tests.support.messy import make_messy_inputs
from tests.support.settings import LOW_LIMITS_CONF, overridden
from tests.support.tables import write_export


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A session in a time zone with daylight saving time. Results must not depend on the zone."""
    conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    """A realistic export with about a thousand exercises."""
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def large_sample_dir(samples) -> str:
    """A realistic export large enough for model training."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("messy"), **make_messy_inputs(seed=1))


@pytest.fixture(scope="session")
def classroom_dir(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("classroom"), **make_classroom_inputs())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store_dir(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture(scope="session")
def loaded_classroom(spark, classroom_dir, tmp_path_factory) -> str:
    """A shared store loaded with the classroom dataset. Tests must not modify it."""
    output_dir = str(tmp_path_factory.mktemp("loaded"))
    load_dataset(spark, classroom_dir, output_dir)
    return output_dir


@pytest.fixture
def classroom_store(loaded_classroom, store_dir) -> str:
    return shutil.copytree(loaded_classroom, store_dir)


@pytest.fixture(params=["whole_keys", "split_keys"])
def either_path(request, spark) -> Iterator[None]:
    """Run a test twice: with defaults, and with thresholds so low that small inputs have hot keys."""
    with overridden(spark, LOW_LIMITS_CONF if request.param == "split_keys" else {}):
        yield
