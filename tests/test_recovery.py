"""Tests that jobs return the same result when executors are lost mid-run."""

import pytest

from rangebook.commands import COMMANDS
from tests.support.settings import LOW_LIMITS_CONF, losing_executors, overridden
from tests.support.tables import assert_matches_plain_sql


@pytest.mark.parametrize(
    "name", ["load_dataset", "award_missing_bonuses", "reservation_conflict_clusters"]
)
def test_lost_shuffle_output_is_recomputed_deterministically(spark, messy_dir, name):
    with overridden(spark, LOW_LIMITS_CONF), losing_executors(spark):
        result = COMMANDS[name](spark, messy_dir).toArrow()
    assert_matches_plain_sql(result, COMMANDS[name], messy_dir)
