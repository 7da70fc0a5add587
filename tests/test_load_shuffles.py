"""Tests that large loads check primary and foreign keys on IDs alone and match small loads."""

import pytest

from rangebook.database import Database
from rangebook.model import TABLES
from rangebook.operators.deliveries import deduplicate_and_validate
from rangebook.session import FILTER_LIMIT_SETTING
from rangebook.sources.export import SCHEMAS
from tests.support.plans import NO_BROADCAST_CONF, get_shuffle_stats
from tests.support.settings import ALWAYS_PREFILTER_CONF, overridden
from tests.support.tables import timestamp_at, collect_multiset, make_df


@pytest.mark.parametrize("filter_bytes", ["1000", "1000000"])
def test_shuffles_full_rows_only_for_duplicate_or_orphaned_exercises(
    spark, filter_bytes
):
    parent_tables = dict.fromkeys(
        ("student_groups", "attack_scenarios", "vms"), spark.range(10)
    )
    db = Database(spark).with_tables(**parent_tables)
    base_rows = [(n, n % 10 or None, n % 7, n % 3) for n in range(500)]
    duplicates = [base_rows[1], (2, 9, 9, 9), (None, 1, 1, 1), (None, 1, 1, 1)]
    orphans = [(500, 77, 1, 1), (501, 1, 77, 78)]
    rows = [
        (*ids, timestamp_at(0), timestamp_at(1))
        for ids in base_rows + duplicates + orphans
    ]
    input_df = make_df(spark, SCHEMAS["exercises"], rows)
    expected_df = deduplicate_and_validate(db, TABLES["exercises"], input_df, len(rows))
    with overridden(
        spark,
        NO_BROADCAST_CONF
        | ALWAYS_PREFILTER_CONF
        | {FILTER_LIMIT_SETTING: filter_bytes},
    ):
        actual_df = deduplicate_and_validate(
            db, TABLES["exercises"], input_df, len(rows)
        ).select(expected_df.columns)
        assert collect_multiset(actual_df.collect()) == collect_multiset(
            expected_df.collect()
        )
    assert (
        sum(
            n_rows
            for columns, n_rows in get_shuffle_stats(actual_df)
            if len(columns) > 3
        )
        < 20
    )
