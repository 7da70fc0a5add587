"""Bloom filters reduce shuffled rows without changing results."""

import pytest

from rangebook import open_database
from rangebook.operators.sieve import Sieve, deduplicate
from rangebook.plans.listings.activity import exercise_log
from rangebook.plans.results.gradebook import tallies_of
from rangebook.session import FILTER_LIMIT_SETTING
from tests.support.plans import NO_BROADCAST_CONF, get_plan_text, get_shuffle_stats
from tests.support.settings import ALWAYS_PREFILTER_CONF, overridden
from tests.support.tables import collect_multiset, make_df, select


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    numbers_df = spark.range(100_000).selectExpr(
        "nullif(id, 0) AS id", "id % 10 = 0 AS is_key"
    )
    bloom_filter = Sieve.of(numbers_df.where("is_key").select("id"), expected=10_000)
    match_counts = dict(
        numbers_df.where(bloom_filter.passes("id")).groupBy("is_key").count().collect()
    )
    assert match_counts[True] == 10_000 and match_counts[False] < 0.02 * 90_000


def test_bloom_filter_respects_size_limit(spark):
    with overridden(spark, {FILTER_LIMIT_SETTING: "800"}):
        assert Sieve.of(spark.range(1000), expected=1000).n_words == 100
        assert Sieve.of(spark.range(2000), expected=2000) is None


@pytest.mark.parametrize("limit", ["0", "8", "100000"])
@pytest.mark.parametrize("n_rows", [0, 900])
def test_removes_duplicates_with_disabled_saturated_or_large_bloom_filter(
    spark, limit, n_rows
):
    keys = [
        (n % 7 or None, n % 11 or None) if n % 3 else (n * 2**40, -n)
        for n in range(n_rows)
    ]
    rows = [(*key, f"text {key}") for key in keys]
    df = make_df(spark, "a bigint, b bigint, text string", rows)
    with overridden(spark, {FILTER_LIMIT_SETTING: limit}):
        deduplicated_df = deduplicate(df, ["a", "b"], n_rows)
    assert collect_multiset(deduplicated_df) == collect_multiset(list(set(rows)))


def test_scan_shuffles_full_rows_only_for_duplicates(spark, large_sample_dir):
    counts_sql = (
        "SELECT count(DISTINCT id), count(*) - count(DISTINCT id) FROM exercises"
    )
    ((n_exercises, n_duplicates),) = select(large_sample_dir, counts_sql)
    with overridden(spark, NO_BROADCAST_CONF | ALWAYS_PREFILTER_CONF):
        log_df = exercise_log(spark, large_sample_dir)
        assert len(log_df.collect()) == n_exercises
    (n_full_rows_shuffled,) = [
        n_rows for columns, n_rows in get_shuffle_stats(log_df) if len(columns) > 2
    ]
    assert 0 < n_full_rows_shuffled < 2 * n_duplicates < n_exercises / 50
    assert "Broadcast" not in get_plan_text(log_df)


def test_grades_for_other_levels_are_filtered_out_before_shuffle(
    spark, large_sample_dir
):
    def run_with_filter_limit(limit: str) -> tuple:
        with overridden(
            spark,
            NO_BROADCAST_CONF | ALWAYS_PREFILTER_CONF | {FILTER_LIMIT_SETTING: limit},
        ):
            totals_df = tallies_of(open_database(spark, large_sample_dir), "advanced")
            rows = collect_multiset(totals_df.collect())
        return rows, max(
            n_rows for _, n_rows in get_shuffle_stats(totals_df, of_input="grades")
        )

    advanced_count_sql = """SELECT count(*) FROM graded_work JOIN attack_scenarios s
                  ON s.id = attack_scenario_id AND level = 'advanced'"""
    ((n_matching,),) = select(large_sample_dir, advanced_count_sql)
    (prefiltered_rows, n_prefiltered), (baseline_rows, n_baseline) = (
        run_with_filter_limit("1000000"),
        run_with_filter_limit("0"),
    )
    assert prefiltered_rows == baseline_rows
    assert n_matching <= n_prefiltered < n_matching + 0.03 * n_baseline < n_baseline / 2
