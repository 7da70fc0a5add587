"""Test that approximate aggregations stay within their documented error bounds."""

import random
from collections import defaultdict

import pytest

from rangebook.plans.facilities.machines import approx_busiest_vms
from rangebook.plans.teaching.progress import approx_students_per_cve
from rangebook.plans.teaching.scenarios import approx_duration_percentiles
from tests.support.tables import timestamp_at, select, collect_tuples, write_export


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write an export with more students, VMs and durations than the sketches can track exactly."""
    rng = random.Random(1)
    vm_ids = [
        rng.choice([rng.randrange(60), rng.randrange(10**6)]) for _ in range(60_000)
    ]
    return write_export(
        tmp_path_factory.mktemp("busy"),
        student_groups=[(group,) for group in range(500)],
        students=[(n, "", "", None, rng.choice([0, n % 500])) for n in range(40_000)],
        attack_scenarios=[(n, "beginner", "web") for n in range(30)],
        lab_assets=[(n, "cve") for n in range(30)],
        scenario_links=[(n, "cve", cve) for n in range(30) for cve in (n, n // 2)],
        exercises=[
            (
                n,
                rng.randrange(1 + n % 30 * 16),
                n % 30,
                vm,
                timestamp_at(0),
                timestamp_at(rng.expovariate(1)),
            )
            for n, vm in enumerate(vm_ids)
        ],
    )


@pytest.fixture(params=["busy_dir", "messy_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_percentiles_are_observed_durations_within_rank_error(spark, folder):
    exact_sql = """
        SELECT level, type, micros // 1000000
        FROM timed_exercises JOIN attack_scenarios s ON s.id = attack_scenario_id
        WHERE level IN (FROM levels) AND type IN (FROM categories)"""
    durations_by_key = defaultdict(list)
    for level, category, seconds in select(folder, exact_sql):
        durations_by_key[level, category].append(seconds)
    rows = collect_tuples(approx_duration_percentiles(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(durations_by_key)
    for level, category, attempts, *estimates in rows:
        durations = durations_by_key[level, category]
        assert attempts == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in durations
            assert (
                sum(seconds < estimate for seconds in durations)
                <= (quantile + 0.005) * attempts
            )
            assert (
                sum(seconds <= estimate for seconds in durations)
                >= (quantile - 0.005) * attempts
            )


def test_students_per_cve_estimates_are_within_five_percent(spark, folder):
    exact_sql = """
        SELECT id_asset, count(DISTINCT m.id)
        FROM (SELECT DISTINCT group_id, attack_scenario_id FROM exercises)
        JOIN members m USING (group_id)
        JOIN cve_links ON id_attack_scenario = attack_scenario_id
        WHERE id_asset IN (SELECT id FROM cves)
            AND attack_scenario_id IN (SELECT id FROM attack_scenarios)
        GROUP BY id_asset"""
    exact_counts = dict(select(folder, exact_sql))
    estimates = dict(collect_tuples(approx_students_per_cve(spark, folder)))
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=1)


def test_busiest_vms_include_all_heavy_hitters_and_exclude_infrequent_vms(
    spark, folder
):
    exact_sql = """
        SELECT *, sum(runs) OVER (PARTITION BY month)::BIGINT
        FROM (
            SELECT date_trunc('month', start_time)::DATE AS month, vm_id, count(*) AS runs
            FROM exercise_rows WHERE vm_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL
        )"""
    estimates = {
        row[:2]: row[2:] for row in collect_tuples(approx_busiest_vms(spark, folder))
    }
    for month, vm, runs, total in select(folder, exact_sql):
        if (month, vm) in estimates:
            assert estimates.pop((month, vm)) == (
                total,
                pytest.approx(runs, abs=0.0025 * total),
            )
            assert runs >= 0.0025 * total
        else:
            assert runs < 0.005 * total
    assert not estimates
