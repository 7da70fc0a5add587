"""Tests for the ML models against pure Python reference implementations and held-out exercises."""

import math
from collections import Counter, defaultdict
from pathlib import Path
from statistics import fmean
from urllib.parse import urlparse

import pytest

from rangebook.model import SCENARIO_TYPES
from rangebook.plans.learning import forecasts
from rangebook.plans.learning.profiles import cluster_group_profiles
from rangebook.plans.learning.recommendations import recommend_scenarios
from rangebook.sources.scratch import new_scratch_path, scratch_scope
from tests.support.messy import make_messy_inputs
from tests.support.tables import select, collect_tuples, write_export

IS_TRAINING_PERIOD = f"start_time < DATE '{forecasts.TRAINING_END}'"
HAS_VALID_REFERENCES = """group_id IN (SELECT id FROM student_groups)
              AND attack_scenario_id IN (SELECT id FROM attack_scenarios)"""
EARLY_FINISH_SQL = f"""
    SELECT e.id, e.id IN (SELECT id FROM early_exercises), {IS_TRAINING_PERIOD}
    FROM timed_exercises e JOIN budgets b ON b.id = attack_scenario_id
    WHERE budget_seconds IS NOT NULL"""
FINAL_GRADES_SQL = f"""
    SELECT id, final_grade, {IS_TRAINING_PERIOD} FROM graded_work
    WHERE final_grade IS NOT NULL AND start_time IS NOT NULL"""
FORECASTS = [
    (forecasts.predict_early_finish, EARLY_FINISH_SQL, 1, 0.9),
    (forecasts.predict_final_grade, FINAL_GRADES_SQL, 20, 0.75),
]


def test_difficulty_matches_reference_after_ten_iterations(spark, messy_dir):
    final_grades = select(
        messy_dir,
        f"""SELECT attack_scenario_id, group_id, final_grade::DOUBLE FROM graded_work
            WHERE final_grade IS NOT NULL AND {HAS_VALID_REFERENCES}""",
    )
    mean = fmean(row[2] for row in final_grades)
    effects = [{}, defaultdict(float)]
    for factor in [0, 1] * 10:
        residuals = defaultdict(list)
        for row in final_grades:
            residuals[row[factor]].append(
                row[2] - mean - effects[1 - factor][row[1 - factor]]
            )
        effects[factor] = {
            key: sum(values) / (len(values) + 5) for key, values in residuals.items()
        }
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(forecasts.scenario_difficulty(spark, messy_dir))
    }
    assert actual.keys() == effects[0].keys()
    for scenario, metrics in actual.items():
        grades = [row[2] for row in final_grades if row[0] == scenario]
        assert metrics == pytest.approx(
            (len(grades), fmean(grades), mean + effects[0][scenario])
        )


def test_fit_keeps_only_last_iteration_scratch_tables(spark, messy_dir):
    with scratch_scope(spark):
        scratch_root = Path(urlparse(new_scratch_path(spark)).path).parents[1]
        paths_before = set(scratch_root.glob("*/*"))
        assert collect_tuples(forecasts.scenario_difficulty(spark, messy_dir, sweeps=2))
        assert len(set(scratch_root.glob("*/*")) - paths_before) == 2


@pytest.mark.parametrize(
    ("model", "labels", "highest", "error"), FORECASTS, ids=["early", "grade"]
)
def test_predictions_cover_edge_cases_and_beat_mean_baseline(
    spark, messy_dir, empty_dir, large_sample_dir, model, labels, highest, error
):
    for export_dir in (empty_dir, messy_dir, large_sample_dir):
        labeled, scored = select(export_dir, labels), collect_tuples(
            model(spark, export_dir)
        )
        assert sorted(row[:2] for row in scored) == sorted(
            row[:2] for row in labeled if not row[2]
        )
        assert all(0 <= prediction <= highest for _, _, prediction in scored)
    train_mean = fmean(float(label) for _, label, is_training in labeled if is_training)
    model_mse = fmean(
        (float(label) - prediction) ** 2 for _, label, prediction in scored
    )
    assert model_mse <= error * fmean(
        (float(label) - train_mean) ** 2 for _, label, _ in scored
    )


def test_grade_predictions_have_no_target_leakage(spark, messy_dir, tmp_path):
    def predict(export_dir: str) -> dict:
        return {
            row[0]: row[2]
            for row in collect_tuples(forecasts.predict_final_grade(spark, export_dir))
        }

    before = predict(messy_dir)
    inputs = make_messy_inputs(seed=1)
    inputs["grades"] = [
        (*g[:2], 0, g[3], 0) if g[0] in before else g for g in inputs["grades"]
    ]
    assert before and predict(write_export(tmp_path, **inputs)) == pytest.approx(before)


def get_attempted_scenarios(export_dir: str, condition: str) -> dict[int, set]:
    query = f"SELECT group_id, attack_scenario_id FROM exercises WHERE {condition} AND {HAS_VALID_REFERENCES}"
    scenarios = defaultdict(set)
    for group, scenario in select(export_dir, query):
        scenarios[group].add(scenario)
    return scenarios


def get_validated_recommendations(spark, export_dir: str) -> dict[int, set]:
    all_scenarios = {
        scenario
        for (scenario,) in select(export_dir, "SELECT id FROM attack_scenarios")
    }
    history = get_attempted_scenarios(export_dir, IS_TRAINING_PERIOD)
    recommendations = defaultdict(set)
    for group, rank, scenario in sorted(
        collect_tuples(recommend_scenarios(spark, export_dir))
    ):
        recommendations[group].add(scenario)
        assert group in history and rank == len(recommendations[group])
    for group, attempted in history.items():
        assert recommendations[group] <= all_scenarios - attempted
        assert len(recommendations[group]) == min(5, len(all_scenarios - attempted))
    return recommendations


def test_recommends_up_to_five_unattempted_scenarios_per_group(
    spark, messy_dir, either_path
):
    assert get_validated_recommendations(spark, messy_dir)


def test_recommendations_beat_popularity_baseline(spark, large_sample_dir):
    history, holdout = (
        get_attempted_scenarios(large_sample_dir, condition)
        for condition in (IS_TRAINING_PERIOD, f"NOT {IS_TRAINING_PERIOD}")
    )
    group_counts = Counter(
        scenario for attempted in history.values() for scenario in attempted
    )
    popular = sorted(
        group_counts, key=lambda scenario: (-group_counts[scenario], scenario)
    )
    baseline = {
        group: [s for s in popular if s not in attempted][:5]
        for group, attempted in history.items()
    }

    def count_hits(recommendations: dict) -> int:
        return sum(
            len(holdout[group].intersection(scenarios))
            for group, scenarios in recommendations.items()
        )

    assert count_hits(
        get_validated_recommendations(spark, large_sample_dir)
    ) > count_hits(baseline)


def reference_profiles(export_dir: str) -> dict[int, list[float]]:
    query = f"""
        SELECT group_id, type, final_grade::DOUBLE
        FROM graded_work JOIN attack_scenarios s ON s.id = attack_scenario_id
        WHERE final_grade IS NOT NULL AND type IN (FROM categories) AND {HAS_VALID_REFERENCES}"""
    grades = defaultdict(lambda: defaultdict(list))
    for group, category, final_grade in select(export_dir, query):
        grades[group][category].append(final_grade)
        grades[group]["all"].append(final_grade)
    return {
        group: [
            fmean(by_type[t] or by_type["all"]) - fmean(by_type["all"])
            for t in SCENARIO_TYPES
        ]
        for group, by_type in grades.items()
    }


@pytest.mark.parametrize("fixture", ["messy_dir", "large_sample_dir"])
def test_clusters_are_compact_and_groups_are_assigned_to_nearest_centroid(
    spark, request, fixture
):
    export_dir = request.getfixturevalue(fixture)
    points = reference_profiles(export_dir)
    rows = collect_tuples(cluster_group_profiles(spark, export_dir))
    assert sorted(row[0] for row in rows) == sorted(points)

    def compute_centroid(groups) -> list[float]:
        return [fmean(axis) for axis in zip(*(points[group] for group in groups))]

    centroids = {
        c: compute_centroid(row[0] for row in rows if row[2] == c)
        for c in {row[2] for row in rows}
    }
    assert centroids.keys() <= set(range(5))
    nearest_count = 0
    for group, _, cluster, distance in rows:
        assert distance == pytest.approx(
            math.dist(points[group], centroids[cluster]), abs=1e-9
        )
        nearest_count += (
            distance
            <= min(math.dist(points[group], c) for c in centroids.values()) + 1e-9
        )
    assert nearest_count >= 0.95 * len(rows)
    global_centroid = compute_centroid(points)
    total_sum_of_squares = sum(
        math.dist(point, global_centroid) ** 2 for point in points.values()
    )
    assert sum(row[3] ** 2 for row in rows) <= 0.8 * total_sum_of_squares


@pytest.mark.parametrize(
    "model",
    [forecasts.scenario_difficulty, recommend_scenarios, cluster_group_profiles],
)
def test_empty_training_data_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).isEmpty()
