"""Test edge cases in the grading rules: nulls, rounding, double counting and ties."""

from itertools import count

import pytest

from rangebook.jobs.rules import early_bonus
from rangebook.plans.results import leaderboards, students
from rangebook.plans.results.gradebook import student_scenario_final_grades
from tests.support.tables import timestamp_at, collect_with_floats, write_export

RESULT_COLUMNS = ("scenario_grade", "total_bonus", "final_scenario_grade")


class Course:
    """Builds an export one exercise at a time. Every scenario has a two-hour time budget."""

    def __init__(self, folder):
        self._folder, self._ids = folder, count(1)
        self._members, self._scenarios = {}, set()
        self._rows = {"exercises": [], "grades": [], "bonus_grades": []}

    def group(self, group: int, *members: int) -> "Course":
        self._members[group] = members
        return self

    def exercise(
        self, *final_grades, group=1, scenario=1, hours=1, claims=()
    ) -> "Course":
        """Add an exercise with the given final grades and bonus claims from student 1."""
        exercise_id = next(self._ids)
        self._members.setdefault(group, (group,))
        self._scenarios.add(scenario)
        self._rows["exercises"].append(
            (
                exercise_id,
                group,
                scenario,
                None,
                timestamp_at(1),
                timestamp_at(1 + hours),
            )
        )
        self._rows["grades"] += [
            (next(self._ids), exercise_id, grade or 0, None, grade)
            for grade in final_grades
        ]
        self._rows["bonus_grades"] += [
            (next(self._ids), 1, exercise_id, value) for value in claims
        ]
        return self

    def export(self) -> str:
        return write_export(
            self._folder,
            student_groups=[(group, 1) for group in self._members],
            instructors=[(1, "A", "B")],
            students=[
                (s, "Sam", "Lee", None, g)
                for g, ids in self._members.items()
                for s in ids
            ],
            attack_scenarios=[
                (n, "advanced", "web", "", "2:00") for n in self._scenarios
            ],
            **self._rows,
        )


@pytest.fixture
def course(tmp_path) -> Course:
    return Course(tmp_path)


def test_gradebook_and_downstream_reports_handle_edge_cases(spark, course):
    expected = {}

    def add_scenario(scenario_id: int, result: tuple, *attempts: tuple) -> None:
        expected[scenario_id] = result
        for final_grades, claims in attempts:
            course.exercise(*final_grades, scenario=scenario_id, claims=claims)

    # With no final grade, the result is 0 and the bonus is not applied.
    add_scenario(1, (None, 1, 0), ([None], [0]))
    # A bonus on an attempt with a null final grade still counts if another attempt is graded.
    add_scenario(2, (15, 1, 16), ([None], [0]), ([15], []))
    # Join fan-out: two grades double a bonus, and two bonuses double the weight of a grade.
    add_scenario(3, (12, 2, 14), ([10, 14], [0]))
    add_scenario(4, (12, 2, 14), ([10], [0, 0]), ([16], []))
    # The result is clamped to [0, 20].
    add_scenario(5, (19.5, 2, 20), ([19.5], [1]))
    add_scenario(6, (1, -4, 0), ([1], [-5]))
    # Grades are rounded half up to two decimal places.
    add_scenario(7, (1.01, 0, 1.01), ([1, 1.01], []))
    folder = course.export()

    gradebook = collect_with_floats(
        student_scenario_final_grades(spark, folder),
        "attack_scenario_id",
        *RESULT_COLUMNS,
    )
    assert {
        scenario_id: tuple(result) for scenario_id, *result in gradebook
    } == expected
    top_rows = collect_with_floats(
        students.top_students(spark, folder, k=9),
        "attack_scenario_id",
        RESULT_COLUMNS[-1],
    )
    assert dict(top_rows) == {
        scenario_id: result[-1] for scenario_id, result in expected.items()
    }


def test_mean_is_rounded_only_once(spark, course):
    folder = course.exercise(*[7.01] * 10_000, *[7] * 10_001).export()
    assert collect_with_floats(leaderboards.group_leaderboard(spark, folder)) == [
        (1, 20_001, 7.00, 1)
    ]


def test_null_means_rank_first_and_rounded_ties_share_a_rank(spark, course):
    course.exercise(None, group=1).exercise(15.01, 15, 15, group=2)
    folder = course.exercise(14.99, 15, 15, group=3).exercise(14, group=4).export()
    ranks = collect_with_floats(
        leaderboards.group_leaderboard(spark, folder), "group_id", "rank"
    )
    assert dict(ranks) == {1: 1, 2: 2, 3: 2, 4: 3}


def test_rejected_bonus_claims_report_first_failing_rule(spark, course):
    course.exercise(claims=[-6.5, -6, 4, 4.5, 5, 6, None])
    # These two hours span the spring DST transition in the session time zone.
    folder = course.exercise(hours=2, claims=[0, 5]).export()
    assert collect_with_floats(
        early_bonus(spark, folder).orderBy("id"), "outcome", "stored_bonus"
    ) == [
        ("out_of_range", None),
        ("accepted", -5),
        ("accepted", 5),
        ("out_of_range", None),
        ("max_reached", None),
        ("not_early", None),
        ("not_early", None),
        ("not_early", None),
        ("max_reached", None),
    ]


def test_hard_scenarios_average_over_students_and_top_groups_over_grades(spark, course):
    course.group(1, 1, 11, 12, 13).exercise(10, group=1, scenario=1)
    folder = (
        course.exercise(13, group=2, scenario=2)
        .exercise(19, group=3, scenario=3)
        .export()
    )
    # The mean is 12 over students and 14 over grades, so a grade of 13 qualifies for neither report.
    masters = collect_with_floats(
        students.hard_scenario_masters(spark, folder), "attack_scenario_id"
    )
    assert masters == [(1,)] * 4
    assert collect_with_floats(
        leaderboards.top_instructor_groups(spark, folder), "group_id"
    ) == [(3,)]


def test_top_students_breaks_ties_by_scenario_id_then_student_id(spark, course):
    for group, members in {1: (9, 2), 2: (8, 1)}.items():
        course.group(group, *members)
        course.exercise(20, group=group, scenario=1).exercise(
            20, group=group, scenario=2
        )
    top_rows = collect_with_floats(
        students.top_students(spark, course.export()),
        "attack_scenario_id",
        "student_id",
    )
    assert top_rows == [(1, 1), (1, 2), (1, 8), (1, 9), (2, 1)]


def test_students_all_scenarios_keeps_duplicate_names_and_ungraded_attempts(
    spark, course
):
    folder = (
        course.group(1, 1, 2).exercise().exercise(scenario=2).exercise(group=3).export()
    )
    assert (
        collect_with_floats(students.students_all_scenarios(spark, folder))
        == [("Sam Lee",)] * 2
    )
    assert leaderboards.group_leaderboard(spark, folder).isEmpty()


def test_reweighting_can_reverse_leaderboard_order(spark, tmp_path):
    folder = write_export(
        tmp_path,
        student_groups=[(1,), (2,)],
        exercises=[(1, 1), (2, 2)],
        grades=[(1, 1, 20, None, 0), (2, 2, 0, None, 20)],
    )
    leaderboard_df = leaderboards.reweighted_leaderboard(spark, folder, weights=[25])
    assert sorted(collect_with_floats(leaderboard_df)) == [
        (25, 1, 5, 2, -1),
        (25, 2, 15, 1, 1),
    ]
    with pytest.raises(ValueError):
        leaderboards.reweighted_leaderboard(spark, folder, weights=[0.6])
