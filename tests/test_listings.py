"""Tests for the listing queries on a small synthetic export with hand-computed expected results."""

from datetime import date

import pytest

from rangebook.commands import COMMANDS
from tests.support.tables import (
    timestamp_at,
    collect_multiset,
    collect_with_floats,
    write_export,
)

EXERCISES = [
    (1, 1, 1, 11, timestamp_at(0), timestamp_at(0.5)),
    (3, 1, 3, None, timestamp_at(2), timestamp_at(3)),
    (2, 1, 1, None, timestamp_at(1), timestamp_at(2)),
    (4, 2, 1, None, timestamp_at(5), timestamp_at(4)),
    (5, 2, 2, None, timestamp_at(0), timestamp_at(1.5)),
]
BOOKINGS = [
    (1, 2, 1, timestamp_at(0), timestamp_at(0.25)),
    (2, 2, 1, timestamp_at(0.5), timestamp_at(0.875)),
    (3, 9, 1, timestamp_at(1), timestamp_at(0)),
]
MACHINES = {11: 2, 12: 3, 13: 3, 14: 1, 15: None}
MARCH, DAY = date(2026, 3, 1), date(2026, 3, 8)

EXPECTED_ROWS = {
    "instructor_names": [(1, "Ada Lee"), (2, None)],
    "student_supervisors": [
        (1, 1, 1, "Ada Lee"),
        (2, 1, 1, "Ada Lee"),
        (3, 2, 2, None),
    ],
    "group_sizes": [(1, 2), (2, 1), (3, 0)],
    "report_authors": [(1, "Bo", "Zed"), (2, "Bo", "Abe")],
    "groups_through_level": [(1,)],
    "scenarios_at_level": [(2, "crypto", "e", 1)],
    "budgets_in_seconds": [(1, 3600), (2, None), (3, 1800)],
    "scenario_vulnerabilities": [(1, "web", 21, "c", "n")],
    "machine_locations": [
        (vm, "ip", lab, f"r{lab}") for vm, lab in MACHINES.items() if lab
    ],
    "grade_breakdown": [
        (1, 9, 2, 11),
        (2, 6.006, 4.8, 10.81),
        (3, 7.2, None, None),
        (5, 6.6, 4.4, 11),
        (6, 2.4, 1.6, 4),
    ],
    "weak_write_ups": [(1, 1, 15, 5)],
    "nearest_valid_marks": [(4, "exercise_grade", 20), (4, "report_grade", 0)],
    "grade_overview": [(5, 4, 9.2, 11)],
    "grades_above_mean": [(1, 1, 11), (2, 1, 10.81), (5, 2, 11)],
    "best_grade_per_exercise": [(1, 11), (2, 11), (5, 4)],
    "scenario_means": [(1, 10.94), (2, 4), (3, None)],
    "scenario_ranking": [(3, None, 1), (1, 10.94, 2), (2, 4, 3)],
    "scenario_records": [(1, 1, 1, 11), (1, 5, 1, 11), (2, 6, 2, 4)],
    "bonus_per_exercise": [(1, 4.5)],
    "exercise_log": EXERCISES,
    "exercise_lengths": [(1, 1800), (2, 3600), (3, 3600), (5, 5400)],
    "exercise_pace": [
        (1, "early"),
        (2, "on_budget"),
        (3, "overrun"),
        (4, "unknown"),
        (5, "unknown"),
    ],
    "scenarios_tried_per_group": [(1, 2), (2, 2)],
    "monthly_scenario_runs": [(1, MARCH, 3), (2, MARCH, 1), (3, MARCH, 1)],
    "report_index": [(1, 1, date(2026, 3, 9), 5), (2, 2, DAY, 0), (3, None, DAY, 1)],
    "reports_to_follow_up": [(2, 2, "submitted"), (3, None, None)],
    "reports_by_status": [("graded", 1, 1), ("submitted", 1, 1), (None, 1, 0)],
    "author_bonus_claims": [(1, 1, 1, 2), (2, 2, 2, 1), (3, None, 3, None)],
    "booking_sheet": [
        (*booking, room) for booking, room in zip(BOOKINGS, ["r2", "r2", None])
    ],
    "booked_hours_per_lab": [(2, 0.63)],
    "used_bookings": BOOKINGS[:1],
}

# Expected first column of each sorted listing. The inputs include nulls and ties.
EXPECTED_ORDERINGS = {
    "student_directory": [5, 2, 4, 1, 6, 3],
    "students_by_age": [5, 2, 1, 4, 3, 6],
    "labs_by_machines": [3, 1, 2],
    "longest_exercises": [5, 2, 3, 1],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("listings"),
        instructors=[(1, "Ada", "Lee"), (2, None, "Ray")],
        student_groups=[(1, 1), (2, 2), (3, None)],
        students=[
            (6, "Bo", None, None, None),
            (4, "Bo", "Abe", date(2004, 1, 2), None),
            (1, "Bo", "Zed", date(2004, 1, 2), 1),
            (2, "Bo", "Abe", date(2004, 1, 1), 1),
            (3, None, "Abe", None, 2),
            (5, "Al", None, date(2003, 1, 1), 9),
        ],
        attack_scenarios=[
            (1, "beginner", "web", "d", "1:00", 1),
            (2, "advanced", "crypto", "e", "25:00", 1),
            (3, "beginner", "web", "f", "0:30", 2),
        ],
        lab_assets=[
            *((lab, "laboratory", f"r{lab}") for lab in (1, 2, 3)),
            *((vm, "vm", None, None, "ip", lab) for vm, lab in MACHINES.items()),
            (21, "cve", "c", "n"),
        ],
        scenario_links=[(1, "cve", 21), (1, "cve", 21), (1, "cve", 11), (9, "cve", 21)],
        exercises=EXERCISES + EXERCISES[:1],
        reports=[
            (1, 1, 1, "héllo", timestamp_at(30), "graded"),
            (2, 2, 2, "", timestamp_at(3), "submitted"),
            (3, 3, None, "x", timestamp_at(4), None),
        ],
        grades=[
            (1, 1, 15, 1, 5),
            (2, 1, 10.01, 1, 12),
            (3, 3, 12, 3, None),
            (4, 5, 21, 1, -1),
            (5, 2, 11, 2, 11),
            (6, 5, 4, 1, 4),
        ],
        bonus_grades=[(1, 1, 1, 2), (2, 1, 1, 0.5), (3, 2, 2, 1)],
        lab_reservations=BOOKINGS,
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_returns_expected_rows(spark, folder, name):
    assert collect_multiset(
        collect_with_floats(COMMANDS[name](spark, folder))
    ) == collect_multiset(EXPECTED_ROWS[name])


@pytest.mark.parametrize("name", EXPECTED_ORDERINGS)
def test_returns_rows_in_expected_order(spark, folder, name):
    assert [
        row[0] for row in collect_with_floats(COMMANDS[name](spark, folder))
    ] == EXPECTED_ORDERINGS[name]


def test_applies_top_k_limit_and_inclusive_threshold(spark, folder):
    assert collect_with_floats(COMMANDS["longest_exercises"](spark, folder, k=2)) == [
        (5, 5400),
        (2, 3600),
    ]
    assert collect_with_floats(
        COMMANDS["frequent_retakes"](spark, folder, at_least=2)
    ) == [(1, 1, 2)]
