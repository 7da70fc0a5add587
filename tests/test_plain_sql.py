"""Tests that every query with a plain SQL equivalent exactly matches DuckDB's result for it."""

from collections.abc import Callable
from concurrent.futures import Future
from functools import cache
from typing import NamedTuple

import pytest

from rangebook.commands import COMMANDS
from rangebook.plain_sql import get_plain_sql
from rangebook.session import FILE_ROWS_SETTING, concurrently
from tests.support.settings import ALWAYS_PREFILTER_CONF, LOW_LIMITS_CONF, overridden
from tests.support.tables import assert_matches_plain_sql

QUERIES_WITH_SQL = [name for name, query in COMMANDS.items() if get_plain_sql(query)]

# Queries that use a different code path for hot keys.
SPLITTING_QUERIES = [
    "book_laboratories",
    "exercise_booking_coverage",
    "group_course_progress",
    "instructor_double_bookings",
    "lab_utilization",
    "merge_bonus_updates",
    "reservation_admit",
    "reservation_conflict_clusters",
    "reservation_conflicts",
    "reservation_reschedule",
    "retake_improvement",
    "scenario_time_budgets",
    "stream_group_sessions",
    "used_bookings",
    "vm_peak_load",
    "vm_sharing_clusters",
]

# Queries that use a different code path for large tables.
PREFILTER_QUERIES = [
    "delete_exercises",
    "exercise_log",
    "load_dataset",
    "submit_reports",
    "top_students",
]


class Case(NamedTuple):
    folder_fixture: str
    settings: dict[str, str]
    queries: list[str]


CASES = {
    "sample": Case("sample_dir", {}, QUERIES_WITH_SQL),
    "messy": Case("messy_dir", {}, QUERIES_WITH_SQL),
    "empty": Case("empty_dir", {}, QUERIES_WITH_SQL),
    "hot_keys": Case("messy_dir", LOW_LIMITS_CONF, SPLITTING_QUERIES),
    "large": Case(
        "messy_dir",
        ALWAYS_PREFILTER_CONF | {FILE_ROWS_SETTING: "20"},
        PREFILTER_QUERIES,
    ),
}


@pytest.fixture(scope="module")
def results_of(request, spark) -> Callable[[str, str], dict[str, Future]]:
    """Return a cached function that runs a case's selected queries concurrently on first use."""
    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]

    def run_query(name: str, export_dir: str):
        return COMMANDS[name](spark, export_dir).toArrow()

    @cache
    def run_case(case: str, export_dir: str) -> dict[str, Future]:
        query_names = (
            params["name"] for params in selected_params if params["case"] == case
        )
        with overridden(spark, CASES[case].settings), concurrently(spark) as submit:
            return {name: submit(run_query, name, export_dir) for name in query_names}

    return run_case


@pytest.mark.parametrize(
    ("case", "name"), [(case, name) for case in CASES for name in CASES[case].queries]
)
def test_query_matches_plain_sql(request, results_of, case, name):
    export_dir = request.getfixturevalue(CASES[case].folder_fixture)
    assert_matches_plain_sql(
        results_of(case, export_dir)[name].result(), COMMANDS[name], export_dir
    )
