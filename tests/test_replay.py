"""Replaying a log in bulk matches executing its statements serially."""

import os

import pytest

from rangebook import Database, Store, delete, open_database
from rangebook.jobs.changes import apply_changes, export_model_changes
from rangebook.jobs.load import load_dataset
from rangebook.model import TABLES
from rangebook.replay import lifetimes
from rangebook.replay.job import VERDICTS_TABLE, replay_write_requests
from rangebook.session import GROUP_LIMIT_SETTING
from tests.support import serial
from tests.support.classroom import make_classroom_inputs
from tests.support.messy import make_messy_inputs
from tests.support.settings import overridden, power_cut
from tests.support.tables import (
    timestamp_at,
    collect_multiset,
    collect_with_floats,
    make_request,
    write_export,
)


@pytest.fixture
def check(spark, tmp_path, store_dir):
    """Load inputs, replay their log, and compare all 14 tables with the serial reference."""

    def assert_matches_serial(
        inputs: dict, replay_fn=replay_write_requests
    ) -> dict[int, bool]:
        export_dir = write_export(tmp_path / "export", **inputs)
        load_dataset(spark, export_dir, store_dir)
        initial_tables = serial.snapshot(open_database(spark, store_dir))
        expected_tables, applied = serial.replay(
            initial_tables, inputs["write_requests"]
        )
        assert (
            dict(
                collect_with_floats(
                    replay_fn(spark, export_dir, store_dir), "statement_id", "applied"
                )
            )
            == applied
        )
        assert serial.snapshot(open_database(spark, store_dir)) == expected_tables
        return applied

    return assert_matches_serial


def make_time_slot(start: float, end: float) -> dict:
    return {"start_time": str(timestamp_at(start)), "end_time": str(timestamp_at(end))}


def make_request_log(statements: list[tuple[bool, list[tuple]]]) -> list[dict]:
    """Build a request log from one ``(expected success, rows)`` pair per statement."""
    return [
        make_request(
            100 * statement_id + row_index, operation, table, statement_id, **values
        )
        for statement_id, (_, rows) in enumerate(statements, 1)
        for row_index, (operation, table, values) in enumerate(rows)
    ]


def test_random_log_replay_resumes_after_crash_between_steps(check):
    def crash_and_resume(*args):
        with power_cut(after_commits=2):
            replay_write_requests(*args, requests_per_step=400)
        return replay_write_requests(*args)

    applied = check(make_messy_inputs(seed=4, dirt=0.02), crash_and_resume)
    assert 0.2 < sum(applied.values()) / len(applied) < 0.9


def test_dependent_statements_match_serial_execution(spark, check):
    report = {"exercise_id": 1, "content": "", "submitted_at": "2027-01-01 00:00"}
    statements = [
        # A new grade blocks deleting its report's author until the grade's exercise is deleted.
        (True, [("insert", "reports", {"student_id": 6, **report})]),
        (True, [("insert", "grades", {"exercise_id": 2, "report_id": 16})]),
        (False, [("delete", "students", {"student_id": 6})]),
        (True, [("delete", "exercises", {"exercise_id": 2})]),
        (True, [("delete", "students", {"student_id": 6})]),
        (False, [("insert", "reports", {"student_id": 6, **report})]),
        # A failed statement rolls back its valid row's increment, so a later one fits the cap.
        (True, [("update", "bonus_grades", {"bonus_id": 1, "bonus_grade": "3"})]),
        (True, [("update", "bonus_grades", {"bonus_id": 2, "bonus_grade": "4"})]),
        (False, [("update", "bonus_grades", {"bonus_id": n}) for n in (1, 2)]),
        (True, [("update", "bonus_grades", {"bonus_id": 1})]),
        # A slot becomes free when its booking is rescheduled or its instructor is deleted.
        (
            False,
            [("insert", "lab_reservations", {"lab_id": 1, **make_time_slot(25, 26)})],
        ),
        (
            True,
            [
                (
                    "update",
                    "lab_reservations",
                    {"reservation_id": 1, **make_time_slot(28, 30)},
                )
            ],
        ),
        (
            True,
            [("insert", "lab_reservations", {"lab_id": 1, **make_time_slot(25, 26)})],
        ),
        (
            False,
            [("insert", "lab_reservations", {"lab_id": 1, **make_time_slot(27, 29)})],
        ),
        (True, [("delete", "instructors", {"instructor_id": 1})]),
        (
            True,
            [("insert", "lab_reservations", {"lab_id": 1, **make_time_slot(27, 29)})],
        ),
        # Matching no rows is not an error, but targeting multiple tables in one statement is.
        (True, [("update", "grades", {"grade_id": 1, "exercise_grade": "99"})]),
        (
            False,
            [
                ("delete", "vms", {"vm_id": 101}),
                ("delete", "students", {"student_id": 12}),
            ],
        ),
    ]
    with overridden(spark, {GROUP_LIMIT_SETTING: "5"}):
        applied = check(
            make_classroom_inputs() | {"write_requests": make_request_log(statements)}
        )
    assert list(applied.values()) == [succeeds for succeeds, _ in statements]


def test_later_passes_revalidate_only_requests_affected_by_changed_verdicts(
    check, monkeypatch
):
    statement_ids_per_pass = []
    original_faults = lifetimes._Pass.faults

    def spy_faults(replay_pass, failed):
        requests = collect_with_floats(
            replay_pass.parents, "request_id"
        ) + collect_with_floats(replay_pass.deletes, "request_id")
        statement_ids_per_pass.append({request_id // 100 for (request_id,) in requests})
        return original_faults(replay_pass, failed)

    monkeypatch.setattr(lifetimes._Pass, "faults", spy_faults)
    report = {"exercise_id": 1, "content": "", "submitted_at": "2027-01-01 00:00"}
    statements = [
        # The student delete fails, so the next report and grade are inserted, blocking the report delete.
        (True, [("insert", "reports", {"student_id": 6, **report})]),
        (True, [("insert", "grades", {"exercise_id": 2, "report_id": 16})]),
        (False, [("delete", "students", {"student_id": 6})]),
        (True, [("insert", "reports", {"student_id": 6, **report})]),
        (True, [("insert", "grades", {"exercise_id": 2, "report_id": 17})]),
        (False, [("delete", "reports", {"report_id": 17})]),
        *((True, [("delete", "exercises", {"exercise_id": n})]) for n in range(5, 15)),
    ]
    applied = check(
        make_classroom_inputs() | {"write_requests": make_request_log(statements)}
    )
    assert list(applied.values()) == [succeeds for succeeds, _ in statements]
    assert statement_ids_per_pass[0] == set(applied)
    assert statement_ids_per_pass[1:] == [{1, 2, 3, 4, 5, 6}, {5}, {3, 6}, {5}]


def test_interleaved_statements_are_ordered_by_first_request(check):
    def interleave_updates(
        table: str, id_column: str, first: dict, second: dict
    ) -> list[tuple]:
        return [
            (table, 1, {}),
            (table, 2, {id_column: 1} | second),
            (table, 1, {id_column: 1} | first),
        ]

    rows = [
        *interleave_updates(
            "grades", "grade_id", {"report_grade": "1"}, {"report_grade": "2"}
        ),
        *interleave_updates(
            "reports", "report_id", {"status": "submitted"}, {"status": "under_review"}
        ),
        *interleave_updates("bonus_grades", "bonus_id", {}, {"bonus_grade": "4"}),
        *interleave_updates(
            "lab_reservations",
            "reservation_id",
            make_time_slot(1, 2),
            make_time_slot(5, 6),
        ),
    ]
    log = [
        make_request(
            request_id,
            "update",
            table,
            request_id // 3 * 10 + statement_offset,
            **values,
        )
        for request_id, (table, statement_offset, values) in enumerate(rows)
    ]
    assert all(check(make_classroom_inputs() | {"write_requests": log}).values())


def test_booking_statements_over_group_limit_match_serial_execution(spark, check):
    labs, hours = range(1, 8), range(6)

    def book(lab: int, *starts: float) -> list[tuple]:
        return [
            ("insert", "lab_reservations", {"lab_id": lab, **make_time_slot(s, s + 1)})
            for s in starts
        ]

    def delay(lab: int, *starts: int) -> list[tuple]:
        updates = (
            {"reservation_id": 10 * lab + s, **make_time_slot(s + 1, s + 2)}
            for s in starts
        )
        return [("update", "lab_reservations", values) for values in updates]

    statements = [
        (True, [("delete", "instructors", {"instructor_id": 7})]),
        # Consecutive bookings can only be delayed by an hour if the last one is updated first.
        (True, delay(1, 5, 4, 3, 2, 1, 0, 9)),
        (False, delay(2, 0, 1, 2, 3, 4, 5)),
        (False, delay(3, 4, 3, 2, 1, 0)),
        (True, book(4, 6, 7, 8, 9, 10, 11)),
        (False, book(5, 6, 7, 8, 9, 10, 10.5)),
        (False, book(6, 7, 8, 9, 10, 11, 5.5)),
        (True, book(7, *hours)),
    ]
    inputs = {
        "instructors": [(lab, "A", "B") for lab in labs],
        "lab_assets": [(lab, "laboratory", f"room {lab}") for lab in labs],
        "lab_reservations": [
            (10 * n + h, n, n, timestamp_at(h), timestamp_at(h + 1))
            for n in labs
            for h in hours
        ],
        "write_requests": make_request_log(statements),
    }
    with overridden(spark, {GROUP_LIMIT_SETTING: "5"}):
        assert list(check(inputs).values()) == [succeeds for succeeds, _ in statements]


def test_verdicts_do_not_depend_on_group_limit(spark, tmp_path):
    def reschedule(lab: int, *moves: tuple[int, int]) -> list[tuple]:
        updates = (
            {"reservation_id": 10 * lab + n, **make_time_slot(start, start + 1)}
            for n, start in moves
        )
        return [("update", "lab_reservations", values) for values in updates]

    statements = [
        (False, reschedule(1, (0, 20), *((n, n + 1) for n in range(1, 6)))),
        # A booking rescheduled twice occupies the intermediate slot until its second update.
        (True, reschedule(2, (0, 20), (1, 0), (0, 1), (2, 20))),
        (False, reschedule(3, (0, 20), (1, 20), (0, 21), (2, 21))),
    ]
    export_dir = write_export(
        tmp_path / "export",
        lab_assets=[(lab, "laboratory", f"room {lab}") for lab in (1, 2, 3)],
        lab_reservations=[
            (10 * n + h, n, None, timestamp_at(h), timestamp_at(h + 1))
            for n in (1, 2, 3)
            for h in range(6)
        ],
        write_requests=make_request_log(statements),
    )
    failure_reasons = [
        "statement_failed",
        "overlap",
        "statement_failed",
        "statement_failed",
    ]
    for limit in ("5", "500000"):
        with overridden(spark, {GROUP_LIMIT_SETTING: limit}):
            replay_write_requests(spark, export_dir, str(tmp_path / limit))
        store = Store(spark, str(tmp_path / limit))
        reasons = [
            reason
            for (reason,) in collect_with_floats(
                store[VERDICTS_TABLE].orderBy("request_id"), "reason"
            )
        ]
        assert reasons == [
            *failure_reasons,
            *failure_reasons[2:],
            None,
            None,
            None,
            None,
            *failure_reasons,
        ]
        swapped_df = store["lab_reservations"].where("id BETWEEN 20 AND 22")
        assert dict(collect_with_floats(swapped_df, "id", "start_time")) == {
            20: timestamp_at(1),
            21: timestamp_at(0),
            22: timestamp_at(20),
        }


def test_replay_is_atomic_exports_net_changes_and_is_idempotent(
    spark, tmp_path, store_dir
):
    statements = [
        (False, [("delete", "exercises", {"exercise_id": 3})]),
        (True, [("delete", "exercises", {"exercise_id": n}) for n in (3, 4)]),
        (True, [("delete", "students", {"student_id": 12})]),
        (
            True,
            [
                ("update", "grades", {"grade_id": 1, "report_grade": n})
                for n in ("9", "3")
            ],
        ),
        (
            True,
            [
                ("update", "grades", {"grade_id": 2, "report_grade": n})
                for n in ("9", "18")
            ],
        ),
        (True, [("update", "bonus_grades", {"bonus_id": 1})] * 2),
        (True, [("insert", "grades", {"exercise_id": 1, "report_id": 1})]),
    ]
    inputs = make_classroom_inputs() | {"write_requests": make_request_log(statements)}
    # The grade for exercise 4 references the report for exercise 3.
    inputs["grades"][3] = (4, 4, 16, 3, 14)
    export_dir = write_export(tmp_path / "export", **inputs)
    changes = collect_with_floats(
        export_model_changes(spark, export_dir, store_dir).drop("asset_id")
    )

    old_store = Store(spark, store_dir, len(TABLES))
    new_store = Store(spark, store_dir)
    rejected_df = new_store[VERDICTS_TABLE].dropna(subset="reason")
    assert collect_with_floats(rejected_df, "statement_id", "reason") == [
        (1, "blocked")
    ]
    assert collect_multiset(changes) == collect_multiset(
        [
            *(("exercises", n, "deleted", None, None, None) for n in (3, 4)),
            *(("reports", n, "deleted", None, None, None) for n in (3, 4)),
            *(("bonus_grades", n, "deleted", None, 1, None) for n in (3, 4)),
            ("grades", 3, "deleted", None, 17.8, None),
            ("grades", 4, "deleted", None, 15.2, None),
            ("students", 12, "deleted", None, None, None),
            ("grades", 1, "updated", "final_grade,report_grade", 18.2, 11.4),
            ("bonus_grades", 1, "updated", "bonus_grade", 1, 3),
            ("grades", 16, "inserted", None, None, 0),
        ]
    )
    expected_db = delete(Database.of_store(old_store), "exercises", "id IN (3, 4)")
    assert collect_multiset(expected_db["reports"]) == collect_multiset(
        new_store["reports"]
    )
    for name in ("grades", "students", "vms"):
        assert collect_multiset(
            apply_changes(name, old_store[name], new_store[f"{name}_changes"])
        ) == collect_multiset(new_store[name])
    assert new_store.tables["lab_reservations"] == old_store.tables["lab_reservations"]

    os.utime(f"{export_dir}/students.parquet", (0, 0))
    replay_write_requests(spark, export_dir, store_dir)
    rerun_store = Store(spark, store_dir)
    assert (
        collect_multiset(rerun_store["students"])
        == collect_multiset(new_store["students"])
        and rerun_store["students_quarantine"].isEmpty()
    )


def test_insert_only_log_does_not_rewrite_existing_files(spark, check, store_dir):
    log = [make_request(1, "insert", "grades", exercise_id=1, report_id=1)]
    check(make_classroom_inputs() | {"write_requests": log})
    loaded, replayed = (
        Store(spark, store_dir, version).tables["grades"] for version in (14, None)
    )
    assert replayed.folders[:-1] == loaded.folders and not replayed.retired
