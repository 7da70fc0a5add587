"""Test what the insert, update and delete jobs persist, including crash recovery and idempotency."""

import random
from collections import Counter

import pytest

from rangebook import Store, WriteRejected, open_database
from rangebook.jobs import browse, deletes, inserts, intake, rules, updates
from rangebook.jobs.load import load_dataset
from rangebook.plans.quality.checks import check_foreign_key
from rangebook.plans.results.gradebook import student_scenario_final_grades
from rangebook.plans.results.leaderboards import group_leaderboard
from rangebook.sources.requests import INSERTABLE
from tests.support import serial
from tests.support.classroom import make_classroom_inputs
from tests.support.messy import make_messy_inputs
from tests.support.settings import power_cut
from tests.support.tables import (
    assert_matches_plain_sql,
    collect_multiset,
    append_input_files,
    collect_with_floats,
    make_request,
    select,
    write_export,
)


def run_with_interruption(job, spark, data_dir: str, store_dir: str) -> Store:
    """Interrupt a job just before it commits, then check two reruns against the reference SQL."""
    with power_cut(after_commits=1):
        job(spark, data_dir, store_dir)
    assert not Store(spark, store_dir).tables
    for _ in range(2):
        assert_matches_plain_sql(job(spark, data_dir, store_dir), job, data_dir)
    return Store(spark, store_dir)


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (inserts.register_students, "students"),
        (inserts.schedule_exercises, "exercises"),
        (inserts.submit_reports, "reports"),
        (inserts.record_grades, "grades"),
        (inserts.record_bonuses, "bonus_grades"),
        (inserts.book_laboratories, "lab_reservations"),
    ],
)
def test_each_insert_is_appended_or_quarantined_once(
    spark, messy_dir, store_dir, job, name
):
    store = run_with_interruption(job, spark, messy_dir, store_dir)
    accepted_df = store[f"{name}_inserts"]
    rejected_df = store[f"{name}_inserts_quarantine"]
    existing_df = open_database(spark, messy_dir)[name]
    inserted_df = accepted_df.select(store[name].columns)
    assert (
        collect_multiset(store[name])
        == collect_multiset(existing_df) + collect_multiset(inserted_df)
        != collect_multiset(existing_df)
    )
    expected_sql = f"SELECT request_id FROM requests WHERE verb = 'insert' AND target_table = '{name}'"
    processed_ids = collect_with_floats(
        accepted_df, "request_id"
    ) + collect_with_floats(rejected_df.dropna(subset="reason"), "request_id")
    assert collect_multiset(processed_ids) == collect_multiset(
        select(messy_dir, expected_sql)
    )


def test_inserts_can_reference_same_batch_and_late_requests_are_appended(
    spark, tmp_path, store_dir
):
    time_slot = {"start_time": "2027-01-01 09:00", "end_time": "2027-01-01 10:00"}
    report = {"exercise_id": 16, "student_id": 15, "submitted_at": "2027-01-01 11:00"}
    requests = [
        make_request(
            11,
            "insert",
            "students",
            first_name="",
            last_name="N",
            date_birth="2005-01-01",
        ),
        make_request(
            12, "insert", "exercises", attack_scenario_id=1, group_id=1, **time_slot
        ),
        make_request(13, "insert", "reports", content=' "text"\n ', **report),
        make_request(
            14,
            "insert",
            "grades",
            exercise_id=16,
            report_id=16,
            exercise_grade="12.345",
        ),
        make_request(15, "insert", "bonus_grades", exercise_id=16, student_id=15),
        make_request(16, "insert", "lab_reservations", lab_id=1, **time_slot),
        make_request(17, "insert", "grades", exercise_id=17, report_id=16),
    ]
    data_dir = append_input_files(
        tmp_path / "export",
        **make_classroom_inputs(),
        write_requests=requests + requests[:2],
    )
    load_dataset(spark, data_dir, store_dir)
    expected, _ = serial.replay(
        serial.snapshot(open_database(spark, store_dir)), requests
    )

    counts_df = inserts.append_inserts(spark, data_dir, store_dir)
    assert serial.snapshot(open_database(spark, store_dir)) == expected
    expected_outcomes = [(name, "accepted", 1) for name in INSERTABLE] + [
        ("grades", "unknown_parent", 1)
    ]
    assert collect_multiset(
        counts_df.select("table_name", "outcome", "requests")
    ) == collect_multiset(expected_outcomes)

    late_request = make_request(1, "insert", "grades", exercise_id=1, report_id=1)
    append_input_files(tmp_path / "export", write_requests=[late_request, requests[3]])
    assigned_ids = collect_with_floats(
        inserts.record_grades(spark, data_dir, store_dir), "request_id", "new_id"
    )
    assert sorted(assigned_ids) == [(1, 17), (14, 16), (17, None)]


def test_award_missing_bonuses_is_idempotent(spark, classroom_dir, store_dir):
    store = run_with_interruption(
        inserts.award_missing_bonuses, spark, classroom_dir, store_dir
    )
    assert store["bonus_grades"].count() == 16 + 20
    bonuses = collect_with_floats(
        student_scenario_final_grades(spark, store_dir), "total_bonus"
    )
    assert bonuses == [(1,)] * 35


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (updates.merge_grade_corrections, "grades"),
        (updates.merge_bonus_updates, "bonus_grades"),
    ],
)
def test_each_update_is_applied_or_quarantined_once(
    spark, messy_dir, store_dir, job, name
):
    store = run_with_interruption(job, spark, messy_dir, store_dir)
    reasons = dict(
        collect_with_floats(store[f"{name}_updates_quarantine"], "request_id", "reason")
    )
    assert {"not_found", "unreadable"} <= set(reasons.values())
    expected_sql = f"SELECT request_id FROM requests WHERE verb = 'update' AND target_table = '{name}'"
    processed_ids = collect_with_floats(store[f"{name}_updates"], "request_id") + [
        (request_id,) for request_id in reasons
    ]
    assert collect_multiset(processed_ids) == collect_multiset(
        select(messy_dir, expected_sql)
    )


def test_refreshed_leaderboard_matches_recompute_from_merged_grades(
    spark, messy_dir, store_dir
):
    updates.leaderboard_after_corrections(spark, messy_dir, store_dir)
    updates.merge_grade_corrections(spark, messy_dir, store_dir)
    refreshed_df = Store(spark, store_dir)["corrected_leaderboard"]
    assert collect_multiset(refreshed_df) == collect_multiset(
        group_leaderboard(spark, store_dir)
    )


def test_update_rows_supports_atomic_abort_and_is_idempotent(
    spark, classroom_dir, store_dir
):
    update_kwargs = {
        "where": "id <= 2",
        "assignments": {"report_grade": "report_grade + 1"},
    }
    with pytest.raises(WriteRejected):
        updates.update_rows(
            spark, classroom_dir, store_dir, on_error="abort", **update_kwargs
        )
    assert not Store(spark, store_dir).tables
    for _ in range(2):
        grades_df = updates.update_rows(
            spark, classroom_dir, store_dir, **update_kwargs
        )
        assert collect_with_floats(
            grades_df.where("id <= 3").orderBy("id"), "outcome", "final_grade"
        ) == [
            ("rejected", 18.2),
            ("updated", 16.6),
            ("untouched", 17.8),
        ]
    quarantine_df = Store(spark, store_dir)["moderation_quarantine"]
    assert collect_with_floats(quarantine_df, "id", "reason") == [(1, "out_of_range")]
    with pytest.raises(ValueError, match="already used"):
        updates.update_rows(spark, classroom_dir, store_dir)


def test_each_rejected_delete_lists_blocking_grades(spark, tmp_path, store_dir):
    requests = [
        make_request(n, "delete", "students", student_id=s)
        for n, s in enumerate([1, 12, 1], 1)
    ]
    data_dir = write_export(
        tmp_path / "export", **make_classroom_inputs(), write_requests=requests
    )
    deletes.delete_set_default(spark, data_dir, store_dir)
    blockers = collect_with_floats(
        browse.blocking_grades(spark, store_dir), "request_id", "grade_id"
    )
    assert sorted(blockers) == [(1, 1), (1, 11), (3, 1), (3, 11)]


def test_deletes_match_recorded_effects_and_create_no_orphans(
    spark, messy_dir, store_dir
):
    run_with_interruption(deletes.delete_set_default, spark, messy_dir, store_dir)
    deletes.delete_exercises(spark, messy_dir, store_dir)
    deletes.delete_set_null(spark, messy_dir, store_dir)
    deletes.delete_laboratories(spark, messy_dir, store_dir)
    deletes.delete_cascade(spark, messy_dir, store_dir)

    before, after = (
        serial.snapshot(open_database(spark, path)) for path in (messy_dir, store_dir)
    )
    effects_df = Store(spark, store_dir)["delete_effects"]
    recorded_deletes = collect_with_floats(
        effects_df.where("effect = 'deleted' AND NOT blocked"), "table_name"
    )
    assert collect_multiset(recorded_deletes) == Counter(
        {(t,): len(before[t]) - len(after[t]) for t in before}
    )
    blocking_df = effects_df.where("effect = 'blocking'")
    assert set(collect_with_floats(blocking_df, "table_name", "blocked")) == {
        ("grades", True)
    }
    assert collect_multiset(check_foreign_key(spark, store_dir)) <= collect_multiset(
        check_foreign_key(spark, messy_dir)
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (rules.final_grade, "grades"),
        (rules.early_bonus, "bonuses"),
        (rules.reservation_admit, "bookings"),
    ],
)
def test_rule_writes_accepted_and_rejected_rows_to_separate_tables(
    spark, messy_dir, store_dir, job, name
):
    job(spark, messy_dir, store_dir)
    outcomes = collect_with_floats(job(spark, messy_dir, store_dir), "id", "outcome")
    store = Store(spark, store_dir)
    accepted = collect_with_floats(store[f"accepted_{name}"], "id", "'accepted'")
    assert collect_multiset(
        accepted + collect_with_floats(store[f"rejected_{name}"], "id", "reason")
    ) == collect_multiset(outcomes)


def test_malformed_requests_are_quarantined_with_raw_text(spark, tmp_path, store_dir):
    # The decimal comma simulates a data entry error.
    raw_grades = {1: "12", 2: " 12,5"}
    requests = [
        make_request(n, "insert", "grades", exercise_grade=grade)
        for n, grade in raw_grades.items()
    ]
    intake.ingest_typed(
        spark, write_export(tmp_path / "export", write_requests=requests), store_dir
    )
    quarantine_df = Store(spark, store_dir)["unreadable_requests"]
    assert collect_with_floats(quarantine_df, "exercise_grade", "unreadable") == [
        (" 12,5", "exercise_grade")
    ]


@pytest.mark.parametrize(
    "job", [updates.merge_grade_corrections, updates.merge_bonus_updates]
)
def test_out_of_order_updates_match_full_log_replay(spark, tmp_path, store_dir, job):
    inputs = make_messy_inputs(seed=1)
    export_dir = tmp_path / "export"
    requests = inputs.pop("write_requests")
    random.Random(0).shuffle(requests)
    append_input_files(export_dir, **inputs)
    for batch_index in range(3):
        data_dir = append_input_files(
            export_dir, write_requests=requests[batch_index::3]
        )
        merged_df = job(spark, data_dir, store_dir)
    assert_matches_plain_sql(merged_df, job, data_dir)


@pytest.mark.parametrize(
    ("job", "name", "is_stored"),
    [
        (inserts.schedule_exercises, "exercises", "stored"),
        (inserts.book_laboratories, "lab_reservations", "outcome = 'stored'"),
    ],
)
def test_late_rows_do_not_change_statement_outcome(
    spark, tmp_path, store_dir, job, name, is_stored
):
    def make_insert_requests(id_offset: int, *valid_flags: bool) -> list[dict]:
        return [
            make_request(
                id_offset + n,
                "insert",
                name,
                n,
                attack_scenario_id=1,
                start_time="2027-01-01 09:00",
            )
            | {"end_time": "2027-01-01 10:00" if is_valid else None}
            for n, is_valid in enumerate(valid_flags, 1)
        ]

    export_dir = tmp_path / "export"
    data_dir = append_input_files(
        export_dir,
        attack_scenarios=[(1,)],
        write_requests=make_insert_requests(10, True, False, True),
    )
    job(spark, data_dir, store_dir)
    append_input_files(
        export_dir, write_requests=make_insert_requests(20, False, True, True)
    )
    result = collect_with_floats(
        job(spark, data_dir, store_dir), "statement_id", is_stored, "row_count"
    )
    assert sorted(result) == [(1, True, 1), (2, False, 2), (3, True, 2)]
    store = Store(spark, store_dir)
    reasons = dict(
        collect_with_floats(store[f"{name}_inserts_quarantine"], "request_id", "reason")
    )
    assert reasons == {
        12: "missing_value",
        21: "after_statement",
        22: "statement_failed",
    }
    assert store[name].count() == 3


def test_update_rows_requires_explicit_name_for_dataframe_or_callable_filter(
    spark, classroom_dir, store_dir
):
    for where in (spark.range(1), lambda db: "id = 1"):
        with pytest.raises(ValueError, match="name of its own"):
            updates.update_rows(spark, classroom_dir, store_dir, where)
