"""Tests for insert, update and delete operations on a ``Database``."""

from datetime import date, timedelta

import pytest

from rangebook import (
    Database,
    Store,
    WriteRejected,
    delete,
    delete_blockers,
    insert,
    open_database,
    update,
)
from rangebook.model import TABLES
from rangebook.plans.quality.checks import check_primary_key, check_unique
from tests.support import serial
from tests.support.classroom import CVE, VM
from tests.support.tables import (
    timestamp_at,
    make_df,
    collect_with_floats,
    write_export,
)

BOOKING_SCHEMA = "lab_id bigint, start_time timestamp_ntz, end_time timestamp_ntz"


@pytest.fixture(scope="module")
def db(spark, loaded_classroom) -> Database:
    return open_database(spark, loaded_classroom)


@pytest.fixture(scope="module")
def before(db) -> serial.Tables:
    return serial.snapshot(db)


def test_insert_into_empty_database_casts_strings_and_saves(spark, store_dir):
    instructor_rows = [("Zed" + " " * 40, "Z", "1990-01-02"), ("Amy", "A", None)]
    batch_df = make_df(
        spark, "first_name string, last_name string, date_birth string", instructor_rows
    )
    db = insert(Database(spark), "instructors", batch_df).db
    scenario_df = spark.sql("VALUES (7, 'beginner', 'web', '', '1:30', 2)")
    saved_db = insert(db, "attack_scenarios", scenario_df, by_position=True).db.save_as(
        store_dir
    )
    assert saved_db.validated
    assert sorted(collect_with_floats(saved_db["instructors"])) == [
        (1, "Zed".ljust(32), "Z", date(1990, 1, 2)),
        (2, "Amy", "A", None),
    ]
    assert collect_with_floats(saved_db["attack_scenarios"], "id", "needed_time") == [
        (7, timedelta(minutes=90))
    ]


def test_save_rewrites_only_changed_tables_and_rejects_version_conflict(
    spark, db, store_dir
):
    original_db = db.save_as(store_dir)
    saved_db = delete(original_db, "cves", f"id = {CVE + 1}").save()
    old, new = (Store(spark, store_dir, version).tables for version in (1, 2))
    assert {name for name in new if new[name] != old[name]} == {
        "cves",
        "attack_scenario_cves",
    }
    assert saved_db["attack_scenario_cves"].count() == 7
    with pytest.raises(FileExistsError):
        original_db.save()


def test_insert_defaults_omitted_report_grade_to_zero_and_preserves_explicit_null(
    spark, db
):
    omitted_grade_df = spark.sql(
        "SELECT 1 AS exercise_id, 1 AS report_id, 10 AS exercise_grade"
    )
    null_grade_df = omitted_grade_df.selectExpr(
        "*", "NULL AS report_grade", "20 AS final_grade"
    )
    grades_df = insert(
        insert(db, "grades", omitted_grade_df).db, "grades", null_grade_df
    ).db["grades"]
    inserted_rows = collect_with_floats(
        grades_df.where("id > 15").orderBy("id"), "id", "report_grade", "final_grade"
    )
    assert inserted_rows == [(16, 0, 6), (17, None, None)]


def test_insert_rejects_batch_unless_invalid_rows_are_quarantined(spark, db):
    vm_rows = [
        ("new", 1),
        ("new", 1),
        ("host 1", 1),
        ("x" * 46, 1),
        (None, 1),
        ("lost", 99),
    ]
    batch_df = make_df(spark, "ip string, lab_id bigint", [*vm_rows, ("spare", None)])
    expected_reasons = [
        "missing_value",
        "repeated_ip",
        "repeated_ip",
        "too_long",
        "unknown_parent",
    ]
    with pytest.raises(WriteRejected) as exc_info:
        insert(db, "vms", batch_df)
    assert (
        sorted(
            reason
            for (reason,) in collect_with_floats(exc_info.value.rejected, "reason")
        )
        == expected_reasons
    )
    updated_db, rejected_df = insert(db, "vms", batch_df, on_error="quarantine")
    assert rejected_df.count() == len(expected_reasons)
    inserted_rows = collect_with_floats(
        updated_db["vms"].where(f"id > {VM + 8}").orderBy("id")
    )
    assert inserted_rows == [(VM + 9, "new", 1), (VM + 10, "spare", None)]


def test_insert_rejects_duplicate_junction_table_rows(spark, db):
    links_df = spark.sql(f"VALUES (1, {CVE + 1}), (1, {CVE + 2}), (1, {CVE + 2})")
    updated_db, rejected_df = insert(
        db, "attack_scenario_cves", links_df, "quarantine", by_position=True
    )
    assert collect_with_floats(rejected_df, "reason") == [("repeated_key",)] * 2
    assert updated_db["attack_scenario_cves"].count() == 10


def test_unknown_columns_and_primary_key_updates_raise_value_error(spark, db):
    with pytest.raises(ValueError, match="no column colour"):
        insert(db, "vms", spark.sql("SELECT 'red' AS colour"))
    with pytest.raises(ValueError, match="cannot be updated"):
        update(db, "vms", "true", {"id": "id + 1"})


def test_insert_rejects_bookings_overlapping_existing_or_accepted_batch_rows(spark, db):
    hour_ranges = [(9, 11), (10, 13), (12, 14), (14, 15), (27, 29)]
    booking_rows = [
        (1, timestamp_at(start), timestamp_at(end)) for start, end in hour_ranges
    ] + [(None, timestamp_at(9), timestamp_at(10))] * 2
    _, rejected_df = insert(
        db,
        "lab_reservations",
        make_df(spark, BOOKING_SCHEMA, booking_rows),
        "quarantine",
    )
    rejected_rows = collect_with_floats(
        rejected_df.orderBy("start_time"), "start_time", "reason"
    )
    assert rejected_rows == [
        (timestamp_at(10), "overlap"),
        (timestamp_at(27), "overlap"),
    ]


def test_update_rejects_booking_self_overlap_unless_exclude_self_is_set(db):
    assignments = {
        column: f"{column} + INTERVAL 1 HOUR" for column in ("start_time", "end_time")
    }
    with pytest.raises(WriteRejected):
        update(db, "lab_reservations", "id = 1", assignments)
    updated_db = update(
        db, "lab_reservations", "id = 1", assignments, exclude_self=True
    ).db
    assert collect_with_floats(
        updated_db.table("lab_reservations", "id = 1"), "start_time"
    ) == [(timestamp_at(25),)]


def test_update_recomputes_final_grades_and_leaves_rejected_rows_unchanged(db):
    assignments = {"exercise_grade": "exercise_grade + 2"}
    updated_db, rejected_df = update(
        db, "grades", "id IN (1, 3)", assignments, on_error="quarantine"
    )
    assert collect_with_floats(rejected_df, "id", "reason") == [(3, "out_of_range")]
    final_grades = collect_with_floats(
        updated_db.table("grades", "id <= 3"), "id", "final_grade"
    )
    assert dict(final_grades) == {1: 19.4, 2: 16.2, 3: 17.8}


def test_every_update_increments_bonus_grade(db):
    updated_db = update(db, "bonus_grades", "id = 1", {"student_id": "student_id"}).db
    bonus_grades = collect_with_floats(
        updated_db.table("bonus_grades", "id <= 2"), "id", "bonus_grade"
    )
    assert dict(bonus_grades) == {1: 2, 2: 1}


def test_update_enforces_unique_constraint(db):
    reference_expr = (
        "CASE WHEN id <= 2 THEN 'room 2' WHEN id = 5 THEN 'room 1' ELSE 'hall' END"
    )
    updated_db, rejected_df = update(
        db, "laboratories", "true", {"reference": reference_expr}, "quarantine"
    )
    assert sorted(collect_with_floats(rejected_df, "id")) == [(1,), (4,), (5,)]
    references = [
        reference
        for (reference,) in collect_with_floats(
            updated_db["laboratories"].orderBy("id"), "reference"
        )
    ]
    assert references == ["room 1", "room 2", "hall", "room 4", "room 5"]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("instructors", [1]),
        ("laboratories", [1, 4]),
        ("cves", [CVE + 1]),
        ("student_groups", [2]),
        ("students", [6, 12]),
        ("exercises", [1, 999]),
        ("attack_scenario_cves", [3]),
    ],
)
def test_delete_applies_all_foreign_key_actions(db, before, name, ids):
    updated_db = delete(
        db, name, f"{TABLES[name].key[0]} IN ({', '.join(map(str, ids))})"
    )
    assert (
        serial.snapshot(updated_db) == serial.delete_rows(before, name, ids) != before
    )


@pytest.mark.parametrize(("name", "grades"), [("reports", [1]), ("students", [1, 11])])
def test_delete_is_rejected_for_graded_report_and_its_author(db, name, grades):
    assert sorted(
        collect_with_floats(delete_blockers(db, name, "id = 1"), "row_id")
    ) == [(grade_id,) for grade_id in grades]
    with pytest.raises(WriteRejected):
        delete(db, name, "id = 1")


def test_primary_key_and_unique_checks_compare_batch_with_existing_rows(
    spark, db, tmp_path
):
    lab_rows = [(5, "new"), (-1, "room 3"), (7, "twin"), (8, "twin"), (None, "other")]
    batch = write_export(
        tmp_path,
        lab_assets=[
            (lab_id, "laboratory", reference) for lab_id, reference in lab_rows
        ],
    )
    key_violations = collect_with_floats(
        check_primary_key(spark, batch, against=db), "row_id", "problem", "occurrences"
    )
    assert set(key_violations) == {(5, "repeated_key", 2), (None, "null_key", 1)}
    unique_violations = collect_with_floats(
        check_unique(spark, batch, against=db), "row_id", "first_id"
    )
    assert dict(unique_violations) == {-1: 3, 8: 7}
