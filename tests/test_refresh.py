"""Tests that an incremental refresh of the stored gradebook matches a full rebuild."""

import pytest

from rangebook import Store, delete, insert, open_database, update
from rangebook.jobs import refresh
from rangebook.jobs.load import load_dataset
from rangebook.jobs.refresh import GRADEBOOK_TABLE, AGGREGATES_TABLE, refresh_gradebook
from rangebook.plans.results.gradebook import student_scenario_final_grades, tallies_of
from rangebook.replay.job import replay_write_requests
from tests.support.settings import power_cut
from tests.support.tables import collect_multiset, collect_with_floats, collect_tuples


def assert_tallies_up_to_date(spark, store_dir: str) -> None:
    refreshed_rows = collect_tuples(refresh_gradebook(spark, store_dir))
    assert refreshed_rows == collect_tuples(
        student_scenario_final_grades(spark, store_dir)
    )
    expected_aggregates_df = tallies_of(open_database(spark, store_dir)).dropna(
        subset="group_id"
    )
    assert collect_multiset(
        Store(spark, store_dir)[AGGREGATES_TABLE]
    ) == collect_multiset(expected_aggregates_df)


def test_refresh_applies_inserts_updates_and_deletes(spark, classroom_store):
    before = collect_multiset(refresh_gradebook(spark, classroom_store))
    db = open_database(spark, classroom_store)
    db = insert(
        db, "grades", spark.sql("SELECT 1 exercise_id, 1 report_id, NULL report_grade")
    ).db
    db = insert(db, "bonus_grades", spark.sql("SELECT 7 exercise_id, 8 student_id")).db
    new_student_df = spark.sql("VALUES (99, '', '', '2005-01-01', 4)")
    db = insert(db, "students", new_student_df, by_position=True).db
    db = update(db, "attack_scenarios", "id = 6", {"level": "'advanced'"}).db
    db = update(
        db, "exercises", "id = 5", {"group_id": "1", "attack_scenario_id": "1"}
    ).db.save()
    db = update(
        db, "students", "id IN (1, 13)", {"group_id": "6", "last_name": "'New'"}
    ).db.save()
    db = delete(db, "student_groups", "id = 5").save()
    delete(db, "attack_scenarios", "id = 4").save()
    with power_cut(after_commits=0):
        refresh_gradebook(spark, classroom_store)
    assert_tallies_up_to_date(spark, classroom_store)

    version = Store(spark, classroom_store).version
    assert collect_multiset(refresh_gradebook(spark, classroom_store)) != before
    assert Store(spark, classroom_store).version == version


@pytest.mark.parametrize(
    ("name", "assignments", "tallied"),
    [("grades", {"report_grade": "0"}, [(7,)]), ("exercises", {"vm_id": "NULL"}, [])],
)
def test_refresh_reaggregates_only_affected_exercises(
    spark, classroom_store, monkeypatch, name, assignments, tallied
):
    refresh_gradebook(spark, classroom_store)
    initial_folders = Store(spark, classroom_store).tables[GRADEBOOK_TABLE].folders
    update(open_database(spark, classroom_store), name, "id = 7", assignments).db.save()
    grade_ids_per_call = []
    monkeypatch.setattr(
        refresh,
        "tallies_of",
        lambda db: grade_ids_per_call.append(collect_with_floats(db["grades"], "id"))
        or tallies_of(db),
    )
    assert_tallies_up_to_date(spark, classroom_store)
    assert grade_ids_per_call == [tallied, tallied]
    assert tallied or set(initial_folders) <= set(
        Store(spark, classroom_store).tables[GRADEBOOK_TABLE].folders
    )


def test_refresh_applies_changes_from_full_log_replay(spark, sample_dir, store_dir):
    load_dataset(spark, sample_dir, store_dir)
    before = collect_multiset(refresh_gradebook(spark, store_dir))
    replay_write_requests(spark, sample_dir, store_dir)
    assert_tallies_up_to_date(spark, store_dir)
    assert collect_multiset(refresh_gradebook(spark, store_dir)) != before
