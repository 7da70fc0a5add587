"""A store never reuses an ID and allocates the next one without a full table scan."""

from rangebook import Database, Store, delete, insert, open_database
from rangebook.jobs.indexes import index_store
from rangebook.jobs.inserts import record_grades
from rangebook.jobs.registration import register_batches
from rangebook.replay.job import replay_write_requests
from rangebook.sources.sequences import IdSequence
from tests.support.classroom import make_classroom_inputs
from tests.support.settings import power_cut
from tests.support.tables import (
    make_df,
    collect_with_floats,
    make_request,
    write_export,
)

GRADE_REQUEST = make_request(1, "insert", "grades", exercise_id=2, report_id=2)


def insert_grade(db: Database) -> Database:
    return insert(db, "grades", db.spark.sql("SELECT 1 exercise_id, 1 report_id")).db


def get_latest_grade_ids(db: Database) -> list[int]:
    """Return the sorted grade IDs from 15 (the highest in the classroom data) upward."""
    return sorted(row.id for row in db["grades"].where("id >= 15").collect())


def test_deleted_id_is_not_reused_before_or_after_save(
    spark, classroom_store, tmp_path
):
    unsaved_db = delete(open_database(spark, classroom_store), "grades", "id = 15")
    assert get_latest_grade_ids(insert_grade(insert_grade(unsaved_db))) == [16, 17]
    assert unsaved_db.save_as(str(tmp_path / "copy")).sequences["grades"].last == 15

    unsaved_db.save()
    index_store(spark, classroom_store, ["grades"])
    log_dir = write_export(tmp_path / "log", write_requests=[GRADE_REQUEST])
    assert collect_with_floats(
        record_grades(spark, log_dir, classroom_store), "new_id"
    ) == [(16,)]


def test_id_allocation_reads_only_rows_from_last_write(spark, classroom_store):
    db = insert_grade(open_database(spark, classroom_store)).save()
    assert collect_with_floats(db.sequences["grades"].unread(), "id") == [(16,)]
    assert (
        collect_with_floats(db.used_ids("grades")) == [(16,)]
        and not db.used_ids("grades").inputFiles()
    )


def test_reference_to_deleted_lab_does_not_resolve_to_new_lab(spark, store_dir):
    def register(origin: str, table_name: str, schema: str, row: tuple) -> list[tuple]:
        batches = {table_name: make_df(spark, schema, [row])}
        outcomes_df = register_batches(Store(spark, store_dir), batches, origin)
        return collect_with_floats(outcomes_df, "outcome", "new_id")

    lab_schema = "id bigint, reference string"
    vm_schema = "id bigint, ip string, lab_id bigint"
    assert register("north", "laboratories", lab_schema, (70, "hall")) == [
        ("accepted", 1)
    ]
    delete(open_database(spark, store_dir), "laboratories", "true").save()
    assert register("south", "laboratories", lab_schema, (5, "loft")) == [
        ("accepted", 2)
    ]
    assert register("north", "vms", vm_schema, (1, "host", 70)) == [
        ("unknown_parent", None)
    ]


def test_interrupted_replay_keeps_its_reserved_ids(spark, tmp_path, store_dir):
    export_dir = write_export(
        tmp_path / "export", **make_classroom_inputs(), write_requests=[GRADE_REQUEST]
    )
    # Loading takes one commit for each of the 14 tables, and planning takes one more.
    with power_cut(after_commits=15):
        replay_write_requests(spark, export_dir, store_dir)
    assert get_latest_grade_ids(
        insert_grade(open_database(spark, store_dir)).save()
    ) == [15, 17]
    replay_write_requests(spark, export_dir, store_dir)
    assert get_latest_grade_ids(open_database(spark, store_dir)) == [15, 16, 17]


def test_sequence_starts_unset_and_tracks_negative_ids(spark, store_dir):
    store = Store(spark, store_dir)
    store.commit({"numbers": spark.range(0)})
    empty_sequence = IdSequence.of_store(store, "numbers")
    assert empty_sequence.last is None and empty_sequence.mark(reserved=3)[1][0] == 3
    store.commit(
        append={"numbers": spark.range(-9, -4)}, marks=dict([empty_sequence.mark()])
    )
    assert IdSequence.of_store(Store(spark, store_dir), "numbers").last == -5
