"""Test shuffle-free bucketed joins, ID range pruning and minimal file rewrites for small edits."""

import shutil

import pytest

from rangebook import Database, Store, delete, insert, open_database, update
from rangebook.jobs import inserts, updates
from rangebook.jobs.changes import compute_net_changes
from rangebook.jobs.indexes import choose_layout, index_store
from rangebook.jobs.load import load_dataset
from rangebook.model import TABLES
from rangebook.operators.grading import graded_exercises, valid_grades
from rangebook.operators.validation import validate_rows, with_defaults
from rangebook.plans.results.leaderboards import group_leaderboard, group_totals
from rangebook.plans.teaching.catalogue import cve_usage
from rangebook.session import FILE_ROWS_SETTING
from rangebook.sources import revisions
from rangebook.sources.layout import Layout, count_rows_per_bucket
from tests.support import serial
from tests.support.plans import (
    NO_BROADCAST_CONF,
    count_files_read,
    get_plan_text,
    get_shuffle_stats,
)
from tests.support.settings import overridden
from tests.support.tables import (
    collect_multiset,
    collect_with_floats,
    make_request,
    write_export,
)

SMALL_FILES_CONF = {FILE_ROWS_SETTING: "100"}


@pytest.fixture(scope="module")
def loaded(spark, sample_dir, tmp_path_factory) -> str:
    indexed_dir = str(tmp_path_factory.mktemp("indexed"))
    with overridden(spark, SMALL_FILES_CONF):
        load_dataset(spark, sample_dir, indexed_dir)
        index_store(spark, indexed_dir, ["reports"])
    return indexed_dir


@pytest.fixture
def db(spark, loaded, store_dir) -> Database:
    return open_database(spark, shutil.copytree(loaded, store_dir))


def list_table_files(db: Database, table_name: str) -> set[str]:
    paths_df = (
        Store(db.spark, *db.opened_at)[table_name]
        .select("_metadata.file_path")
        .distinct()
    )
    return {path for (path,) in paths_df.collect()}


def get_first_grade(db: Database):
    return db["grades"].where("exercise_grade < 19").orderBy("id").first()


def assert_join_without_shuffle(db: Database) -> None:
    with overridden(db.spark, NO_BROADCAST_CONF):
        plan = get_plan_text(graded_exercises(db, valid_grades(db)))
    assert "Join" in plan and "Exchange" not in plan


def test_loaded_store_joins_exercises_and_grades_without_shuffle(spark, db, store_dir):
    assert_join_without_shuffle(db)
    store = Store(spark, store_dir)
    unindexed_db = db.with_tables(exercises=store["exercises"], grades=store["grades"])
    with overridden(spark, NO_BROADCAST_CONF):
        for df in (group_totals(db, valid_grades(db)), cve_usage(spark, db)):
            assert df.collect()
            assert not any(
                "exercise_id" in columns for columns, _ in get_shuffle_stats(df)
            )
        for report in (group_leaderboard, cve_usage):
            assert collect_multiset(report(spark, db)) == collect_multiset(
                report(spark, unindexed_db)
            )
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_small_batch_validation_prunes_parent_id_ranges(spark, db):
    grade = get_first_grade(db)
    table = TABLES["grades"]
    values_sql = (
        f"({grade.exercise_id}L, {grade.report_id}L), (-1L, {grade.report_id}L)"
    )
    batch_df = with_defaults(
        spark.sql(f"VALUES {values_sql} AS t(exercise_id, report_id)"), table
    )
    with overridden(spark, NO_BROADCAST_CONF):
        validated_df = validate_rows(db, batch_df, table)
        reasons = {row.exercise_id: row.reason for row in validated_df.collect()}
    assert reasons == {grade.exercise_id: None, -1: "unknown_parent"}
    for parent in ("exercises", "reports"):
        assert (
            0
            < count_files_read(validated_df, parent)
            <= len(list_table_files(db, parent)) / 4
        )


def test_insert_adds_one_file_and_update_rewrites_one_file(spark, db, store_dir):
    grade = get_first_grade(db)
    files_before = list_table_files(db, "grades")
    batch_df = spark.sql(
        f"SELECT {grade.exercise_id} exercise_id, {grade.report_id} report_id"
    )
    after_insert = insert(db, "grades", batch_df).db.save()
    assert len(
        list_table_files(after_insert, "grades") - files_before
    ) == 1 and files_before < list_table_files(after_insert, "grades")

    after_update = update(
        after_insert, "grades", f"id = {grade.id}", {"report_grade": "NULL"}
    ).db.save()
    assert (
        len(
            list_table_files(after_update, "grades")
            ^ list_table_files(after_insert, "grades")
        )
        == 2
        < len(files_before)
    )
    expected = serial.snapshot(after_insert, ["grades"])
    expected["grades"][(grade.id,)] |= {"report_grade": None, "final_grade": None}
    assert serial.snapshot(after_update, ["grades"]) == expected
    assert_join_without_shuffle(after_update)

    changes_df = compute_net_changes(
        *(
            Store(spark, *saved_db.opened_at)
            for saved_db in (after_insert, after_update)
        ),
        "grades",
    )
    assert [(row.id, row.change) for row in changes_df.collect()] == [
        (grade.id, "updated")
    ]
    assert count_files_read(changes_df, "grades") == 2


def test_update_rows_rewrites_one_file_for_single_grade(
    spark, db, sample_dir, store_dir
):
    outcomes_df = updates.update_rows(
        spark, sample_dir, store_dir, f"id = {get_first_grade(db).id}"
    )
    assert collect_multiset(outcomes_df.select("outcome")) == {
        ("updated",): 1,
        ("untouched",): db["grades"].count() - 1,
    }
    assert (
        len(
            list_table_files(db, "grades")
            ^ list_table_files(open_database(spark, store_dir), "grades")
        )
        == 2
    )


def test_cascade_delete_rewrites_at_most_one_file_per_deleted_row(db):
    exercise_id = get_first_grade(db).exercise_id
    snapshot_before = serial.snapshot(db)
    after_delete = delete(db, "exercises", f"id = {exercise_id}").save()
    expected = serial.delete_rows(snapshot_before, "exercises", [exercise_id])
    assert serial.snapshot(after_delete) == expected
    for name in ("exercises", "reports", "grades"):
        replaced_files = list_table_files(db, name) - list_table_files(
            after_delete, name
        )
        assert (
            0 < len(replaced_files) <= len(snapshot_before[name]) - len(expected[name])
        )


@pytest.mark.parametrize("most_retired", [1, 1000])
def test_edits_chain_across_committed_and_uncommitted_revisions(
    spark, store_dir, monkeypatch, most_retired
):
    def delete_ids(revision: revisions.Revision, *ids: int) -> revisions.Revision:
        return revision.edited(
            revisions.build_delete_edit(spark.range(99).where(f"id IN {(-1, *ids)}"))
        )

    def commit_and_reload(revision: revisions.Revision) -> revisions.Revision:
        revisions.commit_revisions(store, {"numbers": revision})
        return revisions.Revision(store, Store(spark, store_dir).tables["numbers"])

    monkeypatch.setattr(revisions, "MAX_RETIRED_FILES", most_retired)
    store = Store(spark, store_dir)
    first = revisions.Revision(
        store, store.write("numbers", spark.range(40), Layout("id", 2, 10))
    )
    second = commit_and_reload(
        delete_ids(delete_ids(first, 3).extended(spark.range(40, 45)), 4, 41, 90)
    )
    third = commit_and_reload(delete_ids(second, 5, 25, 42))
    assert collect_multiset(third.rows()) == collect_multiset(
        [(n,) for n in range(45) if n not in (3, 4, 5, 25, 41, 42)]
    )
    assert second.rows().count() == 42 and len(third.kept.retired) <= most_retired
    emptied = commit_and_reload(delete_ids(third, *range(45)))
    assert (
        emptied.rows().isEmpty() and first.kept.folders[0] not in emptied.kept.folders
    )


def test_choose_layout_disables_bucketing_on_skew_and_ignores_outlier_ids(spark):
    id_expr = "if(id % 100 = 0, id * 1000000000000, id) AS id"
    uniform_df, skewed_df = (
        spark.range(9000).selectExpr(id_expr, f"{exercise_expr} AS exercise_id")
        for exercise_expr in ("id", "if(id % 3 = 0, 0, id)")
    )
    with overridden(spark, SMALL_FILES_CONF):
        layouts = [
            choose_layout(TABLES["grades"], df, 9000, Layout("id", 9))
            for df in (uniform_df, skewed_df)
        ]
    assert [layout.buckets for layout in layouts] == [9, 0]
    assert 850 < layouts[0].ids_per_range < 950


def test_skewed_grade_inserts_disable_bucketing(spark, db, tmp_path, store_dir):
    grade = get_first_grade(db)
    before = Store(spark, store_dir).tables["grades"].layout
    foreign_keys = {"exercise_id": grade.exercise_id, "report_id": grade.report_id}
    requests = [
        make_request(n, "insert", "grades", **foreign_keys) for n in range(1, 2001)
    ]
    with overridden(spark, SMALL_FILES_CONF):
        inserts.record_grades(
            spark, write_export(tmp_path / "log", write_requests=requests), store_dir
        )
    after = Store(spark, store_dir).tables["grades"].layout
    assert (
        before.buckets
        > after.buckets
        == 0
        < after.ids_per_range
        == before.ids_per_range
    )
    assert (
        open_database(spark, store_dir)["grades"].count() == db["grades"].count() + 2000
    )


def test_skew_accumulated_across_commits_disables_bucketing(spark, store_dir):
    store, bucket_counts = Store(spark, store_dir), []
    uniform_df = spark.range(80).selectExpr("id", "id AS owner")
    store.commit({"items": store.write("items", uniform_df, Layout("owner", 8, 1000))})
    with overridden(spark, {FILE_ROWS_SETTING: "1"}):
        for start_id in (100, 200, 300):
            skewed_df = spark.range(start_id, start_id + 22).selectExpr(
                "id", "7L AS owner"
            )
            revision = revisions.Revision(store, store.tables["items"]).extended(
                skewed_df
            )
            revisions.commit_revisions(store, {"items": revision})
            bucket_counts.append(Store(spark, store_dir).tables["items"].layout.buckets)
    assert bucket_counts == [8, 8, 0] and store.tables["items"].layout == Layout(
        ids_per_range=1000
    )
    assert store.read(store.tables["items"], indexed=True).count() == 80 + 3 * 22


def test_bucket_row_counts_skip_unchanged_buckets_and_retired_files(spark, store_dir):
    store = Store(spark, store_dir)
    base = revisions.Revision(
        store, store.write("numbers", spark.range(80), Layout("id", 8))
    )
    edited = base.edited(revisions.build_delete_edit(spark.range(7, 8)))
    added = store.write("numbers", edited.fresh, Layout("id", 8))
    bucket_sizes_df = count_rows_per_bucket(
        store.read(edited.kept + added), store.read(added)
    )
    assert [row["count"] for row in bucket_sizes_df.collect()] == [edited.fresh.count()]
    assert count_files_read(bucket_sizes_df, "numbers") == 1


def test_indexes_store_without_layout_at_path_with_special_characters(
    spark, loaded_classroom, tmp_path
):
    store_path = str(tmp_path / "it's a store, too")
    before = open_database(spark, loaded_classroom).save_as(store_path)
    layouts = collect_with_floats(
        index_store(spark, store_path, ["grades"]), "table_name", "row_count", "buckets"
    )
    assert sorted(layouts) == [("exercises", 15, 2), ("grades", 15, 2)]
    after = open_database(spark, store_path)
    assert_join_without_shuffle(after)
    assert serial.snapshot(after) == serial.snapshot(before)
