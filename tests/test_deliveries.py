"""Test late-arriving parent rows and shuffle volume during loads."""

import pytest

from rangebook import Database, Store, delete, open_database
from rangebook.jobs import edits
from rangebook.jobs.load import load_dataset, load_export, retry_quarantined
from rangebook.model import TABLES
from rangebook.operators.deliveries import deduplicate_and_validate
from rangebook.session import FILTER_LIMIT_SETTING
from tests.support import serial
from tests.support.messy import make_messy_inputs
from tests.support.plans import NO_BROADCAST_CONF, get_shuffle_stats
from tests.support.settings import overridden, power_cut
from tests.support.tables import (
    assert_matches_plain_sql,
    collect_multiset,
    append_input_files,
    collect_with_floats,
    write_export,
)

PEOPLE_TABLES = ["instructors", "student_groups"]


def collect_quarantined_rows(store: Store, table_name: str) -> dict:
    counts_df = (
        store[f"{table_name}_quarantine"]
        .groupBy(*TABLES[table_name].key, "reason")
        .sum("copies")
    )
    return collect_multiset(counts_df)


def test_incremental_load_with_late_parents_matches_full_load(
    spark, tmp_path, store_dir
):
    inputs = make_messy_inputs(4, dirt=0.02)
    export_dir = tmp_path / "export"
    full_load_dir = f"{tmp_path}/once"
    late_parents = {name: inputs.pop(name) for name in ("instructors", "lab_assets")}
    load_dataset(spark, append_input_files(export_dir, **inputs), store_dir)
    assert Store(spark, store_dir)["grades"].isEmpty()

    data_dir = append_input_files(
        export_dir,
        **late_parents,
        grades=inputs["grades"][:50],
        reports=inputs["reports"][:50],
    )
    with power_cut(after_commits=9):
        load_dataset(spark, data_dir, store_dir)
    assert_matches_plain_sql(
        load_dataset(spark, data_dir, store_dir), load_dataset, data_dir
    )

    load_dataset(spark, data_dir, full_load_dir)
    store = Store(spark, store_dir)
    expected_store = Store(spark, full_load_dir)
    snapshot = serial.snapshot(Database.of_store(store))
    assert snapshot == serial.snapshot(Database.of_store(expected_store)) and all(
        snapshot.values()
    )
    for name in TABLES:
        assert collect_quarantined_rows(store, name) == collect_quarantined_rows(
            expected_store, name
        )
    load_dataset(spark, data_dir, store_dir)
    assert Store(spark, store_dir).version == store.version


def test_quarantined_row_is_superseded_by_newer_row_or_accepted_once(
    spark, tmp_path, store_dir
):
    def load_and_count_accepted(data_dir: str, **options) -> int:
        store = Store(spark, store_dir)
        outcomes_df = store.read(
            load_export(store, data_dir, tables=PEOPLE_TABLES, **options)
        )
        return sum(
            copies
            for reason, copies in collect_with_floats(outcomes_df, "reason", "copies")
            if not reason
        )

    early_dir = write_export(
        tmp_path / "early", student_groups=[(1, 7), (2, 7), (3, 9)]
    )
    assert load_and_count_accepted(early_dir) == 0
    late_dir = write_export(
        tmp_path / "late", instructors=[(7, "A", "B")], student_groups=[(2, None)]
    )
    assert load_and_count_accepted(late_dir, on_error="abort") == 2
    assert load_and_count_accepted(early_dir) == 1
    store = Store(spark, store_dir)
    assert sorted(collect_with_floats(store["student_groups"])) == [(1, 7), (2, None)]
    expected_quarantined = [(2, "repeated_key", 1), (3, "unknown_parent", 1)]
    assert collect_quarantined_rows(store, "student_groups") == collect_multiset(
        expected_quarantined
    )

    delete(open_database(spark, store_dir), "student_groups", "id = 1").save()
    load_and_count_accepted(
        write_export(tmp_path / "last", instructors=[(9, "C", "D")])
    )
    assert sorted(collect_with_floats(Store(spark, store_dir)["student_groups"])) == [
        (2, None),
        (3, 9),
    ]


def test_children_of_manually_inserted_parent_require_explicit_retry(
    spark, tmp_path, store_dir
):
    data_dir = write_export(tmp_path / "export", student_groups=[(1, 1), (2, 5)])
    load_export(Store(spark, store_dir), data_dir, tables=PEOPLE_TABLES)
    edits.insert(
        spark, store_dir, "instructors", "SELECT 'A' first_name, 'B' last_name"
    )
    load_export(Store(spark, store_dir), data_dir, tables=PEOPLE_TABLES)
    assert Store(spark, store_dir)["student_groups"].isEmpty()
    retried_df = retry_quarantined(spark, store_dir).where("input_rows > 0")
    assert collect_with_floats(retried_df) == [("student_groups", 1, 1, 0)]
    assert retry_quarantined(spark, store_dir).where("input_rows > 0").isEmpty()


@pytest.mark.parametrize(
    "limit", ["1000000", "1000", "0"], ids=["keys", "filter", "neither"]
)
def test_report_content_is_shuffled_only_for_duplicates_and_orphans(spark, limit):
    reports_df = (
        spark.range(5000)
        .union(spark.range(30))
        .selectExpr(
            *(
                "id",
                "id AS exercise_id",
                "1L AS submitted_by",
                "md5(string(id)) AS content",
            ),
            *("TIMESTAMP_NTZ '2026-01-01' AS submitted_at", "'graded' AS status"),
        )
    )
    db = Database(spark).with_tables(
        exercises=spark.range(10, 4980), students=spark.range(2)
    )
    with overridden(spark, NO_BROADCAST_CONF | {FILTER_LIMIT_SETTING: limit}):
        validated_df = deduplicate_and_validate(
            db, TABLES["reports"], reports_df, n_rows=1e9
        )
        outcomes = collect_multiset(
            [(row.reason, row.copies) for row in validated_df.collect()]
        )
    assert outcomes == {
        (None, 1): 4950,
        (None, 2): 20,
        ("unknown_parent", 1): 20,
        ("unknown_parent", 2): 10,
    }
    shuffled_content_rows = max(
        n
        for columns, n in get_shuffle_stats(validated_df)
        if columns & {"first", "content"}
    )
    assert (
        shuffled_content_rows >= 5000 if limit == "0" else shuffled_content_rows < 100
    )
