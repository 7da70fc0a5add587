"""Tests for loading exports into a store and building reports from the accepted rows."""

import os
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rangebook import Store, open_database
from rangebook.commands import COMMANDS
from rangebook.jobs.load import load_dataset, load_export
from rangebook.jobs.publish import MEASURES, REPORTS, load_and_report
from rangebook.model import TABLES
from rangebook.plain_sql import get_plain_sql
from rangebook.sources.export import SHARED_INPUTS
from tests.support import serial
from tests.support.classroom import make_classroom_inputs
from tests.support.messy import make_messy_inputs
from tests.support.settings import power_cut
from tests.support.tables import (
    assert_matches_plain_sql,
    timestamp_at,
    collect_multiset,
    append_input_files,
    collect_with_floats,
    run_sql,
    collect_tuples,
    write_export,
)


def to_input_rows(tables: serial.Tables) -> dict[str, list]:
    """Convert stored rows back to the export's input format."""
    inputs = {}
    for name, rows in tables.items():
        input_name, kind = SHARED_INPUTS.get(name, (name, None))
        inputs.setdefault(input_name, []).extend(
            row
            | {
                "kind": kind,
                "needed_time": _format_duration(row.get("needed_time", timedelta())),
            }
            | {"bonus_grade": row.get("claimed_bonus")}
            for row in rows.values()
        )
    return inputs


def _format_duration(duration: timedelta) -> str:
    minutes, seconds = divmod(int(duration.total_seconds()), 60)
    return f"{minutes // 60}:{minutes % 60:02d}:{seconds:02d}"


def test_interrupted_load_resumes_and_row_counts_reconcile(
    spark, sample_dir, store_dir
):
    with power_cut(after_commits=6):
        load_dataset(spark, sample_dir, store_dir)
    assert Store(spark, store_dir).version == 6
    counts_df = load_dataset(spark, sample_dir, store_dir)
    assert_matches_plain_sql(counts_df, load_dataset, sample_dir)
    assert_matches_plain_sql(
        load_dataset(spark, sample_dir, store_dir), load_dataset, sample_dir
    )

    store = Store(spark, store_dir)
    assert store.version == len(TABLES)
    for name, _, accepted, rejected in collect_tuples(counts_df):
        assert store[name].dtypes == [
            (field.name, field.type) for field in TABLES[name].fields
        ]
        assert store[name].count() == accepted
        quarantined = collect_with_floats(
            store[f"{name}_quarantine"], "reason", "copies"
        )
        assert sum(copies for reason, copies in quarantined if reason) == rejected


def test_aborted_batch_loads_no_rows_until_fixed(spark, tmp_path, store_dir):
    def load(last_name: str | None) -> dict:
        export_dir = write_export(
            tmp_path / "export",
            instructors=[(1, "A" + " " * 40, "B"), (2, "C", last_name)],
            student_groups=[(1, 1)],
            lab_assets=[(1, "laboratory", "room")],
        )
        counts_df = load_dataset(spark, export_dir, store_dir, on_error="abort").where(
            "input_rows > 0"
        )
        return dict(collect_with_floats(counts_df, "table_name", "accepted"))

    assert load(None) == {"instructors": 0, "student_groups": 0, "laboratories": 1}
    store = Store(spark, store_dir)
    assert store["instructors"].isEmpty()
    reasons = collect_with_floats(store["instructors_aborted"], "id", "reason")
    assert dict(reasons) == {1: "batch_aborted", 2: "missing_value"}

    accepted_counts = load("D")
    assert (accepted_counts["instructors"], accepted_counts["student_groups"]) == (2, 1)
    db = open_database(spark, store_dir)
    assert db["laboratories"].count() == 1
    assert collect_with_floats(db.table("instructors", "id = 1"), "first_name") == [
        ("A".ljust(32),)
    ]


def test_second_export_is_validated_against_stored_rows(spark, tmp_path, store_dir):
    first_export = write_export(
        tmp_path / "first",
        lab_assets=[(5, "laboratory", "room")],
        lab_reservations=[(5, 5, None, timestamp_at(9), timestamp_at(11))],
    )
    second_export = write_export(
        tmp_path / "second",
        lab_assets=[(1, "laboratory", "room"), (5, "laboratory", "hall")],
        lab_reservations=[
            (1, 5, None, timestamp_at(10), timestamp_at(12)),
            (2, 5, None, timestamp_at(11), timestamp_at(12)),
        ],
        instructors=[(1, "two rows", "that"), (1, "are no", "copies")],
    )
    for path in Path(second_export).iterdir():
        table = pq.read_table(path)
        pq.write_table(
            table.rename_columns([f"c{n}" for n in range(table.num_columns)]), path
        )
    load_dataset(spark, first_export, store_dir)
    load_dataset(spark, second_export, store_dir, by_position=True)

    store = Store(spark, store_dir)
    lab_reasons = dict(
        collect_with_floats(store["laboratories_quarantine"], "id", "reason")
    )
    assert lab_reasons == {1: "repeated_reference", 5: "repeated_key"}
    assert collect_with_floats(
        store["lab_reservations_quarantine"], "id", "reason"
    ) == [(1, "overlap")]
    assert sorted(collect_with_floats(store["lab_reservations"], "id")) == [(2,), (5,)]
    assert store["instructors"].isEmpty()


def test_reports_use_accepted_rows_from_latest_export(spark, tmp_path, store_dir):
    export_path = tmp_path / "export"
    load_and_report(
        spark, write_export(export_path, **make_classroom_inputs()), store_dir
    )
    previous_store = Store(spark, store_dir)
    summary_df = load_and_report(
        spark, write_export(export_path, **make_messy_inputs(3, dirt=0.02)), store_dir
    )

    store = Store(spark, store_dir)
    snapshot = serial.snapshot(open_database(spark, store_dir))
    assert all(row["last_name"] != "Sample" for row in snapshot["students"].values())
    assert snapshot["grades"] and snapshot["bonus_grades"]
    accepted_dir = write_export(tmp_path / "accepted", **to_input_rows(snapshot))
    for name, report in REPORTS.items():
        assert_matches_plain_sql(store[name], report, accepted_dir)
    totals = {name: metrics for name, *metrics in collect_tuples(summary_df)}
    for name, measure in MEASURES.items():
        rows = run_sql(accepted_dir, get_plain_sql(COMMANDS[name])).to_pylist()
        assert totals[name] == [len(rows), sum(row.get(measure) or 0 for row in rows)]
    assert Store(spark, store_dir, previous_store.version)["students"].count() == 14


def test_loading_into_unvalidated_store_raises(spark, classroom_dir, store_dir):
    assert not open_database(spark, classroom_dir).save_as(store_dir).validated
    with pytest.raises(ValueError, match="never validated"):
        load_dataset(spark, classroom_dir, store_dir)


def test_reload_ignores_mtime_changes_and_ingests_new_files(spark, tmp_path, store_dir):
    def load() -> tuple:
        validation_df = store.read(
            load_export(store, export_dir, tables=["instructors"])
        )
        counts = collect_with_floats(
            validation_df, "sum(copies)", "sum(if(reason IS NULL, copies, 0))"
        )
        quarantined = collect_with_floats(
            store["instructors_quarantine"], "id", "reason", "copies"
        )
        return (
            counts,
            sorted(collect_with_floats(store["instructors"], "id")),
            sorted(quarantined),
        )

    store = Store(spark, store_dir)
    export_path = tmp_path / "export"
    export_dir = append_input_files(
        export_path, instructors=[(1, "A", "B"), (1, "A", "B"), (2, "C", None)]
    )
    first_result = load()
    assert first_result == (
        [(3, 1)],
        [(1,)],
        [(1, "repeated_row", 1), (2, "missing_value", 1)],
    )
    for path in export_path.rglob("*"):
        os.utime(path, (0, 0))
    assert load() == first_result
    append_input_files(export_path, instructors=[(1, "A", "B"), (3, "E", "F")])
    assert load() == (
        [(5, 2)],
        [(1,), (3,)],
        [(1, "repeated_row", 1), *first_result[2]],
    )


def test_rejected_row_does_not_reserve_its_other_unique_key(spark, tmp_path, store_dir):
    values = [("a", "x"), ("a", "y"), ("b", "y"), ("b", "z"), ("c", "z")]
    export_dir = write_export(
        tmp_path / "export", lab_assets=[(n, "cve", *v) for n, v in enumerate(values)]
    )
    store = Store(spark, store_dir)
    load_export(store, export_dir, tables=["cves"])
    assert collect_multiset(store["cves"].select("id")) == collect_multiset(
        [(0,), (2,), (4,)]
    )
