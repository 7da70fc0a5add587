"""Streams converge to the batch result regardless of how input is split across files and runs."""

from itertools import combinations
from pathlib import Path

import pytest

from rangebook import Store
from rangebook.jobs.browse import read_stored_table
from rangebook.streaming import grading, labs, reports, sink
from rangebook.streaming.sink import TriggerConfig
from tests.support.messy import make_messy_inputs
from tests.support.plans import get_shuffle_stats
from tests.support.tables import (
    assert_matches_plain_sql,
    timestamp_at,
    collect_multiset,
    append_input_files,
    make_df,
    collect_with_floats,
    select,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
GRADE_INSERTS_SQL = "SELECT request_id FROM grade_inserts"


def test_retried_micro_batch_is_committed_exactly_once(
    spark, messy_dir, store_dir, monkeypatch
):
    original_commit = sink.Batch.commit

    def commit_and_crash(*args) -> None:
        original_commit(*args)
        raise OSError("stopped before Spark knew")

    with monkeypatch.context() as patched, pytest.raises(
        Exception, match="before Spark knew"
    ):
        patched.setattr(sink.Batch, "commit", commit_and_crash)
        grading.stream_grade_intake(spark, messy_dir, store_dir)
    metrics_df = grading.stream_grade_intake(spark, messy_dir, store_dir)
    assert_matches_plain_sql(metrics_df, grading.stream_grade_intake, messy_dir)
    store = Store(spark, store_dir)
    stored_df = (
        store["accepted_grades"].union(store["rejected_grades"]).select("request_id")
    )
    assert collect_multiset(stored_df) == collect_multiset(
        select(messy_dir, GRADE_INSERTS_SQL)
    )


def test_late_arriving_exercise_merges_two_sessions(spark, tmp_path, store_dir):
    def ingest_and_get_sessions(*exercises: tuple) -> list[tuple]:
        rows = [
            (n, 1, None, None, timestamp_at(start), timestamp_at(end))
            for n, start, end in exercises
        ]
        export_dir = append_input_files(tmp_path / "export", exercises=rows)
        return sorted(
            collect_with_floats(
                labs.stream_group_sessions(spark, export_dir, store_dir)
            )
        )

    assert ingest_and_get_sessions((1, 0, 1), (2, 4, 5)) == [
        (1, timestamp_at(0), timestamp_at(1), 1),
        (1, timestamp_at(4), timestamp_at(5), 1),
    ]
    assert ingest_and_get_sessions((3, 2, 3), (1, 0, 1)) == [
        (1, timestamp_at(0), timestamp_at(5), 3)
    ]
    assert [
        read_stored_table(spark, store_dir, "group_sessions", version).count()
        for version in (1, 2)
    ] == [2, 1]


def test_late_arriving_on_time_report_retracts_overdue_entry(
    spark, tmp_path, store_dir
):
    def ingest_and_get_overdue(**inputs: list) -> list[tuple]:
        export_dir = append_input_files(tmp_path / "export", **inputs)
        overdue_df = reports.stream_overdue_reports(spark, export_dir, store_dir)
        assert collect_multiset(
            read_stored_table(spark, store_dir, "overdue_reports")
        ) == collect_multiset(overdue_df)
        return collect_with_floats(overdue_df, "exercise_id")

    assert ingest_and_get_overdue() == []
    assert (
        ingest_and_get_overdue(
            exercises=[(1, 1, None, None, timestamp_at(0), timestamp_at(1))]
        )
        == []
    )
    assert ingest_and_get_overdue(reports=[(1, None, None, "", timestamp_at(500))]) == [
        (1,)
    ]
    assert (
        ingest_and_get_overdue(reports=[(2, 1, None, "", timestamp_at(1 + 7 * 24))])
        == []
    )


def test_micro_batch_reads_only_deadlines_in_newly_elapsed_days(
    spark, tmp_path, store_dir
):
    for parity in (0, 1):
        days = range(parity, 100, 2)
        exercises = [
            (day, 1, None, None, timestamp_at(24 * day), timestamp_at(24 * day + 1))
            for day in days
        ]
        reports.stream_overdue_reports(
            spark, append_input_files(tmp_path, exercises=exercises), store_dir
        )
    previous_clock_df, current_clock_df = (
        make_df(spark, "clock timestamp_ntz", [(timestamp_at(24 * day),)])
        for day in (50, 53)
    )
    due_df = reports._filter_due_between(
        reports.UNREPORTED.read(Store(spark, store_dir)),
        previous_clock_df,
        current_clock_df,
    )
    assert sorted(row.exercise_id for row in due_df.collect()) == [43, 44, 45]
    assert [n_rows for _, n_rows in get_shuffle_stats(due_df)] == [4]


def test_booking_decisions_are_made_per_batch_and_are_final(spark, tmp_path, store_dir):
    def overlaps(a: tuple, b: tuple) -> bool:
        return a[1] is not None and a[1] == b[1] and a[3] < b[4] and b[3] < a[4]

    bookings, accepted_bookings, decisions = (
        make_messy_inputs(seed=2)["lab_reservations"],
        [],
        {},
    )
    for batch_index in range(3):
        for booking in sorted(set(bookings[batch_index::3])):
            booking_id, lab, _, start, end = booking
            if booking_id not in decisions:
                is_valid = None not in (start, end) and start < end
                is_accepted = is_valid and not any(
                    overlaps(booking, other) for other in accepted_bookings
                )
                decisions[booking_id] = (booking_id, lab, is_valid, is_accepted)
                accepted_bookings += [booking] * is_accepted
        export_dir = append_input_files(
            tmp_path / "export", lab_reservations=bookings[batch_index::3]
        )
        stored_df = labs.stream_reservation_admit(spark, export_dir, store_dir)
        assert collect_multiset(stored_df) == collect_multiset(list(decisions.values()))
    assert not any(overlaps(a, b) for a, b in combinations(accepted_bookings, 2))


def test_lab_visits_six_days_apart_share_a_window_across_runs(
    spark, tmp_path, store_dir
):
    export_path = tmp_path / "export"
    append_input_files(
        export_path,
        lab_assets=[(1, "laboratory", "room"), (2, "vm", None, None, "ip", 1)],
    )
    for day in (0, 6):
        export_dir = append_input_files(
            export_path,
            exercises=[
                (day, 1, None, 2, timestamp_at(24 * day), timestamp_at(24 * day + 1))
            ],
        )
        windows_df = labs.stream_lab_activity(spark, export_dir, store_dir)
    counts = collect_with_floats(
        windows_df.orderBy("window_start"), "exercise_count", "group_count"
    )
    assert counts == [(1, 1)] * 6 + [(2, 1)] + [(1, 1)] * 6


def test_missing_input_raises_file_not_found(spark, tmp_path, store_dir):
    with pytest.raises(FileNotFoundError):
        labs.stream_group_sessions(spark, str(tmp_path), store_dir)


def test_leaderboard_is_readable_after_each_batch_and_uses_rocksdb_state(
    spark, tmp_path, store_dir
):
    export_path = tmp_path / "export"
    append_input_files(
        export_path, student_groups=[(1,), (2,)], exercises=[(1, 1), (2, 2)]
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    for grade in [(1, 1, 10, 1, 10), (2, 2, 15, 1, 15)]:
        grading.stream_group_leaderboard(
            spark, append_input_files(export_path, grades=[grade]), store_dir
        )
    leaderboards = (
        read_stored_table(spark, store_dir, "group_leaderboard", version)
        for version in (1, 2)
    )
    assert [
        dict(collect_with_floats(df, "group_id", "rank")) for df in leaderboards
    ] == [{1: 1}, {1: 2, 2: 1}]
    assert (
        "RocksDBStateStoreProvider" in Path(store_dir, "stream/offsets/0").read_text()
    )


def test_compaction_skips_old_folders_and_preserves_deletes(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(sink, "MAX_FOLDERS", 3)
    store = Store(spark, store_dir)
    table = sink.KeyedTable("numbers", ("id",))
    folders_per_commit = []
    for row_id in range(7):
        batch = sink.Batch(store)
        batch.upsert(
            table, spark.range(row_id, row_id + 1), spark.range(int(row_id == 4))
        )
        batch.commit()
        folders_per_commit.append(store.tables[table.name].folders)
    assert [len(folders) for folders in folders_per_commit] == [1, 2, 1, 2, 3, 2, 3]
    assert folders_per_commit[-1][0] == folders_per_commit[2][0]
    assert sorted(collect_with_floats(table.read(store))) == [
        (row_id,) for row_id in range(1, 7)
    ]
