"""Test moving a completed academic term to a self-contained archive."""

import pytest

from rangebook import Store, insert, open_database
from rangebook.jobs.archive import archive_term
from rangebook.jobs.browse import read_stored_table
from rangebook.operators import id_sets
from rangebook.plans.quality.checks import check_foreign_key
from tests.support import serial
from tests.support.plans import NO_BROADCAST_CONF, get_shuffle_stats, watching_writes
from tests.support.settings import overridden, power_cut
from tests.support.tables import (
    timestamp_at,
    collect_multiset,
    make_df,
    collect_with_floats,
)

# Exercise 4 ends exactly at the cutoff; reservation 4 ends shortly after it.
CUTOFF = timestamp_at(4 * 24 + 1.75)


def test_archive_term_is_idempotent_and_leaves_no_orphans(
    spark, classroom_store, tmp_path
):
    # These grades link exercise 2 to exercise 9, which is after the cutoff. Exercise 3 is linked
    # to exercise 9 only transitively, through exercise 2.
    linking_grades_df = spark.sql(
        "VALUES (9, 2), (2, 3) AS grades(exercise_id, report_id)"
    )
    linked_db = insert(
        open_database(spark, classroom_store), "grades", linking_grades_df
    ).db.save()
    original_tables = serial.snapshot(linked_db)
    archive_dir = str(tmp_path / "archive")
    with power_cut(after_commits=1):
        archive_term(spark, classroom_store, archive_dir, CUTOFF)
    manifest_df = archive_term(spark, classroom_store, archive_dir, CUTOFF)
    version = Store(spark, classroom_store).version
    assert collect_multiset(
        archive_term(spark, classroom_store, archive_dir, CUTOFF)
    ) == collect_multiset(manifest_df)
    assert Store(spark, classroom_store).version == version

    moved_rows = collect_with_floats(
        manifest_df.where("action = 'moved'"), "table_name", "row_id"
    )
    assert collect_multiset(moved_rows) == collect_multiset(
        [(name, n) for name in ("exercises", "reports", "grades") for n in (1, 4)]
        + [("bonus_grades", 1), ("bonus_grades", 2)]
        + [("lab_reservations", n) for n in (1, 2, 3)]
    )
    databases = [open_database(spark, path) for path in (classroom_store, archive_dir)]
    live_tables, archived_tables = map(serial.snapshot, databases)
    for name, rows in original_tables.items():
        assert live_tables[name] == {
            key: row for key, row in rows.items() if (name, *key) not in moved_rows
        }
        assert archived_tables[name] and all(
            rows[key] == row for key, row in archived_tables[name].items()
        )
    assert manifest_df.count() == sum(map(len, archived_tables.values()))
    assert all(check_foreign_key(spark, db).isEmpty() for db in databases)

    leaderboard_df = read_stored_table(spark, archive_dir, "group_leaderboard")
    assert sorted(collect_with_floats(leaderboard_df, "group_id", "average_grade")) == [
        (1, 18.2),
        (2, 15.2),
    ]
    final_grades_df = read_stored_table(
        spark, archive_dir, "student_scenario_final_grades"
    )
    assert sorted(collect_with_floats(final_grades_df, "student_id")) == [
        (1,),
        (2,),
        (4,),
    ]
    with pytest.raises(ValueError, match="not the archive"):
        archive_term(spark, classroom_store, archive_dir, timestamp_at(999))


def test_archive_term_does_not_shuffle_report_content(spark, classroom_store, tmp_path):
    with overridden(spark, NO_BROADCAST_CONF), watching_writes() as writes:
        archive_term(spark, classroom_store, str(tmp_path / "archive"), CUTOFF)
    archived_df, live_df = writes["reports"]
    assert get_shuffle_stats(archived_df) == get_shuffle_stats(live_df) == []


@pytest.mark.parametrize("max_words", [0, 1000])
def test_id_set_membership_is_exact_with_and_without_broadcast(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(id_sets, "MAX_BROADCAST_WORDS", max_words)
    members = [(n,) for n in (-(2**63), -65, -1, 0, 63, 63, 64, 2**40, 2**63 - 1)]
    non_members = [
        (n,) for n in (None, -64, -2, 1, 31, 127, 5000, 2**40 + 32, 2**63 - 2)
    ]
    with overridden(spark, NO_BROADCAST_CONF):
        id_set = id_sets.IdSet.of(make_df(spark, "id bigint", members))
        df = make_df(spark, "parent bigint", members + non_members)
        assert collect_multiset(id_set.pick(df, "parent")) == collect_multiset(members)
        assert collect_multiset(
            id_set.pick(df, "parent", inside=False)
        ) == collect_multiset(non_members)
