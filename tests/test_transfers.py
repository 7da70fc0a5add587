"""Transferring many students into a group with many scenarios avoids a join explosion."""

from rangebook.jobs.transfers import TRANSFERS_TABLE, transfer_students
from tests.support.plans import most_rows, watching_writes
from tests.support.tables import assert_matches_plain_sql, timestamp_at, write_export


def test_transferred_students_are_not_cross_joined_with_group_scenarios(
    spark, tmp_path
):
    ids = range(1, 61)
    export_dir = write_export(
        tmp_path,
        student_groups=[(1, None), (2, None)],
        students=[(n, "A", "B", None, (2, None, 99)[n % 3]) for n in ids],
        attack_scenarios=[(n, "beginner", "web", "", "2:00", None) for n in ids],
        exercises=[
            (n, 1 if n > 3 else 2, n, None, timestamp_at(0), timestamp_at(1))
            for n in ids
        ],
        reports=[(n, 61 - n, n, "", timestamp_at(1), "graded") for n in ids],
        grades=[(n, n, n % 21, 61 - n, n % 7 * 3 or None) for n in ids],
        bonus_grades=[(n, n // 2, n % 9, n % 5) for n in ids],
    )
    with watching_writes() as writes:
        transfers_df = transfer_students(spark, export_dir)
    assert_matches_plain_sql(transfers_df, transfer_students, export_dir)
    assert transfers_df.count() > 50
    assert max(map(most_rows, writes[TRANSFERS_TABLE])) <= 3 * len(ids)
