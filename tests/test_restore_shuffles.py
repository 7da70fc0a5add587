"""Restoring a dump and computing its control totals shuffles only narrow rows."""

from rangebook.jobs.dumps import dump_store, restore_dump
from rangebook.session import FILE_ROWS_SETTING
from tests.support.plans import get_plan_text, get_shuffle_stats, watching_writes
from tests.support.settings import overridden


def test_restore_avoids_text_shuffles_and_per_column_row_expansion(
    spark, loaded_classroom, tmp_path
):
    dump_store(spark, loaded_classroom, str(tmp_path / "dump"))
    with overridden(spark, {FILE_ROWS_SETTING: "5"}), watching_writes() as writes:
        profile_df = restore_dump(
            spark, str(tmp_path / "dump"), str(tmp_path / "restored")
        )
    (reports_write,) = writes["reports"]
    assert get_shuffle_stats(reports_write) == []
    assert len(profile_df.collect()) == 56 and "Expand" not in get_plan_text(profile_df)
