"""Test that diffing two table versions shuffles text content only for changed rows."""

from rangebook import Store
from rangebook.jobs.changes import compute_net_changes
from rangebook.sources.export import SCHEMAS
from tests.support.plans import get_shuffle_stats
from tests.support.settings import ALWAYS_PREFILTER_CONF, overridden
from tests.support.tables import timestamp_at, collect_multiset, make_df


def test_does_not_shuffle_content_of_unchanged_reports_in_rewritten_file(
    spark, store_dir
):
    old_contents = {n: f"text {n}" for n in range(200)} | {200: "", 201: "gone"}
    new_contents = {n: f"text {n}" for n in range(200)} | {
        7: "text 8",
        200: None,
        202: "new",
    }
    store = Store(spark, store_dir)
    for contents in (old_contents, new_contents):
        rows = [
            (n, 1, 1, text, timestamp_at(0), "graded") for n, text in contents.items()
        ]
        store.commit({"reports": make_df(spark, SCHEMAS["reports"], rows)})
    with overridden(spark, ALWAYS_PREFILTER_CONF):
        changes_df = compute_net_changes(Store(spark, store_dir, 1), store, "reports")
    actual = [
        (row.id, row.change, row.new and row.new.content)
        for row in changes_df.collect()
    ]
    expected_updates = [(7, "updated", "text 8"), (200, "updated", None)]
    assert collect_multiset(actual) == collect_multiset(
        [*expected_updates, (201, "deleted", None), (202, "inserted", "new")]
    )
    assert (
        sum(
            n_rows
            for columns, n_rows in get_shuffle_stats(changes_df)
            if columns & {"old", "new"}
        )
        < 12
    )
