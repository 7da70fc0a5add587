"""Sparse changes across all files of a table shuffle only the affected rows."""

from rangebook import Store
from rangebook.sources.revisions import Revision, build_delete_edit
from tests.support.plans import NO_BROADCAST_CONF, get_shuffle_stats
from tests.support.settings import ALWAYS_PREFILTER_CONF, overridden


def test_unaffected_rows_in_edited_files_bypass_shuffles(spark, store_dir):
    store = Store(spark, store_dir)
    numbers_df = spark.range(2010).selectExpr("id", "-id AS value")
    revision = Revision(store, store.write("numbers", numbers_df.where("id < 2000")))
    with overridden(spark, NO_BROADCAST_CONF | ALWAYS_PREFILTER_CONF):
        revision = revision.edited(
            build_delete_edit(spark.range(0, 2000, 100).selectExpr("int(id) AS id"))
        )
        revision = revision.extended(numbers_df.where("id >= 2000"))
        result_df = revision.edited(build_delete_edit(spark.range(1, 2010, 100))).rows()
        remaining_rows = sorted(map(tuple, result_df.collect()))
    assert remaining_rows == [(n, -n) for n in range(2010) if n % 100 > 1 or n == 2000]
    assert (
        sum(
            n_rows
            for columns, n_rows in get_shuffle_stats(result_df)
            if "value" in columns
        )
        < 100
    )
