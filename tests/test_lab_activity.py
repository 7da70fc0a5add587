"""Tests that the partition count for lab activity scales with the number of windows in a batch."""

import re

from rangebook.session import GROUP_LIMIT_SETTING
from rangebook.streaming.labs import LAB_WINDOWS, stream_lab_activity
from tests.support.plans import get_plan_text, watching_writes
from tests.support.settings import overridden
from tests.support.tables import assert_matches_plain_sql, timestamp_at, write_export


def test_partition_count_scales_with_window_count(spark, tmp_path):
    export_dir = write_export(
        tmp_path,
        lab_assets=[{"id": 2, "kind": "vm", "lab_id": 1}],
        exercises=[
            (n, n, 1, 2, timestamp_at(n), timestamp_at(n + 1)) for n in range(100)
        ],
    )
    with overridden(spark, {GROUP_LIMIT_SETTING: "50"}), watching_writes() as writes:
        activity_df = stream_lab_activity(spark, export_dir)
    assert_matches_plain_sql(activity_df, stream_lab_activity, export_dir)
    (windows_df,) = writes[LAB_WINDOWS.name]
    repartition_pattern = (
        r"hashpartitioning\(lab_id#\w+, group_id#\w+, (\d+)\), REPARTITION_BY_NUM"
    )
    assert re.findall(repartition_pattern, get_plan_text(windows_df)) == [
        str(100 * 7 // 50)
    ]
