"""Tests that rejected rows are traced to their root causes and loaded once those are fixed."""

from rangebook import Store
from rangebook.jobs.load import load_dataset
from rangebook.jobs.rejections import (
    DEPENDENTS_TABLE,
    ROOT_CAUSES_TABLE,
    trace_quarantine,
    trace_rejected_rows,
)
from tests.support.tables import timestamp_at, collect_with_floats, write_export


def test_root_causes_are_reported_with_violated_rules_until_fixed(
    spark, tmp_path, store_dir
):
    export_dir = write_export(
        tmp_path / "export",
        instructors=[(1, None, "x" * 33), (2, "A", "B")],
        student_groups=[(1, 1)],
        attack_scenarios=[
            (1, "beginner", "web", "", "1:00", 1),
            (2, "hard", "web", "", "soon", 2),
        ],
        lab_assets=[(n, "vm", None, None, "host") for n in (1, 2)],
        # Exercise 1 depends on instructor 1 via two paths; exercise 2 also references a duplicate VM.
        exercises=[
            (1, 1, 1, 1, timestamp_at(0), timestamp_at(1)),
            (2, 1, 1, 2, timestamp_at(0), timestamp_at(1)),
            (3, 9, 2, None),
        ]
        * 2,
    )
    assert collect_with_floats(trace_rejected_rows(spark, export_dir, store_dir)) == [
        ("instructors", 1, "invalid", 2, 4, 0, 3),
        ("attack_scenarios", 2, "invalid", 1, 1, 0, 0),
        ("student_groups", 9, "missing", 1, 1, 0, 0),
        ("vms", 2, "duplicate", 1, 1, 0, 0),
    ]
    store = Store(spark, store_dir)
    assert dict(
        collect_with_floats(store[ROOT_CAUSES_TABLE], "table_name", "broken_rules")
    ) == {
        "instructors": ["first_name:missing_value", "last_name:too_long"],
        "attack_scenarios": ["level:bad_level", "needed_time:unreadable"],
        "student_groups": [],
        "vms": ["ip:repeated"],
    }
    exercises_df = store[DEPENDENTS_TABLE].where(
        "table_name = 'exercises' AND row_id < 3"
    )
    assert dict(collect_with_floats(exercises_df, "row_id", "roots.table_name")) == {
        1: ["instructors"],
        2: ["instructors", "vms"],
    }

    load_dataset(
        spark, write_export(tmp_path / "mended", instructors=[(1, "C", "D")]), store_dir
    )
    assert collect_with_floats(Store(spark, store_dir)["exercises"], "id") == [(1,)]
    remaining_causes = collect_with_floats(
        trace_quarantine(spark, store_dir), "table_name", "sole_rows"
    )
    assert remaining_causes == [
        ("attack_scenarios", 0),
        ("student_groups", 0),
        ("vms", 1),
    ]
