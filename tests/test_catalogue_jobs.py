"""Test the store state after the registration, retirement, transfer and fact table jobs."""

from rangebook import Store
from rangebook.jobs.browse import read_stored_table
from rangebook.jobs.deletes import retire_catalogue_entries
from rangebook.jobs.facts import FACTS_TABLE, build_exercise_facts, facts_of_month
from rangebook.jobs.registration import register_batches, register_catalogue
from rangebook.jobs.transfers import transfer_students
from rangebook.plans.quality.checks import check_foreign_key
from tests.support.classroom import make_classroom_inputs
from tests.support.tables import (
    timestamp_at,
    collect_multiset,
    append_input_files,
    make_df,
    collect_with_floats,
    write_export,
)

LAB_SCHEMA = "id bigint, reference string"


def test_registration_continues_id_sequence_and_is_idempotent(spark, store_dir):
    def make_batches(*lab_names: str) -> dict:
        vm_row = (1, f"host in {lab_names[-1]}", 69 + len(lab_names))
        return {
            "laboratories": make_df(spark, LAB_SCHEMA, list(enumerate(lab_names, 70))),
            "vms": make_df(spark, "id bigint, ip string, lab_id bigint", [vm_row]),
        }

    store = Store(spark, store_dir)
    register_batches(store, make_batches("hall"), "north")
    batches_without_ids = {
        "vms": make_df(spark, "ip string, lab_id bigint", [("spare", 1)])
    }
    for _ in range(2):
        assert collect_multiset(
            register_batches(store, make_batches("hall", "loft"), "south")
        ) == collect_multiset(
            [
                ("laboratories", 70, None, "duplicate", None, None, None),
                ("laboratories", 71, None, "accepted", 2, None, None),
                ("vms", 1, None, "accepted", 2, 2, None),
            ]
        )
        register_batches(store, batches_without_ids, "spares")
    assert sorted(collect_with_floats(store["vms"], "id", "lab_id")) == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_each_distinct_batch_without_ids_is_appended_once(spark, store_dir):
    def register_instructors(*names: str, batch_id: str = "") -> list[tuple]:
        instructors_df = make_df(
            spark, "first_name string, last_name string", [(n, "") for n in names]
        )
        outcomes_df = register_batches(
            store, {"instructors": instructors_df}, "office", batch_id
        )
        return sorted(collect_with_floats(outcomes_df, "new_id"))

    store = Store(spark, store_dir)
    assert register_instructors("A") == [(1,)]
    assert (
        register_instructors("B", "C") == register_instructors("C", "B") == [(2,), (3,)]
    )
    assert register_instructors("A", batch_id="a namesake") == [(4,)]
    assert store["instructors"].count() == 4


def test_each_distinct_row_gets_an_outcome_even_with_null_or_duplicate_id(
    spark, store_dir
):
    lab_rows = [
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (1, "c"),
        (1, "d"),
        (2, "e"),
        (2, "e"),
    ]
    store = Store(spark, store_dir)
    batches = {"laboratories": make_df(spark, LAB_SCHEMA, lab_rows)}
    expected = (
        [(None, "missing_value")] * 2 + [(1, "duplicate")] * 2 + [(2, "accepted")]
    )
    for _ in range(2):
        outcomes_df = register_batches(store, batches, "north").select(
            "row_id", "outcome"
        )
        assert collect_multiset(outcomes_df) == collect_multiset(expected)
    register_batches(
        store,
        {"laboratories": make_df(spark, LAB_SCHEMA, [(1, "f"), (2, "g")])},
        "north",
    )
    assert sorted(collect_with_floats(store["laboratories"])) == [(1, "e"), (2, "f")]


def test_equivalent_export_paths_resolve_to_same_source(spark, tmp_path, store_dir):
    export_dir = write_export(tmp_path / "export", instructors=[(5, "A", "B")])
    for path in (export_dir, f"file://{export_dir}/../export/"):
        register_catalogue(spark, path, store_dir)
    assert Store(spark, store_dir)["instructors"].count() == 1


def test_retiring_selected_entries_leaves_no_orphans(spark, classroom_dir, store_dir):
    for _ in range(2):
        retired_df = retire_catalogue_entries(
            spark, classroom_dir, store_dir, scenarios="id = 1", cves="id = 201"
        )
        assert sorted(collect_with_floats(retired_df)) == [
            ("attack_scenarios", 1, "deleted", 0, 2, 2, 2, 2, 3),
            ("cves", 201, "deleted", 0, 1, 0, 0, 0, 0),
        ]
    assert Store(spark, store_dir)["exercises"].count() == 13
    assert check_foreign_key(spark, store_dir).isEmpty()


def test_transferred_student_inherits_new_group_results(
    spark, classroom_dir, store_dir
):
    # Student 13 wrote their only report for group 6, and has a bonus on that exercise.
    expected = [(13, 4, 6, 3, 2, 13.27, 17.6)]
    assert (
        collect_with_floats(transfer_students(spark, classroom_dir, store_dir))
        == expected
    )
    version = Store(spark, store_dir).version
    assert (
        collect_with_floats(transfer_students(spark, classroom_dir, store_dir))
        == expected
    )
    assert Store(spark, store_dir).version == version
    final_grades_df = read_stored_table(
        spark, store_dir, "student_scenario_final_grades"
    )
    assert collect_multiset(
        final_grades_df.where("student_id = 13").select("attack_scenario_id")
    ) == collect_multiset([(6,), (8,)])

    transfers_sql = "VALUES (1, 99), (99, 1), (2, 3), (2, 4), (3, 2) AS moves(student_id, new_group_id)"
    for _ in range(2):
        assert (
            collect_with_floats(
                transfer_students(spark, classroom_dir, store_dir, transfers_sql)
            )
            == expected
        )
    quarantined_rows = collect_with_floats(
        Store(spark, store_dir)["transfers_quarantine"], "student_id", "reason"
    )
    assert sorted(quarantined_rows) == [
        (1, "unknown_parent"),
        (2, "several_groups"),
        (99, "not_found"),
    ]


def test_refreshing_one_month_leaves_other_fact_partitions_unchanged(
    spark, tmp_path, store_dir
):
    def make_exercise(exercise_id: int, day: int) -> tuple:
        return (
            exercise_id,
            None,
            1,
            None,
            timestamp_at(24 * day),
            timestamp_at(24 * day + 1),
        )

    export_dir = append_input_files(tmp_path / "export", **make_classroom_inputs())
    assert build_exercise_facts(spark, export_dir, store_dir).count() == 15
    (march_partition,) = Store(spark, store_dir).tables[FACTS_TABLE].folders
    append_input_files(
        tmp_path / "export",
        exercises=[make_exercise(16, day=1), make_exercise(17, day=30)],
    )
    for _ in range(2):
        assert (
            build_exercise_facts(
                spark, export_dir, store_dir, months=["2026-04"]
            ).count()
            == 16
        )
    assert march_partition in Store(spark, store_dir).tables[FACTS_TABLE].folders
    april_df = facts_of_month(spark, store_dir, "2026-04")
    assert collect_with_floats(april_df, "exercise_id", "early") == [(17, True)]
