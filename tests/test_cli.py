"""Test the CLI in-process, using the shared test SparkSession."""

import pytest

from rangebook import Store
from rangebook.cli import main
from rangebook.commands import COMMANDS
from tests.support.tables import collect_with_floats

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert COMMANDS.keys() <= set(capsys.readouterr().out.split())


def test_passes_options_to_query_and_saves_result(spark, classroom_dir, tmp_path):
    output_path = str(tmp_path / "best")
    assert (
        main(
            [
                "top_students",
                classroom_dir,
                "--level=beginner",
                "--k=1",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert collect_with_floats(
        spark.read.parquet(output_path), "student_id", "final_scenario_grade"
    ) == [(3, 19.4)]


def test_sql_prints_results(classroom_dir, capsys):
    assert (
        main(["sql", classroom_dir, "SELECT max(average_grade) FROM group_leaderboard"])
        == 0
    )
    assert "17.13" in capsys.readouterr().out


def test_stream_writes_to_target_store(spark, classroom_dir, store_dir):
    assert (
        main(["stream_group_sessions", classroom_dir, store_dir, "--files-per-batch=1"])
        == 0
    )
    assert Store(spark, store_dir)["group_sessions"].count() == 15


def test_rejected_write_prints_reason_and_exits_nonzero(
    classroom_dir, store_dir, capsys
):
    update_args = [
        "--where",
        "id = 1",
        "--assignments",
        "report_grade",
        "21",
        "--on-error=abort",
    ]
    assert main(["update_rows", classroom_dir, store_dir, *update_args]) == 1
    assert "out_of_range" in capsys.readouterr().out


def test_insert_update_and_delete_work_across_tables(
    spark, classroom_dir, store_dir, capsys
):
    def run_command(command: str, *args: str) -> int:
        return main([command, store_dir, *args])

    assert main(["load_dataset", classroom_dir, store_dir]) == 0
    instructors_sql = (
        "VALUES ('New', 'Tutor'), ('No', NULL) AS people(first_name, last_name)"
    )
    assert run_command("insert", "instructors", instructors_sql) == 1
    assert (
        run_command("insert", "instructors", instructors_sql, "--on-error=quarantine")
        == 0
    )
    scenario_sql = """SELECT 'beginner' AS level, 'web' AS type, '' AS description,
                  '1:30' AS needed_time, max(id) AS instructor_id FROM instructors"""
    assert run_command("insert", "attack_scenarios", scenario_sql) == 0
    assert run_command("update", "students", "id = 13", "--set", "group_id", "6") == 0
    assert run_command("delete", "cves", "reference = 'flaw 1'") == 0
    assert "|attack_scenario_cves|9|7|" in capsys.readouterr().out.replace(" ", "")

    store = Store(spark, store_dir)
    assert collect_with_floats(
        store["attack_scenarios"].where("id > 10"), "id", "instructor_id"
    ) == [(11, 7)]
    assert collect_with_floats(store["students"].where("id = 13"), "group_id") == [(6,)]
    assert collect_with_floats(store["rejected_edits"], "table_name", "reason") == [
        ("instructors", "missing_value")
    ]
    assert store["cves"].count() == 7
