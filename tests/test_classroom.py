"""Test both views and the eight reports against hand-calculated results for the classroom dataset."""

from collections import Counter

import pytest

from rangebook import open_database
from rangebook.jobs.load import load_dataset
from rangebook.plans.results import leaderboards, students
from rangebook.plans.results.gradebook import student_scenario_final_grades
from rangebook.plans.results.views import sql
from rangebook.plans.teaching import catalogue
from tests.support.tables import collect_with_floats


@pytest.fixture(scope="module", params=["export", "store"])
def db(request, spark, classroom_dir, tmp_path_factory):
    """Open the classroom dataset as a raw export or a loaded store. Results must be identical."""
    if request.param == "export":
        return open_database(spark, classroom_dir)
    store_dir = str(tmp_path_factory.mktemp("store"))
    counts = load_dataset(spark, classroom_dir, store_dir)
    assert collect_with_floats(counts, "sum(accepted)", "sum(rejected)") == [(145, 0)]
    return open_database(spark, store_dir)


def test_gradebook_is_sorted_by_name_and_ignores_non_member_bonus(spark, db):
    columns = ("first_name", "scenario_grade", "total_bonus", "final_scenario_grade")
    names, *metrics = zip(
        *collect_with_floats(student_scenario_final_grades(spark, db), *columns)
    )
    assert len(names) == 35 and list(names) == sorted(names)
    assert [sum(column) for column in metrics] == pytest.approx([535.6, 15, 550.6])


def test_leaderboard(spark, db):
    assert collect_with_floats(
        leaderboards.group_leaderboard(spark, db).orderBy("rank")
    ) == [
        (2, 3, 17.13, 1),
        (6, 2, 17.10, 2),
        (1, 3, 16.73, 3),
        (5, 2, 14.70, 4),
        (3, 2, 14.10, 5),
        (4, 3, 13.27, 6),
    ]


def test_top_students(spark, db):
    top_df = students.top_students(spark, db)
    assert collect_with_floats(
        top_df, "attack_scenario_id", "student_id", "final_scenario_grade"
    ) == [
        (8, 11, 19.6),
        (3, 3, 18.8),
        (3, 4, 18.8),
        (8, 12, 18.6),
        (3, 1, 16.8),
    ]


def test_hard_scenario_masters_are_sorted_by_ascending_mean_grade(spark, db):
    masters_df = students.hard_scenario_masters(spark, db)
    assert collect_with_floats(
        masters_df, "attack_scenario_id", "student_id", "final_scenario_grade"
    ) == [
        (7, 9, 13.8),
        (9, 8, 15.8),
        (4, 3, 15.2),
        (4, 4, 15.2),
        (6, 11, 15.6),
        (6, 12, 15.6),
        (2, 1, 16.2),
        (2, 2, 16.2),
    ]


def test_top_instructor_groups(spark, db):
    assert collect_with_floats(
        leaderboards.top_instructor_groups(spark, db).orderBy("rank")
    ) == [
        ("Tutor No2", 2, 17.13, 1),
        ("Tutor No6", 6, 17.10, 2),
        ("Tutor No1", 1, 16.73, 3),
    ]


def test_no_student_has_attempted_every_scenario(spark, db):
    assert students.students_all_scenarios(spark, db).isEmpty()


def test_scenario_counts(spark, db):
    by_type = dict(collect_with_floats(catalogue.scenarios_by_type(spark, db)))
    assert Counter(by_type.values()) == {2: 3, 1: 4}
    assert by_type["web"] == by_type["password"] == by_type["forensics"] == 2
    by_level = collect_with_floats(catalogue.scenarios_by_level(spark, db))
    assert by_level == [("intermediate", 4), ("advanced", 3), ("beginner", 3)]


def test_assets_are_sorted_by_descending_usage(spark, db):
    cves = collect_with_floats(
        catalogue.cve_usage(spark, db), "int(right(reference, 1))", "times_used"
    )
    assert cves == [(1, 4), (2, 2), (3, 2), (7, 2), (4, 1), (5, 1), (6, 1), (8, 1)]
    vms = collect_with_floats(
        catalogue.vm_scenario_counts(spark, db), "int(right(ip, 1))", "scenarios"
    )
    assert vms == [(6, 2), (7, 2), (1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (8, 1)]


def test_sql_resolves_quoted_table_and_view_names(spark, db):
    query = """
        SELECT "instructor_id", (SELECT max("id_cve") FROM "attack_scenario_cves")
        FROM "group_leaderboard" JOIN "groups" ON "id" = "group_id"
        WHERE "rank" = 1
    """
    assert collect_with_floats(sql(spark, db, query)) == [(2, 208)]
