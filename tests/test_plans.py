"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest
from pyspark.sql import functions as F

from rangebook import Database, open_database, register_views
from rangebook.commands import COMMANDS
from rangebook.model import TABLES
from rangebook.operators.constraints import find_orphans
from rangebook.operators.relational import FAN_OUT_LIMIT, fan_out_join, skew_join
from tests.support.plans import NO_BROADCAST_CONF
from tests.support.settings import overridden
from tests.support.tables import collect_multiset

FULL_METADATA_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return capture_plan


def test_gradebook_scans_each_table_once_except_for_group_sizes(
    spark, sample_dir, plan_of
):
    with overridden(spark, FULL_METADATA_CONF):
        plan = plan_of(COMMANDS["student_scenario_final_grades"](spark, sample_dir))
    scans = re.findall(r"/(\w+)\.parquet.*ReadSchema: (.*)", plan)
    scanned_tables = [
        name
        for name, schema in scans
        if (name, schema) != ("students", "struct<group_id:bigint>")
    ]
    assert len(scanned_tables) == len(set(scanned_tables)) == 6
    assert "LessThanOrEqual(exercise_grade,20.00)" in plan
    assert "description" not in plan and "vm_id" not in plan


def test_full_gradebook_is_shuffled_only_for_sorting(spark, sample_dir, plan_of):
    with overridden(spark, NO_BROADCAST_CONF):
        plan = plan_of(COMMANDS["student_scenario_final_grades"](spark, sample_dir))
    assert re.findall(r"Exchange (\w+)", plan.partition("Join")[0]) == [
        "rangepartitioning"
    ]


def test_register_views_triggers_no_jobs_and_replaces_views(
    spark, sample_dir, classroom_dir
):
    sc = spark.sparkContext
    sc.setJobGroup("publishing", "")
    for export_dir in (sample_dir, classroom_dir):
        register_views(open_database(spark, export_dir))
    sc.setJobGroup("other tests", "")
    assert spark.table("group_leaderboard").count() == 6
    assert spark.table("student_scenario_final_grades").count() == 35
    assert not sc.statusTracker().getJobIdsForGroup("publishing")


def test_foreign_key_check_deduplicates_before_shuffle(spark, plan_of):
    table = TABLES["student_groups"]
    ids_df = spark.range(300, numPartitions=6).selectExpr("if(id % 3 = 0, 0, id) AS id")
    groups_df = ids_df.selectExpr("id", "id AS instructor_id")
    db = Database(spark).with_tables(instructors=spark.range(300).where("id % 3 > 0"))
    with overridden(spark, NO_BROADCAST_CONF):
        orphans_df = find_orphans(db, groups_df, table, table.foreign_keys)
        assert [(row.id, row.missing_id) for row in orphans_df.collect()] == [(0, 0)]
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=(\d+)", plan_of(orphans_df, "formatted")
    )
    # 200 unique rows, plus the 100 duplicates reduced to one row in each of the six partitions.
    assert max(map(int, shuffle_row_counts)) == 206


@pytest.mark.parametrize(
    "name",
    [
        "audit_grade_report_match",
        "check_foreign_key",
        "check_status",
        "grading_backlog",
    ],
)
def test_unused_report_content_column_is_pruned(spark, sample_dir, plan_of, name):
    with overridden(spark, FULL_METADATA_CONF):
        assert "content" not in plan_of(COMMANDS[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "student_scenario_final_grades",
        "students_all_scenarios",
        "cve_usage",
        "lab_utilization",
        "used_bookings",
        "check_foreign_key",
    ],
)
def test_large_tables_need_no_broadcast_cross_join_or_python_udf(
    spark, sample_dir, plan_of, name
):
    with overridden(spark, NO_BROADCAST_CONF):
        plan = plan_of(COMMANDS[name](spark, sample_dir))
    assert not re.search("Broadcast|Cartesian|Python|Arrow", plan)


def test_skew_join_splits_hot_key_when_joined_to_aggregate(spark, plan_of):
    conf = NO_BROADCAST_CONF | {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    ids_df = spark.range(60_000, numPartitions=6)
    skewed_df = ids_df.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    with overridden(spark, conf):
        joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        max_hash_df = joined_df.agg(F.max(F.xxhash64("*")))
        max_hash_df.collect()
    assert "skew=true" in plan_of(max_hash_df)


def test_fan_out_join_spreads_large_group_across_partitions(spark):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    members_df = spark.range(8000).selectExpr("id", "if(id < 50, id div 5, 0) AS key")
    keys_df = spark.sql("VALUES (0L), (3L), (99L), (NULL) AS rows(key)")
    with overridden(spark, conf):
        joined_df = fan_out_join(keys_df, members_df, ["key"])
        rows_per_partition = collect_multiset(joined_df.select(F.spark_partition_id()))
    assert collect_multiset(joined_df) == collect_multiset(
        keys_df.join(members_df, "key")
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4


def test_fan_out_join_splits_every_large_group(spark):
    conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    members_df = spark.range(1200 * 6 * FAN_OUT_LIMIT).selectExpr(
        "id", "id % 1200 AS key"
    )
    with overridden(spark, conf):
        joined_df = fan_out_join(spark.range(1200).toDF("key"), members_df, ["key"])
        partition_counts_df = (
            joined_df.select("key", F.spark_partition_id())
            .distinct()
            .groupBy("key")
            .count()
        )
        assert partition_counts_df.where("count > 1").count() == 1200
