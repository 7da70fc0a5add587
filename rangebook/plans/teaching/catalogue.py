"""Scenario catalogue counts and VM and CVE usage reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Database, Source, open_database
from rangebook.functions.text import is_one_of
from rangebook.model import LEVELS, SCENARIO_TYPES
from rangebook.operators.grading import graded_exercises, roll_up_totals, valid_grades
from rangebook.operators.relational import skew_join


def classified_scenarios(db: Database) -> DataFrame:
    """Return scenarios whose ``scenario_level`` and ``scenario_type`` are both allowed values."""
    is_valid = f"{is_one_of('level', LEVELS)} AND {is_one_of('type', SCENARIO_TYPES)}"
    return db.table("attack_scenarios", is_valid).selectExpr(
        "id AS attack_scenario_id", "level AS scenario_level", "type AS scenario_type"
    )


def cve_links(db: Database) -> DataFrame:
    """Return distinct (``attack_scenario_id``, ``cve_id``) pairs, excluding orphaned links."""
    links = _existing_scenario_links(db, "attack_scenario_cves", "cve_id")
    return skew_join(links, db.keyed("cves", "cve_id"), "cve_id")


def vm_links(db: Database) -> DataFrame:
    """Return distinct scenario-VM pairs with each VM's ``lab_id``, excluding orphaned links."""
    links = _existing_scenario_links(db, "attack_scenario_vms", "vm_id")
    return skew_join(links, db.keyed("vms", "vm_id", "lab_id"), "vm_id")


def _existing_scenario_links(
    db: Database, table_name: str, asset_column: str
) -> DataFrame:
    links = db[table_name].toDF("attack_scenario_id", asset_column)
    return skew_join(
        links, db.keyed("attack_scenarios", "attack_scenario_id"), "attack_scenario_id"
    )


def scenarios_by_type(spark: SparkSession, source: Source) -> DataFrame:
    """Count scenarios per valid type, omitting types with no scenarios."""
    db = open_database(spark, source)
    scenarios = db.table("attack_scenarios", is_one_of("type", SCENARIO_TYPES))
    return scenarios.groupBy("type").agg(F.expr("count(*) AS total"))


def scenarios_by_level(spark: SparkSession, source: Source) -> DataFrame:
    """Count scenarios per valid level, highest count first, omitting levels with no scenarios."""
    scenarios = open_database(spark, source).table(
        "attack_scenarios", is_one_of("level", LEVELS)
    )
    totals = scenarios.groupBy("level").agg(F.expr("count(*) AS total"))
    return totals.orderBy(F.desc("total"), "level")


def cve_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the grades given on each CVE's scenarios, highest count first.

    Grades are pre-aggregated per scenario to avoid fan-out in the join with the link table.
    """
    db = open_database(spark, source)
    per_scenario = roll_up_totals(
        graded_exercises(db, valid_grades(db)), "attack_scenario_id"
    )
    links = _existing_scenario_links(db, "attack_scenario_cves", "id")
    return (
        skew_join(links, per_scenario, "attack_scenario_id")
        .groupBy("id")
        .agg(F.expr("sum(grades) AS times_used"))
        .join(db["cves"], "id")
        .orderBy(F.desc("times_used"), "id")
        .select("reference", "name", "times_used")
    )


def vm_scenario_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the scenarios that use each VM, highest count first."""
    db = open_database(spark, source)
    return (
        _existing_scenario_links(db, "attack_scenario_vms", "id")
        .groupBy("id")
        .agg(F.expr("count(*) AS scenarios"))
        .join(db["vms"], "id")
        .orderBy(F.desc("scenarios"), "id")
        .select("ip", "scenarios")
    )
