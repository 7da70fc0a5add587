"""Listings of scenarios, VMs and vulnerabilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Source, open_database
from rangebook.functions.periods import whole_seconds
from rangebook.operators.grading import scenario_budgets


def scenarios_at_level(
    spark: SparkSession, source: Source, level: str = "advanced"
) -> DataFrame:
    """Return scenarios whose difficulty exactly matches ``level``."""
    scenarios = open_database(spark, source).table(
        "attack_scenarios", F.col("level") == level
    )
    return scenarios.selectExpr(
        "id AS attack_scenario_id", "type", "description", "instructor_id"
    )


def budgets_in_seconds(spark: SparkSession, source: Source) -> DataFrame:
    """Return each scenario's time budget in seconds, or null if unparseable or over a day."""
    seconds = whole_seconds(F.col("budget")).alias("budget_seconds")
    return scenario_budgets(open_database(spark, source)).select(
        "attack_scenario_id", seconds
    )


def scenario_vulnerabilities(spark: SparkSession, source: Source) -> DataFrame:
    """Join each scenario to the catalogued CVEs that it uses."""
    db = open_database(spark, source)
    return (
        db["attack_scenario_cves"]
        .toDF("attack_scenario_id", "cve_id")
        .join(
            db.keyed("attack_scenarios", "attack_scenario_id", "type"),
            "attack_scenario_id",
        )
        .join(db.keyed("cves", "cve_id", "reference", "name"), "cve_id")
        .select("attack_scenario_id", "type", "cve_id", "reference", "name")
    )


def machine_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each VM in a known lab, with that lab's room code."""
    db = open_database(spark, source)
    labs = db.keyed("laboratories", "lab_id", "reference AS room")
    vm_locations = db.keyed("vms", "vm_id", "ip", "lab_id").join(labs, "lab_id")
    return vm_locations.select("vm_id", "ip", "lab_id", "room")


def labs_by_machines(spark: SparkSession, source: Source) -> DataFrame:
    """Return labs with at least one VM, sorted by descending VM count."""
    by_lab = machine_locations(spark, source).groupBy("lab_id", "room")
    return by_lab.agg(F.expr("count(*) AS machines")).orderBy(
        F.desc("machines"), "lab_id"
    )
