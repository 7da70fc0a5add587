"""Reports on virtual machine load and VM sharing between scenarios."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Source, open_database
from rangebook.functions.periods import (
    IS_VALID_PERIOD,
    length,
    month_start,
    whole_seconds,
)
from rangebook.operators.components import with_component
from rangebook.operators.intervals import compute_occupancy
from rangebook.operators.relational import skew_join
from rangebook.plans.teaching.catalogue import vm_links
from rangebook.sources.scratch import materialize


def vm_peak_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return each VM's peak exercise concurrency, when it first occurred, and total shared time."""
    db = open_database(spark, source)
    exercises = materialize(
        db.table("exercises", f"{IS_VALID_PERIOD} AND vm_id IS NOT NULL").select(
            "vm_id", "start_time", "end_time"
        )
    )
    exercise_counts = exercises.groupBy("vm_id").agg(
        F.expr("count(*) AS exercise_count")
    )
    load_stats = (
        compute_occupancy(exercises, ["vm_id"], {"running": "true"})
        .groupBy("vm_id", "running")
        .agg(F.expr("min(start_time) AS first_at"), F.sum(length()).alias("time"))
        .groupBy("vm_id")
        .agg(
            F.expr("max(running) AS peak"),
            F.expr("max_by(first_at, running) AS peak_at"),
            whole_seconds(F.expr("sum(if(running > 1, time, NULL))")).alias(
                "shared_seconds"
            ),
        )
    )
    return (
        db.keyed("vms", "vm_id")
        .join(exercise_counts, "vm_id")
        .join(load_stats, "vm_id")
        .fillna(0)
    )


def vm_sharing_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster scenarios that share VMs, directly or transitively.

    A cluster is identified by its lowest scenario id. Each VM's scenarios are connected to the one
    with the lowest id rather than pairwise, so there are no more edges than scenario-VM links.
    """
    db = open_database(spark, source)
    scenario_key = "attack_scenario_id"
    links = materialize(vm_links(db))
    min_scenario_per_vm = links.groupBy("vm_id").agg(
        F.expr(f"min({scenario_key}) AS b")
    )
    edges = skew_join(
        links.withColumnRenamed(scenario_key, "a"), min_scenario_per_vm, "vm_id"
    ).where("a <> b")
    vm_counts = min_scenario_per_vm.groupBy(F.expr(f"b AS {scenario_key}")).agg(
        F.expr("count(*) AS vms")
    )
    components = with_component(
        db.keyed("attack_scenarios", scenario_key), scenario_key, edges
    )
    clusters = (
        components.join(vm_counts, scenario_key, "left")
        .groupBy("component")
        .agg(
            F.expr(f"min({scenario_key}) AS cluster_id"),
            F.expr("count(*) AS scenario_count"),
            F.expr("coalesce(sum(vms), 0) AS vm_count"),
        )
    )
    return skew_join(components, clusters, "component").drop("component")


def approx_busiest_vms(
    spark: SparkSession, source: Source, share: float = 0.005
) -> DataFrame:
    """Return the VMs that run at least ``share`` of a month's exercises, with estimated counts.

    Uses a frequent-items sketch per month instead of exact counts per VM. Its error is under a tenth
    of ``share``, so every VM reaching that share is included, and none below half of it.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("The share must lie between 0.0001 and 1")
    is_complete = "vm_id IS NOT NULL AND start_time IS NOT NULL"
    top_k = ceil(2 / share)
    max_items_tracked = ceil(40 / share)
    return (
        open_database(spark, source)
        .table("exercises", is_complete)
        .groupBy(month_start("start_time").alias("month_start"))
        .agg(
            F.expr("count(*) AS month_exercises"),
            F.expr(f"approx_top_k(vm_id, {top_k}, {max_items_tracked}) AS busiest"),
        )
        .selectExpr("*", "inline(busiest) AS (vm_id, exercise_estimate)")
        .where(f"exercise_estimate >= month_exercises * {0.75 * share}")
        .select("month_start", "vm_id", "month_exercises", "exercise_estimate")
    )
