"""Clustering of student groups by their relative performance in each scenario category."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.database import Database, Source, open_database
from rangebook.functions.text import is_one_of
from rangebook.model import SCENARIO_TYPES
from rangebook.operators.grading import HAS_FINAL_GRADE, graded_exercises, valid_grades
from rangebook.operators.relational import skew_join
from rangebook.sources.scratch import materialize


def group_profiles(db: Database) -> DataFrame:
    """Return each graded group's category means minus its overall mean, one column per category.

    A category in which the group has no final grade gets 0.
    """
    scenarios = db.table("attack_scenarios", is_one_of("type", SCENARIO_TYPES))
    categories = scenarios.selectExpr("id AS attack_scenario_id", "type")
    graded = graded_exercises(db, valid_grades(db, HAS_FINAL_GRADE))

    def build_relative_score_sql(category: str) -> str:
        category_filter = f"FILTER (WHERE type = '{category}')"
        mean_diff = f"sum(cents) {category_filter} / sum(finals) {category_filter} - sum(cents) / sum(finals)"
        return f"coalesce({mean_diff}, 0) / 100 AS {category}"

    return (
        skew_join(graded, categories, "attack_scenario_id")
        .groupBy("group_id")
        .agg(
            F.expr("sum(finals) AS grade_count"),
            *(F.expr(build_relative_score_sql(c)) for c in SCENARIO_TYPES),
        )
        .join(db.keyed("student_groups", "group_id"), "group_id")
    )


def cluster_group_profiles(
    spark: SparkSession, source: Source, clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster graded groups by running k-means on their ``group_profiles``, with k = ``clusters``.

    ``distance`` is the Euclidean distance from a group's profile to its cluster's mean profile.
    """
    profiles = materialize(group_profiles(open_database(spark, source)))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*SCENARIO_TYPES))
    )
    if profiles.isEmpty():
        clustered = features_df.withColumn("cluster", F.lit(0))
    else:
        k_means = KMeans(
            k=clusters, seed=seed, maxIter=30, tol=0.005, predictionCol="cluster"
        )
        clustered = k_means.fit(features_df).transform(features_df)
    centroids = clustered.groupBy("cluster").agg(
        *(F.avg(category).alias(f"mean_{category}") for category in SCENARIO_TYPES)
    )
    squared_distance = " + ".join(
        f"pow({category} - mean_{category}, 2)" for category in SCENARIO_TYPES
    )
    return clustered.join(F.broadcast(centroids), "cluster").selectExpr(
        "group_id", "grade_count", "cluster", f"sqrt({squared_distance}) AS distance"
    )
