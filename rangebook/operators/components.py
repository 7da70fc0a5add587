"""Connected components by randomised contraction.

Every node merges into its lowest-hash neighbour. This shrinks any graph, including long chains,
by a constant factor using only aggregations and joins (Bögeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020). Once the remaining edges fit within the group limit,
a single task labels them, and the labels are propagated back through the contractions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebook.operators.kernels import label_components
from rangebook.operators.relational import skew_join
from rangebook.session import group_limit
from rangebook.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a representative node as ``component``."""
    limit = group_limit(edges.sparkSession)
    edges = materialize(edges.select("a", "b"))
    contractions = []
    while edges.count() > limit:
        node_to_leader = materialize(
            _min_hash_neighbours(edges, seed=len(contractions))
        )
        contractions.append(node_to_leader)
        edges = materialize(_contract_edges(edges, node_to_leader))
    labels = edges.coalesce(1).mapInArrow(
        label_components, "node bigint, component bigint"
    )
    for node_to_leader in reversed(contractions):
        leader_labels = materialize(labels).withColumnRenamed("node", "leader")
        labels = skew_join(node_to_leader, leader_labels, "leader", "left").selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return materialize(labels)


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its ``leader``: the lowest-hash node among itself and its neighbours."""
    leader_expr = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS leader"
    return (
        edges.selectExpr("explode(array(a, b)) AS node", leader_expr)
        .groupBy("node")
        .agg(F.expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader"))
    )


def _contract_edges(edges: DataFrame, node_to_leader: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = skew_join(
            edges, node_to_leader.toDF(endpoint, f"new_{endpoint}"), endpoint
        )
    return (
        edges.where("new_a <> new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` label for ``node_col``. An isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    return skew_join(df, labels, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )
