"""Near-duplicate detection with bottom-k MinHash sketches.

Texts with identical shingle sets collapse into one *node*. Sketch values form an inverted index,
and nodes that share a posting list are candidate pairs. Pairs are prefiltered on the similarity
estimated from the sketch of their union, then verified with the exact Jaccard similarity of their
word shingles.

Posting lists are never truncated or expanded into all pairs:

1. Similar sketches share most values, so a node is only indexed under its rarest ones (prefix
   filtering). This keeps it out of boilerplate posting lists, unless it is mostly boilerplate.
2. Each member of a list is compared with a pivot, the most representative member. This connects a
   cluster of near-duplicates with one comparison each. A list is resolved once all its members are
   connected.
3. Nodes in unresolved lists are sketched again with all their values. The same filter is then exact
   and much more selective (Xiao, Wang, Lin and Yu, WWW 2008).
4. Pairs that pass it and are not yet connected are compared in blocks using those sketches; see
   ``tiles``. No edge between two components is lost, and texts are only fetched for such edges.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangebook.llm.frames import (
    DOC_KEY_COLUMNS,
    join_results,
    document_key,
    transform_preserving_columns,
    keyed,
    stage_to_disk,
    sanitized_text,
)
from rangebook.llm.sketches import SimilarityConfig, filter_similar_pairs, with_sketch
from rangebook.llm.tiles import find_cross_group_edges
from rangebook.operators.components import with_component
from rangebook.operators.relational import skew_join

# Run more pivot rounds while unresolved lists need more than this many comparisons per member.
_COMPARISONS_PER_MEMBER = 256


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents into connected components of similar texts.

    Adds ``n_shingles``; ``component_id``, the lowest ``doc_id`` in the cluster; and ``kept``,
    whether the row has that id. There are no false positive edges, and a true edge is missed with
    probability ``likeness.miss_chance``. Null texts and texts with no words never match. Duplicate
    rows get the same result. A null id sorts last, so it is only kept if its cluster has no other.
    """
    results = _cluster_documents(docs, likeness).select(
        *DOC_KEY_COLUMNS,
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("first.doc") == F.col("doc")).alias("kept"),
    )
    return join_results(docs, results)


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` cluster: the one with the lowest id.

    Ties are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    canonical_keys = (
        _cluster_documents(docs, likeness)
        .where("first.doc = doc AND first.digest = digest")
        .select(DOC_KEY_COLUMNS)
    )
    return transform_preserving_columns(
        docs,
        lambda rows: rows.withColumns(document_key())
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(canonical_keys, DOC_KEY_COLUMNS, "left_semi"),
    )


def _cluster_documents(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the shingle set ``size`` and the cluster's ``first`` document per document key."""
    texts = keyed(docs, doc_id=F.col("doc_id"), text=sanitized_text())
    members = _members(texts, likeness)
    nodes = members.where("sketch IS NOT NULL")
    clustered = stage_to_disk(
        with_component(
            members.drop("sketch"),
            "node",
            _find_similarity_edges(nodes, texts, likeness),
        )
    )
    canonical_docs = clustered.groupBy("component").agg(
        F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
    )
    return skew_join(clustered.distinct(), canonical_docs, "component")


def _members(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Assign each row the ``node`` of its shingle set. One row per node keeps its ``sketch``."""
    sketched = with_sketch(texts, likeness.shingle_words, likeness.sketch_size)
    fallback_digest = F.concat_ws(" ", *DOC_KEY_COLUMNS).cast("binary")
    rows = stage_to_disk(
        sketched.withColumn("row", F.monotonically_increasing_id())
    ).withColumn(
        "set_digest",
        F.when(F.col("size") > 0, F.col("set_digest")).otherwise(fallback_digest),
    )
    nodes = rows.groupBy("set_digest").agg(F.min("row").alias("node"))
    return stage_to_disk(
        skew_join(rows, nodes, "set_digest").selectExpr(
            *DOC_KEY_COLUMNS,
            "doc_id",
            "node",
            "size",
            "if(row = node, sketch, NULL) AS sketch",
        )
    )


def _find_similarity_edges(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return enough verified edges ``(a, b)`` to connect all similar nodes."""
    percent = likeness.percent
    max_unmatched = F.least(
        F.expr(f"size * {100 - percent} div {percent}"),
        F.lit(likeness.sketch_size - likeness.min_agreement),
    )
    postings = stage_to_disk(_build_inverted_index(nodes, max_unmatched))
    pairs = stage_to_disk(_pair_with_pivots(postings, F.struct("lone", "node")))
    paired_nodes = skew_join(
        nodes, pairs.selectExpr("explode(array(a, b)) AS node").distinct(), "node"
    )
    candidates = stage_to_disk(
        skew_join(
            texts.drop("doc_id"), paired_nodes.drop("doc_id"), DOC_KEY_COLUMNS
        ).dropDuplicates(["node"])
    )
    links = _verified(pairs, candidates, likeness)

    labelled = with_component(postings, "node", links)
    is_unresolved = F.expr("count(*) > 2 AND min(component) < max(component)")
    unresolved_values = (
        labelled.groupBy("value").agg(is_unresolved.alias("open")).where("open")
    )
    unresolved_nodes = (
        skew_join(postings, unresolved_values, "value").select("node").distinct()
    )
    return _add_missing_edges(
        links, stage_to_disk(skew_join(candidates, unresolved_nodes, "node")), likeness
    )


def _add_missing_edges(
    links: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Extend ``links`` to connect all similar ``candidates``, using their full shingle sets."""
    percent = likeness.percent
    full_sketches = stage_to_disk(
        with_sketch(candidates.select("node", "text"), likeness.shingle_words, None)
    )
    # The smaller of two similar sets has fewer unmatched values, so their rarest shared value falls
    # in a shorter prefix, flagged as ``host``. Only pairs with such an entry need to be compared.
    postings = stage_to_disk(
        _build_inverted_index(
            full_sketches, F.expr(f"size * {100 - percent} div 100")
        ).withColumn(
            "host", F.expr(f"rank <= size * {100 - percent} div {100 + percent}")
        )
    )
    prev_comparisons = float("inf")
    for seed in count():
        unresolved = stage_to_disk(_find_unresolved_lists(postings, links))
        n_members, n_comparisons = unresolved.agg(
            F.count("*"), F.sum("comparisons")
        ).first()
        if not n_members:
            return links
        if (
            n_comparisons <= _COMPARISONS_PER_MEMBER * n_members
            or n_comparisons > 0.9 * prev_comparisons
        ):
            pairs = find_cross_group_edges(unresolved, full_sketches, percent)
            return links.union(_verified(pairs, candidates, likeness))
        pairs = _pair_with_pivots(
            unresolved, F.struct(~F.col("host"), F.xxhash64(F.lit(seed), "node"))
        )
        likely_pairs = _filter_similar_sketches(pairs, full_sketches, percent)
        links = links.union(_verified(likely_pairs, candidates, likeness))
        prev_comparisons = n_comparisons


def _build_inverted_index(nodes: DataFrame, max_unmatched: Column) -> DataFrame:
    """Index each node under the rarest values in its sketch, with their zero-based ``rank``.

    If at most ``max_unmatched`` of its values are missing from a similar sketch, a prefix of
    ``max_unmatched + 1`` values contains their rarest shared value. Values unique to the node,
    counted in ``lone``, need no posting list.
    """
    entries = nodes.select("node", F.explode("sketch").alias("value"))
    shared_values = entries.groupBy("value").count().where("count > 1")
    values_by_frequency = F.sort_array(F.collect_list(F.struct("count", "value")))[
        "value"
    ]
    node_values = (
        skew_join(entries, shared_values, "value")
        .groupBy("node")
        .agg(values_by_frequency.alias("values"))
    )
    limits = nodes.select(
        "node", "size", F.size("sketch").alias("kept"), max_unmatched.alias("most")
    )
    prefix = F.slice("values", 1, (F.col("most") + 1 - F.col("lone")).cast("int"))
    return (
        node_values.join(limits, "node")
        .withColumn("lone", F.col("kept") - F.size("values"))
        .where("lone <= most")
        .select("node", "size", "lone", F.posexplode(prefix).alias("rank", "value"))
        .withColumn("rank", F.col("rank") + F.col("lone"))
    )


def _pair_with_pivots(postings: DataFrame, pivot_order: Column) -> DataFrame:
    """Pair each member of a posting list with its pivot, the first member by ``pivot_order``."""
    pivots = postings.groupBy("value").agg(F.min_by("node", pivot_order).alias("pivot"))
    return _distinct_pairs(
        skew_join(postings, pivots, "value").where("node <> pivot"), "node", "pivot"
    )


def _find_unresolved_lists(postings: DataFrame, links: DataFrame) -> DataFrame:
    """Return posting lists that span multiple components, with ``comparisons`` per member.

    Members of a list's largest component initiate no comparisons; the others probe against them.
    """
    labelled = with_component(postings, "node", links)
    list_stats = (
        labelled.groupBy("value", "component")
        .agg(F.count("*").alias("members"), F.count_if("host").alias("hosts"))
        .groupBy("value")
        .agg(
            F.count("*").alias("groups"),
            F.max(F.struct("members", "component"))["component"].alias("largest"),
            F.sum("members").alias("members"),
            F.sum("hosts").alias("hosts"),
        )
        .where("groups > 1 AND hosts > 0")
    )
    comparisons_expr = (
        "CASE WHEN component = largest THEN 0 WHEN host THEN members ELSE hosts END"
    )
    return skew_join(labelled, list_stats, "value").selectExpr(
        *labelled.columns, f"{comparisons_expr} AS comparisons"
    )


def _distinct_pairs(rows: DataFrame, *ends: str) -> DataFrame:
    return rows.select(
        F.least(*ends).alias("a"), F.greatest(*ends).alias("b")
    ).distinct()


def _filter_similar_sketches(
    pairs: DataFrame, full_sketches: DataFrame, percent: int
) -> DataFrame:
    """Keep the pairs whose full sketches meet the Jaccard similarity threshold."""
    overlap = "bigint(size(array_intersect(a_set, b_set)))"
    meets_threshold = f"{overlap} * {100 + percent} >= (bigint(size(a_set)) + size(b_set)) * {percent}"
    return (
        _join_pair_attributes(pairs, full_sketches, "set", F.col("sketch"))
        .where(meets_threshold)
        .select("a", "b")
    )


def _verified(
    pairs: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Prefilter pairs on their sketch estimate, then verify them with the exact similarity."""
    sketched = _join_pair_attributes(
        pairs, candidates, "set", F.struct("size", "sketch")
    )
    likely_pairs = sketched.where(
        likeness.may_be_alike(F.col("a_set"), F.col("b_set"))
    ).select("a", "b")
    return stage_to_disk(
        filter_similar_pairs(
            _join_pair_attributes(likely_pairs, candidates, "text", F.col("text")),
            likeness,
        )
    )


def _join_pair_attributes(
    pairs: DataFrame, nodes: DataFrame, name: str, value: Column
) -> DataFrame:
    for side in ("a", "b"):
        pairs = skew_join(
            pairs, nodes.select("node", value).toDF(side, f"{side}_{name}"), side
        )
    return pairs
