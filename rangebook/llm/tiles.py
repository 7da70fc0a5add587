"""Compare the members of large posting lists block by block, without materializing every pair.

Thousands of pages built from one template can share posting lists without being near-duplicates,
so neither pivots nor rare values separate them. These nodes are grouped into bounded-size blocks.
A *tile* is a pair of blocks. A node's sketch is shuffled once to each tile in which it has a
candidate match. Each tile's task counts all overlaps in one batch and returns only the edges that
connect different components.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebook.llm import arrays
from rangebook.llm.frames import stage_to_disk
from rangebook.llm.numbering import with_row_index
from rangebook.operators.relational import fan_out_join, skew_join

# Maximum nodes and values per block. A single oversized node may exceed the value limit.
BLOCK_NODES = 512
_BLOCK_VALUES = 1 << 19

# Values are processed in batches. Those shared by many pairs are counted by matrix multiplication.
_VALUES_PER_STEP = 4096
_DENSE_PAIR_THRESHOLD = 256


def find_cross_group_edges(
    postings: DataFrame, sketches: DataFrame, percent: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect all similar nodes sharing a posting list.

    A pair is a candidate if at least one of its nodes is a ``host`` in that list. ``postings`` has
    each member's ``value``, ``rank``, ``host``, ``node``, ``size`` and ``component``. ``sketches``
    has every value of each node. Nodes already in the same component get no new edges.
    """
    blocks = stage_to_disk(_assign_blocks(postings))
    tile_assignments = _assign_tiles(
        skew_join(postings, blocks.select("node", "block"), "node"), percent
    )
    node_sketches = skew_join(blocks, sketches.select("node", "sketch"), "node")

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, percent)

    tiles = skew_join(tile_assignments, node_sketches, "node").groupBy("low", "high")
    return tiles.applyInArrow(find_edges, "a long, b long")


def _assign_blocks(postings: DataFrame) -> DataFrame:
    """Assign each node a ``block``, tending to co-locate similar-sized nodes that share lists."""
    nodes = postings.groupBy(
        "node", "component", F.ceil(F.log2("size")).alias("scale")
    ).agg(F.min("value").alias("family"))
    capacity = f"greatest(least({_BLOCK_VALUES} div shiftleft(1L, int(scale)), {BLOCK_NODES}), 1)"
    indexed = with_row_index(nodes, "scale", "family", "component", "node")
    return indexed.selectExpr(
        "node", "component", f"(place div {capacity}) * 64 + scale AS block"
    )


def _assign_tiles(postings: DataFrame, percent: int) -> DataFrame:
    """Map each ``node`` to the tiles ``(low, high)`` that may contain a candidate match.

    A candidate must be in a different component, and both nodes must have enough values remaining
    from the posting list's value onward to reach the similarity threshold.
    """
    postings = postings.withColumn("left", F.col("size") - F.col("rank")).drop("rank")
    block_stats = postings.groupBy("value", F.col("block").alias("other")).agg(
        F.max("host").alias("any_host"),
        F.max("left").alias("most_left"),
        F.min("size").alias("least_size"),
        F.expr(
            "if(min(component) = max(component), min(component), NULL) AS only_component"
        ),
    )
    candidates = fan_out_join(postings, block_stats, ["value"]).where(
        "(host OR any_host) AND NOT component <=> only_component"
        f" AND least(`left`, most_left) * {100 + percent} >= (size + least_size) * {percent}"
    )
    tile_exprs = "least(block, other) AS low", "greatest(block, other) AS high"
    return candidates.selectExpr("node", *tile_exprs).distinct()


def _find_tile_edges(tile: pa.Table, percent: int) -> pa.Table:
    blocks = [
        tile.filter(pc.field("block") == pc.field(side)) for side in ("low", "high")
    ]
    size_sums = np.add.outer(
        *(np.asarray(pc.list_value_length(b["sketch"]), np.int64) for b in blocks)
    )
    is_similar = (
        count_overlaps(*(block["sketch"] for block in blocks)) * (100 + percent)
        >= size_sums * percent
    )
    endpoints = _spanning_edges(
        is_similar, *(np.asarray(block["component"]) for block in blocks)
    )
    return pa.table(
        [block["node"].take(rows) for block, rows in zip(blocks, endpoints)], ["a", "b"]
    )


def count_overlaps(first: pa.ChunkedArray, second: pa.ChunkedArray) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets in ``first`` and ``second``."""
    (first_values, rows), (second_values, columns) = _sort_by_value(
        first
    ), _sort_by_value(second)
    unique_values, row_counts = arrays.value_counts(first_values)
    row_starts = arrays.counts_to_offsets(row_counts)[:-1]
    col_starts = np.searchsorted(second_values, unique_values)
    col_counts = np.searchsorted(second_values, unique_values, "right") - col_starts
    shared = np.flatnonzero(col_counts)
    overlaps = np.zeros((len(first), len(second)), np.int64)
    for batch in np.split(
        shared, range(_VALUES_PER_STEP, len(shared), _VALUES_PER_STEP)
    ):
        is_frequent = row_counts[batch] * col_counts[batch] > _DENSE_PAIR_THRESHOLD
        frequent = batch[is_frequent]
        rare = batch[~is_frequent]
        first_incidence = _incidence_matrix(
            rows, row_starts[frequent], row_counts[frequent], len(first)
        )
        second_incidence = _incidence_matrix(
            columns, col_starts[frequent], col_counts[frequent], len(second)
        )
        overlaps += (first_incidence @ second_incidence.T).astype(np.int64)

        value_idx = np.repeat(rare, row_counts[rare])
        row_idx = np.repeat(
            rows[arrays.concat_ranges(row_starts[rare], row_counts[rare])],
            col_counts[value_idx],
        )
        col_idx = columns[
            arrays.concat_ranges(col_starts[value_idx], col_counts[value_idx])
        ]
        np.add.at(overlaps.ravel(), row_idx * len(second) + col_idx, 1)
    return overlaps


def _sort_by_value(sets: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return all values in ascending order, with the index of the set each belongs to."""
    values, counts = arrays.from_lists(sets)
    order = np.argsort(values)
    return values[order], arrays.parent_indices(counts)[order]


def _incidence_matrix(
    set_indices: np.ndarray, starts: np.ndarray, counts: np.ndarray, n_sets: int
):
    """Build a 0/1 membership matrix with a row per set and a column per ``set_indices`` range."""
    matrix = np.zeros((n_sets, len(starts)), np.float32)
    matrix[
        set_indices[arrays.concat_ranges(starts, counts)], arrays.parent_indices(counts)
    ] = 1
    return matrix


def _spanning_edges(
    is_similar: np.ndarray, row_components: np.ndarray, col_components: np.ndarray
) -> np.ndarray:
    """Return row and column indices of similar pairs that form a spanning forest of components."""
    edges = []
    row_components = row_components.copy()
    col_components = col_components.copy()
    for row in np.flatnonzero(is_similar.any(axis=1)):
        matches = np.flatnonzero(
            is_similar[row] & (col_components != row_components[row])
        )
        to_merge, first_indices = np.unique(col_components[matches], return_index=True)
        edges += [(row, column) for column in matches[first_indices]]
        for components in (row_components, col_components):
            components[np.isin(components, to_merge)] = row_components[row]
    return np.array(edges, np.int64).reshape(-1, 2).T
