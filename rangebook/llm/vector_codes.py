"""Product quantization: encode each subvector as one byte, using codebooks fitted to all vectors.

Components are first scaled to integers, so sums are order-independent and results are deterministic
across partitionings and retries. Each k-means iteration is one pass that uses ``Balls`` to search
from the previous assignment and writes the new one to disk. Only per-centroid sums are shuffled,
and only the codebooks are collected to the driver, regardless of cluster size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangebook.llm.arrays import from_lists, to_lists
from rangebook.llm.balls import Balls
from rangebook.llm.frames import pack_columns, stage_to_disk, unpack_columns
from rangebook.sources.filesystem import TemporaryFolder
from rangebook.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class Codebooks:
    """Integer ``entries`` indexed by (subspace, centroid, dimension), in units of 1 / ``scale``."""

    entries: np.ndarray
    scale: int

    def decoded(self, code: Column) -> Column:
        """Reconstruct a vector from its code. Return null for a null code."""
        n_parts = len(self.entries)

        @F.arrow_udf("array<double>")
        def look_up(codes: pa.Array) -> pa.Array:
            indices = np.frombuffer(b"".join(codes.drop_null().to_pylist()), np.uint8)
            subvectors = self.entries[np.arange(len(indices)) % n_parts, indices]
            lengths = np.asarray(codes.is_valid()) * n_parts * self.entries.shape[2]
            return to_lists(subvectors.ravel() / self.scale, lengths)

        return F.when(code.isNotNull(), look_up(code))


def compress_vectors(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> tuple[DataFrame, Codebooks]:
    """Fit codebooks to the ``embedding`` column, and add each row's ``code`` and ``error``.

    Each component x becomes floor(``scale`` * x), and each vector is split into ``parts``
    subvectors. Centroids are initialized from the vectors with the lowest ``vec_id``, with ties
    going to the lower vector and null ids last. Each iteration updates the centroid of every
    non-empty cluster to the floor of its mean. ``code`` holds the index of each subvector's nearest
    final centroid (the lower index on a tie), and ``error`` is the squared distance.

    Rows are dropped if their vector is null or empty, contains a null or non-finite value, cannot
    be split evenly, or does not have the most common length (the shorter on a tie). Duplicate rows
    are all counted and retained. With fewer rows than ``entries``, there is one centroid per row,
    so an empty table has none. A component too large for 64-bit distances raises an error.
    """
    if not 1 <= entries <= 256 or parts < 1:
        raise ValueError("A code has one or more parts, of 1 to 256 entries each")
    points = _to_integer_points(vectors, parts, scale)
    seeds = _initial_centroids(points, entries)
    seeds_by_subspace = seeds.reshape(
        len(seeds), parts, seeds.shape[1] // parts
    ).swapaxes(0, 1)
    codebooks = [Balls.around(centroids) for centroids in seeds_by_subspace]
    # Initially assign every subvector to centroid 0, whose ball is unbounded.
    points = points.withColumn("codes", F.lit([0] * parts))
    previous_folder = None
    for _ in range(rounds if len(seeds) else 0):
        folder = TemporaryFolder(
            vectors.sparkSession, new_scratch_path(vectors.sparkSession)
        )
        points = stage_to_disk(
            _assign_codes(points, codebooks), f"{folder.path}/points"
        )
        codebooks = _update_centroids(points, codebooks)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    hex_codes = F.transform("codes", lambda index: F.lpad(F.hex(index), 2, "0"))
    encoded = unpack_columns(
        _assign_codes(points, codebooks),
        vectors.columns,
        code=F.unhex(F.array_join(hex_codes, "")),
        error=F.aggregate("errors", F.lit(0).cast("long"), lambda acc, x: acc + x),
    )
    return encoded, Codebooks(
        np.stack([codebook.entries for codebook in codebooks]), scale
    )


def _to_integer_points(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """Return valid rows, packed by ``pack_columns``, with ``vec_id`` and an integer ``point``."""
    components = F.col("embedding").cast("array<double>")
    length = F.size("embedding")
    all_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    valid_vectors = vectors.where(all_finite & (length > 0) & (length % parts == 0))
    (dimension,) = valid_vectors.agg(
        F.coalesce(F.mode(length, deterministic=True), F.lit(parts))
    ).first()
    limit = isqrt((2**63 - 1) // (16 * dimension))
    overflow_error = F.raise_error(
        f"A component exceeds {limit / scale:g}; use a smaller scale"
    )

    def scale_component(x: Column) -> Column:
        return F.when(F.abs(x * scale) < limit, F.floor(x * scale)).otherwise(
            overflow_error
        )

    point = F.transform(components, scale_component).alias("point")
    return valid_vectors.where(length == dimension).select(
        pack_columns(vectors.columns), "vec_id", point
    )


def _initial_centroids(points: DataFrame, entries: int) -> np.ndarray:
    """Return the lowest-id points. Ids are queried first, so most partitions send no vectors."""
    ids = points.select("vec_id").orderBy(F.asc_nulls_last("vec_id")).limit(entries)
    n_ids, max_id = ids.agg(F.count("vec_id"), F.max("vec_id")).first()
    candidates = points.where(F.col("vec_id") <= max_id) if n_ids == entries else points
    sort_keys = candidates.select(
        F.struct(F.isnull("vec_id"), "vec_id", "point").alias("seed")
    )
    sorted_points = F.sort_array(F.collect_list("seed"))["point"]
    (seeds,) = sort_keys.orderBy("seed").limit(entries).agg(sorted_points).first()
    return np.array(seeds, np.int64) if seeds else np.empty((0, 0), np.int64)


def _assign_codes(points: DataFrame, codebooks: list[Balls]) -> DataFrame:
    """Assign each subvector to its nearest centroid, returning new ``codes`` and ``errors``."""
    n_parts = len(codebooks)

    @F.arrow_udf("codes array<int>, errors array<long>")
    def find_nearest(point: pa.Array, codes: pa.Array) -> pa.Array:
        subvectors = _split_subvectors(point, n_parts)
        previous_codes = _split_subvectors(codes, n_parts)[..., 0]
        nearest, errors = zip(
            *map(Balls.reassign, codebooks, subvectors, previous_codes)
        )
        results = np.column_stack(nearest).astype(np.int32), np.column_stack(errors)
        lists = [
            to_lists(values.ravel(), np.full(len(point), n_parts)) for values in results
        ]
        return pa.StructArray.from_arrays(lists, ["codes", "errors"])

    assigned = points.select(
        "row", "point", find_nearest("point", "codes").alias("found")
    )
    return assigned.select("row", "point", "found.*")


def _update_centroids(points: DataFrame, codebooks: list[Balls]) -> list[Balls]:
    """Update each non-empty cluster's centroid to the floor of the mean of its subvectors."""
    n_parts, (n_centroids, sub_dim) = len(codebooks), codebooks[0].entries.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, partial_max_errors = np.zeros((2, n_parts * n_centroids), np.int64)
        sums = np.zeros(len(counts) * sub_dim, np.int64)
        for batch in batches:
            point, codes, errors = (from_lists(column)[0] for column in batch.columns)
            cluster_ids = codes + np.arange(len(codes)) % n_parts * n_centroids
            np.add.at(counts, cluster_ids, 1)
            np.maximum.at(partial_max_errors, cluster_ids, errors)
            np.add.at(
                sums,
                np.add.outer(cluster_ids * sub_dim, np.arange(sub_dim)).ravel(),
                point,
            )
        flat_idx = np.flatnonzero(np.repeat(counts, sub_dim))
        stats = [
            flat_idx,
            sums[flat_idx],
            counts[flat_idx // sub_dim],
            partial_max_errors[flat_idx // sub_dim],
        ]
        yield pa.record_batch(stats, ["cell", "total", "members", "worst"])

    partial_stats = points.select("point", "codes", "errors").mapInArrow(
        aggregate_partition, "cell long, total long, members long, worst long"
    )
    global_stats = partial_stats.groupBy("cell").agg(
        F.sum(F.col("total").cast("decimal(28,0)")), F.sum("members"), F.max("worst")
    )
    centroids = np.stack([codebook.entries for codebook in codebooks])
    max_errors = np.zeros((n_parts, n_centroids))
    for flat_idx, total, count, max_error in global_stats.collect():
        centroids.flat[flat_idx], max_errors.flat[flat_idx // sub_dim] = (
            int(total) // count,
            max_error,
        )
    return list(map(Balls.moved_to, codebooks, centroids, max_errors))


def _split_subvectors(lists: pa.Array, n_parts: int) -> np.ndarray:
    """Reshape equal-length lists into an array indexed by (subspace, row, dimension)."""
    return from_lists(lists)[0].reshape(len(lists), n_parts, -1).swapaxes(0, 1)
