"""Test product quantization against a brute-force k-means reference implementation."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rangebook.llm.balls import Balls, squared_norms
from rangebook.llm.queries import vector_code_report
from rangebook.llm.vector_codes import compress_vectors
from tests.llm.support import (
    EXTRA_COLUMNS,
    sha256_hex,
    collect_in_input_order,
    read_sample_rows,
)
from tests.support.settings import losing_executors
from tests.support.tables import collect_multiset


def find_nearest_centroids(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_quantization(
    vectors: list, parts=4, entries=256, rounds=4, scale=1024
) -> tuple:
    """Return codes, errors and codebooks. The vectors must be valid and sorted by id."""
    scaled_vectors = np.floor(
        np.array(vectors, np.float32).astype(float) * scale
    ).astype(np.int64)
    codebooks, subspace_results = [], []
    for points in np.split(scaled_vectors, parts, axis=1):
        codebook = points[:entries].copy()
        for _ in range(rounds):
            assignments, _ = find_nearest_centroids(points, codebook)
            for index in set(assignments):
                codebook[index] = (
                    points[assignments == index].sum(axis=0)
                    // (assignments == index).sum()
                )
        codebooks.append(codebook)
        subspace_results.append(find_nearest_centroids(points, codebook))
    codes, errors = zip(*subspace_results)
    return (
        [bytes(code) for code in zip(*codes)],
        sum(errors).tolist(),
        np.stack(codebooks),
    )


def reference_report(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = zip(*sorted(rows))
    codes, errors, codebooks = reference_quantization(vectors)
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    codebook_hash = sha256_hex(",".join(map(str, codebooks.ravel())))
    return [
        (i, c.hex(), e, error_by_label[k], codebook_hash)
        for i, c, e, k in zip(ids, codes, errors, labels)
    ]


def make_embeddings_df(spark, rows: list[tuple]):
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float32())),
        "number": pa.array(range(len(rows)), pa.int64()),
    }
    extra_names = (*EXTRA_COLUMNS, "row", "point", "codes", "CODE")
    extra_columns = {
        name: pa.array(["mine"] * len(rows), pa.string()) for name in extra_names
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


@settings(deadline=None, max_examples=150)
@given(st.integers(0, 2**32), st.sampled_from([2, 5, 1000, 10**8]), st.integers(1, 3))
def test_reassign_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    seed, spread, dim
):
    rng = np.random.default_rng(seed)
    points, old_centroids, new_centroids = (
        rng.integers(-spread, spread, (n, dim)) for n in (80, 12, 12)
    )
    assignments, errors = Balls.around(old_centroids).reassign(
        points, np.zeros(80, int)
    )
    assert np.array_equal(
        [assignments, errors], find_nearest_centroids(points, old_centroids)
    )
    max_errors = np.array(
        [errors[assignments == index].max(initial=0) for index in range(12)]
    )
    for centroids in (new_centroids, old_centroids + np.sign(new_centroids)):
        balls = Balls.around(old_centroids).moved_to(centroids, max_errors)
        assert np.array_equal(
            balls.reassign(points, assignments),
            find_nearest_centroids(points, centroids),
        )


def test_distance_bounds_prune_most_comparisons_in_clustered_data():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (100, 3))
    points = centroids[rng.integers(100, size=5000)] + rng.normal(
        0, 40, (5000, 3)
    ).astype(int)
    assignments, errors = find_nearest_centroids(points, centroids)
    max_errors = np.array(
        [errors[assignments == index].max(initial=0) for index in range(100)]
    )
    balls = Balls.around(centroids).moved_to(centroids + 1, max_errors)
    rings = balls.rings(squared_norms(points - balls.entries[assignments]), assignments)
    assert max(map(len, balls.neighbours)) < 10
    assert (rings == 0).mean() > 0.8 and 0 < rings.mean() < 0.5


def test_drops_invalid_vectors_and_encodes_edge_cases(spark):
    rng = np.random.default_rng(1)
    grid_rows = [(n, (rng.integers(-3, 3, 4) / 7).tolist()) for n in range(2, 200)]
    edge_cases = [
        (1, [0.5, 0, 0, 0]),
        (1, [-0.5, 0, 0, 0]),
        (1, [-0.5, 0, 0, 0]),
        (None, [0.0] * 4),
    ]
    invalid_vectors = [
        None,
        [],
        [1, None, 1, 1],
        [1, np.nan, 1, 1],
        [-np.inf] * 4,
        [1] * 3,
        [1] * 6,
    ]
    rows = [
        edge_cases[1],
        edge_cases[2],
        edge_cases[0],
        *grid_rows,
        edge_cases[3],
        *((0, vector) for vector in invalid_vectors),
    ]
    with losing_executors(spark, times=5):
        encoded_df, codebooks = compress_vectors(
            make_embeddings_df(spark, rows), parts=2, entries=9, rounds=3
        )
        actual = collect_in_input_order(
            encoded_df.withColumn("decoded", codebooks.decoded(F.col("code")))
        )
    valid_vectors = [vector for _, vector in rows[: -len(invalid_vectors)]]
    codes, errors, centroids = reference_quantization(
        valid_vectors, parts=2, entries=9, rounds=3
    )
    assert [(row["code"], row["error"]) for row in actual] == list(zip(codes, errors))
    assert np.array_equal(codebooks.entries, centroids)
    assert all(
        row[name] == "mine" for row in actual for name in ("row", "point", "codes")
    )
    for row in actual:
        residual = (
            np.floor(np.array(row["embedding"]) * 1024)
            - np.array(row["decoded"]) * 1024
        )
        assert (residual**2).sum() == row["error"]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(None, [2.0] * 4), (5, [-1.0] * 4)]]
)
def test_small_input_has_one_centroid_per_valid_row(spark, rows):
    encoded_df, codebooks = compress_vectors(make_embeddings_df(spark, rows), rounds=1)
    expected = [(b"\1" * 4, 0), (b"\0" * 4, 0)] if len(rows) == 2 else []
    assert [
        (row["code"], row["error"]) for row in collect_in_input_order(encoded_df)
    ] == expected
    assert codebooks.entries.shape[:2] == (4, len(expected))


def test_raises_when_component_is_too_large_for_exact_arithmetic(spark):
    with pytest.raises(Exception, match="use a smaller scale"):
        compress_vectors(make_embeddings_df(spark, [(1, [1e30, 0, 0, 0])]))


def test_report_matches_brute_force_reference(spark, samples):
    data_dir = str(samples / "sf0.1")
    rows = read_sample_rows(data_dir, "embeddings", "vec_id", "embedding", "label")
    assert collect_multiset(vector_code_report(spark, data_dir)) == collect_multiset(
        reference_report(rows)
    )


def test_report_aggregates_null_labels_as_one_group(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(n, rng.normal(size=8).tolist(), n % 3 or None) for n in range(400)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_multiset(
        vector_code_report(spark, str(tmp_path))
    ) == collect_multiset(reference_report(rows))
