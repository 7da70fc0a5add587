"""Shared utilities for text classifiers: bounded training samples and a small convex solver."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rangebook.llm import arrays
from rangebook.llm.frames import stage_to_disk, sanitized_text
from rangebook.operators.relational import skew_join


def sample_training_docs(
    docs: DataFrame, labels: DataFrame, label: Column, max_rows: int, max_chars: int
) -> DataFrame:
    """Sample at most ``max_rows`` labeled documents totaling at most ``max_chars`` characters.

    Returns ``doc_id``, ``text`` and ``label``. Whole documents are selected in order of id hash, so
    the sample does not depend on partitioning. Null ids and labels are dropped. Ids are
    deduplicated, keeping the lowest label and the first text in code point order.
    """
    unique_labels = (
        labels.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            label.cast("int").alias("label"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )
    id_hash = F.xxhash64("doc_id")
    matched = skew_join(
        unique_labels, texts.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    selected = F.broadcast(matched.orderBy(id_hash).limit(max_rows))
    sample = stage_to_disk(
        texts.join(selected, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    ).where(F.length("text") <= max_chars)
    sizes = sample.select(
        id_hash.alias("draw"), F.length("text").alias("size")
    ).toArrow()
    hashes, lengths = (np.asarray(column) for column in sizes.sort_by("draw").columns)
    over_budget = hashes[np.cumsum(lengths) > max_chars]
    return sample.where(id_hash < int(over_budget[0])) if len(over_budget) else sample


def sample_by_hash(df: DataFrame, count: int, *key_cols: str) -> list[Row]:
    """Collect the ``count`` rows with the lowest hash of ``key_cols``.

    Rows whose hash is almost certainly too high are filtered out first. Otherwise every partition
    would send its own top ``count`` rows to the driver.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / 2.0**53
    return (
        df.where(key_hash < (2 * count + 100) / max(df.count(), 1))
        .orderBy(key_hash)
        .take(count)
    )


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def transposed_times(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * errors[self.row], self.shape[1])

    def to_arrow(self) -> pa.StructArray:
        """Return each row's column indices and values as lists. Entries must be sorted by row."""
        counts = np.bincount(self.row, minlength=self.shape[0])
        fields = self.column.astype(np.int32), self.value.astype(np.float32)
        lists = [arrays.to_lists(field, counts) for field in fields]
        return pa.StructArray.from_arrays(lists, ["column", "value"])


Featurizer = Callable[[pa.Array], SparseMatrix]


def collect_features(
    sample: DataFrame, featurize: Featurizer, n_columns: int
) -> tuple[SparseMatrix, np.ndarray]:
    """Featurize ``sample_training_docs`` output on executors, then collect features and labels."""

    @F.arrow_udf("column array<int>, value array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [featurize(chunk).to_arrow() for chunk in _slice_texts(texts)]
        )

    features_df = sample.select(
        "doc_id", "label", extract_features("text").alias("features")
    )
    table = (
        features_df.select("doc_id", "label", "features.*").toArrow().sort_by("doc_id")
    )
    (column, counts), (value, _) = map(
        arrays.from_lists, (table["column"], table["value"])
    )
    matrix = SparseMatrix(
        arrays.parent_indices(counts), column, value, (len(table), n_columns)
    )
    return matrix, np.asarray(table["label"])


def linear_score(text: Column, featurize: Featurizer, weights: np.ndarray) -> Column:
    """Return the dot product of each text's feature vector and ``weights``."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [featurize(chunk).times(weights) for chunk in _slice_texts(texts)]
        return pa.array(np.concatenate(scores), pa.float64())

    # Mark the UDF as nondeterministic so a filter on the score does not evaluate it twice.
    return score.asNondeterministic()(text)


def _slice_texts(texts: pa.Array) -> list[pa.Array]:
    return [
        chunk["text"]
        for chunk in arrays.slice_batches([pa.record_batch({"text": texts})])
    ]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    penalty: float,
    sample_weight: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression on targets in [0, 1]; return weights and intercept.

    The intercept is weakly regularized so that it stays finite when a class is missing.
    """
    penalties = np.append(np.full(features.shape[1], penalty), 0.01)

    def loss(theta: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(theta[:-1]) + theta[-1]
        errors = sample_weight * (sigmoid(logits) - targets)
        log_loss = np.sum(sample_weight * (np.logaddexp(0, logits) - targets * logits))
        value = log_loss + penalties @ theta**2 / 2
        return (
            value,
            np.append(features.transposed_times(errors), errors.sum())
            + penalties * theta,
        )

    theta = minimize(loss, np.zeros(len(penalties)))
    return theta[:-1], float(theta[-1])


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 100,
) -> np.ndarray:
    """Minimize a smooth function with L-BFGS. ``loss`` must return its value and gradient."""
    x, (value, gradient) = x0, loss(x0)
    history = deque(maxlen=8)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            new_value, new_gradient = loss(x + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        grad_delta = new_gradient - gradient
        improvement = value - new_value
        if step @ grad_delta > 1e-12:
            history.append((step, grad_delta, 1 / (step @ grad_delta)))
        x = x + step
        value = new_value
        gradient = new_gradient
        if improvement <= 1e-7 * max(abs(value), 1):
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta, rho in reversed(history):
        alphas.append(rho * (step @ direction))
        direction -= alphas[-1] * grad_delta
    _, grad_delta, rho = history[-1]
    direction /= rho * (grad_delta @ grad_delta)
    for (step, grad_delta, rho), alpha in zip(history, reversed(alphas)):
        direction += (alpha - rho * (grad_delta @ direction)) * step
    return direction
