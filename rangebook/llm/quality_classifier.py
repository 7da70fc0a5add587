"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

A single weight vector over hashed features scores each text, and ordered thresholds map the score
to grades: P(grade >= k) = sigmoid(score - threshold k) (McCullagh, "Regression Models for
Ordinal Data", 1980). Unlike separate classifiers per grade, these probabilities are monotonic in k.

The features are words, word shapes and word shape bigrams. Scoring is a single pass without a
shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangebook.llm import arrays
from rangebook.llm.frames import transform_preserving_columns, sanitized_text
from rangebook.llm.learning import (
    SparseMatrix,
    collect_features,
    linear_score,
    minimize,
    sigmoid,
    sample_training_docs,
)

N_BUCKETS = 1 << 17

# Character classes that make up a word shape. All other ASCII symbols share one extra class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,:;'\"()-",
    "!?",
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model with ascending ``grades`` and the score ``thresholds`` between them."""

    weights: np.ndarray
    grades: list[int]
    thresholds: list[float]


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 5_000,
    max_chars: int = 20_000_000,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit a model on ``ratings``, which has ``doc_id`` and an integer ``grade`` (higher is better).

    ``max_rows`` and ``max_chars`` limit the sample drawn by ``sample_training_docs``. The model's
    scale consists of the grades present in that sample; there may be any number of them.
    """
    sample = sample_training_docs(docs, ratings, F.col("grade"), max_rows, max_chars)
    features, labels = collect_features(sample, hashed_features, N_BUCKETS)
    grades, levels = np.unique(labels, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(np.zeros(N_BUCKETS), grades.tolist(), [])
    weights, thresholds = fit_cumulative_logit(features, levels, penalty)
    return QualityModel(weights, grades.tolist(), thresholds.tolist())


def score_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``quality_score``, ``expected_grade``, ``tail_probability`` and ``selected``.

    The tail probability is P(grade >= ``min_grade``), and a document is selected if it is at least
    ``min_probability``. An empty or null text has no features and scores 0. A model trained on a
    single grade predicts it with probability 1. A model trained on no grades returns a null
    expected grade and selects every document.
    """

    def probability_above(threshold: float) -> Column:
        return 1 / (1 + F.exp(threshold - F.col("quality_score")))

    tail_probs = [F.lit(1.0), *map(probability_above, model.thresholds)]
    grade_steps = np.diff(model.grades, prepend=0).tolist()
    expected_grade = (
        sum(step * prob for step, prob in zip(grade_steps, tail_probs))
        if grade_steps
        else F.lit(None)
    )
    tail_prob = [*tail_probs, F.lit(0.0)][
        sum(grade < min_grade for grade in model.grades)
    ]
    score = linear_score(sanitized_text(), hashed_features, model.weights)
    return docs.withColumn("quality_score", score).withColumns(
        {
            "expected_grade": expected_grade.cast("double"),
            "tail_probability": tail_prob,
            "selected": tail_prob >= min_probability,
        }
    )


def select_by_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows selected by ``score_quality``, leaving them unchanged.

    A text with no words has no features to score and is always kept.
    """
    should_keep = F.col("selected") | ~sanitized_text().rlike(r"\S")
    return transform_preserving_columns(
        docs,
        lambda df: score_quality(df, model, min_grade, min_probability).where(
            should_keep
        ),
    )


def hashed_features(texts: pa.Array) -> SparseMatrix:
    """Compute length-normalised hashed features as sqrt(bucket count / word count)."""
    words = arrays.Words.of(texts)
    hashes = words.hashes()
    doc_indices = words.owners()
    shapes = _word_shapes(words)
    bigram_starts = np.flatnonzero(doc_indices[:-1] == doc_indices[1:])
    is_repeated_word = hashes[bigram_starts] == hashes[bigram_starts + 1]
    shape_bigrams = arrays.hash_pairs(
        shapes[bigram_starts], shapes[bigram_starts + 1] << 1 | is_repeated_word
    )
    buckets = (
        np.concatenate([hashes, arrays.hash_pairs(shapes, 0), shape_bigrams])
        % N_BUCKETS
    )
    rows = np.concatenate([doc_indices, doc_indices, doc_indices[bigram_starts]])
    flat_indices, counts = arrays.value_counts(
        rows * N_BUCKETS + buckets.astype(np.int64)
    )
    row, column = np.divmod(flat_indices, N_BUCKETS)
    return SparseMatrix(
        row, column, np.sqrt(counts / words.counts[row]), (len(texts), N_BUCKETS)
    )


def _word_shapes(words: arrays.Words) -> np.ndarray:
    """Encode each word as character class bitmasks of its first, last and all characters."""
    class_lookup = np.full(256, 1 << len(_CHAR_CLASSES), np.uint8)
    for bit, characters in enumerate(_CHAR_CLASSES):
        class_lookup[list(characters.encode())] = 1 << bit
    class_lookup[128:], class_lookup[list(string.whitespace.encode())] = (
        class_lookup[ord("a")],
        0,
    )
    byte_classes = class_lookup[words.data]
    word_classes = np.bitwise_or.reduceat(byte_classes, words.starts).astype(np.uint64)
    return (word_classes << 8 | byte_classes[words.starts]) << 8 | byte_classes[
        words.ends - 1
    ]


def fit_cumulative_logit(
    features: SparseMatrix, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by L2-penalised maximum likelihood, for levels 0, 1, 2, ...

    Thresholds are parameterised as the first threshold and the log gaps, which keeps them ordered.
    """
    n_weights = features.shape[1]
    n_levels = levels.max() + 1
    inner_counts = np.bincount(levels)[1:-1]

    def unpack_thresholds(theta: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(theta[n_weights], np.exp(theta[n_weights + 1 :])))

    def loss_and_gradient(theta: np.ndarray) -> tuple[float, np.ndarray]:
        weights = theta[:n_weights]
        gaps = np.exp(theta[n_weights + 1 :])
        cutpoints = np.concatenate([[-np.inf], unpack_thresholds(theta), [np.inf]])
        scores = features.times(weights)
        logit_below = cutpoints[levels] - scores
        logit_above = scores - cutpoints[levels + 1]
        # P(level) = sigmoid(-logit_below) * sigmoid(-logit_above) * (1 - exp(-gap)).
        nll = np.sum(np.logaddexp(0, logit_below) + np.logaddexp(0, logit_above))
        nll -= inner_counts @ np.log(-np.expm1(-gaps))
        prob_below = sigmoid(logit_below)
        prob_above = sigmoid(logit_above)
        grad_cutpoints = (
            np.bincount(levels, prob_below)[1:] - np.bincount(levels, prob_above)[:-1]
        )
        grad_suffix_sums = np.cumsum(grad_cutpoints[::-1])[::-1]
        grad_log_gaps = gaps * (grad_suffix_sums[1:] - inner_counts / np.expm1(gaps))
        grad_weights = (
            features.transposed_times(prob_above - prob_below) + penalty * weights
        )
        gradient = np.concatenate([grad_weights, grad_suffix_sums[:1], grad_log_gaps])
        return nll + penalty * (weights @ weights) / 2, gradient

    theta = minimize(loss_and_gradient, np.zeros(n_weights + n_levels - 1))
    return theta[:n_weights], unpack_thresholds(theta)
