"""Score toxicity with a linear classifier on character n-grams with naive Bayes features.

Each feature is an n-gram's log-scaled count in a passage, multiplied by its log-count ratio between
toxic and non-toxic texts (Wang and Manning, "Baselines and Bigrams", ACL 2012). With L2
regularization, the logistic regression favors features that naive Bayes finds informative while
correcting for its double counting.

A text's score is the maximum over its passages, so clean text neither dilutes a toxic passage nor
accumulates into a false positive. Labels apply to whole texts, so training alternates between
selecting each text's highest-scoring passage and fitting the weights to those passages.

Spark counts the n-grams and extracts the features; only the small regression is solved in a single
process. Scoring takes one pass and needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangebook.llm import arrays
from rangebook.llm.frames import stage_to_disk, sanitized_text
from rangebook.llm.learning import (
    SparseMatrix,
    collect_features,
    fit_logistic,
    linear_score,
    sample_training_docs,
)

NGRAM_LENGTHS = (3, 4, 5, 6, 7)

# Passages overlap by half, so every word is fully contained in at least one passage.
PASSAGE_CHARS = 1000
_TRAINING_ROUNDS = 2

# Critical value of the G-test at p = 0.001.
_MIN_EVIDENCE = 10.83
_BUCKET_BITS = 23


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hash ``buckets`` of the selected n-grams, with their ``ratios`` and ``weights``."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float = 0.0

    def worst_passages(self, texts: pa.Array) -> SparseMatrix:
        """Return the features of each text's highest-scoring passage."""
        bucket_mask = np.zeros(1 << _BUCKET_BITS, bool)
        bucket_mask[self.buckets] = True
        row, offset, bucket = _hash_ngrams(texts, bucket_mask)
        stride_idx = offset // (PASSAGE_CHARS // 2)
        passages_per_text = stride_idx.max(initial=0) + 2
        passage_ids = np.concatenate(
            [row * passages_per_text + stride_idx + shift for shift in (0, 1)]
        )
        packed_keys, counts = arrays.value_counts(
            passage_ids << _BUCKET_BITS | np.tile(bucket, 2)
        )
        passage_ids, bucket = np.divmod(packed_keys, 1 << _BUCKET_BITS)
        row, column = passage_ids // passages_per_text, np.searchsorted(
            self.buckets, bucket
        )
        values = self.ratios[column] * np.log2(1 + counts)

        passage_starts = np.flatnonzero(arrays.is_run_start(passage_ids))
        scores = np.add.reduceat(values * self.weights[column], passage_starts)
        ranked = passage_starts[np.lexsort([-scores, row[passage_starts]])]
        is_selected = np.isin(
            passage_ids, passage_ids[ranked[arrays.is_run_start(row[ranked])]]
        )
        shape = len(texts), len(self.ratios)
        return SparseMatrix(
            row[is_selected], column[is_selected], values[is_selected], shape
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 15_000,
    max_chars: int = 60_000_000,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Train a model on ``docs`` using ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    ``max_rows`` and ``max_chars`` limit the sample drawn by ``sample_training_docs``. The model
    keeps every n-gram that is significantly more common in toxic texts. Class weights are balanced.
    With no labels, every text scores 0.5; with only one class, the model predicts that class.
    """
    sample = sample_training_docs(
        docs, labels, F.col("toxic") != 0, max_rows, max_chars
    )
    buckets, ratios = _select_informative_ngrams(sample)
    model = ToxicityModel(buckets, ratios, np.ones(len(ratios)))
    for _ in range(_TRAINING_ROUNDS):
        features, targets = collect_features(sample, model.worst_passages, len(ratios))
        class_priors = np.bincount(targets, minlength=2) / max(len(targets), 1)
        coefficients = fit_logistic(
            features, targets, penalty, 0.5 / class_priors[targets]
        )
        model = ToxicityModel(buckets, ratios, *coefficients)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 that depends only on the document's full text.

    Empty and null texts have no n-grams and score the same as any text without informative ones.
    """
    log_odds = (
        linear_score(sanitized_text(), model.worst_passages, model.weights)
        + model.intercept
    )
    return docs.withColumn("toxicity", 1 / (1 + F.exp(-log_odds)))


def _select_informative_ngrams(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return informative buckets and their log-count ratios. The hash space bounds their number."""
    partial_counts = sample.mapInArrow(
        _count_document_frequencies, "bucket long, toxic long, other long"
    )
    sums = [F.sum(name).alias(name) for name in ("toxic", "other")]
    counts = stage_to_disk(partial_counts.groupBy("bucket").agg(*sums))
    total_toxic, total_other = counts.agg(*sums).first()
    if not total_toxic or not total_other:
        return np.empty(0, np.int64), np.empty(0)
    toxic = F.col("toxic")
    other = F.col("other")
    toxic_fraction = total_toxic / (total_toxic + total_other)

    def g_test_term(observed: Column, expected_fraction: float) -> Column:
        return observed * F.log(
            F.greatest(observed, F.lit(1)) / ((toxic + other) * expected_fraction)
        )

    # Smooth with one pseudocount, split between the classes in proportion to their n-gram totals.
    log_ratio = F.log((toxic + toxic_fraction) / total_toxic) - F.log(
        (other + 1 - toxic_fraction) / total_other
    )
    g_statistic = 2 * (
        g_test_term(toxic, toxic_fraction) + g_test_term(other, 1 - toxic_fraction)
    )
    informative = counts.select(
        "bucket", log_ratio.alias("ratio"), g_statistic.alias("evidence")
    ).where((F.col("ratio") > 0) & (F.col("evidence") > _MIN_EVIDENCE))
    sorted_table = informative.toArrow().sort_by("bucket")
    return np.asarray(sorted_table["bucket"]), np.asarray(sorted_table["ratio"])


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and non-toxic texts that contain each bucket within one partition."""
    counts = np.zeros((2, 1 << _BUCKET_BITS), np.int32)
    for batch in arrays.slice_batches(batches):
        row, _, bucket = _hash_ngrams(batch["text"])
        row, bucket = np.divmod(
            arrays.value_counts(row << _BUCKET_BITS | bucket)[0], 1 << _BUCKET_BITS
        )
        flat_indices = (
            np.asarray(batch["label"], np.int64)[row] << _BUCKET_BITS | bucket
        )
        np.add.at(counts.ravel(), flat_indices, np.int32(1))
    nonempty_buckets = np.flatnonzero(counts.any(axis=0))
    other, toxic = counts[:, nonempty_buckets].astype(np.int64)
    yield pa.record_batch({"bucket": nonempty_buckets, "toxic": toxic, "other": other})


def _hash_ngrams(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return each n-gram's text index, offset and bucket, optionally filtered by ``bucket_mask``.

    Texts are lowercased, and non-alphanumeric ASCII characters are replaced with spaces.
    N-grams do not cross word boundaries, but may include the space on either side of a word.
    """
    lowered = pc.utf8_lower(texts)
    data, _ = arrays.to_padded_bytes(lowered)
    translation_table = bytes(
        byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
    )
    code_points = np.frombuffer(
        data.tobytes().translate(translation_table).decode().encode("utf-32-le"), "<u4"
    )
    lengths = np.asarray(pc.utf8_length(lowered)) + 2
    is_word_char = code_points != ord(" ")
    hashes = code_points * 0x9E3779B1
    within_word = np.ones(len(code_points), bool)
    ngrams = []
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[length - 1 :]
        ) * 0x9E3779B1
        within_word = (
            within_word[:-1] & is_word_char[length - 2 : -1]
            if length > 2
            else within_word[:-1]
        )
        if length in NGRAM_LENGTHS:
            bucket = hashes >> (32 - _BUCKET_BITS)
            positions = np.flatnonzero(
                within_word
                if bucket_mask is None
                else within_word & bucket_mask[bucket]
            )
            ngrams.append((positions, bucket[positions]))
    positions, bucket = map(np.concatenate, zip(*ngrams))
    row = arrays.parent_indices(lengths)[positions]
    return row, positions - arrays.counts_to_offsets(lengths)[row], bucket
