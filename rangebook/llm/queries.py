"""Reports that run one operator on a corpus directory and return a summary row per document.

A corpus directory contains ``documents.parquet`` (``doc_id``, ``text``, ``source``) and, as needed,
``benchmark.parquet`` (``item_id``, ``text``), ``labels.parquet`` (``doc_id``, ``quality``,
``toxic``) and ``embeddings.parquet`` (``vec_id``, ``embedding``, ``label``). Reports represent
texts as SHA-256 digests so that runs are cheap to compare.
"""

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebook.llm.byte_bpe import decode_tokens, encode_texts
from rangebook.llm.decontamination import find_contamination
from rangebook.llm.fill_in_middle import fill_in_middle, restore_text
from rangebook.llm.frames import join_results, stage_to_disk, split_words
from rangebook.llm.line_dedup import remove_repeated_lines
from rangebook.llm.mixing import plan_mix
from rangebook.llm.near_dedup import find_near_duplicates
from rangebook.llm.quality_classifier import fit_quality, score_quality
from rangebook.llm.quality_rules import apply_quality_rules
from rangebook.llm.secret_scan import PATTERNS, fit_secret_model, scan_secrets
from rangebook.llm.sketches import SimilarityConfig
from rangebook.llm.substring_dedup import remove_repeated_substrings
from rangebook.llm.toxicity import fit_toxicity, score_toxicity
from rangebook.llm.vector_codes import compress_vectors
from rangebook.llm.vocabulary import Vocabulary

SOURCE_WEIGHTS = (1, 2, 3)

RANK_FILE = "byte_bpe_50k.tiktoken"

# Grades assigned by ``labels_to_ratings``.
JUNK, READABLE, CLEAN = range(3)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Map labels to grades: ``JUNK``, ``READABLE`` (well-formed but toxic) or ``CLEAN``."""
    well_formed_grade = F.when(F.col("toxic") != 0, READABLE).otherwise(CLEAN)
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") > 0, well_formed_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def contamination_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words that fall in ten-word windows shared with benchmark items."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark, window=10).select(
        *("doc_id", "n_words", "n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def mixing_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words sampled per document under ``SOURCE_WEIGHTS``, upsampling at most 3x."""
    mix_plan = plan_mix(
        read_table(spark, corpus_dir, "documents"), SOURCE_WEIGHTS, max_rate=3
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_duplicate_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's cluster at 80% Jaccard similarity over four-word shingles."""
    docs = read_table(spark, corpus_dir, "documents")
    clustered = find_near_duplicates(
        docs, SimilarityConfig(shingle_words=4, percent=80)
    )
    return clustered.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_substring_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarize each document after removing 35-word windows that occur more than once."""
    deduped = remove_repeated_substrings(
        read_table(spark, corpus_dir, "documents"), window=35
    )
    normalized_text = F.concat_ws(" ", split_words(F.col("kept_text")))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_rule_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's quality metrics, removed line count and whether it is kept."""
    return apply_quality_rules(read_table(spark, corpus_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "lost_share"),
        _array_size("removed_lines").alias("n_removed_lines"),
    )


def repeated_line_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the lines removed as later duplicates and a digest of each remaining text."""
    return remove_repeated_lines(read_table(spark, corpus_dir, "documents")).select(
        *("doc_id", "n_lines"),
        _array_size("removed_lines").alias("n_removed"),
        *("removed_lines", "longest_repeat"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Fit a model to labelled ``findings`` and list each document's secrets as ``kind:start:end``.

    ``base_sha256`` covers only the fixed-pattern matches, so it does not depend on the model.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    return scan_secrets(docs, fit_secret_model(findings)).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity and flag scores of 0.7 or higher.

    A third of the documents are marked ``held_out``; their labels are not used for training.
    """
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    return score_toxicity(
        docs, fit_toxicity(docs, labels.where(~_is_held_out()))
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"),
    )


def quality_grade_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's expected grade, marking it ``kept`` if it is likely above ``JUNK``.

    A third of the documents are marked ``held_out``; their labels are not used for training.
    """
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality(docs, labels_to_ratings(labels.where(~_is_held_out())))
    return score_quality(docs, model, min_grade=READABLE).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        *("expected_grade", "tail_probability"),
        F.col("selected").alias("kept"),
    )


def token_report(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte-level BPE token count and digests of its IDs and decoded bytes.

    ``RANK_FILE`` is read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    vocabulary = Vocabulary.read(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    )
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    encoded = encode_texts(docs, vocabulary).withColumns(
        {
            "n_tokens": _array_size("token_ids"),
            "ids_sha256": F.sha2(serialized_ids, 256),
        }
    )
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def vector_code_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each embedding's four-byte code, its squared error and its label's total error."""
    vectors = read_table(spark, corpus_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    encoded, codebooks = compress_vectors(
        vectors, parts=4, entries=256, rounds=4, scale=1024
    )
    encoded = stage_to_disk(encoded.drop("embedding"))
    # Wrap the label in a struct to make the join null-safe.
    join_key = {"same_label": F.struct("label")}
    label_errors = (
        encoded.withColumns(join_key)
        .groupBy(*join_key)
        .agg(F.sum("error").alias("label_error"))
    )
    serialized_codebooks = ",".join(map(str, codebooks.entries.ravel().tolist()))
    return join_results(encoded, label_errors, join_key).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        *("error", "label_error"),
        F.lit(sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def infilling_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply word-level fill-in-the-middle to half of the documents and summarize the results.

    Every document gets a digest of its output and of the text restored from that output.
    """
    docs = read_table(spark, corpus_dir, "documents")
    return fill_in_middle(
        docs, unit="word", percent=50, spm_percent=80, seed=42
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        *("form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _array_size(column: Column | str) -> Column:
    return F.size(column).cast("long")
