"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a session, the previous stage's output, and the corpus directory containing
``labels.parquet`` and ``benchmark.parquet``. The first four stages preserve their input columns,
regardless of name, and never drop a row solely because of a null, empty text or text length.
Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from rangebook.llm.decontamination import drop_contaminated
from rangebook.llm.frames import stage_to_disk
from rangebook.llm.line_dedup import drop_repeated_lines
from rangebook.llm.mixing import mix_sources
from rangebook.llm.near_dedup import drop_near_duplicates
from rangebook.llm.quality_classifier import fit_quality, select_by_quality
from rangebook.llm.queries import (
    READABLE,
    SOURCE_WEIGHTS,
    labels_to_ratings,
    read_table,
)
from rangebook.llm.sketches import SimilarityConfig
from rangebook.sources.filesystem import TemporaryFolder
from rangebook.sources.scratch import scratch_scope, get_shared_folder


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled ones.

    Duplicate rows are kept or dropped together. If no documents are labelled, all are kept.
    """
    model = fit_quality(docs, labels_to_ratings(read_table(spark, sf_dir, "labels")))
    return select_by_quality(docs, model, min_grade=READABLE)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line sequences, and documents that contain only those.

    Duplicate rows count as one document: they are cleaned identically and left for the next stage
    to deduplicate.
    """
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near or exact duplicates, choosing the lowest id."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to their weights, adding or overwriting the ``copy`` column.

    Duplicate rows are sampled independently. Rows with null or empty text are sampled at their
    source's rate, which is 0 if the entire source has no words.
    """
    return mix_sources(docs, SOURCE_WEIGHTS, max_rate=3)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents.parquet`` in ``sf_dir``.

    Each stage's output is written to the shared folder and read back, so losing an executor
    recomputes at most part of one stage. This run's earlier intermediate files are then deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = TemporaryFolder(spark, get_shared_folder(spark))
        with scratch_scope(spark):
            docs = stage_to_disk(stage(spark, docs, sf_dir), f"{folder.path}/{name}")
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
