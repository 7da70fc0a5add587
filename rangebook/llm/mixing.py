"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target divided by its size. Each document is emitted floor(rate)
times, plus once more with probability equal to the fractional part. The random draw is a hash of
the document, so it is deterministic across reruns and task retries. Only ids, per-source totals
and duplicate rows are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangebook.llm.frames import (
    DOC_KEY_COLUMNS,
    join_results,
    broadcast_if_small,
    document_key,
    index_range,
    keyed,
    pack_columns,
    stage_to_disk,
    unpack_columns,
    unique_column_name,
    sanitized_text,
    split_words,
)
from rangebook.llm.numbering import with_row_index
from rangebook.operators.scans import order_by_integer, with_row_number
from rangebook.operators.sieve import find_duplicate_keys

Weights = Mapping[str | None, float] | Sequence[float]

_RATE_ROW_BYTES = 96


def compute_source_rates(
    docs: DataFrame, weights: Weights, budget: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Compute ``source_size`` in words, ``weight``, ``target`` and ``rate`` for each ``source``.

    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a
    sequence assigned round-robin to the sources in code point order. Null is treated as a regular
    source and sorts last. A total of ``budget`` times the corpus size is allocated by weight. Each
    source is capped at ``max_rate`` times its own size; the excess is redistributed to the others
    and is discarded only if all of them are capped. A source with no words has target and rate 0.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_rate) < 0:
        raise ValueError(
            "weights must be given, and no weight, budget or rate may be negative"
        )
    source_sizes = stage_to_disk(
        docs.groupBy("source").agg(F.sum(_word_count()).alias("source_size"))
    )
    sources = _with_weight(source_sizes, weights).withColumn(
        "most", F.col("source_size") * float(max_rate)
    )
    target = F.least("most", F.col("weight") * _solve_words_per_weight(sources, budget))
    rate = F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0))
    return sources.select(
        "source", "source_size", "weight", target.alias("target"), rate.alias("rate")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size``, its ``copies`` in the mix and ``compute_source_rates`` columns.

    Every duplicate row counts towards its source's size and is sampled independently.
    """
    rates = compute_source_rates(docs, weights, budget, max_rate)
    draw_col = unique_column_name(docs.columns)
    docs_with_rates = _with_rates(
        _with_uniform_hash(docs, draw_col, seed).withColumn("size", _word_count()),
        rates,
    )
    return docs_with_rates.withColumn(
        "copies", _num_copies(F.col("rate"), F.col(draw_col))
    ).drop(draw_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_rate: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mix described by ``plan_mix``, with one row per zero-based document ``copy``."""
    rate_col, draw_col = (
        unique_column_name(docs.columns) + suffix for suffix in ("rate", "coin")
    )
    rates = compute_source_rates(docs, weights, budget, max_rate).selectExpr(
        "source", f"rate AS {rate_col}"
    )
    copy_index = F.explode(index_range(_num_copies(F.col(rate_col), F.col(draw_col))))
    docs_with_rates = _with_rates(_with_uniform_hash(docs, draw_col, seed), rates)
    return docs_with_rates.withColumn("copy", copy_index).drop(rate_col, draw_col)


def _word_count() -> Column:
    return F.size(split_words(sanitized_text())).cast("long")


def _num_copies(rate: Column, draw: Column) -> Column:
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def _with_uniform_hash(docs: DataFrame, output_col: str, seed: int) -> DataFrame:
    """Add a uniform value in [0, 1), hashed from the document and its index among duplicates."""

    def uniform_hash(*cols: Column | str) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / 2.0**53

    key = document_key()
    hashed_docs = docs.withColumn(output_col, uniform_hash(*key.values()))
    join_key = {"doc": key["doc"]}
    duplicate_ids = stage_to_disk(find_duplicate_keys(keyed(docs), ["doc"]))
    if duplicate_ids.isEmpty():
        return hashed_docs
    duplicate_rows = keyed(
        join_results(docs, duplicate_ids, join_key, "semi"),
        row=pack_columns(docs.columns),
        arrival=F.monotonically_increasing_id(),
    )
    numbered = with_row_number(
        stage_to_disk(duplicate_rows),
        DOC_KEY_COLUMNS,
        order_by_integer("arrival"),
        "repeat",
    )
    hashed_duplicates = unpack_columns(
        numbered, docs.columns, **{output_col: uniform_hash(*DOC_KEY_COLUMNS, "repeat")}
    )
    return join_results(hashed_docs, duplicate_ids, join_key, "anti").union(
        hashed_duplicates
    )


def _with_weight(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = source_sizes.sparkSession.createDataFrame(
            rows, "name string, weight double"
        )
        joined = source_sizes.join(
            weights_df, F.col("source").eqNullSafe(F.col("name")), "left"
        )
        return stage_to_disk(joined.drop("name").fillna(0.0, ["weight"]))
    weight_array = F.lit([float(weight) for weight in weights])
    indexed = with_row_index(source_sizes, F.asc_nulls_last("source"))
    return stage_to_disk(
        indexed.withColumn("weight", weight_array[F.col("place") % len(weights)]).drop(
            "place"
        )
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit of weight by water-filling until no more sources hit their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("most") <= F.col("weight") * words_per_weight
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") * float(budget)
            - F.sum(F.when(is_capped, F.col("most")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or remaining_words / uncapped_weight <= words_per_weight * (1 + 1e-12)
        ):
            return words_per_weight
        words_per_weight = remaining_words / uncapped_weight


def _with_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    # Hashing the join key makes rows fixed-width, so the row count bounds the broadcast size.
    digest = F.coalesce(F.unhex(F.sha2("source", 256)), F.lit(b""))
    rate_lookup = broadcast_if_small(
        rates.withColumn("source", digest), rates.count() * _RATE_ROW_BYTES
    )
    return join_results(docs, rate_lookup, {"source": digest})
