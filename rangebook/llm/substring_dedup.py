"""Substring deduplication by recompression.

Runs and pairs of words are hashed into globally consistent symbols, level by level; see
``recompression``. Three Spark passes then count those symbols, each forwarding only the remaining
duplicate candidates:

1. *Anchors* generate candidates. An anchor that occurs once marks all its windows as unique, which
   eliminates most of a corpus. The remaining windows form passages, and only these are
   recompressed further.
2. *Roots* verify whole passages. A passage whose root occurs more than once is an exact duplicate,
   and only one representative copy is passed on.
3. *Parses* verify the windows of the distinct passages. A parse that occurs once marks its window
   as unique. The remaining windows are the duplicates.

All counts use partial aggregation before the shuffle, and only singletons are joined back to their
documents. A heavily duplicated passage or document therefore costs no more than any other, and
occurrences are never compared pairwise.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangebook.llm import arrays
from rangebook.llm.arrays import Words
from rangebook.llm.frames import (
    DOC_KEY_COLUMNS,
    join_results,
    keyed,
    stage_to_disk,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from rangebook.llm.recompression import (
    find_anchors,
    hash_window_parses,
    compute_root_hashes,
)
from rangebook.operators.relational import skew_join

_ANCHOR_SCHEMA = "doc long, digest long, start int, end int, symbol long"
_PASSAGE_SCHEMA = (
    "doc long, digest long, start int, high long, low long, words array<long>"
)
_WINDOW_SCHEMA = "doc long, digest long, start int, high long, low int, copies long"
_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start:long,end:long>>,"
    " kept_text string"
)


def remove_repeated_substrings(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are compared exactly. All occurrences are removed, including the first, as are repeats
    within a single text, overlapping or not. Windows are evaluated on the original input and never
    span two texts. Duplicate rows count as additional occurrences. Nothing is removed from null
    texts or texts shorter than a window.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` as ``(start, end)`` word ranges, and
    ``kept_text``, which preserves the original whitespace of the remaining words.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = keyed(docs, text=sanitized_text())
    anchors = texts.mapInArrow(
        partial(_extract_anchor_ranges, window=window), _ANCHOR_SCHEMA
    )
    unique_by_anchor = stage_to_disk(
        _merge_ranges_by_document(_filter_singletons(anchors, F.count("*"), "symbol"))
    )

    texts_with_ranges = skew_join(texts, unique_by_anchor, DOC_KEY_COLUMNS, "left")
    passages = texts_with_ranges.mapInArrow(
        partial(_extract_candidate_passages, window=window), _PASSAGE_SCHEMA
    )
    windows = _deduplicate_passages(passages).mapInArrow(
        partial(_hash_passage_windows, window=window), _WINDOW_SCHEMA
    )
    unique_by_parse = _filter_singletons(windows, F.sum("copies"), "high", "low")
    parse_ranges = unique_by_parse.select(
        *DOC_KEY_COLUMNS, "start", (F.col("start") + 1).alias("end")
    )
    anchor_ranges = unique_by_anchor.select(
        *DOC_KEY_COLUMNS, F.inline(F.arrays_zip("starts", "ends")).alias("start", "end")
    )
    ranges_column = unique_column_name(docs.columns)
    unique_ranges = stage_to_disk(
        _merge_ranges_by_document(parse_ranges.unionByName(anchor_ranges))
    ).select(*DOC_KEY_COLUMNS, F.struct("starts", "ends").alias(ranges_column))

    @F.arrow_udf(_RESULT_SCHEMA)
    def remove_duplicates(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": text, "starts": starts, "ends": ends})
        return pa.concat_arrays(
            [_extract_windows(chunk, window) for chunk in arrays.slice_batches([batch])]
        )

    result = remove_duplicates(
        sanitized_text(), f"{ranges_column}.starts", f"{ranges_column}.ends"
    )
    return with_struct_fields(join_results(docs, unique_ranges), result).drop(
        ranges_column
    )


def _filter_singletons(
    occurrences: DataFrame, count_expr: Column, *key_columns: str
) -> DataFrame:
    value_columns = [
        column for column in occurrences.columns if column not in key_columns
    ]
    counts = occurrences.groupBy(*key_columns).agg(
        count_expr.alias("times"),
        *(F.min(column).alias(column) for column in value_columns),
    )
    return counts.where("times = 1").select(value_columns)


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Count the ``copies`` of each distinct passage. Its location matters only if it is unique."""
    return passages.groupBy("high", "low").agg(
        F.count("*").alias("copies"),
        *(F.min(name).alias(name) for name in (*DOC_KEY_COLUMNS, "start")),
        F.first("words").alias("words"),
    )


def _merge_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Collect each document's disjoint ranges as ``starts`` and ``ends``, merging adjacent ones."""
    starts = F.collect_list("start")
    ends = F.collect_list("end")
    return ranges.groupBy(DOC_KEY_COLUMNS).agg(
        F.sort_array(F.array_except(starts, ends)).alias("starts"),
        F.sort_array(F.array_except(ends, starts)).alias("ends"),
    )


def _extract_anchor_ranges(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per range of consecutive windows that share an anchor ``symbol``."""
    for batch in arrays.slice_batches(batches):
        words = Words.of(batch["text"])
        starts = _window_starts(words, window)
        hashes, positions = (
            column[starts] for column in find_anchors(words.hashes(), window)
        )
        run_starts = np.flatnonzero(arrays.is_run_start(hashes, positions))
        locations = _locate_words(batch, words, starts[run_starts])
        end = locations["start"] + np.diff(run_starts, append=len(starts)).astype(
            np.int32
        )
        yield pa.record_batch(
            locations | {"end": end, "symbol": hashes[run_starts].view(np.int64)}
        )


def _extract_candidate_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit the hashed ``words`` and two independent root hashes per range of candidate windows."""
    for batch in arrays.slice_batches(batches):
        words = Words.of(batch["text"])
        starts = _candidate_starts(batch, words, window)
        run_keys = starts - np.arange(len(starts))
        run_starts = np.flatnonzero(
            arrays.is_run_start(run_keys, words.owners()[starts])
        )
        lengths = np.diff(run_starts, append=len(starts)) + window - 1
        hashes = words.hashes()[arrays.concat_ranges(starts[run_starts], lengths)]
        columns = {
            "high": compute_root_hashes(hashes, lengths).view(np.int64),
            "low": compute_root_hashes(arrays.hash_pairs(hashes, 0), lengths).view(
                np.int64
            ),
            "words": arrays.to_lists(hashes.view(np.int64), lengths),
        }
        yield pa.record_batch(_locate_words(batch, words, starts[run_starts]) | columns)


def _hash_passage_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per window of each passage, with a 96-bit hash of its parse."""
    for batch in arrays.slice_batches(batches, "words"):
        hashes, lengths = arrays.from_lists(batch["words"])
        offsets, row_indices = arrays.counts_to_offsets(lengths)[
            :-1
        ], arrays.parent_indices(lengths - window + 1)
        starts = arrays.concat_ranges(offsets, lengths - window + 1)
        high, low = (
            parse_hashes[starts]
            for parse_hashes in hash_window_parses(hashes.view(np.uint64), window)
        )
        columns = {
            "start": (
                np.asarray(batch["start"])[row_indices] + starts - offsets[row_indices]
            ).astype(np.int32),
            "high": high.view(np.int64),
            "low": (low >> 32).astype(np.int32),
            "copies": batch["copies"].take(row_indices),
        }
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in DOC_KEY_COLUMNS} | columns
        )


def _extract_windows(batch: pa.RecordBatch, window: int) -> pa.StructArray:
    """Remove windows not marked as unique and return the remaining text with removal details."""
    words = Words.of(batch["text"])
    starts = _candidate_starts(batch, words, window)
    word_rows = words.owners()
    is_removed = arrays.coverage_mask(len(word_rows), starts, starts + window)
    span_starts = np.flatnonzero(arrays.is_run_start(is_removed, word_rows))
    span_ends = np.append(span_starts[1:], len(word_rows))[: len(span_starts)]
    span_starts, span_ends = (
        span_starts[is_removed[span_starts]],
        span_ends[is_removed[span_starts]],
    )
    span_rows = word_rows[span_starts]

    # Also remove each span's trailing whitespace, up to the next word or the end of its text.
    next_word = np.append(words.starts, len(words.data))[span_ends]
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(next_word, words.text_offsets[span_rows + 1] - 1)
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[arrays.concat_ranges(byte_starts, byte_ends - byte_starts)] = False
    keep_mask[words.text_offsets[:-1]] = keep_mask[words.text_offsets[1:] - 1] = False
    offsets = arrays.counts_to_offsets(
        np.add.reduceat(keep_mask, words.text_offsets[:-1], dtype=np.int64)
    )
    kept_text = pa.StringArray.from_buffers(
        len(batch),
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(words.data[keep_mask]),
    )

    doc_offsets = words.offsets[span_rows]
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_offsets, span_ends - doc_offsets], ["start", "end"]
    )
    columns = {
        "n_words": words.counts,
        "n_removed": np.bincount(word_rows[is_removed], minlength=len(batch)),
        "removed_spans": arrays.to_lists(
            spans, np.bincount(span_rows, minlength=len(batch))
        ),
        "kept_text": kept_text,
    }
    return pa.record_batch(columns).to_struct_array()


def _window_starts(words: Words, window: int) -> np.ndarray:
    """Return the word positions in a batch at which a full window fits within its text."""
    return arrays.concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - window + 1, 0)
    )


def _candidate_starts(batch: pa.RecordBatch, words: Words, window: int) -> np.ndarray:
    """Return the window starts outside their row's unique ranges (``starts`` to ``ends``)."""
    (starts, counts), (ends, _) = map(
        arrays.from_lists, (batch["starts"], batch["ends"])
    )
    doc_offsets = np.repeat(words.offsets[:-1], counts)
    is_unique = arrays.coverage_mask(
        len(words.starts), doc_offsets + starts, doc_offsets + ends
    )
    candidates = _window_starts(words, window)
    return candidates[~is_unique[candidates]]


def _locate_words(batch: pa.RecordBatch, words: Words, positions: np.ndarray) -> dict:
    """Map word positions in a batch to their document key and ``start`` offset in the document."""
    row_indices = words.owners()[positions]
    start = (positions - words.offsets[row_indices]).astype(np.int32)
    return {name: batch[name].take(row_indices) for name in DOC_KEY_COLUMNS} | {
        "start": start
    }
