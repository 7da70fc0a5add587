"""Benchmark decontamination by winnowing, using only built-in DataFrame functions.

Documents and benchmark items are reduced to fingerprints: the minimum k-gram hash in each sliding
window (Schleimer, Wilkerson and Aiken, SIGMOD 2003). Two texts that share a window select the same
fingerprint for it, so joining on fingerprints has no false negatives. Each candidate match is then
expanded to the windows that selected it, which are verified word for word against the benchmark.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangebook.llm import frames
from rangebook.llm.frames import (
    DOC_KEY_COLUMNS,
    ascii_lower,
    join_results,
    bind,
    broadcast_if_small,
    transform_preserving_columns,
    index_range,
    keyed,
    stage_to_disk,
    sanitized_text,
)
from rangebook.operators.relational import skew_join, union_all
from rangebook.operators.sieve import Sieve

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORD_PATTERN = r"[a-zA-Z0-9\P{ASCII}]+"

_ROW_OVERHEAD_BYTES = 64


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find spans where documents share ``window`` consecutive words with a benchmark item.

    ``benchmark`` requires ``item_id`` and ``text``. Matching ignores ASCII case and punctuation.
    Items shorter than ``window`` must match in full, and items with no words never match. ``gram``
    is the length of the hashed k-grams and only affects performance.

    Adds ``n_words``; ``spans``, the merged ``(start, end)`` word ranges that match; ``n_hit``, the
    number of words in those spans; ``item_ids``, distinct and sorted; and ``contaminated``. An item
    with a null id counts as a match but is omitted from ``item_ids``. Duplicate items count once,
    duplicate documents get the same results, and an empty benchmark matches nothing.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window")
    matches = (
        _find_matches(docs, benchmark, window, gram)
        .groupBy(DOC_KEY_COLUMNS)
        .agg(
            F.collect_set(F.struct("start", "length")).alias("windows"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .select(*DOC_KEY_COLUMNS, _merged(F.col("windows")).alias("spans"), "item_ids")
    )
    with_counts = docs.withColumn(
        "n_words", F.regexp_count(sanitized_text(), F.lit(_WORD_PATTERN)).cast("long")
    )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return (
        join_results(with_counts, matches)
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
        )
        .withColumns({"n_hit": n_hit, "contaminated": F.size("spans") > 0})
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, leaving the rest unchanged."""
    gram = (window + 1) // 2
    return transform_preserving_columns(
        docs,
        lambda df: find_contamination(df, benchmark, window, gram).where(
            "!contaminated"
        ),
    )


def winnow(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return one row per ``fingerprint`` of ``words``, with the ``start`` of its first window.

    Ties go to the rightmost minimum, so each fingerprint covers a bounded number of windows even
    when a text repeats a single word.
    """
    words = F.col("words")
    start = F.col("start")
    width = window - gram + 1
    hashes = F.transform(
        index_range(F.size(words) - gram + 1),
        lambda i: F.xxhash64(F.slice(words, i + 1, gram)),
    )
    prev_hash, *window_hashes = (
        F.get("hashes", start + offset) for offset in range(-1, width)
    )
    min_hash = F.least(*window_hashes) if width > 1 else window_hashes[0]
    return (
        texts.withColumn("hashes", hashes)
        .withColumn("start", F.explode(index_range(F.size(words) - window + 1)))
        .where((start == 0) | (window_hashes[-1] == min_hash) | (prev_hash < min_hash))
        .withColumn("fingerprint", min_hash)
        .drop("hashes")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> DataFrame:
    """Return each document range ``(start, length)`` that matches a window of an ``item_id``."""
    words = F.regexp_extract_all(ascii_lower(sanitized_text()), F.lit(_WORD_PATTERN), 0)
    items = stage_to_disk(
        benchmark.select("item_id", words.alias("words"))
        .distinct()
        .withColumn("length", F.least(F.size("words"), F.lit(window)))
    )
    item_bytes = window * F.octet_length(F.array_join("words", " ")).cast("long")
    item_bytes += _ROW_OVERHEAD_BYTES * F.size("words")
    sizes = dict(
        items.where("length > 0").groupBy("length").agg(F.sum(item_bytes)).collect()
    )
    texts = keyed(docs, words=words)
    total_bytes = sum(sizes.values())
    # Short items need denser fingerprints, so match them in a separate pass.
    short_lengths = [length for length in sizes if length < window]
    passes = [(window, window)] + (
        [(min(short_lengths), max(short_lengths))] if short_lengths else []
    )
    return union_all(
        _extend_seed_matches(
            texts, items, min_words, max_words, min(gram, min_words), total_bytes
        )
        for min_words, max_words in passes
    )


def _extend_seed_matches(
    texts: DataFrame,
    items: DataFrame,
    min_words: int,
    max_words: int,
    gram: int,
    size_bytes: int,
) -> DataFrame:
    """Find matches for the items whose windows have ``min_words`` to ``max_words`` words."""
    items = items.where(F.col("length").between(min_words, max_words))
    width = min_words - gram + 1
    fingerprints = (
        winnow(items, min_words, gram).select("fingerprint", "length").distinct()
    )
    seeds = winnow(texts, min_words, gram).withColumn(
        "words", F.slice("words", F.col("start") + 1, max_words + width - 1)
    )
    if size_bytes > frames.BROADCAST_BYTES:
        fingerprints = stage_to_disk(fingerprints)
        # Seed rows include word arrays, so filter out those that cannot match before the shuffle.
        if prefilter := Sieve.of(
            fingerprints.select("fingerprint"), fingerprints.count()
        ):
            seeds = seeds.where(prefilter.passes("fingerprint"))
    hits = _explode_windows(
        skew_join(seeds, broadcast_if_small(fingerprints, size_bytes), "fingerprint")
    )
    candidates = hits.where(F.col("offset") < width).selectExpr(
        *DOC_KEY_COLUMNS, "start + offset AS start", "length", "window"
    )
    item_windows = _explode_windows(items).select("window", "item_id").distinct()
    return skew_join(candidates, broadcast_if_small(item_windows, size_bytes), "window")


def _explode_windows(texts: DataFrame) -> DataFrame:
    """Return one row per ``window`` of ``length`` words, with its ``offset`` in ``words``."""
    offsets = F.explode(index_range(F.size("words") - F.col("length") + 1))
    window = F.array_join(F.slice("words", F.col("offset") + 1, F.col("length")), " ")
    return texts.withColumn("offset", offsets).withColumn("window", window)


def _merged(windows: Column) -> Column:
    """Merge overlapping or adjacent ``(start, length)`` ranges into sorted ``(start, end)`` spans."""

    def to_spans(positions: Column) -> Column:
        next_positions = F.transform(positions, lambda pos: pos + 1)
        return F.zip_with(
            F.array_except(positions, next_positions),
            F.array_except(next_positions, positions),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    window_positions = F.transform(
        windows, lambda w: F.sequence(w.start, w.start + w.length - 1)
    )
    return bind(F.sort_array(F.array_distinct(F.flatten(window_positions))), to_spans)
