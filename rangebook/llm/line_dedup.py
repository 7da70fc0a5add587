"""Line deduplication with a suffix array over line ids, using only DataFrame functions.

A unique line cannot be part of a repeat, so texts are first split into *spans* of duplicated lines.
Identical spans are indexed once, and only in the segments that also occur elsewhere. In the suffix
array of these id sequences, all occurrences of a run of lines form one longest common prefix (LCP)
interval. The first occurrence in each interval is kept and the later ones are removed.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangebook.llm.frames import (
    DOC_KEY_COLUMNS,
    join_results,
    bind,
    transform_preserving_columns,
    index_range,
    keyed,
    stage_to_disk,
    with_struct_fields,
)
from rangebook.llm.numbering import with_monotonic_id
from rangebook.llm.suffix_array import lcp_array, suffix_array
from rangebook.operators.relational import skew_join
from rangebook.operators.scans import Order, with_preceding_aggregates

_WHITESPACE = " \t\x0b\f\r"

# The two halves of a line's 128-bit hash.
_HASH_COLUMNS = ["high", "low"]


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, line_width: int = 50
) -> DataFrame:
    """Remove each run of at least ``min_lines`` consecutive lines that also starts earlier.

    A long line counts as the number of lines it would wrap to at ``line_width`` characters, so a
    repeated paragraph is removed on its own, while a short line such as ``}`` is only removed as
    part of a longer repeat. Lines are trimmed for comparison. Blank lines are ignored and always
    kept.

    Earlier means a lower ``doc_id``, or a lower line number in the same text. Null ids sort last,
    and texts that share an id are ordered by their hash. Duplicate rows are treated as one document
    and get the same result. A null text has no lines.

    Adds ``n_lines``, the number of non-blank lines; ``removed_lines``, as zero-based indices into
    all lines; ``kept_text``; and ``longest_repeat``, the length in lines of the longest run that
    the text shares with any single other location, earlier or later.
    """
    if min_lines < 1 or line_width < 1:
        raise ValueError("min_lines and line_width must be at least 1")
    spans = stage_to_disk(_find_candidate_spans(docs, min_lines, line_width))
    sequences = stage_to_disk(
        spans.groupBy("symbols").agg(
            F.min("seq").alias("seq"), F.count("*").alias("copies")
        )
    )
    repeats = _find_repeated_runs(
        stage_to_disk(_find_shared_segments(sequences, min_lines)), min_lines
    )
    spans_with_counts = spans.join(sequences.drop("symbols"), "seq", "left")
    spans_with_runs = spans_with_counts.join(repeats, "seq", "left")
    annotated_docs = join_results(
        docs, stage_to_disk(_group_lines_by_document(spans_with_runs, min_lines))
    )
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    return with_struct_fields(annotated_docs, bind(lines, _remove_lines))


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 2, line_width: int = 50
) -> DataFrame:
    """Apply ``remove_repeated_lines`` to the text and drop documents with every line removed.

    Unaffected rows pass through unchanged, including empty and null texts. ``n_chars`` is
    recomputed if present.
    """

    def deduplicate_text(df: DataFrame) -> DataFrame:
        n_removed = F.size("removed_lines")
        cleaned = remove_repeated_lines(df, min_lines, line_width)
        text = F.when(n_removed > 0, F.col("kept_text")).otherwise(F.col("text"))
        # Use explode instead of a filter, which would be pushed down and compute the results twice.
        text_if_kept = F.when(
            (n_removed == 0) | (n_removed < F.col("n_lines")), F.array(text)
        )
        return cleaned.withColumn("text", F.explode(text_if_kept))

    deduplicated = transform_preserving_columns(docs, deduplicate_text)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", F.length("text").cast("long"))


def _find_candidate_spans(
    docs: DataFrame, min_lines: int, line_width: int
) -> DataFrame:
    """Return each span's location ``seq``, its ``symbols`` and the ``lines`` they map to.

    A line gets one symbol per line it would wrap to, capped at ``min_lines``.
    """
    line = F.col("line")
    weight = F.least(F.ceil(F.length(line) / line_width), F.lit(min_lines)).cast("int")
    nonblank_lines = F.filter(F.split("text", "\n"), _has_word)
    lines = stage_to_disk(
        keyed(docs, text=F.col("text"))
        .select(*DOC_KEY_COLUMNS, F.posexplode(nonblank_lines).alias("number", "line"))
        .withColumn("line", _trim_line(line))
        .withColumns(
            {name: F.xxhash64(F.lit(name), line) for name in _HASH_COLUMNS}
            | {"weight": weight}
        )
        .drop("line")
    )
    duplicate_hashes = lines.groupBy(_HASH_COLUMNS).count().where("count > 1")
    line_ids = stage_to_disk(
        duplicate_hashes.select(
            *_HASH_COLUMNS, F.monotonically_increasing_id().alias("id")
        )
    )

    span_id = F.col("number") - F.row_number().over(
        Window.partitionBy(DOC_KEY_COLUMNS).orderBy("number")
    )
    symbols = F.transform(
        index_range(F.col("weight")), lambda offset: F.col("id") * min_lines + offset
    )
    line_numbers = F.array_repeat("number", F.col("weight"))
    encoded_line = F.struct(
        "number", symbols.alias("symbols"), line_numbers.alias("lines")
    )
    return (
        skew_join(lines, line_ids, _HASH_COLUMNS)
        .drop(*_HASH_COLUMNS)
        .distinct()
        .withColumn("stretch", span_id)
        .groupBy(*DOC_KEY_COLUMNS, "stretch")
        .agg(
            F.min("number").alias("start"),
            F.sort_array(F.collect_list(encoded_line)).alias("parts"),
        )
        .select(
            F.struct(*DOC_KEY_COLUMNS, "start").alias("seq"),
            F.flatten("parts.symbols").alias("symbols"),
            F.flatten("parts.lines").alias("lines"),
        )
        .where(F.size("symbols") >= min_lines)
    )


def _find_shared_segments(sequences: DataFrame, min_lines: int) -> DataFrame:
    """Return the segments in which every n-gram of ``min_lines`` symbols occurs more than once.

    These segments contain all repeats. Each has its parent span ``stretch``, its ``start`` offset
    in that span, and an id ``seq`` that increases in that order.
    """
    positions = F.explode(index_range(F.size("symbols") - min_lines + 1))
    ngram_hash = F.xxhash64(F.slice("symbols", F.col("pos") + 1, min_lines))
    ngrams = sequences.withColumn("pos", positions).select(
        "seq", "pos", ngram_hash.alias("run")
    )
    shared_ngrams = skew_join(
        ngrams, ngrams.groupBy("run").count().where("count > 1"), "run"
    )
    shared_positions, next_positions = (
        F.sort_array(F.collect_list(F.col("pos") + offset)) for offset in (0, 1)
    )
    bounds = shared_ngrams.groupBy("seq").agg(
        F.array_except(shared_positions, next_positions).alias("start"),
        F.array_except(next_positions, shared_positions).alias("stop"),
    )
    symbols_expr = (
        f"slice(symbols, start + 1, stop - start + {min_lines - 1}) AS symbols"
    )
    segments = (
        sequences.join(bounds, "seq")
        .select("seq", "symbols", F.inline(F.arrays_zip("start", "stop")))
        .selectExpr("seq AS stretch", "start", symbols_expr)
    )
    return with_monotonic_id(
        segments, "stretch.doc", "stretch", "start"
    ).withColumnRenamed("label", "seq")


def _find_repeated_runs(segments: DataFrame, min_lines: int) -> DataFrame:
    """Return the repeated ``runs`` of each span ``seq`` as ``(pos, lcp, is_later)`` structs.

    An LCP interval extends as long as adjacent suffixes share at least ``min_lines`` symbols.
    """
    adjacent_suffixes = lcp_array(suffix_array(segments), segments)
    order = Order(["place"], [F.shiftright("place", 26), F.shiftright("place", 8)])
    interval_start = {"opened": f"if(lcp < {min_lines}, place, NULL)"}
    occurrences = stage_to_disk(
        with_preceding_aggregates(adjacent_suffixes, [], order, maxima=interval_start)
        .where(F.col("lcp") >= min_lines)
        .selectExpr(
            "coalesce(opened, 0) AS opened",
            "lcp",
            "explode(array(suffix, previous)) AS at",
        )
    )
    earliest = occurrences.groupBy("opened").agg(F.min("at").alias("earliest"))
    flagged = skew_join(occurrences, earliest, "opened").selectExpr(
        "at.*", "lcp", "at > earliest AS later"
    )
    run = F.expr("struct(start + pos AS pos, lcp, later AS is_later)")
    with_offsets = skew_join(flagged, segments.drop("symbols"), "seq")
    return with_offsets.groupBy(F.expr("stretch AS seq")).agg(
        F.collect_list(run).alias("runs")
    )


def _group_lines_by_document(spans: DataFrame, min_lines: int) -> DataFrame:
    """Map symbol runs back to line numbers and aggregate them per document.

    A span with null ``copies`` is a duplicate of an earlier span.
    """
    lines = F.col("lines")
    runs = F.coalesce("runs", F.array())
    duplicate_lines = F.transform(
        F.filter(runs, lambda run: run.is_later),
        lambda run: F.slice(lines, run.pos + 1, min_lines),
    )
    removed_lines = F.when(F.col("copies").isNull(), lines).otherwise(
        F.flatten(duplicate_lines)
    )
    run_lengths = F.transform(
        runs, lambda run: lines[run.pos + run.lcp - 1] - lines[run.pos] + 1
    )
    span_length = F.element_at(lines, -1) - lines[0] + 1
    longest_repeat = F.when(F.col("copies") == 1, F.array_max(run_lengths)).otherwise(
        span_length
    )
    return spans.groupBy(
        *(F.col("seq")[name].alias(name) for name in DOC_KEY_COLUMNS)
    ).agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list(removed_lines)))).alias(
            "removed_lines"
        ),
        F.max(longest_repeat).alias("longest_repeat"),
    )


def _remove_lines(lines: Column) -> Column:
    def build_result(nonblank_indices: Column) -> Column:
        removed_indices = F.transform(
            F.coalesce("removed_lines", F.array()), lambda i: nonblank_indices[i]
        )
        kept_lines = F.transform(
            F.array_except(index_range(F.size(lines)), removed_indices),
            lambda i: lines[i],
        )
        return F.struct(
            F.size(nonblank_indices).cast("long").alias("n_lines"),
            removed_indices.alias("removed_lines"),
            F.array_join(kept_lines, "\n").alias("kept_text"),
            F.coalesce("longest_repeat", F.lit(0)).cast("long").alias("longest_repeat"),
        )

    return bind(
        F.filter(index_range(F.size(lines)), lambda i: _has_word(lines[i])),
        build_result,
    )


def _has_word(line: Column) -> Column:
    return F.ltrim(line, F.lit(_WHITESPACE)) != ""


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace only when present, since ``btrim`` decodes the whole line."""
    padding_checks = (
        check(char)
        for char in _WHITESPACE
        for check in (line.startswith, line.endswith)
    )
    return F.when(
        reduce(or_, padding_checks), F.btrim(line, F.lit(_WHITESPACE))
    ).otherwise(line)
