"""Line-level quality rules, using only DataFrame functions and no shuffle.

Each line is checked independently and removed if it fails. A document is rejected if too much of
its text is removed.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangebook.llm.frames import (
    bind,
    index_range,
    sanitized_text,
    with_struct_fields,
    split_words,
)

# Lowercase phrases from legal notices, consent banners and page templates.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "skip to content",
    "spdx-license-identifier",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_SENTENCE_END = "[.!?…。！？؟।]"
_NOISE_CHAR = r"[!?#$%&*<>=@^~{}\\]"
_MENU_SEPARATOR = "[|›·•]"
_SYMBOL = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level rules, followed by those for the document-level rules."""

    max_mark_percent: int = 12
    min_menu_entry_chars: int = 25
    max_boilerplate_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    max_lost_percent: int = 50
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove lines flagged by ``first_line_violation`` and mark which documents to keep.

    Adds these metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one) and ``n_repeat_words`` (words in
    duplicate n-grams). ``base_failed`` is true if the text is too short or too repetitive.

    Also adds the cleaning results: ``clean_text``, ``removed_lines`` as ``(line, fault)`` with
    zero-based line numbers, and ``lost_share``, the fraction of line characters removed. A document
    is ``kept`` unless it is ``base_failed`` or more than ``max_lost_percent`` was removed. An empty
    or null text has all metrics equal to 0 and is rejected as too short. Each row is evaluated
    independently, including duplicates.
    """
    with_metrics = with_struct_fields(
        docs, bind(sanitized_text(), lambda text: _compute_quality_metrics(text, rules))
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    flagged = with_metrics.withColumn(
        "base_failed", (n_words < rules.min_words) | is_repetitive
    )
    within_loss_limit = F.col("lost_share") <= rules.max_lost_percent / 100
    return flagged.withColumn("kept", ~F.col("base_failed") & within_loss_limit)


def first_line_violation(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule that a line violates, or null. Blank lines always pass.

    - ``navigation``: two or more separators split it into short entries, as in a menu.
    - ``boilerplate``: it is short and contains a boilerplate phrase.
    - ``punctuation``: it has no sentence-ending punctuation, or three or more noise characters make
      up more than ``max_mark_percent`` of it.
    """
    length = F.length(line).cast("long")
    is_menu = bind(
        F.regexp_count(line, F.lit(_MENU_SEPARATOR)).cast("long"),
        lambda n_separators: (n_separators >= 2)
        & (length < (n_separators + 1) * rules.min_menu_entry_chars),
    )
    is_noisy = bind(
        F.regexp_count(line, F.lit(_NOISE_CHAR)).cast("long"),
        lambda n_marks: (n_marks >= 3)
        & (100 * n_marks > rules.max_mark_percent * length),
    )
    boilerplate_pattern = "|".join(map(re.escape, rules.boilerplate_phrases))
    has_boilerplate = (
        F.lower(line).rlike(boilerplate_pattern)
        if boilerplate_pattern
        else F.lit(False)
    )
    return (
        F.when(~line.rlike(r"\S"), None)
        .when(is_menu, "navigation")
        .when((length <= rules.max_boilerplate_chars) & has_boilerplate, "boilerplate")
        .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
    )


def _compute_quality_metrics(text: Column, rules: QualityRules) -> Column:
    def check_line(line: Column, line_number: Column) -> Column:
        violation = first_line_violation(line, rules)
        return F.struct(
            line_number.alias("line"), violation.alias("fault"), line.alias("text")
        )

    def build_metrics(parsed: Column) -> Column:
        words, lines = parsed.words, parsed.lines
        nonblank_lines = F.filter(lines.text, lambda line: line.rlike(r"\S"))
        failed = F.filter(lines, lambda line: line.fault.isNotNull())
        passed = F.filter(lines, lambda line: line.fault.isNull())
        counts = {
            "n_words": F.size(words),
            "word_chars": _count_chars(words),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(nonblank_lines)
            - F.size(F.array_distinct(nonblank_lines)),
            "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        }
        lost_share = _count_chars(failed.text) / F.greatest(
            _count_chars(lines.text), F.lit(1)
        )
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            F.array_join(passed.text, "\n").alias("clean_text"),
            F.transform(failed, lambda line: line.dropFields("text")).alias(
                "removed_lines"
            ),
            lost_share.alias("lost_share"),
        )

    lines = F.transform(F.split(text, "\n"), check_line)
    return bind(
        F.struct(split_words(text).alias("words"), lines.alias("lines")), build_metrics
    )


def _count_chars(texts: Column) -> Column:
    return F.length(F.concat_ws("", texts))


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Most texts have no duplicate n-grams, which a check for distinct hashes confirms cheaply. For
    the rest, the n-grams are sorted and compared as strings.
    """
    starts = index_range(F.size(words) - ngram_size + 1)

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start + 1, ngram_size)

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.text.isin(F.get(ngrams, i - 1).text, F.get(ngrams, i + 1).text)

        return F.sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(duplicate_starts: Column) -> Column:
        covered_counts = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                F.get(duplicate_starts, i + 1) - start, F.lit(ngram_size)
            ),
        )
        return F.aggregate(covered_counts, F.lit(0), lambda acc, x: acc + x)

    hashes = F.transform(starts, lambda start: F.xxhash64(ngram_at(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", ngram_at(start)).alias("text"), start.alias("start")
        ),
    )
    exact_count = bind(
        bind(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(starts), 0).otherwise(
        exact_count
    )
