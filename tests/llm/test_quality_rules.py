"""Tests for line rules on handwritten examples and metrics against a pure Python reference."""

import re
from collections import Counter

from rangebook.llm.quality_rules import apply_quality_rules
from rangebook.llm.queries import quality_rule_report
from tests.llm.support import (
    make_documents_df,
    collect_in_input_order,
    make_edge_case_rows,
    make_text,
    read_sample_rows,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_removes_failing_lines_and_rejects_heavily_filtered_documents(spark):
    body = make_text(1, 60) + "."
    # Synthetic navigation, boilerplate and noise lines.
    bad_lines = [
        "Home | News | Contact",
        "All Rights Reserved.",
        "BUY!! NOW!! $$$",
        "no sentence here",
    ]
    rows = [
        (1, "\n".join([*bad_lines[:2], body, "", *bad_lines[2:]])),
        (2, f"{make_text(2, 60)}\nFine."),
        (3, body),
    ]
    cleaned, rejected, unchanged = collect_in_input_order(
        apply_quality_rules(make_documents_df(spark, rows))
    )
    assert [tuple(line.values()) for line in cleaned["removed_lines"]] == [
        (0, "navigation"),
        (1, "boilerplate"),
        (4, "punctuation"),
        (5, "punctuation"),
    ]
    assert (cleaned["clean_text"], cleaned["kept"]) == (body + "\n", True)
    assert (rejected["clean_text"], rejected["base_failed"], rejected["kept"]) == (
        "Fine.",
        False,
        False,
    )
    assert (unchanged["clean_text"], unchanged["lost_share"], unchanged["kept"]) == (
        body,
        0,
        True,
    )


def test_metrics_match_reference(spark):
    texts = ["a\n\na\n \n \na\r\n#<b>", "la " * 8, "la " * 9, "la " * 20_000]
    texts += [make_text(seed, 19 + seed, vocabulary=2) + "." for seed in range(30)]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = collect_in_input_order(
        apply_quality_rules(make_documents_df(spark, rows, "kept", "N_WORDS", "lines"))
    )
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in actual] == [
        reference_metrics(t) for _, t in rows
    ]
    assert not any(row["kept"] for row in actual if row["base_failed"])
    assert (
        collect_in_input_order(apply_quality_rules(make_documents_df(spark, []))) == []
    )


def test_report_agrees_with_sample_corpus_labels(spark, large_sample_dir):
    report = {
        row.doc_id: row
        for row in quality_rule_report(spark, large_sample_dir).collect()
    }
    for doc_id, text in read_sample_rows(
        large_sample_dir, "documents", "doc_id", "text"
    ):
        assert tuple(
            report[doc_id][name] for name in METRIC_COLUMNS
        ) == reference_metrics(text)
    labels = read_sample_rows(large_sample_dir, "labels", "doc_id", "quality")
    label_matches = [
        report[doc_id].kept == label
        for doc_id, label in labels
        if not report[doc_id].base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
