"""Tests that winnowing finds the same matches as a brute-force comparison of all windows."""

import re
from collections import defaultdict

import pytest

from rangebook.llm import frames
from rangebook.llm.decontamination import find_contamination, winnow
from rangebook.llm.queries import contamination_report
from tests.llm.support import (
    sha256_hex,
    make_documents_df,
    collect_in_input_order,
    ascii_lower,
    make_edge_case_rows,
    make_text,
    read_sample_rows,
)
from tests.support.plans import get_plan_text, get_shuffle_stats
from tests.support.tables import collect_multiset, make_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_decontamination(texts: list, items: list, window: int = 10):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield len(words), sorted(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, -1])
def test_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    leaked_words = make_text(1, 30).split()
    items = [
        (1, " ".join(leaked_words)),
        (1, " ".join(leaked_words)),
        (2, "la " * 12),
        (3, None),
        (4, "?!"),
    ]
    items += [(5, "Short ITEM here"), (6, "Élan"), (None, make_text(2, 10))]
    items += [(10 + n, make_text(n, 7 + n, vocabulary=2)) for n in range(8)]
    rows = [
        (
            1,
            f"{make_text(3, 20)} {', '.join(leaked_words[5:15]).upper()}! {make_text(4, 9)} {' '.join(leaked_words[18:])}",
        ),
        (2, " ".join(leaked_words[:9])),
        (3, "la " * 40),
        (4, "a short_item\nhere, élan"),
        (5, "Élan"),
        (6, make_text(2, 10)),
        *((100 + n, make_text(100 + n, 80, vocabulary=2)) for n in range(20)),
        *make_edge_case_rows(),
    ]
    docs = make_documents_df(spark, rows, "n_hit", "Spans", "n_words", "item_id")
    actual = collect_in_input_order(
        find_contamination(docs, make_df(spark, BENCHMARK_SCHEMA, items))
    )
    expected = list(reference_decontamination([text for _, text in rows], items))
    matched_positions = [
        [pos for span in row["spans"] for pos in range(*span.values())]
        for row in actual
    ]
    assert [
        (r["n_words"], positions, r["item_ids"])
        for r, positions in zip(actual, matched_positions)
    ] == expected
    assert [row["n_hit"] for row in actual[:6]] == [22, 0, 40, 3, 1, 10]
    assert all(row["contaminated"] == (row["n_hit"] > 0) for row in actual)


def test_large_benchmark_is_not_broadcast_and_few_candidates_are_shuffled(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1000)
    docs = make_documents_df(spark, [(n, make_text(n, 1000)) for n in range(50)])
    items = make_df(
        spark, BENCHMARK_SCHEMA, [(n, make_text(n, 30)) for n in range(49, 200)]
    )
    result_df = find_contamination(docs, items).select("doc_id", "n_hit")
    assert [tuple(row) for row in result_df.collect() if row.n_hit] == [(49, 30)]
    assert not re.search(r"Broadcast.*(fingerprint|window)#", get_plan_text(result_df))
    assert (
        max(
            n_rows
            for columns, n_rows in get_shuffle_stats(result_df)
            if "words" in columns
        )
        < 300
    )


def test_winnowing_fingerprint_density_is_two_sevenths(spark):
    words_df = spark.createDataFrame(
        [(make_text(1, 5000).split(),)], "words array<string>"
    )
    assert winnow(words_df, window=10, gram=5).count() / 5000 == pytest.approx(
        2 / 7, abs=0.02
    )


def test_empty_tables(spark):
    items = make_df(spark, BENCHMARK_SCHEMA, [(1, "a b")])
    assert (
        collect_in_input_order(find_contamination(make_documents_df(spark, []), items))
        == []
    )
    (row,) = collect_in_input_order(
        find_contamination(make_documents_df(spark, [(1, "a b")]), items.limit(0))
    )
    assert (row["n_words"], row["spans"], row["contaminated"]) == (2, [], False)


def test_report_matches_brute_force_on_sample_corpus(spark, large_sample_dir):
    doc_ids, texts = zip(
        *read_sample_rows(large_sample_dir, "documents", "doc_id", "text")
    )
    items = read_sample_rows(large_sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            len(item_ids),
            sha256_hex(",".join(sorted(map(str, item_ids)))),
            bool(positions),
        )
        for doc_id, (n_words, positions, item_ids) in zip(
            doc_ids, reference_decontamination(texts, items)
        )
    ]
    assert any(row[-1] for row in expected)
    assert collect_multiset(
        contamination_report(spark, large_sample_dir)
    ) == collect_multiset(expected)
