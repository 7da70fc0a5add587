"""Tests for recompression-based substring deduplication against brute-force window counting."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rangebook.llm.arrays import hash_pairs
from rangebook.llm.queries import repeated_substring_report
from rangebook.llm.recompression import (
    find_anchors,
    hash_window_parses,
    compute_root_hashes,
)
from rangebook.llm.substring_dedup import remove_repeated_substrings
from tests.llm.support import (
    sha256_hex,
    make_documents_df,
    collect_in_input_order,
    make_edge_case_rows,
    make_text,
    read_sample_rows,
    split_words,
)
from tests.support.tables import collect_multiset


def reference_substring_dedup(texts: list, width: int):
    tokenized = [tuple(split_words(text)) for text in texts]
    windows = [
        [words[pos : pos + width] for pos in range(len(words) - width + 1)]
        for words in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for words, doc_windows in zip(tokenized, windows):
        starts = [
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ]
        removed = {pos for start in starts for pos in range(start, start + width)}
        yield len(words), sorted(removed), [
            w for pos, w in enumerate(words) if pos not in removed
        ]


@settings(max_examples=500, deadline=None)
@given(
    seed=st.integers(0, 2**32),
    vocabulary=st.sampled_from([1, 2, 3, 8, 1000]),
    window=st.integers(1, 60),
    period=st.integers(1, 70),
)
def test_equal_windows_have_equal_anchors_regardless_of_context(
    seed, vocabulary, window, period
):
    rng = np.random.default_rng(seed)
    passage = np.resize(rng.integers(vocabulary, size=period), window + 3)
    gaps = [rng.integers(vocabulary + 1, size=rng.integers(12)) for _ in range(6)]
    tokens = np.concatenate([part for gap in gaps for part in (gap, passage)]).astype(
        np.uint64
    )
    anchor_by_window = {}
    for start, (anchor_hash, pos) in enumerate(
        zip(*find_anchors(hash_pairs(tokens, seed), window))
    ):
        anchor = (anchor_hash, pos - start)
        assert 0 <= pos - start < window
        assert (
            anchor_by_window.setdefault(
                tokens[start : start + window].tobytes(), anchor
            )
            == anchor
        )


@settings(max_examples=500, deadline=None)
@given(
    seed=st.integers(0, 2**32),
    vocabulary=st.sampled_from([1, 2, 3, 8, 1000]),
    window=st.integers(1, 60),
    period=st.integers(1, 70),
)
def test_parse_hashes_match_iff_windows_are_equal(seed, vocabulary, window, period):
    rng = np.random.default_rng(seed)
    passage = np.resize(rng.integers(vocabulary, size=period), window + 3)
    gaps = [rng.integers(vocabulary + 1, size=rng.integers(12)) for _ in range(6)]
    tokens = np.concatenate([part for gap in gaps for part in (gap, passage)]).astype(
        np.uint64
    )
    parse_hashes = list(zip(*hash_window_parses(hash_pairs(tokens, seed), window)))
    windows = [
        tokens[pos : pos + window].tobytes() for pos in range(len(tokens) - window + 1)
    ]
    assert (
        len(set(parse_hashes))
        == len(set(windows))
        == len(set(zip(parse_hashes, windows, strict=True)))
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=30).map(tuple), min_size=1
    )
)
def test_root_hashes_match_iff_passages_are_equal(passages):
    def hash_passages(batch: list[tuple]) -> list[int]:
        word_hashes = hash_pairs(np.concatenate(batch).astype(np.uint64), 7)
        return compute_root_hashes(
            word_hashes, np.array([len(passage) for passage in batch])
        ).tolist()

    root_hashes = hash_passages(passages)
    assert root_hashes == [hash_passages([passage])[0] for passage in passages]
    assert len(set(root_hashes)) == len(set(passages))


def test_anchors_are_sparse_relative_to_windows():
    anchor_hashes, _ = find_anchors(
        hash_pairs(np.arange(20_000, dtype=np.uint64), 0), window=35
    )
    assert len(set(anchor_hashes)) < len(anchor_hashes) / 7


@pytest.mark.parametrize("window", [12, 35])
def test_matches_brute_force(spark, window):
    full_window = make_text(1, window)
    short_text = make_text(2, window - 1)
    words = make_text(3, window).split()
    texts = [
        f"Before,\tthis:\n{full_window}\nand  after.",
        f"{make_text(4, 50)} {full_window}",
        *(f"a {short_text} b", f"c {short_text} d", full_window.upper()),
        *(" ".join(words), " ".join(words[:5]), " ".join(words[5:])),
        *(
            "la " * window,
            "mi " * (window + 1),
            "do re " * 40,
            f"{make_text(5, 40)} x {make_text(5, 40)}",
        ),
        *(make_text(seed, 150, vocabulary=2) for seed in range(10, 20)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs_df = make_documents_df(spark, rows, "n_words", "starts", "kept_text")
    result_rows = collect_in_input_order(remove_repeated_substrings(docs_df, window))
    removed = [
        [pos for span in row["removed_spans"] for pos in range(*span.values())]
        for row in result_rows
    ]
    actual = [
        (r["n_words"], positions, split_words(r["kept_text"]))
        for r, positions in zip(result_rows, removed)
    ]
    assert actual == list(reference_substring_dedup([text for _, text in rows], window))
    assert [row["n_removed"] for row in result_rows] == [
        len(positions) for positions in removed
    ]
    assert result_rows[0]["kept_text"] == "Before,\tthis:\nand  after."
    assert all(
        row["kept_text"] == (row["text"] or "")
        for row in result_rows
        if not row["n_removed"]
    )


@pytest.mark.parametrize("window", [1, 35])
def test_detects_single_excerpt_of_heavily_duplicated_passage(spark, window):
    passage = make_text(1, 200)
    texts = [passage] * 50 + [
        f"{make_text(2, 40)} {' '.join(passage.split()[60:95])} {make_text(3, 40)}"
    ]
    actual = collect_in_input_order(
        remove_repeated_substrings(
            make_documents_df(spark, [*enumerate(texts)]), window
        )
    )
    expected = [
        kept_words for *_, kept_words in reference_substring_dedup(texts, window)
    ]
    assert [split_words(row["kept_text"]) for row in actual] == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_input_and_blank_documents(spark, rows):
    actual = collect_in_input_order(
        remove_repeated_substrings(make_documents_df(spark, rows))
    )
    assert [row["n_words"] for row in actual] == [0] * len(rows)


def test_report_matches_reference_on_sample_corpus(spark, large_sample_dir):
    doc_ids, texts = zip(
        *read_sample_rows(large_sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (doc_id, n_words, len(removed), sha256_hex(" ".join(kept_words)))
        for doc_id, (n_words, removed, kept_words) in zip(
            doc_ids, reference_substring_dedup(texts, 35)
        )
    ]
    assert collect_multiset(
        repeated_substring_report(spark, large_sample_dir)
    ) == collect_multiset(expected)
