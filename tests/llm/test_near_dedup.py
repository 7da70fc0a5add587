"""Tests that sketch-based deduplication finds the same clusters as an all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from rangebook.llm import near_dedup, tiles
from rangebook.llm.near_dedup import find_near_duplicates
from rangebook.llm.queries import near_duplicate_report
from rangebook.llm.sketches import SimilarityConfig
from tests.llm.support import (
    make_documents_df,
    collect_in_input_order,
    ascii_lower,
    make_edge_case_rows,
    make_text,
    read_sample_rows,
    split_words,
)
from tests.support.settings import losing_executors
from tests.support.tables import collect_multiset


def reference_near_dedup(rows: list[tuple], width: int) -> list[tuple]:
    def extract_shingles(words):
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = [
        extract_shingles(split_words(ascii_lower(text))) for _, text in rows
    ]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            min_size
            and 5 * min_size >= 4 * max_size
            and 9 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * (min_size + max_size)
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), component_id, row[0] == component_id)
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    ]


def edited(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def make_templated_text(seed: int, n_slots: int) -> str:
    """Generate text from a fixed template in which every eighth word has two possible values."""
    rng = random.Random(seed)
    words = make_text(n_slots, 8 * n_slots).split()
    words[4::8] = [word + rng.choice("xy") for word in words[4::8]]
    return " ".join(words)


def collect_dedup_results(docs_df, likeness: SimilarityConfig) -> list[tuple]:
    result_rows = collect_in_input_order(find_near_duplicates(docs_df, likeness))
    return [
        (r["doc_id"], r["n_shingles"], r["component_id"], r["kept"])
        for r in result_rows
    ]


def test_matches_brute_force_around_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_COMPARISONS_PER_MEMBER", 1)
    chain_words = make_text(1, 700).split()
    shared_prefix = make_text(2, 100)
    texts = [
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 500, 10)),
        *(edited(make_text(3, 300), seed, 2 + seed % 9) for seed in range(120)),
        *(
            f"{shared_prefix} {make_text(seed, 5 + seed % 30)}"
            for seed in range(200, 260)
        ),
        *(make_text(seed, 30, vocabulary=2) for seed in range(60)),
        *(make_text(4, 104), make_text(4, 84), make_text(5, 104), make_text(5, 83)),
        *(
            "Two words",
            "two\nWORDS ",
            "words two",
            "É",
            "é",
            "la " * 5,
            "la " * 50,
            "la la",
        ),
    ]
    doc_ids = random.Random(0).sample(range(1000), len(texts))
    rows = [*zip(doc_ids, texts), (None, make_text(4, 103)), *make_edge_case_rows()]
    with losing_executors(spark):
        actual = collect_dedup_results(
            make_documents_df(spark, rows, "kept", "node", "size"), SimilarityConfig()
        )
    assert actual == reference_near_dedup(rows, width=5)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each verification call."""
    pair_counts = []
    original_verify = near_dedup._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_dedup, "_verified", count_and_verify)
    return pair_counts


def test_large_cluster_requires_few_comparisons(spark, compared):
    rows = [(seed, edited(make_text(1, 200), seed % 1000, 1)) for seed in range(1500)]
    actual = collect_in_input_order(
        find_near_duplicates(make_documents_df(spark, rows))
    )
    assert {row["component_id"] for row in actual} == {0}
    assert sum(compared) < 5000


def test_templated_pages_produce_few_candidate_pairs(spark, compared):
    rows = [(seed, make_templated_text(seed, 75)) for seed in range(500)]
    rows += [
        (500 + seed, edited(make_templated_text(seed, 75), seed, 12 + seed))
        for seed in range(10)
    ]
    assert collect_dedup_results(
        make_documents_df(spark, rows), SimilarityConfig(shingle_words=4)
    ) == reference_near_dedup(rows, width=4)
    assert sum(compared) < 0.05 * len(rows) * (len(rows) - 1) / 2


def test_small_block_size_preserves_clusters_of_templated_pages(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_NODES", 40)
    rows = [
        (seed, make_templated_text(seed, 32) + " and more" * (seed % 4))
        for seed in range(400)
    ]
    expected = reference_near_dedup(rows, width=4)
    assert 100 < sum(is_kept for *_, is_kept in expected) < 380
    assert (
        collect_dedup_results(
            make_documents_df(spark, rows), SimilarityConfig(shingle_words=4)
        )
        == expected
    )


@pytest.mark.parametrize("universe", [1, 300, 30_000, 10**12])
def test_overlap_counts_are_exact_for_rare_and_frequent_values(universe):
    rng = random.Random(universe)
    sets = [
        {int(universe * rng.random() ** 3) for _ in range(10 * n)} for n in range(130)
    ]
    left, right = sets[::2], sets[1::3]
    columns = (pa.chunked_array([list(map(list, side))]) for side in (left, right))
    assert tiles.count_overlaps(*columns).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


def test_empty_input_returns_empty_result(spark):
    assert (
        collect_in_input_order(find_near_duplicates(make_documents_df(spark, []))) == []
    )


def test_config_rejects_undersized_sketch():
    assert SimilarityConfig().min_agreement == 30
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(sketch_size=8)


def test_report_matches_reference_on_sample_corpus(spark, large_sample_dir):
    expected = reference_near_dedup(
        read_sample_rows(large_sample_dir, "documents", "doc_id", "text"), width=4
    )
    assert collect_multiset(
        near_duplicate_report(spark, large_sample_dir)
    ) == collect_multiset(expected)
