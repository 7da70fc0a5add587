"""Tests that source targets match hand-computed values and sampled mixes approximate them."""

import struct
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from rangebook.llm import frames
from rangebook.llm.mixing import mix_sources, plan_mix, compute_source_rates
from rangebook.llm.queries import mixing_report
from tests.llm.support import (
    make_documents_df,
    collect_in_input_order,
    make_edge_case_rows,
    split_words,
)
from tests.support.tables import collect_with_floats


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 690, "a": 100, "é": 10, "😀": 0, None: 200}
    docs_df = make_documents_df(
        spark, [(1, "w " * size) for size in sizes.values()], source=list(sizes)
    )
    rates = {
        row[0]: row[1:]
        for row in collect_with_floats(compute_source_rates(docs_df, (1, 2, 3)))
    }
    assert rates == {
        "B": pytest.approx((690, 1, 670 / 3, 670 / 3 / 690)),
        "a": (100, 2, 300, 3),
        "é": (10, 3, 30, 3),
        "😀": (0, 1, 0, 0),
        None: pytest.approx((200, 2, 1340 / 3, 1340 / 3 / 200)),
    }
    named_rates_df = compute_source_rates(
        docs_df, {"a": 1, None: 1, "absent": 5}, budget=2
    )
    assert dict(
        collect_with_floats(named_rates_df.where("target > 0"), "source", "target")
    ) == {"a": 300, None: 600}


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, -1])
def test_copy_counts_are_stochastically_rounded_rates(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(doc_id, "one two") for doc_id in range(5000)]
    docs_df = make_documents_df(
        spark, rows, "rate", "copy", source=["big"] * 4000 + [None] * 1000
    )
    copies = [row["copies"] for row in collect_in_input_order(plan_mix(docs_df, [1]))]
    assert set(copies[:4000]) == {0, 1} and set(copies[4000:]) == {2, 3}
    assert [sum(copies[:4000]), sum(copies[4000:])] == pytest.approx(
        [2500, 2500], rel=0.04
    )
    mixed_rows = collect_in_input_order(mix_sources(docs_df.repartition(3), [1]))
    expected = [
        (row_index, copy_index)
        for row_index, count in enumerate(copies)
        for copy_index in range(count)
    ]
    assert sorted((row["number"], row["copy"]) for row in mixed_rows) == expected
    assert {row["rate"] for row in mixed_rows} == {"mine"}


def test_copy_counts_match_reference_and_duplicates_are_sampled_independently(spark):
    def hash_to_uniform(doc_id: int, text: str, *occurrence: int) -> float:
        state = xxh64_intdigest(struct.pack("<i", 5), seed=42)
        for value in (doc_id, xxh64_intdigest(text.encode(), seed=42), *occurrence):
            state = xxh64_intdigest(struct.pack("<Q", value), seed=state)
        return (state >> 11) / 2**53

    rows = [(7, "one two")] * 3000 + [(n, f"word {n}") for n in range(10, 1010)]
    docs_df = make_documents_df(
        spark, rows, source=["equal"] * 3000 + ["varied"] * 1000
    )
    copies = [
        row["copies"]
        for row in collect_in_input_order(plan_mix(docs_df, [2, 3], seed=5))
    ]
    assert copies[3000:] == [2 + (hash_to_uniform(*row) < 0.4) for row in rows[3000:]]
    expected_count = sum(
        hash_to_uniform(*rows[0], occurrence) < 1600 / 3000
        for occurrence in range(1, 3001)
    )
    assert sum(copies[:3000]) == expected_count == pytest.approx(1600, rel=0.05)


def test_handles_edge_cases_and_empty_input(spark):
    rows = make_edge_case_rows()
    plan_rows = collect_in_input_order(
        plan_mix(make_documents_df(spark, rows, "size", source=[None] * len(rows)), [1])
    )
    assert [(r["size"], r["copies"]) for r in plan_rows] == [
        (len(split_words(t)), 1) for _, t in rows
    ]
    assert (
        collect_in_input_order(
            mix_sources(make_documents_df(spark, [], source=[]), [1])
        )
        == []
    )


def test_report_approximates_targets_on_sample_corpus(spark, large_sample_dir):
    sampled_sizes = Counter()
    variance = Counter()
    targets = {}
    total_size = 0
    for row in mixing_report(spark, large_sample_dir).collect():
        assert row.taken <= 3 * row.size and row.target <= 3 * row.source_size
        sampled_sizes[row.source] += row.taken
        variance[row.source] += row.size**2 / 4
        targets[row.source], total_size = row.target, total_size + row.size
    assert sum(targets.values()) == pytest.approx(total_size)
    assert all(
        abs(sampled_sizes[source] - targets[source]) < 3 * variance[source] ** 0.5
        for source in targets
    )
