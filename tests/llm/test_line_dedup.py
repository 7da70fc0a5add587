"""Tests for the suffix array and line deduplication against brute-force references."""

import random
from collections import defaultdict
from itertools import takewhile

import pytest

from rangebook.llm.line_dedup import remove_repeated_lines
from rangebook.llm.queries import repeated_line_report
from rangebook.llm.suffix_array import lcp_array, suffix_array
from tests.llm.support import (
    sha256_hex,
    make_documents_df,
    collect_in_input_order,
    make_edge_case_rows,
    make_text,
    read_sample_rows,
)
from tests.support.settings import losing_executors
from tests.support.tables import collect_multiset

WHITESPACE = " \t\x0b\f\r"


def common_prefix_length(left: list, right: list) -> int:
    return len(list(takewhile(lambda pair: pair[0] == pair[1], zip(left, right))))


def reference_line_dedup(
    rows: list[tuple], min_lines: int, width: int = 50
) -> list[tuple]:
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    raw_lines = {row: (row[1] or "").split("\n") for row in sorted_rows}
    line_numbers = {
        row: [n for n, line in enumerate(raw_lines[row]) if line.strip(WHITESPACE)]
        for row in sorted_rows
    }
    lines = {
        row: [raw_lines[row][n].strip(WHITESPACE) for n in line_numbers[row]]
        for row in sorted_rows
    }
    occurrences = defaultdict(list)
    removed = defaultdict(set)
    longest_repeat = defaultdict(int)
    for row in sorted_rows:
        for pos, line in enumerate(lines[row]):
            for prev_row, prev_pos in occurrences[line]:
                length = common_prefix_length(
                    lines[row][pos:], lines[prev_row][prev_pos:]
                )
                if (
                    sum(
                        -(-len(matched_line) // width)
                        for matched_line in lines[row][pos : pos + length]
                    )
                    >= min_lines
                ):
                    removed[row].update(line_numbers[row][pos : pos + length])
                    longest_repeat.update(
                        {r: max(longest_repeat[r], length) for r in (row, prev_row)}
                    )
            occurrences[line].append((row, pos))
    kept_texts = {
        r: "\n".join(line for n, line in enumerate(raw_lines[r]) if n not in removed[r])
        for r in raw_lines
    }
    return [
        (len(lines[row]), sorted(removed[row]), longest_repeat[row], kept_texts[row])
        for row in rows
    ]


def test_suffix_and_lcp_arrays_match_naive_sort(spark):
    rng = random.Random(0)
    sequences = [[rng.randrange(2) for _ in range(size)] for size in (0, 1, 9, 25, 40)]
    sequences += [[1] * 15, [1] * 7 + [2], sequences[3][10:]]
    sequences_df = spark.createDataFrame(
        list(enumerate(sequences)), "seq int, symbols array<long>"
    )
    actual = (
        lcp_array(suffix_array(sequences_df, head=2), sequences_df)
        .orderBy("place")
        .collect()
    )
    expected = sorted(
        (s[pos:], seq, pos) for seq, s in enumerate(sequences) for pos in range(len(s))
    )
    assert [
        (row.place, tuple(row.previous), tuple(row.suffix), row.lcp) for row in actual
    ] == [
        (rank, previous[1:], current[1:], common_prefix_length(previous[0], current[0]))
        for rank, (previous, current) in enumerate(zip(expected, expected[1:]), 1)
    ]


@pytest.mark.parametrize("min_lines", [2, 5])
def test_matches_brute_force(spark, min_lines):
    rng = random.Random(1)
    paragraph = make_text(1, 40)
    texts = [
        f"{paragraph}\n}}\nend",
        f"start\n\n {paragraph}\r\n}}\nother\n}}",
        "x\n" * 20,
    ]
    texts += [
        "\n".join(rng.choices(["a", "b", "c", "", make_text(2, 9)], k=12))
        for _ in range(25)
    ]
    rows = [(None, paragraph), *enumerate(texts), (1, texts[1]), *make_edge_case_rows()]
    docs_df = make_documents_df(spark, rows, "removed_lines", "n_lines", "seq")
    with losing_executors(spark):
        actual = collect_in_input_order(remove_repeated_lines(docs_df, min_lines))
    columns = ("n_lines", "removed_lines", "longest_repeat", "kept_text")
    assert [
        tuple(row[name] for name in columns) for row in actual
    ] == reference_line_dedup(rows, min_lines)
    assert [row["kept_text"] for row in actual[:3]] == [
        "",
        texts[0],
        "start\n\nother\n}",
    ]


def test_report_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, n_lines, len(removed), longest_repeat, sha256_hex(kept_text))
        for (doc_id, _), (n_lines, removed, longest_repeat, kept_text) in zip(
            rows, reference_line_dedup(rows, 2)
        )
    ]
    assert collect_multiset(
        repeated_line_report(spark, sample_dir).drop("removed_lines")
    ) == collect_multiset(expected)
