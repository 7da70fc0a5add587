"""Tests for fill-in-the-middle against a reference based on regexes and string slicing."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rangebook.llm.fill_in_middle import Sentinels, fill_in_middle, restore_text
from rangebook.llm.queries import infilling_report
from rangebook.llm.swar import Units
from tests.llm.support import (
    sha256_hex,
    make_documents_df,
    collect_in_input_order,
    make_edge_case_rows,
    make_text,
    read_sample_rows,
)
from tests.support.plans import get_plan_text
from tests.support.tables import collect_multiset

PATTERNS = {
    "character": r"(?s).",
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
}
RESULT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")


def reference_fill_in_middle(
    doc_id, text, unit="word", percent=50, spm_percent=80, seed=42
) -> tuple:
    text = text or ""
    units = re.findall(PATTERNS[unit], text)
    digest = sha256_hex(f"{seed}:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return len(units), "plain", None, None, text
    low, high = sorted(h % (len(units) + 1) for h in (h1, h2))
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    if h4 % 100 < spm_percent:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@pytest.mark.parametrize("unit", PATTERNS)
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.none() | st.text("a \t\n\r\x08\x0e\x1f!\x00\x85\x89\xa0é€😀", max_size=25)
    )
)
def test_finds_unit_boundaries_at_any_byte_alignment(unit, texts):
    units = Units.of(pa.array(["skipped", *texts], pa.string())[1:], unit)
    expected_units = [re.findall(PATTERNS[unit], text or "") for text in texts]
    assert units.counts().tolist() == [len(matches) for matches in expected_units]
    for n in range(26):
        unit_counts = np.minimum(units.counts(), n)
        byte_lengths = units.bytes_in(unit_counts)
        assert byte_lengths.tolist() == [
            len("".join(matches[:n]).encode()) for matches in expected_units
        ]
        assert units.units_in(byte_lengths).tolist() == unit_counts.tolist()


@pytest.mark.parametrize("unit", PATTERNS)
def test_edge_cases_match_reference_and_round_trip(spark, unit):
    sentinel_like_texts = [
        "<",
        "<P",
        "S>",
        "<<M",
        "a <S> b",
        "<M>",
        "<P<S<M",
        "> >",
        "x\n",
        " x ",
    ]
    texts = [
        *sentinel_like_texts * 5,
        *(make_text(n, n).replace("a ", "ä\n") for n in range(40)),
    ]
    rows = make_edge_case_rows() + list(enumerate(texts))
    fim_df = fill_in_middle(
        make_documents_df(spark, rows, "form", "OUTPUT"), unit, 90, 50, seed=7
    )
    actual = collect_in_input_order(
        fim_df.withColumn("again", restore_text(F.col("output"), F.col("form")))
    )
    expected = [reference_fill_in_middle(*row, unit, 90, 50, 7) for row in rows]
    assert [tuple(row[name] for name in RESULT_COLUMNS) for row in actual] == expected
    assert [row["again"] for row in actual] == [text or "" for _, text in rows]
    assert {row["form"] for row in actual} == {"plain", "psm", "spm"}


def test_custom_sentinels_allow_default_sentinels_in_text(spark):
    sentinels = Sentinels("<|pre|>", "<|suf|>", "<|mid|>")
    rows = [(1, "a <P> b <M> c"), (2, "a <|mid|> b")]
    fim_df = fill_in_middle(
        make_documents_df(spark, rows), percent=100, spm_percent=0, sentinels=sentinels
    )
    actual = collect_in_input_order(
        fim_df.withColumn(
            "again", restore_text(F.col("output"), F.col("form"), sentinels)
        )
    )
    assert [(row["form"], row["again"]) for row in actual] == [
        ("psm", rows[0][1]),
        ("plain", rows[1][1]),
    ]


@pytest.mark.parametrize("marks", ["a,a,b", "ab,bc,d", "##,b,c", ",b,c"])
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks.split(","))


def test_empty_input_returns_empty_result(spark):
    fim_df = fill_in_middle(make_documents_df(spark, []))
    assert (
        fim_df.isEmpty()
        and tuple(fim_df.columns[-len(RESULT_COLUMNS) :]) == RESULT_COLUMNS
    )


def test_report_matches_reference_without_shuffle(spark, large_sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(
        large_sample_dir, "documents", "doc_id", "text"
    ):
        *metrics, output = reference_fill_in_middle(doc_id, text)
        expected.append((doc_id, *metrics, sha256_hex(output), sha256_hex(text or "")))
    report_df = infilling_report(spark, large_sample_dir)
    assert collect_multiset(report_df) == collect_multiset(expected)
    assert (
        "Exchange" not in get_plan_text(report_df)
        and get_plan_text(report_df).count("ArrowEvalPython") == 1
    )
