"""Tests that each pipeline stage applies its filter and passes other data through unchanged."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    make_documents_df,
    collect_in_input_order,
    make_edge_case_rows,
    make_text,
)
from tests.support.tables import make_df

CONFLICTING_COLUMNS = (
    "selected",
    "kept",
    "kept_text",
    "removed_lines",
    "contaminated",
    "n_words",
    "rate",
)


def write_corpus(spark, output_dir, rows: list[tuple], labels: list[tuple]) -> str:
    tables = {
        "documents": make_documents_df(
            spark, rows, *CONFLICTING_COLUMNS, source=[None] * len(rows)
        ),
        "labels": make_df(spark, "doc_id bigint, quality bigint, toxic bigint", labels),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(1, make_text(777, 12))]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture
def inputs(monkeypatch) -> list[list[dict]]:
    """Capture the input rows of each pipeline stage."""
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(collect_in_input_order(docs))
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return stage_inputs


def test_each_stage_removes_expected_content(spark, tmp_path, inputs):
    # Synthetic low-quality documents.
    low_quality_rows = [
        (100 + i, make_text(i + 100, 40).replace(" ", "### ")) for i in range(21)
    ]
    clean_rows = [(i, make_text(i, 60) + ".") for i in range(60)]
    injected_rows = [
        (200, clean_rows[0][1]),
        (201, f"{make_text(201, 30)}\n{clean_rows[1][1]}"),
        (202, clean_rows[2][1] + " Indeed."),
        (203, f"{make_text(203, 30)} {make_text(777, 12)}"),
    ]
    labels = (
        [(doc_id, 1, 0) for doc_id, _ in clean_rows]
        + [(doc_id, 0, 0) for doc_id, _ in low_quality_rows[:20]]
        + [(None,) * 3]
    )
    rows = [*clean_rows, *low_quality_rows, *injected_rows, *make_edge_case_rows()[:-1]]
    output_rows = collect_in_input_order(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, labels))
    )

    row_indices = [
        {row["number"] for row in stage_rows} for stage_rows in (*inputs, output_rows)
    ]
    dropped_ids = [
        sorted(rows[n][0] for n in before - after)
        for before, after in zip(row_indices, row_indices[1:])
    ]
    assert dropped_ids == [
        [doc_id for doc_id, _ in low_quality_rows],
        [200],
        [202, 9006],
        [203],
        [],
    ]
    changed_texts = {
        row["doc_id"]: row["text"]
        for row in output_rows
        if row["text"] != rows[row["number"]][1]
    }
    assert changed_texts == {201: make_text(201, 30)}
    assert all(list(stage_rows[0]) == list(inputs[0][0]) for stage_rows in inputs)
    assert all(
        row[name] == "mine" for row in output_rows for name in CONFLICTING_COLUMNS
    )


def test_empty_corpus_runs_through_all_stages(spark, tmp_path, inputs):
    assert (
        collect_in_input_order(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
        )
        == []
    )
    assert inputs == [[]] * 5
