"""Tests for the toxicity and quality classifiers: held-out labels, known models and edge cases."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rangebook.llm.learning import SparseMatrix, sample_training_docs
from rangebook.llm.quality_classifier import (
    N_BUCKETS,
    QualityModel,
    fit_cumulative_logit,
    fit_quality,
    score_quality,
    select_by_quality,
)
from rangebook.llm.queries import quality_grade_report, read_table, toxicity_report
from rangebook.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    make_documents_df,
    collect_in_input_order,
    make_edge_case_rows,
    make_text,
    read_sample_rows,
)
from tests.support.tables import collect_multiset, make_df

TOXIC = "doc_id bigint, toxic bigint"
GRADES = "doc_id bigint, grade bigint"


@pytest.fixture(scope="module")
def corpus_dir(samples) -> str:
    return str(samples / "sf0.1")


def test_toxicity_on_held_out_labels(spark, corpus_dir):
    report = {row.doc_id: row for row in toxicity_report(spark, corpus_dir).collect()}
    assert all(
        r.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, r in report.items()
    )
    assert all(
        0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in report.values()
    )
    labels = read_sample_rows(corpus_dir, "labels", "doc_id", "toxic")
    confusion_matrix = collect_multiset(
        [
            (toxic, report[doc_id].predicted)
            for doc_id, toxic in labels
            if report[doc_id].held_out
        ]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_toxicity_recall_and_false_positive_rate_with_clean_padding(spark, corpus_dir):
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(docs, labels.where("doc_id % 3 > 0"))
    held_out = (
        docs.join(labels.where("doc_id % 3 = 0"), "doc_id").orderBy("doc_id").collect()
    )
    clean_text = " ".join(row.text for row in held_out if not row.toxic)
    padded = [
        (
            row.toxic,
            f"{clean_text[900 * i :][:10_000]} {row.text} {clean_text[900 * i :][10_000:20_000]}",
        )
        for i, row in enumerate(held_out)
    ]
    scored = score_toxicity(make_documents_df(spark, padded), model)
    confusion_matrix = collect_multiset(scored.selectExpr("doc_id", "toxicity >= 0.7"))
    assert confusion_matrix[1, True] >= 0.9 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, True] <= 0.03 * confusion_matrix[0, False]


def test_toxicity_scores_full_text_and_handles_edge_cases(spark):
    # "Zorgwit" is an insult made up for the test.
    rows = [(i, make_text(i, 30) + " zorgwit" * (i % 4 == 0)) for i in range(200)]
    labels = [(i, int(i % 4 == 0)) for i in range(200)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (9001, 0),
    ]
    rows += [(500, make_text(500, 5000) + " ZORGWITS!" * 60), *make_edge_case_rows()]
    docs = make_documents_df(spark, rows, "toxicity", "label")
    model = fit_toxicity(docs, make_df(spark, TOXIC, labels))
    scores = [
        row["toxicity"] for row in collect_in_input_order(score_toxicity(docs, model))
    ]
    assert scores[200] > 0.7 and all(0 <= score < 0.1 for score in scores[201:])
    assert collect_in_input_order(score_toxicity(docs.limit(0), model)) == []


@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([(9006, 0)], 0), ([(9006, 1)], 1)]
)
def test_toxicity_with_fewer_than_two_classes(spark, labels, expected):
    docs = make_documents_df(spark, make_edge_case_rows())
    scored = collect_in_input_order(
        score_toxicity(docs, fit_toxicity(docs, make_df(spark, TOXIC, labels)))
    )
    assert all(row["toxicity"] == pytest.approx(expected, abs=0.1) for row in scored)


def test_quality_on_held_out_labels(spark, corpus_dir):
    report = {
        row.doc_id: row for row in quality_grade_report(spark, corpus_dir).collect()
    }
    labels = read_sample_rows(corpus_dir, "labels", "doc_id", "quality")
    correct = [
        report[doc_id].kept == label
        for doc_id, label in labels
        if report[doc_id].held_out
    ]
    assert sum(correct) >= 0.99 * len(correct)


def test_ordinal_regression_recovers_known_parameters():
    rng = np.random.default_rng(0)
    values = rng.normal(size=(20_000, 2))
    labels = np.searchsorted(
        [-1, 0.5, 3], values @ [2, -1] + rng.logistic(size=len(values))
    )
    features = SparseMatrix(
        *np.indices(values.shape).reshape(2, -1), values.ravel(), values.shape
    )
    weights, thresholds = fit_cumulative_logit(features, labels, penalty=0.1)
    assert [*weights, *thresholds] == pytest.approx([2, -1, -1, 0.5, 3], abs=0.1)


def test_quality_model_orders_grades_and_scores_edge_cases(spark):
    # Synthetically corrupted text: more symbols mean a lower grade.
    grades, noise = [1, 3, 7], [40, 8, 0]
    rows = [
        (i, make_text(i, 40) + " #$%" * noise[i % 3]) for i in range(330)
    ] + make_edge_case_rows()
    docs = make_documents_df(spark, rows, "selected", "quality_score", "grade")
    ratings = [(i, grades[i % 3]) for i in range(300)] + [(0, 1), (None, 5), (1, None)]
    model = fit_quality(docs, make_df(spark, GRADES, ratings))
    assert model.grades == grades and model.thresholds == sorted(model.thresholds)
    scored = collect_in_input_order(score_quality(docs, model, min_grade=2))[300:]
    assert [row["expected_grade"] for row in scored[:30]] == pytest.approx(
        grades * 10, abs=0.5
    )
    assert [row["selected"] for row in scored[:30]] == [False, True, True] * 10
    assert [row["quality_score"] for row in scored[30:34]] == [0] * 4
    assert all(0 <= row["tail_probability"] <= 1 for row in scored)


@pytest.mark.parametrize(
    "ratings, expected", [([], (None, True)), ([(9001, 1)], (1, False))]
)
def test_quality_with_fewer_than_two_grades(spark, ratings, expected):
    docs = make_documents_df(spark, make_edge_case_rows()[:4])
    scored = collect_in_input_order(
        score_quality(docs, fit_quality(docs, make_df(spark, GRADES, ratings)), 2)
    )
    assert [(row["expected_grade"], row["selected"]) for row in scored] == [
        expected
    ] * 4


@pytest.mark.parametrize("threshold", [-1.0, 1.0])
def test_texts_without_words_are_selected_regardless_of_threshold(spark, threshold):
    model = QualityModel(np.full(N_BUCKETS, -9.0), [0, 1], [threshold])
    selected = collect_in_input_order(
        select_by_quality(
            make_documents_df(spark, make_edge_case_rows()), model, min_grade=1
        )
    )
    assert [row["number"] for row in selected] == [0, 1, 2, 3]


def test_training_sample_respects_row_and_char_limits_regardless_of_partitioning(spark):
    docs = make_documents_df(spark, [(i % 100, "ten chars.") for i in range(300)])
    labels = make_df(spark, TOXIC, [(i, 0) for i in range(1000)])
    row_limited = sample_training_docs(
        docs, labels, F.col("toxic"), max_rows=20, max_chars=1000
    )
    char_limited = sample_training_docs(
        docs.repartition(5), labels, F.col("toxic"), 50, max_chars=205
    )
    assert row_limited.count() == 20 and collect_multiset(
        row_limited
    ) == collect_multiset(char_limited)
