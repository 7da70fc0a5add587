"""Tests for fixed secret patterns against Python regexes and for the CNN on held-out findings.

All credentials in this file are fake test data.
"""

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from rangebook.llm.char_cnn import Network
from rangebook.llm.queries import secret_report
from rangebook.llm.secret_scan import find_candidates, fit_secret_model, scan_secrets
from tests.llm.support import (
    sha256_hex,
    make_documents_df,
    collect_in_input_order,
    make_edge_case_rows,
    make_text,
    read_sample_rows,
)
from tests.support.tables import collect_multiset, make_df

FINDINGS_SCHEMA = "before string, candidate string, after string, is_secret boolean"
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def make_labelled_text(seed: int) -> str:
    """Generate text with a random value that only context identifies as a secret (even seeds)."""
    value = "7" + "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=19)
    )
    return f"{make_text(seed, 4)} {('Bearer', 'request id')[seed % 2]} {value} {make_text(-seed, 4)}"


def test_fixed_patterns_match_reference(spark, sample_dir):
    texts = [
        f'😀 Token = "{"0a" * 12}" and API_KEY:short PassWd\':  \'abc.def=',
        f"AKIA{'A1' * 8} xAKIA{'B' * 15} {'f' * 23} secret=AKIA{'Z' * 16}",
        "token=token=abcdef ſecret=abcdef token\t=abcdef apikey=a password=abcde",
        "ab" * 50_000,
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        *read_sample_rows(sample_dir, "documents", "doc_id", "text"),
    ]
    expected = []
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
            for match in re.finditer(pattern, text or "", re.ASCII)
            if len(match[group]) >= min_length
        )
        serialized_spans = ",".join(span for *_, span in spans)
        expected.append(
            (
                doc_id,
                *(serialized_spans.count(rule[0]) for rule in SECRET_RULES),
                sha256_hex(serialized_spans),
                serialized_spans,
            )
        )
    report_df = secret_report(
        make_documents_df(spark, rows, "secrets"), make_df(spark, FINDINGS_SCHEMA, [])
    )
    assert collect_multiset(report_df) == collect_multiset(expected)


def test_assignment_reports_full_span_and_value_offset(spark):
    docs_df = make_documents_df(spark, [(1, f'😀 token = "{"0a" * 12}"')])
    (row,) = scan_secrets(
        docs_df, fit_secret_model(make_df(spark, FINDINGS_SCHEMA, []))
    ).collect()
    actual = [
        (secret.kind, secret.start, secret.value_start, secret.end)
        for secret in row.secrets
    ]
    assert actual == [("assign", 2, 11, 35), ("hex", 11, 11, 35)]


def test_candidates_include_short_alphabetic_and_special_character_values(spark):
    candidates = {
        "pwd=hunter2": "hunter2",
        "pwd=Xk#9!pq2$Lm7, then": "Xk#9!pq2$Lm7",
        "my passphrase is qzvhxkwjmrtplnbd.": "qzvhxkwjmrtplnbd",
        "try é p4ss&word or so": "p4ss&word",
    }
    docs_df = make_documents_df(
        spark, list(enumerate([*candidates, make_text(1, 500), "a" * 200_000]))
    )
    actual_df = find_candidates(docs_df).select("doc_id", "candidate")
    assert collect_multiset(actual_df) == collect_multiset(
        list(enumerate(candidates.values()))
    )


def test_model_learns_from_context_and_preserves_fixed_pattern_matches(spark):
    train_df = make_documents_df(
        spark, [(seed, make_labelled_text(seed)) for seed in range(1200)]
    )
    model = fit_secret_model(
        find_candidates(train_df).withColumn("is_secret", F.expr("doc_id % 2 = 0"))
    )
    rows = [(seed, make_labelled_text(seed)) for seed in range(2000, 2400)]
    rows += [(1, f"request id {'a1' * 12} here"), *make_edge_case_rows()]
    detections = [
        row["secrets"]
        for row in collect_in_input_order(
            scan_secrets(make_documents_df(spark, rows), model)
        )
    ]
    assert (
        sum(map(len, detections[0:400:2])) >= 196
        and sum(map(len, detections[1:400:2])) <= 4
    )
    assert (
        rows[0][1][detections[0][0]["start"] : detections[0][0]["end"]]
        == rows[0][1].split()[5]
    )
    assert [secret["kind"] for secret in detections[400]] == ["hex"] and not any(
        detections[401:]
    )
    assert (
        collect_in_input_order(scan_secrets(make_documents_df(spark, []), model)) == []
    )


def test_probabilities_are_calibrated_and_threshold_preserves_recall(spark):
    rng = random.Random(0)
    secret_rates = {"key ": 0.95, "value ": 0.25, "name ": 0.0}

    def make_finding(prefix: str) -> tuple:
        return (
            prefix,
            str(rng.getrandbits(30)),
            " end",
            rng.random() < secret_rates[prefix],
        )

    train_findings = [make_finding(prefix) for prefix in list(secret_rates) * 2000]
    model = fit_secret_model(
        make_df(spark, FINDINGS_SCHEMA, [*train_findings, (None,) * 4]), min_recall=0.95
    )
    holdout_findings = [make_finding(prefix) for prefix in list(secret_rates) * 1000]
    probabilities = model.probabilities([row[:3] for row in holdout_findings])
    assert probabilities.reshape(-1, 3).mean(axis=0) == pytest.approx(
        list(secret_rates.values()), abs=0.06
    )
    assert model.threshold < 0.4
    assert (
        np.mean(probabilities[[row[3] for row in holdout_findings]] >= model.threshold)
        > 0.92
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(layer.astype(float) for layer in Network.random(rng, 3, 4)))
    examples = [("key = ", "aaaaaaaa1", ""), ("", "x", "é y")]
    targets = np.array([1, 0])
    for index, gradient in enumerate(network.gradient(examples, targets)):
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        losses = []
        for sign in (1, -1):
            perturbed_network = network._replace(
                **{network._fields[index]: network[index] + sign * perturbation}
            )
            logits = perturbed_network.log_odds(examples)
            losses.append(np.mean(np.logaddexp(0, logits) - targets * logits))
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            np.sum(gradient * perturbation), rel=1e-3
        )


def test_predictions_are_independent_of_batch_composition():
    network = Network.random(np.random.default_rng(0))
    examples = [
        ("a", "b1" * 40_000 + "Z", "c"),
        ("", "x", ""),
        ("key=", "0123456789", " y"),
    ]
    unbatched_logits = [network.log_odds([example])[0] for example in examples]
    assert network.log_odds(examples[::-1])[::-1] == pytest.approx(
        unbatched_logits, abs=1e-3
    )
