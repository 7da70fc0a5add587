"""Detect credentials in text with fixed regex patterns, plus a character CNN for what they miss.

A candidate is any long token that is not a plain word, or any value that is assigned or follows a
keyword such as "password". The network scores each candidate with its surrounding context. Scores
are calibrated on held-out findings, and the threshold is lowered until it reaches a target recall
on them. Scanning is a single pass without a shuffle.
"""

import re
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebook.llm import arrays, char_cnn
from rangebook.llm.char_cnn import Example, Network
from rangebook.llm.frames import columns_except, stage_to_disk, sanitized_text
from rangebook.llm.learning import SparseMatrix, sample_by_hash, fit_logistic, sigmoid

# Secret kind -> (regex whose last group captures the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED_KIND = "learned"
CONTEXT_CHARS = 24

_TOKEN = r"[A-Za-z0-9+/_][A-Za-z0-9+/_.-]{6,}[A-Za-z0-9+/_]={0,2}"
# Signs that a token is not a plain word: a digit, a plus sign, or uppercase after lowercase.
_TOKEN_HINT_PATTERN = r"[0-9+]|[a-z][A-Z]"
# Keyword fragments that typically precede a credential.
_SECRET_KEYWORDS = "pass|pwd|secret|token|key|auth|credential|bearer|login"
_VALUE = r"""([^\s"'`,;|=]{3,}[^\s"'`,;|=.)]={0,2})"""
# Free-form values: after an assignment operator, after a keyword, or with a symbol mid-word.
_CONTEXT_PATTERNS = (
    rf"""[:=] *["']?{_VALUE}""",
    rf"""(?i)(?:{_SECRET_KEYWORDS})[a-z]{{0,8}} +(?:[a-z]{{1,3}} +)?["']?{_VALUE}""",
    r"\b(\w+(?:[!#$%&*?^~]+\w+)+)",
)
_CANDIDATES_SCHEMA = (
    "array<struct<start:long,end:long,before:string,candidate:string,after:string>>"
)
_SECRETS_SCHEMA = (
    "array<struct<kind:string,start:long,end:long,probability:double,value_start:long>>"
)
_SECRET_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
        "value_start": pa.int64(),
    }
)


@dataclass(frozen=True)
class SecretModel:
    """A network with its Platt scaling parameters and the probability threshold for reporting."""

    network: Network
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, examples: list[Example]) -> np.ndarray:
        return sigmoid(self.slope * self.network.log_odds(examples) + self.intercept)


def find_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per ``candidate`` in each text, to be labelled for ``fit_secret_model``.

    ``text`` is replaced by the candidate, its ``start`` and ``end`` offsets, and its ``before``
    and ``after`` context.
    """
    fields = ["start", "end", "before", "candidate", "after"]

    @F.arrow_udf(_CANDIDATES_SCHEMA)
    def extract_candidates(texts: pa.Array) -> pa.Array:
        candidates = [
            [(*span, *_build_example(text, *span)) for span in spans]
            for text, spans in zip(texts.to_pylist(), _candidate_spans(texts))
        ]
        field_types = [pa.int64()] * 2 + [pa.string()] * 3
        return pa.array(candidates, pa.list_(pa.struct(zip(fields, field_types))))

    return docs.select(
        *columns_except(docs, ["text", *fields]),
        F.inline(extract_candidates(sanitized_text())),
    )


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = 0.98,
    max_rows: int = 20_000,
    max_candidate_chars: int = 2_000,
    seed: int = 0,
) -> SecretModel:
    """Train on findings with ``before``, ``candidate``, ``after`` and a boolean ``is_secret``.

    Samples at most ``max_rows`` distinct findings, up to half of that per class, whose candidate
    has 1 to ``max_candidate_chars`` characters. Null labels are dropped and null context is
    treated as empty. A quarter of the candidates are held out for Platt scaling and threshold
    selection. The threshold is 0.5, or lower if needed to reach ``min_recall`` on the held-out
    set. If either split is missing a class, training is skipped and the model detects nothing.
    """
    before = F.right(F.coalesce("before", F.lit("")), F.lit(CONTEXT_CHARS))
    after = F.left(F.coalesce("after", F.lit("")), F.lit(CONTEXT_CHARS))
    eligible = (
        findings.where(F.length("candidate").between(1, max_candidate_chars))
        .select(before.alias("before"), "candidate", after.alias("after"), "is_secret")
        .distinct()
        .withColumn(
            "held_out", F.pmod(F.xxhash64(F.lit(seed), "candidate"), F.lit(4)) == 0
        )
    )
    eligible, key_columns = stage_to_disk(eligible), ("before", "candidate", "after")
    sample = [
        row
        for label in (False, True)
        for row in sample_by_hash(
            eligible.where(F.col("is_secret") == label), max_rows // 2, *key_columns
        )
    ]
    if len({(row.is_secret, row.held_out) for row in sample}) < 4:
        return SecretModel(
            Network.random(np.random.default_rng(seed)), 0.0, -np.inf, 0.5
        )

    def get_split(held_out: bool) -> tuple[list[Example], np.ndarray]:
        rows = [row for row in sample if row.held_out == held_out]
        return [row[:3] for row in rows], np.array([row.is_secret for row in rows])

    return _calibrate_model(
        char_cnn.train(*get_split(False), seed=seed), *get_split(True), min_recall
    )


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``secrets`` array of ``(kind, start, end, probability, value_start)`` structs.

    Offsets are in code points. A span covers the whole match, with ``end`` exclusive. The
    credential itself begins at ``value_start``, which in an assignment follows the name and
    operator.

    The leftmost matches of each of ``PATTERNS`` are always reported, regardless of their predicted
    probability. Candidates that reach the model's threshold are added as ``LEARNED_KIND`` unless a
    matched value already covers them. Results are sorted by start, then by kind. Null text yields
    no secrets.
    """

    @F.arrow_udf(_SECRETS_SCHEMA)
    def detect_secrets(texts: pa.Array) -> pa.Array:
        chunks = arrays.slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([_scan(chunk["text"], model) for chunk in chunks])

    return docs.withColumn("secrets", detect_secrets(sanitized_text()))


def _calibrate_model(
    network: Network, examples: list[Example], is_secret: np.ndarray, min_recall: float
) -> SecretModel:
    scores = network.log_odds(examples)
    n_examples = len(examples)
    n_secrets = is_secret.sum()
    # Platt's targets are smoothed away from 0 and 1 to avoid overconfidence on small samples.
    targets = np.where(
        is_secret, 1 - 1 / (n_secrets + 2), 1 / (n_examples - n_secrets + 2)
    )
    features = SparseMatrix(
        np.arange(n_examples), np.zeros(n_examples, int), scores, (n_examples, 1)
    )
    (slope,), intercept = fit_logistic(features, targets, penalty=0.01)
    sorted_probs = np.sort(sigmoid(slope * scores[is_secret] + intercept))
    max_false_negatives = min(int((1 - min_recall) * n_secrets), n_secrets - 1)
    return SecretModel(
        network,
        float(slope),
        intercept,
        min(float(sorted_probs[max_false_negatives]), 0.5),
    )


def _scan(texts: pa.Array, model: SecretModel) -> pa.ListArray:
    strings = texts.to_pylist()
    spans = [[] for _ in strings]
    for kind, (pattern, min_length) in PATTERNS.items():
        for row in _matching_indices(texts, pattern):
            matches = re.finditer(pattern, strings[row], re.ASCII)
            valid_matches = (m for m in matches if len(m[m.lastindex]) >= min_length)
            spans[row] += [
                (kind, m.start(), *m.span(m.lastindex)) for m in valid_matches
            ]
    for doc_spans, candidates in zip(spans, _candidate_spans(texts)):
        uncovered = _drop_covered_spans(candidates, [span[2:] for span in doc_spans])
        doc_spans += [(LEARNED_KIND, start, start, end) for start, end in uncovered]

    examples = [
        _build_example(text, *span[2:])
        for text, doc_spans in zip(strings, spans)
        for span in doc_spans
    ]
    probabilities = iter(model.probabilities(examples).tolist())
    secrets = []
    for doc_spans in spans:
        scored = [
            (kind, start, end, probability, value_start)
            for (kind, start, value_start, end), probability in zip(
                doc_spans, probabilities
            )
        ]
        reported = [
            s for s in scored if s[0] != LEARNED_KIND or s[3] >= model.threshold
        ]
        secrets.append(sorted(reported, key=lambda secret: secret[1]))
    return pa.array(secrets, pa.list_(_SECRET_ARROW_TYPE))


def _matching_indices(texts: pa.Array, pattern: str) -> list[int]:
    return np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist()


def _candidate_spans(texts: pa.Array) -> list[list[tuple[int, int]]]:
    """Return each text's sorted candidate spans, excluding spans nested inside another."""
    spans = [[] for _ in range(len(texts))]
    has_token_hint = re.compile(_TOKEN_HINT_PATTERN).search
    for row in _matching_indices(texts, _TOKEN_HINT_PATTERN):
        tokens = re.finditer(_TOKEN, texts[row].as_py())
        spans[row] += [token.span() for token in tokens if has_token_hint(token[0])]
    for pattern in _CONTEXT_PATTERNS:
        for row in _matching_indices(texts, pattern):
            spans[row] += [
                m.span(1) for m in re.finditer(pattern, texts[row].as_py(), re.ASCII)
            ]
    return [_drop_nested_spans(doc_spans) for doc_spans in spans]


def _drop_nested_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    sorted_spans = sorted(spans, key=lambda span: (span[0], -span[1]))
    max_ends = accumulate((end for _, end in sorted_spans), max, initial=0)
    return [span for span, max_end in zip(sorted_spans, max_ends) if span[1] > max_end]


def _drop_covered_spans(
    candidates: list[tuple[int, int]], value_spans: list[tuple]
) -> list[tuple[int, int]]:
    """Return the candidates not contained in any ``(start, end)`` span of ``value_spans``."""
    sorted_spans = sorted(value_spans)
    starts = [start for start, _ in sorted_spans]
    max_ends = list(accumulate((end for _, end in sorted_spans), max, initial=0))
    return [(s, e) for s, e in candidates if max_ends[bisect_right(starts, s)] < e]


def _build_example(text: str, start: int, end: int) -> Example:
    before = text[max(start - CONTEXT_CHARS, 0) : start]
    return before, text[start:end], text[end : end + CONTEXT_CHARS]
