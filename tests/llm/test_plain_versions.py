"""Tests for line rules, classifier scores and chat formatting against pure Python references."""

import json
import math
import random
import re
import string
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from rangebook.llm.chat_format import TOOL_CALLS_SCHEMA, format_chats
from rangebook.llm.quality_classifier import N_BUCKETS, QualityModel, score_quality
from rangebook.llm.quality_rules import BOILERPLATE_PHRASES, apply_quality_rules
from rangebook.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    make_documents_df,
    collect_in_input_order,
    make_edge_case_rows,
    make_text,
    read_sample_rows,
    split_words,
)
from tests.support.tables import make_df


def get_rejection_reason(line: str) -> str | None:
    n_separators = sum(map(line.count, "|›·•"))
    n_symbols = sum(map(line.count, "!?#$%&*<>=@^~{}\\"))
    if not split_words(line):
        return None
    if n_separators >= 2 and len(line) < 25 * (n_separators + 1):
        return "navigation"
    if len(line) <= 200 and any(
        phrase in line.lower() for phrase in BOILERPLATE_PHRASES
    ):
        return "boilerplate"
    if set(line).isdisjoint(".!?…。！？؟।") or (
        n_symbols >= 3 and 100 * n_symbols > 12 * len(line)
    ):
        return "punctuation"
    return None


def test_line_rules_match_reference(spark, large_sample_dir):
    rows = (
        read_sample_rows(large_sample_dir, "documents", "doc_id", "text")
        + make_edge_case_rows()
    )
    seen_reasons = set()
    for row in collect_in_input_order(
        apply_quality_rules(make_documents_df(spark, rows))
    ):
        lines = (row["text"] or "").split("\n")
        reasons = {
            i: reason
            for i, line in enumerate(lines)
            if (reason := get_rejection_reason(line))
        }
        removed_chars = sum(len(lines[i]) for i in reasons)
        total_chars = sum(map(len, lines))
        assert {
            entry["line"]: entry["fault"] for entry in row["removed_lines"]
        } == reasons
        assert row["clean_text"] == "\n".join(
            line for line in lines if not get_rejection_reason(line)
        )
        assert row["kept"] == (
            not row["base_failed"] and 2 * removed_chars <= total_chars
        )
        seen_reasons.update(reasons.values())
    assert seen_reasons == {"navigation", "boilerplate", "punctuation"}


def extract_hashed_ngrams(text: str | None):
    """Yield the offset and hash bucket of each character n-gram in each space-padded word."""
    for word in re.finditer(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower()):
        padded = f" {word[0]} "
        for start in range(len(padded)):
            hash_value = 0
            for length, character in enumerate(padded[start : start + 7], 1):
                hash_value = (
                    (hash_value ^ hash_value >> 15 ^ ord(character))
                    * 0x9E3779B1
                    % 2**32
                )
                if length >= 3:
                    yield word.start() + start, hash_value >> 9


def test_toxicity_ratios_and_scores_match_reference(spark):
    # "Zorgwit" is a made-up insult used as the toxic term.
    rows = [
        (doc_id, make_text(doc_id, 30) + " Zorgwit!" * (doc_id % 4 == 0))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    labels_df = make_df(spark, "doc_id bigint, toxic bigint", labels)
    model = fit_toxicity(make_documents_df(spark, rows), labels_df)
    nontoxic_counts = Counter()
    toxic_counts = Counter()
    for (_, text), (_, label) in zip(rows, labels):
        (toxic_counts if label else nontoxic_counts).update(
            {bucket for _, bucket in extract_hashed_ngrams(text)}
        )
    toxic_prior = toxic_counts.total() / (
        toxic_counts.total() + nontoxic_counts.total()
    )
    log_ratios = {
        bucket: math.log((toxic_counts[bucket] + toxic_prior) / toxic_counts.total())
        - math.log(
            (nontoxic_counts[bucket] + 1 - toxic_prior) / nontoxic_counts.total()
        )
        for bucket in model.buckets.tolist()
    }
    assert {bucket for _, bucket in extract_hashed_ngrams("zorgwit")} <= set(log_ratios)
    assert model.ratios == pytest.approx(list(log_ratios.values()))
    coefficients = {
        bucket: log_ratios[bucket] * weight
        for bucket, weight in zip(log_ratios, model.weights)
    }

    def compute_score(text: str | None) -> float:
        passage_counts = defaultdict(Counter)
        for offset, bucket in extract_hashed_ngrams(text):
            for passage in (
                (offset // 500, offset // 500 + 1) if bucket in coefficients else ()
            ):
                passage_counts[passage][bucket] += 1
        passage_scores = (
            sum(coefficients[b] * math.log2(1 + n) for b, n in counts.items())
            for counts in passage_counts.values()
        )
        return 1 / (1 + math.exp(-max(passage_scores, default=0) - model.intercept))

    texts = [
        None,
        "",
        "é-zorg",
        *(" zorgw ".join([make_text(n, 40 * n)] * 4) for n in range(9)),
    ]
    scored_rows = collect_in_input_order(
        score_toxicity(make_documents_df(spark, [*enumerate(texts), *rows]), model)
    )
    assert [row["toxicity"] for row in scored_rows] == pytest.approx(
        [compute_score(r["text"]) for r in scored_rows]
    )


def mix_hash(left: int, right: int) -> int:
    value = (left * 0x9E3779B97F4A7C15 + right) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def encode_word_shape(word: str) -> int:
    char_classes = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        ".,:;'\"()-",
        "!?",
    )
    class_bits = {
        character: 1 << bit
        for bit, members in enumerate(char_classes)
        for character in members
    }
    flags = [
        class_bits.get(character, 32) if character.isascii() else 1
        for character in word
    ]
    return sum(set(flags)) << 16 | flags[0] << 8 | flags[-1]


def test_quality_scores_grades_and_tail_probabilities_match_reference(
    spark, sample_dir
):
    model = QualityModel(
        np.random.default_rng(0).normal(size=N_BUCKETS), [1, 3, 7], [-0.5, 1.0]
    )
    rows = (
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
        + make_edge_case_rows()
    )
    for row in collect_in_input_order(
        score_quality(make_documents_df(spark, rows), model, min_grade=3)
    ):
        words = split_words(row["text"])
        features = [xxh3_64_intdigest(word.encode()) for word in words]
        features += [mix_hash(encode_word_shape(word), 0) for word in words]
        features += [
            mix_hash(encode_word_shape(a), 2 * encode_word_shape(b) + (a == b))
            for a, b in pairwise(words)
        ]
        counts = Counter(feature % N_BUCKETS for feature in features)
        score = sum(
            model.weights[bucket] * math.sqrt(n / len(words))
            for bucket, n in counts.items()
        )
        p_at_least_mid, p_top = (
            1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds
        )
        expected = [
            score,
            (1 - p_at_least_mid) + 3 * (p_at_least_mid - p_top) + 7 * p_top,
            p_at_least_mid,
        ]
        actual = [
            row[name]
            for name in ("quality_score", "expected_grade", "tail_probability")
        ]
        assert actual == pytest.approx(expected) and row["selected"] == (
            p_at_least_mid >= 0.5
        )


def make_random_chat(conv_id: int) -> tuple[list[tuple], list[dict]]:
    """Return the log rows and expected formatted messages for a synthetic conversation."""
    rng, log_rows, tool_results, expected_messages = random.Random(conv_id), [], [], []
    for step in range(1 + conv_id % 7):
        call_ids = [f"call {step}.{n}" for n in range(rng.randrange(1, 6))]
        dependencies = {
            call_id: rng.sample(call_ids[:n], rng.randint(0, n))
            for n, call_id in enumerate(call_ids)
        }
        rng.shuffle(call_ids)
        question, ordered_ids = make_text(step, 5) + ' "é"\n', []
        while ready_ids := [
            i
            for i in call_ids
            if i not in ordered_ids and set(dependencies[i]) <= set(ordered_ids)
        ]:
            ordered_ids.append(ready_ids[0])
        arguments = {i: {"z": [i, None], "n": rng.randrange(9)} for i in call_ids}
        calls = [
            (i, "count", json.dumps(arguments[i], indent=1), dependencies[i])
            for i in call_ids
        ]
        log_rows += [("user", question, None, None), ("assistant", None, calls, None)]
        tool_results += [("tool", f"result of {i}", None, i) for i in call_ids]
        expected_calls = [
            {"id": i, "name": "count", "arguments": arguments[i]} for i in ordered_ids
        ]
        expected_messages += [
            {"role": "user", "content": question},
            {"role": "assistant", "content": None, "tool_calls": expected_calls},
            *(
                {"role": "tool", "content": f"result of {i}", "tool_call_id": i}
                for i in ordered_ids
            ),
        ]
    rng.shuffle(tool_results)
    return [
        (conv_id, turn, *row) for turn, row in enumerate(log_rows + tool_results)
    ], expected_messages


def test_formats_single_part_and_multipart_chats(spark):
    chats = [make_random_chat(conv_id) for conv_id in range(40)]
    message_schema = (
        f"role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
    )
    rows = [row for log_rows, _ in chats for row in log_rows]
    messages_df = spark.createDataFrame(
        rows, f"conv_id long, turn long, {message_schema}"
    )
    tools_df = make_df(
        spark, "name string, parameters string", [("count", '{"required": ["n"]}')]
    )
    parts = sorted(format_chats(messages_df, tools_df, part_size=12).collect())
    assert all(part.valid for part in parts) and {1, 2} <= {
        part.n_parts for part in parts
    }
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    for conv_id, (_, expected_messages) in enumerate(chats):
        actual_json = "".join(part.json for part in parts if part.conv_id == conv_id)
        assert actual_json == json.dumps(
            {"messages": expected_messages}, **json_options
        )
