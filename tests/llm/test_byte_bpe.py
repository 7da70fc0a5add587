"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import os
import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rangebook.llm.arrays import from_varints, to_varints
from rangebook.llm.byte_bpe import BLOCK_BYTES, decode_tokens, encode_texts
from rangebook.llm.pretokens import split_texts
from rangebook.llm.queries import RANK_FILE, token_report
from rangebook.llm.vocabulary import LONG_WORD_BYTES, Vocabulary
from tests.llm.support import (
    sha256_hex,
    make_documents_df,
    collect_in_input_order,
    make_edge_case_rows,
    make_text,
    read_sample_rows,
)
from tests.support.plans import get_shuffle_stats
from tests.support.settings import losing_executors, overridden
from tests.support.tables import collect_multiset

SINGLE_BYTE_TOKENS = {bytes([byte]): byte for byte in range(256)}
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}

EDGE_CASE_TEXTS = [
    "I'll say it's they'RE 'twas ''s",
    "a  b   c \n\n d\t\te    f\x1c\x1d \x85 ",
    "<|endoftext|> 12345678 3.14 ½ ² Ⅷ",
    "漢字とカナ, русский, عربي, é, 👩‍👩‍👧",
    "\U000323b0's \ua7ce'll 1\U00011de0'd",
    "=" * 5000 + " " * 3000 + "ab" * 2000,
]


@pytest.fixture(scope="module", params=[RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def vocabulary(request) -> Vocabulary:
    return Vocabulary.read(f"{os.environ['TOKENIZER_DIR']}/{request.param}")


def build_tiktoken_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ids,
        special_tokens={},
    )


@given(
    st.lists(
        st.lists(st.integers(0, 2**35 - 1) | st.sampled_from([0, 127, 128, 16384]))
    )
)
def test_varints_round_trip(int_lists):
    values = sum(int_lists, [])
    counts = [len(numbers) for numbers in int_lists]
    decoded = from_varints(
        to_varints(np.array(values, np.int64), np.array(counts, np.int64))
    )
    assert [array.tolist() for array in decoded] == [values, counts]


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 2**32))
def test_short_and_long_word_merges_match_tiktoken_with_random_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {"".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(40)}
    )
    rng.shuffle(tokens)
    random_vocab = Vocabulary.of(
        SINGLE_BYTE_TOKENS | {t.encode(): n for n, t in enumerate(tokens, 256)}
    )
    lengths = [*range(12), LONG_WORD_BYTES, LONG_WORD_BYTES + 1, 400]
    words = [
        "".join(rng.choices(letters, k=n))
        for n in lengths
        for letters in ("a", "ab", "abc")
    ]
    actual = random_vocab.encode([word.encode() for word in words]).to_pylist()
    assert actual == list(
        map(build_tiktoken_encoding(random_vocab).encode_ordinary, words)
    )


@pytest.mark.parametrize("pattern", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    characters = "".join(
        chr(point) for point in range(0x110000) if not 0xD800 <= point < 0xE000
    )
    texts = [characters[start : start + 64] for start in range(0, len(characters), 64)]
    reference = build_tiktoken_encoding(Vocabulary.of(SINGLE_BYTE_TOKENS, pattern))
    actual = ["".join(words) for words in split_texts(pa.array(texts), pattern)]
    assert actual == [bytes(reference.encode_ordinary(text)).decode() for text in texts]


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="each byte"):
        Vocabulary.of({b"a": 0})


@pytest.mark.parametrize("block_bytes", [1, BLOCK_BYTES])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, block_bytes):
    rows = (
        make_edge_case_rows()
        + list(enumerate(EDGE_CASE_TEXTS))
        + [(n, make_text(n, 9000)) for n in range(10, 30)]
    )
    docs = make_documents_df(
        spark, rows, "row", "block", "slots", "ids", "TOKEN_IDS", "decoded"
    )
    with losing_executors(spark, times=5):
        encoded = encode_texts(docs, vocabulary, block_bytes)
        actual = collect_in_input_order(encoded)
    reference = build_tiktoken_encoding(vocabulary)
    assert [(row["doc_id"], row["token_ids"]) for row in actual] == [
        (doc_id, reference.encode_ordinary(text or "")) for doc_id, text in rows
    ]
    assert all(
        row[name] == "mine"
        for row in actual
        for name in ("row", "block", "slots", "ids")
    )
    decoded = [
        row["decoded"]
        for row in collect_in_input_order(decode_tokens(encoded, vocabulary))
    ]
    assert decoded == [(text or "").encode() for _, text in rows]


def test_encodes_each_distinct_word_once_without_shuffling_positions(spark):
    n_encoded = spark.sparkContext.accumulator(0)

    @dataclass(frozen=True, eq=False)
    class CountingVocabulary(Vocabulary):
        def encode(self, words):
            n_encoded.add(len(words))
            return super().encode(words)

    counting_vocab = CountingVocabulary.of(SINGLE_BYTE_TOKENS)
    rows = [(n, make_text(n, 300, vocabulary=40)) for n in range(100)]
    with overridden(spark, SMALL_BATCH_CONF):
        encoded = encode_texts(
            make_documents_df(spark, rows), counting_vocab, block_bytes=1
        )
        assert sorted(bytes(row.token_ids) for row in encoded.collect()) == sorted(
            text.encode() for _, text in rows
        )
    assert n_encoded.value == len(
        {w for _, t in rows for w in regex.findall(counting_vocab.pattern, t)}
    )
    assert [columns for columns, _ in get_shuffle_stats(encoded)] == [
        {"block", "slot", "ids"}
    ]


def test_decoding_preserves_row_boundaries_across_batches_without_shuffle(spark):
    token_lists = [
        [104, 105],
        None,
        [],
        [],
        [97] * 50,
        [97, None],
        [97, 999],
        [-1],
        [0xC3],
        [98] * 7,
    ]
    tokens_df = spark.createDataFrame(
        list(enumerate(token_lists * 2)), "number int, token_ids array<int>"
    )
    with overridden(spark, SMALL_BATCH_CONF):
        decoded = decode_tokens(tokens_df, Vocabulary.of(SINGLE_BYTE_TOKENS))
        actual = [value for _, value in sorted(decoded.collect())]
    assert (
        actual
        == [b"hi", None, b"", b"", b"a" * 50, None, None, None, b"\xc3", b"b" * 7] * 2
    )
    assert not get_shuffle_stats(decoded)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_handles_input_without_words(spark, rows):
    byte_vocab = Vocabulary.of(SINGLE_BYTE_TOKENS)
    decoded = decode_tokens(
        encode_texts(make_documents_df(spark, rows), byte_vocab), byte_vocab
    )
    assert [row["decoded"] for row in collect_in_input_order(decoded)] == [b""] * len(
        rows
    )


def test_token_report_matches_tiktoken(spark, large_sample_dir):
    reference = build_tiktoken_encoding(
        Vocabulary.read(f"{os.environ['TOKENIZER_DIR']}/{RANK_FILE}")
    )
    expected = []
    for doc_id, text in read_sample_rows(
        large_sample_dir, "documents", "doc_id", "text"
    ):
        ids = reference.encode_ordinary(text or "")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256_hex(" ".join(map(str, ids))),
                sha256_hex(text or ""),
            )
        )
    assert collect_multiset(token_report(spark, large_sample_dir)) == collect_multiset(
        expected
    )
