"""Byte-level BPE encoding via a global shuffle of distinct words, and decoding via a join.

1. Split texts into ordered pre-tokens ("words") and deduplicate them within each *block* of
   documents before the shuffle. Each distinct word gets a *slot* (its index in the block's
   dictionary), and each document is stored as a sequence of slots.
2. Shuffle and sort the (word, block, slot) rows by word. Encode each distinct word in the corpus
   once and merge-join its token ids back to its rows. Even the most frequent word has only one row
   per block, which limits skew.
3. Shuffle the token ids back to their blocks and reassemble them in document order. The slot
   sequences are bucketed by block on write and are never shuffled.

The outputs of steps 1 and 2 are staged to shared storage, so executor loss cannot renumber a block.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rangebook.llm.arrays import (
    from_lists,
    from_varints,
    counts_to_offsets,
    slice_batches,
    to_lists,
    to_varints,
)
from rangebook.llm.frames import (
    columns_except,
    pack_columns,
    stage_to_disk,
    unpack_columns,
    sanitized_text,
)
from rangebook.llm.pretokens import split_texts
from rangebook.llm.vocabulary import Vocabulary
from rangebook.sources.layout import Layout
from rangebook.sources.scratch import new_scratch_path

# A task buffers one block at a time and flushes it on reaching the byte or distinct-word limit.
BLOCK_BYTES = 32 << 20
BLOCK_WORDS = 500_000

_BLOCK_FIELDS = "block long, slots binary, words array<binary>"


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, without any special-token handling.

    Null or empty text produces no tokens. Each input row is returned exactly once with its other
    columns, including nulls and duplicates. An existing ``token_ids`` column is overwritten.
    Text is never truncated, and ``block_bytes`` does not affect the token ids. Encoding a word of
    n bytes takes O(n log n) time.
    """
    if regex.compile(vocabulary.pattern).groups:
        raise ValueError("The split pattern must have no capturing group")
    spark = docs.sparkSession
    passthrough_columns = [name for name in docs.columns if name.lower() != "text"]
    texts = docs.select(
        pack_columns(passthrough_columns), sanitized_text().alias("text")
    )
    pattern = vocabulary.pattern
    blocks = texts.mapInArrow(
        lambda batches: _split_into_blocks(batches, pattern, block_bytes),
        _packed_row_schema(texts, _BLOCK_FIELDS),
    )
    layout = Layout("block", int(spark.conf.get("spark.sql.shuffle.partitions")))
    scratch_dir = new_scratch_path(spark)
    layout.write(blocks, f"{scratch_dir}/blocks", compression="zstd")
    blocks = layout.read(spark, blocks.schema, scratch_dir, ["blocks"])

    words = blocks.select("block", F.posexplode("words").alias("slot", "word"))
    encoded = stage_to_disk(_encode_words(words, vocabulary), compression="zstd")
    doc_slots = blocks.where("slots IS NOT NULL").select("block", "row", "slots")
    cogrouped = doc_slots.groupBy("block").cogroup(encoded.groupBy("block"))
    tokenized = cogrouped.applyInArrow(
        _reassemble, _packed_row_schema(texts, "ids array<int>")
    )
    return unpack_columns(tokenized, passthrough_columns, token_ids=F.col("ids"))


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``token_ids`` with a ``decoded`` column containing the corresponding bytes.

    The result is null if the list is null or contains a null or out-of-vocabulary id. It may be
    invalid UTF-8 if the list was truncated mid-character. Each input row is returned exactly once
    with its other columns. An existing ``decoded`` column is overwritten.

    The lookup table's size depends only on the vocabulary, not the corpus. It is sent to every
    task and hash-joined to the ids locally, which preserves token order and avoids a shuffle.
    """
    lookup_table = vocabulary.table()

    @F.arrow_udf("binary")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        batch = pa.record_batch([token_ids], ["ids"])
        return pa.concat_arrays(
            [
                _decode_ids(chunk["ids"], lookup_table)
                for chunk in slice_batches([batch], "ids")
            ]
        )

    decoded = decode_udf(F.col("token_ids").cast("array<int>")).alias("decoded")
    return df.select(*columns_except(df, ["token_ids", "decoded"]), decoded)


def _packed_row_schema(texts: DataFrame, fields_ddl: str) -> StructType:
    """Build a schema of the nullable packed ``row`` followed by the fields in ``fields_ddl``."""
    row_schema = StructType().add("row", texts.schema["row"].dataType).toNullable()
    return StructType([*row_schema, *StructType.fromDDL(fields_ddl)])


class _Block:
    """A buffer of dictionary-encoded documents, with word ids in order of first appearance."""

    def __init__(self):
        self.numbers = defaultdict(count().__next__)
        self.n_bytes = 0
        self.batches = []

    def add(self, batch: pa.RecordBatch, pattern: str) -> None:
        word_ids = [
            np.fromiter(map(self.numbers.__getitem__, words), np.int32)
            for words in split_texts(batch["text"], pattern)
        ]
        # Copy the packed rows so that the buffer they share with the texts can be freed.
        rows = batch["row"].take(np.arange(len(batch)))
        self.batches.append(
            (rows, np.concatenate(word_ids), np.fromiter(map(len, word_ids), int))
        )
        self.n_bytes += batch.nbytes

    def rows(self, block_id: int) -> Iterator[pa.RecordBatch]:
        """Yield batches with one ``slots`` row per document, then a ``words`` row in slot order."""
        frequencies = np.zeros(len(self.numbers), np.int64)
        for _, word_ids, _ in self.batches:
            np.add.at(frequencies, word_ids, 1)
        # Assign the lowest slots to frequent words so that they fit in single-byte varints.
        slot_to_word_id = np.argsort(-frequencies, kind="stable")
        word_id_to_slot = np.argsort(slot_to_word_id)
        columns = ["row", "block", "slots", "words"]
        words = to_lists(
            pa.array(list(self.numbers), pa.binary()).take(slot_to_word_id),
            [len(slot_to_word_id)],
        )
        for rows, word_ids, counts in self.batches:
            slots = to_varints(word_id_to_slot[word_ids], counts)
            null_words = pa.nulls(len(rows), words.type)
            yield pa.record_batch(
                [rows, np.full(len(rows), block_id), slots, null_words], columns
            )
        null_row = pa.nulls(1, rows.type)
        null_slots = pa.nulls(1, slots.type)
        yield pa.record_batch(
            [null_row, np.full(1, block_id), null_slots, words], columns
        )


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], pattern: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    block = _Block()
    block_ids = count(TaskContext.get().partitionId() << 32)
    for batch in slice_batches(batches):
        block.add(batch, pattern)
        if block.n_bytes >= block_bytes or len(block.numbers) >= BLOCK_WORDS:
            yield from block.rows(next(block_ids))
            block = _Block()
    if block.batches:
        yield from block.rows(next(block_ids))


def _encode_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each distinct word once and return varint token ``ids`` per ``block`` and ``slot``."""

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_word, last_ids = None, None
        for batch in slice_batches(batches, "word"):
            dict_encoded = batch["word"].dictionary_encode()
            distinct_words = dict_encoded.dictionary.to_pylist()
            cached_ids = [last_ids] if distinct_words[0] == last_word else []
            new_ids = to_varints(
                *from_lists(vocabulary.encode(distinct_words[len(cached_ids) :]))
            )
            ids = pa.concat_arrays([*cached_ids, new_ids])
            last_word, last_ids = distinct_words[-1], ids[-1:]
            yield batch.drop_columns("word").append_column(
                "ids", ids.take(dict_encoded.indices)
            )

    sorted_words = words.repartition("word").sortWithinPartitions("word")
    return sorted_words.mapInArrow(encode_partition, "block long, slot int, ids binary")


def _reassemble(documents: pa.Table, encoded: pa.Table) -> pa.Table:
    ids, n_ids = from_varints(encoded["ids"].combine_chunks())
    ids_by_slot = to_lists(ids.astype(np.int32), n_ids).take(
        pc.sort_indices(encoded["slot"])
    )
    chunks = []
    for batch in slice_batches(documents.select(["slots"]).to_batches(), "slots"):
        slots, n_words = from_varints(batch["slots"])
        ids_by_position = ids_by_slot.take(slots)
        doc_offsets = ids_by_position.offsets.take(counts_to_offsets(n_words))
        chunks.append(pa.ListArray.from_arrays(doc_offsets, ids_by_position.values))
    return documents.select(["row"]).append_column("ids", pa.chunked_array(chunks))


def _decode_ids(token_ids: pa.ListArray, lookup_table: pa.RecordBatch) -> pa.Array:
    indices = pc.index_in(token_ids.flatten(), lookup_table["token_id"])
    counts = np.asarray(token_ids.value_lengths().fill_null(0))
    token_bytes = to_lists(lookup_table["token_bytes"].take(indices), counts)
    return pc.if_else(
        token_ids.is_valid(), pc.binary_join(token_bytes, pa.scalar(b"")), None
    )
