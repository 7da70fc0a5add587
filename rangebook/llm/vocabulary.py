"""Byte-level BPE vocabulary and the merge algorithms that tokenize individual words.

A word already in the vocabulary is encoded as one token. Any other word is split into bytes, and
adjacent pairs that form a token are merged until none remain. The pair with the lowest token id is
merged first, with ties going to the leftmost pair.
"""

import heapq
from base64 import b64decode
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from rangebook.llm.arrays import counts_to_offsets, parent_indices, to_lists

# GPT-2 pre-tokenization: split text into contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Vectorized merging is quadratic in word length, so longer words are merged with a heap.
LONG_WORD_BYTES = 128

_NO_TOKEN = 2**31 - 1


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Token ``ids``, which also serve as merge ranks, and the pre-tokenization ``pattern``."""

    ids: Mapping[bytes, int]
    pattern: str
    pairs: pd.Series

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file accessible to the driver, with a base64 token and its id per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.of({b64decode(token): int(rank) for token, rank in lines}, pattern)

    @classmethod
    def of(cls, ids: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        if len(set(ids.values())) < len(ids) or any(
            bytes([b]) not in ids for b in range(256)
        ):
            raise ValueError(
                "A vocabulary needs a token for each byte, and an id for each token"
            )
        pairs = {
            ids[token[:split_pos]] << 32 | ids[token[split_pos:]]: merged_id
            for token, merged_id in ids.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ids and token[split_pos:] in ids
        }
        return cls(dict(ids), pattern, pd.Series(pairs, dtype=np.int64))

    def table(self) -> pa.RecordBatch:
        """Return the vocabulary as a record batch of ``token_id`` and ``token_bytes``."""
        columns = pa.array(self.ids.values(), pa.int32()), pa.array(
            self.ids.keys(), pa.binary()
        )
        return pa.record_batch(list(columns), ["token_id", "token_bytes"])

    def encode(self, words: list[bytes]) -> pa.ListArray:
        """Encode each word as a list of token ids."""
        is_batched = [
            0 < len(word) <= LONG_WORD_BYTES and word not in self.ids for word in words
        ]
        batched = self._merge_side_by_side(
            [w for w, in_batch in zip(words, is_batched) if in_batch]
        )
        unbatched = [
            self._merge_alone(word)
            for word, in_batch in zip(words, is_batched)
            if not in_batch
        ]
        combined = pa.concat_arrays([pa.array(unbatched, batched.type), batched])
        return combined.take(np.argsort(np.argsort(is_batched, kind="stable")))

    def _merge_side_by_side(self, words: list[bytes]) -> pa.ListArray:
        """Apply vectorized BPE, merging one pair per word per step until each word is finished."""
        byte_ids = np.array([self.ids[bytes([byte])] for byte in range(256)])
        tokens = byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        lengths = np.fromiter(map(len, words), np.int64)
        # The id produced by merging each token with the next token in the same word.
        merges = self._merged(tokens, np.roll(tokens, -1))
        merges[np.cumsum(lengths) - 1] = _NO_TOKEN
        word_indices, finished_indices, finished_tokens = np.arange(len(words)), [], []
        while True:
            starts = counts_to_offsets(lengths)[:-1]
            best = np.minimum.reduceat(merges << 32 | np.arange(len(merges)), starts)
            has_merge = best >> 32 < _NO_TOKEN
            keep_mask = has_merge[parent_indices(lengths)]
            finished_indices.append(word_indices[~has_merge])
            finished_tokens.append(
                to_lists(tokens[~keep_mask].astype(np.int32), lengths[~has_merge])
            )
            if not has_merge.any():
                return pa.concat_arrays(finished_tokens).take(
                    np.argsort(np.concatenate(finished_indices))
                )
            best, starts, lengths, word_indices = (
                a[has_merge] for a in (best, starts, lengths, word_indices)
            )
            merge_pos = best & 0xFFFFFFFF
            tokens[merge_pos], merges[merge_pos], keep_mask[merge_pos + 1] = (
                best >> 32,
                _NO_TOKEN,
                False,
            )
            left = merge_pos[merge_pos > starts]
            right = merge_pos[merge_pos + 2 < starts + lengths]
            merges[left - 1] = self._merged(tokens[left - 1], tokens[left])
            merges[right] = self._merged(tokens[right], tokens[right + 2])
            tokens, merges, lengths = tokens[keep_mask], merges[keep_mask], lengths - 1

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.reindex(left << 32 | right, fill_value=_NO_TOKEN).to_numpy(
            copy=True
        )

    def _merge_alone(self, word: bytes) -> list[int]:
        if word in self.ids:
            return [self.ids[word]]
        start_to_end = {start: start + 1 for start in range(len(word))}
        end_to_start = {end: start for start, end in start_to_end.items()}
        merge_heap = []

        def push_candidate(start: int | None, end: int | None) -> None:
            if start is not None and end is not None and word[start:end] in self.ids:
                heapq.heappush(merge_heap, (self.ids[word[start:end]], start, end))

        for start, end in start_to_end.items():
            push_candidate(start, start_to_end.get(end))
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            if start_to_end.get(boundary := start_to_end.get(start)) == end:
                del start_to_end[boundary], end_to_start[boundary]
                start_to_end[start], end_to_start[end] = end, start
                push_candidate(end_to_start.get(start), end)
                push_candidate(start, start_to_end.get(end))
        return [self.ids[word[start:end]] for start, end in start_to_end.items()]
