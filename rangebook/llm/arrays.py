"""Texts as flat numpy arrays, for the steps that run on Arrow batches inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Working arrays are many times the size of their text, so batches are cut to about this much.
SLICE_BYTES = 1 << 19


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text or list items. No row is cut."""
    for batch in batches:
        measure = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = measure(batch[column]).fill_null(0).to_numpy()
        firsts = np.flatnonzero(is_run_start(np.cumsum(sizes) // SLICE_BYTES)).tolist()
        for first, end in zip(firsts, [*firsts[1:], len(sizes)]):
            yield batch.slice(first, end - first)


def to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each between two spaces, and the offsets of these pieces."""
    space = pa.scalar(b" ", pa.large_binary())
    nothing = pa.scalar(b"", pa.large_binary())
    whole = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = pc.binary_join_element_wise(
        space, whole, space, nothing
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


@dataclass(frozen=True)
class Words:
    """The words of several texts, end to end. Words are separated by ASCII white space."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = to_padded_bytes(texts)
        is_space = (data == 32) | ((data >= 9) & (data <= 13))
        edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        starts, ends = edges.reshape(-1, 2).T.copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        edges = np.column_stack([self.starts, self.ends]).ravel()
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(edges) - 1, buffers
        )
        coded = words_and_gaps.take(np.arange(0, len(edges), 2)).dictionary_encode()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, coded.dictionary.to_numpy(False)), np.uint64
        )
        return hashes[coded.indices.to_numpy()]


def hash_pairs(values: np.ndarray, others: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of 64-bit numbers, with the finalizer of SplitMix64."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed += np.asarray(others).astype(np.uint64, copy=False)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each ``width`` consecutive hashes, built by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each position is the first, or differs from the one before in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    firsts = np.flatnonzero(is_run_start(ordered))
    return ordered[firsts], np.diff(firsts, append=len(ordered))


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """For lists of these lengths laid end to end, the index of each element's list."""
    return np.repeat(np.arange(len(counts)), counts)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ``count`` consecutive numbers from each ``start``, end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each of ``size`` positions lies in any of the half-open ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def to_lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of lists, end to end, and each list's length; 0 for a null."""
    counts = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), np.asarray(counts)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of texts or binaries end to end, and the offset of each; a null has none."""
    whole = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = whole.buffers()
    offsets = np.frombuffer(offsets, np.int64)[whole.offset :][: len(whole) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_varints(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Lists of numbers from 0 to 2^35 - 1, at seven bits a byte. A set top bit says "more"."""
    groups = values.astype(np.int64)[:, None] >> np.arange(0, 35, 7)
    is_needed = groups > 0
    is_needed[:, 0] = True
    groups = groups[is_needed]
    data = (groups & 0x7F | (groups > 0x7F) << 7).astype(np.uint8)
    offsets = counts_to_offsets(is_needed.sum(axis=1))[
        counts_to_offsets(counts)
    ].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def from_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that ``to_varints`` packed, end to end, and each list's length."""
    data, offsets = to_byte_buffer(packed)
    bounds = np.append(0, np.flatnonzero(data < 0x80) + 1)
    shifts = 7 * (np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds)))
    values = np.add.reduceat((data & 0x7F).astype(np.int64) << shifts, bounds[:-1])
    return values, np.diff(np.searchsorted(bounds, offsets))
