"""Recompression of word sequences, used to fingerprint passages and sliding windows.

Each round replaces every run of a repeated symbol with a new symbol, partitions the symbols into
left and right classes, and replaces every left-right pair with a new symbol (Jeż,
"Recompression", JACM 2016). Symbol names and classes are content hashes, so they are consistent
across tasks without a shared dictionary.

Identical passages are parsed identically except near their boundaries. To track exactly where,
each symbol records its *context*: the range of words that determines it. Every occurrence of a
window has the same set of symbols whose context lies inside it, and so the same top-ranked symbol,
its *anchor*. The highest-level symbols in that set cover the window and form its *parse*, which
only identical windows share. A passage recompressed on its own reduces to a single symbol, its
*root*, which only identical passages share.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from rangebook.llm.arrays import hash_pairs, parent_indices, is_run_start

_NO_SYMBOL = np.iinfo(np.uint64).max

# Odd bases for two independent polynomial hashes that weight a parse's symbols by position.
_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)


class Symbols(NamedTuple):
    """Symbols spanning words ``start`` to ``end``, with contexts from ``low`` to ``high``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in self))


def find_anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and start position for each window of ``window`` word hashes.

    Symbols spanning at least a fifth of the window are long enough to be rare. The one with the
    lowest hash is selected, so adjacent windows usually share an anchor. If none fits, shorter
    symbols down to single words are the fallback, so every window has an anchor. The returned
    hash includes the anchor's context, which avoids most false matches on common phrases.
    """
    target_length = min(max(window // 5, 1), 255)
    symbols = recompress(words, window)
    shortfall = target_length - np.minimum(symbols.end - symbols.start, target_length)
    sort_keys = (shortfall.astype(np.uint64) << 24 | symbols.name >> 40) << 32
    sort_keys |= np.arange(len(sort_keys), dtype=np.uint64)
    n_windows = max(len(words) - window + 1, 0)
    first = np.maximum(symbols.high - window, 0)
    last = symbols.low
    anchor_indices = _min_over_covering_ranges(len(words), first, last, sort_keys)[
        :n_windows
    ].astype(np.uint32)
    prefix_sums = np.append(np.uint64(0), np.cumsum(words))
    context_hashes = hash_pairs(
        symbols.name, prefix_sums[symbols.high] - prefix_sums[symbols.low]
    )
    return context_hashes[anchor_indices], symbols.start[anchor_indices]


def hash_window_parses(words: np.ndarray, window: int) -> np.ndarray:
    """Hash the parse of each window of ``window`` word hashes, returning two rows (one per base).

    Each hash is a position-weighted sum over the parse's symbols. A new symbol replaces its
    children across the range of windows that contain its context, so windows are never
    materialized individually.
    """
    powers = _powers(_BASES, len(words))
    deltas = np.zeros((len(_BASES), len(words) + 1), np.uint64)

    def add_symbol_terms(
        symbols: Symbols, replaced_terms: np.ndarray | int
    ) -> np.ndarray:
        new_terms = (
            np.stack([hash_pairs(symbols.name, base) for base in _BASES])
            * powers[:, symbols.start]
        )
        indices = _indices_within_window(symbols, len(words), window)
        for base_deltas, change in zip(
            deltas, (new_terms - replaced_terms)[:, indices]
        ):
            np.add.at(
                base_deltas, np.maximum(symbols.high[indices] - window, 0), change
            )
            np.subtract.at(base_deltas, symbols.low[indices] + 1, change)
        return new_terms

    prev_level = _as_symbols(words)
    terms = add_symbol_terms(prev_level, 0)
    for level, new_indices in _iter_levels(words, window):
        terms = np.add.reduceat(
            terms, np.searchsorted(prev_level.start, level.start), axis=1
        )
        terms[:, new_indices], prev_level = (
            add_symbol_terms(level.take(new_indices), terms[:, new_indices]),
            level,
        )
    n_windows = max(len(words) - window + 1, 0)
    inverse_powers = _powers([pow(base, -1, 2**64) for base in _BASES], n_windows)
    return np.cumsum(deltas[:, :n_windows], axis=1) * inverse_powers


def compute_root_hashes(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each passage's root hash. ``lengths`` are word counts and must all be positive."""
    hashes = words
    passage_ids = parent_indices(lengths)
    seed = 0
    while len(hashes) > len(lengths):
        run_starts = np.flatnonzero(is_run_start(hashes, passage_ids))
        repeats = np.diff(run_starts, append=len(hashes)) - 1
        hashes = hashes[run_starts]
        passage_ids = passage_ids[run_starts]
        runs = np.flatnonzero(repeats)
        hashes[runs] = hash_pairs(hashes[runs], repeats[runs])

        is_left = _is_left(hashes, seed)
        pairs = np.flatnonzero(
            is_left[:-1] & ~is_left[1:] & (passage_ids[:-1] == passage_ids[1:])
        )
        hashes[pairs] = hash_pairs(hashes[pairs], hashes[pairs + 1])
        hashes = np.delete(hashes, pairs + 1)
        passage_ids = np.delete(passage_ids, pairs + 1)
        seed = seed + 1
    return hashes


def recompress(words: np.ndarray, window: int) -> Symbols:
    """Return the words and all derived symbols whose context fits in a window, in level order."""
    levels = [
        _as_symbols(words),
        *(
            level.take(new_indices)
            for level, new_indices in _iter_levels(words, window)
        ),
    ]
    symbols = Symbols(*map(np.concatenate, zip(*levels)))
    return symbols.take(_indices_within_window(symbols, len(words), window))


def _as_symbols(words: np.ndarray) -> Symbols:
    start = np.arange(len(words), dtype=np.int32)
    return Symbols(words, start, start + 1, start, start + 1)


def _iter_levels(
    words: np.ndarray, window: int
) -> Iterator[tuple[Symbols, np.ndarray]]:
    """Yield the sequence and the indices of its new symbols after each run or pair compression."""
    level = _as_symbols(words)
    # Each round lengthens symbols, and their contexts, by a third on average.
    for seed in range(
        int(np.log(max(window / 4, 2)) / np.log(4 / 3)) if len(words) else 0
    ):
        level, runs = _compress_runs(level, words)
        yield level, runs
        level, pairs = _compress_pairs(level, seed, len(words))
        yield level, pairs


def _indices_within_window(symbols: Symbols, n_words: int, window: int) -> np.ndarray:
    in_bounds = (symbols.low >= 0) & (symbols.high <= n_words)
    return np.flatnonzero(in_bounds & (symbols.high - symbols.low <= window))


def _powers(bases: Sequence[int], count: int) -> np.ndarray:
    """Return powers 1 through ``count`` of each base, modulo 2^64."""
    return np.cumprod(
        np.repeat(np.array(bases, np.uint64)[:, None], count, axis=1), axis=1
    )


def _is_left(hashes: np.ndarray, seed: int) -> np.ndarray:
    return (hash_pairs(hashes, seed) & 1).astype(bool)


def _compress_runs(level: Symbols, words: np.ndarray) -> tuple[Symbols, np.ndarray]:
    """Merge runs of equal symbols. Return the sequence and the indices of its new symbols."""
    first = np.flatnonzero(is_run_start(level.name))
    last = np.append(first[1:], len(level.name)) - 1
    hashes = level.name[first]
    start = level.start[first]
    end = level.end[last]
    runs = np.flatnonzero(last > first)
    hashes[runs] = hash_pairs(hashes[runs], last[runs] - first[runs])
    # A run ends where the adjacent symbol differs. One extra word of context usually proves this;
    # otherwise the adjacent symbol's whole context is needed.
    low = np.minimum(np.minimum.reduceat(level.low, first), start - 1)
    high = np.maximum(np.maximum.reduceat(level.high, first), end + 1)
    merged = Symbols(hashes, start, end, low, high)
    first_words = words[start]
    last_words = words[end - 1]
    ambiguous = np.flatnonzero(first_words[:-1] == first_words[1:])
    _extend_context(merged, ambiguous, level, last[ambiguous] + 1)
    ambiguous = np.flatnonzero(last_words[:-1] == last_words[1:]) + 1
    _extend_context(merged, ambiguous, level, first[ambiguous] - 1)
    return merged, runs


def _compress_pairs(
    level: Symbols, seed: int, n_words: int
) -> tuple[Symbols, np.ndarray]:
    """Merge adjacent left-right pairs. Return the sequence and the indices of its new symbols."""
    is_left = _is_left(level.name, seed)
    is_pair_start = is_left & ~np.append(is_left[1:], True)
    first = np.flatnonzero(~np.append(False, is_pair_start[:-1]))
    merged = level.take(first)
    pairs = np.flatnonzero(is_pair_start[first])
    merged.name[pairs] = hash_pairs(merged.name[pairs], level.name[first[pairs] + 1])
    merged.end[pairs] = level.end[first[pairs] + 1]
    # Even if unpaired, a left symbol depends on its successor, a right symbol on its predecessor.
    neighbours = first + np.where(is_left[first], 1, -1)
    _extend_context(merged, slice(None), level, neighbours.clip(0, len(level.name) - 1))
    if neighbours[0] < 0:
        merged.low[0] = -1
    if neighbours[-1] == len(level.name):
        merged.high[-1] = n_words + 1
    return merged, pairs


def _extend_context(
    symbols: Symbols,
    indices: np.ndarray | slice,
    source: Symbols,
    source_indices: np.ndarray,
) -> None:
    symbols.low[indices] = np.minimum(symbols.low[indices], source.low[source_indices])
    symbols.high[indices] = np.maximum(
        symbols.high[indices], source.high[source_indices]
    )


def _min_over_covering_ranges(
    size: int, first: np.ndarray, last: np.ndarray, values: np.ndarray
):
    """Return the minimum value among the ranges ``[first, last]`` that cover each position.

    Uses a reverse sparse table: each range is written as two power-of-two blocks, then the minima
    are pushed down level by level to blocks of size one.
    """
    levels = np.log2(last - first + 1).astype(np.int64)
    blocks = np.full((levels.max(initial=0) + 1, size), _NO_SYMBOL)
    for start in (first, last + 1 - (1 << levels)):
        np.minimum.at(blocks.ravel(), levels * size + start, values)
    for level in range(len(blocks) - 1, 0, -1):
        half = 1 << (level - 1)
        child_blocks = blocks[level - 1]
        np.minimum(child_blocks, blocks[level], out=child_blocks)
        np.minimum(child_blocks[half:], blocks[level, :-half], out=child_blocks[half:])
    return blocks[0]
