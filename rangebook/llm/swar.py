"""Count and locate characters, words and lines in UTF-8 text with SWAR (SIMD within a register).

The bytes of a batch of texts are processed eight at a time as 64-bit words. Word-level arithmetic
sets the high bit of each byte that ends a unit, so no text needs to be decoded or split.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rangebook.llm.arrays import to_byte_buffer, counts_to_offsets

_LOW_BITS = 0x0101010101010101
_HIGH_BITS = np.uint64(0x80 * _LOW_BITS)


def _byte_range_mask(words: np.ndarray, min_byte: int, max_byte: int) -> np.ndarray:
    """Flag the bytes in an inclusive ASCII range. Seven-bit sums never carry into the next byte."""
    low_bits = words & ~_HIGH_BITS
    at_least_min = low_bits + np.uint64((0x80 - min_byte) * _LOW_BITS)
    above_max = low_bits + np.uint64((0x7F - max_byte) * _LOW_BITS)
    return at_least_min & ~above_max & ~words & _HIGH_BITS


def _next_byte_mask(mask: np.ndarray) -> np.ndarray:
    shifted = mask >> np.uint64(8)
    shifted[:-1] |= mask[1:] << np.uint64(56)
    return shifted


def _character_ends(words: np.ndarray) -> np.ndarray:
    is_continuation = words & ~(words << np.uint64(1)) & _HIGH_BITS
    return ~_next_byte_mask(is_continuation) & _HIGH_BITS


def _word_ends(words: np.ndarray) -> np.ndarray:
    is_space = _byte_range_mask(words, 0x09, 0x0D) | _byte_range_mask(words, 0x20, 0x20)
    return ~is_space & _next_byte_mask(is_space)


def _line_ends(words: np.ndarray) -> np.ndarray:
    return _byte_range_mask(words, 0x0A, 0x0A)


# A word includes its leading whitespace, and a line includes its line feed. Any trailing bytes at
# the end of a text count as one more unit.
UNITS = {"character": _character_ends, "word": _word_ends, "line": _line_ends}


@dataclass(frozen=True)
class Units:
    """Rank/select index of unit boundaries in texts. Queries take and return one value per text."""

    offsets: np.ndarray
    marks: np.ndarray
    marks_before: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, unit: str) -> "Units":
        data, offsets = to_byte_buffer(texts)
        words = np.pad(data, (0, 8 - len(data) % 8)).view("<u8")
        end_mask = UNITS[unit](words).astype("<u8", copy=False)
        end_mask.view(np.uint8)[offsets[offsets > 0] - 1] = 0x80
        return cls(offsets, end_mask, counts_to_offsets(np.bitwise_count(end_mask)))

    def counts(self) -> np.ndarray:
        return np.diff(self._rank(self.offsets))

    def units_in(self, n_bytes: np.ndarray) -> np.ndarray:
        """Count the units that end within the first ``n_bytes`` of each text."""
        return self._rank(self.offsets[:-1] + n_bytes) - self._rank(self.offsets[:-1])

    def bytes_in(self, n_units: np.ndarray) -> np.ndarray:
        """Return the byte length of the first ``n_units`` of each text."""
        starts, has_units = self.offsets[:-1], n_units > 0
        lengths = np.zeros_like(starts)
        last_bytes = self._select(
            self._rank(starts[has_units]) + n_units[has_units] - 1
        )
        lengths[has_units] = last_bytes + 1 - starts[has_units]
        return lengths

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the unit boundaries before each byte position."""
        word_idx, byte_idx = np.divmod(positions, 8)
        prefix_mask = (np.uint64(1) << (8 * byte_idx).astype(np.uint64)) - np.uint64(1)
        return self.marks_before[word_idx] + np.bitwise_count(
            self.marks[word_idx] & prefix_mask
        )

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the byte position of the unit boundary at each zero-based rank."""
        word_idx = np.searchsorted(self.marks_before, ranks, side="right") - 1
        target_counts = (ranks - self.marks_before[word_idx] + 1).astype(
            np.uint64
        ) * np.uint64(_LOW_BITS)
        # Each byte of the product holds the cumulative boundary count up to that byte.
        prefix_sums = (self.marks[word_idx] >> np.uint64(7)) * np.uint64(_LOW_BITS)
        bytes_to_word_end = np.bitwise_count(
            ((prefix_sums | _HIGH_BITS) - target_counts) & _HIGH_BITS
        )
        return 8 * (word_idx + 1) - bytes_to_word_end
