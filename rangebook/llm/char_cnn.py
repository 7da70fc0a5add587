"""A small character-level CNN in NumPy that classifies a text span using its context.

Each character is embedded together with its zone: before, inside or after the span. A single
convolutional layer is followed by max and mean pooling per zone and a linear layer that outputs the
log-odds. Examples are concatenated into one array, so spans of any length need no truncation.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from rangebook.llm import arrays
from rangebook.llm.learning import sigmoid

# (left context, span, right context). The span must not be empty.
Example = tuple[str, str, str]

_WIDTH, _ZONES = 5, 3
_KERNEL_RADIUS = _WIDTH // 2

# Id 0 is padding, and all non-ASCII characters map to the last id.
_VOCAB_SIZE = 129
_BLOCK_CHARS = 1 << 15


class Network(NamedTuple):
    characters: np.ndarray
    zones: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    of_maxima: np.ndarray
    of_means: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, rng: np.random.Generator, embedding_dim: int = 12, n_filters: int = 32
    ) -> "Network":
        def sample_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(
            characters=sample_normal(0.3, _VOCAB_SIZE, embedding_dim),
            zones=sample_normal(0.3, _ZONES, embedding_dim),
            filters=sample_normal(
                (_WIDTH * embedding_dim) ** -0.5, _WIDTH, embedding_dim, n_filters
            ),
            filter_bias=sample_normal(0, n_filters),
            of_maxima=sample_normal(0.05, _ZONES, n_filters),
            of_means=sample_normal(0.05, _ZONES, n_filters),
            bias=sample_normal(0, 1),
        )

    def log_odds(self, examples: Sequence[Example]) -> np.ndarray:
        """Return each example's log-odds, pooling activations in blocks to bound memory use."""
        char_ids, segments, lengths = _encode(examples)
        maxima = np.zeros((len(lengths), len(self.filter_bias)))
        sums = np.zeros_like(maxima)
        for start in range(0, lengths.sum(), _BLOCK_CHARS):
            block = slice(start, start + _BLOCK_CHARS + 2 * _KERNEL_RADIUS)
            _, activations = self._convolve(char_ids[block], segments[block])
            output_segments = segments[block][_KERNEL_RADIUS:-_KERNEL_RADIUS]
            starts = np.flatnonzero(arrays.is_run_start(output_segments))
            rows = output_segments[starts]
            maxima[rows] = np.maximum(
                maxima[rows], np.maximum.reduceat(activations, starts)
            )
            sums[rows] += np.add.reduceat(activations, starts)
        return self._read_out(maxima, sums / lengths[:, None])

    def gradient(self, examples: Sequence[Example], targets: np.ndarray) -> "Network":
        """Compute the gradient of the mean cross-entropy loss by backpropagation."""
        char_ids, segments, lengths = _encode(examples)
        embeddings, activations = self._convolve(char_ids, segments)
        starts = arrays.counts_to_offsets(lengths)[:-1]
        output_segments = segments[_KERNEL_RADIUS:-_KERNEL_RADIUS]
        sizes = lengths[:, None].astype(activations.dtype)
        maxima = np.maximum.reduceat(activations, starts)
        means = np.add.reduceat(activations, starts) / sizes
        grad_logits = (sigmoid(self._read_out(maxima, means)) - targets) / len(targets)

        grad_segments = np.repeat(grad_logits, _ZONES)[:, None].astype(
            activations.dtype
        )
        zone_ids = np.arange(len(lengths)) % _ZONES
        is_max = activations == maxima[output_segments]
        n_maxima = np.add.reduceat(is_max, starts, dtype=activations.dtype)
        grad_activations = (
            is_max
            * (grad_segments * self.of_maxima[zone_ids] / n_maxima)[output_segments]
        )
        grad_activations += (grad_segments * self.of_means[zone_ids] / sizes)[
            output_segments
        ]
        grad_activations *= activations > 0

        tap_slices = [slice(tap, tap + len(activations)) for tap in range(_WIDTH)]
        grad_embeddings = np.zeros_like(embeddings)
        for rows, weights in zip(tap_slices, self.filters):
            grad_embeddings[rows] += grad_activations @ weights.T
        return Network(
            characters=_sum_by_group(grad_embeddings, char_ids, _VOCAB_SIZE),
            zones=_sum_by_group(grad_embeddings, segments % _ZONES, _ZONES),
            filters=np.stack(
                [embeddings[rows].T @ grad_activations for rows in tap_slices]
            ),
            filter_bias=grad_activations.sum(axis=0),
            of_maxima=_sum_by_group(grad_segments * maxima, zone_ids, _ZONES),
            of_means=_sum_by_group(grad_segments * means, zone_ids, _ZONES),
            bias=grad_logits.sum(keepdims=True),
        )

    def _convolve(
        self, char_ids: np.ndarray, segments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the embeddings and the ReLU activations at positions where the kernel fits."""
        embeddings = self.characters[char_ids] + self.zones[segments % _ZONES]
        n_outputs = len(char_ids) - 2 * _KERNEL_RADIUS
        tap_outputs = (
            embeddings[tap : tap + n_outputs] @ weights
            for tap, weights in enumerate(self.filters)
        )
        return embeddings, np.maximum(sum(tap_outputs, self.filter_bias), 0)

    def _read_out(self, maxima: np.ndarray, means: np.ndarray) -> np.ndarray:
        shape = (-1, *self.of_means.shape)
        terms = (
            maxima.reshape(shape) * self.of_maxima
            + means.reshape(shape) * self.of_means
        )
        return terms.sum(axis=(1, 2)) + self.bias


def train(
    examples: Sequence[Example],
    targets: np.ndarray,
    steps: int = 600,
    batch_size: int = 48,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> Network:
    """Train a network with Adam on random mini-batches, using linear learning rate decay."""
    rng = np.random.default_rng(seed)
    network = Network.random(rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(examples), size=batch_size)
        grads = network.gradient(
            [examples[i] for i in batch_indices], targets[batch_indices]
        )
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _encode(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each character's id and segment index, and the segment lengths (three per example).

    Each example and the batch as a whole are padded, so the kernel never reads adjacent examples.
    """
    pad = "\0" * _KERNEL_RADIUS
    parts = [
        part
        for before, span, after in examples
        for part in (pad + before, span, after + pad)
    ]
    lengths = np.array([len(part) for part in parts], np.int64)
    code_points = np.frombuffer("".join([pad, *parts, pad]).encode("utf-32-le"), "<u4")
    segments = arrays.parent_indices([_KERNEL_RADIUS, *lengths, _KERNEL_RADIUS]) - 1
    return np.minimum(code_points, _VOCAB_SIZE - 1), segments, lengths


def _sum_by_group(rows: np.ndarray, group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in rows.T]
    )
