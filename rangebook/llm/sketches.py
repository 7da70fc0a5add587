"""Build bottom-k sketches of word shingles and use them to estimate Jaccard similarity."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rangebook.llm import arrays
from rangebook.llm.frames import with_struct_fields


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch accuracy settings for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their shingle sets is at least
    ``percent``. A shingle is ``shingle_words`` consecutive words, with ASCII letters lowercased.
    A text with fewer words is treated as a single shingle.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and percent must lie between 1 and 100"
            )
        if self.min_agreement < 1:
            raise ValueError(
                "the sketch is too small for this similarity and miss_chance"
            )

    @property
    def min_agreement(self) -> int:
        """Minimum number of values in the union's sketch that two sets must share.

        Near-duplicates fall below this count with probability at most ``miss_chance``.
        """
        k = self.sketch_size
        match_pct = self.percent
        mismatch_pct = 100 - self.percent
        pmf = (
            comb(k, n) * match_pct**n * mismatch_pct ** (k - n) / 100**k
            for n in range(k)
        )
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))

    def may_be_alike(self, left: Column, right: Column) -> Column:
        """Check whether two ``(size, sketch)`` structs pass the approximate similarity filter.

        The lowest k values across both sketches form the union's sketch, which is a random sample
        of the union.
        """
        union = F.slice(
            F.sort_array(F.array_union(left.sketch, right.sketch)), 1, self.sketch_size
        )
        agreement = F.size(
            F.array_intersect(union, F.array_intersect(left.sketch, right.sketch))
        )
        sizes = left["size"], right["size"]
        return (100 * F.least(*sizes) >= self.percent * F.greatest(*sizes)) & (
            (agreement >= self.min_agreement)
            | (100 * agreement >= self.percent * F.size(union))
        )


def with_sketch(
    texts: DataFrame, shingle_words: int, sketch_size: int | None
) -> DataFrame:
    """Replace ``text`` with the ``size``, ``set_digest`` and ``sketch`` of its shingle set.

    The sketch holds the lowest ``sketch_size`` values of a single 64-bit hash function, or all
    values if ``sketch_size`` is None.
    """

    @F.arrow_udf("size long, set_digest binary, sketch array<long>")
    def sketch_texts(text: pa.Array) -> pa.Array:
        chunks = arrays.slice_batches([pa.record_batch({"text": text})])
        return pa.concat_arrays(
            [
                _compute_sketches(chunk["text"], shingle_words, sketch_size)
                for chunk in chunks
            ]
        )

    return with_struct_fields(texts, sketch_texts("text")).drop("text")


def filter_similar_pairs(pairs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Keep pairs ``(a, b)`` whose ``a_text`` and ``b_text`` pass an exact Jaccard check."""
    return pairs.mapInArrow(partial(_verify_pairs, likeness=likeness), "a long, b long")


def _compute_sketches(
    texts: pa.Array, shingle_words: int, sketch_size: int | None
) -> pa.StructArray:
    words = arrays.Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    offsets = words.offsets.tolist()
    shingles = arrays.window_hashes(hashes, shingle_words)
    shingle_sets = []
    for start, end in zip(offsets, offsets[1:]):
        if end - start >= shingle_words:
            doc_shingles = shingles[start : end - shingle_words + 1]
        else:
            doc_shingles = arrays.window_hashes(hashes[start:end], end - start)
            doc_shingles = arrays.hash_pairs(doc_shingles, end - start)
        doc_shingles = np.sort(doc_shingles.view(np.int64))
        shingle_sets.append(doc_shingles[arrays.is_run_start(doc_shingles)])
    sketches = [values[:sketch_size] for values in shingle_sets]
    columns = {
        "size": [len(values) for values in shingle_sets],
        "set_digest": [xxh3_128_digest(values.tobytes()) for values in shingle_sets],
        "sketch": arrays.to_lists(
            np.concatenate(sketches), [len(values) for values in sketches]
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _verify_pairs(
    batches: Iterable[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    # Pairs arrive grouped by one of their texts, so a small cache is enough.
    @lru_cache(maxsize=4)
    def get_shingles(text: bytes) -> set[tuple]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(likeness.shingle_words)))
        ) or {tuple(words)}

    def is_similar(*texts: pa.Scalar) -> bool:
        left, right = (get_shingles(text.as_py().encode()) for text in texts)
        n_shared = len(left & right)
        return 100 * n_shared >= likeness.percent * (len(left) + len(right) - n_shared)

    for batch in batches:
        mask = pa.array(map(is_similar, batch["a_text"], batch["b_text"]), pa.bool_())
        yield batch.select(["a", "b"]).filter(mask)
