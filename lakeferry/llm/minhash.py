"""Circulant MinHash (Li and Li, 2022) over word shingles, with exact Jaccard verification.

The first permutation maps a document's shingles to positions on a ring. The second, circularly
shifted by k, gives coordinate k of the signature. A shingle's values for all coordinates are thus
a contiguous slice of one table, whereas classic MinHash evaluates a hash function per coordinate.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column

from lakeferry.functions.columns import ColumnOrName
from lakeferry.llm.ragged import Ragged, mix64
from lakeferry.llm.steps import make_text_udf, text_or_empty
from lakeferry.llm.words import tokenize_whitespace

# Collisions on the ring only inflate similarity, and exact verification drops the false positives.
RING_SIZE = 1 << 20
_SHINGLE_BATCH_SIZE = 1024
_SKETCH_TYPE = (
    "struct<size: bigint, set_key: bigint, set_check: bigint, bands: array<bigint>>"
)


class CirculantPermutations:
    """The two circulant MinHash permutations, built lazily from the seed in each task."""

    def __init__(self, num_hashes: int, seed: int):
        self._coordinates, self._seed = num_hashes, seed
        self._scatter = self._shifted = None

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.RandomState(self._seed)
        return tuple(rng.permutation(RING_SIZE).astype(np.int32) for _ in range(2))

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return one signature per shingle set.

        Coordinate k is the minimum of `second[first[shingle] + k]`, wrapping around the ring.
        """
        if self._scatter is None:
            self._scatter, second = self.permutations()
            wrapped = np.concatenate([second, second[: self._coordinates]])
            self._shifted = sliding_window_view(wrapped, self._coordinates)
        permuted = Ragged(
            self._scatter[sets.values % np.uint64(RING_SIZE)], sets.offsets
        )
        signatures = np.full((len(sets), self._coordinates), RING_SIZE, np.int32)
        for signature, positions in zip(signatures, permuted):
            for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
                values = self._shifted[positions[start : start + _SHINGLE_BATCH_SIZE]]
                np.minimum(signature, values.min(axis=0), out=signature)
        return signatures


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `threshold_percent`. With 32 bands of 5, the probability that a pair
    shares no band (a false negative) is 3 in a million at exactly 0.8, and 7 in a billion at 0.85.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 32
    band_size: int = 5
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_size) < 1:
            raise ValueError("shingle_words, bands and band_size must be positive")
        if not 0 < self.threshold_percent <= 100:
            raise ValueError("threshold_percent must be between 1 and 100")

    def sketch(self, text: ColumnOrName) -> Column:
        """Return the shingle set's `size`, its 128-bit digest and one LSH bucket per band."""
        circulant = CirculantPermutations(self.bands * self.band_size, self.seed)

        def sketch_batch(texts: pa.Array) -> pa.Array:
            sets = self._sets(texts)
            buckets = Ragged.of_rows(self._buckets(circulant.signatures(sets)))
            bands = buckets.where(np.repeat(sets.sizes() > 0, self.bands)).to_arrow()
            digests = [sets.digests(seed).view(np.int64) for seed in (1, 2)]
            field_names = ["size", "set_key", "set_check", "bands"]
            return pa.StructArray.from_arrays(
                [sets.sizes(), *digests, bands], field_names
            )

        return make_text_udf(sketch_batch, _SKETCH_TYPE)(text)

    def shingles(self, text: ColumnOrName) -> Column:
        """Return the distinct shingles of a text as 64-bit hashes."""
        return make_text_udf(
            lambda texts: self._sets(texts).to_arrow(), "array<bigint>"
        )(text)

    def are_alike(self, left_text: ColumnOrName, right_text: ColumnOrName) -> Column:
        """Check exact Jaccard similarity against the threshold. Empty shingle sets never match."""

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
            intersection = len(np.intersect1d(left, right, assume_unique=True))
            union = len(left) + len(right) - intersection
            return (
                intersection > 0
                and 100 * intersection >= self.threshold_percent * union
            )

        def compare_batch(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            matches = map(
                meets_threshold, self._sets(left_texts), self._sets(right_texts)
            )
            return pa.array(matches, pa.bool_())

        return make_text_udf(compare_batch, "boolean")(
            left_text, text_or_empty(right_text)
        )

    def _sets(self, texts: pa.Array) -> Ragged:
        return tokenize_whitespace(texts).hashes.shingles(self.shingle_words).distinct()

    def _buckets(self, signatures: np.ndarray) -> np.ndarray:
        banded = signatures.astype(np.uint64).reshape(-1, self.bands, self.band_size)
        buckets = mix64(np.arange(self.bands, dtype=np.uint64))
        for coordinate in range(self.band_size):
            buckets = mix64(buckets + banded[:, :, coordinate])
        return buckets
