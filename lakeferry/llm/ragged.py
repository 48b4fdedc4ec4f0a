"""Ragged arrays: one list per text, stored as flat values and offsets for NumPy vectorization."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit values with SplitMix64. Each seed gives a different bijection."""
    mixed = values + np.uint64((seed + 1) * int(GOLDEN_GAMMA) % 2**64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND
    mixed ^= mixed >> np.uint64(31)
    return mixed


def prefix_sums(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return cumulative sums with a leading zero. This converts list sizes to list offsets."""
    totals = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, out=totals[1:])
    return totals


def positions_in_lists(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its list, for consecutive lists of the given sizes."""
    offsets = prefix_sums(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted `table`, or -1 if it is missing."""
    if not len(table):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[indices] == values, indices, -1)


def build_struct_lists(
    list_ids: np.ndarray, n_lists: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build `n_lists` lists of structs from flat field arrays. `list_ids` must be ascending."""
    offsets = np.searchsorted(list_ids, np.arange(n_lists + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


class Ragged:
    """A ragged array of uint64 hashes, where list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> "Ragged":
        """Return a copy with each list sorted and deduplicated."""
        sorted_lists = Ragged(self.values.copy(), self.offsets)
        for values in sorted_lists:
            values.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_first[self.offsets] = True
        return sorted_lists.where(is_first[:-1])

    def digests(self, seed: int = 0) -> np.ndarray:
        """Return an order-independent hash of each list of distinct values, or 0 if it is empty."""
        return np.diff(prefix_sums(mix64(self.values, seed), np.uint64)[self.offsets])

    def padded(self, pad_width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the values with `pad_width` zeros around each list, and the new start offsets."""
        values = np.zeros(len(self.values) + pad_width * (len(self) + 1), np.uint64)
        values[np.arange(len(self.values)) + pad_width * (self.owners() + 1)] = (
            self.values
        )
        return values, self.offsets[:-1] + pad_width * np.arange(1, len(self) + 1)

    def shingles(self, width: int) -> "Ragged":
        """Hash each window of `width` values. Shorter lists yield one shingle, empty lists none."""
        values, starts = self.padded(width)
        n_windows = len(values) - width + 1
        hashes = values[:n_windows].copy()
        for step in range(1, width):
            hashes *= GOLDEN_GAMMA
            hashes += values[step : step + n_windows]
        sizes = np.maximum(self.sizes() - width + 1, self.sizes() > 0)
        return Ragged(
            mix64(hashes[np.repeat(starts, sizes) + positions_in_lists(sizes)]),
            prefix_sums(sizes),
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array matching Spark's `array<bigint>`."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )

    @staticmethod
    def of_rows(matrix: np.ndarray) -> "Ragged":
        n_rows, width = matrix.shape
        return Ragged(matrix.ravel(), np.arange(n_rows + 1) * width)
