"""Ragged arrays backed by flat NumPy buffers, so tasks can avoid per-word Python loops."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The odd integer closest to 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return cumulative sums with a leading zero, e.g. to convert row sizes to offsets."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = prefix_sums(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_matching_indices(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into `queries` and `sorted_values` of every pair of equal values."""
    starts = np.searchsorted(sorted_values, queries, "left")
    match_counts = np.searchsorted(sorted_values, queries, "right") - starts
    return np.repeat(np.arange(len(queries)), match_counts), concat_ranges(
        starts, match_counts
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(prefix_sums(sizes), pa.int32()), values)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Ragged":
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        sums = np.zeros(len(self), self.values.dtype)
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return sums

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts in that row."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows.rows():
            row.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_run_start[self.offsets] = True
        starts = np.flatnonzero(is_run_start)
        distinct = Ragged(
            sorted_rows.values[starts[:-1]], np.searchsorted(starts, self.offsets)
        )
        return distinct, np.diff(starts)

    def row_hashes(self, seed: int) -> np.ndarray:
        """Combine each row of hashes into a single order-sensitive hash."""
        positions = concat_ranges(seed << 40, self.sizes).view(np.uint64)
        return self.holding(mix64(self.values + positions * GOLDEN_GAMMA)).sums()

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array. Hashes become signed, as Spark has no unsigned types."""
        signed = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return list_array(self.sizes, signed)
