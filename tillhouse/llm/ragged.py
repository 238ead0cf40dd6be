"""Ragged arrays backed by flat numpy arrays, so that tasks can process many words without a Python loop."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``max_size``. An oversized entry gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which list ``i`` is ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        """Convert an Arrow list array, treating null lists as empty."""
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def from_lists(cls, lists: list[list[int]]) -> "Ragged":
        return cls.from_arrow(pa.array(lists, pa.list_(pa.int32())))

    @classmethod
    def from_owners(
        cls, values: np.ndarray, parent_indices: np.ndarray, n_lists: int
    ) -> "Ragged":
        """Group ``values`` into ``n_lists`` lists by ``parent_indices``, preserving order within each list."""
        return cls(
            values[np.argsort(parent_indices, kind="stable")],
            lengths_to_offsets(np.bincount(parent_indices, minlength=n_lists)),
        )

    @classmethod
    def concat(cls, *parts: "Ragged") -> "Ragged":
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which holds one integer or boolean per value, within each list."""
        return np.diff(lengths_to_offsets(weights)[self.bounds])

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.bounds[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def split(self, max_size: int) -> Iterator["Ragged"]:
        """Yield consecutive batches of lists with at most ``max_size`` values. A longer list gets its own batch."""
        for batch_slice in iter_batch_slices(self.lengths, max_size):
            offsets = self.bounds[batch_slice.start : batch_slice.stop + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def replace(self, indices: np.ndarray, replacements: "Ragged") -> "Ragged":
        """Return a copy with the lists at ``indices`` replaced by ``replacements``."""
        take_indices = np.arange(len(self))
        take_indices[indices] = len(self) + np.arange(len(replacements))
        return Ragged.concat(self, replacements).take(take_indices)

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Flat-map each list, replacing every value with the elements of ``lookup[value]``."""
        expanded = lookup.take(self.values)
        return Ragged(expanded.values, expanded.bounds[self.bounds])

    def windows(self, width: int) -> tuple["Ragged", np.ndarray]:
        """Return the start offsets, grouped by list, and the lengths of all sliding windows of ``width`` values.

        A list shorter than ``width`` produces one window, and an empty list produces none.
        """
        lengths = self.lengths
        n_windows = np.maximum(lengths - width + 1, lengths > 0)
        starts = Ragged(
            concat_ranges(self.bounds[:-1], n_windows), lengths_to_offsets(n_windows)
        )
        return starts, np.repeat(np.minimum(lengths, width), n_windows)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)
