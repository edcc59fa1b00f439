"""Array helpers for work inside a task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Ragged(NamedTuple):
    """Rows of unequal length: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def chunks(self, size: int) -> Iterator["Ragged"]:
        """Runs of whole rows with about ``size`` values each, to keep work arrays small."""
        cuts = run_starts(self.bounds[:-1] // size)[1:]
        for first, last in pairwise([0, *cuts, len(self.bounds) - 1]):
            bounds = self.bounds[first : last + 1]
            yield Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def generate_seeds(count: int) -> np.ndarray:
    """The first values of a fixed pseudo-random sequence."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value in rows of these lengths, its row and its place in that row."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, np.arange(len(rows)) - lengths_to_offsets(lengths)[rows]


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The indices at which any key differs from its predecessor, and the first index."""
    differs = np.zeros(len(keys[0]), bool)
    differs[:1] = True
    for key in keys:
        differs[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(differs)


def deduplicate_by_rank(
    keys: np.ndarray, *ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The index of the lowest-ranked holder of each distinct key, and each holder's key number."""
    order = np.lexsort((*reversed(ranks), keys))
    starts = run_starts(keys[order])
    numbers = np.empty(len(keys), np.int64)
    numbers[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(keys))
    )
    return order[starts], numbers


def to_byte_strings(matrix: np.ndarray) -> np.ndarray:
    """The rows of a matrix as fixed-width byte strings, which sort lexicographically."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1] * matrix.itemsize}")[
        :, 0
    ]


def common_prefix_lengths(matrix: np.ndarray) -> np.ndarray:
    """How many leading columns each row shares with the row before it; 0 for the first."""
    differs = np.ones((len(matrix), matrix.shape[1] + 1), bool)
    np.not_equal(matrix[1:], matrix[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1)


def windows_at(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A matrix of the ``width`` values from each start on, with zeros beyond the end."""
    padded = np.concatenate([values, np.zeros(width, values.dtype)])
    return np.lib.stride_tricks.sliding_window_view(padded, width)[starts]


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each index on; of fewer near the end."""
    values, covered = values.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        values[:-step] = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def isin_sorted(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted array."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending.take(np.searchsorted(ascending, values), mode="clip") == values


def build_struct_lists(
    bounds: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """An Arrow column of lists of structs, from flat fields and the lists' bounds."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), structs)
