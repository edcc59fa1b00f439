"""NumPy and Arrow helpers for a single task's block of the user-title matrix."""

from collections.abc import Iterator
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Id and score columns have low cardinality, which the shuffle's LZ4 codec exploits poorly.
CELL_COMPRESSION = "zstd"


def encode(values: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode a column into distinct values (in first-seen order) and per-row indices."""
    encoded = values.combine_chunks().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.intp)


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to compressed Arrow IPC bytes, which Spark moves much faster than rows."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=CELL_COMPRESSION, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(payload: pa.BinaryScalar) -> pa.Table:
    """Deserialize a table written by :func:`serialize_table`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a column of arrays."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def iter_run_slices(labels: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal ``labels``."""
    boundaries = [0, *(np.flatnonzero(np.diff(labels)) + 1), len(labels)]
    return (slice(*run_bounds) for run_bounds in pairwise(boundaries))


class GroupedArrays:
    """Columns grouped by a key in ``range(key_count)``, preserving input order within groups."""

    def __init__(self, keys: np.ndarray, key_count: int, *columns: np.ndarray):
        # NumPy sorts narrow integers in linear time.
        order = np.argsort(
            keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
        )
        self.sizes = np.bincount(keys, minlength=key_count)
        self._starts = np.cumsum(self.sizes) - self.sizes
        self._columns = [column[order] for column in columns]

    @classmethod
    def of_sizes(cls, sizes: np.ndarray, *columns: np.ndarray) -> Self:
        """Wrap columns already sorted by key, with ``sizes`` rows per key, without copying."""
        groups = cls.__new__(cls)
        groups.sizes, groups._starts, groups._columns = (
            sizes,
            np.cumsum(sizes) - sizes,
            columns,
        )
        return groups

    def __iter__(self) -> Iterator[list[np.ndarray]]:
        """Yield each group's columns in key order."""
        for start, size in zip(self._starts, self.sizes, strict=True):
            yield [column[start : start + size] for column in self._columns]

    def gather(self, keys: np.ndarray, limit: int | None = None) -> list[np.ndarray]:
        """Return ``[sizes, *columns]`` for ``keys``, with at most ``limit`` rows per key."""
        sizes = (
            self.sizes[keys] if limit is None else np.minimum(self.sizes[keys], limit)
        )
        rows = (self._starts[keys] + sizes - sizes.cumsum()).repeat(sizes)
        rows += np.arange(len(rows))
        return [sizes, *(column.take(rows) for column in self._columns)]
