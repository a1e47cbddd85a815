"""Ragged data as flat NumPy arrays, for the work inside a task.

Consecutive groups are described by their ``bounds``: group ``i`` is ``values[bounds[i] : bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """The bounds of consecutive groups with these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_from_flags(is_first: np.ndarray) -> np.ndarray:
    """The bounds of the groups that begin where a flag is set."""
    return np.append(np.flatnonzero(is_first), len(is_first))


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Flags the first row, and every row that differs from the one before it."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def group_ids_from_offsets(bounds: np.ndarray) -> np.ndarray:
    """For every value, the number of its group."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for every pair, one after another."""
    bounds = offsets_from_sizes(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of every group, which is 0 for an empty one."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one map of 64-bit numbers in which every bit depends on all others."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def logistic(margins: np.ndarray) -> np.ndarray:
    """Probabilities from log-odds of any size."""
    return np.exp(-np.logaddexp(0, -margins))


def chunk_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive rows whose sizes add up to at most ``budget``. A larger row makes a portion of its own."""
    bounds, start = offsets_from_sizes(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def chunk_column(column: pa.Array, budget: int) -> Iterator[pa.Array]:
    """A column of text or bytes without nulls, in portions of at most ``budget`` bytes."""
    return (
        column[rows]
        for rows in chunk_slices(pc.binary_length(column).to_numpy(), budget)
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """The rows of a task, in portions in which one column holds at most ``budget`` bytes."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in chunk_slices(pc.binary_length(batch[column]).to_numpy(), budget)
        )


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Consecutive groups as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_offsets(column: pa.ListArray) -> np.ndarray:
    """The bounds of a column's lists within ``column.flatten()``."""
    return offsets_from_sizes(column.value_lengths().to_numpy())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """An Arrow column of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
