"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The two multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit integers in which every bit depends on every other."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive groups starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member of consecutive groups, its group and its place within that group."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - sizes_to_offsets(sizes)[groups]


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each consecutive group of values; 0 for an empty one."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    filled = np.flatnonzero(np.diff(bounds))
    sums[filled] = np.add.reduceat(values, bounds[filled], dtype=sums.dtype)
    return sums


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into consecutive slices within `budget`. A larger item gets a slice of its own."""
    bounds, first = sizes_to_offsets(sizes), 0
    while first < len(sizes):
        end = max(
            int(np.searchsorted(bounds, bounds[first] + budget, "right")) - 1, first + 1
        )
        yield slice(first, end)
        first = end


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` places lie in at least one of the half-open intervals."""
    opened = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(opened[:-1]) > 0


def find_runs(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the maximal runs of one non-zero value that cross no bound."""
    changes = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:-1])
    changes[bounds] = True
    cuts = np.flatnonzero(changes)
    wanted = np.flatnonzero(values[cuts[:-1]])
    return cuts[wanted], cuts[wanted + 1]


def to_list_array(
    values: pa.Array | np.ndarray, owners: np.ndarray, size: int
) -> pa.ListArray:
    """One list for each of `size` owners, from values that are sorted by owner."""
    offsets = np.searchsorted(owners, np.arange(size + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Equally long arrays as one array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
