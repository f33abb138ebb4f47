"""Index helpers for ragged arrays: variable-length groups stored contiguously in one flat array."""

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(counts: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each group."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all ``keys``."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Batch consecutive groups into slices totalling about ``target_size``. Larger groups are not split."""
    return starmap(
        slice,
        pairwise(group_offsets(counts_to_offsets(sizes)[:-1] // target_size).tolist()),
    )


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per group. Empty groups sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty_groups = np.flatnonzero(np.diff(offsets))
    sums[non_empty_groups] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty_groups], dtype=np.int64
    )
    return sums


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components connected by the edges ``(left, right)`` using vectorized union-find.

    Both ``roots`` and the result map each element to the lowest index in its component.
    """
    roots = roots.copy()
    while True:
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        if not is_unmerged.any():
            return roots
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
