"""Vectorised 64-bit hashing of byte ranges and sliding windows. Not cryptographically secure."""

import math
from itertools import accumulate

import numpy as np

from pillarwatch.llm.arrays import counts_to_offsets, slice_by_size, concat_ranges

LANE_BYTES = 8
_LANE_BATCH_SIZE = 1 << 15

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(LANE_BYTES + 1)], np.uint64
)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def view_as_lanes(data: np.ndarray) -> np.ndarray:
    """Return a view with one uint64 starting at each byte offset. ``data`` must end in eight padding bytes."""
    return np.ndarray(len(data) - LANE_BYTES + 1, "<u8", data, strides=(1,))


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each ``data[start:end]``. Seeds from 0 to 6 give independent hashes."""
    lanes = view_as_lanes(data)

    def hash_lanes(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        content = (
            lanes[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, LANE_BYTES)]
        )
        return mix(
            content
            + (remaining_bytes * LANE_BYTES + seed + 1).view(np.uint64)
            * GOLDEN_RATIO_64
        )

    lengths = ends - starts
    hashes = hash_lanes(starts, lengths)
    multi_lane_indices = np.flatnonzero(lengths > LANE_BYTES)
    extra_lane_counts = (lengths[multi_lane_indices] - 1) // LANE_BYTES
    for batch_slice in slice_by_size(extra_lane_counts, _LANE_BATCH_SIZE):
        range_indices = multi_lane_indices[batch_slice]
        counts = extra_lane_counts[batch_slice]
        positions = (
            np.repeat(starts[range_indices], counts)
            + concat_ranges(counts, 1) * LANE_BYTES
        )
        lane_hashes = hash_lanes(
            positions, np.repeat(ends[range_indices], counts) - positions
        )
        hashes[range_indices] += np.add.reduceat(
            lane_hashes, counts_to_offsets(counts)[:-1]
        )
    return hashes


def tolerated_differences(sketch_size: int, diff_prob: float, miss_rate: float) -> int:
    """Return the smallest Hamming distance that is exceeded with probability at most ``miss_rate``.

    Assumes that each of the ``sketch_size`` positions differs independently with probability ``diff_prob``.
    """
    pmf = (
        math.comb(sketch_size, k) * diff_prob**k * (1 - diff_prob) ** (sketch_size - k)
        for k in range(sketch_size)
    )
    return sum(1 - cdf > miss_rate for cdf in accumulate(pmf))


def hash_windows(values: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash every complete sliding window ``values[i:i + length]``."""
    hashes = mix(values + np.uint64(seed * int(GOLDEN_RATIO_64) % 2**64))
    hashed_length = 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = mix(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        hashed_length += step
    return hashes
