"""Content-defined chunking of byte strings, so that equal strings are split at the same boundaries.

A *window* is the ``length`` bytes starting at a given position. Its *anchor* is its minimizer: the
position in its first third whose byte n-gram has the smallest hash (Schleimer et al., "Winnowing", 2003).
A *phrase* is a run of consecutive positions whose windows share an anchor.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from pillarwatch.llm.batches import TextBuffer
from pillarwatch.llm.hashing import (
    GOLDEN_RATIO_64,
    LANE_BYTES,
    hash_ranges,
    view_as_lanes,
)

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class Phrases(NamedTuple):
    """The phrases of a text column, in order. All positions are byte offsets into ``texts.data``.

    A phrase's complete windows start in ``[start, stop)``. This range is empty near the end of a text.
    """

    texts: TextBuffer
    length: int
    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, length: int) -> Self:
        texts = TextBuffer.of(column)
        window_size = _minimizer_window_size(length)
        ngram_size = min(LANE_BYTES, _minimizer_window_size(length))
        anchors = _sliding_minimizers(texts, window_size, ngram_size)
        splits = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        # Drop split points so close to the end of a text that they would depend on the next text in the buffer.
        splits = splits[
            splits + window_size + ngram_size
            <= texts.offsets[np.searchsorted(texts.offsets, splits)]
        ]
        starts = np.sort(
            np.concatenate([splits, texts.offsets[:-1][np.diff(texts.offsets) > 0]])
        )
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        ends = np.append(starts, texts.offsets[-1])[1:]
        stops = np.minimum(ends, texts.offsets[rows + 1] - length + 1)
        return cls(
            texts,
            length,
            rows,
            starts,
            stops,
            ends,
            (anchors[starts] & _POSITION_MASK).view(np.int64),
        )

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.texts.data, self.starts, self.ends)

    def core_hashes(self, selected: np.ndarray, seed: int) -> np.ndarray:
        """Hash the bytes shared by all windows of each selected phrase, starting at its anchor."""
        anchors = self.anchors[selected]
        return hash_ranges(
            self.texts.data,
            anchors,
            anchors + self.length - _minimizer_window_size(self.length) + 1,
            seed,
        )

    def depths(self) -> np.ndarray:
        """Count the consecutive phrases needed to cover each phrase's windows, up to the end of its text."""
        return (
            np.searchsorted(self.ends, self.stops + self.length - 1)
            - np.arange(len(self.ends))
            + 1
        )


def _minimizer_window_size(length: int) -> int:
    return max(length // 3, 1)


def _sliding_minimizers(
    texts: TextBuffer, window_size: int, ngram_size: int
) -> np.ndarray:
    """For each position, return the minimum packed (n-gram hash, position) over the next ``window_size`` positions."""
    num_bytes = texts.offsets[-1]
    minimizers = view_as_lanes(texts.data)[:num_bytes].copy()
    minimizers *= np.uint64(
        (int(GOLDEN_RATIO_64) << 8 * (LANE_BYTES - ngram_size)) % 2**64
    )
    minimizers &= ~_POSITION_MASK
    minimizers |= np.arange(num_bytes, dtype=np.uint64)
    buffer, width = np.empty_like(minimizers), 1
    while width < window_size:
        step = min(width, window_size - width)
        np.minimum(minimizers[:-step], minimizers[step:], out=buffer[:-step])
        buffer[-step:] = minimizers[-step:]
        minimizers, buffer, width = buffer, minimizers, width + step
    return minimizers
