"""Half-open ranges of words, bytes or lines within a batch of texts."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pillarwatch.llm.arrays import group_sums, offsets_to_group_ids, concat_ranges
from pillarwatch.llm.batches import list_offsets, to_list_array

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Spark values are smaller than 2 GiB, so a row index and a position can be packed into one long.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


class Spans(NamedTuple):
    """Parallel arrays of each span's row index and its start and end within that row's text."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Read a column of type :data:`SPANS_TYPE`. Nulls are treated as empty lists."""
        starts, ends = (field.to_numpy() for field in pc.list_flatten(column).flatten())
        return cls(offsets_to_group_ids(list_offsets(column)), starts, ends)

    def where(self, condition: np.ndarray) -> Self:
        return type(self)(*(field[condition] for field in self))

    def split(self, max_length: int) -> Self:
        """Split spans into chunks of at most ``max_length``, dropping empty spans."""
        counts = np.maximum(self.ends - self.starts + max_length - 1, 0) // max_length
        rows, starts, ends = (np.repeat(field, counts) for field in self)
        starts += concat_ranges(counts) * max_length
        return type(self)(rows, starts, np.minimum(starts + max_length, ends))

    def merged(self) -> Self:
        """Merge overlapping and adjacent spans into sorted runs. The methods below expect this form."""
        if not len(self.rows):
            return self
        base = self.rows.astype(np.int64) << _POSITION_BITS
        starts = np.sort(base + self.starts)
        ends = np.sort(base + self.ends)
        gaps = starts[1:] > ends[:-1]
        starts = starts[np.append(True, gaps)]
        ends = ends[np.append(gaps, True)]
        return type(self)(
            starts >> _POSITION_BITS, starts & _POSITION_MASK, ends & _POSITION_MASK
        )

    def column(self, row_count: int) -> pa.ListArray:
        bounds = pa.StructArray.from_arrays(
            [pa.array(x, pa.int64()) for x in self[1:]], ["start", "end"]
        )
        return to_list_array(self._offsets(row_count), bounds)

    def covered(self, row_count: int) -> np.ndarray:
        """Count the positions covered by a span in each row."""
        return group_sums(self.ends - self.starts, self._offsets(row_count))

    def mask(self, offsets: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the covered positions, for texts concatenated at ``offsets``."""
        boundaries = (
            offsets[self.rows, None] + np.column_stack([self.starts, self.ends])
        ).ravel()
        return np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 1,
            np.diff(boundaries, prepend=0, append=offsets[-1]),
        )

    def _offsets(self, row_count: int) -> np.ndarray:
        return np.searchsorted(self.rows, np.arange(row_count + 1))
