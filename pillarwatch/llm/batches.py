"""Helpers that expose Arrow batches as flat NumPy arrays for vectorised text processing."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pillarwatch.llm.arrays import (
    group_offsets,
    counts_to_offsets,
    offsets_to_group_ids,
    slice_by_size,
    concat_ranges,
)
from pillarwatch.llm.hashing import LANE_BYTES, hash_ranges

Batches = Iterable[pa.RecordBatch]

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
_CHUNK_BYTES = 256 << 10


def rebatch_by_bytes(
    batches: Batches, column: str = "text", size: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``size`` bytes of ``column``. Larger values are not split."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for row_slice in slice_by_size(lengths, size):
            yield batch[row_slice]
        _release_memory()


def rebatch_by_rows(tables: Iterable[pa.Table], num_rows: int) -> Iterator[pa.Table]:
    """Rebatch into tables of ``num_rows`` rows. The last table may be smaller, but is never empty."""
    pending = None
    for table in tables:
        pending = table if pending is None else pa.concat_tables([pending, table])
        while len(pending) >= num_rows:
            yield pending.slice(0, num_rows)
            pending = pending.slice(num_rows)
    if pending:
        yield pending
    _release_memory()


def _release_memory() -> None:
    """Release unused Arrow memory, or the pool retains its peak, on top of NumPy's, until the worker exits."""
    pa.default_memory_pool().release_unused()


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables of complete groups with their group offsets. Input must be sorted by the numeric ``keys``."""

    def to_table_with_offsets(
        record_batches: list[pa.RecordBatch],
    ) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(record_batches)
        return table, group_offsets(*numbers(table, *keys))

    last_group: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table, offsets = to_table_with_offsets([*last_group, batch])
        last_group = table.slice(offsets[-2]).to_batches()
        if offsets[-2]:
            yield table.slice(0, offsets[-2]), offsets[:-1]
    if last_group:
        yield to_table_with_offsets(last_group)


def numbers(table: pa.Table | pa.RecordBatch, *column_names: str) -> list[np.ndarray]:
    """Return the given columns as NumPy arrays. The columns must not contain nulls."""
    return [table[name].to_numpy(zero_copy_only=False) for name in column_names]


def list_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array, preserving order."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False)


def list_offsets(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the row offsets into :func:`list_values`. Null lists are treated as empty."""
    return counts_to_offsets(pc.list_value_length(column).fill_null(0).to_numpy())


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list column whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a binary column whose row ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class TextBuffer(NamedTuple):
    """A string or binary column stored as a contiguous byte array, padded for hashing, with row offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        column = column.cast(pa.large_binary())
        _, offsets, content = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        data = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(
            np.concatenate([data, np.zeros(LANE_BYTES, np.uint8)]), offsets - offsets[0]
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Extract each byte range of :attr:`data` as a binary value."""
        # Avoid memoryviews: Arrow never releases them, which leaks the underlying text buffer.
        content = self.data.tobytes()
        return pa.array(
            [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class WordSpans(NamedTuple):
    """A tokenised string column: each word's byte range in ``texts``, with row offsets into those ranges.

    A space is appended to every text, so every word is followed by a separator.
    """

    texts: TextBuffer
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        column: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space,
    ) -> Self:
        texts = TextBuffer.of(
            pc.binary_join_element_wise(column.cast(pa.binary()), b"", b" ")
        )
        boundaries = np.flatnonzero(
            np.diff(is_word_byte(texts.data[:-LANE_BYTES]), prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(texts, starts, ends, np.searchsorted(starts, texts.offsets))

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.texts.data, self.starts, self.ends)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and first word index of every sliding window of ``length`` words within a row."""
        counts = np.maximum(np.diff(self.offsets) - length + 1, 0)
        return offsets_to_group_ids(counts_to_offsets(counts)), concat_ranges(
            counts, self.offsets[:-1]
        )
