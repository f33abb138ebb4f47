"""Deduplicate lines across documents, removing repeated text such as menus and licence notices.

Only 128-bit hashes of the lines are shuffled. They are range-partitioned and sorted by hash, document
and position, so a single pass over each partition sees a line's first occurrence before its duplicates.
The result is one run-length encoded bitmap per document, which can be stored or applied to the text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarwatch.llm.arrays import group_offsets, offsets_to_group_ids
from pillarwatch.llm.batches import (
    Batches,
    TextBuffer,
    rebatch_by_bytes,
    rebatch_by_rows,
    list_offsets,
    numbers,
)
from pillarwatch.llm.corpus import get_document_texts
from pillarwatch.llm.hashing import hash_ranges
from pillarwatch.sources.scratch import materialize, replace_materialized

_SORT_COLUMNS = ["high", "low", "doc_id", "line"]
_LINE_SCHEMA = "high bigint, low bigint, doc_id bigint, line int, state tinyint"

# Line states. An end marker follows each document's last line, so its position equals the line count.
_OPEN, _DROPPED, _END = range(3)

_LOCAL_DEDUP_BATCH_SIZE = 1 << 18


def compute_keep_bitmaps(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Compute which lines to keep in each document, returning ``(doc_id, n_lines, n_dropped, keep)``.

    Texts are split on line feeds; a null or empty text counts as one empty line. Lines are compared after
    ASCII whitespace trimming and ASCII lowercasing. A line of at least ``min_length`` code points is kept
    only in the lowest ``doc_id`` that contains it, including any repeats within that document.

    ``keep`` is the bitmap encoded as alternating run lengths: kept, dropped, kept and so on. It starts and
    ends with a kept run, which may be empty.
    """
    return _build_bitmaps(get_document_texts(docs), min_length)


def remove_repeated_lines(docs: DataFrame, min_length: int = 10) -> DataFrame:
    """Return the columns of :func:`compute_keep_bitmaps` plus the deduplicated ``text``."""
    texts = get_document_texts(docs)
    with_bitmaps = _build_bitmaps(texts, min_length).hint("merge").join(texts, "doc_id")
    return with_bitmaps.withColumn(
        "text", apply_keep_bitmap(F.col("text"), F.col("keep"))
    )


def apply_keep_bitmap(text: Column, keep: Column) -> Column:
    """Apply a bitmap from :func:`compute_keep_bitmaps` to the text it was computed for."""
    bits = F.flatten(
        F.transform(
            keep, lambda run_length, index: F.array_repeat(index % 2 == 0, run_length)
        )
    )
    lines = F.zip_with(
        F.split(text, "\n"), bits, lambda line, should_keep: F.when(should_keep, line)
    )
    return F.when(F.size(keep) == 1, text).otherwise(F.array_join(lines, "\n"))


def _build_bitmaps(texts: DataFrame, min_length: int) -> DataFrame:
    lines = materialize(
        texts.mapInArrow(partial(_hash_and_deduplicate_lines, min_length), _LINE_SCHEMA)
    )
    candidates = (
        lines.where(F.col("state") == _OPEN)
        .repartitionByRange("high", "low")
        .sortWithinPartitions(*_SORT_COLUMNS)
    )
    markers = candidates.mapInArrow(_find_duplicate_lines, _LINE_SCHEMA).union(
        lines.where(F.col("state") != _OPEN)
    )
    per_document = markers.groupBy("doc_id").agg(
        F.max("line").alias("n_lines"),
        F.collect_list(F.when(F.col("state") == _DROPPED, F.col("line"))).alias(
            "dropped"
        ),
    )
    bitmaps = per_document.select(
        "doc_id",
        F.col("n_lines").cast("long"),
        F.size("dropped").cast("long").alias("n_dropped"),
        _run_length_encode(F.col("dropped"), F.col("n_lines")).alias("keep"),
    )
    return replace_materialized(lines, bitmaps)


def _run_length_encode(dropped: Column, n_lines: Column) -> Column:
    next_lines = F.transform(dropped, lambda line: line + 1)
    bounds = F.sort_array(
        F.concat(
            F.array_except(dropped, next_lines), F.array_except(next_lines, dropped)
        )
    )
    return F.zip_with(
        F.array_append(bounds, n_lines),
        F.array_prepend(bounds, 0),
        lambda end, start: end - start,
    )


def _hash_and_deduplicate_lines(
    min_length: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield end markers and hashes of long lines, flagging duplicates map-side to reduce skew from hot keys."""
    hashed = (_build_line_table(min_length, docs) for docs in rebatch_by_bytes(batches))
    for lines in rebatch_by_rows(hashed, _LOCAL_DEDUP_BATCH_SIZE):
        is_end = pc.field("state") == _END
        yield from lines.filter(is_end).to_batches()
        yield from _mark_duplicates(
            lines.filter(~is_end).sort_by(
                [(name, "ascending") for name in _SORT_COLUMNS]
            )
        ).to_batches()


def _build_line_table(min_length: int, docs: pa.RecordBatch) -> pa.Table:
    lines = pc.split_pattern(docs["text"], "\n")
    normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
    eligible = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_length)
    data, bounds = TextBuffer.of(normalized)
    high, low = (
        hash_ranges(data, bounds[eligible], bounds[eligible + 1], seed).view(np.int64)
        for seed in (0, 1)
    )
    offsets = list_offsets(lines)
    doc_ids = docs["doc_id"].to_numpy()
    doc_indices = offsets_to_group_ids(offsets)[eligible]
    columns = {
        "high": np.append(high, np.zeros_like(doc_ids)),
        "low": np.append(low, np.zeros_like(doc_ids)),
        "doc_id": np.append(doc_ids[doc_indices], doc_ids),
        "line": np.append(eligible - offsets[doc_indices], np.diff(offsets)).astype(
            np.int32
        ),
        "state": np.repeat(np.int8([_OPEN, _END]), [len(eligible), len(docs)]),
    }
    return pa.table(columns)


def _find_duplicate_lines(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate lines of a sorted partition, carrying only the latest first occurrence across batches."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        lines = _mark_duplicates(pa.Table.from_batches([*carryover, batch]))
        carryover = lines.filter(pc.field("state") == _OPEN)[-1:].to_batches()
        yield from lines.filter(pc.field("state") == _DROPPED).to_batches()


def _mark_duplicates(lines: pa.Table) -> pa.Table:
    """Mark sorted lines as dropped unless they belong to the first document with their hash."""
    high, low, doc_ids = numbers(lines, "high", "low", "doc_id")
    offsets = group_offsets(high, low)
    is_duplicate = doc_ids != np.repeat(doc_ids[offsets[:-1]], np.diff(offsets))
    state = pa.array(np.where(is_duplicate, _DROPPED, _OPEN), pa.int8())
    return lines.set_column(
        lines.schema.get_field_index("state"), lines.field("state"), state
    )
