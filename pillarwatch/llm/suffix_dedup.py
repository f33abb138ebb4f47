"""Remove all duplicate byte strings of a given length using sparse suffix ranking.

Ranking the suffix at every byte would shuffle roughly a hundred times the corpus size. Identical strings
are split into identical phrases, though, so it is enough to rank the suffixes at phrase boundaries:

1. Prune the suffixes that have a unique prefix, along with the text that only they cover.
2. Rank the rest by prefix doubling. If a suffix is still tied past the threshold, all strings that
   start in its phrase are duplicates.
3. A duplicate rarely begins or ends exactly at a phrase boundary, so compare the unresolved strings at
   its edges individually, with each other and with the first suffix of each tied group.

The result is exact to the byte.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.llm.arrays import (
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
)
from pillarwatch.llm.batches import (
    TextBuffer,
    to_binary_array,
    rebatch_by_bytes,
    list_values,
    numbers,
)
from pillarwatch.llm.corpus import get_document_texts, total_bytes
from pillarwatch.llm.hashing import LANE_BYTES, hash_windows
from pillarwatch.llm.phrases import Phrases
from pillarwatch.llm.prefix_doubling import iter_block_phrases, find_tied_suffixes
from pillarwatch.llm.repeats import (
    PASSAGE_SCHEMA,
    narrow_passages,
    occurrences,
    find_duplicate_spans,
    documents_to_passages,
)
from pillarwatch.llm.spans import SPANS_TYPE, Spans
from pillarwatch.settings import get_shuffle_partitions
from pillarwatch.sources.scratch import discard, materialize

_RESULT_SCHEMA = (
    f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
)

_BLOCK_BYTES = 2 << 20
_WINDOWS_PER_PASSAGE = 1 << 16
_PHRASES_PER_WINDOW = 6


def remove_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or lie in the same document, but
    never span documents, and are matched against the original input. A null text is treated as empty,
    and a text shorter than ``length`` is unchanged.

    Returns per document ``n_bytes``, ``n_removed``, the maximal removed byte ``spans``, and ``kept``:
    the remaining bytes. That column is binary because a span may end inside a multi-byte character.
    """
    if length < 1:
        raise ValueError("a string has at least one byte")
    texts = get_document_texts(docs)
    ranked = _resolve_by_suffix_ranks(
        _prune_unique_suffixes(documents_to_passages(texts), length), length
    )

    unresolved = _prune_unique_suffixes(
        ranked.where("text IS NOT NULL").drop("end"), length
    )
    boundary_spans = find_duplicate_spans(
        unresolved,
        partial(_window_span_occurrences, length),
        total_bytes(unresolved),
        exact=True,
    )
    resolved = ranked.where("text IS NULL").select(
        "doc_id", F.col("offset").alias("start"), "end"
    )
    spans = resolved.union(boundary_spans.select("id", F.inline("spans")))
    duplicates = materialize(
        spans.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
    )
    discard(ranked, unresolved, boundary_spans)
    joined = texts.join(duplicates, "doc_id", "left")
    return joined.mapInArrow(
        lambda batches: map(_remove_spans, rebatch_by_bytes(batches)), _RESULT_SCHEMA
    )


def _prune_unique_suffixes(passages: DataFrame, length: int) -> DataFrame:
    """Narrow passages to the windows of the phrases whose core occurs more than once."""
    estimated_phrases = total_bytes(passages) * _PHRASES_PER_WINDOW // length
    starts = find_duplicate_spans(
        passages, partial(_core_occurrences, length), estimated_phrases, exact=False
    )
    return narrow_passages(
        passages,
        starts,
        lambda batch: _extract_passages(length, batch, Spans.of(batch["spans"])),
    )


def _core_occurrences(length: int, passages: pa.RecordBatch) -> Iterator[pa.Table]:
    """Yield an occurrence for each phrase, spanning its window starts in the passage and keyed by its core's hash."""
    counts = pc.binary_length(passages["text"]).to_numpy().astype(np.int64) - length + 1
    runs, text = _slice_window_runs(
        length, passages, Spans(np.arange(len(counts)), np.zeros_like(counts), counts)
    )
    for batch in rebatch_by_bytes(
        [
            pa.record_batch(
                {
                    "id": passages["id"].take(runs.rows),
                    "offset": runs.starts,
                    "text": text,
                }
            )
        ]
    ):
        phrases = Phrases.of(batch["text"], length)
        has_windows = phrases.starts < phrases.stops
        rows, starts, stops = _window_start_spans(phrases).where(has_windows)
        ids, offsets = numbers(batch, "id", "offset")
        yield occurrences(
            ids[rows],
            offsets[rows] + starts,
            stops - starts,
            partial(phrases.core_hashes, has_windows),
        )


def _window_start_spans(phrases: Phrases) -> Spans:
    row_offsets = phrases.texts.offsets[phrases.rows]
    return Spans(
        phrases.rows, phrases.starts - row_offsets, phrases.stops - row_offsets
    )


def _slice_window_runs(
    length: int, passages: pa.RecordBatch, window_starts: Spans
) -> tuple[Spans, pa.BinaryArray]:
    """Split window starts into runs of bounded length and return the runs with the text their windows cover."""
    texts = TextBuffer.of(passages["text"])
    runs = window_starts.split(_WINDOWS_PER_PASSAGE)
    row_offsets = texts.offsets[runs.rows]
    return runs, texts.cut(
        row_offsets + runs.starts, row_offsets + runs.ends + length - 1
    )


def _extract_passages(
    length: int, passages: pa.RecordBatch, window_starts: Spans
) -> pa.RecordBatch:
    """Extract the sub-passages that contain the given windows."""
    (rows, starts, _), text = _slice_window_runs(length, passages, window_starts)
    doc_ids, offsets = numbers(passages, "doc_id", "offset")
    return pa.record_batch(
        {"doc_id": doc_ids[rows], "offset": offsets[rows] + starts, "text": text}
    )


def _resolve_by_suffix_ranks(passages: DataFrame, length: int) -> DataFrame:
    """Replace passages with confirmed duplicates (``offset`` to ``end``, null text) and unresolved passages."""
    block_count = max(
        total_bytes(passages) // _BLOCK_BYTES,
        2 * get_shuffle_partitions(passages.sparkSession),
    )
    blocks = passages.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(block_count)))
    tied_suffixes = find_tied_suffixes(blocks.select("block", "id", "text"), length)
    segments = (
        blocks.groupBy("block")
        .cogroup(tied_suffixes.groupBy("block"))
        .applyInArrow(
            lambda block, ties: pa.Table.from_batches(_parts(length, block, ties)),
            f"{PASSAGE_SCHEMA}, end bigint",
        )
    )
    ranked = materialize(segments.withColumn("id", F.monotonically_increasing_id()))
    discard(passages, tied_suffixes)
    return ranked


def _parts(length: int, block: pa.Table, ties: pa.Table) -> Iterator[pa.RecordBatch]:
    representatives = list_values(ties["firsts"])
    duplicates = list_values(ties["copies"])
    next_ordinal = 0
    for passages, phrases in iter_block_phrases(block, length):
        ordinals = next_ordinal + np.arange(len(phrases.rows))
        next_ordinal += len(ordinals)
        windows = _window_start_spans(phrases)
        has_windows = phrases.starts < phrases.stops
        is_duplicate = np.isin(ordinals, duplicates)

        unresolved = _extract_passages(
            length, passages, windows.where(has_windows & ~is_duplicate).merged()
        )
        yield unresolved.append_column("end", pa.nulls(len(unresolved), pa.int64()))

        rows, starts, stops = windows.where(
            has_windows & (is_duplicate | np.isin(ordinals, representatives))
        ).merged()
        doc_ids, offsets = numbers(passages.take(rows), "doc_id", "offset")
        locations = {"doc_id": doc_ids, "offset": offsets + starts}
        yield pa.record_batch(
            locations
            | {
                "text": pa.nulls(len(rows), pa.binary()),
                "end": offsets + stops + length - 1,
            }
        )


def _window_span_occurrences(
    length: int, passages: pa.RecordBatch
) -> Iterator[pa.Table]:
    """Yield an occurrence for each window, spanning its bytes within the document."""
    texts = TextBuffer.of(passages["text"])
    counts = np.diff(texts.offsets) - length + 1
    rows = offsets_to_group_ids(counts_to_offsets(counts))
    positions = concat_ranges(counts)
    doc_ids, offsets = numbers(passages, "doc_id", "offset")
    values = texts.data.astype(np.uint64)
    window_starts = texts.offsets[rows] + positions
    yield occurrences(
        doc_ids[rows],
        offsets[rows] + positions,
        length,
        lambda seed: hash_windows(values, length, seed)[window_starts],
    )


def _remove_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    texts = TextBuffer.of(docs["text"])
    removed = Spans.of(docs["spans"]).merged()
    n_bytes = np.diff(texts.offsets)
    n_removed = removed.covered(len(docs))
    result = {
        "doc_id": docs["doc_id"],
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "spans": removed.column(len(docs)),
        "kept": to_binary_array(
            counts_to_offsets(n_bytes - n_removed),
            texts.data[:-LANE_BYTES][~removed.mask(texts.offsets)],
        ),
    }
    return pa.record_batch(result)
