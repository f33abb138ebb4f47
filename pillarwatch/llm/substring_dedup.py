"""Deduplicate word sequences against earlier documents by iteratively doubling the window length.

A window can be a duplicate only if every shorter window inside it is one. The full corpus is therefore
searched just once, with short windows and short keys. Each later pass doubles the length and searches
only the passages whose windows were all duplicates in the previous pass, until the full window length
is reached or no passages remain.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.llm.arrays import counts_to_offsets
from pillarwatch.llm.batches import (
    WordSpans,
    to_binary_array,
    rebatch_by_bytes,
    is_not_space,
    numbers,
)
from pillarwatch.llm.corpus import get_document_texts, total_bytes
from pillarwatch.llm.hashing import LANE_BYTES, hash_windows
from pillarwatch.llm.repeats import (
    narrow_passages,
    occurrences,
    find_duplicate_spans,
    documents_to_passages,
)
from pillarwatch.llm.spans import SPANS_TYPE, Spans
from pillarwatch.sources.scratch import discard

_RESULT_SCHEMA = (
    f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text string"
)

# Only used to size the buckets; the shortest possible words would make them three times as full.
_BYTES_PER_WORD = 6


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, first_length: int = 16
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. All windows are matched against the
    original input. Duplicates confined to one document are kept, as are texts shorter than the window.
    Among identical texts, the smallest id keeps its words. ``first_length``, the window length of the
    first pass, affects only performance.

    Returns per document ``n_words``, ``n_removed``, the removed word ``spans``, and ``text``: the
    remaining words joined by single spaces. A null or blank text has no words.
    """
    if min(window, first_length) < 1:
        raise ValueError("a window has at least one word")
    texts = get_document_texts(docs)
    passages = documents_to_passages(texts)
    length = first_length
    while (n_bytes := total_bytes(passages)) and length < window:
        starts = find_duplicate_spans(
            passages,
            partial(_window_start_occurrences, length),
            n_bytes // _BYTES_PER_WORD,
            exact=False,
        )
        passages = narrow_passages(
            passages, starts, partial(_extract_candidate_passages, length, window)
        )
        length *= 2

    list_occurrences = partial(_window_span_occurrences, window)
    duplicates = find_duplicate_spans(
        passages,
        list_occurrences,
        n_bytes // _BYTES_PER_WORD,
        exact=True,
        spare_lowest_id=True,
    )
    discard(passages)
    joined = texts.join(
        duplicates.select(F.col("id").alias("doc_id"), "spans").hint("merge"),
        "doc_id",
        "left",
    )
    return joined.mapInArrow(
        lambda batches: map(_remove_spans, rebatch_by_bytes(batches)), _RESULT_SCHEMA
    )


def _window_start_occurrences(
    length: int, passages: pa.RecordBatch
) -> Iterator[pa.Table]:
    """Yield an occurrence for each window, located at its first word within the passage."""
    rows, positions, fingerprint_fn = _enumerate_windows(length, passages)
    yield occurrences(passages["id"].to_numpy()[rows], positions, 1, fingerprint_fn)


def _window_span_occurrences(
    length: int, passages: pa.RecordBatch
) -> Iterator[pa.Table]:
    """Yield an occurrence for each window, spanning its words within the document."""
    rows, positions, fingerprint_fn = _enumerate_windows(length, passages)
    doc_ids, offsets = numbers(passages, "doc_id", "offset")
    yield occurrences(doc_ids[rows], offsets[rows] + positions, length, fingerprint_fn)


def _enumerate_windows(
    length: int, passages: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, Callable[[int], np.ndarray]]:
    """Return each window's row, its position in that row, and a function mapping a seed to all fingerprints."""
    words = WordSpans.of(passages["text"])
    rows, window_starts = words.windows(length)
    hashes = words.hashes()
    return (
        rows,
        window_starts - words.offsets[rows],
        lambda seed: hash_windows(hashes, length, seed)[window_starts],
    )


def _extract_candidate_passages(
    length: int, window: int, passages: pa.RecordBatch
) -> pa.RecordBatch:
    """Extract a passage for each run of duplicate windows that covers at least ``window`` words."""
    words = WordSpans.of(passages["text"])
    runs = Spans.of(passages["spans"])
    rows, starts, ends = runs.where(runs.ends - runs.starts + length - 1 >= window)
    doc_ids, offsets = numbers(passages, "doc_id", "offset")
    first_words = words.offsets[rows] + starts
    last_words = words.offsets[rows] + ends + length - 2
    text = words.texts.cut(words.starts[first_words], words.ends[last_words])
    return pa.record_batch(
        {"doc_id": doc_ids[rows], "offset": offsets[rows] + starts, "text": text}
    )


def _remove_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = WordSpans.of(docs["text"])
    removed = Spans.of(docs["spans"])
    result = {
        "doc_id": docs["doc_id"],
        "n_words": np.diff(words.offsets),
        "n_removed": removed.covered(len(docs)),
        "spans": removed.column(len(docs)),
        "text": _join_words(words, np.flatnonzero(~removed.mask(words.offsets))),
    }
    return pa.record_batch(result)


def _join_words(words: WordSpans, indices: np.ndarray) -> pa.StringArray:
    """Join the words at ``indices`` with single spaces, producing one string per row."""
    data = words.texts.data[:-LANE_BYTES]
    row_offsets = np.searchsorted(indices, words.offsets)
    needs_space = np.ones(len(indices) + 1, bool)
    needs_space[row_offsets] = False
    byte_spans = Spans(
        np.zeros_like(indices),
        words.starts[indices],
        words.ends[indices] + needs_space[1:],
    )
    content = data[byte_spans.mask(np.array([0, len(data)]))]
    content = np.where(is_not_space(content), content, np.uint8(ord(" ")))
    return to_binary_array(
        counts_to_offsets(byte_spans.ends - byte_spans.starts)[row_offsets], content
    ).view(pa.string())
