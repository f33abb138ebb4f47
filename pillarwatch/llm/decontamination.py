"""Detection and removal of benchmark contamination in a training corpus.

The benchmark's normalised n-grams are broadcast as a hash set. Each task looks up the hash of every
sliding window in its documents and verifies matches by comparing the actual words. The search does
not shuffle the corpus.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.llm.arrays import counts_to_offsets
from pillarwatch.llm.batches import (
    Batches,
    TextBuffer,
    WordSpans,
    to_binary_array,
    rebatch_by_bytes,
)
from pillarwatch.llm.corpus import (
    get_document_texts,
    is_unique,
    measure_text,
    exclude_ids,
)
from pillarwatch.llm.hashing import LANE_BYTES, hash_windows
from pillarwatch.llm.spans import SPANS_TYPE, Spans
from pillarwatch.operators.joins import measure_size_bytes
from pillarwatch.settings import get_broadcast_limit
from pillarwatch.sources.scratch import discard, materialize

_NGRAM_SCHEMA = "length int, hash bigint, ngram binary, item_id string"
_FINDINGS_SCHEMA = f"n_words bigint, spans {SPANS_TYPE}, item_ids array<string>"
_HIT_SCHEMA = f"doc_id bigint, {_FINDINGS_SCHEMA}"

# Bitmap slots per n-gram. The prefilter's false positive rate is roughly the inverse of this value.
_SLOTS_PER_NGRAM = 32


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Find n-gram overlap between documents and the ``benchmark`` items ``(item_id, text)``.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A to Z lower-cased. Each
    item contributes all its n-grams of ``window`` words, or a single n-gram of all its words if it is
    shorter. Null texts and texts without words have no n-grams and no hits. Items with a null id still
    match, but are omitted from ``item_ids``.

    Returns one row per document with ``n_words``, the matched word ``spans``, their total length
    ``n_hit``, the distinct ``item_ids`` sorted as strings, and a ``contaminated`` flag. A document is
    contaminated if it has any hits and they cover at least ``min_percent`` percent of its words.

    N-grams that exceed the session's broadcast limit are split into chunks, with one corpus scan per chunk.
    """
    return _flag_contaminated(
        _hits(get_document_texts(docs), *_build_benchmark_ngrams(benchmark, window)),
        min_percent,
    )


def remove_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop rows whose id is null or is flagged by :func:`find_contamination`. Other rows are returned unchanged.

    If ids are unique and the n-grams fit in one broadcast, rows are filtered during the scan and no text is shuffled.
    """
    ngrams, num_chunks = _build_benchmark_ngrams(benchmark, window)
    if num_chunks > 1 or not is_unique(docs, "doc_id"):
        return exclude_ids(
            docs,
            _flag_contaminated(
                _hits(get_document_texts(docs), ngrams, num_chunks), min_percent
            ).where("contaminated"),
        )
    ngram_broadcast = _broadcast_ngrams(ngrams)
    discard(ngrams)
    findings = measure_text(
        F.col("text"), lambda text: ngram_broadcast.value.hits(text), _FINDINGS_SCHEMA
    )
    scanned_docs = docs.where("doc_id IS NOT NULL").select(
        F.struct("*").alias("row"), findings.alias("found")
    )
    return (
        _flag_contaminated(scanned_docs.select("row", "found.*"), min_percent)
        .where("NOT contaminated")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """Return ``(doc_id, text)`` with each matched span removed, from its first word through its last."""
    texts = get_document_texts(docs)
    matched_spans = (
        _hits(texts, *_build_benchmark_ngrams(benchmark, window))
        .where("size(spans) > 0")
        .select("doc_id", "spans")
    )
    with_spans = texts.join(materialize(matched_spans), "doc_id", "left")
    return with_spans.mapInArrow(
        lambda batches: map(_remove_spans, rebatch_by_bytes(batches)),
        "doc_id bigint, text string",
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> tuple[DataFrame, int]:
    """Return the distinct n-grams of all items and the number of chunks needed to broadcast them."""
    if (broadcast_limit := get_broadcast_limit(benchmark.sparkSession)) <= 0:
        raise ValueError(
            "the benchmark is broadcast in parts, so the broadcast limit must be positive"
        )
    items = benchmark.select(F.col("item_id").cast("string"), "text").where(
        "text IS NOT NULL"
    )
    ngrams = materialize(
        items.mapInArrow(
            partial(_extract_item_ngrams, window), _NGRAM_SCHEMA
        ).distinct()
    )
    return ngrams, measure_size_bytes(ngrams) // broadcast_limit + 1


def _hits(texts: DataFrame, ngrams: DataFrame, num_chunks: int) -> DataFrame:
    chunk_id = F.pmod(F.xxhash64("hash", "item_id"), F.lit(num_chunks))
    chunk_hits = [_scan(texts, ngrams.where(chunk_id == i)) for i in range(num_chunks)]
    discard(ngrams)
    return (
        chunk_hits[0]
        if num_chunks == 1
        else _merge_hits(reduce(DataFrame.union, chunk_hits))
    )


def _flag_contaminated(hits: DataFrame, min_percent: int) -> DataFrame:
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    return hits.withColumn("n_hit", n_hit).withColumn("contaminated", is_contaminated)


def _broadcast_ngrams(ngrams: DataFrame) -> Broadcast:
    return ngrams.sparkSession.sparkContext.broadcast(_NgramSet(ngrams.collect()))


def _scan(texts: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Broadcast one chunk of n-grams, materialize its hits, then unpersist the broadcast."""
    ngram_broadcast = _broadcast_ngrams(ngrams)

    def scan_batch(docs: pa.RecordBatch) -> pa.RecordBatch:
        return ngram_broadcast.value.hits(docs["text"]).add_column(
            0, "doc_id", docs["doc_id"]
        )

    hits = materialize(
        texts.mapInArrow(
            lambda batches: map(scan_batch, rebatch_by_bytes(batches)), _HIT_SCHEMA
        )
    )
    ngram_broadcast.unpersist()
    return hits


def _merge_hits(hits: DataFrame) -> DataFrame:
    """Merge the hits from multiple scans into one row per document."""

    def merge_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = Spans.of(batch["spans"]).merged().column(len(batch))
            yield batch.set_column(
                batch.schema.get_field_index("spans"), "spans", spans
            )

    hits_by_doc = hits.groupBy("doc_id", "n_words").agg(
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
    )
    return hits_by_doc.mapInArrow(merge_spans, _HIT_SCHEMA)


class _NgramSet:
    """Benchmark n-gram index. A bitmap and sorted hashes find candidates, which are verified by exact match."""

    def __init__(self, ngrams: Iterable[tuple[int, int, bytes, str | None]]):
        self.lengths: set[int] = set()
        self.items: dict[bytes, list[str | None]] = defaultdict(list)
        hashes = set()
        for length, fingerprint, ngram, item_id in ngrams:
            self.lengths.add(length)
            hashes.add(fingerprint)
            self.items[bytes(ngram)].append(item_id)
        self.hashes = np.array(sorted(hashes), np.int64)
        self.slots = np.zeros(1 << (len(hashes) * _SLOTS_PER_NGRAM).bit_length(), bool)
        self.slots[self.hashes & (len(self.slots) - 1)] = True

    def hits(self, text: pa.Array) -> pa.RecordBatch:
        words = _normalised_words(text)
        hashes = words.hashes()
        matches = []
        item_ids = [set() for _ in range(len(text))]
        for length in self.lengths:
            window_starts = self._candidates(
                hash_windows(hashes, length).view(np.int64)
            )
            rows = np.searchsorted(words.offsets, window_starts, "right") - 1
            within_row = window_starts + length <= words.offsets[rows + 1]
            for row, start in zip(
                rows[within_row].tolist(), window_starts[within_row].tolist()
            ):
                if matched_ids := self.items.get(_ngram(words, start, length)):
                    matches.append((row, start, start + length))
                    item_ids[row].update(matched_ids)
        rows, starts, ends = np.array(matches, np.int64).reshape(-1, 3).T
        result = {
            "n_words": np.diff(words.offsets),
            "spans": Spans(
                rows, starts - words.offsets[rows], ends - words.offsets[rows]
            )
            .merged()
            .column(len(text)),
            "item_ids": pa.array(
                [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
            ),
        }
        return pa.record_batch(result)

    def _candidates(self, hashes: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(self.slots[hashes & (len(self.slots) - 1)])
        nearest_hashes = self.hashes.take(
            np.searchsorted(self.hashes, hashes[candidates]), mode="clip"
        )
        return candidates[nearest_hashes == hashes[candidates]]


def _extract_item_ngrams(window: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for items in rebatch_by_bytes(batches):
        words = _normalised_words(items["text"])
        hashes = words.hashes()
        ngram_lengths = np.minimum(np.diff(words.offsets), window)
        for length in set(ngram_lengths.tolist()) - {0}:
            rows, starts = words.windows(length)
            length_mask = ngram_lengths[rows] == length
            ngrams = {
                "length": np.full(length_mask.sum(), length, np.int32),
                "hash": hash_windows(hashes, length)[starts[length_mask]].view(
                    np.int64
                ),
                "ngram": pa.array(
                    [
                        _ngram(words, start, length)
                        for start in starts[length_mask].tolist()
                    ],
                    pa.binary(),
                ),
                "item_id": items["item_id"].take(rows[length_mask]),
            }
            yield pa.record_batch(ngrams)


def _normalised_words(text: pa.Array) -> WordSpans:
    def is_word_byte(data: np.ndarray) -> np.ndarray:
        return (
            ((data >= ord("a")) & (data <= ord("z")))
            | ((data >= ord("0")) & (data <= ord("9")))
            | (data > 0x7F)
        )

    return WordSpans.of(pc.ascii_lower(text), is_word_byte)


def _ngram(words: WordSpans, start: int, length: int) -> bytes:
    data = memoryview(words.texts.data)
    word_slice = slice(start, start + length)
    return b" ".join(
        [
            data[a:b]
            for a, b in zip(
                words.starts[word_slice].tolist(), words.ends[word_slice].tolist()
            )
        ]
    )


def _remove_spans(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = _normalised_words(docs["text"])
    texts = TextBuffer.of(docs["text"])
    rows, starts, ends = Spans.of(docs["spans"])
    first_word = words.offsets[rows]
    first_byte = words.texts.offsets[rows]
    byte_spans = Spans(
        rows,
        words.starts[first_word + starts] - first_byte,
        words.ends[first_word + ends - 1] - first_byte,
    )
    offsets = counts_to_offsets(np.diff(texts.offsets) - byte_spans.covered(len(docs)))
    text = to_binary_array(
        offsets, texts.data[:-LANE_BYTES][~byte_spans.mask(texts.offsets)]
    ).view(pa.string())
    return pa.record_batch({"doc_id": docs["doc_id"], "text": text})
