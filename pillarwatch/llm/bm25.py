"""BM25 retrieval over token ids, using corpus-wide statistics and a per-shard inverted index."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.llm.arrays import group_offsets, concat_ranges
from pillarwatch.llm.batches import Batches, rebatch_by_bytes, numbers
from pillarwatch.llm.tokens import Vocabulary

_K1, _B = 1.2, 0.75


def sum_by_token(
    tokens: DataFrame,
    vocabulary: Vocabulary,
    **metrics: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> list[np.ndarray]:
    """Sum metrics over all documents. Each metric maps a batch's ids and offsets to an array indexed by token."""

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(metrics), vocabulary.size), np.int64)
        for batch in rebatch_by_bytes(batches, "ids"):
            ids, offsets = vocabulary.unpack(batch["ids"])
            for row, metric_fn in zip(sums, metrics.values()):
                values = metric_fn(ids, offsets).astype(np.int64)
                row[: len(values)] += values
        nonzero_ids = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            {"token": nonzero_ids}
            | {name: row[nonzero_ids] for name, row in zip(metrics, sums)}
        )

    partial_sums = tokens.select("ids").mapInArrow(
        sum_partition, ", ".join(f"{c} bigint" for c in ("token", *metrics))
    )
    token_sums = (
        partial_sums.groupBy("token")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .toArrow()
    )
    totals = np.zeros((len(metrics), vocabulary.size), np.int64)
    totals[:, token_sums["token"].to_numpy()] = numbers(token_sums, *metrics)
    return list(totals)


def build_postings(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (token, document) pairs and their term frequencies, sorted by token, then document."""
    doc_bits = len(offsets).bit_length()
    keys = ids.astype(np.uint32 if 8 * ids.itemsize + doc_bits <= 32 else np.int64)
    keys <<= doc_bits
    keys |= np.repeat(np.arange(len(offsets) - 1, dtype=keys.dtype), np.diff(offsets))
    keys.sort()
    run_offsets = group_offsets(keys)
    keys = keys[run_offsets[:-1]]
    return (
        keys >> doc_bits,
        keys & ((1 << doc_bits) - 1),
        np.diff(run_offsets).astype(np.float32),
    )


@dataclass(frozen=True)
class CorpusStatistics:
    """Global statistics that make scores comparable across shards. Memory use scales with the vocabulary size."""

    document_frequencies: np.ndarray
    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(cls, tokens: DataFrame, vocabulary: Vocabulary) -> Self:
        doc_frequencies, token_counts = sum_by_token(
            tokens,
            vocabulary,
            documents=lambda ids, offsets: np.bincount(build_postings(ids, offsets)[0]),
            occurrences=lambda ids, _: np.bincount(ids),
        )
        # Every document contains the end token, so the maximum document frequency is the document count.
        num_docs = max(doc_frequencies.max(), 1)
        idf = np.log1p(
            (num_docs - doc_frequencies + 0.5) / (doc_frequencies + 0.5)
        ).astype(np.float32)
        return cls(doc_frequencies, idf, token_counts.sum() / num_docs)


class InvertedIndex:
    """Posting lists with BM25 weights for one shard of documents."""

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, corpus: CorpusStatistics):
        terms, self._documents, counts = build_postings(ids, offsets)
        saturation = (
            _K1 * (1 - _B + _B * np.diff(offsets) / corpus.mean_length)
        ).astype(np.float32)
        self._weights = (
            corpus.idf[terms]
            * counts
            * (_K1 + 1)
            / (counts + saturation[self._documents])
        )
        self._sizes = np.bincount(terms, minlength=len(corpus.idf))
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._idf = corpus.idf
        self._document_count = len(offsets) - 1

    def scores(self, ids: np.ndarray, max_query_terms: int) -> np.ndarray:
        """Score all documents against an indexed document, using its top shared terms by tf-idf as the query."""
        terms, counts = np.unique(ids, return_counts=True)
        tf_idf = np.sqrt(counts) * self._idf[terms] * (self._sizes[terms] > 1)
        query_terms = terms[np.argsort(-tf_idf, kind="stable")[:max_query_terms]]
        posting_indices = concat_ranges(
            self._sizes[query_terms], self._starts[query_terms]
        )
        return np.bincount(
            self._documents[posting_indices],
            self._weights[posting_indices],
            self._document_count,
        )
