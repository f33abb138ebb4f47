"""Pack tokenized documents into training sequences, grouping lexically similar documents together.

Related documents in one window teach a model to use its context (Staniszewski et al., "Structured
Packing in LLM Training Improves Long Context Utilization", 2023). The BM25 index is sharded by topic:
a document's shard key is its rarest shared token, the term with the highest weight in its scores. Its
nearest neighbours therefore tend to be in the same shard, and shards are packed in parallel without locks.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.llm.batches import to_binary_array, rebatch_by_bytes
from pillarwatch.llm.bm25 import CorpusStatistics, InvertedIndex, sum_by_token
from pillarwatch.llm.corpus import get_document_texts
from pillarwatch.llm.hashing import mix
from pillarwatch.llm.tokens import Vocabulary, tokenize
from pillarwatch.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

# Fixed load per document on top of its token count, which also bounds the number of documents per shard.
_DOCUMENT_OVERHEAD = 128
_SEQUENCE_BITS = 32
_ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 4096,
    end_id: int = 2,
    shard_tokens: int = 1 << 21,
    query_terms: int = 32,
) -> DataFrame:
    """Split documents into pieces and assign each piece to a sequence of at most ``window`` tokens.

    A document is encoded as its token ids followed by ``end_id``; a null or empty one is just ``end_id``.
    Each sequence starts with a seed document, followed by the unused documents that score highest for the
    seed's top ``query_terms`` terms, with ties broken by lowest id. The last document is split to fit and
    its remainder seeds the next sequence, so only the last sequence of each shard (about ``shard_tokens``
    tokens) needs padding. The result does not depend on partitioning. The tokenizer defaults to
    ``$TOKENIZER_DIR/word_bpe_49k.json``.

    Returns one row per piece with its ``doc_id``, its ``start`` and ``length`` within the document, its
    ``ids`` as little-endian 32-bit integers, the document's token count ``doc_tokens``, and its
    ``sequence_id`` and ``offset`` within that sequence.
    """
    if window < 1:
        raise ValueError("a window has at least one token")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    tokens, vocabulary = tokenize(get_document_texts(docs), tokenizer_file, end_id)
    tokens = materialize(tokens)
    stats = CorpusStatistics.of(tokens, vocabulary)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        ids, offsets = vocabulary.unpack(shard["ids"].combine_chunks())
        pieces = sorted(
            _generate_pieces(
                InvertedIndex(ids, offsets, stats), ids, offsets, window, query_terms
            )
        )
        rows, starts, lengths, positions = np.array(pieces, np.int64).T.copy()
        columns = {
            "doc_id": shard["doc_id"].take(rows),
            "start": starts,
            "length": lengths,
            "ids": to_binary_array(
                np.append(offsets[rows] + starts, len(ids)),
                ids.astype(f"<u{_ID_BYTES}"),
            ),
            "doc_tokens": np.diff(offsets)[rows],
            "sequence_id": (shard["shard"][0].as_py() << _SEQUENCE_BITS)
            + positions // window,
            "offset": positions % window,
        }
        return pa.table(columns)

    return (
        _assign_shards(tokens, vocabulary, stats, shard_tokens)
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Assemble packed pieces into training rows of ``(sequence_id, ids, doc_ids, offsets)``.

    ``doc_ids`` and ``offsets`` have one element per piece. A sequence is padded to ``window`` with
    ``pad_id``, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        sorted_pieces["ids"], F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded = F.rpad(
        ids, window * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return pieces.groupBy("sequence_id").agg(
        F.when(F.bit_count(F.sum("length")) == 1, ids).otherwise(padded).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _assign_shards(
    tokens: DataFrame,
    vocabulary: Vocabulary,
    stats: CorpusStatistics,
    shard_tokens: int,
) -> DataFrame:
    """Add a ``shard`` column by range-partitioning topics on cumulative load, so a hot topic spans many shards."""
    frequencies = stats.document_frequencies
    rarity_rank = np.argsort(np.lexsort([frequencies, frequencies < 2])).astype(
        np.int32
    )

    def get_topics(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.minimum.reduceat(rarity_rank.take(ids), offsets[:-1])

    def compute_topic_loads(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.bincount(
            get_topics(ids, offsets), np.diff(offsets) + _DOCUMENT_OVERHEAD
        )

    (loads,) = sum_by_token(tokens, vocabulary, load=compute_topic_loads)
    starts = np.cumsum(loads) - loads

    def with_shard(docs: pa.RecordBatch) -> pa.RecordBatch:
        topic = get_topics(*vocabulary.unpack(docs["ids"]))
        salt = (
            mix(docs["doc_id"].to_numpy().view(np.uint64)).view(np.int64) % loads[topic]
        )
        return docs.append_column(
            "shard", pa.array((starts[topic] + salt) // shard_tokens)
        )

    schema = "doc_id bigint, ids binary, shard bigint"
    return tokens.mapInArrow(
        lambda batches: map(with_shard, rebatch_by_bytes(batches, "ids")), schema
    )


def _generate_pieces(
    index: InvertedIndex,
    ids: np.ndarray,
    offsets: np.ndarray,
    window: int,
    query_terms: int,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield a shard's pieces as (document row, start in document, length, token position in shard)."""
    lengths = np.diff(offsets)
    used = np.zeros(len(lengths), bool)
    position, row, scores = 0, 0, None
    for _ in range(len(lengths)):
        if position % window == 0:
            row = int(np.argmax(np.where(used, 0, lengths)))
        else:
            if scores is None:
                scores = np.where(
                    used,
                    -1,
                    index.scores(ids[offsets[row] : offsets[row + 1]], query_terms),
                )
            row = int(np.argmax(scores))
            scores[row] = -1
        used[row], start, end = True, 0, int(lengths[row])
        while start < end:
            if position % window == 0:
                scores = None
            length = min(end - start, window - position % window)
            yield row, start, length, position
            start = start + length
            position = position + length
