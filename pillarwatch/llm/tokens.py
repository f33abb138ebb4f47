"""Encode documents as token ids using a tokenizer file from the ``tokenizers`` library."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer

from pillarwatch.llm.arrays import counts_to_offsets, concat_ranges
from pillarwatch.llm.batches import (
    Batches,
    TextBuffer,
    to_binary_array,
    rebatch_by_bytes,
    list_offsets,
)
from pillarwatch.llm.hashing import LANE_BYTES

# A batch of documents, their flattened token ids, and each document's offset into those ids.
EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]

_BYTES_PER_LOOKUP = 16 << 20
_WORDS_PER_CALL = 1024
_MAX_CACHE_BYTES = 64 << 20

_WHITESPACE_PROBE = " It's  one\ttwo,\n3 four\x0bfive\x0csix\r\n(É) "


@dataclass(frozen=True)
class Vocabulary:
    """Token ids below ``size``. A document's ids are packed into one binary value using the narrowest dtype that fits."""

    size: int

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def unpack(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a column's flattened token ids and each row's offset into them."""
        data, offsets = TextBuffer.of(column)
        return data[:-LANE_BYTES].view(self.dtype), offsets // self.dtype.itemsize


def tokenize(
    texts: DataFrame, tokenizer_path: str, eos_id: int
) -> tuple[DataFrame, Vocabulary]:
    """Encode ``(doc_id, text)`` as ``(doc_id, ids)``, appending ``eos_id`` and adding no other special tokens.

    The tokenizer file is read on the driver and broadcast. If the tokenizer ignores whitespace, each
    worker tokenizes each distinct word once, which gives the same ids several times faster.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    driver_encoder = _TextEncoder(tokenizer_json)
    vocabulary = Vocabulary(
        max(eos_id, *driver_encoder.tokenizer.get_vocab().values()) + 1
    )
    probe_ids, *per_word_ids = driver_encoder.ids(
        [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
    )
    ignores_whitespace = probe_ids == list(chain(*per_word_ids))
    encoder = (
        _CachingWordEncoder(tokenizer_json, vocabulary.dtype)
        if ignores_whitespace
        else _TextEncoder(tokenizer_json)
    )
    broadcast_encoder = texts.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for docs, ids, offsets in broadcast_encoder.value.encode(batches):
            ids_with_eos = np.insert(
                ids.astype(vocabulary.dtype, copy=False), offsets[1:], eos_id
            )
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "ids": to_binary_array(
                        offsets + np.arange(len(offsets)), ids_with_eos
                    ),
                }
            )

    return texts.mapInArrow(tokenize_batches, "doc_id bigint, ids binary"), vocabulary


class _TextEncoder:
    """Encodes whole texts with a lazily initialized tokenizer."""

    def __init__(self, definition: str):
        self._definition = definition

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def encode(self, batches: Batches) -> Iterator[EncodedBatch]:
        for docs in rebatch_by_bytes(batches):
            ids = self.ids(docs["text"].to_pylist())
            yield docs, np.fromiter(chain(*ids), np.uint32), counts_to_offsets(
                [len(sequence) for sequence in ids]
            )


class _CachingWordEncoder(_TextEncoder):
    """Caches each word's token ids per worker, clearing the cache when it exceeds its size limit."""

    def __init__(self, definition: str, dtype: np.dtype):
        super().__init__(definition)
        self._dtype = dtype
        self._forget()

    def encode(self, batches: Batches) -> Iterator[EncodedBatch]:
        for lookup_batch in rebatch_by_bytes(batches, size=_BYTES_PER_LOOKUP):
            words = pc.ascii_split_whitespace(lookup_batch["text"])
            word_offsets = list_offsets(words)
            words = words.flatten().dictionary_encode()
            ids, starts, counts = self._look_up(words.dictionary)
            word_indices = words.indices.to_numpy()
            for docs in rebatch_by_bytes([lookup_batch]):
                bounds = word_offsets[: len(docs) + 1]
                word_offsets = word_offsets[len(docs) :]
                batch_indices = word_indices[bounds[0] : bounds[-1]]
                lengths = counts.take(batch_indices)
                yield docs, ids.take(
                    concat_ranges(lengths, starts.take(batch_indices))
                ), counts_to_offsets(lengths)[bounds - bounds[0]]

    def _forget(self) -> None:
        self._known = (
            pa.array([], pa.string()),
            np.zeros(0, self._dtype),
            np.zeros(0, np.int32),
        )

    def _look_up(
        self, distinct_words: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the cached token ids with each word's start offset and token count, tokenizing any cache misses."""
        if sum(array.nbytes for array in self._known) > _MAX_CACHE_BYTES:
            self._forget()
        words, ids, counts = self._known
        positions = pc.index_in(words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)

        cache_misses = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(words) + np.arange(len(cache_misses))
        ids, counts = map(
            np.concatenate, zip((ids, counts), self._tokenized(cache_misses))
        )
        self._known = pa.concat_arrays([words, cache_misses]), ids, counts
        return ids, counts_to_offsets(counts)[cache_indices], counts[cache_indices]

    def _tokenized(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        # Words never contain a newline, so it can serve as a separator token that ends each word's ids.
        self.tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])
        chunks = (
            words[n : n + _WORDS_PER_CALL].to_pylist()
            for n in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(
                self.ids(["\n".join([*chunk, ""])])[0] for chunk in chunks
            ),
            np.uint32,
        )
        is_separator = ids == self.tokenizer.token_to_id("\n")
        return (
            ids[~is_separator].astype(self._dtype),
            np.diff(np.flatnonzero(is_separator), prepend=-1).astype(np.int32) - 1,
        )
