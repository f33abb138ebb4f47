"""Document-level statistics for separating prose from low-quality text in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from pillarwatch.llm.arrays import group_offsets, group_sums, offsets_to_group_ids
from pillarwatch.llm.batches import (
    TextBuffer,
    WordSpans,
    rebatch_by_bytes,
    list_offsets,
)
from pillarwatch.llm.corpus import measure_text
from pillarwatch.llm.hashing import hash_ranges, hash_windows

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "short_word_share",
    "long_word_share",
    "symbol_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    "sentence_line_share",
)
_SCHEMA = ", ".join(f"{name} double" for name in STATISTICS)

_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 24
_PUNCTUATION = ".,;:?'\"()-"
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_PUNCTUATION)))
_SENTENCE_ENDS = '.!?"'
_CHARACTER_CLASSES = {
    "upper_case_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "punctuation_share": _PUNCTUATION,
    "symbol_share": _SYMBOLS,
}

# Hashes are only compared within a single text, so this many bits make collisions negligible.
_HASH_BITS = 40


def text_statistics(texts: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the :data:`STATISTICS` for each ``(doc_id, text)`` row. An empty text gets all zeros."""

    def compute_batch(docs: pa.RecordBatch) -> pa.RecordBatch:
        return _compute_statistics(docs["text"]).add_column(0, "doc_id", docs["doc_id"])

    schema = f"doc_id bigint, {_SCHEMA}"
    return texts.select("doc_id", "text").mapInArrow(
        lambda batches: map(compute_batch, rebatch_by_bytes(batches)), schema
    )


def statistics_struct(text: Column) -> Column:
    """Return the :data:`STATISTICS` as a struct to add alongside other columns. A null text is treated as empty."""
    return measure_text(text, _compute_statistics, _SCHEMA)


def _compute_statistics(text: pa.Array) -> pa.RecordBatch:
    words = WordSpans.of(text)
    stats = _word_statistics(words) | _line_statistics(text, np.diff(words.offsets))
    return pa.record_batch({name: stats[name].astype(float) for name in STATISTICS})


def _word_statistics(words: WordSpans) -> dict[str, np.ndarray]:
    data, byte_offsets = words.texts
    counts = np.diff(words.offsets)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    byte_counts = group_sums(lengths, words.offsets)
    # Prefilter: most bytes are lowercase letters, whitespace or non-ASCII, and belong to no character class.
    candidate_positions = np.flatnonzero(
        ((data > ord(" ")) & (data < ord("a"))) | ((data > ord("z")) & (data < 0x7F))
    )
    candidates = data[candidate_positions]
    candidate_offsets = np.searchsorted(candidate_positions, byte_offsets)
    repeated_words, top_word_repeats = _count_duplicates(
        hashes, offsets_to_group_ids(words.offsets), len(counts)
    )
    rows, trigram_starts = words.windows(3)
    repeated_trigrams, _ = _count_duplicates(
        hash_windows(hashes, 3)[trigram_starts], rows, len(counts)
    )

    def compute_word_share(mask: np.ndarray) -> np.ndarray:
        return _safe_ratio(group_sums(mask, words.offsets), counts)

    return {
        "words": counts,
        "word_length": _safe_ratio(byte_counts, counts),
        "short_word_share": compute_word_share(lengths <= _SHORT_WORD_BYTES),
        "long_word_share": compute_word_share(lengths >= _LONG_WORD_BYTES),
        "symbol_word_share": compute_word_share(
            _character_mask(data[words.starts], _SYMBOLS)
        ),
        "top_word_share": _safe_ratio(top_word_repeats, counts),
        "repeated_word_share": _safe_ratio(repeated_words, counts),
        "repeated_trigram_share": _safe_ratio(repeated_trigrams, counts - 2),
        **{
            name: _safe_ratio(
                group_sums(_character_mask(candidates, characters), candidate_offsets),
                byte_counts,
            )
            for name, characters in _CHARACTER_CLASSES.items()
        },
    }


def _line_statistics(text: pa.Array, word_counts: np.ndarray) -> dict[str, np.ndarray]:
    """Compute line-level statistics, ignoring blank lines."""
    lines = pc.split_pattern(text, "\n")
    data, bounds = TextBuffer.of(pc.ascii_trim_whitespace(lines.flatten()))
    non_blank = np.flatnonzero(np.diff(bounds))
    starts = bounds[non_blank]
    ends = bounds[non_blank + 1]
    offsets = np.searchsorted(non_blank, list_offsets(lines))
    counts = np.diff(offsets)
    repeated_lines, _ = _count_duplicates(
        hash_ranges(data, starts, ends), offsets_to_group_ids(offsets), len(counts)
    )
    return {
        "words_per_line": _safe_ratio(word_counts, counts),
        "repeated_line_share": _safe_ratio(repeated_lines, counts),
        "sentence_line_share": _safe_ratio(
            group_sums(_character_mask(data[ends - 1], _SENTENCE_ENDS), offsets), counts
        ),
    }


def _count_duplicates(
    hashes: np.ndarray, rows: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicates per row, excluding first occurrences: in total and for the most frequent value."""
    keys = np.sort(
        (rows << _HASH_BITS) | (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    )
    offsets = group_offsets(keys)
    key_rows = keys[offsets[:-1]] >> _HASH_BITS
    duplicate_counts = np.diff(offsets) - 1
    max_counts = np.zeros(row_count, np.int64)
    np.maximum.at(max_counts, key_rows, duplicate_counts)
    return np.bincount(key_rows, duplicate_counts, row_count), max_counts


def _character_mask(data: np.ndarray, characters: str) -> np.ndarray:
    lookup = np.zeros(256, bool)
    lookup[list(characters.encode())] = True
    return lookup[data]


def _safe_ratio(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return numerators / np.maximum(denominators, 1)
