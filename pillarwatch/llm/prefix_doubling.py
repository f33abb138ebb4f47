"""Rank the suffixes that start at phrase boundaries using distributed prefix doubling.

A suffix's rank identifies its first ``prefix`` phrases. Each iteration pairs that rank with the rank of
the suffix ``prefix`` phrases later, then sorts and reranks the pairs, doubling the prefix length (Manber
and Myers, 1993). A suffix drops out once its rank is unique, or once the ranked prefix covers every window
that starts in its first phrase. Only ties matter here, so a rank is the lowest position among the tied suffixes.

Passages are partitioned into *blocks*. Each block's suffixes are stored in one row, indexed by
``ordinals``. Rank pairs are deduplicated within each block before the shuffle.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillarwatch.llm.arrays import group_offsets
from pillarwatch.llm.batches import (
    Batches,
    rebatch_by_bytes,
    list_values,
    to_list_array,
    numbers,
)
from pillarwatch.llm.hashing import hash_windows
from pillarwatch.llm.phrases import Phrases
from pillarwatch.sources.scratch import discard, materialize

_SUFFIX_SCHEMA = (
    "block bigint, pending boolean, ordinals array<int>, depths array<int>, ranks array<bigint>, "
    "firsts array<int>, copies array<int>"
)
_RANK_PAIR_SCHEMA = (
    "rank bigint, next_rank bigint, depth int, position bigint, holders int"
)

# Number of phrases hashed to produce the initial ranks.
_INITIAL_PREFIX_LENGTH = 2
_ORDINAL_BITS = 32


def iter_block_phrases(
    block: pa.Table, length: int
) -> Iterator[tuple[pa.RecordBatch, Phrases]]:
    """Yield batches of a block's passages with their phrases, in ordinal order."""
    for passages in rebatch_by_bytes(block.sort_by("id").to_batches()):
        yield passages, Phrases.of(passages["text"], length)


def find_tied_suffixes(blocks: DataFrame, length: int) -> DataFrame:
    """Find the suffixes of the passages ``(block, id, text)`` that are still tied after ``length`` bytes.

    Returns a materialized DataFrame with any number of rows per ``block``. ``firsts`` holds the ordinal of
    the first suffix in each tied group, and ``copies`` holds the rest. Every window that starts in one of
    these phrases is duplicated.
    """
    levels = [
        materialize(
            blocks.groupBy("block").applyInArrow(
                lambda block: _compute_initial_ranks(length, block), _SUFFIX_SCHEMA
            )
        )
    ]
    prefix = _INITIAL_PREFIX_LENGTH
    while not levels[-1].where("pending").select("block").isEmpty():
        levels.append(materialize(_double_prefix(levels[-1].where("pending"), prefix)))
        prefix *= 2
    tied_suffixes = materialize(
        reduce(DataFrame.union, levels).select("block", "firsts", "copies")
    )
    discard(*levels)
    return tied_suffixes


def _double_prefix(suffixes: DataFrame, prefix: int) -> DataFrame:
    """Rerank suffixes by their first ``2 * prefix`` phrases and drop those that become unique."""
    suffixes = suffixes.select("block", "ordinals", "depths", "ranks")
    pair_window = Window.partitionBy("rank", "next_rank", "depth")
    reranked = suffixes.mapInArrow(
        partial(_count_distinct_pairs, prefix), _RANK_PAIR_SCHEMA
    ).select(
        F.shiftright("position", _ORDINAL_BITS).alias("block"),
        "position",
        F.min("position").over(pair_window).alias("rank"),
        F.sum("holders").over(pair_window).alias("holders"),
    )
    ties_by_block = reranked.where("holders > 1").drop("holders").groupBy("block")
    return (
        suffixes.groupBy("block")
        .cogroup(ties_by_block)
        .applyInArrow(
            lambda block, ties: _update_ranks(prefix, block, ties), _SUFFIX_SCHEMA
        )
    )


def _compute_initial_ranks(length: int, block: pa.Table) -> pa.Table:
    batch_results = [
        (phrases.hashes(), phrases.depths())
        for _, phrases in iter_block_phrases(block, length)
    ]
    hashes, depths = map(np.concatenate, zip(*batch_results))
    ordinals = np.flatnonzero(depths >= _INITIAL_PREFIX_LENGTH).astype(np.int32)
    return _build_block_row(
        block,
        pending=(depths > _INITIAL_PREFIX_LENGTH).any(),
        ordinals=ordinals,
        depths=depths[ordinals].astype(np.int32),
        ranks=hash_windows(hashes, _INITIAL_PREFIX_LENGTH)[ordinals].view(np.int64),
        firsts=ordinals[:0],
        copies=ordinals[:0],
    )


class _RankPairs(NamedTuple):
    """One block's suffixes sorted by rank pair, with the group offsets of the distinct pairs."""

    positions: np.ndarray
    depths: np.ndarray
    keys: dict[str, np.ndarray]
    offsets: np.ndarray


def _build_rank_pairs(prefix: int, block: pa.Table | pa.RecordBatch) -> _RankPairs:
    """Build rank pairs for the pending suffixes, capping the final step so it stays within the suffix's depth."""
    ordinals, depths, ranks = (
        list_values(block[name]) for name in ("ordinals", "depths", "ranks")
    )
    indices = np.flatnonzero(depths > prefix)
    steps = np.minimum(depths[indices] - prefix, prefix)
    next_indices = np.minimum(indices + steps, len(ordinals) - 1)
    # If any suffix up to and including the paired one was dropped as unique, this one is unique too.
    has_pair = ordinals[next_indices] == ordinals[indices] + steps
    indices = indices[has_pair]
    next_indices = next_indices[has_pair]
    keys = {
        "rank": ranks[indices],
        "next_rank": ranks[next_indices],
        "depth": np.minimum(depths[indices], 2 * prefix + 1),
    }
    order = np.lexsort(list(keys.values()))
    keys = {name: key[order] for name, key in keys.items()}
    positions = (block["block"][0].as_py() << _ORDINAL_BITS) + ordinals[
        indices[order]
    ].astype(np.int64)
    return _RankPairs(
        positions, depths[indices[order]], keys, group_offsets(*keys.values())
    )


def _count_distinct_pairs(prefix: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            pairs = _build_rank_pairs(prefix, batch.slice(row_index, 1))
            group_starts = pairs.offsets[:-1]
            aggregates = {
                "position": pairs.positions[group_starts],
                "holders": np.diff(pairs.offsets).astype(np.int32),
            }
            yield pa.record_batch(
                {name: key[group_starts] for name, key in pairs.keys.items()}
                | aggregates
            )


def _update_ranks(prefix: int, block: pa.Table, ties: pa.Table) -> pa.Table:
    """Assign each tied pair's new rank to every suffix in the block that shares the pair."""
    pairs = _build_rank_pairs(prefix, block)
    tied_positions, tied_ranks = numbers(ties.sort_by("position"), "position", "rank")
    representatives = np.repeat(
        pairs.positions[pairs.offsets[:-1]], np.diff(pairs.offsets)
    )
    tied_indices = np.flatnonzero(np.isin(representatives, tied_positions))
    tied_indices = tied_indices[np.argsort(pairs.positions[tied_indices])]
    positions = pairs.positions[tied_indices]
    depths = pairs.depths[tied_indices]
    ranks = tied_ranks[np.searchsorted(tied_positions, representatives[tied_indices])]
    ordinals = positions.astype(np.int32)
    is_finished = depths <= 2 * prefix
    is_needed = depths >= 2 * prefix
    return _build_block_row(
        block,
        pending=not is_finished.all(),
        ordinals=ordinals[is_needed],
        depths=depths[is_needed],
        ranks=ranks[is_needed],
        firsts=ordinals[is_finished & (ranks == positions)],
        copies=ordinals[is_finished & (ranks != positions)],
    )


def _build_block_row(block: pa.Table, pending: bool, **arrays: np.ndarray) -> pa.Table:
    list_cols = {
        name: to_list_array(np.array([0, len(values)]), values)
        for name, values in arrays.items()
    }
    return pa.table(
        {"block": block["block"].slice(0, 1), "pending": [bool(pending)], **list_cols}
    )
