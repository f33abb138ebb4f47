"""Generate candidate pairs of similar sets with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is a prefix trie over a few MinHash values, stored as its labels in sorted order. The search
starts at the leaves and shortens the matched prefix level by level until the target recall is reached.
It is pruned in two data-dependent ways. First, a node whose entries are already connected is not searched
further. Second, each set skips the few trees where a shorter prefix would put it in its largest buckets,
since those are where unrelated texts collide on a common passage. Two entries of a node become a candidate
pair if their sketches, which hold two bits per signature value, agree in enough positions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillarwatch.llm.arrays import merge_components, slice_by_size, concat_ranges
from pillarwatch.llm.batches import (
    Batches,
    TextBuffer,
    to_binary_array,
    list_values,
    to_list_array,
    rebatch_by_group,
)
from pillarwatch.llm.hashing import LANE_BYTES, mix, tolerated_differences
from pillarwatch.llm.tiles import partition_by_tile, assign_tiles
from pillarwatch.operators.graph import connected_components
from pillarwatch.operators.joins import join_lookup
from pillarwatch.sources.scratch import discard, materialize, replace_materialized

TREES, DEPTH = 64, 8
# A set may skip up to _SPARE_TREES trees in which its bucket has more than _CROWD entries.
_SPARE_TREES, _CROWD = 2, 32
_SIGNATURE_LENGTH = TREES * DEPTH
_SYMBOL_BYTES = 2

_MULTIPLIERS = mix(np.arange(1, _SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_EVEN_BITS_MASK = np.uint64(0x5555555555555555)
_PAIR_BATCH_SIZE = 1 << 16


def compute_signatures(hashes: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Compute the MinHash ``signature`` (all tree labels concatenated) and two-bit ``sketch`` of each hash set."""
    non_empty = np.flatnonzero(np.diff(offsets))
    values = hashes.astype(np.uint32) | np.uint32(1)
    starts = offsets[non_empty]
    minhashes = np.zeros((len(offsets) - 1, _SIGNATURE_LENGTH), np.uint64)
    minhashes[non_empty] = np.transpose(
        [np.minimum.reduceat(values * factor, starts) for factor in _MULTIPLIERS]
    )
    mixed = mix(minhashes).ravel()
    bit_pairs = (mixed >> np.uint64(62)).astype(np.uint8).reshape(-1, 4)
    sketches = np.bitwise_or.reduce(bit_pairs << np.uint8([0, 2, 4, 6]), axis=1)
    rows = np.arange(len(offsets))
    return {
        "signature": to_binary_array(
            rows * _SIGNATURE_LENGTH, mixed.astype(f"<u{_SYMBOL_BYTES}")
        ),
        "sketch": to_list_array(
            rows * (_SIGNATURE_LENGTH // 32), sketches.view(np.int64)
        ),
    }


@dataclass(frozen=True)
class LSHForest:
    """Finds pairs at the Jaccard ``threshold`` with probability ``recall``, which rises for more similar pairs.

    The false negative budget is split evenly between prefix matching and sketch filtering.
    """

    threshold: float
    recall: float
    slice_rows: int

    def prefix_lengths(self) -> list[int]:
        """Return the prefix lengths to search, from the full label down to the first that meets the target recall.

        To count towards recall, a pair must match in more trees than its two sets can skip in total.
        """
        for length in range(DEPTH, 0, -1):
            max_unmatched = tolerated_differences(
                TREES, 1 - self.threshold**length, (1 - self.recall) / 2
            )
            if TREES - max_unmatched > 2 * _SPARE_TREES:
                return list(range(DEPTH, length - 1, -1))
        raise ValueError(
            f"{TREES} trees cannot reach a recall of {self.recall} at {self.threshold}"
        )

    def tolerated_differences(self) -> int:
        """Return the maximum sketch Hamming distance allowed. Unequal values collide with probability 1/4."""
        return tolerated_differences(
            _SIGNATURE_LENGTH, (1 - self.threshold) * 3 / 4, (1 - self.recall) / 2
        )

    def neighbourhoods(self, signatures: DataFrame) -> DataFrame:
        """Return the :func:`connected_components` of the candidate pairs among ``(id, signature, sketch)`` rows."""
        label_bytes = DEPTH * _SYMBOL_BYTES
        labels = F.array(
            *(
                F.substring("signature", 1 + tree * label_bytes, label_bytes)
                for tree in range(TREES)
            )
        )
        # Entries whose shortest prefixes differ are never compared, so partition the tries by that prefix.
        subtree_key = F.xxhash64(
            "tree", F.substring("label", 1, self.prefix_lengths()[-1] * _SYMBOL_BYTES)
        )
        entries = signatures.select(
            "id", F.posexplode(labels).alias("tree", "label")
        ).withColumn("group", subtree_key)
        colliding = join_lookup(
            entries.drop("tree"),
            entries.groupBy("group").count().where("count > 1"),
            ["group"],
        )
        size_rank = F.row_number().over(
            Window.partitionBy("id").orderBy(F.desc("count"), "group")
        )
        flagged = colliding.withColumn(
            "spared", (size_rank <= _SPARE_TREES) & (F.col("count") > _CROWD)
        )
        searchable = (
            flagged.where("NOT spared")
            .drop("spared")
            .join(signatures.select("id", "sketch"), "id")
        )
        entries = self._with_leaders(materialize(searchable))

        has_leader = F.col("leader").isNotNull()
        tries = partition_by_tile(
            assign_tiles(entries, F.lit(1 / self.slice_rows), has_leader).drop(
                "leader", "second"
            ),
            "label",
        )
        candidates = tries.mapInArrow(self._candidates, "a bigint, b bigint")
        roots = connected_components(
            candidates.union(entries.where(has_leader).select("id", "leader"))
        )
        discard(entries)
        return roots

    def _with_leaders(self, entries: DataFrame) -> DataFrame:
        """Sample one ``leader`` per oversized subtree and assign it to the entries similar to it.

        Those entries are connected through the leader, so they need no pairwise comparison.
        """
        sampled = F.min(F.struct(F.xxhash64("id"), "id", "sketch"))
        oversized = entries.where(F.col("count") > self.slice_rows).groupBy("group")
        leaders = oversized.agg(
            sampled["id"].alias("leader"), sampled["sketch"].alias("leading")
        )
        is_similar = (
            _sketch_hamming_distance(F.col("sketch"), F.col("leading"))
            <= self.tolerated_differences()
        )
        assigned = join_lookup(entries, leaders, ["group"], "left").withColumn(
            "leader", F.when(is_similar, F.col("leader"))
        )
        return replace_materialized(entries, assigned.drop("count", "leading"))

    def _candidates(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield at most one edge per entry, preserving the connected components of all candidate pairs."""
        lengths = self.prefix_lengths()
        max_distance = self.tolerated_differences()
        for entries, offsets in rebatch_by_group(batches, "group", "tile"):
            tries = _Tries(entries, offsets, max_distance)
            for length in lengths:
                tries.match(length)
            yield tries.links()


def _sketch_hamming_distance(sketch: Column, other: Column) -> Column:
    def add_mismatches(acc: Column, bits: Column) -> Column:
        return acc + F.bit_count(
            bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(
                int(_EVEN_BITS_MASK)
            )
        )

    return F.aggregate(
        F.zip_with(sketch, other, lambda a, b: a.bitwiseXOR(b)),
        F.lit(0),
        add_mismatches,
    )


class _Tries:
    """Sorted subtrees stored contiguously. A node is a run of entries sharing a prefix of at least its depth."""

    def __init__(self, entries: pa.Table, offsets: np.ndarray, max_distance: int):
        labels = (
            TextBuffer.of(entries["label"].combine_chunks())
            .data[:-LANE_BYTES]
            .view(f"<u{_SYMBOL_BYTES}")
            .reshape(-1, DEPTH)
        )
        # Element i is the length of the longest common prefix of entries i - 1 and i.
        self.matched = np.pad(
            np.cumprod(labels[1:] == labels[:-1], axis=1).sum(axis=1), 1
        )
        self.matched[offsets] = 0
        self.sketches = (
            list_values(entries["sketch"]).view(np.uint64).reshape(len(entries), -1)
        )
        self.ids = entries["id"].to_numpy()
        self.roots = np.arange(len(entries))
        self.tolerated = max_distance

    def match(self, length: int) -> None:
        """Compare entries whose labels share a prefix of exactly ``length`` symbols, adjacent entries first."""
        neighbours = np.flatnonzero(self.matched == length)
        self._compare(neighbours - 1, neighbours)

        nodes = np.flatnonzero(self.matched < length)
        children = np.flatnonzero(self.matched <= length)
        disconnected = np.minimum.reduceat(
            self.roots, nodes[:-1]
        ) < np.maximum.reduceat(self.roots, nodes[:-1])
        child_ends = np.repeat(children[1:], np.diff(children))
        counts = (np.repeat(nodes[1:], np.diff(nodes)) - child_ends) * np.repeat(
            disconnected, np.diff(nodes)
        )
        for chunk in slice_by_size(counts, _PAIR_BATCH_SIZE):
            entries = np.arange(chunk.start, chunk.stop)
            self._compare(
                np.repeat(entries, counts[chunk]),
                concat_ranges(counts[chunk], child_ends[chunk]),
            )

    def links(self) -> pa.RecordBatch:
        min_ids = self.ids.copy()
        np.minimum.at(min_ids, self.roots, self.ids)
        return pa.record_batch({"a": self.ids, "b": min_ids[self.roots]}).filter(
            min_ids[self.roots] != self.ids
        )

    def _compare(self, left: np.ndarray, right: np.ndarray) -> None:
        disconnected = self.roots[left] != self.roots[right]
        left = left[disconnected]
        right = right[disconnected]
        bits = self.sketches.take(left, axis=0) ^ self.sketches.take(right, axis=0)
        is_similar = (
            np.bitwise_count((bits | (bits >> np.uint64(1))) & _EVEN_BITS_MASK).sum(
                axis=1
            )
            <= self.tolerated
        )
        self.roots = merge_components(self.roots, left[is_similar], right[is_similar])
