"""Pairwise comparison within candidate groups of any size, using tasks of bounded size.

A small group is a single *tile*. A large group is split into slices, and each pair of slices is a tile
that can be processed independently. A tile is compared as a matrix and emits one row per linked member
rather than one per pair.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarwatch.llm.arrays import (
    merge_components,
    group_offsets,
    counts_to_offsets,
    offsets_to_group_ids,
)
from pillarwatch.llm.batches import Batches, numbers, rebatch_by_group
from pillarwatch.operators.graph import connected_components
from pillarwatch.operators.joins import join_lookup
from pillarwatch.sources.scratch import discard, materialize

# Takes a batch of tile rows and returns a function mapping two row slices to their adjacency matrix.
Comparison = Callable[[pa.Table], Callable[[slice, slice], np.ndarray]]

LINKS_SCHEMA = "id bigint, links bigint, root bigint"

_MAX_MATRIX_CELLS = 1 << 22


def assign_tiles(
    members: DataFrame, slice_fraction: Column, in_clique: Column
) -> DataFrame:
    """Replicate each ``(group, id, ...)`` row of ``members`` once per ``tile`` it belongs to in its group.

    ``slice_fraction`` is the fraction of a slice that a member occupies. Members that are ``in_clique``
    need not be compared with each other, so their cost grows only linearly. ``second`` distinguishes a
    tile's two slices, and is null if the tile compares a slice with itself.
    """

    def count_slices(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, slice_fraction).otherwise(0)))

    sizes = members.groupBy("group").agg(
        F.sum(slice_fraction).alias("_load"),
        count_slices(~in_clique).alias("_loose"),
        count_slices(in_clique).alias("_tight"),
    )
    joined = join_lookup(
        members, sizes.where("_load > 1").drop("_load"), ["group"], "left"
    )
    n_regular = F.col("_loose")
    n_clique = F.col("_tight")
    id_hash = F.xxhash64("id")
    own_slice = (
        F.when(n_regular.isNull(), 0)
        .when(in_clique, n_regular + F.pmod(id_hash, n_clique))
        .otherwise(F.pmod(id_hash, n_regular))
    )
    n_tiles = (
        F.when(n_regular.isNull(), 1)
        .when(in_clique, n_regular)
        .otherwise(n_regular + n_clique)
    )
    exploded = joined.withColumn(
        "_other", F.explode(F.when(n_tiles > 0, F.sequence(F.lit(0), n_tiles - 1)))
    )
    other_slice = F.col("_other")
    tile = F.shiftleft(F.least(own_slice, other_slice), 32) + F.greatest(
        own_slice, other_slice
    )
    return exploded.select(
        *members.columns,
        tile.alias("tile"),
        F.when(own_slice != other_slice, own_slice > other_slice).alias("second"),
    )


def partition_by_tile(tiles: DataFrame, *sort_cols: str) -> DataFrame:
    """Repartition by group and tile, sorting each tile's rows by ``sort_cols``."""
    return tiles.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", *sort_cols
    )


def tile_links(tiles: DataFrame, comparison: Comparison) -> DataFrame:
    """Return one row per tile and linked member, with its neighbors' total ``weight`` and their common ``root``."""
    side_flags = {
        "second": F.coalesce("second", F.lit(False)),
        "single": F.col("second").isNull(),
    }
    return partition_by_tile(tiles.withColumns(side_flags), "second", "id").mapInArrow(
        partial(_compute_links, comparison), LINKS_SCHEMA
    )


def summarize_links(links: DataFrame) -> DataFrame:
    """Sum :data:`LINKS_SCHEMA` rows by ``id``, setting ``root`` to the lowest id in its connected component."""
    links = materialize(links)
    roots = connected_components(
        links.select(F.col("id").alias("a"), F.col("root").alias("b"))
    )
    combined = links.union(roots.select("node", F.lit(0), "root"))
    summary = materialize(
        combined.groupBy("id")
        .agg(F.sum("links"), F.least("id", F.min("root")))
        .toDF(*links.columns)
    )
    discard(links, roots)
    return summary


def intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Compute the pairwise intersection sizes of a tile's sets, which are concatenated in ``values``."""
    bounds = offsets[left.start : right.stop + 1]
    values = values[bounds[0] : bounds[-1]]
    order = np.argsort(values)
    value_counts = np.diff(group_offsets(values[order]))
    rows = offsets_to_group_ids(bounds)[order][
        np.repeat(value_counts > 1, value_counts)
    ]
    column_offsets = counts_to_offsets(value_counts[value_counts > 1])

    sizes = np.zeros((left.stop - left.start, right.stop - right.start), np.int32)
    chunk_width = max(_MAX_MATRIX_CELLS // len(bounds), 1)
    for chunk_start in range(0, len(column_offsets) - 1, chunk_width):
        chunk_offsets = column_offsets[chunk_start : chunk_start + chunk_width + 1]
        incidence = np.zeros((len(bounds) - 1, len(chunk_offsets) - 1), np.float32)
        incidence[
            rows[chunk_offsets[0] : chunk_offsets[-1]],
            offsets_to_group_ids(chunk_offsets),
        ] = 1
        sizes += (incidence[: sizes.shape[0]] @ incidence[-sizes.shape[1] :].T).astype(
            np.int32
        )
    return sizes


def _compute_links(
    comparison: Comparison, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for rows, offsets in rebatch_by_group(batches, "group", "tile"):
        ids, weights, is_second, is_single = numbers(
            rows, "id", "weight", "second", "single"
        )
        compare = comparison(rows)
        links = np.zeros(len(ids), np.int64)
        roots = ids.copy()
        for start, end in pairwise(offsets.tolist()):
            left = slice(start, end - np.count_nonzero(is_second[start:end]))
            right = left if is_single[start] else slice(left.stop, end)
            if (
                left.start == left.stop
                or right.start == right.stop
                or not (adjacency := compare(left, right)).any()
            ):
                continue
            adjacency = np.triu(adjacency, 1) if is_single[start] else adjacency
            links[left] += adjacency @ weights[right]
            links[right] += weights[left] @ adjacency
            unique_ids, inverse = np.unique(ids[start:end], return_inverse=True)
            src, dst = np.nonzero(adjacency)
            components = merge_components(
                np.arange(len(unique_ids)),
                inverse[src],
                inverse[dst + right.start - start],
            )
            roots[start:end] = unique_ids[components[inverse]]
        yield pa.record_batch({"id": ids, "links": links, "root": roots}).filter(
            links > 0
        )
