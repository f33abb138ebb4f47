"""Near-duplicate detection for embeddings, using a join on spherical-cap filters and exact verification.

The join shuffles only ids and short sign-bit signatures. A full vector is sent only to filters it may
share with a similar vector. Vectors within half the threshold angle of a common centre form a *ball*,
in which every pair is linked by the triangle inequality. Links in a dense cluster of near-duplicates
are therefore counted in linear time, and only vectors from different balls are compared.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.llm.arrays import offsets_to_group_ids, concat_ranges
from pillarwatch.llm.batches import Batches, list_values, list_offsets, numbers
from pillarwatch.llm.cap_filters import SIGN_BITS, CapFilters, signs
from pillarwatch.llm.corpus import deduplicate_by_id
from pillarwatch.llm.hashing import tolerated_differences
from pillarwatch.llm.tiles import (
    assign_tiles,
    summarize_links,
    intersection_sizes,
    tile_links,
)
from pillarwatch.operators.joins import join_lookup
from pillarwatch.sources.scratch import discard, materialize, replace_materialized

_ENTRY_SCHEMA = "id bigint, group bigint, signs bigint, more_signs bigint"

# Prevents rounding error from placing a pair just below the threshold in the same ball.
_BALL_MARGIN = 1e-9


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.9999,
    slice_rows: int = 1024,
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose double-precision cosine similarity is at least ``threshold``.

    Pairs below the threshold are never linked. Pairs exactly at it are found with probability ``recall``,
    and more similar pairs with higher probability. Null, empty and zero vectors, and vectors with a null
    or non-finite component, are never linked. Neither are vectors of different dimensions. Each task
    compares tiles of about ``slice_rows`` by ``slice_rows`` vectors at a time.

    Returns one row per vector with ``n_links``, ``component_id`` (the lowest id in its connected
    component) and ``kept`` (true for the vector with that id).
    """
    vectors = deduplicate_by_id(embeddings, "vec_id", "embedding").withColumnRenamed(
        "vec_id", "id"
    )
    candidates = _assign_balls(
        _find_candidate_vectors(vectors, threshold, recall), threshold
    )

    ball_link_counts = (
        candidates.groupBy("ball")
        .agg((F.count("*") - 1).alias("links"))
        .where("links > 0")
    )
    intra_ball_links = join_lookup(
        candidates.select("id", "ball"), ball_link_counts, ["ball"]
    ).select("id", "links", "ball")
    collisions = _find_filter_collisions(candidates)
    tiles = assign_tiles(
        collisions, F.lit(1 / slice_rows), F.col("in_largest_ball")
    ).join(candidates, "id")
    inter_ball_links = tile_links(
        tiles.withColumn("weight", F.lit(1)),
        partial(_make_first_collision_matcher, threshold),
    )
    link_summary = summarize_links(inter_ball_links.union(intra_ball_links))
    discard(candidates, collisions)

    component_id = F.coalesce("root", "id")
    return vectors.join(link_summary, "id", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def _find_candidate_vectors(
    vectors: DataFrame, threshold: float, recall: float
) -> DataFrame:
    """Return the vectors that share a filter, with their shared ``filters`` and the most populated one as ``home``.

    Nearly all random collisions involve just two vectors, so they can be pruned by the Hamming distance between
    their signatures. The false negative budget, ``1 - recall``, is split evenly between that check and the filters.
    """
    miss_rate = (1 - recall) / 2
    filters = CapFilters(vectors.count(), threshold, 1 - miss_rate)
    entries = materialize(
        vectors.mapInArrow(partial(_generate_filter_entries, filters), _ENTRY_SCHEMA)
    )
    hamming_distance = F.bit_count(F.bit_xor("signs")) + F.bit_count(
        F.bit_xor("more_signs")
    )
    is_similar = hamming_distance <= tolerated_differences(
        SIGN_BITS, math.acos(threshold) / math.pi, miss_rate
    )
    filter_stats = entries.groupBy("group").agg(
        F.count("*").alias("count"), is_similar.alias("alike")
    )
    candidate_filters = filter_stats.where("count > 2 OR (count = 2 AND alike)").drop(
        "alike"
    )
    candidate_entries = join_lookup(
        entries.select("id", "group"), candidate_filters, ["group"]
    )
    filters_by_vector = candidate_entries.groupBy("id").agg(
        F.collect_set("group").alias("filters"),
        F.max(F.struct("count", "group"))["group"].alias("home"),
    )
    return replace_materialized(entries, filters_by_vector.join(vectors, "id"))


def _generate_filter_entries(
    filters: CapFilters, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unit_vectors, dims = _normalise_vectors(batch["embedding"])
        for dim in set(dims.tolist()) - {0}:
            ids = batch["id"].to_numpy()[dims == dim]
            vectors = unit_vectors[dims == dim, :dim]
            rows, filter_ids = filters.passed(vectors)
            first_signs, second_signs = signs(vectors)[rows].T
            entries = pa.record_batch(
                {
                    "id": ids[rows],
                    "group": filter_ids,
                    "signs": first_signs,
                    "more_signs": second_signs,
                }
            )
            yield entries.sort_by("id")


def _assign_balls(candidates: DataFrame, threshold: float) -> DataFrame:
    """Add a ``ball`` column: the id of the ``home`` filter's centre if close enough, otherwise the vector's own id."""
    min_cosine = math.cos(math.acos(threshold) / 2) + _BALL_MARGIN

    def assign_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        unit_vectors, dims = _normalise_vectors(
            pa.chunked_array([batch["embedding"], batch["centre"]])
        )
        members = slice(len(batch))
        centres = slice(len(batch), None)
        in_ball = (
            (unit_vectors[members] * unit_vectors[centres]).sum(axis=1) >= min_cosine
        ) & (dims[members] == dims[centres])
        ball_ids = np.where(in_ball, *numbers(batch, "centre_id", "id"))
        return batch.select(["id", "filters", "embedding"]).append_column(
            "ball", pa.array(ball_ids)
        )

    sampled_row = F.min(F.struct(F.xxhash64("id"), "id", "embedding"))
    centres = candidates.groupBy("home").agg(
        sampled_row["id"].alias("centre_id"), sampled_row["embedding"].alias("centre")
    )
    schema = candidates.select(
        "id", "filters", "embedding", F.col("id").alias("ball")
    ).schema
    assigned = join_lookup(candidates, centres, ["home"]).mapInArrow(
        lambda batches: map(assign_batch, batches), schema
    )
    return replace_materialized(candidates, assigned)


def _find_filter_collisions(candidates: DataFrame) -> DataFrame:
    """Return the entries of filters that contain vectors from more than one ball."""
    entries = candidates.select("id", "ball", F.explode("filters").alias("group"))
    balls_by_filter = entries.groupBy("group", "ball").count().groupBy("group")
    filter_stats = balls_by_filter.agg(
        F.count("*").alias("balls"),
        F.max(F.struct("count", "ball"))["ball"].alias("largest"),
    )
    collisions = join_lookup(entries, filter_stats.where("balls > 1"), ["group"])
    return materialize(
        collisions.select(
            "group", "id", (F.col("ball") == F.col("largest")).alias("in_largest_ball")
        )
    )


def _make_first_collision_matcher(
    threshold: float, rows: pa.Table
) -> Callable[[slice, slice], np.ndarray]:
    """Build a matcher that links each pair only in its lowest shared filter, to avoid double counting."""
    unit_vectors, dims = _normalise_vectors(rows["embedding"])
    ball_ids, group_ids = numbers(rows, "ball", "group")
    filters, offsets = list_values(rows["filters"]), list_offsets(rows["filters"])
    lower_filter_indices = np.flatnonzero(
        filters < group_ids[offsets_to_group_ids(offsets)]
    )
    filters, offsets = filters[lower_filter_indices], np.searchsorted(
        lower_filter_indices, offsets
    )

    def match_pairs(left: slice, right: slice) -> np.ndarray:
        is_match = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
            ball_ids[left, None] != ball_ids[right]
        )
        if is_match.any():
            is_match &= (dims[left, None] == dims[right]) & (
                intersection_sizes(filters, offsets, left, right) == 0
            )
        return is_match

    return match_pairs


def _normalise_vectors(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded unit vectors and their dimensions (0 for null, empty, zero or non-finite vectors)."""
    offsets = list_offsets(column)
    dims = np.diff(offsets)
    vectors = np.zeros((len(dims), dims.max(initial=1)))
    vectors[offsets_to_group_ids(offsets), concat_ranges(dims)] = list_values(column)
    max_abs = np.abs(vectors).max(axis=1)
    is_valid = np.isfinite(max_abs) & (max_abs > 0)
    scaled = vectors[is_valid] / max_abs[is_valid, None]
    vectors[is_valid], vectors[~is_valid] = (
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True),
        0,
    )
    return vectors, dims * is_valid
