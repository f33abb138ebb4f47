"""Self-join documents on the Jaccard similarity of their word n-grams.

Documents with identical shingle sets are deduplicated first. An LSH forest clusters the distinct sets into
candidate groups. Each text is then shuffled to its single group, where exact similarities are computed
from the shingles. In an oversized group, all texts within half the maximum distance of a common centre
match each other by the triangle inequality, so such a *clique* is processed in linear time.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.llm.arrays import group_sums, counts_to_offsets
from pillarwatch.llm.batches import WordSpans, rebatch_by_bytes, to_list_array
from pillarwatch.llm.corpus import get_document_texts
from pillarwatch.llm.hashing import hash_windows, mix
from pillarwatch.llm.lsh_forest import LSHForest, compute_signatures
from pillarwatch.llm.tiles import (
    assign_tiles,
    summarize_links,
    intersection_sizes,
    tile_links,
)
from pillarwatch.operators.joins import join_lookup
from pillarwatch.operators.ranking import top_per_group
from pillarwatch.sources.scratch import discard, materialize, replace_materialized

_SIGNED = "doc_id bigint, shingles bigint, high bigint, low bigint, signature binary, sketch array<bigint>"

# A document with more shingles than this counts as multiple rows when sizing slices.
_SHINGLES_PER_ROW = 1024
_ENTRIES_PER_ROW = 4
_VOTERS = 15


def find_similar_documents(
    docs: DataFrame,
    size: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99999,
    link_blanks: bool = False,
    slice_rows: int = 1024,
) -> DataFrame:
    """Link documents whose sets of ``size``-word shingles have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace and compared exactly. A text with fewer than ``size`` words is a
    single shingle. Null or blank texts have no shingles and stay unlinked, unless ``link_blanks`` links them
    to each other. Pairs below the threshold are never linked, identical sets always are, and a pair exactly
    at the threshold is linked with probability ``recall``. A task compares about ``slice_rows`` by
    ``slice_rows`` texts at a time.

    Returns one row per document with ``class_id`` (the lowest id in its connected component), ``n_links``
    (the number of other documents linked directly, including exact duplicates) and ``kept`` (whether the
    document has that lowest id).
    """
    texts = get_document_texts(docs)
    signatures = _with_representatives(texts, size, link_blanks)
    distinct = signatures.where("doc_id = id AND shingles > 0")
    roots = LSHForest(threshold, recall, slice_rows * _ENTRIES_PER_ROW).neighbourhoods(
        distinct
    )
    groups = roots.union(roots.select("root", "root").distinct()).toDF("id", "group")
    row_cost = F.greatest(F.col("shingles") / _SHINGLES_PER_ROW, F.lit(1))
    sizes = distinct.select(
        "id", "weight", F.least(row_cost / slice_rows, F.lit(1)).alias("share")
    )
    members = replace_materialized(
        roots, groups.join(sizes, "id").join(texts.toDF("id", "text"), "id")
    )
    summary = _verify_candidate_pairs(members, size, threshold)

    class_id = F.coalesce("root", "id")
    result = join_lookup(
        signatures.select("doc_id", "id", "weight"), summary, ["id"], "left"
    ).select(
        "doc_id",
        class_id.alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        (class_id == F.col("doc_id")).alias("kept"),
    )
    result = materialize(result)
    discard(signatures, members, summary)
    return result


def _verify_candidate_pairs(
    members: DataFrame, size: int, threshold: float
) -> DataFrame:
    """Find the pairs in each ``group`` that meet the threshold and aggregate them with :func:`summarize_links`."""
    flagged = _with_cliques(members, size, threshold)
    tiles = assign_tiles(flagged, F.col("share"), F.col("in_clique")).join(
        members.select("id", "text"), "id"
    )
    pairwise_links = tile_links(tiles, partial(_make_jaccard_matcher, size, threshold))
    cliques = flagged.where("in_clique")
    totals = cliques.groupBy("group").agg(
        F.sum("weight").alias("total"), F.min("id").alias("root")
    )
    clique_links = join_lookup(cliques, totals, ["group"]).select(
        "id", F.col("total") - F.col("weight"), "root"
    )
    summary = summarize_links(pairwise_links.union(clique_links))
    discard(flagged)
    return summary


def _with_cliques(members: DataFrame, size: int, threshold: float) -> DataFrame:
    """Add an ``in_clique`` flag to each member and drop the ``text`` column."""

    def is_near_centre(shingles: np.ndarray, centre: pa.ListScalar) -> bool:
        overlap = len(
            np.intersect1d(shingles.view(np.int64), centre.values, assume_unique=True)
        )
        return overlap / (len(shingles) + len(centre) - overlap) > (1 + threshold) / 2

    def flag_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        in_clique = rows["centre"].is_valid().to_numpy(zero_copy_only=False)
        eligible = rows.filter(in_clique)
        in_clique[in_clique] = list(
            map(
                is_near_centre,
                _build_shingle_sets(size, eligible["text"]),
                eligible["centre"],
            )
        )
        return rows.drop_columns(["text", "centre"]).append_column(
            "in_clique", pa.array(in_clique)
        )

    with_centres = join_lookup(
        members, _compute_group_centres(members, size), ["group"], "left"
    )
    schema = (
        members.drop("text").withColumn("in_clique", F.lit(None).cast("boolean")).schema
    )
    return materialize(
        with_centres.mapInArrow(
            lambda batches: map(flag_batch, rebatch_by_bytes(batches)), schema
        )
    )


def _compute_group_centres(members: DataFrame, size: int) -> DataFrame:
    """Compute each oversized group's centre as the shingles found in the majority of a small member sample.

    This approximates the original text of the near-duplicates. Any centre would give correct results;
    this choice only serves to make the clique large.
    """

    def compute_centre(sample: pa.Table) -> pa.Table:
        sets = [
            shingles
            for batch in rebatch_by_bytes(sample.to_batches())
            for shingles in _build_shingle_sets(size, batch["text"])
        ]
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        centre = shingles[2 * counts > len(sample)].view(np.int64)
        return pa.table(
            {
                "group": sample["group"][:1],
                "centre": to_list_array(np.array([0, len(centre)]), centre),
            }
        )

    oversized = (
        members.groupBy("group")
        .agg(F.sum("share").alias("load"))
        .where("load > 1")
        .select("group")
    )
    sampled = top_per_group(
        join_lookup(members, oversized, ["group"]),
        ["group"],
        [F.xxhash64("id")],
        _VOTERS,
        "place",
    )
    return (
        sampled.select("group", "text")
        .groupBy("group")
        .applyInArrow(compute_centre, "group bigint, centre array<bigint>")
    )


def _with_representatives(texts: DataFrame, size: int, link_blanks: bool) -> DataFrame:
    """Return each document's signature along with its representative.

    Among documents with the same shingle set, ``id`` is the lowest document id and ``weight`` is the count.
    """
    signatures = materialize(
        texts.mapInArrow(
            lambda batches: map(
                partial(_compute_document_signatures, size), rebatch_by_bytes(batches)
            ),
            _SIGNED,
        )
    )
    dedup_keys = ["shingles", "high", "low"]
    grouped = (signatures if link_blanks else signatures.where("shingles > 0")).groupBy(
        *dedup_keys
    )
    duplicates = grouped.agg(
        F.min("doc_id").alias("id"), F.count("*").alias("weight")
    ).where("weight > 1")
    defaults = {
        "id": F.coalesce("id", "doc_id"),
        "weight": F.coalesce("weight", F.lit(1)),
    }
    return replace_materialized(
        signatures,
        join_lookup(signatures, duplicates, dedup_keys, "left")
        .withColumns(defaults)
        .drop("high", "low"),
    )


def _compute_document_signatures(size: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    sets = _build_shingle_sets(size, docs["text"])
    shingles = np.concatenate(sets)
    offsets = counts_to_offsets([len(shingle_set) for shingle_set in sets])
    high, low = (
        group_sums(hashes.view(np.int64), offsets)
        for hashes in (shingles, mix(shingles))
    )
    fingerprint = {
        "doc_id": docs["doc_id"],
        "shingles": np.diff(offsets),
        "high": high,
        "low": low,
    }
    return pa.record_batch(fingerprint | compute_signatures(shingles, offsets))


def _build_shingle_sets(size: int, text: pa.Array) -> list[np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text."""
    words = WordSpans.of(text)
    hashes, sets = words.hashes(), []
    windows = hash_windows(hashes, size)
    for start, end in pairwise(words.offsets.tolist()):
        if end - start <= size:
            sets.append(
                hash_windows(hashes[start:end], end - start, seed=size - (end - start))
            )
        else:
            shingles = np.sort(windows[start : end - size + 1])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
    return sets


def _make_jaccard_matcher(
    size: int, threshold: float, rows: pa.Table
) -> Callable[[slice, slice], np.ndarray]:
    in_clique = rows["in_clique"].to_numpy()

    def match_pairs(left: slice, right: slice) -> np.ndarray:
        non_clique_pairs = ~(in_clique[left, None] & in_clique[right])
        batches = rebatch_by_bytes(
            rows.select(["text"])[left.start : right.stop].to_batches()
        )
        sets = [
            shingles
            for batch in batches
            for shingles in _build_shingle_sets(size, batch["text"])
        ]
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        left, right = (
            slice(side.start - left.start, side.stop - left.start)
            for side in (left, right)
        )
        overlap = intersection_sizes(
            np.concatenate(sets), counts_to_offsets(sizes), left, right
        )
        return non_clique_pairs & (
            overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold
        )

    return match_pairs
