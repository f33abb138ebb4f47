"""Find duplicate spans across a corpus by fingerprint.

Both substring deduplication operators work on *passages*: document segments that may still contain a duplicate.
A passage has a unique ``id``, its ``doc_id``, its ``offset`` in that document and its ``text``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.llm.arrays import group_offsets
from pillarwatch.llm.batches import Batches, rebatch_by_bytes, rebatch_by_rows, numbers
from pillarwatch.llm.buckets import RECORDS_PER_BUCKET, BucketPartitioner
from pillarwatch.llm.hashing import mix
from pillarwatch.llm.spans import SPANS_TYPE, Spans
from pillarwatch.sources.scratch import discard, materialize

PASSAGE_SCHEMA = "doc_id bigint, offset bigint, text binary"

_LOCATION_FIELDS = {"id": "bigint", "start": "int", "size": "int"}


def documents_to_passages(texts: DataFrame) -> DataFrame:
    """Convert each document to a single passage.

    Map-side deduplication depends on row order. Materialized passages already have a fixed order, and
    these are sorted so that a retried task produces exactly the same shuffle output.
    """
    passages = texts.selectExpr(
        "doc_id AS id", "doc_id", "0L AS offset", "CAST(text AS binary) AS text"
    )
    return passages.sortWithinPartitions("id")


def narrow_passages(
    passages: DataFrame,
    spans: DataFrame,
    extract: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> DataFrame:
    """Join passages with their ``spans`` and materialize the output of ``extract``. Both inputs are discarded."""
    # Force a sort-merge join: spans are far smaller on disk than in memory, so file size must not trigger a broadcast.
    joined = passages.join(spans.hint("merge"), "id")
    extracted = joined.mapInArrow(
        lambda batches: map(extract, rebatch_by_bytes(batches)), PASSAGE_SCHEMA
    )
    materialized = materialize(
        extracted.withColumn("id", F.monotonically_increasing_id())
    )
    discard(passages, spans)
    return materialized


def occurrences(
    ids: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray | int,
    fingerprint_fn: Callable[[int], np.ndarray],
) -> pa.Table:
    """Build an occurrence table for :func:`find_duplicate_spans`. ``fingerprint_fn(seed)`` hashes each occurrence."""
    locations = _location_columns(ids, starts, np.broadcast_to(sizes, len(ids)))
    return pa.table(
        locations
        | {"route": fingerprint_fn(0), "key": fingerprint_fn(1).view(np.int64)}
    )


def find_duplicate_spans(
    passages: DataFrame,
    list_occurrences: Callable[[pa.RecordBatch], Iterable[pa.Table]],
    estimated_count: int,
    exact: bool,
    spare_lowest_id: bool = False,
) -> DataFrame:
    """Return a materialized ``(id, spans)`` table of the merged spans whose fingerprint also occurs elsewhere.

    With ``spare_lowest_id``, a span is a duplicate only if it also occurs under a smaller id.
    ``estimated_count`` is the approximate number of occurrences. One hash selects the bucket and a second
    is the key within it, so the false positive rate does not grow with the corpus: it is about 1e-13 per
    span if ``exact``, and otherwise 1e-4 with half the key size. There are no false negatives.

    Each task resolves its local duplicates map-side and shuffles one representative for them, so a
    passage shared by a third of all documents does not skew a bucket.
    """
    spark = passages.sparkSession
    key_type, key_dtype = ("bigint", np.int64) if exact else ("int", np.int32)
    by_key = BucketPartitioner.sized(
        spark,
        estimated_count,
        _LOCATION_FIELDS | {"key": key_type, "settled": "boolean"},
    )
    by_id = BucketPartitioner.sized(spark, estimated_count, _LOCATION_FIELDS)

    def combine_map_side(batches: Batches) -> Iterator[pa.Table]:
        for table in rebatch_by_rows(
            chain.from_iterable(map(list_occurrences, rebatch_by_bytes(batches))),
            RECORDS_PER_BUCKET,
        ):
            is_duplicate, is_representative = _compare(table, spare_lowest_id)
            unresolved = table.filter(is_representative)
            resolved = _merge_into_runs(table.filter(is_duplicate))
            if spare_lowest_id:
                unresolved = _merge_spans_by_key(unresolved)
            yield _build_keyed_table(
                unresolved,
                unresolved["key"].to_numpy().astype(key_dtype),
                settled=False,
            )
            yield _build_keyed_table(
                resolved, np.zeros(len(resolved), key_dtype), settled=True
            )

    def resolve_duplicates(batches: Batches) -> Iterator[pa.Table]:
        for bucket in by_key.unpack(batches):
            is_duplicate = bucket["settled"].to_numpy().copy()
            is_unresolved = ~is_duplicate
            is_duplicate[is_unresolved], _ = _compare(
                bucket.select(["id", "key"]).filter(is_unresolved), spare_lowest_id
            )
            yield _build_routed_table(
                *numbers(bucket.filter(is_duplicate), *_LOCATION_FIELDS)
            )

    def aggregate_by_id(batches: Batches) -> Iterator[pa.RecordBatch]:
        for ids, spans in map(_merge_spans_by_id, by_id.unpack(batches)):
            yield pa.record_batch({"id": ids, "spans": spans.column(len(ids))})

    candidates = passages.mapInArrow(
        lambda batches: by_key.pack(combine_map_side(batches)), by_key.schema
    )
    duplicates = by_key.shuffle(candidates).mapInArrow(
        lambda batches: by_id.pack(resolve_duplicates(batches)), by_id.schema
    )
    return materialize(
        by_id.shuffle(duplicates).mapInArrow(
            aggregate_by_id, f"id bigint, spans {SPANS_TYPE}"
        )
    )


def _compare(table: pa.Table, spare_lowest_id: bool) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the duplicates within ``table`` and the representatives to check against the whole corpus."""
    ids, keys = numbers(table, "id", "key")
    order = np.argsort(keys)
    offsets = group_offsets(keys[order])
    counts = np.diff(offsets)
    is_duplicate, is_representative = np.zeros((2, len(keys)), bool)
    if spare_lowest_id:
        ids = ids[order]
        is_duplicate[order] = ids > np.repeat(
            np.minimum.reduceat(ids, offsets[:-1]), counts
        )
        return is_duplicate, ~is_duplicate
    is_duplicate[order] = np.repeat(counts > 1, counts)
    is_representative[order[offsets[:-1]]] = True
    return is_duplicate, is_representative


def _merge_spans_by_id(places: pa.Table) -> tuple[np.ndarray, Spans]:
    """Return the distinct ids and their merged spans."""
    ids = places["id"].combine_chunks().dictionary_encode()
    starts, sizes = numbers(places, "start", "size")
    return (
        ids.dictionary.to_numpy(),
        Spans(ids.indices.to_numpy(), starts, starts + sizes).merged(),
    )


def _merge_spans_by_key(representatives: pa.Table) -> pa.Table:
    """Merge each key's overlapping occurrences, which all lie in one text, so repetitive text shuffles few rows."""
    keys, starts, sizes = numbers(representatives, "key", "start", "size")
    _, first_indices, group_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )
    runs = Spans(group_ids, starts, starts + sizes).merged()
    ids, routes, keys = numbers(
        representatives.take(first_indices[runs.rows]), "id", "route", "key"
    )
    return pa.table(
        _location_columns(ids, runs.starts, runs.ends - runs.starts)
        | {"route": routes, "key": keys}
    )


def _merge_into_runs(places: pa.Table) -> pa.Table:
    ids, runs = _merge_spans_by_id(places)
    return _build_routed_table(ids[runs.rows], runs.starts, runs.ends - runs.starts)


def _location_columns(
    ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> dict[str, np.ndarray]:
    return {"id": ids, "start": starts.astype(np.int32), "size": sizes.astype(np.int32)}


def _build_routed_table(
    ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Table:
    return pa.table(
        _location_columns(ids, starts, sizes) | {"route": mix(ids.view(np.uint64))}
    )


def _build_keyed_table(places: pa.Table, keys: np.ndarray, settled: bool) -> pa.Table:
    columns = {name: places[name] for name in (*_LOCATION_FIELDS, "route")}
    return pa.table(columns | {"key": keys, "settled": np.full(len(keys), settled)})
