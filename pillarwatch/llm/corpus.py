"""Input handling shared by all corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarwatch.llm.batches import rebatch_by_bytes
from pillarwatch.operators.joins import measure_size_bytes
from pillarwatch.settings import get_broadcast_limit
from pillarwatch.sources.scratch import materialize


def deduplicate_by_id(df: DataFrame, key: str, *value_columns: str) -> DataFrame:
    """Return ``key``, cast to long, and ``value_columns``, with one row per non-null key.

    For duplicate keys, the row with the greatest values is kept. The uniqueness check shuffles only
    the keys, and the aggregation is skipped if there are no duplicates.
    """
    df = df.select(F.col(key).cast("long").alias(key), *value_columns).where(
        F.col(key).isNotNull()
    )
    if is_unique(df, key):
        return df
    return (
        df.groupBy(key)
        .agg(F.max(F.struct(*value_columns)).alias("greatest"))
        .select(key, "greatest.*")
    )


def is_unique(df: DataFrame, key: str) -> bool:
    """Return whether ``key`` is unique, ignoring nulls."""
    return (
        not df.select(F.col(key).cast("long").alias(key))
        .dropna()
        .groupBy(key)
        .count()
        .where("count > 1")
        .count()
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` with unique, non-null ids and null texts replaced by empty strings."""
    return deduplicate_by_id(docs, "doc_id", "text").withColumn(
        "text", F.coalesce("text", F.lit(""))
    )


def exclude_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or in ``excluded_docs``. Text is not shuffled if the ids fit a broadcast."""
    excluded_ids = materialize(excluded_docs.select("doc_id"))
    join_strategy = (
        "broadcast"
        if measure_size_bytes(excluded_ids) <= get_broadcast_limit(docs.sparkSession)
        else "merge"
    )
    return docs.where("doc_id IS NOT NULL").join(
        excluded_ids.hint(join_strategy), "doc_id", "left_anti"
    )


def measure_text(
    text: Column, metric_fn: Callable[[pa.Array], pa.RecordBatch], schema: str
) -> Column:
    """Return ``metric_fn``'s results as a struct column, so filtering needs no join. Null text is treated as empty."""

    def compute_metrics(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [metric_fn(batch["text"]).to_struct_array() for batch in batches]
        )

    return F.arrow_udf(compute_metrics, schema)(F.coalesce(text, F.lit("")))


def total_bytes(df: DataFrame) -> int:
    """Return the size of the ``text`` column in bytes, which operators use to size their partitions."""
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
