"""Incremental processing helpers for finding the stored rows that a micro-batch affects."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarwatch.operators.joins import choose_lookup_joiner, measure_size_bytes
from pillarwatch.sources.scratch import checkpoint
from pillarwatch.sources.stored import StoredTable

_COMPANY_MONTH = ("corp", "time")
_MAX_FILTER_MONTHS = 240


def build_month_predicate(batch_df: DataFrame) -> Column:
    """Build a predicate on the batch's ``time`` values that can be pushed down to a scan of stored rows.

    This is only an I/O optimization: if the batch has too many distinct values, the predicate matches all rows.
    """
    months = [
        row.time
        for row in batch_df.select("time").distinct().take(_MAX_FILTER_MONTHS + 1)
    ]
    return (
        F.lit(True) if len(months) > _MAX_FILTER_MONTHS else F.col("time").isin(months)
    )


def build_company_month_filter(batch_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the company-months present in the batch."""
    keys_df = checkpoint(batch_df.select(*_COMPANY_MONTH).distinct())
    month_predicate = build_month_predicate(keys_df)
    size_bytes = measure_size_bytes(keys_df)
    return lambda df: choose_lookup_joiner(
        df.where(month_predicate), _COMPANY_MONTH, size_bytes, "left_semi"
    )(keys_df)


def get_month_log(spark: SparkSession, path: str, schema: str) -> StoredTable:
    """Return a batch log sorted by ``time``, so :func:`build_month_predicate` can skip data using file statistics."""
    return StoredTable(spark, path, schema, sort_by=["time"])
