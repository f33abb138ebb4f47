"""Deduplicate rows by key.

Both operators use aggregates rather than window functions to handle skew. Partial aggregation removes
duplicates before the shuffle, so even a hot key sends only one row per task to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the first row by ``order`` for each key. Per-key ``aggs`` replace columns of the same name."""
    other_cols = [name for name in df.columns if name not in (*keys, *order, *aggs)]
    first_row = F.min(F.struct(*order, *other_cols)).alias("_first")
    # This aggregate sorts by key, often a long string. A leading 8-byte hash resolves nearly every
    # comparison; grouping by the keys as well guards against hash collisions.
    grouped = df.groupBy(F.xxhash64(*keys), *keys)
    deduplicated = grouped.agg(
        first_row, *(agg.alias(name) for name, agg in aggs.items())
    )
    return deduplicated.select(*keys, "_first.*", *aggs).select(df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key. Nulls also overwrite earlier values."""
    latest_values = [
        F.max_by(name, version_col).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_values).select(df.columns)
