"""Join a large, skewed table to a lookup table whose size is not known in advance."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
)

from pillarwatch.settings import get_broadcast_limit, get_shuffle_partitions
from pillarwatch.sources.scratch import checkpoint

Joiner = Callable[[DataFrame], DataFrame]

# Salted slices are hash-partitioned, so each must be much smaller than a partition to balance the load.
_SLICES_PER_TASK = 8


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a lookup table with few rows per key, using null-safe equality.

    The lookup is checkpointed and measured, then broadcast if it fits the session's broadcast limit.
    Otherwise both sides are shuffled, and the hot keys in ``facts`` are salted to reduce skew.
    """
    lookup = checkpoint(lookup)
    return choose_lookup_joiner(facts, keys, measure_size_bytes(lookup), how)(lookup)


def choose_lookup_joiner(
    facts: DataFrame, keys: Sequence[str], lookup_bytes: int, how: str = "inner"
) -> Joiner:
    """Choose the :func:`join_lookup` strategy once, for reuse across lookups of the same size."""
    if lookup_bytes <= get_broadcast_limit(facts.sparkSession):
        return lambda lookup: _null_safe_join(facts, F.broadcast(lookup), keys, how)
    return make_salted_joiner(facts, keys, how)


def make_salted_joiner(
    facts: DataFrame, keys: Sequence[str], how: str = "inner"
) -> Joiner:
    """Build a join function that salts the hot keys in ``facts`` and never collects the lookup to the driver."""
    hot_keys = F.broadcast(_find_hot_keys(facts, keys))
    num_salts = F.coalesce("_salts", F.lit(1))
    # Unlike a random salt, a hash is deterministic across task retries. Including the partition
    # ID spreads out rows that are exact duplicates.
    row_hash = F.xxhash64(F.spark_partition_id(), *facts.columns)
    salted = _null_safe_join(facts, hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(row_hash, num_salts)
    )

    def join(lookup: DataFrame) -> DataFrame:
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        replicated = (
            _null_safe_join(lookup, hot_keys, keys, "left")
            .withColumn("_salt", all_salts)
            .drop("_salts")
        )
        return _null_safe_join(
            salted, replicated.hint("merge"), [*keys, "_salt"], how
        ).drop("_salt", "_salts")

    return join


def _find_hot_keys(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that exceed one slice, with their salt counts. There are always fewer hot keys than slices."""
    key_counts = checkpoint(facts.groupBy(*keys).agg(F.count("*").alias("_rows")))
    total_rows = key_counts.agg(F.sum("_rows")).first()[0] or 1
    num_slices = get_shuffle_partitions(facts.sparkSession) * _SLICES_PER_TASK
    num_salts = F.ceil(F.col("_rows") / max(total_rows / num_slices, 1))
    return checkpoint(
        key_counts.select(*keys, num_salts.alias("_salts")).where("_salts > 1")
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's uncompressed size in bytes by summing the sizes of its values."""
    sizes = [_value_bytes(F.col(field.name), field.dataType) for field in df.schema]
    return df.agg(F.sum(reduce(add, sizes))).first()[0] or 0


def _value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = F.lit(8).cast("bigint")
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(slot_bytes + F.octet_length(value), slot_bytes)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return F.coalesce(slot_bytes * (F.array_size(value) + 1), slot_bytes)
    if isinstance(data_type, ArrayType):
        total_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _value_bytes(x, data_type.elementType),
        )
        return F.coalesce(total_bytes, slot_bytes)
    if isinstance(data_type, AtomicType):
        return slot_bytes
    raise TypeError(f"cannot measure a column of type {data_type.simpleString()}")
