"""Expressions that treat arrays as vectors."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_literal(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal, sent to the JVM as one string rather than value by value."""
    return F.split(F.lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )


def densify(entries: Column) -> Column:
    """Convert sorted sparse ``(bucket, value)`` entries to a zero-filled dense array indexed by bucket."""

    def pad_entry(entry: Column, index: Column) -> Column:
        gap = (
            entry["bucket"]
            - F.coalesce(F.get(entries, index - 1)["bucket"], F.lit(-1))
            - 1
        )
        return F.concat(F.array_repeat(F.lit(0.0), gap), F.array(entry["value"]))

    return F.flatten(F.transform(entries, pad_entry))
