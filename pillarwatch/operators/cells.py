"""Key-value cells ``(row_key, family, qualifier, value)``, the format loaded into serving stores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.text import is_in_word_list
from pillarwatch.operators.word_lists import filter_by_word_list
from pillarwatch.schemas import COUNTERS

METRICS = tuple(name.upper() for name in COUNTERS)
CELL_KEY = ("row_key", "family", "qualifier")


def scores_to_cells(
    scores: DataFrame, metrics: Sequence[str] = METRICS, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot rows with ``corp``, ``slug``, ``time`` and the counters into one cell per metric.

    For example, metric EG of slug abc in January 2015 has the row key ``abcEG201501``, the family
    ``EG_frequency`` and the qualifier ``201501``.
    """
    if not metrics or not set(metrics) <= set(METRICS):
        raise ValueError(
            f"metrics must be some of {', '.join(METRICS)}; got {list(metrics)}"
        )
    value_cols = [
        F.col(metric.lower()).alias(metric) for metric in dict.fromkeys(metrics)
    ]
    return scores.unpivot(
        ["corp", "slug", "time", *keep], value_cols, "metric", "value"
    ).select(
        "corp",
        F.concat("slug", "metric", "time").alias("row_key"),
        F.concat("metric", F.lit("_frequency")).alias("family"),
        F.col("time").alias("qualifier"),
        "value",
        *keep,
    )


def latest_score_cells(cells: DataFrame, version_col: str) -> DataFrame:
    """Return the cell with the highest ``version_col`` for each ``corp`` and row key.

    Expects keyed cells produced by :func:`scores_to_cells` for all metrics. Cells from one score row share
    its version, so map-side aggregation recombines them and shuffles one row instead of six.
    """
    slug_and_metric = F.rtrim("row_key", F.lit("-0123456789"))
    parsed = cells.withColumn("head", slug_and_metric).withColumns(
        {
            "slug": F.left("head", F.length("head") - 2),
            "metric": F.right("head", F.lit(2)),
            "time": F.substr("row_key", F.length("head") + 1),
        }
    )
    counters = [
        F.max_by("value", F.when(F.col("metric") == m, F.col(version_col))).alias(
            m.lower()
        )
        for m in METRICS
    ]
    scores = parsed.groupBy("corp", "slug", "time").agg(
        *counters, F.max(version_col).alias(version_col)
    )
    # As in any keyed table, a key with no versioned write has nulls in all other columns.
    masked_cols = {
        name: F.when(F.col(version_col).isNotNull(), F.col(name))
        for name in ("family", "qualifier")
    }
    return scores_to_cells(scores, keep=[version_col]).withColumns(masked_cols)


def has_cell_key() -> Column:
    """Check that a rating's ``user_id`` and ``item_id`` are both non-null."""
    return F.col("user_id").isNotNull() & F.col("item_id").isNotNull()


def ratings_to_cells(ratings: DataFrame) -> DataFrame:
    """Convert each rating with a complete key to a cell, keeping its ``write_id``."""
    return ratings.where(has_cell_key()).select(
        F.col("user_id").alias("row_key"),
        F.lit("rating").alias("family"),
        F.col("item_id").alias("qualifier"),
        F.col("rating").alias("value"),
        "write_id",
    )


def fetch_cells(cells: DataFrame, row_keys: Sequence[str] | DataFrame) -> DataFrame:
    """Filter cells by row keys given as a list or a DataFrame of any size, returning one row per cell."""
    if isinstance(row_keys, DataFrame):
        return filter_by_word_list(cells, row_keys, "row_key")
    return cells.where(is_in_word_list("row_key", row_keys))


def score_row_keys(companies: DataFrame, month: str) -> DataFrame:
    """Build the ``row_key`` for every company and metric in a ``yyyyMM`` month."""
    metrics = companies.select("slug", F.explode(F.lit(list(METRICS))).alias("metric"))
    return metrics.select(F.concat("slug", "metric", F.lit(month)).alias("row_key"))


def cells_to_wide_rows(cells: DataFrame) -> DataFrame:
    """Aggregate cells by row key and family into parallel arrays of sorted qualifiers and their values.

    Row size grows with the number of cells per key, so use this to display fetched keys, not a whole table.
    """
    sorted_cells = F.sort_array(F.collect_list(F.struct("qualifier", "value")))
    return cells.groupBy("row_key", "family").agg(
        F.count("*").alias("cells"),
        sorted_cells["qualifier"].alias("qualifiers"),
        sorted_cells["value"].alias("cell_values"),
    )
