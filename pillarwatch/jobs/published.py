"""Maintain published scores: compact the append-only log, merge new runs and build reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pillarwatch.functions.periods import month_start
from pillarwatch.operators.scores import (
    SCORE_KEY,
    current_scores,
    has_valid_month,
    with_numeric_months,
)
from pillarwatch.schemas import COUNTER_COLUMNS_DDL, COUNTERS, TABLE_SCHEMAS
from pillarwatch.sources.stored import KeyedTable, StoredTable

_KEY_COLUMNS = "corp string, year int, month int"


def compacted_history_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the compacted score log table, sorted by month within each company."""
    schema = f"{_KEY_COLUMNS}, month_no int, {COUNTER_COLUMNS_DDL}, copies bigint, revised boolean"
    return StoredTable(spark, f"{output}/compacted", schema)


def impossible_months(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of log rows that the last compaction rejected for an invalid month."""
    return StoredTable(
        spark, f"{output}/impossible_months", TABLE_SCHEMAS["score_history"]
    )


def current_scores_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of current scores, keyed by company and month."""
    return KeyedTable(
        spark, f"{output}/current", f"{_KEY_COLUMNS}, {COUNTER_COLUMNS_DDL}", SCORE_KEY
    )


def compact_history(history: DataFrame, output: str) -> DataFrame:
    """Keep the latest row per company and month, recording the number of ``copies`` and whether they differed."""
    spark = history.sparkSession
    impossible_months(spark, output).replace(history.where(~has_valid_month()))
    grouped = history.where(has_valid_month()).groupBy(*SCORE_KEY)
    compacted = grouped.agg(
        *(F.max_by(name, "row_id").alias(name) for name in COUNTERS),
        F.count("*").alias("copies"),
        F.greatest(*(F.min(name) != F.max(name) for name in COUNTERS)).alias("revised"),
    )
    month_no = F.row_number().over(Window.partitionBy("corp").orderBy("year", "month"))
    numbered = compacted.withColumn("month_no", month_no).sortWithinPartitions(
        *SCORE_KEY
    )
    return compacted_history_table(spark, output).replace(numbered)


def store_current_scores(history: DataFrame, output: str) -> DataFrame:
    """Initialize the current scores table from the score log."""
    return current_scores_table(history.sparkSession, output).replace(
        current_scores(history)
    )


def merge_scores(scores: DataFrame, output: str) -> DataFrame:
    """Upsert a run's scores and return the full stored table, with each row's ``action``.

    The action is ``inserted``, ``updated`` or ``unchanged`` for the run's rows, and ``kept`` otherwise.
    """
    table = current_scores_table(scores.sparkSession, output)
    existing = table.read().select(*SCORE_KEY, F.struct(*COUNTERS).alias("before"))
    upserted = table.upsert(with_numeric_months(scores))
    action = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == F.struct(*COUNTERS), "unchanged")
        .otherwise("updated")
    )
    actions = upserted.join(existing, list(SCORE_KEY), "left").select(
        *SCORE_KEY, action.alias("action")
    )
    return (
        table.read().join(actions, list(SCORE_KEY), "left").fillna({"action": "kept"})
    )


def report_scores(scores: DataFrame, view_name: str) -> DataFrame:
    """Register scores as a temporary view and return its rows with a ``month_start`` date.

    Rows with an invalid year or month are kept with a null date.
    """
    scores.createOrReplaceTempView(view_name)
    id_columns = [name for name in ("row_id", "corp") if name in scores.columns]
    start_date = month_start(F.col("year"), F.col("month")).alias("month_start")
    return scores.sparkSession.table(view_name).select(
        *id_columns, start_date, *COUNTERS
    )
