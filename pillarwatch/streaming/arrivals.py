"""Streaming file sources and idempotent micro-batch sinks.

Every stream commits each micro-batch to a stored table under its batch ID. After a restart, Spark
replays the unfinished batch with the same ID and the table skips writes it has already committed,
giving exactly-once semantics. No stream uses a watermark, so late articles are never dropped.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pillarwatch.schemas import TABLE_SCHEMAS
from pillarwatch.sources import filesystem
from pillarwatch.sources.scratch import checkpoint, freeing_scratch, new_scratch_path
from pillarwatch.sources.tables import Tables

BatchHandler = Callable[[DataFrame, str], object]


def read_file_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in a directory, using the declared schema of ``table_name``."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def replay_as_stream(
    tables: Tables, table_name: str, arrival_col: str, num_batches: int = 3
) -> DataFrame:
    """Replay all rows of a stored table as a stream of a few micro-batches.

    A table with enough files is read in place. Otherwise, a copy range-partitioned by ``arrival_col`` is staged first.
    """
    spark, df, landing_dir = (
        tables.spark,
        tables.scan(table_name),
        tables.path(table_name),
    )
    num_files = sum(
        not name.startswith(("_", "."))
        for name in filesystem.children(spark, landing_dir)
    )
    if num_files < num_batches:
        num_files, landing_dir = (
            num_batches * spark.sparkContext.defaultParallelism,
            new_scratch_path(spark, "landing"),
        )
        df.repartitionByRange(num_files, arrival_col, df.columns[0]).write.parquet(
            landing_dir
        )
    return read_file_stream(
        spark, landing_dir, table_name, math.ceil(num_files / num_batches)
    )


def start_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    output: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its commit name to ``handler``, checkpointing to ``<output>/checkpoint``.

    With an ``interval`` such as ``"1 minute"``, the query runs until it is stopped. Without one, it
    processes the available files and terminates.
    """

    @freeing_scratch()
    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, f"batch-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_aggregate_stream(
    agg_df: DataFrame, handler: BatchHandler, output: str, interval: str | None
) -> StreamingQuery:
    """Run an aggregation with :func:`start_stream`, passing the rows updated by each batch to ``handler``."""
    # Materialize the batch: the state store commits only if it is computed, which a replayed write would skip.
    return start_stream(
        agg_df,
        lambda df, name: handler(checkpoint(df), name),
        output,
        interval,
        "update",
    )
