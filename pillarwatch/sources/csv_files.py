"""Readers and writers for the article and score CSV files exchanged with external tools.

All files are UTF-8 and escape quotes by doubling them. Quotes, commas, line breaks and leading or
trailing spaces are preserved in a round trip; empty strings are read back as null.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from pillarwatch.functions.text import encode_folder_name, decode_folder_name
from pillarwatch.schemas import (
    ARTICLE_COLUMNS_DDL,
    ARTICLE_FIELDS,
    COUNTER_COLUMNS_DDL,
    COUNTERS,
    NOUN_PREFIX,
    RAW_PREFIX,
)
from pillarwatch.settings import session_options, get_shuffle_partitions
from pillarwatch.sources import filesystem

_SCORE_FIELDS = ("corp", "year", "month", *COUNTERS)

_READ_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
}
_WRITE_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "partitionOverwriteMode": "dynamic",
    # Multiline CSV files cannot be split across read tasks, so limit their size.
    "maxRecordsPerFile": 500_000,
}
# Disable Hadoop's hidden checksum files on local disks: each costs as much to write as a small data file.
_LOCAL_WRITE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
# Creating a partition directory and its file has a fixed overhead, so data size is a poor estimate of write cost.
_FOLDERS_PER_TASK = 250


def read_article_files(
    spark: SparkSession, path: str, header: bool, prefix: str = ""
) -> DataFrame:
    """Read all companies' article files, of any size, as ``corp, time, news, title, summary``.

    The company comes from ``corp=<name>`` folders, as written here, or else from file names of the
    form ``<prefix><name>.csv``. A file named ``pre_<slug>.csv`` may have a header in any case, and a
    byte order mark is ignored. A record with too many or too few fields, or a stray quote, fails the job.
    """
    _check_quotes_are_closed(spark, path)
    reader = spark.read.options(header=header, **_READ_OPTIONS)
    if any(name.startswith("corp=") for name in filesystem.children(spark, path)):
        # Set the line separator explicitly, since auto-detection could pick one from inside a quoted field.
        df = (
            reader.option("lineSep", "\n")
            .schema(f"{ARTICLE_COLUMNS_DDL}, corp string")
            .csv(path)
        )
        return df.select(
            decode_folder_name(F.coalesce("corp", F.lit(""))).alias("corp"),
            *ARTICLE_FIELDS,
        )
    csv_df = reader.schema(ARTICLE_COLUMNS_DDL).csv(path)
    df = csv_df.select(
        _extract_company_from_path(percent_decode("_metadata.file_path"), prefix),
        *ARTICLE_FIELDS,
    )
    is_header = F.array(*ARTICLE_FIELDS).eqNullSafe(F.lit(list(ARTICLE_FIELDS)))
    return df.where(~(F.col("corp").startswith(NOUN_PREFIX) & is_header))


def _check_quotes_are_closed(spark: SparkSession, path: str) -> None:
    """Raise on an unclosed quote, which would make Spark parse the rest of the file as a single field."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    quote_count = F.sum(
        F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    )
    files = lines.groupBy(percent_decode("_metadata.file_path").alias("path")).agg(
        quote_count.alias("quotes")
    )
    if malformed_file := files.where("quotes % 2 = 1").first():
        raise ValueError(f"{malformed_file.path} has an unclosed quote")


def read_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw article files, which have a header and may be named ``raw_<company>.csv``."""
    return read_article_files(spark, path, header=True, prefix=RAW_PREFIX)


def list_companies_with_files(
    spark: SparkSession, path: str, prefix: str = ""
) -> DataFrame:
    """Return the distinct ``corp`` values of all article files, including empty ones, without opening them."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(_extract_company_from_path(F.col("path"), prefix)).distinct()


def _extract_company_from_path(path: Column, prefix: str) -> Column:
    partition_pattern = r"/corp=(?:__HIVE_DEFAULT_PARTITION__)?([^/]*)/[^/]*\z"
    corp_from_file_name = F.regexp_extract(
        path, rf"/(?:\Q{prefix}\E)?([^/]*?)(?:\.csv)?\z", 1
    )
    corp_from_partition = decode_folder_name(
        percent_decode(F.regexp_extract(path, partition_pattern, 1))
    )
    return (
        F.when(path.rlike(partition_pattern), corp_from_partition)
        .otherwise(corp_from_file_name)
        .alias("corp")
    )


def percent_decode(path: Column | str) -> Column:
    """Decode a percent-encoded path."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_published_files(spark: SparkSession, path: str, header: bool) -> DataFrame:
    """Read the score files written by this module as ``corp, year, month`` and the counters.

    Tuned for many small files. By default, Spark would launch one listing task per directory and one read
    task per few dozen files, and allocate a million-character buffer for each file.
    """
    num_tasks = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    reader = spark.read.options(
        header=header, recursiveFileLookup=True, inputBufferSize=16_384, **_READ_OPTIONS
    )
    with session_options(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    ):
        return (
            reader.schema(
                f"corp string, year string, month string, {COUNTER_COLUMNS_DDL}"
            )
            .csv(path)
            .coalesce(num_tasks)
        )


def write_files(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    data_cols: Sequence[str],
    header: bool,
) -> None:
    """Write CSV files, overwriting only the partitions present in ``df``."""
    # An unpartitioned overwrite would delete everything under ``path``. The first write also skips
    # overwrite mode, which avoids moving each partition directory into place one by one.
    mode = (
        "overwrite"
        if partition_cols and filesystem.exists(df.sparkSession, path)
        else "errorifexists"
    )
    _create_writer(df.select(*partition_cols, *data_cols), path).mode(mode).partitionBy(
        *partition_cols
    ).csv(path, header=header)


def write_ordered_files(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    data_cols: Sequence[str],
    sort_cols: Sequence[str],
    header: bool,
) -> None:
    """Write like :func:`write_files`, sorting each partition by ``sort_cols`` across its part files.

    Range partitioning gives a small company one file and spreads a large one over many tasks. ``df`` is
    counted and sampled first, so pass a materialized table to avoid expensive recomputation.
    """
    keys = [*partition_cols, *sort_cols]
    repartitioned_df = df.repartitionByRange(
        _get_write_partition_count(df, partition_cols), *keys
    )
    write_files(
        repartitioned_df.sortWithinPartitions(keys),
        path,
        partition_cols,
        data_cols,
        header,
    )


def write_article_files(
    articles: DataFrame,
    path: str,
    sort_cols: Sequence[str],
    header: bool,
    companies: DataFrame | None = None,
) -> None:
    """Overwrite the partition of each company in ``articles``, named in ASCII by :func:`encode_folder_name`.

    Any company in ``companies`` with no articles gets a file with no records, so that stale articles
    are not mistaken for this run's output.
    """
    encoded_corp = {"corp": encode_folder_name("corp")}
    write_ordered_files(
        articles.withColumns(encoded_corp),
        path,
        ["corp"],
        ARTICLE_FIELDS,
        sort_cols,
        header,
    )
    if companies is None:
        return
    missing_companies = companies.select("corp").join(
        articles.select("corp").distinct(), "corp", "left_anti"
    )
    # Spark writes no file for an empty partition, so use the header or a blank line as a placeholder row.
    placeholder = {name: F.lit(name) for name in ARTICLE_FIELDS}
    if not header:
        placeholder = {"blank": F.lit(None).cast("string")}
    write_files(
        _repartition_by_folder(missing_companies, "corp").withColumns(
            placeholder | encoded_corp
        ),
        path,
        ["corp"],
        list(placeholder),
        header=False,
    )


def write_series_files(scores: DataFrame, path: str, header: bool) -> None:
    """Overwrite each ``slug`` partition with its scores, sorted by company, year and month."""
    write_ordered_files(
        scores, path, ["slug"], _SCORE_FIELDS, ["corp", "year", "month"], header
    )


def write_month_files(scores: DataFrame, path: str) -> None:
    """Overwrite each ``slug`` and ``time`` partition in ``scores``, with a header. No other file is read or changed."""
    repartitioned_df = _repartition_by_folder(scores, "slug").withColumn(
        "time", F.concat("year", "month")
    )
    sorted_df = repartitioned_df.sortWithinPartitions("slug", "time", "corp")
    write_files(sorted_df, path, ["slug", "time"], _SCORE_FIELDS, header=True)


def append_score_files(scores: DataFrame, path: str) -> None:
    """Append a file with a header to each ``slug`` partition. Not idempotent: a rerun appends duplicate rows."""
    writer = _create_writer(
        _repartition_by_folder(scores, "slug").select("slug", *_SCORE_FIELDS), path
    )
    writer.mode("append").partitionBy("slug").csv(path, header=True)


def _create_writer(df: DataFrame, path: str) -> DataFrameWriter:
    writer = df.write.options(**_WRITE_OPTIONS)
    return (
        writer.options(**_LOCAL_WRITE_OPTIONS)
        if filesystem.is_local(df.sparkSession, path)
        else writer
    )


def _repartition_by_folder(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition so that each of many small directories is written by one task, without coalescing to one writer."""
    # Use a hash of the column: after a join on the same key, Spark would skip the shuffle and coalesce the join's tasks.
    return df.repartition(
        _get_write_partition_count(df, [partition_col]), F.xxhash64(partition_col)
    )


def _get_write_partition_count(df: DataFrame, partition_cols: Sequence[str]) -> int:
    """Return the smallest multiple of the shuffle partition count averaging at most ``_FOLDERS_PER_TASK`` per task."""
    num_tasks = get_shuffle_partitions(df.sparkSession)
    num_directories = df.select(*partition_cols).distinct().count()
    return num_tasks * max(
        math.ceil(num_directories / (num_tasks * _FOLDERS_PER_TASK)), 1
    )
