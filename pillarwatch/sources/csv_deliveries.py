"""Readers for incoming CSV files whose schema varies by file, or whose malformed records must be quarantined.

Files are split into records using CSV quoting rules, and each record is parsed with its own file's header.
A record with an unclosed quote ends at the line break, so later records are unaffected. Directories are
scanned recursively. A task loads one whole file at a time, so each file must fit in task memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pillarwatch.functions.csv_fields import split_file, split_record
from pillarwatch.operators.companies import fill_corp_from_slug
from pillarwatch.operators.joins import join_lookup
from pillarwatch.operators.records import malformed_reason
from pillarwatch.schemas import ARTICLE_FIELDS, COUNTERS, NOUN_PREFIX, RAW_PREFIX
from pillarwatch.sources.csv_files import percent_decode

_SCORE_TYPES = {
    "row_id": "bigint",
    "corp": "string",
    "year": "int",
    "month": "int",
} | dict.fromkeys(COUNTERS, "bigint")
_MONTH_AND_COUNTERS = ["year", "month", *COUNTERS]
_RECORD_BITS = 32


def read_article_records(spark: SparkSession, path: str) -> DataFrame:
    """Read article files as rows of the ``csv_records`` table.

    ``raw_<company>.csv`` contains raw summaries with a header, ``pre_<slug>.csv`` contains nouns with a
    header, and any other file contains nouns without a header.
    """
    file_name = F.col("file_name")
    records = _records(spark, path).where(
        ~(file_name.startswith(NOUN_PREFIX) & (F.col("record_no") == 1))
    )
    layout = F.when(file_name.startswith(RAW_PREFIX), "raw").otherwise("nouns")
    return records.select(
        "record_id", layout.alias("layout"), "file_name", "record_no", "record_text"
    )


def read_label_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read label sheets, returning each record's five fields or its rejection ``reason``.

    The ``summary`` and ``label`` columns are required, in any order. Missing optional columns are null.
    """
    records = (
        _records(spark, path)
        .where("record_no > 1")
        .withColumn("reason", _get_rejection_reason(["summary", "label"]))
    )
    is_valid = F.col("reason").isNull()
    return records.withColumns(
        {
            name: F.when(is_valid, _get_field(name))
            for name in (*ARTICLE_FIELDS, "label")
        }
    )


def read_labelled_files(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled articles using :func:`read_label_sheets`. A malformed record fails the job."""
    return _fail_on_malformed_records(read_label_sheets(spark, path)).select(
        *ARTICLE_FIELDS, "label"
    )


def read_score_files(
    spark: SparkSession, path: str, companies: DataFrame | None = None
) -> DataFrame:
    """Read score files of any layout as ``corp, year, month`` and the counters. A malformed record fails the job.

    A file may have a header, with or without ``corp``, or be a headerless series whose records may start
    with a company or an index. A missing company is resolved from ``<slug>_res.csv`` or ``slug=<slug>`` in
    the path, using the slug's unique match in ``companies`` and falling back to the slug itself. Numeric
    fields are cast, so month ``03`` equals 3. ``written`` orders the records by file modification time and
    position. The ``row_id`` column is included if any file has one.
    """
    header = F.col("header")
    records = _records(spark, path)
    has_header = F.array_contains(header, "year")
    partition_slug = F.nullif(
        percent_decode(F.regexp_extract("path", r".*/slug=([^/]+)/", 1)), F.lit("")
    )
    first_col = F.when(
        partition_slug.isNull() & F.get(header, 0).rlike(r"\A[0-9]+\z"), "index"
    ).otherwise("corp")
    default_cols = F.lit(_MONTH_AND_COUNTERS)
    col_names = F.when(has_header, header).when(
        F.size(header) > F.size(default_cols), F.array_prepend(default_cols, first_col)
    )
    data_records = records.where(
        ~F.coalesce(has_header & (F.col("fields") == header), F.lit(False))
    )
    validated_df = data_records.withColumn(
        "header", col_names.otherwise(default_cols)
    ).withColumn("reason", _get_rejection_reason(_MONTH_AND_COUNTERS))

    scores = _fail_on_malformed_records(validated_df).select(
        *(
            _get_field(name).try_cast(data_type).alias(name)
            for name, data_type in _SCORE_TYPES.items()
        ),
        F.coalesce(
            partition_slug,
            F.regexp_substr("path", F.lit(r"[^/]+(?=_res\.csv(?:/|\z))")),
        ).alias("slug"),
        F.struct("modified", "path", "record_no").alias("written"),
    )
    if companies is not None:
        scores = fill_corp_from_slug(scores, companies)
    if records.where(F.array_contains(header, "row_id")).isEmpty():
        scores = scores.drop("row_id")
    return scores.withColumn("corp", F.coalesce("corp", "slug")).drop("slug")


def read_rating_files(spark: SparkSession, path: str, after: int = 0) -> DataFrame:
    """Read rating files as ``rating_writes`` rows, taking the first three fields as user, item and rating.

    Each file's header is skipped. Write IDs are greater than ``after`` and ordered by file path, then
    record position. A malformed record fails the job.
    """
    records = _records(spark, path).where("record_no > 1")
    files = (
        records.select("path")
        .distinct()
        .withColumn("file", F.row_number().over(Window.orderBy("path")) - 1)
    )
    validated_df = join_lookup(records, files, ["path"]).withColumn(
        "reason", _get_rejection_reason([])
    )
    write_id = (
        after
        + F.shiftleft(F.col("file").cast("bigint"), _RECORD_BITS)
        + F.col("record_no")
    )
    value_cols = (
        F.get("fields", index).alias(name)
        for index, name in enumerate(("user_id", "item_id", "rating"))
    )
    return _fail_on_malformed_records(validated_df).select(
        write_id.alias("write_id"), *value_cols
    )


def _records(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-blank record with its parsed ``fields`` and its file's first record as ``header``."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        percent_decode("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified"),
        split_file("value").alias("records"),
    )
    explode_expr = F.posexplode_outer("records").alias("place", "record_text")
    records = (
        files.withColumn("header", split_record(F.get("records", 0)))
        .select("*", explode_expr)
        .drop("records")
    )
    derived_cols = {
        "record_id": F.xxhash64("path", "place"),
        "file_name": F.substring_index("path", "/", -1),
        "record_no": F.col("place") + 1,
        "fields": split_record("record_text"),
    }
    return records.where("place IS NOT NULL").withColumns(derived_cols).drop("place")


def _get_field(name: str) -> Column:
    return F.get("fields", (F.array_position("header", name) - 1).cast("int"))


def _get_rejection_reason(required_cols: Sequence[str]) -> Column:
    reason = malformed_reason(F.size("header"))
    for name in required_cols:
        reason = reason.when(
            ~F.coalesce(F.array_contains("header", name), F.lit(False)),
            f"no column {name}",
        )
    return reason


def _fail_on_malformed_records(records: DataFrame) -> DataFrame:
    error_message = F.format_string("%s, record %d: %s", "path", "record_no", "reason")
    return records.where(
        F.assert_true(F.col("reason").isNull(), error_message).isNull()
    )
