"""Parse raw CSV records into typed rows. Records arrive one per row, in one of six layouts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.csv_fields import split_record
from pillarwatch.schemas import ARTICLE_FIELDS, COUNTERS

ARTICLE_LAYOUTS = ("raw", "nouns")
SCORE_LAYOUTS = ("monthly", "draft", "history")
_HEADERLESS_LAYOUTS = ("nouns", "history")


def is_header() -> Column:
    """Return a condition that is true for a file's header. A header repeated mid-file is treated as data."""
    return (F.col("record_no") == 1) & ~F.col("layout").isin(*_HEADERLESS_LAYOUTS)


def parse_article_records(records: DataFrame) -> DataFrame:
    """Parse ``raw`` and ``nouns`` records, adding the company, article fields and ``status``.

    The status is ``malformed`` (all fields null, with a ``reason``), ``incomplete`` or ``ok``.
    """
    parsed = _with_fields(records, ARTICLE_LAYOUTS, ARTICLE_FIELDS)
    file_stem = F.regexp_replace("file_name", r"\.csv\z", "")
    corp = F.when(
        F.col("layout") == "raw", F.regexp_replace(file_stem, r"\Araw_", "")
    ).otherwise(file_stem)
    status = (
        F.when(F.col("reason").isNotNull(), "malformed")
        .when(F.exists("fields", F.isnull), "incomplete")
        .otherwise("ok")
    )
    return parsed.withColumns({"corp": corp, "status": status}).drop("fields")


def parse_label_records(records: DataFrame) -> DataFrame:
    """Parse hand-labelled records into five fields. Malformed records get null fields and a ``reason``."""
    return _with_fields(records, ("labels",), (*ARTICLE_FIELDS, "label")).drop("fields")


def parse_score_records(records: DataFrame) -> DataFrame:
    """Parse score records into a ``slug`` and typed values. ``reason`` is null for valid records.

    All three layouts end with year, month and the counters. All but ``draft`` have one leading field.
    """
    offset = F.when(F.col("layout") == "draft", 0).otherwise(1)
    year, month, *counters = (
        F.get("fields", offset + i) for i in range(2 + len(COUNTERS))
    )
    reason = (
        malformed_reason(offset + 2 + len(COUNTERS))
        .when(_fails_pattern(year, "[0-9]{4}"), "bad year")
        .when(_fails_pattern(month, "0?[1-9]|1[0-2]"), "bad month")
        .when(
            F.exists(
                F.array(*counters), lambda value: _fails_pattern(value, "[0-9]{1,18}")
            ),
            "bad counter",
        )
    )
    typed_cols = {
        "reason": reason,
        "slug": F.regexp_replace("file_name", r"_res\.csv\z", ""),
        "year": year.try_cast("int"),
        "month": month.try_cast("int"),
        **{name: value.try_cast("bigint") for name, value in zip(COUNTERS, counters)},
    }
    return _keep_text_if_invalid(
        _split_records(records, SCORE_LAYOUTS).withColumns(typed_cols)
    ).drop("fields")


def _split_records(records: DataFrame, layouts: tuple[str, ...]) -> DataFrame:
    data_records = records.where(F.col("layout").isin(*layouts) & ~is_header())
    return data_records.withColumn("fields", split_record("record_text"))


def _with_fields(
    records: DataFrame, layouts: tuple[str, ...], field_names: tuple[str, ...]
) -> DataFrame:
    validated = _split_records(records, layouts).withColumn(
        "reason", malformed_reason(F.lit(len(field_names)))
    )
    is_valid = F.col("reason").isNull()
    fields = {
        name: F.when(is_valid, F.get("fields", index))
        for index, name in enumerate(field_names)
    }
    return _keep_text_if_invalid(validated.withColumns(fields))


def _keep_text_if_invalid(parsed: DataFrame) -> DataFrame:
    """Null out ``record_text`` for valid records, halving their size. Only quarantined records need it."""
    return parsed.withColumn(
        "record_text", F.when(F.col("reason").isNotNull(), F.col("record_text"))
    )


def malformed_reason(expected_field_count: Column) -> Column:
    """Return the parse error for a record's ``fields``, or null if the record is well-formed."""
    quote_error = F.when(F.col("fields").isNull(), "misplaced quote")
    return quote_error.when(
        F.size("fields") != expected_field_count, "wrong number of fields"
    )


def _fails_pattern(value: Column, pattern: str) -> Column:
    return value.isNull() | ~value.rlike(rf"\A(?:{pattern})\z")
