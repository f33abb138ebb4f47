"""Row filters for each job type. Only null counts as missing; an empty string is a valid value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.periods import MonthRange, is_month_key
from pillarwatch.functions.text import label_value, tokenize
from pillarwatch.operators.dedup import first_per_key
from pillarwatch.schemas import ARTICLE_FIELDS


def with_summary(articles: DataFrame) -> DataFrame:
    """Keep rows with a non-null summary. Used for training and backfills."""
    return articles.where(F.col("summary").isNotNull())


def is_complete() -> Column:
    """Return a condition that is true when all four article fields are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in ARTICLE_FIELDS))


def complete(articles: DataFrame) -> DataFrame:
    """Keep rows with no null article fields. Used for monthly runs and evaluation."""
    return articles.where(is_complete())


def filter_by_months(articles: DataFrame, months: MonthRange) -> DataFrame:
    """Keep rows whose ``time`` is a valid month key within ``months``."""
    return articles.where(
        F.col("time").between(months.first, months.last) & is_month_key("time")
    )


def of_year(articles: DataFrame, year: int) -> DataFrame:
    """Keep rows whose ``time`` starts with ``year``, even if the rest of the value is malformed."""
    return articles.where(F.col("time").startswith(f"{year:04d}"))


def dated(articles: DataFrame) -> DataFrame:
    """Keep rows with a valid ``time`` and add a ``year`` column."""
    year = F.substring("time", 1, 4).try_cast("int")
    return articles.where(is_month_key("time")).withColumn("year", year)


def select_training_rows(labelled: DataFrame) -> DataFrame:
    """Keep rows with a summary and a valid label, parsing the label to the integer 0 or 1."""
    parsed = with_summary(labelled).withColumn(
        "label", label_value(F.col("label").cast("string"))
    )
    return parsed.where(F.col("label").isNotNull())


def deduplicate_articles(
    articles: DataFrame, scope: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first article by ``order`` for each non-null summary within ``scope``, such as a company."""
    return first_per_key(with_summary(articles), [*scope, "summary"], order)


def tokenized(articles: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and the summary's ``tokens``. A null summary yields an empty array."""
    return articles.select(
        *keep_cols, tokenize(F.coalesce("summary", F.lit(""))).alias("tokens")
    )


def token_rows(articles: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each summary into one row per ``token`` occurrence, retaining ``keep_cols``."""
    return articles.select(*keep_cols, F.explode(tokenize("summary")).alias("token"))
