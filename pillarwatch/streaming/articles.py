"""Streaming jobs that turn pages and raw articles into deduplicated article tables and crawl metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pillarwatch.functions.markup import PageLayout, extract_page_items
from pillarwatch.functions.periods import search_window_month_key, utc_hour
from pillarwatch.functions.text import fingerprint, join_tokens
from pillarwatch.operators.cleaning import deduplicate_articles
from pillarwatch.operators.nouns import NounDictionary
from pillarwatch.operators.pages import collect_articles, is_incomplete, parse_pages
from pillarwatch.operators.scores import sum_columns
from pillarwatch.operators.sentiment import PER_COMPANY_MONTH
from pillarwatch.schemas import ARTICLE_COLUMNS_DDL
from pillarwatch.sources.scratch import checkpoint
from pillarwatch.sources.stored import KeyedTable, StoredTable
from pillarwatch.streaming.arrivals import start_stream
from pillarwatch.streaming.increments import (
    build_month_predicate,
    get_month_log,
    build_company_month_filter,
)

_ARTICLE_KEY = ["time", "corp", "summary"]
_HEALTH_COUNTS = ("pages", "unanswered", "itemless", "found", "incomplete")


def _get_page_articles_table(spark: SparkSession, output: str) -> KeyedTable:
    schema = f"page_id bigint, item_no int, corp string, {ARTICLE_COLUMNS_DDL}"
    return KeyedTable(spark, f"{output}/articles", schema, _ARTICLE_KEY)


def read_page_articles(spark: SparkSession, output: str) -> DataFrame:
    """Read the current articles from :func:`start_page_ingest`, excluding tombstones (null ``page_id``)."""
    return _get_page_articles_table(spark, output).read().where("page_id IS NOT NULL")


def start_page_ingest(
    pages: DataFrame,
    output: str,
    layout: PageLayout = PageLayout(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain deduplicated articles per company-month from pages that may arrive out of order.

    Pages are parsed once, on arrival. Each batch recomputes the affected company-months from the parsed
    pages and upserts the changes, including tombstones for articles excluded by a late end-of-results page.
    """
    spark = pages.sparkSession
    parsed_df = parse_pages(pages, layout)
    pages_table = get_month_log(
        spark, f"{output}/parsed_pages", parsed_df.schema.toDDL()
    )
    articles_table = _get_page_articles_table(spark, output)

    def upsert_articles(batch_df: DataFrame, commit_name: str) -> None:
        filter_affected = build_company_month_filter(
            pages_table.append(batch_df, commit_name)
        )
        source = F.struct("page_id", "item_no")
        existing_df = filter_affected(read_page_articles(spark, output)).select(
            *_ARTICLE_KEY, source.alias("before")
        )
        joined_df = collect_articles(
            filter_affected(pages_table.read()), PER_COMPANY_MONTH
        ).join(existing_df, _ARTICLE_KEY, "full")
        articles_table.upsert(
            joined_df.where(~source.eqNullSafe(F.col("before"))), commit_name
        )

    return start_stream(parsed_df, upsert_articles, output, interval)


def noun_articles(spark: SparkSession, output: str) -> StoredTable:
    """Return the table that :func:`start_preprocessing` appends to."""
    schema = "corp string, time string, summary string, article_id bigint, nouns string, fingerprint binary"
    return get_month_log(spark, f"{output}/articles", schema)


def start_preprocessing(
    articles: DataFrame, dictionary: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate summaries per company-month and append the new ones with their extracted nouns.

    Deduplication uses the fingerprints in the output table. Without a watermark, a state store
    would grow without bound, and it would send all duplicates of a summary through a single task.
    """
    noun_dictionary = NounDictionary(dictionary)
    table = noun_articles(articles.sparkSession, output)

    def append_new_articles(batch_df: DataFrame, commit_name: str) -> None:
        deduped_df = deduplicate_articles(batch_df, PER_COMPANY_MONTH, ["article_id"])
        fingerprinted_df = deduped_df.withColumn(
            "fingerprint", fingerprint(*_ARTICLE_KEY)
        )
        new_df = fingerprinted_df.join(
            table.read().where(build_month_predicate(batch_df)),
            "fingerprint",
            "left_anti",
        )
        nouns_df = noun_dictionary.with_nouns(new_df, "summary").withColumn(
            "nouns", join_tokens("nouns")
        )
        table.append(nouns_df, commit_name)

    valid_df = articles.select("article_id", *_ARTICLE_KEY).dropna(
        subset=["time", "summary"]
    )
    return start_stream(valid_df, append_new_articles, output, interval)


def get_crawl_health_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by :func:`start_crawl_health`."""
    schema = "hour_start timestamp, " + ", ".join(
        f"{name} bigint" for name in _HEALTH_COUNTS
    )
    return KeyedTable(spark, f"{output}/hours", schema, ["hour_start"])


def start_crawl_health(
    pages: DataFrame,
    output: str,
    layout: PageLayout = PageLayout(),
    interval: str | None = None,
) -> StreamingQuery:
    """Count pages with no response, pages with no items, and incomplete items per UTC hour.

    A rise in the first two means the site is blocking the crawler; a rise in the last means its layout
    has changed. Redelivered pages are deduplicated within and across batches.
    """
    spark = pages.sparkSession
    metrics_df = _compute_page_metrics(pages, layout)
    pages_table = get_month_log(spark, f"{output}/pages", metrics_df.schema.toDDL())
    health_table = get_crawl_health_table(spark, output)

    def upsert_hourly_metrics(batch_df: DataFrame, commit_name: str) -> None:
        deduped_df = checkpoint(batch_df.distinct())
        new_df = deduped_df.join(
            pages_table.read().where(build_month_predicate(deduped_df)),
            "page_id",
            "left_anti",
        )
        added_df = pages_table.append(new_df, commit_name).select(health_table.columns)
        existing_df = health_table.read().join(
            added_df.select("hour_start").distinct(), "hour_start", "left_semi"
        )
        health_table.upsert(
            added_df.unionByName(existing_df)
            .groupBy("hour_start")
            .agg(*sum_columns(*_HEALTH_COUNTS)),
            commit_name,
        )

    return start_stream(metrics_df, upsert_hourly_metrics, output, interval)


def _compute_page_metrics(pages: DataFrame, layout: PageLayout) -> DataFrame:
    """Compute each page's contribution to the hourly counts."""
    has_response = F.col("answered")
    item_count = F.size("items")
    metrics = (
        F.lit(1),
        ~has_response,
        has_response & (item_count == 0),
        item_count,
        F.size(F.filter("items", is_incomplete)),
    )
    parsed_df = pages.withColumns(
        {
            "answered": F.col("html").isNotNull(),
            "items": extract_page_items("html", layout),
        }
    )
    return parsed_df.select(
        "page_id",
        search_window_month_key("ds").alias("time"),
        utc_hour("fetched_at").alias("hour_start"),
        *(
            metric.cast("bigint").alias(name)
            for name, metric in zip(_HEALTH_COUNTS, metrics)
        ),
    )
