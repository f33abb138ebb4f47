"""Extract each company's deduplicated articles from stored search result pages.

Both jobs write ``<output>/articles``, a table for the downstream job, and ``<output>/files``, one
directory per company of CSV files with a header.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pillarwatch.functions.markup import PageLayout
from pillarwatch.functions.periods import MonthRange
from pillarwatch.operators.companies import filter_by_companies
from pillarwatch.operators.joins import join_lookup
from pillarwatch.operators.pages import (
    collect_articles,
    filter_pages_by_months,
    parse_pages,
)
from pillarwatch.operators.scores import select_companies
from pillarwatch.schemas import ARTICLE_COLUMNS_DDL
from pillarwatch.sources import filesystem
from pillarwatch.sources.csv_files import write_article_files
from pillarwatch.sources.scratch import freeing_scratch, materialize
from pillarwatch.sources.stored import StoredTable

_SCHEMA = f"page_id bigint, item_no int, corp string, {ARTICLE_COLUMNS_DDL}"


def ingested_articles_table(
    spark: SparkSession, output: str, schema: str = _SCHEMA
) -> StoredTable:
    """Return the table of articles written by the last ingest into ``output``."""
    return StoredTable(spark, f"{output}/articles", schema)


@freeing_scratch()
def ingest_history(
    pages: DataFrame, months: MonthRange, output: str, layout: PageLayout = PageLayout()
) -> DataFrame:
    """Ingest a range of months for every searched company, keeping the first occurrence of each summary."""
    # A rerun must also clear the existing files of companies that now have no articles.
    is_rerun = filesystem.exists(pages.sparkSession, f"{output}/files")
    searched_companies = pages.select("corp").distinct() if is_rerun else None
    return _publish_articles(
        _extract_articles(pages, months, layout), searched_companies, output
    )


@freeing_scratch()
def ingest_month(
    pages: DataFrame,
    companies: DataFrame,
    run_date: date,
    output: str,
    layout: PageLayout = PageLayout(),
) -> DataFrame:
    """Ingest the month before ``run_date`` for the active companies, independently of other months."""
    active = select_companies(companies).select("corp", "slug")
    articles = _extract_articles(
        filter_by_companies(pages, active), MonthRange.before(run_date), layout
    )
    return _publish_articles(join_lookup(articles, active, ["corp"]), active, output)


def _extract_articles(
    pages: DataFrame, months: MonthRange, layout: PageLayout
) -> DataFrame:
    parsed = materialize(parse_pages(filter_pages_by_months(pages, months), layout))
    return collect_articles(parsed, scope=["corp"])


def _publish_articles(
    articles: DataFrame, companies: DataFrame | None, output: str
) -> DataFrame:
    table = ingested_articles_table(
        articles.sparkSession, output, articles.schema.toDDL()
    )
    stored = table.replace(articles)
    sort_columns = ["time", "page_id", "item_no"]
    write_article_files(
        stored, f"{output}/files", sort_columns, header=True, companies=companies
    )
    return stored
