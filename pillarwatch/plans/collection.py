"""Predefined queries for article ingestion and noun extraction."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarwatch.jobs import deliveries, ingest, preprocess
from pillarwatch.learning.morphology import analyse_summaries
from pillarwatch.operators import pages
from pillarwatch.operators.nouns import NounDictionary
from pillarwatch.operators.scores import select_companies
from pillarwatch.plans.standard import HISTORY, RUN_DATE
from pillarwatch.schemas import ARTICLE_FIELDS
from pillarwatch.sources.scratch import new_scratch_path
from pillarwatch.sources.tables import Tables

SEARCH_ENDPOINT = "https://search.example/news"
PAGES_PER_SEARCH = 3


def search_request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """List the search requests needed to backfill the active companies."""
    active_companies_df = select_companies(Tables(spark, folder)["companies"])
    return pages.plan_requests(
        active_companies_df, HISTORY, PAGES_PER_SEARCH, SEARCH_ENDPOINT
    )


def missing_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first-page request of each unanswered backfill search for the active companies."""
    tables = Tables(spark, folder)
    requests_df = pages.plan_requests(
        select_companies(tables["companies"]), HISTORY, 1, SEARCH_ENDPOINT
    )
    return pages.find_unanswered_searches(requests_df, tables.scan("search_pages"))


def result_page_items(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all items from the stored search pages, including incomplete ones."""
    return pages.extract_all_items(Tables(spark, folder)["search_pages"])


def crawl_resume_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Find where each stored search finished or was interrupted, and the next offset to fetch."""
    return pages.find_resume_points(Tables(spark, folder)["search_pages"])


def ingest_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest historical articles from the stored search pages, deduplicated per company."""
    pages_df = Tables(spark, folder)["search_pages"]
    return ingest.ingest_history(pages_df, HISTORY, new_scratch_path(spark, "ingest"))


def ingest_monthly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and deduplicate the active companies' articles for the month before the run date."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "ingest")
    return ingest.ingest_month(
        tables["search_pages"], tables["companies"], RUN_DATE, output_path
    ).select("page_id", "item_no", "corp", "slug", *ARTICLE_FIELDS)


def preprocess_articles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw articles with their summaries reduced to dictionary nouns."""
    tables = Tables(spark, folder)
    raw_df = tables["raw_articles"].drop("arrived_at")
    return preprocess.preprocess_articles(
        raw_df, tables["noun_dictionary"], new_scratch_path(spark, "nouns")
    )


def preprocess_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the noun-only training set from the hand-labelled CSV records."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "labels")
    return preprocess.preprocess_labels(
        tables["csv_records"], tables["noun_dictionary"], output_path
    )


def morphological_nouns(spark: SparkSession, folder: str) -> DataFrame:
    """Extract nouns from all raw articles, splitting compounds and detecting out-of-vocabulary nouns."""
    tables = Tables(spark, folder)
    dictionary = NounDictionary(tables["noun_dictionary"])
    return analyse_summaries(tables["raw_articles"].drop("arrived_at"), dictionary)


def article_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered article records as typed rows with a validation status."""
    records_df = Tables(spark, folder)["csv_records"]
    return deliveries.load_article_records(records_df, new_scratch_path(spark, "load"))


def score_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered score records from all three CSV layouts into one typed table."""
    records_df = Tables(spark, folder)["csv_records"]
    return deliveries.load_score_records(records_df, new_scratch_path(spark, "load"))


def article_archive_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archive after merging three batches: before, during and after the first monthly run's month."""
    raw_df = Tables(spark, folder)["raw_articles"]
    arrived_at = F.col("arrived_at")
    december = datetime(2021, 12, 1, tzinfo=UTC)
    january = datetime(2022, 1, 1, tzinfo=UTC)
    archive = deliveries.ArticleArchive(spark, new_scratch_path(spark, "archive"))
    archive.merge(raw_df.where(arrived_at < december), "history")
    archive.merge(
        raw_df.where((arrived_at >= december) & (arrived_at < january)), "2021-12"
    )
    archive.merge(raw_df.where(arrived_at >= january), "later")
    return archive.read()
