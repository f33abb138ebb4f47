"""Predefined queries that replay a stored table as a stream and return the resulting sink table."""

from pyspark.sql import DataFrame, SparkSession

from pillarwatch.jobs.cells import mirrored_cells
from pillarwatch.plans.standard import MODEL_NAME, create_trained_model_store
from pillarwatch.sources.scratch import new_scratch_path
from pillarwatch.sources.tables import Tables
from pillarwatch.streaming import articles, scores
from pillarwatch.streaming.arrivals import replay_as_stream


def stream_monthly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counters for each company-month, including late-arriving articles."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "stream")
    stream_df = replay_as_stream(tables, "noun_articles", "arrived_at")
    model_store = create_trained_model_store(tables)
    scores.start_monthly_scores(
        stream_df, tables["esg_terms"], model_store, MODEL_NAME, output_path
    ).awaitTermination()
    return scores.monthly_scores(spark, output_path).read()


def stream_running_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return running yearly counters computed with the frozen model."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "stream")
    stream_df = replay_as_stream(tables, "noun_articles", "arrived_at")
    model_store = create_trained_model_store(tables)
    scores.start_running_scores(
        stream_df, tables["esg_terms"], model_store, MODEL_NAME, output_path
    ).awaitTermination()
    return scores.running_scores(spark, output_path).read()


def stream_negative_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the negative news alerts raised for active companies."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "stream")
    stream_df = replay_as_stream(tables, "noun_articles", "arrived_at")
    model_store = create_trained_model_store(tables)
    terms = tables["esg_terms"]
    companies = tables["companies"]
    scores.start_negative_alerts(
        stream_df, terms, companies, model_store, MODEL_NAME, output_path
    ).awaitTermination()
    return scores.get_alert_log(spark, output_path).read()


def stream_score_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the score log mirrored as key-value cells."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "stream")
    stream_df = replay_as_stream(tables, "score_history", "written_at")
    scores.start_score_cells(
        stream_df, tables["companies"], output_path
    ).awaitTermination()
    return mirrored_cells(spark, output_path).read()


def stream_page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest pages in fetch order and return their articles, deduplicated per company-month."""
    output_path = new_scratch_path(spark, "stream")
    stream_df = replay_as_stream(Tables(spark, folder), "search_pages", "fetched_at")
    articles.start_page_ingest(stream_df, output_path).awaitTermination()
    return articles.read_page_articles(spark, output_path)


def stream_preprocess_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw summaries deduplicated per company and month, with their extracted nouns."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "stream")
    stream_df = replay_as_stream(tables, "raw_articles", "arrived_at")
    articles.start_preprocessing(
        stream_df, tables["noun_dictionary"], output_path
    ).awaitTermination()
    return articles.noun_articles(spark, output_path).read().drop("fingerprint")


def stream_crawl_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly crawl metrics for blocked requests and malformed items."""
    output_path = new_scratch_path(spark, "stream")
    stream_df = replay_as_stream(Tables(spark, folder), "search_pages", "fetched_at")
    articles.start_crawl_health(stream_df, output_path).awaitTermination()
    return articles.get_crawl_health_table(spark, output_path).read()
