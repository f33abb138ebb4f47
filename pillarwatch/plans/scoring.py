"""Predefined queries that classify news articles and count their ESG terms."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarwatch.analytics.history import find_score_gaps
from pillarwatch.jobs import (
    catch_up,
    cells,
    chains,
    delivered_scores,
    published,
    results,
    scoring,
)
from pillarwatch.operators.cleaning import tokenized, with_summary
from pillarwatch.operators.features import tfidf_rows, with_buckets
from pillarwatch.operators.lexicon import Lexicon
from pillarwatch.operators.records import parse_label_records
from pillarwatch.operators.scores import (
    SCORE_KEY,
    select_companies,
    with_numeric_months,
)
from pillarwatch.operators.sentiment import PER_COMPANY, train
from pillarwatch.plans.standard import (
    FIRST_RUN,
    HISTORY,
    LAST_RUN,
    MODEL_NAME,
    REPORT_YEAR,
    RUN_DATE,
    create_empty_model_store,
    create_trained_model_store,
)
from pillarwatch.schemas import COUNTERS
from pillarwatch.sources.scratch import materialize, new_scratch_path
from pillarwatch.sources.tables import Tables


def _load_scoring_inputs(tables: Tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the inputs shared by all scoring jobs: articles, terms and companies."""
    return tables["noun_articles"], tables["esg_terms"], tables["companies"]


def esg_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the six counters for every company and historical month, without publishing them."""
    tables = Tables(spark, folder)
    scores_df = scoring.history_scores(
        *_load_scoring_inputs(tables), HISTORY, train(tables["labelled_articles"])
    )
    return scores_df.select(*SCORE_KEY, "articles", *COUNTERS)


def backfill_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train a model, classify all articles, and publish every company's historical counters."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "backfill")
    labelled_df = tables["labelled_articles"]
    model_store = create_empty_model_store(tables)
    scores_df = scoring.backfill(
        labelled_df,
        *_load_scoring_inputs(tables),
        HISTORY,
        model_store,
        MODEL_NAME,
        output_path
    )
    return scores_df.select(*SCORE_KEY, *COUNTERS)


def company_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill active companies that have gaps in their history, and return the current scores."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "backfill")
    articles_df, terms_df, companies_df = _load_scoring_inputs(tables)
    existing_df = with_numeric_months(
        scoring.bootstrap_from_score_log(
            tables["score_history"], companies_df, output_path
        )
    )
    gaps_df = find_score_gaps(existing_df, select_companies(companies_df), HISTORY)
    inputs = (
        tables["labelled_articles"],
        articles_df,
        terms_df,
        materialize(companies_df.join(gaps_df, "corp", "left_semi")),
    )
    backfilled_df = with_numeric_months(
        scoring.backfill(
            *inputs, HISTORY, create_empty_model_store(tables), MODEL_NAME, output_path
        )
    )
    backfill_flags_df = backfilled_df.select(
        *SCORE_KEY, F.lit(True).alias("backfilled")
    )
    return (
        results.read_results(spark, output_path)
        .join(backfill_flags_df, list(SCORE_KEY), "left")
        .fillna({"backfilled": False})
    )


def results_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly scores and graded yearly totals after a backfill and a monthly run write to one folder."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "results")
    model_store = create_empty_model_store(tables)
    scoring.backfill(
        tables["labelled_articles"],
        *_load_scoring_inputs(tables),
        HISTORY,
        model_store,
        MODEL_NAME,
        output_path
    )
    scoring.score_month(
        *_load_scoring_inputs(tables), RUN_DATE, model_store, MODEL_NAME, output_path
    )
    return results.report_results(
        results.read_results(spark, output_path), tables["agency_grades"]
    )


def delivered_files_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score each company-month in the delivered article files with a model trained on the delivered labels."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "delivered")
    records_df, *lookup_dfs = (
        tables[name]
        for name in ("csv_records", "noun_dictionary", "esg_terms", "companies")
    )
    inputs = parse_label_records(records_df), records_df, *lookup_dfs
    scores_df = delivered_scores.score_deliveries(
        *inputs, create_empty_model_store(tables), MODEL_NAME, output_path
    )
    return scores_df.select(
        "corp", "slug", F.concat("year", "month").alias("time"), "articles", *COUNTERS
    )


def monthly_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the active companies' counters for the month before the run date."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "monthly")
    scores_df = scoring.score_month(
        *_load_scoring_inputs(tables),
        RUN_DATE,
        create_trained_model_store(tables),
        MODEL_NAME,
        output_path
    )
    return scores_df.drop("articles")


def year_pillar_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-pillar scores using only the report year's articles."""
    tables = Tables(spark, folder)
    return scoring.compute_year_scores(
        *_load_scoring_inputs(tables), REPORT_YEAR, train(tables["labelled_articles"])
    )


def classify_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each article and store both class scores and the prediction for later aggregation."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "classified")
    articles_df = tables["noun_articles"]
    model_store = create_trained_model_store(tables)
    return scoring.classify_and_store(
        articles_df, model_store, MODEL_NAME, output_path
    ).drop("summary")


def tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hashed TF-IDF features for all articles, with IDF fitted per company."""
    tokenized_df = tokenized(
        with_summary(Tables(spark, folder)["noun_articles"]), "article_id", "corp"
    )
    features_df = tfidf_rows(materialize(with_buckets(tokenized_df)), PER_COMPANY)
    return features_df.select("article_id", "bucket", "tf", "idf", "weight")


def lexicon_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Count each article's tokens and its lexicon hits per pillar."""
    tables = Tables(spark, folder)
    hits_df = Lexicon(tables["esg_terms"]).with_hits(
        tokenized(tables["noun_articles"], "article_id")
    )
    return hits_df.withColumn("tokens", F.size("tokens").cast("bigint"))


def scheduled_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute scores for every monthly run, using only the articles that arrived by its start time."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "runs")
    return catch_up.catch_up(
        *_load_scoring_inputs(tables),
        FIRST_RUN,
        LAST_RUN,
        create_trained_model_store(tables),
        MODEL_NAME,
        output_path
    )


def late_article_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Execute the monthly runs, then restate the company-months affected by late-arriving articles."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "runs")
    job_args = (
        *_load_scoring_inputs(tables),
        FIRST_RUN,
        LAST_RUN,
        create_trained_model_store(tables),
        MODEL_NAME,
        output_path,
    )
    catch_up.catch_up(*job_args)
    return catch_up.restate_late_months(*job_args)


def monthly_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh one month's scores end to end from the stored search pages."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "refresh")
    inputs = [
        tables[name]
        for name in ("search_pages", "noun_dictionary", "esg_terms", "companies")
    ]
    return chains.refresh_month(
        *inputs, RUN_DATE, create_trained_model_store(tables), MODEL_NAME, output_path
    ).drop("slug")


def history_rebuild_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the historical scores end to end from the stored search pages."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "rebuild")
    table_names = (
        "search_pages",
        "noun_dictionary",
        "labelled_articles",
        "esg_terms",
        "companies",
    )
    inputs = [tables[name] for name in table_names]
    return chains.rebuild_history(
        *inputs, HISTORY, create_empty_model_store(tables), MODEL_NAME, output_path
    ).drop("slug")


def score_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the 2015 environmental counters as key-value cells."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "cells")
    model_store = create_trained_model_store(tables)
    return cells.publish_score_cells(
        *_load_scoring_inputs(tables),
        2015,
        ["EG", "EB"],
        model_store,
        MODEL_NAME,
        output_path
    )


def score_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a monthly run into the current scores, and return each row with its merge action."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "current")
    articles_df, terms_df, companies_df = _load_scoring_inputs(tables)
    model = train(tables["labelled_articles"])
    published.store_current_scores(tables["score_history"], output_path)
    monthly_scores_df = scoring.compute_month_scores(
        articles_df, terms_df, select_companies(companies_df), RUN_DATE, model
    )
    return published.merge_scores(monthly_scores_df, output_path)
