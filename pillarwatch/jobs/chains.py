"""Resumable end-to-end pipelines from stored search result pages to published scores.

Each run stores its stages in its own directory under ``<output>/runs``. Restarting a run skips
its completed stages; a new ``attempt`` name reruns all of them.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.periods import MonthRange
from pillarwatch.jobs import ingest, preprocess, scoring
from pillarwatch.jobs.progress import ProgressTracker
from pillarwatch.operators.companies import filter_by_companies
from pillarwatch.operators.scores import select_companies
from pillarwatch.operators.sentiment import train
from pillarwatch.schemas import ARTICLE_FIELDS
from pillarwatch.sources.models import ModelStore


def refresh_month(
    pages: DataFrame,
    dictionary: DataFrame,
    terms: DataFrame,
    companies: DataFrame,
    run_date: date,
    models: ModelStore,
    model_name: str,
    output: str,
    attempt: str = "1",
) -> DataFrame:
    """Ingest, preprocess and score the month before ``run_date`` for the active companies."""
    spark = pages.sparkSession
    month = MonthRange.before(run_date)
    run_dir = f"{output}/runs/{month.first}-{attempt}"

    def ingest_articles() -> None:
        ingest.ingest_month(pages, companies, run_date, f"{run_dir}/raw")

    def extract_nouns() -> None:
        raw = ingest.ingested_articles_table(spark, f"{run_dir}/raw").read()
        preprocess.preprocess_articles(raw, dictionary, f"{run_dir}/nouns")

    def score() -> None:
        nouns = preprocess.preprocessed_articles_table(spark, f"{run_dir}/nouns").read()
        # The published files cannot distinguish empty strings from nulls; normalize to match before scoring.
        normalized = nouns.withColumns(
            {name: F.nullif(name, F.lit("")) for name in ARTICLE_FIELDS}
        )
        scoring.score_month(
            normalized, terms, companies, run_date, models, model_name, output
        )

    progress = ProgressTracker(spark, f"{run_dir}/finished")
    progress.run("ingest", ingest_articles)
    progress.run("preprocess", extract_nouns)
    progress.run("score", score)
    return filter_by_companies(
        scoring.published_scores(spark, output, month), select_companies(companies)
    )


def rebuild_history(
    pages: DataFrame,
    dictionary: DataFrame,
    labelled: DataFrame,
    terms: DataFrame,
    companies: DataFrame,
    months: MonthRange,
    models: ModelStore,
    model_name: str,
    output: str,
    attempt: str = "1",
) -> DataFrame:
    """Ingest, preprocess, train and score a range of months for all registered companies."""
    spark = pages.sparkSession
    run_dir = f"{output}/runs/{months.first}-{months.last}-{attempt}"

    def extract_nouns() -> None:
        raw = ingest.ingested_articles_table(spark, f"{run_dir}/raw").read()
        preprocess.preprocess_articles(raw, dictionary, f"{run_dir}/nouns")

    def score() -> None:
        nouns = preprocess.preprocessed_articles_table(spark, f"{run_dir}/nouns").read()
        scores = scoring.history_scores(
            nouns, terms, companies, months, models.load(model_name)
        )
        scoring.replace_range(scores, months, output)

    progress = ProgressTracker(spark, f"{run_dir}/finished")
    progress.run(
        "ingest", lambda: ingest.ingest_history(pages, months, f"{run_dir}/raw")
    )
    progress.run("preprocess", extract_nouns)
    progress.run("train", lambda: models.save(model_name, train(labelled)))
    progress.run("score", score)
    return scoring.published_scores(spark, output, months)
