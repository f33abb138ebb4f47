"""Predefined queries that export a table in a published format and read it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarwatch.functions.periods import MonthRange
from pillarwatch.jobs import scoring
from pillarwatch.operators.cells import scores_to_cells
from pillarwatch.operators.cleaning import deduplicate_articles, tokenized, with_summary
from pillarwatch.operators.nouns import NounDictionary
from pillarwatch.operators.scores import (
    current_scores,
    select_companies,
    with_numeric_months,
    with_time,
    with_year_and_month,
)
from pillarwatch.operators.sentiment import classify_frozen, train
from pillarwatch.plans.standard import (
    MODEL_NAME,
    REPORT_YEAR,
    RUN_DATE,
    create_trained_model_store,
)
from pillarwatch.schemas import COUNTER_COLUMNS_DDL
from pillarwatch.sources import csv_files
from pillarwatch.sources.scratch import materialize, new_scratch_path
from pillarwatch.sources.stored import StoredTable
from pillarwatch.sources.tables import Tables


def _registered_company_scores(tables: Tables) -> DataFrame:
    scores_df = with_year_and_month(with_time(current_scores(tables["score_history"])))
    return scores_df.join(tables["companies"].select("corp", "slug"), "corp")


def csv_sink_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip each company's deduplicated raw articles through CSV files with a header."""
    articles_df = materialize(
        deduplicate_articles(
            Tables(spark, folder).scan("raw_articles"), ["corp"], ["article_id"]
        )
    )
    path = new_scratch_path(spark, "raw-files")
    csv_files.write_article_files(articles_df, path, ["article_id"], header=True)
    return csv_files.read_raw_files(spark, path)


def csv_sink_preprocessed(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip each company's noun-only articles through headerless CSV files."""
    tables = Tables(spark, folder)
    path = new_scratch_path(spark, "noun-files")
    articles_df = materialize(
        NounDictionary(tables["noun_dictionary"]).reduce_summaries(
            tables["raw_articles"]
        )
    )
    csv_files.write_article_files(articles_df, path, ["article_id"], header=False)
    return csv_files.read_article_files(spark, path, header=False)


def csv_sink_append(spark: SparkSession, folder: str) -> DataFrame:
    """Write current scores through the report year to CSV with a header, append the rest, and read them back."""
    scores_df = materialize(_registered_company_scores(Tables(spark, folder)))
    path = new_scratch_path(spark, "results")
    is_after_report_year = F.col("time") > MonthRange.of_year(REPORT_YEAR).last
    csv_files.append_score_files(scores_df.where(~is_after_report_year), path)
    csv_files.append_score_files(scores_df.where(is_after_report_year), path)
    return csv_files.read_published_files(spark, path, header=True)


def csv_sink_history(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip each company's full series of current scores through a headerless CSV file sorted by month."""
    path = new_scratch_path(spark, "series")
    csv_files.write_series_files(
        materialize(_registered_company_scores(Tables(spark, folder))),
        path,
        header=False,
    )
    return csv_files.read_published_files(spark, path, header=False)


def append_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Append a monthly run to the score log and return the log. Months already present are duplicated."""
    tables = Tables(spark, folder)
    score_log = StoredTable(
        spark,
        new_scratch_path(spark, "log"),
        f"corp string, year int, month int, {COUNTER_COLUMNS_DDL}",
    )
    score_log.append(tables["score_history"], "history")
    active_df = select_companies(tables["companies"])
    model = train(tables["labelled_articles"])
    scores_df = scoring.compute_month_scores(
        tables["noun_articles"], tables["esg_terms"], active_df, RUN_DATE, model
    )
    score_log.append(with_numeric_months(scores_df), RUN_DATE.isoformat())
    return score_log.read()


def model_load(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each article's sentiment using only a saved model and its training IDF."""
    tables = Tables(spark, folder)
    tokens_df = tokenized(with_summary(tables["noun_articles"]), "article_id")
    return classify_frozen(
        tokens_df, create_trained_model_store(tables).load(MODEL_NAME)
    ).select("article_id", "prediction")


def sql_view(spark: SparkSession, folder: str) -> DataFrame:
    """Query the ``current_scores`` view for each company's date range and positive and negative mention totals."""
    current_scores(Tables(spark, folder)["score_history"]).createOrReplaceTempView(
        "current_scores"
    )
    return spark.sql("""
        SELECT corp, min(year) AS first_year, max(year) AS last_year, count(*) AS months,
               sum(eg + sg + gg) AS good, sum(eb + sb + gb) AS bad
        FROM current_scores GROUP BY corp
        """)


def score_log_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the registered companies' current scores to key-value cells for all six metrics."""
    return scores_to_cells(_registered_company_scores(Tables(spark, folder)))
