"""Train and score directly from delivered label sheets and per-company article files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarwatch.functions.periods import is_month_key
from pillarwatch.jobs.deliveries import quarantine_records, quarantine_table
from pillarwatch.jobs.scoring import publish_series
from pillarwatch.jobs.training import train_model
from pillarwatch.operators.companies import match_companies
from pillarwatch.operators.lexicon import Lexicon
from pillarwatch.operators.nouns import NounDictionary
from pillarwatch.operators.records import parse_article_records
from pillarwatch.operators.scores import (
    monthly_counters,
    score_articles,
    with_year_and_month,
)
from pillarwatch.operators.sentiment import PER_COMPANY
from pillarwatch.sources.models import ModelStore
from pillarwatch.sources.scratch import freeing_scratch, materialize
from pillarwatch.sources.stored import StoredTable

log = logging.getLogger(__name__)


def unmatched_files(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of the last run's files with no unique company match and their unscored article counts."""
    return StoredTable(
        spark, f"{output}/unmatched_files", "file_name string, articles bigint"
    )


@freeing_scratch()
def score_deliveries(
    sheets: DataFrame,
    article_records: DataFrame,
    dictionary: DataFrame,
    terms: DataFrame,
    companies: DataFrame,
    models: ModelStore,
    model_name: str,
    output: str,
) -> DataFrame:
    """Train on parsed label ``sheets``, then score and publish every company-month that has articles.

    Files are matched to companies by name or slug. Raw summaries are reduced to nouns first, and each
    company's articles form one IDF corpus. Malformed records go to ``<output>/quarantine``, and files
    that match no company are listed in :func:`unmatched_files`. Reruns do not duplicate months.
    """
    spark = sheets.sparkSession
    noun_dict = NounDictionary(dictionary)
    quarantine_columns = quarantine_table(spark, output).columns
    sheets = materialize(
        noun_dict.reduce_summaries(
            sheets.select(*quarantine_columns, "summary", "label")
        )
    )
    parsed = parse_article_records(article_records).select(
        *quarantine_columns, "layout", "corp", "time", "summary"
    )
    records = materialize(match_companies(parsed, companies))
    quarantine_records(
        sheets.select(quarantine_columns).union(records.select(quarantine_columns)),
        output,
    )

    unmatched = (
        records.where("reason IS NULL AND slug IS NULL")
        .groupBy("file_name")
        .agg(F.count("*").alias("articles"))
    )
    if unmatched_count := unmatched_files(spark, output).replace(unmatched).count():
        log.warning(
            "%d files match no single company; they are listed in %s/unmatched_files",
            unmatched_count,
            output,
        )

    model = train_model(sheets, models, model_name)
    valid = records.where("reason IS NULL AND slug IS NOT NULL").select(
        "layout", "corp", "time", "summary"
    )
    articles = noun_dict.reduce_summaries(valid.where("layout = 'raw'")).union(
        valid.where("layout != 'raw'")
    )
    counts = monthly_counters(
        score_articles(articles, model, Lexicon(terms), PER_COMPANY)
    ).where(is_month_key("time"))
    stored = publish_series(with_year_and_month(counts.join(companies, "corp")), output)
    return stored
