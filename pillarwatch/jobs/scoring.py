"""Classify news articles and publish each company's monthly counters.

Each job scans the article text once, regardless of the number of companies and months.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pillarwatch.functions.periods import MonthRange
from pillarwatch.jobs.training import train_model
from pillarwatch.operators.cleaning import (
    complete,
    filter_by_months,
    of_year,
    tokenized,
    with_summary,
)
from pillarwatch.operators.companies import filter_by_companies
from pillarwatch.operators.lexicon import Lexicon
from pillarwatch.operators.scores import (
    SCORE_KEY,
    unpivot_pillars,
    current_scores,
    fill_months,
    monthly_counters,
    score_articles,
    select_companies,
)
from pillarwatch.operators.sentiment import PER_COMPANY, SentimentModel, classify
from pillarwatch.operators.word_lists import filter_by_word_list
from pillarwatch.schemas import COUNTER_COLUMNS_DDL
from pillarwatch.sources.csv_files import write_month_files, write_series_files
from pillarwatch.sources.models import ModelStore
from pillarwatch.sources.scratch import checkpoint, freeing_scratch
from pillarwatch.sources.stored import KeyedTable, StoredTable


def score_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of scores published to ``output`` by backfills and monthly runs."""
    schema = f"corp string, slug string, year string, month string, articles bigint, {COUNTER_COLUMNS_DDL}"
    return KeyedTable(spark, f"{output}/scores", schema, SCORE_KEY)


def classified_articles_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of classified articles and their summaries, partitioned by prediction."""
    schema = (
        "article_id bigint, corp string, time string, summary string, "
        "score_negative double, score_positive double, prediction int"
    )
    return StoredTable(
        spark, f"{output}/classified", schema, partition_by=["prediction"]
    )


@freeing_scratch()
def history_scores(
    articles: DataFrame,
    terms: DataFrame,
    companies: DataFrame,
    months: MonthRange,
    model: SentimentModel,
) -> DataFrame:
    """Compute each company's counters for ``months``, using its full article history as the IDF corpus."""
    corpus, check_all_predicted = _observe_article_count(
        filter_by_companies(articles.select("corp", "time", "summary"), companies)
    )
    in_range = F.col("time").between(months.first, months.last)
    counts = checkpoint(
        monthly_counters(
            score_articles(corpus, model, Lexicon(terms), PER_COMPANY, counted=in_range)
        )
    )
    check_all_predicted(counts.agg(F.sum("articles")).first()[0] or 0)
    return fill_months(counts, companies, months)


def compute_month_scores(
    articles: DataFrame,
    terms: DataFrame,
    companies: DataFrame,
    run_date: date,
    model: SentimentModel,
) -> DataFrame:
    """Compute each company's counters for the month before ``run_date``, using only that month for IDF."""
    month = MonthRange.before(run_date)
    corpus = filter_by_companies(complete(filter_by_months(articles, month)), companies)
    scored = score_articles(corpus, model, Lexicon(terms), PER_COMPANY)
    return fill_months(monthly_counters(scored), companies, month)


def compute_year_scores(
    articles: DataFrame,
    terms: DataFrame,
    companies: DataFrame,
    year: int,
    model: SentimentModel,
) -> DataFrame:
    """Compute ``good`` and ``bad`` per company, month and pillar, using only that year's articles for IDF."""
    scored = score_articles(of_year(articles, year), model, Lexicon(terms), PER_COMPANY)
    scores = fill_months(monthly_counters(scored), companies, MonthRange.of_year(year))
    return unpivot_pillars(scores, "corp", "time")


def backfill(
    labelled: DataFrame,
    articles: DataFrame,
    terms: DataFrame,
    companies: DataFrame,
    months: MonthRange,
    models: ModelStore,
    model_name: str,
    output: str,
    company_names: Sequence[str] | None = None,
) -> DataFrame:
    """Train and save a model, then score and publish a range of months for the named or all ``companies``.

    Other companies' scores and files, and months outside the range, are left unchanged.
    """
    selected_companies = (
        companies
        if company_names is None
        else select_companies(companies, company_names)
    )
    model = train_model(labelled, models, model_name)
    return publish_series(
        history_scores(articles, terms, selected_companies, months, model), output
    )


def publish_series(scores: DataFrame, output: str) -> DataFrame:
    """Upsert scores by company and month and return them as stored. Other rows are left unchanged.

    The full series for each affected slug is then written to ``<output>/series`` as headerless
    CSV, sorted by month.
    """
    table = score_table(scores.sparkSession, output)
    stored = table.upsert(scores)
    series = filter_by_word_list(table.read(), stored.select("slug").distinct(), "slug")
    write_series_files(series, f"{output}/series", header=False)
    return stored


def replace_range(scores: DataFrame, months: MonthRange, output: str) -> None:
    """Overwrite a month range with ``scores`` across all companies, then rewrite every series file."""
    table = score_table(scores.sparkSession, output)
    stored = table.replace(
        table.read()
        .where(~_is_in_month_range(months))
        .unionByName(scores.select(table.columns))
    )
    write_series_files(
        stored.where("slug IS NOT NULL"), f"{output}/series", header=False
    )


def bootstrap_from_score_log(
    history: DataFrame, companies: DataFrame, output: str
) -> DataFrame:
    """Initialize the score table from the current rows of a score log, with null article counts."""
    formatted = current_scores(history).withColumns(
        {
            "year": F.format_string("%04d", "year"),
            "month": F.format_string("%02d", "month"),
        }
    )
    enriched = formatted.join(companies, "corp", "left").withColumn(
        "articles", F.lit(None).cast("bigint")
    )
    return score_table(history.sparkSession, output).upsert(enriched, "score-log")


def published_scores(spark: SparkSession, output: str, months: MonthRange) -> DataFrame:
    """Read the stored scores for a range of months."""
    return score_table(spark, output).read().where(_is_in_month_range(months))


@freeing_scratch()
def score_month(
    articles: DataFrame,
    terms: DataFrame,
    companies: DataFrame,
    run_date: date,
    models: ModelStore,
    model_name: str,
    output: str,
    company_names: Sequence[str] | None = None,
) -> DataFrame:
    """Score the month before ``run_date`` with a saved model, for the named or the active companies.

    The rows are upserted into the score table and written as CSV with a header under each company's
    slug in ``<output>/monthly``. A rerun overwrites that month and leaves all other files unchanged.
    """
    selected_companies = select_companies(companies, company_names)
    scores = compute_month_scores(
        articles, terms, selected_companies, run_date, models.load(model_name)
    )
    table = score_table(articles.sparkSession, output)
    stored = table.upsert(scores)
    # Companies with the same slug share one file, even if only one of them was scored.
    month_scores = table.read().where(_is_in_month_range(MonthRange.before(run_date)))
    write_month_files(
        filter_by_word_list(month_scores, selected_companies, "slug"),
        f"{output}/monthly",
    )
    return stored


@freeing_scratch()
def classify_and_store(
    articles: DataFrame, models: ModelStore, model_name: str, output: str
) -> DataFrame:
    """Classify every article that has a summary and store the predictions for later aggregation."""
    corpus, check_all_predicted = _observe_article_count(
        articles.select("article_id", "corp", "time", "summary")
    )
    classified = classify(
        tokenized(corpus, *corpus.columns), models.load(model_name), PER_COMPANY
    )
    stored = classified_articles_table(articles.sparkSession, output).replace(
        classified
    )
    check_all_predicted(stored.where("prediction IS NOT NULL").count())
    return stored


def _is_in_month_range(months: MonthRange) -> Column:
    return F.concat("year", "month").between(months.first, months.last)


def _observe_article_count(
    articles: DataFrame,
) -> tuple[DataFrame, Callable[[int], None]]:
    """Return the articles that have a summary and a callback that validates the prediction count.

    The expected count is observed during the first action on the returned DataFrame.
    """
    observation = Observation()

    def check_all_predicted(prediction_count: int) -> None:
        if prediction_count != (expected := observation.get["articles"]):
            raise RuntimeError(
                f"{expected} articles went in, but {prediction_count} predictions came out"
            )

    return (
        with_summary(articles).observe(observation, F.count("*").alias("articles")),
        check_all_predicted,
    )
