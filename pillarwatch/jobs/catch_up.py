"""Backfill missed monthly runs and restate their scores for late-arriving articles."""

import calendar
from datetime import UTC, datetime
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarwatch.functions.periods import MonthRange, previous_month
from pillarwatch.jobs.progress import ProgressTracker
from pillarwatch.operators.cleaning import complete, tokenized
from pillarwatch.operators.companies import filter_by_companies
from pillarwatch.operators.features import corpus_idf, with_buckets, with_idf
from pillarwatch.operators.joins import join_lookup
from pillarwatch.operators.lexicon import Lexicon
from pillarwatch.operators.scores import (
    SCORE_KEY,
    counter_sums,
    fill_months,
    monthly_counters,
    score_articles,
    select_companies,
    with_year_and_month,
)
from pillarwatch.operators.sentiment import PER_COMPANY_MONTH
from pillarwatch.schemas import COUNTER_COLUMNS_DDL
from pillarwatch.sources.models import ModelStore
from pillarwatch.sources.scratch import checkpoint, freeing_scratch, materialize
from pillarwatch.sources.stored import KeyedTable

# Maps each scored month (yyyyMM) to the start time of its run.
RunSchedule = dict[str, datetime]


def build_monthly_schedule(start: datetime, end: datetime) -> RunSchedule:
    """Schedule one run per month from ``start`` through ``end``, on the same UTC day and time.

    Naive datetimes are treated as UTC. In shorter months, the day is clamped to the last day.
    """
    start, end = (
        dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)
        for dt in (start, end)
    )
    if start > end:
        raise ValueError("the schedule ends before it starts")
    runs = {}
    for month_index in count(start.year * 12 + start.month - 1):
        year = month_index // 12
        month = month_index % 12 + 1
        run_time = start.replace(
            year, month, min(start.day, calendar.monthrange(year, month)[1])
        )
        if run_time > end:
            break
        runs[previous_month(run_time)] = run_time
    return runs


def run_scores(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of monthly run scores, keyed by company and month."""
    schema = f"corp string, run_date date, year string, month string, articles bigint, {COUNTER_COLUMNS_DDL}"
    return KeyedTable(spark, f"{output}/run_scores", schema, SCORE_KEY)


@freeing_scratch()
def catch_up(
    articles: DataFrame,
    terms: DataFrame,
    companies: DataFrame,
    start: datetime,
    end: datetime,
    models: ModelStore,
    model_name: str,
    output: str,
) -> DataFrame:
    """Execute the pending monthly runs from ``start`` to ``end`` and return the scores of all runs in that range.

    Each run includes only the articles that had arrived by its start time. Runs are independent,
    so all pending runs share a single pass over their months' articles.
    """
    runs = build_monthly_schedule(start, end)
    table = run_scores(articles.sparkSession, output)
    progress = ProgressTracker(articles.sparkSession, f"{output}/finished_runs")
    pending = sorted(runs.keys() - progress.finished())
    if pending:
        active = select_companies(companies)
        on_time = filter_by_companies(complete(articles), active).where(
            F.col("time").isin(pending) & ~_is_late(runs)
        )
        scored = score_articles(
            on_time, models.load(model_name), Lexicon(terms), PER_COMPANY_MONTH
        )
        month_range = MonthRange(pending[0], pending[-1])
        scores = fill_months(monthly_counters(scored), active, month_range)
        table.upsert(
            scores.where(F.col("time").isin(pending)).withColumn(
                "run_date", _run_date(runs)
            )
        )
        for month in pending:
            progress.mark(month)
    return table.read().where(F.concat("year", "month").isin(*runs))


@freeing_scratch()
def restate_late_months(
    articles: DataFrame,
    terms: DataFrame,
    companies: DataFrame,
    start: datetime,
    end: datetime,
    models: ModelStore,
    model_name: str,
    output: str,
) -> DataFrame:
    """Rescore the company-months that have late-arriving articles and upsert the results.

    Late articles change the month's IDF, so ``flipped`` counts the articles from the original run
    whose prediction has changed.
    """
    runs = build_monthly_schedule(start, end)
    model = models.load(model_name)
    keys = PER_COMPANY_MONTH
    df = (
        complete(articles)
        .where(F.col("time").isin(*runs))
        .withColumn("is_late", _is_late(runs))
    )
    affected_keys = df.where("is_late").select(*keys).distinct()
    df = join_lookup(
        df, affected_keys.join(select_companies(companies), "corp", "left_semi"), keys
    )

    with_term_hits = Lexicon(terms).with_hits(tokenized(df, *keys, "is_late"))
    hashed = materialize(with_buckets(with_term_hits, model.width))
    original_idf = corpus_idf(hashed.where("NOT is_late"), keys).withColumnRenamed(
        "idf", "first_idf"
    )
    predictions = join_lookup(
        with_idf(hashed, keys), original_idf, keys, "left"
    ).withColumns(
        {
            "prediction": model.prediction("idf"),
            "first_prediction": F.when(
                ~F.col("is_late"), model.prediction("first_idf")
            ),
        }
    )
    restated = checkpoint(
        predictions.groupBy(*keys).agg(
            F.count_if(~F.col("is_late")).alias("on_time"),
            F.count_if("is_late").alias("late"),
            F.count_if(F.col("prediction") != F.col("first_prediction")).alias(
                "flipped"
            ),
            *counter_sums(),
        )
    )
    run_columns = {
        "run_date": _run_date(runs),
        "articles": F.col("on_time") + F.col("late"),
    }
    run_scores(articles.sparkSession, output).upsert(
        with_year_and_month(restated).withColumns(run_columns)
    )
    return restated


def _is_late(runs: RunSchedule) -> Column:
    return F.col("arrived_at") > _lookup_by_month(
        {month: dt.isoformat() for month, dt in runs.items()}, "timestamp"
    )


def _run_date(runs: RunSchedule) -> Column:
    return _lookup_by_month(
        {month: dt.date().isoformat() for month, dt in runs.items()}, "date"
    )


def _lookup_by_month(values: dict[str, str], data_type: str) -> Column:
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(values.items())))
    return F.try_element_at(lookup_map.cast(f"map<string, {data_type}>"), "time")
