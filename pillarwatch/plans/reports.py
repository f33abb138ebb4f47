"""Predefined queries over published scores, agency grades and stored ratings."""

from pyspark.sql import DataFrame, SparkSession

from pillarwatch.analytics import clusters, grades, history
from pillarwatch.functions.periods import previous_month
from pillarwatch.jobs import cells, published
from pillarwatch.learning.grading import predict_grades
from pillarwatch.operators.cells import score_row_keys
from pillarwatch.operators.scores import current_scores, select_companies
from pillarwatch.plans.standard import ALL_MONTHS, HISTORY, REPORT_YEAR, RUN_DATE
from pillarwatch.sources.scratch import new_scratch_path
from pillarwatch.sources.tables import Tables

_RATING_KEYS = ["1", "33", "no such key"]


def _load_current_scores(spark: SparkSession, folder: str) -> DataFrame:
    return current_scores(Tables(spark, folder)["score_history"])


def _load_agency_grades(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder)["agency_grades"]


def score_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the score log as a time series, queried from the SQL view ``published_scores``."""
    return published.report_scores(
        Tables(spark, folder)["score_history"], "published_scores"
    )


def score_history_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the score log to the latest row per company and month."""
    score_log_df = Tables(spark, folder)["score_history"]
    return published.compact_history(score_log_df, new_scratch_path(spark, "compact"))


def score_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the month ranges with missing scores for each active company."""
    active_companies_df = select_companies(Tables(spark, folder)["companies"])
    return history.find_score_gaps(
        _load_current_scores(spark, folder), active_companies_df, ALL_MONTHS
    )


def counter_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's historical counters as arrays ordered by month."""
    return history.build_counter_series(_load_current_scores(spark, folder), HISTORY)


def yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each company's counters by year."""
    return history.compute_yearly_totals(_load_current_scores(spark, folder))


def company_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all companies by share of positive mentions, per year and pillar."""
    return history.rank_companies(_load_current_scores(spark, folder))


def rolling_good_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of positive mentions over a trailing twelve-month window."""
    return history.compute_rolling_shares(_load_current_scores(spark, folder))


def negative_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect months in which a company's negative mentions spike above its historical baseline."""
    return history.detect_negative_spikes(_load_current_scores(spark, folder))


def controversy_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods of three or more consecutive months with more negative than positive mentions."""
    return history.find_controversy_episodes(_load_current_scores(spark, folder))


def market_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly benchmarks across all companies for each pillar."""
    return history.compute_market_index(_load_current_scores(spark, folder))


def company_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster companies into four peer groups by their distribution of coverage across pillars."""
    return clusters.cluster_company_profiles(_load_current_scores(spark, folder))


def grade_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the report year's indicators by agency grade."""
    return grades.compare_grades(
        _load_current_scores(spark, folder),
        _load_agency_grades(spark, folder),
        REPORT_YEAR,
    )


def grade_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the AUC of each year's indicators for separating the two agency grades."""
    return grades.compute_grade_auc(
        _load_current_scores(spark, folder), _load_agency_grades(spark, folder)
    )


def grade_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the report year's agency grades from earlier years."""
    return predict_grades(
        _load_current_scores(spark, folder),
        _load_agency_grades(spark, folder),
        REPORT_YEAR,
    )


def ratings_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load all ratings and return the resulting cell table."""
    return cells.load_ratings(
        Tables(spark, folder)["rating_writes"], new_scratch_path(spark, "ratings")
    )


def cells_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the stored ratings for two users and one nonexistent key."""
    output_path = new_scratch_path(spark, "ratings")
    cells.load_ratings(Tables(spark, folder)["rating_writes"], output_path)
    return cells.look_up_ratings(spark, output_path, _RATING_KEYS)


def fetch_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch the previous month's scores for active companies, plus two users' ratings, one row per cell."""
    tables = Tables(spark, folder)
    output_path = new_scratch_path(spark, "cells")
    cells.mirror_scores(tables["score_history"], tables["companies"], output_path)
    cells.load_ratings(tables["rating_writes"], output_path)
    previous_month_keys = score_row_keys(
        select_companies(tables["companies"]), previous_month(RUN_DATE)
    )
    scores_df = cells.fetch_stored_cells(
        spark, output_path, "scores", previous_month_keys
    )
    return scores_df.union(
        cells.fetch_stored_cells(spark, output_path, "ratings", _RATING_KEYS)
    )
