"""Compare the news indicators with yearly grades from an external rating provider."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.analytics.history import compute_yearly_shares, compute_yearly_totals
from pillarwatch.operators.ranking import share_distribution
from pillarwatch.operators.scores import pillar_shares, sum_columns
from pillarwatch.schemas import COUNTERS

EXCELLENT = "excellent"
NOT_EXCELLENT = "not_excellent"


def deduplicate_grades(grades: DataFrame) -> DataFrame:
    """Return one valid ``grade`` per company and year, preferring ``excellent`` when entries conflict."""
    valid_grades = grades.where(F.col("grade").isin(EXCELLENT, NOT_EXCELLENT))
    grade = F.when(F.bool_or(F.col("grade") == EXCELLENT), EXCELLENT).otherwise(
        NOT_EXCELLENT
    )
    return valid_grades.groupBy("corp", "year").agg(grade.alias("grade"))


def compare_grades(scores: DataFrame, grades: DataFrame, year: int) -> DataFrame:
    """Return the number of scored companies, counter totals and positive shares per grade for ``year``."""
    totals = compute_yearly_totals(scores.where(F.col("year") == year))
    graded = totals.join(deduplicate_grades(grades), ["corp", "year"])
    by_grade = graded.groupBy("grade").agg(
        F.count("*").alias("companies"), *sum_columns(*COUNTERS)
    )
    return by_grade.select("*", *pillar_shares())


def compute_grade_auc(scores: DataFrame, grades: DataFrame) -> DataFrame:
    """Compute the ROC AUC of ``good_share`` as a predictor of an excellent grade, per year and pillar.

    Uses cumulative counts to avoid generating company pairs. Ties count as half.
    """
    graded = compute_yearly_shares(scores).join(
        deduplicate_grades(grades), ["corp", "year"]
    )
    counts = {
        grade: F.count_if(F.col("grade") == grade)
        for grade in (EXCELLENT, NOT_EXCELLENT)
    }
    negatives_below = F.col(f"{NOT_EXCELLENT}_below") + F.col(NOT_EXCELLENT) / 2
    pair_count = F.sum(EXCELLENT).cast("double") * F.sum(NOT_EXCELLENT)
    auc = F.try_divide(F.sum(F.col(EXCELLENT) * negatives_below), pair_count)
    distribution = share_distribution(
        graded, ["year", "pillar"], "good_share", **counts
    )
    return distribution.groupBy("year", "pillar").agg(
        *sum_columns(*counts), auc.alias("auc")
    )
