"""Report on a results directory containing backfill and monthly run output, or external score files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarwatch.analytics.grades import deduplicate_grades
from pillarwatch.analytics.history import compute_yearly_totals
from pillarwatch.functions.periods import month_start
from pillarwatch.jobs.scoring import score_table
from pillarwatch.operators.dedup import latest_per_key
from pillarwatch.operators.scores import SCORE_KEY, has_valid_month, with_numeric_months
from pillarwatch.schemas import COUNTERS
from pillarwatch.sources.csv_deliveries import read_score_files


def read_results(
    spark: SparkSession, results_dir: str, companies: DataFrame | None = None
) -> DataFrame:
    """Read a results directory's current scores in the schema that :mod:`pillarwatch.analytics.history` expects.

    Reads the score table if it exists. Otherwise falls back to the CSV files, keeping the latest record
    per company and month and using ``companies`` to resolve records identified only by slug.
    """
    table = score_table(spark, results_dir)
    if table.exists():
        return with_numeric_months(table.read()).select(*SCORE_KEY, *COUNTERS)
    csv_scores = read_score_files(spark, results_dir, companies).where(
        has_valid_month()
    )
    return latest_per_key(csv_scores, SCORE_KEY, "written").select(
        *SCORE_KEY, *COUNTERS
    )


def report_results(
    scores: DataFrame, grades: DataFrame, view_name: str = "stored_scores"
) -> DataFrame:
    """Register current scores as a temporary view and return each company's monthly and yearly totals.

    Each row has its ``period`` (``month`` or ``year``), the period's start date, the number of stored
    ``months`` and the summed counters. Yearly rows also have the external ``grade``, if available.
    """
    scores.createOrReplaceTempView(view_name)
    stored = scores.sparkSession.table(view_name)
    monthly = stored.withColumns({"period": F.lit("month"), "months": F.lit(1)})
    graded = compute_yearly_totals(stored).join(
        deduplicate_grades(grades), ["corp", "year"], "left"
    )
    yearly = graded.withColumns({"period": F.lit("year"), "month": F.lit(1)})
    start_date = month_start(F.col("year"), F.col("month")).alias("period_start")
    periods = monthly.unionByName(yearly, allowMissingColumns=True)
    return periods.select("corp", "period", start_date, "months", *COUNTERS, "grade")
