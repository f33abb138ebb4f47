"""Trends, rankings and anomaly detection for the published monthly scores.

Every function takes current scores (:func:`pillarwatch.operators.scores.current_scores`), so a
per-company window partition has at most one row per calendar month. The number of companies is
unbounded, so cross-company comparisons use :func:`pillarwatch.operators.ranking.share_distribution`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pillarwatch.functions.periods import (
    MonthRange,
    month_key,
    month_number,
    month_number_to_date,
)
from pillarwatch.operators.joins import join_lookup
from pillarwatch.operators.ranking import share_distribution
from pillarwatch.operators.scores import (
    SCORE_KEY,
    unpivot_pillars,
    good_share,
    pillar_shares,
    sum_columns,
)
from pillarwatch.schemas import COUNTERS
from pillarwatch.sources.scratch import checkpoint


def compute_yearly_totals(scores: DataFrame) -> DataFrame:
    """Sum the counters and count the scored ``months`` per company and year."""
    month_count = F.count("*").cast("int").alias("months")
    return scores.groupBy("corp", "year").agg(month_count, *sum_columns(*COUNTERS))


def compute_yearly_shares(scores: DataFrame) -> DataFrame:
    """Compute ``good``, ``bad`` and ``good_share`` per company, year and pillar with at least one mention."""
    return _with_good_share(
        unpivot_pillars(compute_yearly_totals(scores), "corp", "year")
    ).where("good + bad > 0")


def build_counter_series(scores: DataFrame, months: MonthRange) -> DataFrame:
    """Build a chronological ``series`` over ``months`` per company and ``metric``, filling missing months with 0."""
    first_month = months.numbers[0]
    last_month = months.numbers[-1]
    by_month = F.map_from_entries(
        F.collect_list(F.struct("number", F.struct(*COUNTERS)))
    )
    month_spine = F.sequence(
        F.lit(first_month).cast("bigint"), F.lit(last_month).cast("bigint")
    )
    ordered_counters = F.transform(
        month_spine, lambda month: F.try_element_at("by_month", month)
    )
    series = [
        F.transform(F.col("in_order")[name], F.zeroifnull).alias(name)
        for name in COUNTERS
    ]
    return (
        _with_month_number(scores)
        .where(F.col("number").between(first_month, last_month))
        .groupBy("corp")
        .agg(by_month.alias("by_month"))
        .select("corp", ordered_counters.alias("in_order"))
        .unpivot("corp", series, "metric", "series")
    )


def find_score_gaps(
    scores: DataFrame, companies: DataFrame, months: MonthRange
) -> DataFrame:
    """Return one row per company and maximal run of consecutive unscored months within the range."""
    first_month = months.numbers[0]
    last_month = months.numbers[-1]
    scored = (
        _with_month_number(scores)
        .where(F.col("number").between(first_month, last_month))
        .select("corp", "number")
    )
    # Add a sentinel month on each side of the range so leading and trailing gaps need no special handling.
    sentinels = companies.select(
        "corp", F.explode(F.lit([first_month - 1, last_month + 1])).alias("number")
    )
    previous_month = F.lag("number").over(Window.partitionBy("corp").orderBy("number"))
    return (
        scored.join(companies, "corp", "left_semi")
        .unionByName(sentinels)
        .withColumn("previous", previous_month)
        .where("number - previous > 1")
        .select(
            "corp",
            month_number_to_date(F.col("previous") + 1).alias("first_month"),
            month_number_to_date(F.col("number") - 1).alias("last_month"),
            (F.col("number") - F.col("previous") - 1).cast("int").alias("months"),
        )
    )


def compute_rolling_shares(scores: DataFrame, window_months: int = 12) -> DataFrame:
    """Compute positive shares over the trailing ``window_months`` calendar months, including the current one."""
    trailing_window = (
        Window.partitionBy("corp").orderBy("number").rangeBetween(1 - window_months, 0)
    )
    rolling_sums = _with_month_number(scores).select(
        *SCORE_KEY,
        F.count("*").over(trailing_window).cast("int").alias("months"),
        *(F.sum(name).over(trailing_window).alias(name) for name in COUNTERS),
    )
    return rolling_sums.select(*SCORE_KEY, "months", *pillar_shares())


def detect_negative_spikes(
    scores: DataFrame,
    window_months: int = 12,
    min_baseline_months: int = 6,
    min_hits: int = 10,
    factor: int = 3,
) -> DataFrame:
    """Find months whose negative hits exceed ``factor`` times the mean of the previous ``window_months`` months.

    A spike requires at least ``min_hits`` negative hits. The baseline excludes unscored months and
    requires at least ``min_baseline_months`` scores.
    """
    baseline_window = (
        Window.partitionBy("corp", "pillar")
        .orderBy("number")
        .rangeBetween(-window_months, -1)
    )
    baseline = {
        "baseline_months": F.count("*").over(baseline_window),
        "baseline": F.sum("bad").over(baseline_window),
    }
    negative_hits = F.col("bad")
    months = F.col("baseline_months")
    total = F.col("baseline")
    return (
        unpivot_pillars(_with_month_number(scores), *SCORE_KEY, "number")
        .withColumns(baseline)
        .where(
            (months >= min_baseline_months)
            & (negative_hits >= min_hits)
            & (negative_hits * months > total * factor)
        )
        .select(
            *SCORE_KEY,
            "pillar",
            "bad",
            months.cast("int").alias("baseline_months"),
            F.try_divide(total, months).alias("baseline_mean"),
        )
    )


def find_controversy_episodes(scores: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months with more negative than positive mentions, per company and pillar."""
    # Gaps and islands: month number minus row number is constant within a run of consecutive months.
    episode_id = F.col("number") - F.row_number().over(
        Window.partitionBy("corp", "pillar").orderBy("number")
    )
    year_month = month_key(F.col("year"), F.col("month"))
    return (
        unpivot_pillars(_with_month_number(scores), *SCORE_KEY, "number")
        .where("bad > good")
        .withColumn("run", episode_id)
        .groupBy("corp", "pillar", "run")
        .agg(
            F.min_by(year_month, "number").alias("first_time"),
            F.max_by(year_month, "number").alias("last_time"),
            F.count("*").cast("int").alias("months"),
            *sum_columns("good", "bad"),
        )
        .where(F.col("months") >= min_months)
        .drop("run")
    )


def rank_companies(scores: DataFrame) -> DataFrame:
    """Rank companies by ``good_share`` per year and pillar, and include the previous year's rank."""
    group_keys = ["year", "pillar"]
    shares = checkpoint(compute_yearly_shares(scores))
    ranks = share_distribution(shares, group_keys, "good_share", n=F.count("*")).select(
        *group_keys,
        "good_share",
        (F.col("n_total") - F.col("n_below") - F.col("n") + 1).alias("share_rank"),
        F.col("n_total").alias("ranked"),
    )
    year_window = Window.partitionBy("corp", "pillar").orderBy(
        F.col("year").cast("bigint")
    )
    return join_lookup(shares, ranks, [*group_keys, "good_share"]).select(
        *group_keys,
        *("corp", "good", "bad", "good_share", "share_rank", "ranked"),
        F.max("share_rank")
        .over(year_window.rangeBetween(-1, -1))
        .alias("previous_rank"),
    )


def compute_market_index(scores: DataFrame) -> DataFrame:
    """Compute the pooled, mean and exact median positive share across companies, per month and pillar."""
    group_keys = ["year", "month", "pillar"]
    shares = _with_good_share(unpivot_pillars(scores, "year", "month"))
    # Companies without mentions have a null share. Fill it with 0 but exclude it from the count,
    # so months with only null shares still appear in the output.
    filled_shares = shares.withColumn("share", F.zeroifnull("good_share"))
    counts = {"n": F.count("good_share"), "good": F.sum("good"), "bad": F.sum("bad")}

    def get_share_at(position: Column) -> Column:
        contains_position = (F.col("n_below") <= position) & (
            position < F.col("n_below") + F.col("n")
        )
        return F.max(F.when(contains_position, F.col("share")))

    lower_mid = F.floor((F.col("n_total") - 1) / 2)
    upper_mid = F.floor(F.col("n_total") / 2)
    return (
        share_distribution(filled_shares, group_keys, "share", **counts)
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("companies"),
            *sum_columns("good", "bad"),
            good_share(F.sum("good"), F.sum("bad")).alias("pooled_share"),
            F.try_divide(F.sum(F.col("share") * F.col("n")), F.sum("n")).alias(
                "mean_share"
            ),
            ((get_share_at(lower_mid) + get_share_at(upper_mid)) / 2).alias(
                "median_share"
            ),
        )
    )


def _with_month_number(scores: DataFrame) -> DataFrame:
    return scores.withColumn("number", month_number(F.col("year"), F.col("month")))


def _with_good_share(df: DataFrame) -> DataFrame:
    return df.withColumn("good_share", good_share(F.col("good"), F.col("bad")))
