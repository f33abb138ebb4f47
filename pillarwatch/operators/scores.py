"""Compute the six score counters: term hits per pillar in positive and negative articles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.periods import MonthRange, month_key
from pillarwatch.operators.cleaning import tokenized, with_summary
from pillarwatch.operators.dedup import latest_per_key
from pillarwatch.operators.lexicon import Lexicon
from pillarwatch.operators.sentiment import NEGATIVE, POSITIVE, SentimentModel, classify
from pillarwatch.schemas import (
    NEGATIVE_COUNTER_BY_PILLAR,
    COUNTERS,
    POSITIVE_COUNTER_BY_PILLAR,
    HIT_COLUMN_BY_PILLAR,
    PILLARS,
)

SCORE_KEY = ("corp", "year", "month")


def score_articles(
    articles: DataFrame,
    model: SentimentModel,
    lexicon: Lexicon,
    corpus_cols: Sequence[str],
    keep_cols: Sequence[str] = ("corp", "time"),
    counted: Column | None = None,
) -> DataFrame:
    """Return ``keep_cols``, term hits and the predicted sentiment for every article with a summary.

    Articles that fail the ``counted`` condition still contribute to the IDF, but skip term matching.
    """
    return classify(
        lexicon.with_hits(tokenized(with_summary(articles), *keep_cols), counted),
        model,
        corpus_cols,
    )


def counter_sums(prefix: str = "") -> list[Column]:
    """Build the six counter aggregates over scored articles. ``prefix`` applies to hit and counter columns."""

    def sum_hits(pillar: str, label: int) -> Column:
        return F.sum(
            F.when(
                F.col("prediction") == label,
                F.col(prefix + HIT_COLUMN_BY_PILLAR[pillar]),
            ).otherwise(0)
        )

    sentiments = (
        (POSITIVE, POSITIVE_COUNTER_BY_PILLAR),
        (NEGATIVE, NEGATIVE_COUNTER_BY_PILLAR),
    )
    return [
        sum_hits(p, label).alias(prefix + counter_names[p])
        for p in PILLARS
        for label, counter_names in sentiments
    ]


def monthly_counters(scored: DataFrame) -> DataFrame:
    """Aggregate the ``articles`` count and the six counters by ``corp`` and ``time``."""
    return scored.groupBy("corp", "time").agg(
        F.count("prediction").alias("articles"), *counter_sums()
    )


def fill_months(
    counts: DataFrame, companies: DataFrame, months: MonthRange
) -> DataFrame:
    """Return one row per company and month, with its ``slug``, zero-filling months missing from ``counts``."""
    month_spine = companies.select(
        "corp", "slug", F.explode(months.as_array()).alias("time")
    )
    return with_year_and_month(
        month_spine.join(counts, ["corp", "time"], "left").fillna(0)
    )


def with_year_and_month(df: DataFrame) -> DataFrame:
    """Add a four-digit ``year`` and two-digit ``month`` from ``time``, matching the score file format."""
    return df.withColumns(
        {"year": F.substring("time", 1, 4), "month": F.substring("time", 5, 2)}
    )


def with_time(scores: DataFrame) -> DataFrame:
    """Add ``time``, the ``yyyyMM`` key built from the numeric ``year`` and ``month``."""
    return scores.withColumn("time", month_key(F.col("year"), F.col("month")))


def with_numeric_months(scores: DataFrame) -> DataFrame:
    """Cast ``year`` and ``month`` to integers to match the score log schema."""
    return scores.withColumns(
        {name: F.col(name).cast("int") for name in ("year", "month")}
    )


def select_companies(
    companies: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Select the named companies, or the active ones by default. Raise ``LookupError`` for unregistered names."""
    if names is None:
        return companies.where("active")
    selected = companies.where(F.col("corp").isin(list(names)))
    unknown = set(names) - {row.corp for row in selected.select("corp").collect()}
    if unknown:
        raise LookupError(f"not in the company registry: {', '.join(sorted(unknown))}")
    return selected


def has_valid_month() -> Column:
    """Return a condition that is true when a score log row's ``month`` is between 1 and 12."""
    return F.col("month").between(1, 12)


def current_scores(history: DataFrame) -> DataFrame:
    """Return the most recently appended score log row for each company and valid month."""
    valid_scores = history.where(has_valid_month()).select(
        *SCORE_KEY, *COUNTERS, "row_id"
    )
    return latest_per_key(valid_scores, SCORE_KEY, "row_id").drop("row_id")


def unpivot_pillars(scores: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot the six counters into three rows of ``pillar``, ``good`` and ``bad``, retaining ``keep_cols``."""
    pillar_structs = [
        F.struct(
            F.lit(p).alias("pillar"),
            F.col(POSITIVE_COUNTER_BY_PILLAR[p]).alias("good"),
            F.col(NEGATIVE_COUNTER_BY_PILLAR[p]).alias("bad"),
        )
        for p in PILLARS
    ]
    return scores.select(*keep_cols, F.inline(F.array(*pillar_structs)))


def good_share(positive_hits: Column, negative_hits: Column) -> Column:
    """Return the fraction of hits that occur in positive articles, or null if there are no hits."""
    return F.try_divide(positive_hits, positive_hits + negative_hits)


def pillar_shares() -> list[Column]:
    """Compute ``e_share``, ``s_share`` and ``g_share`` from a row's six counters."""
    return [
        good_share(
            F.col(POSITIVE_COUNTER_BY_PILLAR[p]), F.col(NEGATIVE_COUNTER_BY_PILLAR[p])
        ).alias(f"{p.lower()}_share")
        for p in PILLARS
    ]


def sum_columns(*col_names: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in col_names]
