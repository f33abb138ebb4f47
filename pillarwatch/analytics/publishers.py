"""Adjust each company's share of positive articles for publisher bias."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.operators.cleaning import tokenized, with_summary
from pillarwatch.operators.joins import choose_lookup_joiner, measure_size_bytes
from pillarwatch.operators.scores import sum_columns
from pillarwatch.operators.sentiment import PER_COMPANY, SentimentModel, classify
from pillarwatch.sources.scratch import materialize, replace_materialized

_MAX_ITERATIONS = 500


def compute_adjusted_sentiment(
    articles: DataFrame, model: SentimentModel, penalty: float = 10.0
) -> DataFrame:
    """Classify articles and adjust each company's positive share for publisher bias."""
    classified = classify(
        tokenized(with_summary(articles), "corp", "news"), model, PER_COMPANY
    )
    return adjust_for_publishers(classified.dropna(subset="news"), penalty)


def adjust_for_publishers(
    classified: DataFrame, penalty: float, tolerance: float = 1e-7
) -> DataFrame:
    """Fit ``prediction = mean + company effect + publisher effect`` by ridge regression.

    Returns each company's ``raw_share`` and ``adjusted_share`` (global mean plus company effect), the
    latter within ``tolerance`` of the exact solution. Articles are aggregated by company and publisher
    in a single pass. Publisher effects are then eliminated from the normal equations, and the reduced
    system is solved by the conjugate gradient method with all vectors stored in DataFrames.
    """
    if penalty <= 0:
        raise ValueError("the effects are only determined under a positive penalty")
    counts = [F.count("*").alias("articles"), F.sum("prediction").alias("positive")]
    pair_counts = materialize(classified.groupBy("corp", "news").agg(*counts))
    mean = (
        pair_counts.agg(F.try_divide(F.sum("positive"), F.sum("articles"))).first()[0]
        or 0.0
    )
    equation_terms = {
        "diagonal": F.col("articles") + penalty,
        "excess": F.col("positive") - mean * F.col("articles"),
    }
    companies, publishers = (
        materialize(
            pair_counts.groupBy(key)
            .agg(*sum_columns("articles", "positive"))
            .withColumns(equation_terms)
        )
        for key in ("corp", "news")
    )

    edges = pair_counts.select("corp", "news", F.col("articles").alias("weight"))
    join_on_company = choose_lookup_joiner(
        edges, ["corp"], measure_size_bytes(companies)
    )
    join_on_publisher = choose_lookup_joiner(
        edges, ["news"], measure_size_bytes(publishers)
    )
    weighted_sum = F.sum(F.col("weight") * F.col("value")).alias("carried")

    def propagate_to_companies(publisher_totals: DataFrame) -> DataFrame:
        effects = publisher_totals.select(
            "news", (F.col("carried") / F.col("diagonal")).alias("value")
        )
        return join_on_publisher(effects).groupBy("corp").agg(weighted_sum)

    def apply_matvec(state: DataFrame) -> DataFrame:
        edge_values = join_on_company(
            state.select("corp", F.col("direction").alias("value"))
        )
        correction = propagate_to_companies(
            edge_values.groupBy("news").agg(weighted_sum).join(publishers, "news")
        )
        product = F.col("diagonal") * F.col("direction") - F.col("carried")
        return (
            state.join(correction, "corp")
            .withColumn("product", product)
            .drop("carried")
        )

    initial_state = companies.join(
        propagate_to_companies(publishers.withColumnRenamed("excess", "carried")),
        "corp",
    )
    initial_state = initial_state.withColumn(
        "residual", F.col("excess") - F.col("carried")
    ).drop("carried")
    # All eigenvalues are at least the penalty, so this residual tolerance bounds the error of every effect.
    solution = _solve_conjugate_gradient(
        initial_state, apply_matvec, tolerance * penalty
    )
    return solution.select(
        "corp",
        "articles",
        (F.col("positive") / F.col("articles")).alias("raw_share"),
        (mean + F.col("effect")).alias("adjusted_share"),
    )


def _solve_conjugate_gradient(
    initial_state: DataFrame,
    apply_matvec: Callable[[DataFrame], DataFrame],
    residual_tolerance: float,
) -> DataFrame:
    """Solve for ``effect`` from an initial ``residual``, preconditioned by ``diagonal``."""
    r, p, q, d = (
        F.col(name) for name in ("residual", "direction", "product", "diagonal")
    )
    materialized = state = initial_state.withColumns(
        {"effect": F.lit(0.0), "direction": r / d}
    )
    for _ in range(_MAX_ITERATIONS):
        materialized = state = replace_materialized(materialized, apply_matvec(state))
        # A single aggregation provides both the step size and the updated residual norms.
        products = (p * q, r * r, r * q, q * q, r * r / d, r * q / d, q * q / d)
        pq, rr, rq, qq, rr_d, rq_d, qq_d = state.agg(*map(F.sum, products)).first()
        if not rr or math.sqrt(rr) <= residual_tolerance:
            return state
        alpha = rr_d / pq
        state = state.withColumns(
            {"effect": F.col("effect") + alpha * p, "residual": r - alpha * q}
        )
        if rr - 2 * alpha * rq + alpha**2 * qq + rr * 1e-15 <= residual_tolerance**2:
            return state
        beta = max(rr_d - 2 * alpha * rq_d + alpha**2 * qq_d, 0.0) / rr_d
        state = state.withColumn("direction", r / d + beta * p)
    raise RuntimeError(f"the effects did not settle in {_MAX_ITERATIONS} iterations")
