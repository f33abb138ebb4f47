"""Approximate corpus statistics using mergeable sketches, in a single pass with fixed-size state per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.text import tokenize
from pillarwatch.operators.cleaning import dated, token_rows, tokenized, with_summary
from pillarwatch.operators.lexicon import Lexicon, unpivot_pillar_hits

# 2^13 registers give HyperLogLog a standard error of about 1.1%.
_HLL_LG_CONFIG_K = 13
# A frequent-items sketch of this size has a maximum error of 0.03% of all occurrences.
_MAX_TRACKED_TOKENS = 10_000
# The relative rank error of an estimated quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_counts(articles: DataFrame) -> DataFrame:
    """Estimate distinct publisher, summary and token counts per company and year.

    Each company also gets an ``all`` row, computed by merging the yearly sketches to avoid a second pass.
    """
    # Sketch aggregates sort their input by group key, which is much cheaper if the articles are presorted.
    sorted_articles = dated(with_summary(articles)).sortWithinPartitions("corp", "year")
    # Hash publishers and summaries because the sketch ignores empty strings.
    sketch_input = sorted_articles.select(
        "corp",
        F.substring("time", 1, 4).alias("year"),
        F.when(F.col("news").isNotNull(), F.xxhash64("news")).alias("publisher"),
        F.xxhash64("summary").alias("text"),
        tokenize("summary").alias("words"),
    )
    is_first_row = F.zeroifnull("position") == 0
    values = {
        "publishers": F.when(is_first_row, F.col("publisher")),
        "summaries": F.when(is_first_row, F.col("text")),
        "tokens": F.col("token"),
    }
    yearly_sketches = (
        sketch_input.select(
            "corp",
            "year",
            "publisher",
            "text",
            F.posexplode_outer("words").alias("position", "token"),
        )
        .groupBy("corp", "year")
        .agg(
            F.count_if(is_first_row).alias("articles"),
            *(
                F.hll_sketch_agg(value, _HLL_LG_CONFIG_K).alias(name)
                for name, value in values.items()
            ),
        )
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in values
    ]
    period_sketches = yearly_sketches.withColumn(
        "year", F.explode(F.array("year", F.lit("all")))
    )
    return period_sketches.groupBy("corp", "year").agg(
        F.sum("articles").alias("articles"), *estimates
    )


def estimate_frequent_tokens(
    articles: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return each year's tokens with estimated ``occurrences`` of at least ``min_share`` of its exact token count."""
    if not 0.001 <= min_share <= 1:
        raise ValueError(
            "min_share must be from 0.001 to 1; rarer tokens drown in the sketch's error"
        )
    top_tokens = F.expr(
        f"approx_top_k(token, {int(2 / min_share)}, {_MAX_TRACKED_TOKENS})"
    )
    return (
        token_rows(dated(articles), "year")
        .groupBy("year")
        .agg(top_tokens.alias("top"), F.count("*").alias("year_tokens"))
        .select("year", F.inline("top").alias("token", "occurrences"), "year_tokens")
        .where(F.col("occurrences") >= F.col("year_tokens") * min_share)
    )


def estimate_hit_density_quantiles(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Estimate hits-per-token quantiles by year and pillar, over articles with at least one hit for the pillar."""
    article_hits = lexicon.with_hits(tokenized(dated(articles), "year")).withColumn(
        "tokens", F.size("tokens")
    )
    density = F.col("hits") / F.col("tokens")
    quantiles = F.percentile_approx(
        density, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        unpivot_pillar_hits(article_hits)
        .groupBy("year", "pillar")
        .agg(
            F.count("*").alias("articles"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
