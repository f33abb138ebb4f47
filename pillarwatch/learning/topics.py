"""Learn the topics of negative news from the text instead of fixed term lists.

Summaries are short, so each is assumed to have one topic. Each token is drawn either from that topic
or from a corpus-wide background distribution, which accounts for words common to all topics. The model
is fitted by expectation maximization, with a full pass over the corpus in every iteration. Tokens are
hashed to bound the model size; keywords are recovered from the text afterwards.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.vectors import vector_literal
from pillarwatch.operators.cleaning import tokenized, with_summary
from pillarwatch.operators.joins import join_lookup
from pillarwatch.operators.ranking import top_per_group
from pillarwatch.operators.sentiment import (
    NEGATIVE,
    PER_COMPANY,
    SentimentModel,
    classify,
)
from pillarwatch.sources.scratch import materialize, replace_materialized
from pillarwatch.sources.shipping import ship_library

_KEYWORDS_PER_TOPIC = 8
_COMMON_SHARE = 0.7
_ITERATION_LIMIT = 1000
# Sentinel bucket id for the log-likelihood row in the per-bucket sums.
_LOG_LIKELIHOOD_ROW = -1


class _TopicModel(NamedTuple):
    """The sorted ids of the observed buckets and their log probabilities under each topic."""

    buckets: np.ndarray
    log_probabilities: np.ndarray


def extract_negative_topics(
    articles: DataFrame, model: SentimentModel, topics: int = 8
) -> DataFrame:
    """Run :func:`compute_topic_mix` on the articles that the model classifies as negative."""
    predictions = classify(
        tokenized(with_summary(articles), "corp", "summary"), model, PER_COMPANY
    )
    return compute_topic_mix(predictions.where(F.col("prediction") == NEGATIVE), topics)


def compute_topic_mix(
    articles: DataFrame, topics: int, width: int = 1 << 20, tolerance: float = 5e-4
) -> DataFrame:
    """Return the ``keywords``, number of ``articles`` and mean ``share`` per company and ``topic``.

    Each article is counted under its dominant topic, and a company's shares sum to 1. An article without
    tokens has equal shares and no dominant topic. Fitting stops when the per-token gain in
    log-likelihood is no longer increasing and is below ``tolerance``.
    """
    spark = articles.sparkSession
    ship_library(spark)
    buckets = F.transform(
        "tokens", lambda token: F.pmod(F.xxhash64(token), F.lit(width))
    )
    documents = materialize(tokenized(articles, "corp").withColumn("buckets", buckets))
    broadcast_model = spark.sparkContext.broadcast(
        _fit_topic_model(documents.select("buckets"), topics, tolerance)
    )

    @F.arrow_udf("array<double>")
    def infer_topic_mix(buckets: pa.Array) -> pa.Array:
        posteriors = _compute_posteriors(broadcast_model.value, buckets)[0]
        return pa.ListArray.from_arrays(
            np.arange(len(posteriors) + 1) * topics, posteriors.ravel()
        )

    scored = replace_materialized(
        documents,
        documents.select("corp", "tokens", infer_topic_mix("buckets").alias("mix")),
    )
    dominant_topic = F.when(
        F.size("tokens") > 0, F.array_position("mix", F.array_max("mix")) - 1
    )
    shares = (
        scored.select(
            "corp",
            dominant_topic.alias("leader"),
            F.posexplode("mix").alias("topic", "weight"),
        )
        .groupBy("corp", "topic")
        .agg(
            F.count_if(F.col("topic") == F.col("leader")).alias("articles"),
            F.avg("weight").alias("share"),
        )
    )
    shares_with_keywords = join_lookup(
        shares, _extract_keywords(scored, topics), ["topic"], "left"
    ).fillna({"keywords": ""})
    return shares_with_keywords.select("corp", "topic", "keywords", "articles", "share")


def _fit_topic_model(
    documents: DataFrame, topics: int, tolerance: float
) -> _TopicModel:
    totals = (
        documents.select(F.explode("buckets").alias("bucket"))
        .groupBy("bucket")
        .count()
        .toArrow()
    )
    buckets, counts = (column.to_numpy() for column in totals.sort_by("bucket").columns)
    if not len(buckets):
        return _TopicModel(buckets, np.zeros((0, topics)))
    background = (counts / counts.sum())[:, None]
    topic_weights = background * np.random.default_rng(0).uniform(
        0.5, 1.5, (len(buckets), topics)
    )
    prev_log_likelihood, prev_gain = -np.inf, -np.inf
    for _ in range(_ITERATION_LIMIT):
        topic_weights *= (1 - _COMMON_SHARE) / topic_weights.sum(axis=0)
        probabilities = topic_weights + _COMMON_SHARE * background
        model = _TopicModel(buckets, np.log(probabilities))
        log_likelihood, expected_counts = _run_expectation_step(documents, model)
        gain = (log_likelihood - prev_log_likelihood) / counts.sum()
        # Early gains are also small while the topics are still separating, so check the trend too.
        if gain < tolerance and gain <= prev_gain < np.inf:
            return model
        prev_log_likelihood = log_likelihood
        prev_gain = gain
        topic_weights = expected_counts * topic_weights / probabilities + background
    raise RuntimeError(f"the topics did not settle in {_ITERATION_LIMIT} iterations")


def _run_expectation_step(
    documents: DataFrame, themes: _TopicModel
) -> tuple[float, np.ndarray]:
    """Return the corpus log-likelihood and each bucket's expected count in the articles of each topic."""
    names = [f"topic_{topic}" for topic in range(themes.log_probabilities.shape[1])]
    broadcast_model = documents.sparkSession.sparkContext.broadcast(themes)
    schema = ", ".join(["bucket bigint", *(f"{name} double" for name in names)])
    sums = (
        documents.mapInArrow(
            partial(_sum_partition_statistics, broadcast_model, names), schema
        )
        .groupBy("bucket")
        .sum(*names)
        .toArrow()
    )
    broadcast_model.destroy()
    stats = np.column_stack(sums.sort_by("bucket").columns[1:])
    return stats[0, 0], stats[1:]


def _sum_partition_statistics(
    themes: Broadcast, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buckets = themes.value.buckets
    sums = np.zeros((len(names), len(buckets) + 1))
    for batch in batches:
        posteriors, log_likelihood, row_indices, bucket_indices = _compute_posteriors(
            themes.value, batch["buckets"]
        )
        sums[:, 0] += log_likelihood
        sums[:, 1:] += [
            np.bincount(bucket_indices, weights[row_indices], len(buckets))
            for weights in posteriors.T
        ]
    stats = pa.record_batch(
        [np.append(_LOG_LIKELIHOOD_ROW, buckets), *sums], ["bucket", *names]
    )
    yield stats.filter(np.append(True, sums[:, 1:].any(axis=0)))


def _compute_posteriors(
    themes: _TopicModel, buckets: pa.Array
) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
    """Return per-article topic posteriors, the total log-likelihood, and each token's row and bucket index."""
    row_indices = np.repeat(np.arange(len(buckets)), buckets.value_lengths())
    bucket_indices = np.searchsorted(themes.buckets, buckets.flatten())
    scores = np.column_stack(
        [
            np.bincount(row_indices, log_probs[bucket_indices], len(buckets))
            for log_probs in themes.log_probabilities.T
        ]
    )
    log_likelihoods = np.logaddexp.reduce(scores.astype(float), axis=1, keepdims=True)
    return (
        np.exp(scores - log_likelihoods),
        log_likelihoods.sum(),
        row_indices,
        bucket_indices,
    )


def _extract_keywords(scored: DataFrame, topics: int) -> DataFrame:
    """Return the tokens that best distinguish each topic's articles from the whole corpus."""
    grouped = scored.select("mix", F.explode("tokens").alias("token")).groupBy("token")
    counts_by_topic = F.array(*(F.sum(F.col("mix")[topic]) for topic in range(topics)))
    token_counts = materialize(
        grouped.agg(F.count("*").alias("count"), counts_by_topic.alias("counts"))
    )
    topic_totals = token_counts.agg(
        *(F.zeroifnull(F.sum(F.col("counts")[topic])) for topic in range(topics))
    ).first()
    share_in_topic = F.col("expected") / vector_literal(topic_totals)[F.col("topic")]
    kl_contribution = share_in_topic * F.log(
        share_in_topic * sum(topic_totals) / F.col("count")
    )
    candidates = token_counts.select(
        "token", "count", F.posexplode("counts").alias("topic", "expected")
    ).where("expected > 0")
    top_tokens = top_per_group(
        candidates,
        ["topic"],
        [F.round(kl_contribution, 12).desc(), "token"],
        _KEYWORDS_PER_TOPIC,
        "place",
    )
    ordered_tokens = F.sort_array(F.collect_list(F.struct("place", "token")))["token"]
    return top_tokens.groupBy("topic").agg(
        F.array_join(ordered_tokens, " ").alias("keywords")
    )
