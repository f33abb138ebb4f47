"""Token-level diagnostics for the labelled articles and the hashed sentiment model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.text import hash_bucket
from pillarwatch.functions.vectors import vector_literal
from pillarwatch.operators.cleaning import dated, token_rows, select_training_rows
from pillarwatch.operators.lexicon import Lexicon
from pillarwatch.operators.sentiment import NEGATIVE, POSITIVE, SentimentModel
from pillarwatch.sources.scratch import checkpoint


def count_tokens_by_label(labelled: DataFrame) -> DataFrame:
    """Count each training token's occurrences in ``positive`` and ``negative`` articles."""
    return (
        token_rows(select_training_rows(labelled), "label")
        .groupBy("token")
        .agg(
            F.count_if(F.col("label") == POSITIVE).alias("positive"),
            F.count_if(F.col("label") == NEGATIVE).alias("negative"),
        )
    )


def explain_buckets(labelled: DataFrame, model: SentimentModel) -> DataFrame:
    """Return each hash bucket's training token counts, most frequent token and likelihood ratio."""
    occurrences = F.col("positive") + F.col("negative")
    bucket_stats = (
        count_tokens_by_label(labelled)
        .groupBy(hash_bucket("token", model.width).alias("bucket"))
        .agg(
            F.count("*").alias("tokens"),
            F.sum(occurrences).alias("occurrences"),
            F.min(F.struct(-occurrences, "token"))["token"].alias("top_token"),
            (F.max(occurrences) / F.sum(occurrences)).alias("top_share"),
        )
    )
    buckets = labelled.sparkSession.range(model.width).select(
        F.col("id").cast("int").alias("bucket")
    )
    ratio = F.exp(vector_literal(model.pull)[F.col("bucket")])
    all_bucket_stats = buckets.join(bucket_stats, "bucket", "left").fillna(
        0, ["tokens", "occurrences"]
    )
    return all_bucket_stats.withColumn("likelihood_ratio", ratio)


def compute_token_sentiment(labelled: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute each token's positive-to-negative likelihood ratio with add-one smoothing."""
    counts = checkpoint(count_tokens_by_label(labelled))
    positive = F.col("positive") + 1
    negative = F.col("negative") + 1
    total_positive, total_negative = counts.agg(
        F.sum(positive), F.sum(negative)
    ).first()
    ratio = (positive / (total_positive or 1)) / (negative / (total_negative or 1))
    terms = lexicon.terms.select(
        F.col("term").alias("token"), F.lit(True).alias("is_term")
    )
    return (
        counts.withColumn("likelihood_ratio", ratio)
        .join(terms, "token", "left")
        .fillna(False)
    )


def measure_vocabulary_drift(labelled: DataFrame, articles: DataFrame) -> DataFrame:
    """Measure the yearly out-of-vocabulary rate against the training data; a high rate calls for new labels."""
    train_vocabulary = (
        token_rows(select_training_rows(labelled))
        .distinct()
        .withColumn("trained", F.lit(True))
    )
    yearly_counts = (
        token_rows(dated(articles), "year")
        .groupBy("token", "year")
        .count()
        .join(train_vocabulary, "token", "left")
    )
    is_unseen = F.col("trained").isNull()
    return yearly_counts.groupBy("year").agg(
        F.count("*").alias("tokens"),
        F.count_if(is_unseen).alias("unseen_tokens"),
        F.sum("count").alias("occurrences"),
        (F.sum(F.when(is_unseen, F.col("count")).otherwise(0)) / F.sum("count")).alias(
            "unseen_share"
        ),
    )
