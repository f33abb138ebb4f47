"""Predefined queries that train, evaluate and explain sentiment models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarwatch.analytics import audits
from pillarwatch.jobs import training
from pillarwatch.learning import inspection, logistic, validation
from pillarwatch.learning.self_training import self_train
from pillarwatch.operators.cleaning import select_training_rows
from pillarwatch.operators.lexicon import Lexicon
from pillarwatch.operators.sentiment import train
from pillarwatch.plans.standard import (
    MODEL_NAME,
    create_empty_model_store,
    create_trained_model_store,
)
from pillarwatch.sources.models import model_to_dataframe
from pillarwatch.sources.scratch import new_scratch_path
from pillarwatch.sources.tables import Tables


def _load_labelled_articles(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder)["labelled_articles"]


def sentiment_model_train(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload the standard model, and return its parameters."""
    tables = Tables(spark, folder)
    model = training.train_model(
        tables["labelled_articles"], create_empty_model_store(tables), MODEL_NAME
    )
    return model_to_dataframe(spark, model)


def evaluate_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the saved model's accuracy on the labelled articles."""
    tables = Tables(spark, folder)
    return training.evaluate_model(
        tables["labelled_articles"], create_trained_model_store(tables), MODEL_NAME
    )


def label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the manual labels for validity and conflicts."""
    return audits.audit_labels(_load_labelled_articles(spark, folder))


def label_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 1,002 labels for manual review."""
    return audits.preview_labels(Tables(spark, folder).scan("labelled_articles"), 1002)


def model_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the standard model with five-fold cross-validation."""
    return validation.cross_validate(_load_labelled_articles(spark, folder))


def model_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Grid-search bucket count and smoothing, save the best model, and return the held-out accuracies."""
    tables = Tables(spark, folder)
    bucket_counts = [100, 1_000, 10_000]
    smoothing_values = [0.1, 1.0, 10.0]
    return validation.search_grid(
        tables["labelled_articles"],
        bucket_counts,
        smoothing_values,
        create_empty_model_store(tables),
        "tuned",
    )


def model_yearly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each year's accuracy using a model trained on the preceding years."""
    return validation.backtest_years(_load_labelled_articles(spark, folder))


def bucket_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Return token statistics and the likelihood ratio for each hash bucket of the standard model."""
    labelled_df = _load_labelled_articles(spark, folder)
    return inspection.explain_buckets(labelled_df, train(labelled_df))


def term_sentiment_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each token's association with positive or negative sentiment."""
    tables = Tables(spark, folder)
    return inspection.compute_token_sentiment(
        tables["labelled_articles"], Lexicon(tables["esg_terms"])
    )


def vocabulary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each year's out-of-vocabulary rate against the training data."""
    tables = Tables(spark, folder)
    return inspection.measure_vocabulary_drift(
        tables["labelled_articles"], tables["noun_articles"]
    )


def self_trained_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model's parameters after self-training on high-confidence predictions."""
    tables = Tables(spark, folder)
    labelled_df = tables["labelled_articles"]
    articles_df = tables["noun_articles"]
    model, pseudo_label_counts = self_train(
        labelled_df, articles_df, create_empty_model_store(tables), "self_trained"
    )
    count_col = (
        F.lit(pseudo_label_counts)[F.col("label")].cast("bigint").alias("adopted")
    )
    return model_to_dataframe(spark, model).select(
        "label", "bucket", count_col, "log_prior", "log_likelihood"
    )


def stronger_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict probabilities for fold 0 with a logistic regression trained on the other folds."""
    labelled_df = select_training_rows(_load_labelled_articles(spark, folder))
    model_path = new_scratch_path(spark, "logistic")
    logistic.train_logistic(labelled_df.where(validation.fold() != 0), model_path)
    predictions_df = logistic.predict_logistic(
        labelled_df.where(validation.fold() == 0), model_path
    )
    return predictions_df.select("article_id", "label", "probability", "prediction")
