"""Train, save and evaluate the sentiment model."""

from pyspark.sql import DataFrame

from pillarwatch.operators.cleaning import complete, tokenized, select_training_rows
from pillarwatch.operators.features import NUM_BUCKETS
from pillarwatch.operators.sentiment import (
    ALL_TOGETHER,
    SMOOTHING,
    SentimentModel,
    accuracy,
    classify,
    train,
)
from pillarwatch.sources.models import ModelStore


def train_model(
    labelled: DataFrame,
    models: ModelStore,
    model_name: str,
    num_buckets: int = NUM_BUCKETS,
    smoothing: float = SMOOTHING,
) -> SentimentModel:
    """Train and save a model, then return the reloaded copy so it matches what downstream jobs load."""
    models.save(model_name, train(labelled, num_buckets, smoothing))
    return models.load(model_name)


def evaluate_model(
    labelled: DataFrame, models: ModelStore, model_name: str
) -> DataFrame:
    """Compute a saved model's accuracy on complete articles with valid labels, treated as one corpus."""
    corpus = tokenized(complete(select_training_rows(labelled)), "label")
    return accuracy(classify(corpus, models.load(model_name), ALL_TOGETHER))
