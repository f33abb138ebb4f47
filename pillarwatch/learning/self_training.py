"""Adapt the sentiment model to the unlabelled corpus by self-training on high-confidence pseudo-labels."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.operators.cleaning import tokenized, with_summary
from pillarwatch.operators.features import with_buckets
from pillarwatch.operators.sentiment import (
    BucketCounts,
    SentimentModel,
    count_buckets,
    training_counts,
    predict_label,
)
from pillarwatch.sources.models import ModelStore
from pillarwatch.sources.scratch import materialize


class SelfTrainingResult(NamedTuple):
    """The final model and the number of articles pseudo-labelled in the last iteration, per label."""

    model: SentimentModel
    adopted: list[int]


def self_train(
    labelled: DataFrame,
    articles: DataFrame,
    model_store: ModelStore,
    model_name: str,
    iterations: int = 3,
    confidence: float = 2.0,
) -> SelfTrainingResult:
    """Refit on the labelled articles plus those whose absolute margin exceeds ``confidence``, and save.

    Pseudo-labels are recomputed in each iteration. The training IDF stays fixed, so the texts are
    hashed only once.
    """
    labelled_counts = training_counts(labelled)
    model = SentimentModel.fit(labelled_counts)
    hashed = materialize(with_buckets(tokenized(with_summary(articles)), model.width))
    pseudo_label_counts = BucketCounts.empty(model.width)
    for _ in range(iterations):
        confident_df = hashed.withColumn("margin", model.margin()).where(
            F.abs("margin") > confidence
        )
        pseudo_label_counts = count_buckets(
            confident_df.withColumn("label", predict_label(F.col("margin"))),
            model.width,
        )
        model = SentimentModel.fit(labelled_counts + pseudo_label_counts, idf=model.idf)
    model_store.save(model_name, model)
    return SelfTrainingResult(
        model_store.load(model_name), pseudo_label_counts.documents.tolist()
    )
