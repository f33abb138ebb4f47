"""Binary news sentiment classifier: multinomial Naive Bayes over hashed TF-IDF features.

Training is a single aggregation that yields a few counts per label and hash bucket. Prediction is a
row-level column expression. IDF weights are refitted on the corpus being scored, so a prediction
depends on the company's other articles unless the frozen training IDF is used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.vectors import vector_literal
from pillarwatch.operators.cleaning import tokenized, select_training_rows
from pillarwatch.operators.features import (
    NUM_BUCKETS,
    element_counts,
    token_buckets,
    with_buckets,
    with_idf,
)
from pillarwatch.sources.scratch import materialize

NEGATIVE, POSITIVE = LABELS = (0, 1)
SMOOTHING = 1.0

PER_COMPANY = ("corp",)
PER_COMPANY_MONTH = ("corp", "time")
ALL_TOGETHER = ()


@dataclass(frozen=True, eq=False)
class BucketCounts:
    """Sufficient statistics for training. Counts from disjoint sets of articles can be added."""

    documents: np.ndarray  # article count per label
    occurrences: np.ndarray  # token count per label and bucket
    holders: np.ndarray  # document frequency per bucket

    @classmethod
    def empty(cls, width: int) -> "BucketCounts":
        return cls(
            *(
                np.zeros(shape, np.int64)
                for shape in (len(LABELS), (len(LABELS), width), width)
            )
        )

    def __add__(self, other: "BucketCounts") -> "BucketCounts":
        return BucketCounts(
            self.documents + other.documents,
            self.occurrences + other.occurrences,
            self.holders + other.holders,
        )

    @property
    def idf(self) -> np.ndarray:
        return np.log((self.documents.sum() + 1) / (self.holders + 1))


@dataclass(frozen=True, eq=False)
class SentimentModel:
    """A trained Naive Bayes classifier. Its size depends only on the number of hash buckets."""

    idf: np.ndarray  # training IDF per bucket
    log_prior: np.ndarray  # per label
    log_likelihood: np.ndarray  # per label and bucket

    @classmethod
    def fit(
        cls,
        counts: BucketCounts,
        smoothing: float = SMOOTHING,
        idf: np.ndarray | None = None,
    ) -> "SentimentModel":
        """Fit a model from bucket counts, deriving the IDF from them unless ``idf`` is given."""
        idf = counts.idf if idf is None else idf
        doc_counts = counts.documents + smoothing
        weights = counts.occurrences * idf + smoothing
        return cls(
            idf=idf,
            log_prior=np.log(doc_counts / doc_counts.sum()),
            log_likelihood=np.log(weights / weights.sum(axis=1, keepdims=True)),
        )

    @property
    def width(self) -> int:
        return len(self.idf)

    @property
    def bias(self) -> float:
        """The prior log-odds, which is the margin of an article with no tokens."""
        return float(self.log_prior[POSITIVE] - self.log_prior[NEGATIVE])

    @property
    def pull(self) -> np.ndarray:
        """The log-likelihood ratio per bucket: its contribution to the margin per unit of weight."""
        return self.log_likelihood[POSITIVE] - self.log_likelihood[NEGATIVE]

    def score(self, label: int, idf: str | None = None) -> Column:
        """Return a label's log score for ``buckets``, using the named IDF column or the training IDF."""
        return self._weighted_sum(
            float(self.log_prior[label]), self.log_likelihood[label], idf
        )

    def margin(self, idf: str | None = None) -> Column:
        """Return the positive :meth:`score` minus the negative score."""
        return self._weighted_sum(self.bias, self.pull, idf)

    def prediction(self, idf: str | None = None) -> Column:
        """Return the label with the higher :meth:`score`."""
        return predict_label(self.margin(idf))

    def _weighted_sum(
        self, intercept: float, values: np.ndarray, idf: str | None
    ) -> Column:
        weights = F.col(idf) if idf else vector_literal(self.idf)
        coefs = vector_literal(values)
        return F.aggregate(
            "buckets",
            F.lit(intercept),
            lambda acc, bucket: acc + weights[bucket] * coefs[bucket],
        )


def predict_label(margin: Column) -> Column:
    """Return 1 if the margin is positive to nine decimals, else 0, so summation order cannot break a tie."""
    return (margin >= 5e-10).cast("int")


def count_buckets_by_split(
    hashed_df: DataFrame, split_col: Column, width: int
) -> dict[int, BucketCounts]:
    """Compute bucket counts per split (e.g. fold or year) from rows with ``label`` and ``buckets``.

    At most two rows per split and bucket are collected to the driver.
    """
    totals_df = (
        element_counts(
            hashed_df.select(split_col.alias("part"), "label", "buckets"),
            "buckets",
            "bucket",
        )
        .groupBy("part", "label", "bucket")
        .agg(F.count_if("first"), F.sum("repeats"), F.count("bucket"))
        .fillna(0)
    )
    keys, *columns = (column.to_numpy() for column in totals_df.toArrow().columns)
    counts_by_split = {int(key): BucketCounts.empty(width) for key in np.unique(keys)}
    for key, counts in counts_by_split.items():
        labels, buckets, doc_counts, token_counts, doc_freqs = (
            column[keys == key] for column in columns
        )
        np.add.at(counts.documents, labels, doc_counts)
        np.add.at(counts.occurrences, (labels, buckets), token_counts)
        np.add.at(counts.holders, buckets, doc_freqs)
    return counts_by_split


def count_buckets(hashed_df: DataFrame, width: int) -> BucketCounts:
    """Compute bucket counts over all rows."""
    return count_buckets_by_split(hashed_df, F.lit(0), width).get(
        0, BucketCounts.empty(width)
    )


def training_counts(labelled_df: DataFrame, width: int = NUM_BUCKETS) -> BucketCounts:
    """Compute bucket counts for the valid labelled articles. Raise ``ValueError`` if either label is absent."""
    counts = count_buckets(
        with_buckets(tokenized(select_training_rows(labelled_df), "label"), width),
        width,
    )
    if not counts.documents.all():
        num_negative, num_positive = counts.documents
        raise ValueError(
            f"training needs both labels; got {num_positive} positive, {num_negative} negative"
        )
    return counts


def train(
    labelled_df: DataFrame, width: int = NUM_BUCKETS, smoothing: float = SMOOTHING
) -> SentimentModel:
    """Train on hand-labelled articles, skipping those without a summary or a valid label."""
    return SentimentModel.fit(training_counts(labelled_df, width), smoothing)


def classify(
    rows: DataFrame, model: SentimentModel, corpus: Sequence[str]
) -> DataFrame:
    """Replace ``tokens`` with both class scores and a ``prediction``, fitting IDF per ``corpus`` group.

    To read the text only once, the hash buckets are materialized and reused for IDF fitting and
    prediction. The other columns of ``rows`` are stored too, so pass only those needed downstream.
    """
    weighted_df = with_idf(materialize(with_buckets(rows, model.width)), corpus)
    output_cols = {
        "score_negative": model.score(NEGATIVE, "idf"),
        "score_positive": model.score(POSITIVE, "idf"),
        "prediction": model.prediction("idf"),
    }
    return weighted_df.withColumns(output_cols).drop("buckets", "idf")


def classify_frozen(rows: DataFrame, model: SentimentModel) -> DataFrame:
    """Add ``prediction`` using the training IDF. This is stateless, so it also works on streams."""
    hashed_df = rows.withColumn("buckets", token_buckets(model.width))
    return hashed_df.withColumn("prediction", model.prediction()).drop("buckets")


def accuracy(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the labelled, predicted and correct row counts, and the accuracy."""
    num_correct = F.count_if(F.col("label") == F.col("prediction"))
    return predictions_df.agg(
        F.count("*").alias("labelled"),
        F.count("prediction").alias("predicted"),
        num_correct.alias("correct"),
        F.try_divide(num_correct, F.count("*")).alias("accuracy"),
    )
