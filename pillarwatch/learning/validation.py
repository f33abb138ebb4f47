"""Evaluate the sentiment model on held-out articles.

Naive Bayes counts are additive, so they are computed once per split (a fold or a year) and each
trial's model is fitted on a sum of splits. All trials are then evaluated together in one more pass.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.text import hash_bucket
from pillarwatch.functions.vectors import vector_literal
from pillarwatch.operators.cleaning import dated, tokenized, select_training_rows
from pillarwatch.operators.features import NUM_BUCKETS, with_buckets
from pillarwatch.operators.joins import choose_lookup_joiner
from pillarwatch.operators.sentiment import (
    SMOOTHING,
    BucketCounts,
    SentimentModel,
    count_buckets_by_split,
    train,
    predict_label,
)
from pillarwatch.sources.models import ModelStore
from pillarwatch.sources.scratch import checkpoint, materialize

NUM_FOLDS = 5

_TRIAL_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "width": pa.int32(),
        "smoothing": pa.float64(),
        "trained": pa.int64(),
        "bias": pa.float64(),
        "first_pull": pa.int32(),
    }
)
_OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}


def fold() -> Column:
    """Assign a fold by hashing the summary, so duplicates never leak between training and test sets."""
    return hash_bucket("summary", NUM_FOLDS)


def cross_validate(
    labelled: DataFrame, width: int = NUM_BUCKETS, smoothing: float = SMOOTHING
) -> DataFrame:
    """Return each fold's confusion matrix and accuracy, using a model trained on the other folds."""
    metrics = _cross_validate(labelled, [width], [smoothing])
    return metrics.select(
        F.col("part").alias("fold"), "trained", *_OUTCOMES, _accuracy()
    )


def search_grid(
    labelled: DataFrame,
    widths: Sequence[int],
    smoothings: Sequence[float],
    model_store: ModelStore,
    model_name: str,
) -> DataFrame:
    """Cross-validate every hyperparameter combination, then train the ``best`` one on all rows and save it."""
    totals = (
        _cross_validate(labelled, widths, smoothings)
        .groupBy("width", "smoothing")
        .agg(F.sum("tested").alias("tested"), F.sum("correct").alias("correct"))
    )
    grid_results = checkpoint(totals)
    best = grid_results.orderBy(F.desc("correct"), "width", "smoothing").first()
    model_store.save(model_name, train(labelled, best.width, best.smoothing))
    is_best = (F.col("width") == best.width) & (F.col("smoothing") == best.smoothing)
    return grid_results.select("*", _accuracy(), is_best.alias("best"))


def backtest_years(labelled: DataFrame) -> DataFrame:
    """Return each year's accuracy using a model trained on earlier years, provided they contain both labels."""
    hashed = _hash_features(
        dated(select_training_rows(labelled)), F.col("year"), NUM_BUCKETS
    )
    train_counts = BucketCounts.empty(NUM_BUCKETS)
    trials = []
    for year, year_counts in sorted(
        count_buckets_by_split(hashed, F.col("part"), NUM_BUCKETS).items()
    ):
        if train_counts.documents.all():
            trials.append(_build_trial(year, train_counts, year_counts, SMOOTHING))
        train_counts += year_counts
    metrics = _evaluate_trials(hashed, trials)
    return metrics.select(
        F.col("part").alias("year"), "trained", "tested", "correct", _accuracy()
    )


def _cross_validate(
    labelled: DataFrame, widths: Sequence[int], smoothings: Sequence[float]
) -> DataFrame:
    # Hash tokens once, using the least common multiple of the widths; a modulo gives each width's bucket.
    lcm_width = math.lcm(*widths)
    if lcm_width >= 2**31:
        raise ValueError(
            "the widths need a common multiple below 2^31, as powers of 2 or 10 have"
        )
    hashed = _hash_features(select_training_rows(labelled), fold(), lcm_width)
    trials = []
    for width in set(widths):
        empty_counts = BucketCounts.empty(width)
        rebucketed = hashed.withColumn(
            "buckets", F.expr(f"transform(buckets, b -> b % {width:d})")
        )
        counts_by_fold = dict.fromkeys(
            range(NUM_FOLDS), empty_counts
        ) | count_buckets_by_split(rebucketed, F.col("part"), width)
        for test_fold, test_counts in counts_by_fold.items():
            train_counts = sum(
                (
                    counts
                    for fold_id, counts in counts_by_fold.items()
                    if fold_id != test_fold
                ),
                empty_counts,
            )
            trials += [
                _build_trial(test_fold, train_counts, test_counts, smoothing)
                for smoothing in set(smoothings)
            ]
    return _evaluate_trials(hashed, trials)


def _hash_features(df: DataFrame, split: Column, width: int) -> DataFrame:
    return materialize(
        with_buckets(tokenized(df.withColumn("part", split), "part", "label"), width)
    )


def _build_trial(
    split: int, train_counts: BucketCounts, test_counts: BucketCounts, smoothing: float
) -> dict:
    """Fit a model and return its parameters, with the weights scaled by the test split's IDF."""
    model = SentimentModel.fit(train_counts, smoothing)
    params = {"part": split, "width": model.width, "smoothing": smoothing}
    return params | {
        "trained": train_counts.documents.sum(),
        "bias": model.bias,
        "pull": model.pull * test_counts.idf,
    }


def _evaluate_trials(hashed: DataFrame, trials: list[dict]) -> DataFrame:
    """Return one row of confusion matrix counts per trial, all zero if its test split is empty."""
    # Concatenate all trials' weights into one literal, so each joined row carries an offset, not an array.
    weights = vector_literal(chain(*(trial["pull"] for trial in trials), [0.0]))
    offsets = accumulate((trial["width"] for trial in trials), initial=0)
    trials_table = pa.Table.from_pylist(
        [trial | {"first_pull": offset} for trial, offset in zip(trials, offsets)],
        _TRIAL_SCHEMA,
    )
    trials_df = hashed.sparkSession.createDataFrame(trials_table)
    margin = F.aggregate(
        "buckets",
        "bias",
        lambda acc, bucket: acc
        + weights[F.col("first_pull") + bucket % F.col("width")],
    )
    predictions = choose_lookup_joiner(hashed, ["part"], trials_table.nbytes)(
        trials_df
    ).withColumn("prediction", predict_label(margin))
    trial_keys = ["part", "width", "smoothing"]
    confusion_counts = predictions.groupBy(trial_keys).agg(
        *(
            F.count_if(
                (F.col("label") == label) & (F.col("prediction") == prediction)
            ).alias(name)
            for name, (label, prediction) in _OUTCOMES.items()
        )
    )
    totals = {
        "tested": sum(map(F.col, _OUTCOMES)),
        "correct": F.col("tp") + F.col("tn"),
    }
    return (
        trials_df.select(*trial_keys, "trained")
        .join(confusion_counts, trial_keys, "left")
        .fillna(0)
        .withColumns(totals)
    )


def _accuracy() -> Column:
    return F.try_divide("correct", "tested").alias("accuracy")
