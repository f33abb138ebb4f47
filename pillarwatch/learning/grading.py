"""Predict a company's externally assigned grade from its news scores."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.analytics.grades import EXCELLENT, deduplicate_grades
from pillarwatch.analytics.history import compute_yearly_totals
from pillarwatch.schemas import (
    NEGATIVE_COUNTER_BY_PILLAR,
    POSITIVE_COUNTER_BY_PILLAR,
    PILLARS,
)
from pillarwatch.sources.scratch import checkpoint


def predict_grades(scores: DataFrame, grades: DataFrame, year: int) -> DataFrame:
    """Return the actual grade and the ``probability`` of an excellent one for each company scored in ``year``.

    Fits a logistic regression on the three yearly positive shares, using earlier graded years. The
    coefficients are constrained to be non-negative: better news must never lower the probability.
    Falls back to the mean of the shares if the training data lacks either class.
    """
    positive_shares = [
        (F.col(POSITIVE_COUNTER_BY_PILLAR[p]) + 1)
        / (
            F.col(POSITIVE_COUNTER_BY_PILLAR[p])
            + F.col(NEGATIVE_COUNTER_BY_PILLAR[p])
            + 2
        )
        for p in PILLARS
    ]
    totals = compute_yearly_totals(scores.where(F.col("year") <= year))
    features_df = checkpoint(
        totals.join(deduplicate_grades(grades), ["corp", "year"], "left")
    ).withColumns(
        {
            "features": array_to_vector(F.array(*positive_shares)),
            "label": (F.col("grade") == EXCELLENT).cast("int"),
        }
    )
    train_df = features_df.where((F.col("year") < year) & F.col("grade").isNotNull())
    target_df = features_df.where(F.col("year") == year)

    num_graded, num_excellent = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_excellent in (0, num_graded):
        return target_df.select(
            "corp",
            "grade",
            (sum(positive_shares) / len(positive_shares)).alias("probability"),
        )
    lower_bounds = Matrices.dense(1, len(positive_shares), [0.0] * len(positive_shares))
    model = LogisticRegression(
        regParam=5 / num_graded, lowerBoundsOnCoefficients=lower_bounds
    ).fit(train_df)
    # Avoid model.transform: a freshly fitted model references its session, which Spark cannot
    # serialize for the executors once any job has used an Observation.
    margin = model.intercept + sum(
        share * float(weight)
        for share, weight in zip(positive_shares, model.coefficients.toArray())
    )
    return target_df.select(
        "corp", "grade", (1 / (1 + F.exp(-margin))).alias("probability")
    )
