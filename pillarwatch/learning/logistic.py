"""Logistic regression sentiment classifier using binary token features of each summary.

It outperforms the hashed Naive Bayes model mainly because it avoids the collisions of hashing into
only 100 buckets. Its probabilities can also be used without further calibration.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.text import TOKEN_PATTERN
from pillarwatch.operators.cleaning import select_training_rows, with_summary
from pillarwatch.sources.scratch import materialize

_ITERATION_LIMIT = 2000


def train_logistic(
    labelled: DataFrame, path: str, width: int = 1 << 17, penalty: float = 8.0
) -> None:
    """Fit on the valid labelled rows and save the pipeline, including feature settings, to a new path.

    ``penalty`` is the L2 regularization strength relative to the summed loss, so its effect decreases
    with more data. Raises an error and saves nothing if the fit does not converge.
    """
    train_df = materialize(select_training_rows(labelled).select("summary", "label"))
    total, positive = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positive in (0, total):
        raise ValueError(
            f"training needs both labels; got {positive} positive of {total}"
        )
    stages = [
        RegexTokenizer(
            inputCol="summary",
            outputCol="tokens",
            pattern=TOKEN_PATTERN,
            gaps=False,
            toLowercase=False,
        ),
        HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=width, binary=True
        ),
        LogisticRegression(
            regParam=penalty / total,
            standardization=False,
            maxIter=_ITERATION_LIMIT,
            tol=1e-4,
        ),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    if model.stages[-1].summary.totalIterations >= _ITERATION_LIMIT:
        raise RuntimeError(
            f"the coefficients did not settle in {_ITERATION_LIMIT} iterations"
        )
    model.save(path)


def predict_logistic(articles: DataFrame, path: str) -> DataFrame:
    """Add the saved model's ``probability`` of positive sentiment and the resulting ``prediction``."""
    scored = PipelineModel.load(path).transform(with_summary(articles))
    # Round off floating-point noise, which depends on the order in which task gradients were summed.
    probability = F.round(vector_to_array("probability")[1], 6).alias("probability")
    probability_df = scored.select(*articles.columns, probability)
    return probability_df.withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )
