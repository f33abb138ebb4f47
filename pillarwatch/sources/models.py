"""Save and load named sentiment models as small Parquet tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarwatch.operators.features import HASH_SCHEME
from pillarwatch.operators.sentiment import LABELS, SentimentModel
from pillarwatch.sources.stored import StoredTable

_SCHEMA = (
    "label int, bucket int, idf double, log_prior double, log_likelihood double, "
    "width int, bucket_rule string"
)


def model_to_dataframe(spark: SparkSession, model: SentimentModel) -> DataFrame:
    """Convert a model to a DataFrame with one row per label and hash bucket."""
    columns = {
        "label": np.repeat(np.array(LABELS, dtype=np.int32), model.width),
        "bucket": np.tile(np.arange(model.width, dtype=np.int32), len(LABELS)),
        "idf": np.tile(model.idf, len(LABELS)),
        "log_prior": np.repeat(model.log_prior, model.width),
        "log_likelihood": model.log_likelihood.ravel(),
    }
    return spark.createDataFrame(pa.table(columns))


class ModelStore:
    """A directory of named models. Saving under an existing name atomically replaces that model."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def save(self, name: str, model: SentimentModel) -> None:
        metadata_cols = {"width": F.lit(model.width), "bucket_rule": F.lit(HASH_SCHEME)}
        model_df = model_to_dataframe(self.spark, model).withColumns(metadata_cols)
        self._table(name).replace(model_df.coalesce(1))

    def load(self, name: str) -> SentimentModel:
        rows = sorted(
            self._table(name).read().collect(), key=lambda row: (row.label, row.bucket)
        )
        if not rows:
            raise LookupError(f"no model named {name!r} in {self.folder}")
        num_buckets = rows[0].width
        hash_scheme = rows[0].bucket_rule
        if hash_scheme != HASH_SCHEME:
            raise ValueError(
                f"model {name!r} hashes tokens by {hash_scheme!r}, not by {HASH_SCHEME!r}"
            )
        return SentimentModel(
            idf=np.array([row.idf for row in rows[:num_buckets]]),
            log_prior=np.array([row.log_prior for row in rows[::num_buckets]]),
            log_likelihood=np.array([row.log_likelihood for row in rows]).reshape(
                -1, num_buckets
            ),
        )

    def _table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", _SCHEMA)
