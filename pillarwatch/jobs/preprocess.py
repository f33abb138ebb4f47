"""Convert raw text to the noun-only files used for training and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarwatch.jobs.deliveries import quarantine_records
from pillarwatch.operators.nouns import NounDictionary
from pillarwatch.operators.records import parse_label_records
from pillarwatch.schemas import ARTICLE_COLUMNS_DDL, ARTICLE_FIELDS
from pillarwatch.sources.csv_files import write_article_files, write_files
from pillarwatch.sources.scratch import freeing_scratch, materialize
from pillarwatch.sources.stored import StoredTable

_SCHEMA = f"corp string, {ARTICLE_COLUMNS_DDL}"


def preprocessed_articles_table(
    spark: SparkSession, output: str, schema: str = _SCHEMA
) -> StoredTable:
    """Return the table of articles last written to ``output`` by :func:`preprocess_articles`."""
    return StoredTable(spark, f"{output}/articles", schema)


@freeing_scratch()
def preprocess_articles(
    articles: DataFrame,
    dictionary: DataFrame,
    output: str,
    companies: DataFrame | None = None,
) -> DataFrame:
    """Reduce every summary to its nouns; all rows and other columns pass through.

    Writes the table ``<output>/articles`` and headerless CSV per company in ``<output>/files``. Only
    the files of the companies in ``articles`` are overwritten; those of any additional ``companies``
    are cleared.
    """
    preprocessed = NounDictionary(dictionary).reduce_summaries(articles)
    table = preprocessed_articles_table(
        articles.sparkSession, output, preprocessed.schema.toDDL()
    )
    stored = table.replace(preprocessed)
    # The position preserves the stored order within a month and lets a skewed month span partitions.
    with_position = stored.withColumn("_position", F.monotonically_increasing_id())
    sort_columns = ["time", "_position"]
    write_article_files(
        with_position,
        f"{output}/files",
        sort_columns,
        header=False,
        companies=companies,
    )
    return stored


def preprocess_labels(
    records: DataFrame, dictionary: DataFrame, output: str, name: str = "training"
) -> DataFrame:
    """Convert hand-labelled CSV records to the noun-only training file.

    Overwrites ``<output>/files/name=<name>`` with a CSV file with a header. Malformed records go to
    ``<output>/quarantine``. Labels are kept as raw strings and validated during training.
    """
    parsed = materialize(
        NounDictionary(dictionary).reduce_summaries(parse_label_records(records))
    )
    quarantine_records(parsed, output)
    columns = [*ARTICLE_FIELDS, "label"]
    valid = parsed.where("reason IS NULL").select("record_id", *columns)
    write_files(
        valid.withColumn("name", F.lit(name)),
        f"{output}/files",
        ["name"],
        columns,
        header=True,
    )
    return valid
