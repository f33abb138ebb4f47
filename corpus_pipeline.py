"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
contains the ``documents``, ``labels`` and ``benchmark`` tables. All stages except the last return the
``documents`` schema. Extra columns and rows with a null id are dropped, and rows are deduplicated by id.
Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarwatch.llm.corpus import deduplicate_by_id, exclude_ids
from pillarwatch.llm.decontamination import remove_contaminated_documents
from pillarwatch.llm.jaccard_join import find_similar_documents
from pillarwatch.llm.line_dedup import compute_keep_bitmaps, apply_keep_bitmap
from pillarwatch.llm.packing import pack_documents
from pillarwatch.llm.quality import remove_low_quality
from pillarwatch.llm.queries import (
    MIN_QUALITY_SCORE,
    piece_digests,
    quality_model,
    read_table,
)
from pillarwatch.sources.scratch import replace_materialized


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return remove_low_quality(
        _documents(docs), quality_model(spark, sf_dir), MIN_QUALITY_SCORE
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that appear in an earlier document and recompute ``n_chars``. All documents are retained."""
    with_bitmaps = _documents(docs).join(
        compute_keep_bitmaps(docs).select("doc_id", "keep").hint("merge"), "doc_id"
    )
    deduplicated = with_bitmaps.withColumn(
        "text", apply_keep_bitmap(F.col("text"), F.col("keep"))
    ).drop("keep")
    return deduplicated.withColumn(
        "n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Blank documents, including those emptied by line deduplication, form a single cluster.
    """
    return exclude_ids(
        _documents(docs),
        find_similar_documents(docs, link_blanks=True).where("NOT kept"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the content overlaps with the benchmark."""
    return remove_contaminated_documents(
        _documents(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per document chunk."""
    return piece_digests(pack_documents(docs))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs


def _documents(docs: DataFrame) -> DataFrame:
    metadata_columns = [
        name for name in ("lang", "source", "n_chars") if name in docs.columns
    ]
    return deduplicate_by_id(docs, "doc_id", "text", *metadata_columns)
