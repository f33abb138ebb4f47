"""Queries that run each corpus operator on a folder of tables with its production settings.

Each query takes ``(spark, folder)`` and returns digests instead of the operator's texts and token ids,
so that runs can be compared without storing another copy of the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pillarwatch.llm import pii
from pillarwatch.llm.decontamination import find_contamination
from pillarwatch.llm.embedding_dedup import find_near_duplicate_vectors
from pillarwatch.llm.html_extraction import extract_main_text
from pillarwatch.llm.jaccard_join import find_similar_documents
from pillarwatch.llm.line_dedup import remove_repeated_lines
from pillarwatch.llm.packing import pack_documents
from pillarwatch.llm.quality import RuleEnsemble, score_quality, train_quality_model
from pillarwatch.llm.substring_dedup import remove_repeated_passages
from pillarwatch.llm.suffix_dedup import remove_repeated_strings
from pillarwatch.sources.shipping import ship_library

# Set below 0.5 because dropping a good document costs more than keeping a poor one.
MIN_QUALITY_SCORE = 0.3
_NUM_FOLDS = 5

# Limit the Arrow batch size: the JVM and the Python worker each hold a few copies of a batch, all off-heap.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 16 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table.

    Every query calls this first, so it also prepares the session: it ships the library to the executors
    and sets an Arrow batch size suited to long texts, unless one is already configured.
    """
    ship_library(spark)
    spark.conf.set(_BATCH_LIMIT, spark.conf.get(_BATCH_LIMIT, str(_BATCH_BYTES)))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document and hash the remaining text."""
    result = remove_repeated_passages(read_table(spark, folder, "documents"))
    return result.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and hash each document's remaining text."""
    result = remove_repeated_strings(read_table(spark, folder, "documents"))
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return result.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_model(spark: SparkSession, folder: str) -> RuleEnsemble:
    """Train the quality classifier on the folder's labels, holding out one fifth of the document ids."""
    train_labels = read_table(spark, folder, "labels").where(~_is_held_out())
    return train_quality_model(read_table(spark, folder, "documents"), train_labels)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it was held out for evaluation."""
    scores = score_quality(
        read_table(spark, folder, "documents"), quality_model(spark, folder)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and hash the ids of the matched items."""
    result = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return result.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Find each embedding's near-duplicates (cosine similarity >= 0.9) and its connected component's representative."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in an earlier document and hash the remaining text."""
    result = remove_repeated_lines(read_table(spark, folder, "documents"))
    return result.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those found by the basic recognizers."""
    basic_kinds = [recognizer.kind for recognizer in pii.BASIC_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return pii.detect_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in basic_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*basic_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find each document's near-duplicates (Jaccard similarity >= 0.8 on five-word shingles) and its cluster."""
    return find_similar_documents(read_table(spark, folder, "documents"))


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Replace the token ids of each packed piece with their CRC32 checksum."""
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def retrieval_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    return piece_digests(pack_documents(read_table(spark, folder, "documents")))
