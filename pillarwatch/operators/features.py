"""Hashed TF-IDF features.

Each article's tokens are hashed into a ``buckets`` array column, with one bucket index per token.
Document frequencies are fitted for all corpora (companies, or company-months) in one aggregation and
joined back as one array per corpus, so weighting never regroups the tokens.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.text import hash_bucket
from pillarwatch.functions.vectors import densify, vector_literal
from pillarwatch.operators.joins import join_lookup

NUM_BUCKETS = 100
HASH_SCHEME = "md5-first-32-bits-mod-width"


def token_buckets(num_buckets: int) -> Column:
    """Hash each element of ``tokens`` to a bucket index."""
    return F.transform("tokens", lambda token: hash_bucket(token, num_buckets))


def with_buckets(df: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Replace ``tokens`` with ``buckets``. Hashing is expensive, so materialize the result before reuse."""
    return df.withColumn("buckets", token_buckets(num_buckets)).drop("tokens")


def element_counts(df: DataFrame, array_col: str, element_col: str) -> DataFrame:
    """Explode ``array_col`` into distinct elements with their counts in ``repeats``, without a shuffle.

    ``first`` is true for exactly one output row per input row. An empty array yields a single row
    with a null ``element_col``, so that the input rows can still be counted.
    """
    sorted_array = F.col("_ordered")
    run_ends = F.col("_ends")

    def get_run_end(value: Column, index: Column) -> Column:
        return F.when(~value.eqNullSafe(F.get(sorted_array, index + 1)), index)

    position = F.col("_position")
    run_length = F.col("_end") - F.coalesce(F.get(run_ends, position - 1), F.lit(-1))
    keep_cols = [name for name in df.columns if name != array_col]
    return (
        df.select(*keep_cols, F.sort_array(array_col).alias("_ordered"))
        .withColumn("_ends", F.array_compact(F.transform(sorted_array, get_run_end)))
        .select("*", F.posexplode_outer(run_ends).alias("_position", "_end"))
        .select(
            *keep_cols,
            F.get(sorted_array, "_end").alias(element_col),
            run_length.cast("bigint").alias("repeats"),
            (F.zeroifnull(position) == 0).alias("first"),
        )
    )


def term_frequencies(hashed: DataFrame) -> DataFrame:
    """Return one row per article and non-empty ``bucket``, with the token count as ``tf``."""
    counts = element_counts(hashed, "buckets", "bucket").dropna(subset="bucket")
    return counts.withColumnRenamed("repeats", "tf").drop("first")


def corpus_idf(hashed: DataFrame, corpus_cols: Sequence[str]) -> DataFrame:
    """Compute one ``idf`` array per corpus, indexed by bucket: ln((num_docs + 1) / (doc_freq + 1)).

    Buckets unused by the corpus are never looked up; they are either 0 or past the end of the array.
    """
    return _idf_entries(hashed, corpus_cols).select(
        *corpus_cols, densify(F.col("entries")).alias("idf")
    )


def idf_rows(hashed: DataFrame, corpus_cols: Sequence[str]) -> DataFrame:
    """Return the ``idf`` per corpus and non-empty ``bucket``. It is 0 for a bucket found in every article."""
    return _idf_entries(hashed, corpus_cols).select(
        *corpus_cols, F.inline("entries").alias("bucket", "idf")
    )


def _idf_entries(hashed: DataFrame, corpus_cols: Sequence[str]) -> DataFrame:
    # Add the sentinel bucket -1 to every article to count the documents in the same pass.
    bucket = F.explode(F.array_union(F.array(F.lit(-1)), "buckets")).alias("bucket")
    doc_freqs = (
        hashed.select(*corpus_cols, bucket).groupBy(*corpus_cols, "bucket").count()
    )
    counts = F.col("counts")

    def to_idf_entry(doc_freq: Column) -> Column:
        idf = F.log((counts[0]["count"] + 1) / (doc_freq["count"] + 1))
        return F.struct(doc_freq["bucket"].alias("bucket"), idf.alias("value"))

    return (
        doc_freqs.groupBy(*corpus_cols)
        .agg(F.sort_array(F.collect_list(F.struct("bucket", "count"))).alias("counts"))
        .select(
            *corpus_cols,
            F.transform(F.slice(counts, 2, F.size(counts)), to_idf_entry).alias(
                "entries"
            ),
        )
    )


def with_idf(hashed: DataFrame, corpus_cols: Sequence[str]) -> DataFrame:
    """Add an ``idf`` array to each article, fitted on the articles with the same ``corpus_cols`` values."""
    fitted = corpus_idf(hashed, corpus_cols)
    if corpus_cols:
        return join_lookup(hashed, fitted, corpus_cols)
    return hashed.withColumn("idf", vector_literal(fitted.first().idf or [0.0]))


def tfidf_rows(hashed: DataFrame, corpus_cols: Sequence[str]) -> DataFrame:
    """Return one row per article and non-empty bucket with ``tf``, ``idf`` and their product, ``weight``."""
    term_freqs = term_frequencies(with_idf(hashed, corpus_cols))
    return term_freqs.withColumn("idf", F.get("idf", "bucket")).withColumn(
        "weight", F.expr("tf * idf")
    )
