"""Train word vectors on summaries and find each term's nearest tokens as candidate synonyms.

The vectors are a low-rank factor of the smoothed pointwise mutual information (PMI) matrix of
co-occurring tokens (Levy and Goldberg, 2014), computed by randomized subspace iteration
(Halko et al., 2011). Unlike Word2Vec, this uses only joins and aggregations: no single node holds
the full vocabulary, and the result doesn't depend on the number of partitions.

The matrix is heavily skewed towards a few hot tokens. Their lookup values are broadcast, so the
joins shuffle only the rows of the many rare tokens.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarwatch.analytics.vocabulary import compute_neighbour_weights
from pillarwatch.operators.lexicon import Lexicon
from pillarwatch.operators.ranking import top_per_group
from pillarwatch.settings import get_broadcast_limit
from pillarwatch.sources.scratch import discard, materialize, replace_materialized

_TERMS_PER_PASS = 2048
_MEETINGS_TO_BELIEVE = 2


def train_word_vectors(
    articles: DataFrame, dimensions: int = 24, window_size: int = 3, iterations: int = 2
) -> DataFrame:
    """Return a unit ``vector`` for each ``token`` that co-occurs with another within ``window_size``."""
    edges = materialize(compute_neighbour_weights(articles, window_size))
    degree_aggs = F.sum("weight").cast("double").alias("degree"), F.count("*").alias(
        "links"
    )
    degrees = materialize(edges.groupBy("token").agg(*degree_aggs))
    hot_tokens = _find_hot_tokens(degrees, dimensions)
    matrix = replace_materialized(
        edges, _compute_mutual_information(edges, degrees.drop("links"), hot_tokens)
    )
    random_signs = [
        F.signum(F.xxhash64(F.lit(axis), "neighbour")) for axis in range(dimensions)
    ]
    vectors = materialize(_multiply(matrix, random_signs))
    for _ in range(iterations):
        basis = vectors.select(
            F.col("token").alias("neighbour"),
            _whiten(vectors, dimensions).alias("basis"),
        )
        axes = [F.col("basis")[axis] for axis in range(dimensions)]
        vectors = replace_materialized(
            vectors,
            _multiply(
                _skew_join_by_token(matrix, basis, "neighbour", hot_tokens), axes
            ),
        )
    discard(matrix, degrees)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = F.transform("vector", lambda x: x / F.col("norm"))
    return (
        vectors.withColumn("norm", norm)
        .where("norm > 0")
        .select("token", unit_vector.alias("vector"))
    )


def _find_hot_tokens(degrees: DataFrame, dimensions: int) -> DataFrame:
    """Return tokens whose share of all links is at least their vector's share of the broadcast limit.

    Together their vectors fit within that limit, and no other token has enough links to be a hot key.
    """
    total_links = degrees.agg(F.sum("links")).first()[0] or 1
    byte_budget = (
        F.col("links") / total_links * get_broadcast_limit(degrees.sparkSession)
    )
    return degrees.where(
        F.octet_length("token") + 8 * (dimensions + 2) <= byte_budget
    ).select("token")


def _skew_join_by_token(
    pairs: DataFrame, lookup: DataFrame, key: str, hot_tokens: DataFrame
) -> DataFrame:
    """Join a lookup with one row per token, using broadcast for ``hot_tokens`` and sort-merge for the rest."""
    hot_keys = F.broadcast(hot_tokens.toDF(key))
    hot_joined = pairs.join(F.broadcast(lookup.join(hot_keys, key, "left_semi")), key)
    rare_pairs, rare_lookup = (
        df.join(hot_keys, key, "left_anti") for df in (pairs, lookup)
    )
    return hot_joined.unionByName(rare_pairs.join(rare_lookup.hint("merge"), key))


def _compute_mutual_information(
    edges: DataFrame, degrees: DataFrame, hot_tokens: DataFrame
) -> DataFrame:
    total_degree = degrees.agg(F.sum("degree")).first()[0] or 0.0
    pairs = _skew_join_by_token(
        edges, degrees.toDF("neighbour", "neighbour_degree"), "neighbour", hot_tokens
    )
    # Join on token last so that each rare token's rows are co-located and can be summed in one task.
    pairs = _skew_join_by_token(pairs, degrees, "token", hot_tokens)
    observed = F.col("weight")
    expected = F.col("degree") * F.col("neighbour_degree") / total_degree
    # Smoothing keeps every value positive. A single co-occurrence of two rare tokens would have the
    # highest PMI of all, so infrequent pairs are down-weighted.
    smoothed_pmi = F.log1p(F.pow(observed / expected, 2)) / 2
    shrinkage = F.pow(observed / (observed + _MEETINGS_TO_BELIEVE), 2)
    return pairs.select("token", "neighbour", (smoothed_pmi * shrinkage).alias("value"))


def _multiply(matrix: DataFrame, axes: list[Column]) -> DataFrame:
    sums = F.array(*(F.sum(F.col("value") * axis) for axis in axes))
    return matrix.groupBy("token").agg(sums.alias("vector"))


def _whiten(vectors: DataFrame, dimensions: int) -> Column:
    """Transform ``vector`` to a basis in which the embedding matrix has orthonormal columns."""
    coordinates = vectors.select(
        "vector", F.posexplode("vector").alias("axis", "value")
    )
    products = [
        F.sum(F.col("value") * F.col("vector")[axis]) for axis in range(dimensions)
    ]
    gram = np.zeros((dimensions, dimensions))
    for axis, *row in coordinates.groupBy("axis").agg(*products).collect():
        gram[axis] = row
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_nonzero = eigenvalues > eigenvalues.max() * 1e-10
    whitening_matrix = (
        eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    ) @ eigenvectors[:, is_nonzero].T

    @F.arrow_udf("array<double>")
    def whiten_batch(batch: pa.Array) -> pa.Array:
        whitened = batch.flatten().to_numpy().reshape(-1, dimensions) @ whitening_matrix
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * dimensions, whitened.ravel()
        )

    return whiten_batch("vector")


def find_term_neighbours(
    vectors: DataFrame, lexicon: Lexicon, count: int = 10
) -> DataFrame:
    """Return the nearest other tokens by cosine ``similarity`` for each term that has a vector.

    Terms are sent to every task in bounded chunks. Each task scores its partition of the vocabulary
    against the chunk and emits the top candidates per term. Typical term lists fit in one chunk.
    """
    terms = lexicon.terms.select(
        F.col("term").alias("token"), F.lit(True).alias("is_term")
    )
    term_vectors = materialize(vectors.join(terms, "token", "left_semi"))
    num_chunks = term_vectors.count() // _TERMS_PER_PASS + 1
    candidates = None
    for index in range(num_chunks):
        chunk = term_vectors.where(
            F.pmod(F.xxhash64("token"), F.lit(num_chunks)) == index
        ).toArrow()
        top_k = _top_k_per_partition(vectors, chunk, count + 1)
        candidates = (
            top_k
            if candidates is None
            else replace_materialized(candidates, candidates.unionByName(top_k))
        )
    order = [F.desc("similarity"), "token"]
    nearest = top_per_group(
        candidates.where("term != token"), ["term"], order, count, "neighbour_rank"
    )
    flagged = nearest.join(terms, "token", "left").fillna(False)
    return flagged.select("term", "neighbour_rank", "token", "similarity", "is_term")


def _top_k_per_partition(
    vectors: DataFrame, term_vectors: pa.Table, count: int
) -> DataFrame:
    terms = term_vectors["token"].combine_chunks()
    term_matrix = np.array(term_vectors["vector"].to_pylist())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(term_matrix) or not len(batch):
                continue
            similarity = (
                term_matrix
                @ batch["vector"].flatten().to_numpy().reshape(len(batch), -1).T
            )
            k = min(count, len(batch))
            rows = np.repeat(np.arange(len(term_matrix)), k)
            columns = np.argpartition(-similarity, k - 1, axis=1)[:, :k].ravel()
            top_k = [
                terms.take(rows),
                batch["token"].take(columns),
                pa.array(similarity[rows, columns].round(9)),
            ]
            yield pa.record_batch(top_k, ["term", "token", "similarity"])

    return vectors.mapInArrow(search, "term string, token string, similarity double")
