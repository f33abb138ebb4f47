"""Cluster companies by the distribution of their mentions across the three pillars.

Implements k-means with two guarantees that MLlib doesn't provide: clusters are never empty, and the
result is independent of input partitioning.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pillarwatch.functions.vectors import vector_literal
from pillarwatch.schemas import (
    NEGATIVE_COUNTER_BY_PILLAR,
    POSITIVE_COUNTER_BY_PILLAR,
    PILLARS,
)
from pillarwatch.sources.scratch import checkpoint

Point = tuple[float, ...]

_MIX_COLUMNS = tuple(f"{pillar.lower()}_mix" for pillar in PILLARS)
_MAX_ITERATIONS = 500


def compute_pillar_mixes(scores: DataFrame) -> DataFrame:
    """Compute each company's share of mentions in E, S and G, excluding companies with no mentions."""
    mentions = [
        F.sum(
            F.col(POSITIVE_COUNTER_BY_PILLAR[p]) + F.col(NEGATIVE_COUNTER_BY_PILLAR[p])
        )
        for p in PILLARS
    ]
    mixes = [
        F.try_divide(count, sum(mentions)).alias(name)
        for count, name in zip(mentions, _MIX_COLUMNS)
    ]
    return scores.groupBy("corp").agg(*mixes).dropna()


def cluster_company_profiles(
    scores: DataFrame, num_clusters: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Return each company's pillar mix and assigned ``cluster``.

    There are fewer than ``num_clusters`` clusters only if there are fewer distinct points. No company
    is more than ``tolerance`` farther from its own centroid than from any other.
    """
    points = checkpoint(compute_pillar_mixes(scores))
    centroids = _compute_centroids(points, F.lit(0))
    if not centroids:
        return points.withColumn("cluster", F.lit(0))
    for _ in range(_MAX_ITERATIONS):
        while len(centroids) < num_clusters and (
            farthest := _find_farthest_point(points, centroids)
        ):
            centroids.append(farthest)
        distances = _squared_distances(centroids)
        cluster = (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
        new_centroids = _compute_centroids(points, cluster)
        if (
            len(new_centroids) == len(centroids)
            and max(map(math.dist, centroids, new_centroids)) <= tolerance / 2
        ):
            return points.withColumn("cluster", cluster)
        centroids = new_centroids
    raise RuntimeError(f"the groups did not settle in {_MAX_ITERATIONS} iterations")


def _squared_distances(centroids: list[Point]) -> Column:
    def squared_distance(centroid: Column) -> Column:
        return sum(
            (F.col(name) - centroid[axis]) ** 2
            for axis, name in enumerate(_MIX_COLUMNS)
        )

    return F.transform(F.array(*map(vector_literal, centroids)), squared_distance)


def _find_farthest_point(points: DataFrame, centroids: list[Point]) -> Point | None:
    candidates = points.withColumn(
        "gap", F.array_min(_squared_distances(centroids))
    ).where("gap > 0")
    row = candidates.orderBy(F.desc("gap"), *_MIX_COLUMNS).select(*_MIX_COLUMNS).first()
    return tuple(row) if row else None


def _compute_centroids(points: DataFrame, cluster: Column) -> list[Point]:
    def mean(name: str) -> Column:
        # Decimal sums are order-independent. Clamping makes the mean of identical points exact.
        average = F.sum(F.col(name).cast("decimal(16, 15)")).cast("double") / F.count(
            "*"
        )
        return F.least(F.greatest(average, F.min(name)), F.max(name))

    rows = (
        points.groupBy(cluster.alias("cluster")).agg(*map(mean, _MIX_COLUMNS)).collect()
    )
    return [tuple(row[1:]) for row in sorted(rows)]
