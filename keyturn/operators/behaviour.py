"""Cluster vantage points (VPs) by the fraction of their buckets in each trust state.

Implements k-means as aggregations over the distinct profiles. MLlib's version samples its initial centroids
per partition and may leave a cluster empty; this one is deterministic and always produces non-empty clusters.
Only the centroids are collected to the driver.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyturn.model import STATES
from keyturn.operators.trust import count_states
from keyturn.sources.scratch import materialize

RATE_COLUMNS = [f"{state}_rate" for state in STATES]
MAX_ITERATIONS = 300
# Maximum centroid shift at convergence. No centroid is then closer to a VP than its own by more than twice this.
CONVERGENCE_TOLERANCE = 0.002

Centroid = tuple[float, ...]


def build_vp_profiles(states: DataFrame) -> DataFrame:
    """Return ``state_rows`` and the rate of each state per VP, across all zones and both IP families."""
    counts = states.groupBy("vp").agg(
        F.count("*").alias("state_rows"), *count_states(STATES)
    )
    rates = (
        (F.col(state) / F.col("state_rows")).alias(rate)
        for state, rate in zip(STATES, RATE_COLUMNS, strict=True)
    )
    return counts.select("vp", "state_rows", *rates)


def cluster_profiles(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Add ``cluster_id`` and the ``distance`` to its centroid. There is at most one cluster per distinct profile."""
    profiles = materialize(profiles)
    points = materialize(profiles.groupBy(RATE_COLUMNS).count())
    centroids = _initialize_centroids(points, [], n_clusters)
    if not centroids:
        return profiles.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})
    for _ in range(MAX_ITERATIONS):
        means = _update_centroids(points, centroids)
        if (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) <= CONVERGENCE_TOLERANCE
        ):
            assigned = profiles.withColumn(
                "cluster_id", _nearest_centroid_index(centroids)
            )
            return assigned.withColumn(
                "distance", F.sqrt(_squared_distances(means)[F.col("cluster_id")])
            )
        centroids = _initialize_centroids(points, means, len(centroids))
    raise RuntimeError(f"the clusters did not settle in {MAX_ITERATIONS} steps")


def _squared_distances(centroids: list[Centroid]) -> Column:
    def squared_distance(centroid: Centroid) -> Column:
        return reduce(
            add,
            (
                (F.col(rate) - coord) ** 2
                for rate, coord in zip(RATE_COLUMNS, centroid, strict=True)
            ),
        )

    return F.array(*map(squared_distance, centroids))


def _nearest_centroid_index(centroids: list[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _initialize_centroids(
    points: DataFrame, centroids: list[Centroid], n_clusters: int
) -> list[Centroid]:
    """Extend ``centroids`` up to ``n_clusters`` by repeatedly adding the farthest profile, weighted by its VP count."""
    while len(centroids) < n_clusters:
        cost = F.col("count") * (
            F.array_min(_squared_distances(centroids)) if centroids else 1
        )
        farthest = (
            points.filter(cost > 0)
            .orderBy(cost.desc(), *RATE_COLUMNS)
            .select(RATE_COLUMNS)
            .first()
        )
        if farthest is None:
            break
        centroids = [*centroids, tuple(farthest)]
    return centroids


def _update_centroids(points: DataFrame, centroids: list[Centroid]) -> list[Centroid]:
    """Return the mean of the VPs in each non-empty cluster. Decimal sums keep the result independent of row order."""
    means = (
        F.sum((F.col(rate) * F.col("count")).cast("decimal(32, 15)")).cast("double")
        / F.sum("count")
        for rate in RATE_COLUMNS
    )
    rows = points.groupBy(_nearest_centroid_index(centroids)).agg(*means).collect()
    return [tuple(row[1:]) for row in sorted(rows)]


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return the VP count and centroid of each cluster."""
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("vps"), *(F.avg(r).alias(r) for r in RATE_COLUMNS)
    )
