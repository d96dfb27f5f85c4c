"""Connected components for skewed graphs, where a single node may have a large share of the edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyturn.joins import join_node_values
from keyturn.sources.scratch import materialize, materialize_and_release


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite ``(higher, lower)`` edges until every node points directly to the smallest node in its component.

    Uses the large-star and small-star steps from Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and a path of length n converges in about log(n) iterations.
    """

    def normalize_edges(pairs: DataFrame) -> DataFrame:
        return (
            pairs.toDF("higher", "lower")
            .filter(F.col("higher") != F.col("lower"))
            .distinct()
        )

    def with_min_neighbor(
        pairs: DataFrame, node_col: str, neighbor_col: str
    ) -> DataFrame:
        min_neighbors = pairs.groupBy(F.col("higher").alias("node")).agg(
            F.min("lower").alias("least")
        )
        return join_node_values(
            pairs,
            min_neighbors.withColumnRenamed("node", node_col),
            node_col,
            neighbor_col,
            "left",
        )

    edges = materialize(normalize_edges(edges.select("higher", "lower")))
    while not _is_star_forest(edges):
        large_star = with_min_neighbor(edges, "lower", "higher").select(
            "higher", F.coalesce("least", "lower")
        )
        small_star = with_min_neighbor(
            large_star.toDF("higher", "lower"), "higher", "lower"
        )
        edges = materialize_and_release(
            edges,
            normalize_edges(
                small_star.select(F.explode(F.array("higher", "lower")), "least")
            ),
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("higher", "lower")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.min("end").alias("end")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()
