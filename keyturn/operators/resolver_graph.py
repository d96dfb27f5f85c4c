"""Operations on the bipartite graph of probes and their shared resolvers.

Node degrees are skewed: a public resolver can serve a large share of all probes, and a roaming probe can use many
resolvers. Neighbors are therefore never paired or collected per node; every step is an aggregation or a join to one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyturn.functions.addresses import is_local
from keyturn.graphs import find_connected_components
from keyturn.joins import join_node_values
from keyturn.operators.responses import extract_response_field, enrich_results
from keyturn.sources.scratch import materialize, release, materialize_and_release

EDGE_COLUMNS = ["prb_id", "address"]


def build_probe_resolver_edges(results: DataFrame, registry: DataFrame) -> DataFrame:
    """Build an edge from each probe to each ``address`` it queried, answered or not. Local addresses become null."""
    queried = (
        enrich_results(extract_response_field(results, "dst_addr"), registry)
        .select("prb_id", "dst_addr")
        .distinct()
    )
    shared_address = F.when(~is_local(F.col("dst_addr")), F.col("dst_addr"))
    return materialize(queried.select("prb_id", shared_address.alias("address")))


def linked_groups(edges: DataFrame) -> DataFrame:
    """Label each probe with its connected component, identified by the lowest probe ID, and that component's size."""
    shared_edges = edges.dropna()
    min_probes = shared_edges.groupBy("address").agg(F.min("prb_id").alias("lower"))
    probe_links = join_node_values(
        shared_edges, min_probes, "address", "prb_id"
    ).withColumnRenamed("prb_id", "higher")
    components = find_connected_components(probe_links).toDF("prb_id", "group_id")
    # Count each address only at its lowest probe ID, so a component's distinct address count is a plain sum.
    address_counts = min_probes.groupBy(F.col("lower").alias("prb_id")).agg(
        F.count("*").alias("anchored")
    )
    members = materialize(
        edges.select("prb_id")
        .distinct()
        .join(components, "prb_id", "left")
        .join(address_counts, "prb_id", "left")
        .select(
            "prb_id", F.coalesce("group_id", "prb_id").alias("group_id"), "anchored"
        )
        .fillna(0, "anchored")
    )
    component_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_probes"), F.sum("anchored").alias("group_resolvers")
    )
    members_with_sizes = join_node_values(
        members, component_sizes, "group_id", "prb_id"
    )
    return members_with_sizes.select(
        "prb_id", "group_id", "group_probes", "group_resolvers"
    )


def select_covering_probes(edges: DataFrame) -> DataFrame:
    """Select a small set of probes that covers every shared address and contains no redundant probe."""
    shared_edges = edges.dropna()
    return _prune_redundant_probes(
        _get_probe_edges(_greedy_set_cover(shared_edges), shared_edges)
    )


def _get_probe_edges(probes: DataFrame, edges: DataFrame) -> DataFrame:
    return join_node_values(edges, probes, "prb_id", "address")


def _best_probe(*rank_cols: Column | str) -> Column:
    """Pick an address's top-ranked probe. Ties are broken by hash; using the ID would resolve a chain one link per pass."""
    return F.max(F.struct(*rank_cols, F.xxhash64("prb_id"), "prb_id")).alias("best")


def _greedy_set_cover(uncovered_edges: DataFrame) -> DataFrame:
    """Compute a greedy set cover, selecting many probes per iteration.

    Each uncovered address votes for its probe with the most uncovered addresses. A probe is selected if it gets
    the votes of at least half of its uncovered addresses, or is the only probe that covers one of them.
    """
    selections = []
    while True:
        gains = uncovered_edges.groupBy("prb_id").agg(F.count("*").alias("gain"))
        selected_probes = materialize(
            _get_probe_edges(gains, uncovered_edges)
            .groupBy("address")
            .agg(_best_probe("gain"), F.count("*").alias("choices"))
            .groupBy("best.prb_id", "best.gain")
            .agg(F.count("*").alias("votes"), F.min("choices").alias("choices"))
            .filter((F.col("votes") * 2 >= F.col("gain")) | (F.col("choices") == 1))
            .select("prb_id")
        )
        selections.append(selected_probes)
        covered_addresses = (
            _get_probe_edges(selected_probes, uncovered_edges)
            .groupBy("address")
            .count()
        )
        with_coverage = join_node_values(
            uncovered_edges, covered_addresses, "address", "prb_id", "left"
        )
        uncovered_edges = materialize_and_release(
            uncovered_edges,
            with_coverage.filter(F.col("count").isNull()).select(EDGE_COLUMNS),
        )
        if uncovered_edges.isEmpty():
            return reduce(DataFrame.union, selections)


def _prune_redundant_probes(cover_edges: DataFrame) -> DataFrame:
    """Prune a cover until each probe is the only one covering some address, and return the remaining probes.

    Each address keeps its top-ranked probe, preferring one that is already required, so coverage is preserved. No
    address picks the lowest-ranked redundant probe, so every iteration drops at least one.
    """
    cover_edges = materialize(cover_edges)
    while True:
        address_degrees = cover_edges.groupBy("address").agg(
            F.count("*").alias("users")
        )
        probe_stats = materialize(
            join_node_values(cover_edges, address_degrees, "address", "prb_id")
            .groupBy("prb_id")
            .agg(
                F.count("*").alias("resolvers"),
                F.count_if(F.col("users") == 1).alias("sole_resolvers"),
            )
        )
        if probe_stats.filter(F.col("sole_resolvers") == 0).isEmpty():
            return probe_stats
        best_probes = (
            _get_probe_edges(probe_stats, cover_edges)
            .groupBy("address")
            .agg(_best_probe(F.col("sole_resolvers") > 0, "resolvers"))
        )
        cover_edges = materialize_and_release(
            cover_edges,
            _get_probe_edges(best_probes.select("best.prb_id").distinct(), cover_edges),
        )
        release(probe_stats)
