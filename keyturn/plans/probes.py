"""Jobs that analyse the graph of probes and their shared resolvers."""

from __future__ import annotations

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from keyturn.model import PROPAGATION, TRUST_CHAIN
from keyturn.operators import resolver_graph
from keyturn.workspace import WorkspaceOptions, Workspace


def _load_probe_resolver_edges(workspace: Workspace) -> DataFrame:
    return resolver_graph.build_probe_resolver_edges(
        workspace.raw_results(), workspace.registry(PROPAGATION, TRUST_CHAIN)
    )


def resolver_groups(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Group probes connected by shared resolvers, since they share caches and are not independent observers."""
    return resolver_graph.linked_groups(
        _load_probe_resolver_edges(Workspace(spark, data_dir, **options))
    )


def probe_cover(
    spark: SparkSession, data_dir: str, **options: Unpack[WorkspaceOptions]
) -> DataFrame:
    """Select a small set of probes that covers every shared resolver, to save measurement credits."""
    return resolver_graph.select_covering_probes(
        _load_probe_resolver_edges(Workspace(spark, data_dir, **options))
    )
