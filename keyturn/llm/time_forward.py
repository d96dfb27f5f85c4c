"""Compute subtree sums for arbitrarily large trees using time-forward processing.

Spark sorts the nodes so that children precede their parents, and a task scans them in a single pass. Each node pops
its children's totals from a priority queue, adds them to its own values and pushes the result, keyed by its parent.
See Chiang et al., "External-Memory Graph Algorithms" (1995).

This runs within each shard, then across the roots of the few shards that have child shards. Those shards are scanned
once more to add the totals from their descendant shards. The number of passes is independent of the tree's depth.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from keyturn.joins import join_lookup
from keyturn.llm.spilling_queue import SpillingQueue
from keyturn.sources.scratch import materialize, make_scratch_path

_ROWS_PER_BATCH = 4096


def aggregate_subtrees(
    nodes: Iterable[dict], values: Sequence[str], queue: SpillingQueue
) -> Iterator[dict]:
    """Sum ``values`` over subtrees. Nodes must be grouped by shard, with children ordered before their parents.

    Each node's full record is queued and emitted when its parent is processed, so it also gets the parent's label.
    """
    for node in nodes:
        node["n_children"] = 0
        while queue and queue.peek()[0] == node["node"]:
            child = queue.pop()[-1]
            for name in values:
                node[name] += child[name]
            node["n_children"] += 1
            child["parent_label"] = node["label"]
            yield child
        if node["node"] == node["shard"] or node["parent"] is None:
            yield node
        else:
            queue.push((node["parent"], node["node"], node))


def _aggregate_shards(
    nodes: DataFrame, values: Sequence[str], queue_rows: int
) -> DataFrame:
    added_columns = {
        "n_children": F.lit(None).cast("long"),
        "parent_label": F.col("label"),
    }
    spark_schema = nodes.withColumns(added_columns).schema.toNullable()
    arrow_schema = to_arrow_schema(spark_schema)
    spill_dir = make_scratch_path(nodes.sparkSession, "queues")

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with SpillingQueue(spill_dir, queue_rows) as queue:
            aggregated_nodes = aggregate_subtrees(
                (node for batch in batches for node in batch.to_pylist()), values, queue
            )
            while rows := list(islice(aggregated_nodes, _ROWS_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        nodes.repartition("shard")
        .sortWithinPartitions("shard", "node")
        .mapInArrow(aggregate_partition, spark_schema)
    )


def with_subtree_sums(
    nodes: DataFrame, values: Sequence[str], queue_rows: int
) -> DataFrame:
    """Replace the long-typed ``values`` columns with their subtree sums, and add ``n_children`` and ``parent_label``.

    Each node has an arbitrary ``label`` and a binary id ``node`` that sorts before its ``parent`` id (null for a root).
    Its ``shard`` is a connected part of the tree, small enough for one task and identified by the shard's root node id.
    """
    below_cols = [f"{name}_below" for name in values]
    is_shard_root = F.col("node") == F.col("shard")

    def build_sum_exprs(cols: Sequence[str]) -> list[Column]:
        return [
            F.sum(name).alias(alias)
            for name, alias in zip(cols, below_cols, strict=True)
        ]

    local_sums = materialize(_aggregate_shards(nodes, values, queue_rows))
    child_shard_sums = (
        local_sums.where(is_shard_root)
        .groupBy(F.col("parent").alias("node"))
        .agg(F.expr("count(*) n_tops"), *build_sum_exprs(values))
    )
    boundary_nodes = materialize(
        join_lookup(
            local_sums.select("node", "shard", "label"),
            child_shard_sums,
            ["node"],
            ["node"],
            salts=1,
        )
    )
    parent_lookup = boundary_nodes.selectExpr(
        "node AS parent", "shard AS parent_shard", "label AS joint_label"
    )

    def join_boundary_parent(df: DataFrame) -> DataFrame:
        return join_lookup(df, parent_lookup, ["parent"], ["node"], "left")

    # Leaf shards are already complete, and child shards with the same parent (boundary) node are reduced to one sum.
    internal_shards = boundary_nodes.groupBy("shard").agg(*build_sum_exprs(below_cols))
    joined_df = join_lookup(local_sums, internal_shards, ["shard"], ["node"], "left")
    internal_shard_nodes = materialize(joined_df.dropna(subset=below_cols))
    shard_roots = join_boundary_parent(
        internal_shard_nodes.where(is_shard_root)
    ).selectExpr(
        "node", "parent_shard AS parent", "parent AS label", "X'' AS shard", *below_cols
    )
    descendant_sums = _aggregate_shards(shard_roots, below_cols, queue_rows).selectExpr(
        "label AS node", "0L AS n_tops", *below_cols
    )
    cross_shard_sums = boundary_nodes.select(descendant_sums.columns).union(
        descendant_sums
    )
    cross_shard_sums = cross_shard_sums.groupBy("node").agg(
        F.expr("sum(n_tops) n_tops"), *build_sum_exprs(below_cols)
    )
    final_pass_input = (
        internal_shard_nodes.drop(*below_cols)
        .join(cross_shard_sums.hint("merge"), "node", "left")
        .fillna(0, ["n_tops", *below_cols])
    )
    col_pairs = zip([*values, "n_children"], [*below_cols, "n_tops"], strict=True)
    internal_sums = _aggregate_shards(
        final_pass_input, below_cols, queue_rows
    ).withColumns(
        {
            local_col: F.col(local_col) + F.col(delta_col)
            for local_col, delta_col in col_pairs
        }
    )

    subtree_sums = (
        joined_df.where(F.isnull(below_cols[0]))
        .select(local_sums.columns)
        .union(internal_sums.select(local_sums.columns))
    )
    labeled_df = join_boundary_parent(subtree_sums).withColumn(
        "parent_label", F.coalesce("parent_label", "joint_label")
    )
    return labeled_df.select(local_sums.columns)
