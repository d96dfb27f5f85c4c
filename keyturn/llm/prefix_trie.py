"""Build a prefix trie over conversation turns and compute the tokens saved by sharing each prefix.

A node represents a prefix of turns. Its id combines its depth, inverted so that ids sort in reverse level order, with
a 128-bit hash of its turns and their positions. Texts are hashed map-side and never shuffled. Conversations are
processed in chunks of turns (the ``stretch`` column), so even a very long one is never sorted in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyturn.joins import join_lookup
from keyturn.llm.time_forward import with_subtree_sums
from keyturn.sources.scratch import materialize, release

_HASH_HALVES = ("high", "low")
_CHUNK_KEY = ["conv_id", "stretch"]


@dataclass(frozen=True)
class ShardSizes:
    """Limits that control how the work is partitioned. They never affect the result.

    A trie shard spans at most ``turns`` levels and has at most ``conversations`` passing through it. Each task's
    queue holds ``queue_rows`` nodes in memory and spills the rest to the shared directory.
    """

    conversations: int = 4096
    turns: int = 1024
    queue_rows: int = 100_000


class PrefixTrie(NamedTuple):
    """The trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node``. See ``build_trie``."""

    nodes: DataFrame
    ends: DataFrame


def _preceding_chunks_window() -> Window:
    return (
        Window.partitionBy("conv_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_depths(
    turns: DataFrame, *tiebreakers: str, stretch_turns: int = ShardSizes.turns
) -> DataFrame:
    """Add ``depth`` (1-based position, ordered by ``turn`` then ``tiebreakers``) and the conversation's ``n_turns``."""
    chunked = turns.withColumn("stretch", F.expr(f"turn DIV {stretch_turns}"))
    chunk_counts = chunked.groupBy(_CHUNK_KEY).count()
    offsets = chunk_counts.select(
        F.struct(_CHUNK_KEY).alias("of_stretch"),
        F.sum("count").over(_preceding_chunks_window()).alias("offset"),
        F.sum("count").over(Window.partitionBy("conv_id")).alias("n_turns"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("of_stretch").orderBy("turn", *tiebreakers)
    )
    return (
        chunked.withColumn("of_stretch", F.struct(_CHUNK_KEY))
        .join(offsets.hint("merge"), "of_stretch")
        .select(
            *turns.columns,
            (F.coalesce("offset", F.lit(0)) + row_number).alias("depth"),
            "n_turns",
        )
    )


def _node_id(depth: Column, *hash_halves: Column) -> Column:
    hex_parts = (F.lpad(F.hex(half), 16, "0") for half in hash_halves)
    return F.unhex(F.concat(F.lpad(F.hex(0xFFFFFFFF - depth), 8, "0"), *hex_parts))


def _build_edges(hashed_turns: DataFrame) -> DataFrame:
    """Return one edge from ``parent`` to ``node`` per turn. A prefix's hash is the XOR of its turns' hashes."""
    running_window = Window.partitionBy(_CHUNK_KEY).orderBy("depth")
    chunk_hashes = hashed_turns.groupBy(_CHUNK_KEY).agg(
        *(F.bit_xor(half).alias(half) for half in _HASH_HALVES)
    )
    preceding_hashes = chunk_hashes.select(
        *_CHUNK_KEY,
        *(
            F.bit_xor(h).over(_preceding_chunks_window()).alias(f"{h}_in")
            for h in _HASH_HALVES
        ),
    )
    prefix_hashes = {
        f"{h}_all": F.bit_xor(h)
        .over(running_window)
        .bitwiseXOR(F.coalesce(f"{h}_in", F.lit(0)))
        for h in _HASH_HALVES
    }
    depth = F.col("depth")
    return (
        hashed_turns.join(preceding_hashes.dropna().hint("merge"), _CHUNK_KEY, "left")
        .withColumns(prefix_hashes)
        .select(
            *(*_CHUNK_KEY, "depth", "tokens", "is_last"),
            _node_id(depth, *map(F.col, prefix_hashes)).alias("node"),
            _node_id(
                depth - 1, *(F.expr(f"{half}_all ^ {half}") for half in _HASH_HALVES)
            ).alias("parent"),
        )
    )


def _with_shards(steps: DataFrame, sizes: ShardSizes) -> DataFrame:
    """Add each edge's ``shard``. Shards start at every chunk and below nodes that too many conversations continue from."""
    hot_parents = (
        steps.filter("depth > 1")
        .groupBy("parent")
        .count()
        .filter(F.col("count") > sizes.conversations)
    )
    is_shard_root = F.col("count").isNotNull() | (
        F.col("depth") == F.col("stretch") * sizes.turns + 1
    )
    shard_root = F.last(F.when(is_shard_root, F.col("node")), ignorenulls=True).over(
        Window.partitionBy(_CHUNK_KEY).orderBy("depth")
    )
    return join_lookup(steps, hot_parents, ["parent"], ["conv_id"], "left").select(
        *steps.columns, shard_root.alias("shard")
    )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    token_column: str | None = None,
    sizes: ShardSizes | None = None,
) -> PrefixTrie:
    """Build the prefix trie of ``turns (conv_id, turn, role, text)``. ``conversations`` may add ids that have no turns.

    A node's members are the conversations that start with its prefix. Each row of ``nodes`` has:

    - ``node``, ``parent`` and ``depth``; the root has depth 0, no text and no parent;
    - ``conv_id`` and ``parent_conv_id``: the minimum member id of the node and of its parent;
    - ``n_convs``, ``n_children`` and ``n_leaves``: the number of members, children and leaves in its subtree;
    - ``saved_tokens``: the subtree sum of each node's last-turn token count times ``n_convs - 1``. Tokens are code
      points, unless ``token_column`` provides a count, in which case a node uses the maximum and null counts as 0.

    A null ``turn`` sorts first, and a null role or text is treated as empty. Turns with the same number, including
    duplicate rows, all count and are ordered by role and then text hash. Rows with a null ``conv_id`` and any extra
    columns are ignored. If there are no conversations, the trie is empty and has no root.
    """
    sizes = sizes or ShardSizes()
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    tokens = F.coalesce(token_column, F.lit(0)) if token_column else F.length(text)
    turn_digests = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        role.alias("role"),
        F.unhex(F.md5(text)).alias("digest"),
        tokens.cast("long").alias("tokens"),
    ).dropna(subset="conv_id")
    hashed_turns = materialize(
        with_depths(turn_digests, "role", "digest", stretch_turns=sizes.turns).select(
            *("conv_id", "depth", "tokens"),
            F.expr(f"(depth - 1) DIV {sizes.turns} AS stretch"),
            F.expr("depth = n_turns AS is_last"),
            *(
                F.xxhash64(F.lit(half), "depth", "role", "digest").alias(half)
                for half in _HASH_HALVES
            ),
        )
    )
    edges = materialize(_build_edges(hashed_turns))
    release(hashed_turns)

    root_rows = edges.filter("depth = 1").selectExpr("conv_id", "false AS is_last")
    if conversations is not None:
        conversation_ids = conversations.selectExpr("bigint(conv_id)", "true").dropna()
        root_rows = (
            root_rows.union(conversation_ids)
            .groupBy("conv_id")
            .agg(F.min("is_last").alias("is_last"))
        )
    zero = F.lit(0).cast("long")
    root_id = _node_id(zero, zero, zero)
    root_rows = root_rows.withColumns(
        {"depth": zero, "tokens": zero, "node": root_id, "shard": root_id}
    )

    nodes = (
        _with_shards(edges, sizes)
        .unionByName(root_rows, allowMissingColumns=True)
        .groupBy("node", "parent", "shard", "depth")
        .agg(
            F.min("conv_id").alias("label"),
            F.count("*").alias("n_convs"),
            F.min("is_last").cast("long").alias("n_leaves"),
            ((F.count("*") - 1) * F.max("tokens")).alias("saved_tokens"),
        )
    )
    node_totals = with_subtree_sums(
        nodes, ["n_leaves", "saved_tokens"], sizes.queue_rows
    ).selectExpr(
        *(
            "node",
            "parent",
            "depth",
            "label AS conv_id",
            "parent_label AS parent_conv_id",
        ),
        *("n_convs", "n_children", "n_leaves", "saved_tokens"),
    )
    terminal_nodes = (
        edges.unionByName(root_rows, allowMissingColumns=True)
        .filter("is_last")
        .select("conv_id", "node")
    )
    return PrefixTrie(node_totals, terminal_nodes)
