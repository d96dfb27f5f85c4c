"""Tests for the conversation prefix trie. All conversations are synthetic test data."""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from keyturn.llm import prefix_trie
from keyturn.llm.digests import compute_id_digests
from keyturn.llm.prefix_trie import ShardSizes, build_trie
from keyturn.llm.spilling_queue import SpillingQueue
from tests.support import assert_same_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
OUTPUT_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = {
        prefix: sum(other[:-1] == prefix for other in ids_by_prefix if other)
        for prefix in ids_by_prefix
    }
    rows = []
    for prefix, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        saved_tokens = sum(
            (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
            for node in subtree
            if node
        )
        parent_conv_id = min(ids_by_prefix[prefix[:-1]]) if prefix else None
        n_leaves = sum(not child_counts[node] for node in subtree)
        rows.append(
            (
                min(ids),
                len(prefix),
                parent_conv_id,
                len(ids),
                child_counts[prefix],
                n_leaves,
                saved_tokens,
            )
        )
    return rows


def to_turn_rows(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [
        (conv_id, 3 * i - 7, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


@pytest.mark.parametrize(
    "sizes",
    [ShardSizes(), ShardSizes(5, 3, 2), ShardSizes(1, 1, 1)],
    ids=["few shards", "shards in layers, queues that spill", "a shard per node"],
)
def test_trie_matches_brute_force(spark, sizes):
    rng = Random(1)
    turn_choices = [
        ("user", "Hi"),
        ("user", "Hi"),
        ("user", "Hi"),
        ("assistant", "Hi"),
        ("user", "é😀!"),
    ]
    conversations = {
        7 * n - 300: rng.choices(turn_choices, k=rng.randint(0, 11)) for n in range(150)
    }
    turns_df = spark.createDataFrame(
        to_turn_rows(conversations), TURNS_SCHEMA
    ).repartition(3)
    trie = build_trie(
        turns_df,
        spark.createDataFrame(
            [(conv_id,) for conv_id in conversations], "conv_id long"
        ),
        sizes=sizes,
    )
    nodes = trie.nodes.collect()
    assert_same_rows(
        [[node[name] for name in OUTPUT_COLUMNS] for node in nodes],
        brute_force_trie(conversations),
    )

    depths = {bytes(node.node): node.depth for node in nodes}
    assert all(
        depths[bytes(node.parent)] == node.depth - 1 for node in nodes if node.depth
    )
    end_depths = [(end.conv_id, depths[bytes(end.node)]) for end in trie.ends.collect()]
    assert_same_rows(
        end_depths, [(conv_id, len(turns)) for conv_id, turns in conversations.items()]
    )


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, None, None),
        (1, -5, "a", long_text),
        (2, 0, "", ""),
        (2, 1, "a", long_text),
        (None, 0, "a", "ignored"),
    ]
    rows += [(3, 0, "b", "tie"), (3, 0, "a", "tie"), (3, 0, "a", "tie")]
    rows += [(4, 2**63 - 1, "a", "tie"), (5, 0, "at", "ie")]
    conflicting_columns = [
        "node",
        "parent",
        "depth",
        "stretch",
        "tokens",
        "digest",
        "count",
        "a.b c",
    ]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(conflicting_columns, F.lit("extra"))
    )
    shared_prefix = [("", ""), ("a", long_text)]
    tied_turn = ("a", "tie")
    expected = brute_force_trie(
        {
            1: shared_prefix,
            2: shared_prefix,
            3: [tied_turn, tied_turn, ("b", "tie")],
            4: [tied_turn],
            5: [("at", "ie")],
        }
    )
    assert_same_rows(build_trie(turns_df).nodes.select(OUTPUT_COLUMNS), expected)


def test_empty_input_returns_empty_trie(spark):
    trie = build_trie(spark.createDataFrame([], TURNS_SCHEMA))
    assert trie.nodes.collect() == trie.ends.collect() == []


def test_token_column_overrides_code_point_count(spark):
    rows = [
        (conv_id, turn, "user", "same", count)
        for conv_id in (1, 2, 3)
        for turn, count in enumerate((10, None))
    ]
    nodes_df = build_trie(
        spark.createDataFrame(rows, f"{TURNS_SCHEMA}, n int"), token_column="n"
    ).nodes
    assert_same_rows(
        nodes_df.select("depth", "saved_tokens"), [(0, 20), (1, 20), (2, 0)]
    )


def test_common_prefix_and_long_conversation_do_not_skew_shards(spark, monkeypatch):
    common_prefix_df = spark.range(6000).selectExpr(
        "id DIV 3 conv_id", "id % 3 turn", "if(id % 3 = 0, 'Hello', string(id)) text"
    )
    long_conv_df = spark.range(3000).selectExpr("-1L", "id", "'again'")
    original_subtree_sums = prefix_trie.with_subtree_sums
    max_shard_sizes = []

    def record_max_shard_size(nodes_df, *args):
        max_shard_sizes.append(
            nodes_df.groupBy("shard").count().agg(F.max("count")).first()[0]
        )
        return original_subtree_sums(nodes_df, *args)

    monkeypatch.setattr(prefix_trie, "with_subtree_sums", record_max_shard_size)
    nodes = build_trie(
        common_prefix_df.union(long_conv_df).withColumn("role", F.lit("user")),
        sizes=ShardSizes(50, 100),
    ).nodes.collect()
    assert max_shard_sizes == [100] and len(nodes) == 1 + 1 + 4000 + 3000
    top_nodes = [
        [node[name] for name in OUTPUT_COLUMNS] for node in nodes if node.depth < 2
    ]
    root = (-1, 0, None, 2001, 2, 2001, 9995)
    greeting = (0, 1, -1, 2000, 2000, 2000, 9995)
    assert_same_rows(top_nodes, [root, greeting, (-1, 1, -1, 1, 1, 1, 0)])


@pytest.mark.parametrize("capacity", [1, 40])
def test_spilling_queue_matches_in_memory_heap_and_removes_spill_files(
    tmp_path, capacity
):
    rng, heap, max_files = Random(2), [], 0
    with SpillingQueue(str(tmp_path), capacity) as queue:
        for step in range(4000):
            if heap and rng.random() < (0.2 if step < 2500 else 0.9):
                assert queue.peek() == queue.pop() == heapq.heappop(heap)
            else:
                entry = (rng.randrange(500), step)
                queue.push(entry)
                heapq.heappush(heap, entry)
            max_files = max(max_files, len(list(tmp_path.iterdir())))
        assert bool(queue) == bool(heap)
    assert max_files == 16 and not list(tmp_path.iterdir())


def test_digest_hashes_ids_in_numeric_order_across_chunks(spark):
    groups = {"many": [*range(-9000, 9000, 7), 2**63 - 1], "one": [10]}
    members_df = spark.createDataFrame(
        [(name, n) for name, ids in groups.items() for n in ids], "name string, id long"
    )
    expected = [
        (name, hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        for name, ids in groups.items()
    ]
    assert_same_rows(
        compute_id_digests(members_df.repartition(3), "name", "id"), expected
    )
