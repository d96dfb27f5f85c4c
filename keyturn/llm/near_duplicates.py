"""Cluster near-duplicate documents without enumerating all pairs within a cluster.

1. Documents with identical shingle sets are collapsed to a single representative.
2. MinHash LSH assigns the representatives to buckets. Documents that share buckets are candidates, and candidates
   with the same minimum id across their buckets form a family. Only the candidates' texts are read again.
3. Each family is partitioned into blocks of bounded size, within which links are estimated and then verified. A
   large family is partitioned in two different ways, so that its blocks connect at a cost linear in its size.
4. Buckets that still span multiple components and multiple blocks are unresolved. Their signatures are compared
   tile by tile, skipping pairs within a bucket's largest component. Likely matches are sent to the tile for their
   pair of blocks and verified there.

Every LSH candidate pair is therefore either tested or already connected. Bucket sizes are never capped.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyturn.graphs import find_connected_components
from keyturn.llm import arrays, tiles
from keyturn.llm.joins import join_decisions, salted_join_totals
from keyturn.llm.minhash import MIN_SHARED_BANDS, MinHash
from keyturn.llm.texts import Fields, TextBatch, with_text_fields
from keyturn.sources.scratch import materialize, release

_LINKS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class TileSizes:
    """Limits on how much data a task holds at once. They affect performance, but not the resulting clusters."""

    block_docs: int = 512
    block_shingles: int = 1 << 19
    signatures: int = 2048


def _compute_sketches(docs: DataFrame, sketch: MinHash) -> DataFrame:
    def compute_fields(texts: TextBatch) -> Fields:
        shingles, offsets = sketch.shingle_sets(texts)
        min_hashes = sketch.minima(shingles, offsets)
        checksums = np.column_stack(
            [
                arrays.list_sums(values, offsets)
                for values in (shingles, arrays.mix64(shingles))
            ]
        )
        return {
            "n_shingles": np.diff(offsets),
            "digest": pa.Array.from_buffers(
                pa.binary(16), len(texts), [None, pa.py_buffer(checksums)]
            ),
            "bands": arrays.matrix_to_list_array(sketch.band_keys(min_hashes)),
        }

    schema = "n_shingles long, digest binary, bands array<long>"
    return materialize(with_text_fields(docs, compute_fields, schema).drop("text"))


def _find_candidates(
    docs: DataFrame, representatives: DataFrame, sketch: MinHash
) -> DataFrame:
    """Return the documents that share LSH ``buckets``, with their ``family``, ``signature`` and ``shingles``."""

    def compute_fields(texts: TextBatch) -> Fields:
        shingles, offsets = sketch.shingle_sets(texts)
        return {
            "n_shingles": np.diff(offsets),
            "signature": arrays.matrix_to_list_array(
                sketch.signatures(sketch.minima(shingles, offsets))
            ),
            "shingles": arrays.to_list_array(shingles.view(np.int64), offsets),
        }

    doc_buckets = representatives.select("doc_id", F.explode("bands").alias("bucket"))
    bucket_stats = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("lowest"), F.count("*").alias("n_rows")
    )
    shared_buckets = materialize(bucket_stats.filter("n_rows > 1"))
    memberships = (
        salted_join_totals(doc_buckets, shared_buckets, "bucket")
        .groupBy("doc_id")
        .agg(F.min("lowest").alias("family"), F.collect_list("bucket").alias("buckets"))
        .filter(F.size("buckets") >= MIN_SHARED_BANDS)
    )
    candidate_docs = docs.join(memberships.hint("merge"), "doc_id").distinct()
    schema = "n_shingles long, signature array<long>, shingles array<long>"
    candidates = materialize(
        with_text_fields(candidate_docs, compute_fields, schema).drop("text")
    )
    release(shared_buckets)
    return candidates


def _assign_blocks(candidates: DataFrame, sizes: TileSizes) -> DataFrame:
    """Assign each candidate a ``block`` and ``second_block`` within its family. They differ only in large families."""
    doc_cost = F.greatest(
        F.col("n_shingles"), F.lit(sizes.block_shingles // sizes.block_docs)
    )
    n_blocks = F.ceil(F.sum(doc_cost) / sizes.block_shingles).alias("n_blocks")
    families = materialize(
        candidates.groupBy("family").agg(n_blocks, F.count("*").alias("n_rows"))
    )

    def block_id(seed: int) -> Column:
        salt = F.least(F.lit(seed), F.col("n_blocks") - 1)
        return F.xxhash64(
            "family", salt, F.pmod(F.xxhash64("doc_id", salt), "n_blocks")
        )

    return salted_join_totals(candidates, families, "family").withColumns(
        {"block": block_id(0), "second_block": block_id(1)}
    )


def _verify_links(tiled_docs: DataFrame, sketch: MinHash) -> DataFrame:
    grouped = tiled_docs.select("tile", "component", "signature", "shingles").groupBy(
        "tile"
    )
    return grouped.applyInArrow(
        lambda tile: tiles.verify_links(tile, sketch), tiles.LINKS_SCHEMA
    )


def _find_components(links: DataFrame) -> DataFrame:
    """Map each linked id (``higher``) to the root id of its connected component (``lower``). Roots have no row."""
    links = materialize(links)
    n_partitions = max(ceil(links.count() / _LINKS_PER_TASK), 1)
    components = find_connected_components(
        links.coalesce(n_partitions).mapInArrow(tiles.as_stars, tiles.LINKS_SCHEMA)
    )
    release(links)
    return components


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(
        components.toDF("doc_id", "component").hint("merge"), "doc_id", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _assign_unresolved_tiles(
    labelled_docs: DataFrame, sketch: MinHash, sizes: TileSizes
) -> DataFrame:
    """Return each ``doc_id`` with every ``tile`` (pair of blocks) in which it may have an undiscovered link."""
    doc_buckets = labelled_docs.withColumn("bucket", F.explode("buckets")).drop(
        "buckets"
    )
    component_stats = doc_buckets.groupBy("bucket", "component").agg(
        F.count("*").alias("size"),
        F.min("block").alias("low"),
        F.max("block").alias("high"),
    )
    unresolved_buckets = materialize(
        component_stats.groupBy("bucket")
        .agg(
            F.sum("size").alias("n_rows"),
            F.max_by("component", "size").alias("largest"),
            F.ceil((F.sum("size") - F.max("size")) / sizes.signatures).alias(
                "outer_sides"
            ),
            F.ceil(F.max("size") / sizes.signatures).alias("inner_sides"),
            (F.min("low") < F.max("high")).alias("spans_blocks"),
        )
        .filter("outer_sides > 0 AND spans_blocks")
    )
    # Hash-partition the largest component into inner sides and the rest into outer sides, which are numbered first.
    # A tile is a pair of sides whose first side is always outer, so inner sides are never compared with each other.
    is_outer = F.col("component") != F.col("largest")
    row_hash = F.xxhash64("doc_id", "bucket")
    n_outer = F.col("outer_sides")
    n_inner = F.col("inner_sides")
    side = F.when(is_outer, F.pmod(row_hash, n_outer)).otherwise(
        n_outer + F.pmod(row_hash, n_inner)
    )
    other_side = F.explode(
        F.sequence(F.lit(0), F.when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1)
    )
    return (
        salted_join_totals(doc_buckets, unresolved_buckets, "bucket")
        .select(
            "bucket",
            "doc_id",
            "component",
            "block",
            "signature",
            side.alias("side"),
            other_side.alias("faced"),
        )
        .withColumns(
            {"first": F.least("side", "faced"), "second": F.greatest("side", "faced")}
        )
        .withColumn("asks", F.col("side") == F.col("first"))
        .drop("side", "faced")
        .groupBy("bucket", "first", "second")
        .applyInArrow(
            lambda tile: tiles.find_candidate_blocks(tile, sketch),
            "doc_id long, block long, partners array<long>",
        )
        .groupBy("doc_id", "block")
        .agg(F.array_distinct(F.flatten(F.collect_set("partners"))).alias("partners"))
        .withColumn("partner", F.explode("partners"))
        .select(
            "doc_id",
            F.xxhash64(
                F.least("block", "partner"), F.greatest("block", "partner")
            ).alias("tile"),
        )
    )


def find_near_duplicates(
    docs: DataFrame, sketch: MinHash | None = None, sizes: TileSizes | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every input row.

    ``component_id`` is the minimum id in the connected component, and that document is the one kept. Every link
    is verified against the full shingle sets. The false negative rate is about 1 in 100,000 for a pair exactly at
    the threshold, and far lower for more similar pairs.

    A text that is null or has no words is never linked. Rows with the same id are treated as one document with
    the links of all its texts. A row with a null id is never linked, has a null component and is kept.
    """
    sketch = sketch or MinHash()
    sizes = sizes or TileSizes()
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    doc_sketches = _compute_sketches(docs, sketch)
    valid_sketches = doc_sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = materialize(
        valid_sketches.groupBy("digest", "bands").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows")
        )
    )
    duplicate_digests = representatives.filter("n_rows > 1").select(
        "digest", "n_rows", F.col("doc_id").alias("lower")
    )
    exact_links = salted_join_totals(
        valid_sketches, duplicate_digests, "digest"
    ).select("doc_id", "lower")

    candidates = _find_candidates(docs, representatives, sketch)
    blocked_docs = _assign_blocks(candidates, sizes)
    block_tiles = blocked_docs.withColumn(
        "tile", F.explode(F.array_distinct(F.array("block", "second_block")))
    )
    block_components = _find_components(
        _verify_links(block_tiles.withColumn("component", F.col("doc_id")), sketch)
    )

    labelled_docs = materialize(
        _with_component(
            blocked_docs.select("doc_id", "block", "buckets", "signature"),
            block_components,
        )
    )
    cross_block_tiles = _with_component(
        _assign_unresolved_tiles(labelled_docs, sketch, sizes), block_components
    )
    cross_block_links = _verify_links(
        candidates.join(cross_block_tiles.hint("merge"), "doc_id"), sketch
    )

    components = _find_components(
        block_components.union(cross_block_links).union(exact_links)
    )
    release(representatives, candidates, block_components, labelled_docs)
    return _with_component(
        doc_sketches.select("doc_id", "n_shingles"), components
    ).select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("component").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, sketch: MinHash | None = None) -> DataFrame:
    """Filter ``docs`` to the rows ``find_near_duplicates`` keeps. For duplicate ids, keep the text that sorts first."""
    clusters = find_near_duplicates(docs, sketch).filter(F.col("doc_id").isNotNull())
    duplicate_ids = materialize(
        clusters.groupBy("doc_id")
        .agg(F.count_if("kept").alias("n_kept"))
        .filter("n_kept != 1")
    )
    joined, n_kept_col = join_decisions(docs, duplicate_ids)
    deduplicated = joined.filter(F.col(n_kept_col).isNull())
    if not duplicate_ids.filter("n_kept > 1").isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("text", F.to_json(F.struct("*")))
        )
        deduplicated = deduplicated.union(
            joined.filter(F.col(n_kept_col) > 1)
            .withColumn(n_kept_col, row_number)
            .filter(F.col(n_kept_col) == 1)
        )
    return deduplicated.drop(n_kept_col)
