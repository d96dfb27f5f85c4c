"""Joins between large, skewed fact tables and lookup tables that grow with the number of zones."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyturn.functions.bloom import might_contain
from keyturn.sources.filesystem import estimate_input_bytes
from keyturn.sources.scratch import materialize

# A row that takes 4 bytes in Parquet can take 64 bytes in memory.
_DECOMPRESSION_FACTOR = 16
# Hash table overhead per row, in addition to the row data.
_HASH_ENTRY_BYTES = 64
# Spark's size limits apply to compressed bytes. Broadcast and per-task hash tables may use these multiples in memory.
_BROADCAST_ROOM, _PARTITION_ROOM = 8, 4
# Number of tasks across which the rows of a single join key are distributed.
NUM_SALTS = 16
# Cell widths of the ``join_ranges`` grids, in log2 seconds: about 18 hours, 12 days, half a year and so on.
_GRID_BITS = range(16, 64, 4)
_CELLS_PER_RANGE = 1 << _GRID_BITS.step


def _get_size_conf(df: DataFrame, name: str, default: str) -> int:
    setting = df.sparkSession.conf.get(name, default).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return _get_size_conf(df, "spark.sql.autoBroadcastJoinThreshold", "10m")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the files behind ``rows`` stay within the session's ``autoBroadcastJoinThreshold``, even unpacked.

    Spark makes a like test for a plain table, but it sizes a join as the product of its inputs, so it
    would shuffle all observations before noticing that the registry joined to its zones is small.
    """
    return estimate_input_bytes(df) * _DECOMPRESSION_FACTOR <= _get_broadcast_threshold(
        df
    )


def _estimate_hash_table_bytes(df: DataFrame) -> int:
    return df.count() * (df._jdf.schema().defaultSize() + _HASH_ENTRY_BYTES)


def broadcast_if_small(
    lookup: DataFrame, only_tiny: bool = False
) -> tuple[DataFrame, bool]:
    """Add a broadcast hint to ``lookup`` if it is small enough, and return ``(lookup, is_broadcast)``.

    ``lookup`` must be no larger than its source tables. If those pass ``fits_broadcast``, it is broadcast directly.
    Otherwise it is materialized, and broadcast if its files are within the threshold and its estimated hash table
    is within eight times the threshold. With ``only_tiny``, its uncompressed size must be within the threshold.
    """
    if not fits_broadcast(lookup):
        lookup, threshold = materialize(lookup), _get_broadcast_threshold(lookup)
        if not fits_broadcast(lookup):
            if (
                only_tiny
                or estimate_input_bytes(lookup) > threshold
                or _estimate_hash_table_bytes(lookup) > _BROADCAST_ROOM * threshold
            ):
                return lookup, False
    return F.broadcast(lookup), True


def with_stored_salt(facts: DataFrame, salts: int) -> DataFrame:
    """Tag the existing ``salt`` column, with values in ``[0, salts)``, so that ``join_lookup`` reuses it."""
    return facts.withMetadata("salt", {"salts": salts})


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    salts: int = NUM_SALTS,
    bounded_by: DataFrame | None = None,
    reduced: bool = False,
) -> DataFrame:
    """Join ``facts``, which may be heavily skewed on the join key, to a much smaller ``lookup``.

    If the lookup is too large for ``broadcast_if_small``, a salted join is used: the lookup is replicated ``salts``
    times and each fact row is assigned a salt from the hash of ``spread_by``. Both sides then read directly from
    a shuffle, so adaptive query execution can split any remaining skewed partitions. ``bounded_by`` is a table
    known to have at least as many rows as the lookup, whose size can be checked instead.

    Facts bucketed by ``keys`` and a stored salt are not shuffled; see ``with_stored_salt``.
    Set ``reduced`` for pre-aggregated facts. These are cheap to shuffle, so only a tiny lookup is broadcast, because
    all of a job's broadcasts are held in a single process's memory at the same time.
    """
    stored_salts = "salt" in facts.columns and facts.schema["salt"].metadata.get(
        "salts"
    )
    known_small = bounded_by is not None and fits_broadcast(bounded_by)
    lookup, is_broadcast = (
        (F.broadcast(lookup), True)
        if known_small
        else broadcast_if_small(lookup, only_tiny=reduced)
    )
    if is_broadcast:
        return (facts.drop("salt") if stored_salts else facts).join(
            lookup, list(keys), how
        )
    salted_facts = (
        facts
        if stored_salts
        else facts.withColumn("salt", F.pmod(F.hash(*spread_by), F.lit(salts)))
    )
    num_partitions = stored_salts or int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return salted_facts.join(
        _replicate_per_salt(lookup, stored_salts or salts, num_partitions),
        [*keys, "salt"],
        how,
    ).drop("salt")


def _replicate_per_salt(
    lookup: DataFrame, salts: int, num_partitions: int
) -> DataFrame:
    """Replicate ``lookup`` once per salt value and add a shuffle join hint.

    Spark estimates the replicated size from the files of a single copy, so without a hint it would broadcast every
    copy. If each partition is small enough, a shuffle hash join is used to avoid sorting the facts.
    """
    max_partition_bytes = _PARTITION_ROOM * _get_size_conf(
        lookup, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m"
    )
    replicated = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    return replicated.hint(
        "shuffle_hash"
        if estimate_input_bytes(lookup) * _DECOMPRESSION_FACTOR * salts
        <= max_partition_bytes * num_partitions
        else "merge"
    )


def join_ranges(
    facts: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    time: str,
    start: Column,
    stop: Column,
    **options: bool,
) -> DataFrame:
    """Join each fact to the ``ranges`` with the same key that contain its ``time``.

    Bounds are inclusive, and a null bound is unbounded. Joining on the key alone would produce a cross product per
    key, so this uses a binned range join. Each range is assigned to the finest grid on which it spans at most 16
    cells, and each fact probes one cell per grid in use. A range of any length therefore expands to a bounded number
    of rows, and is compared only with facts inside it or in its boundary cells.
    ``options``, such as ``reduced``, are forwarded to ``join_lookup``.
    """

    def cell_index(time_col: str, bits: int | str) -> Column:
        return F.expr(f"shiftright({time_col}, {bits})")

    bounds = {
        "range_start": F.coalesce(start, F.lit(-(2**63))),
        "range_stop": F.coalesce(stop, F.lit(2**63 - 1)),
    }
    eligible_grids = (
        F.when(
            cell_index("range_stop", n) - cell_index("range_start", n)
            < _CELLS_PER_RANGE,
            n,
        )
        for n in _GRID_BITS
    )
    binned_ranges = materialize(
        ranges.withColumns(bounds)
        .filter("range_start <= range_stop")
        .withColumn("grid", F.coalesce(*eligible_grids))
        .withColumn(
            "cell",
            F.explode(
                F.sequence(
                    cell_index("range_start", "grid"), cell_index("range_stop", "grid")
                )
            ),
        )
    )
    active_grids = F.lit(binned_ranges.agg(F.collect_set("grid")).first()[0]).cast(
        "array<int>"
    )
    binned_facts = facts.withColumn("grid", F.explode(active_grids)).withColumn(
        "cell", cell_index(time, "grid")
    )
    candidates = join_lookup(
        binned_facts, binned_ranges, [*keys, "grid", "cell"], facts.columns, **options
    )
    return candidates.filter(f"{time} BETWEEN range_start AND range_stop").drop(
        "grid", "cell", *bounds
    )


def anti_join(facts: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Left anti join ``facts`` to ``excluded_keys`` on all of the latter's columns. Optimized for few matches.

    If ``excluded_keys`` is too large to broadcast, a Bloom filter lets nearly all non-matching facts bypass the
    shuffle. Only candidate matches are shuffled and joined.
    """
    excluded_keys, is_broadcast = broadcast_if_small(excluded_keys)
    if is_broadcast:
        return facts.join(excluded_keys, excluded_keys.columns, "left_anti")
    # Wrap the hash in explode so that Spark does not recompute it for each Bloom filter bit.
    hashed_facts = facts.withColumn(
        "key_hash", F.explode(F.array(F.xxhash64(*excluded_keys.columns)))
    )
    might_match = might_contain(excluded_keys, F.col("key_hash"))
    # Including the hash in the join keys stops the optimizer from pushing the join below the filter.
    hashed_keys = excluded_keys.withColumn(
        "key_hash", F.xxhash64(*excluded_keys.columns)
    )
    false_positives = hashed_facts.filter(might_match).join(
        hashed_keys, hashed_keys.columns, "left_anti"
    )
    return false_positives.unionByName(hashed_facts.filter(~might_match)).drop(
        "key_hash"
    )


def join_node_values(
    edges: DataFrame,
    node_values: DataFrame,
    node: str,
    neighbor_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join node values to edges with ``join_lookup``. Uses two salts, as there are nearly as many nodes as edges."""
    return join_lookup(edges, node_values, [node], [neighbor_col], how, salts=2)
