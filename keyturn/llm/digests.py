"""Compute a digest of each group's ids, for groups of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

# Ids are serialised in chunks that each cover a range of 2 ** _CHUNK_BITS consecutive values.
_CHUNK_BITS = 12
_ROWS_PER_BATCH = 4096


def compute_id_digests(members: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """Return each group's hex ``sha256`` of its distinct integer ids, sorted ascending and joined as comma-separated decimals.

    The string is built in chunks across many tasks. Only the hashing is sequential, and it holds one chunk at a time.
    """
    chunks = members.groupBy(
        group_col, F.shiftright(id_col, _CHUNK_BITS).alias("piece")
    ).agg(F.array_join(F.sort_array(F.collect_set(id_col)), ",").alias("ids"))
    output_schema = members.select(
        group_col, F.lit("").alias("sha256")
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def hash_chunks(rows: Iterator[dict]) -> str:
        digest = hashlib.sha256(next(rows)["ids"].encode())
        for row in rows:
            digest.update(f",{row['ids']}".encode())
        return digest.hexdigest()

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter(group_col),
        )
        digests = (
            {group_col: key, "sha256": hash_chunks(rows)} for key, rows in groups
        )
        while output_rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        chunks.repartition(group_col)
        .sortWithinPartitions(group_col, "piece")
        .mapInArrow(hash_groups, output_schema)
    )
