"""Test helpers for building input tables and DNS messages, comparing results, injecting faults and inspecting plans."""

from __future__ import annotations

import base64
import os
import struct
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema

from keyturn.definitions import get_definition_sql
from keyturn.sources.filesystem import HadoopPath
from keyturn.sources.schemas import INPUT_TABLE_SCHEMAS
from keyturn.sources.tables import PartitionedTable

MIDNIGHT_TS = 1741564800  # 2025-03-10 00:00 UTC


def make_arrow_table(table_name: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    schema = to_arrow_schema(INPUT_TABLE_SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, and omitted trailing columns are null."""
    data_dir.mkdir(exist_ok=True)
    for name in INPUT_TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_reference_sql_arrow(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as conn:
        for table in INPUT_TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(conn.sql(get_definition_sql(name)))


def run_reference_sql(name: str, data_dir: str) -> list[Row]:
    return [Row(**row) for row in run_reference_sql_arrow(name, data_dir).to_pylist()]


def _to_hashable(value):
    if isinstance(value, float):
        return round(value, 9)
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    missing = list((expected_counts - actual_counts).elements())
    extra = list((actual_counts - expected_counts).elements())
    assert (
        not missing and not extra
    ), f"{len(missing)} missing: {missing[:3]}; {len(extra)} extra: {extra[:3]}"


def encode_dns_name(name: str) -> bytes:
    labels = [label.encode("latin-1") for label in name.split(".") if label]
    return b"".join(bytes([len(label)]) + label for label in labels) + b"\0"


def encode_dns_record(
    owner: bytes, rr_type: int, rdata: bytes, ttl: int = 3600
) -> bytes:
    return owner + struct.pack("!HHIH", rr_type, 1, ttl, len(rdata)) + rdata


def encode_dns_message(
    qname: str, records: Sequence[bytes] = (), rcode: int = 0, truncated: bool = False
) -> bytes:
    header = struct.pack(
        "!6H", 1, 0x8180 | truncated << 9 | rcode, 1, len(records), 0, 0
    )
    return (
        header + encode_dns_name(qname) + struct.pack("!HH", 48, 1) + b"".join(records)
    )


# DNS compression pointer to the QNAME in the question section.
QNAME_POINTER = b"\xc0\x0c"


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def compute_key_tag(rdata: bytes) -> int:
    total = 256 * sum(rdata[0::2]) + sum(rdata[1::2])
    return sum(divmod(total, 65536)) % 65536


# Maps each table with a pending injected failure to its remaining writes, including the one that fails.
_writes_until_failure: dict[str, int] = {}


def _should_fail_write(table_folder: str) -> bool:
    if table_folder not in _writes_until_failure:
        return False
    _writes_until_failure[table_folder] -= 1
    return not _writes_until_failure[table_folder]


@contextmanager
def crashes_enabled() -> Iterator[None]:
    """Install the fault injection patches that ``crash_at_write`` needs. Supports concurrent jobs."""
    original_rename = HadoopPath.rename
    original_write = PartitionedTable._write

    def rename_or_crash(source: HadoopPath, target: HadoopPath) -> None:
        if _should_fail_write(target.text.rpartition("/")[0]):
            raise RuntimeError("crash made up for the test")
        original_rename(source, target)

    def write_or_crash(table: PartitionedTable, df: DataFrame, *args) -> None:
        if not _should_fail_write(table.path):
            return original_write(table, df, *args)
        *_, innermost_col = table.partitions
        last_partition = max(table.values_of(df)[innermost_col], default="")
        original_write(
            table,
            df.where(table.partitions[innermost_col].cast("string") == last_partition),
            *args,
        )
        raise RuntimeError("crash made up for the test")

    with patch.object(HadoopPath, "rename", rename_or_crash), patch.object(
        PartitionedTable, "_write", write_or_crash
    ):
        yield


@contextmanager
def crash_at_write(table_folder: str, number: int) -> Iterator[None]:
    """Inject a failure at the ``number``-th write to a table and assert that the enclosed job raises it.

    For a partitioned table, only the last partition is written before the failure, which is the worst case.
    """
    _writes_until_failure[table_folder] = number
    try:
        with pytest.raises(Exception, match="crash made up"):
            yield
    finally:
        del _writes_until_failure[table_folder]


def corrupt_files(files: Iterable[Path]) -> None:
    """Corrupt files while preserving their size and timestamps, so that tests can verify they are never read."""
    for file in files:
        original_stat = file.stat()
        file.write_bytes(b"?" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def get_executed_plan_nodes(df: DataFrame) -> list:
    """Execute ``df`` and return all nodes of its physical plan."""
    df.collect()

    def flatten_plan(node) -> list:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return flatten_plan(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        children = (node.children().apply(idx) for idx in range(node.children().size()))
        return [
            node,
            *(descendant for child in children for descendant in flatten_plan(child)),
        ]

    return flatten_plan(df._jdf.queryExecution().executedPlan())


def _sum_operator_metric(
    df: DataFrame, operator: str, metric: str, schema_substring: str
) -> int:
    nodes = (
        node
        for node in get_executed_plan_nodes(df)
        if node.nodeName().startswith(operator)
    )
    return sum(
        node.metrics().apply(metric).value()
        for node in nodes
        if schema_substring in node.schema().catalogString()
    )


def count_shuffled_rows(df: DataFrame, schema_substring: str) -> int:
    """Execute ``df`` and count the rows written by shuffle exchanges whose schema contains ``schema_substring``."""
    return _sum_operator_metric(
        df, "Exchange", "shuffleRecordsWritten", schema_substring
    )


def count_scanned_rows(df: DataFrame, schema_substring: str) -> int:
    """Execute ``df`` and count the rows in row groups read by scans whose schema contains ``schema_substring``."""
    return _sum_operator_metric(df, "Scan parquet", "numOutputRows", schema_substring)


def count_broadcast_rows(df: DataFrame, schema_substring: str) -> int:
    """Execute ``df`` and count the rows sent by broadcast exchanges whose schema contains ``schema_substring``."""
    return _sum_operator_metric(
        df, "BroadcastExchange", "numOutputRows", schema_substring
    )
