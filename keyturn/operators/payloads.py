"""Convert between typed observations and the exchange schema, which stores the payload as JSON in ``vals``."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from keyturn.functions.json_values import is_single_json_value, to_json_string
from keyturn.joins import broadcast_if_small
from keyturn.model import DAY_S
from keyturn.sources.schemas import (
    JSON_ROW_SCHEMA,
    LONG,
    PAYLOAD_SCHEMA,
    TEXT,
    build_schema,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
# Bytes that each ``parse_streaming_payloads`` task buffers before grouping repeated rows.
_MAX_COLLECTED_BYTES = 32 << 20


def parse_payloads_per_row(json_rows: DataFrame) -> DataFrame:
    """Parse each row's payload into columns and add a ``readable`` flag. Supports streaming DataFrames.

    Fields of the wrong type become null. A row is readable if ``vals`` is a single complete JSON object
    containing a key tag or a return code.
    """
    # The generator blocks predicate pushdown, which would parse the same JSON again for each filter.
    parsed = json_rows.select(
        "*",
        F.inline(
            F.array(
                F.from_json(
                    "vals",
                    build_schema(PAYLOAD_SCHEMA, flaw=TEXT),
                    _STRICT_JSON_OPTIONS,
                )
            )
        ),
    )
    has_required_field = F.expr("key_tag IS NOT NULL OR return_code IS NOT NULL")
    is_trivially_complete = F.expr("flaw IS NULL AND instr(vals, '}') = length(vals)")
    return parsed.withColumn(
        "readable",
        has_required_field & (is_trivially_complete | is_single_json_value("vals")),
    ).drop("flaw")


def parse_payloads(json_rows: DataFrame) -> DataFrame:
    """Batch variant of ``parse_payloads_per_row`` that parses each distinct payload only once.

    There are about as many distinct payloads as DNS keys, and a lookup is much cheaper than parsing. If there
    are too many to broadcast, this falls back to per-row parsing; rows are never shuffled by payload.
    """
    payload_lookup, is_small = broadcast_if_small(
        parse_payloads_per_row(json_rows.select("vals").distinct())
    )
    return (
        json_rows.join(payload_lookup, "vals")
        if is_small
        else parse_payloads_per_row(json_rows)
    )


def parse_streaming_payloads(json_rows: DataFrame) -> DataFrame:
    """Streaming variant of ``parse_payloads_per_row`` that groups a VP's repeated payloads before parsing.

    Same-day rows that differ only in timestamp are merged, with all timestamps in ``times`` and the earliest in ``ts``.
    Grouping runs per task in Arrow because a ``groupBy`` would be stateful, so some duplicates may remain unmerged.
    """
    key_schema = json_rows.drop("ts").schema
    max_bytes = _MAX_COLLECTED_BYTES

    def aggregate_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        with_day = table.append_column("day", pc.divide(table["ts"], DAY_S))
        groups = with_day.group_by([*key_schema.names, "day"], use_threads=False)
        aggregated = groups.aggregate([("ts", "list")])
        return (
            aggregated.select(key_schema.names)
            .append_column("times", aggregated["ts_list"])
            .to_batches()
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            if (buffered_bytes := buffered_bytes + batch.nbytes) >= max_bytes:
                yield from aggregate_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from aggregate_batches(buffer)

    parsed = parse_payloads_per_row(
        json_rows.mapInArrow(
            aggregate_partition, build_schema(key_schema, times=ArrayType(LONG))
        )
    )
    return parsed.withColumn("ts", F.array_min("times"))


def to_json_rows(observations: DataFrame) -> DataFrame:
    """Serialize typed observations to the exchange schema, omitting null payload fields."""
    json_fields = (
        F.concat(
            F.lit(f'"{field.name}": '),
            to_json_string(field.name) if field.dataType == TEXT else F.col(field.name),
        )
        for field in PAYLOAD_SCHEMA
    )
    vals = F.concat(F.lit("{"), F.concat_ws(", ", *json_fields), F.lit("}"))
    return observations.withColumn("vals", vals).select(JSON_ROW_SCHEMA.names)
