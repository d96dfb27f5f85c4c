"""Schemas for the input tables and the typed observation store."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

BOOL = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_result_schema(error: DataType) -> StructType:
    response_schema = build_schema(
        dst_addr=TEXT, error=error, result=build_schema(rt=DOUBLE, abuf=TEXT)
    )
    poll_schema = build_schema(
        msm_id=LONG, prb_id=LONG, timestamp=LONG, stored_timestamp=LONG
    )
    return build_schema(
        poll_schema, response_schema, resultset=ArrayType(response_schema)
    )


RAW_RESULT_SCHEMA = _build_result_schema(error=TEXT)
# In downloaded files, an error can be any JSON value. Tables store it as a string.
DOWNLOADED_RESULT_SCHEMA = _build_result_schema(error=VariantType())

_OBSERVATION_BASE_SCHEMA = build_schema(
    msm_id=LONG, monitoring_goal=TEXT, query_type=TEXT, target=TEXT, ts=LONG, vp=TEXT
)
PAYLOAD_SCHEMA = build_schema(
    algorithm=INT, protocol=INT, flags=INT, key_tag=INT, return_code=TEXT
)
# The interchange schema, with the payload as a JSON string.
JSON_ROW_SCHEMA = build_schema(_OBSERVATION_BASE_SCHEMA, vals=TEXT)
TYPED_ROW_SCHEMA = build_schema(_OBSERVATION_BASE_SCHEMA, PAYLOAD_SCHEMA)
# Ingestion also records zone_id. It is not part of the deduplication key and is null for imported rows.
OBSERVATION_SCHEMA = build_schema(build_schema(zone_id=LONG), TYPED_ROW_SCHEMA)
REJECTED_RESPONSE_SCHEMA = build_schema(
    msm_id=LONG, prb_id=LONG, ts=LONG, dst_addr=TEXT, abuf=TEXT, reason=TEXT
)
CORRUPT_RECORD_SCHEMA = build_schema(file=TEXT, text=TEXT, reason=TEXT)

INPUT_TABLE_SCHEMAS = {
    "zones": build_schema(
        zone_id=LONG,
        zone_name=TEXT,
        ttl_dnskey=INT,
        ttl_ds=INT,
        pub_interval=INT,
        valid_name=TEXT,
        bogus_name=TEXT,
    ),
    "nameservers": build_schema(
        ns_id=LONG, zone_id=LONG, relationship=TEXT, ns_name=TEXT, addresses=TEXT
    ),
    "zone_keys": build_schema(
        key_id=LONG,
        zone_id=LONG,
        flags=INT,
        protocol=INT,
        algorithm=INT,
        public_key=TEXT,
    ),
    "measurements": build_schema(
        msm_id=LONG,
        zone_id=LONG,
        monitoring_goal=TEXT,
        query_type=TEXT,
        target=TEXT,
        ts=LONG,
        running=BOOL,
    ),
    "measurement_data": JSON_ROW_SCHEMA,
    "raw_results": RAW_RESULT_SCHEMA,
    "result_lines": build_schema(line_id=LONG, file_name=TEXT, line=TEXT),
    "excluded_vps": build_schema(zone_id=LONG, vp=TEXT),
    "exclusion_edits": build_schema(
        edit_id=LONG, zone_id=LONG, vp=TEXT, op=TEXT, edited_ts=LONG
    ),
    "monitor_commands": build_schema(
        command_id=LONG,
        zone_id=LONG,
        issued_ts=LONG,
        goal=TEXT,
        record_type=TEXT,
        verb=TEXT,
        start_date=TEXT,
        stop_date=TEXT,
    ),
    "platform_replies": build_schema(
        command_id=LONG, pos=INT, msm_id=LONG, ok=BOOL, replied_ts=LONG
    ),
    "signed_answers": build_schema(
        build_schema(
            answer_id=LONG,
            zone_id=LONG,
            monitoring_goal=TEXT,
            query_type=TEXT,
            target=TEXT,
            ts=LONG,
            vp=TEXT,
        ),
        return_code=TEXT,
        dnskeys=ArrayType(
            build_schema(flags=INT, protocol=INT, algorithm=INT, public_key=TEXT)
        ),
        ds_records=ArrayType(build_schema(key_tag=INT, algorithm=INT)),
        rrsigs=ArrayType(
            build_schema(
                type_covered=INT,
                algorithm=INT,
                key_tag=INT,
                original_ttl=INT,
                inception=LONG,
                expiration=LONG,
            )
        ),
    ),
}
