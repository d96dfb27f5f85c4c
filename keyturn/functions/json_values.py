"""Strict JSON parsing and serialization.

Spark's parsers ignore content after the first value and coerce types. These functions do neither, because
downloads can be truncated or concatenated, and a timestamp sent as a string is not valid.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)


def is_single_json_value(column: str) -> Column:
    """Check whether ``column`` contains exactly one complete JSON value with no trailing content.

    Only then is the sentinel the second element of ``[<text>,<sentinel>]``. The sentinel is the hash of the
    text, so in practice it cannot occur in the text itself.
    """
    sentinel = f"string(xxhash64({column}))"
    return F.expr(
        f"get_json_object('[' || {column} || ',' || {sentinel} || ']', '$[1]') <=> {sentinel}"
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in JSON objects, keeping the last value. By default Spark rejects the whole document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_variant(column: str) -> Column:
    """Parse ``column`` as a variant. Returns null unless it is one JSON value. See ``allow_duplicate_json_keys``."""
    return F.when(is_single_json_value(column), F.try_parse_json(column))


def to_json_string(column: Column | str) -> Column:
    """Serialize ``column`` as a JSON string literal, escaped by Spark's JSON writer. Returns null for null input."""
    return F.when(F.isnotnull(column), F.btrim(F.to_json(F.array(column)), F.lit("[]")))


def to_pretty_json(value: Column, data_type: DataType, depth: int) -> Column:
    """Serialize ``value`` as JSON indented ``depth`` levels, with one line per field or element.

    Returns null for null input, non-finite numbers, and variant-typed leaves whose text is not a single JSON
    object. Null fields are omitted from the enclosing object.
    """
    match data_type:
        case StructType():
            serialized = {
                field.name: to_pretty_json(value[field.name], field.dataType, depth + 1)
                for field in data_type
            }
            members = F.concat_ws(
                f",{_newline_indent(depth + 1)}",
                *(F.concat(F.lit(f'"{k}": '), v) for k, v in serialized.items()),
            )
            return F.when(value.isNotNull(), _wrap_in_brackets("{}", members, depth))
        case ArrayType():
            serialized = F.transform(
                value,
                lambda element: to_pretty_json(
                    element, data_type.elementType, depth + 1
                ),
            )
            return to_pretty_json_array(serialized, depth)
        case DoubleType():
            return F.when(F.abs(value) < float("inf"), value.cast("string"))
        case StringType():
            return to_json_string(value)
        case VariantType():
            return F.when(value.rlike(r"\A\s*\{") & _is_nestable_json(value), value)
    return value.cast("string")


def to_pretty_json_array(json_elements: Column, depth: int) -> Column:
    """Build a JSON array from elements already serialized by ``to_pretty_json``."""
    return _wrap_in_brackets(
        "[]",
        F.array_join(json_elements, f",{_newline_indent(depth + 1)}", "null"),
        depth,
    )


def _newline_indent(depth: int) -> str:
    return "\n" + "  " * depth


def _wrap_in_brackets(brackets: str, content: Column, depth: int) -> Column:
    return F.concat(
        F.lit(brackets[0] + _newline_indent(depth + 1)),
        content,
        F.lit(_newline_indent(depth) + brackets[1]),
    )


def _is_nestable_json(text: Column) -> Column:
    """Check that ``text`` is a single JSON value that stays within the parser's depth limit when nested ten levels."""
    sentinel = F.xxhash64(text).cast("string")
    nested = F.try_parse_json(
        F.concat(F.lit("[" * 10), text, F.lit(","), sentinel, F.lit("]" * 10))
    )
    return F.try_variant_get(nested, "$" + "[0]" * 9 + "[1]", "string") == sentinel


def elements(value: Column) -> Column:
    """Return the elements of a variant array, or null if the variant is not an array."""
    return F.try_variant_get(value, "$", "array<variant>")


def unpack_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to the structs and arrays of ``data_type``, keeping variant leaves for ``conform_to_schema``.

    A value that is not the expected object or array becomes null without affecting its parent or siblings.
    """
    return F.try_variant_get(value, "$", _with_variant_leaves(data_type).simpleString())


def _with_variant_leaves(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(field.name, _with_variant_leaves(field.dataType))
                    for field in data_type
                ]
            )
        case ArrayType():
            return ArrayType(_with_variant_leaves(data_type.elementType))
    return VariantType()


def conform_to_schema(unpacked: Column, data_type: DataType) -> Column:
    """Cast the output of ``unpack_variant`` to ``data_type``. Leaves with a mismatched JSON type become null.

    A leaf declared as a variant accepts any JSON value and is returned as JSON text.
    """
    match data_type:
        case StructType():
            fields = (
                conform_to_schema(unpacked[field.name], field.dataType).alias(
                    field.name
                )
                for field in data_type
            )
            return F.when(unpacked.isNotNull(), F.struct(*fields))
        case ArrayType():
            return F.transform(
                unpacked,
                lambda element: conform_to_schema(element, data_type.elementType),
            )
        case LongType():
            type_matches = F.schema_of_variant(unpacked) == "BIGINT"
        case DoubleType():
            type_matches = F.substring_index(
                F.schema_of_variant(unpacked), "(", 1
            ).isin("BIGINT", "DECIMAL", "DOUBLE")
        case StringType():
            type_matches = F.schema_of_variant(unpacked) == "STRING"
        case VariantType():
            return F.when(~F.is_variant_null(unpacked), F.to_json(unpacked))
        case _:
            raise TypeError(f"cannot read JSON as {data_type.simpleString()}")
    return F.when(type_matches, unpacked.cast(data_type))
