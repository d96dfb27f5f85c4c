"""Binary encoding and decoding for strings and integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def from_base64(text: Column) -> Column:
    """Decode padded standard base64. Returns null for any other input.

    Spark's decoder tolerates whitespace and missing padding. In both cases the decoded size differs from the
    size implied by the input length, which is much cheaper to check than a regex.
    """
    decoded = F.try_to_binary(text, F.lit("base64"))
    padding = F.when(text.endswith("=="), 2).when(text.endswith("="), 1).otherwise(0)
    return F.when(
        (F.length(decoded) + padding) * 4 == F.octet_length(text) * 3, decoded
    )


def to_base64(data: Column) -> Column:
    """Encode as padded standard base64 without line breaks."""
    return F.replace(F.base64(data), F.lit("\r\n"))


def to_big_endian_bytes(number: Column, num_bytes: int) -> Column:
    """Encode ``number`` as an unsigned big-endian integer of ``num_bytes`` bytes. Returns null if out of range."""
    return F.when(
        number.between(0, 256**num_bytes - 1),
        F.unhex(F.lpad(F.hex(number), 2 * num_bytes, "0")),
    )
