"""Grouping keys for sort-based operations, such as window functions and ``collect_set`` aggregations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def prepend_hash_key(*keys: str) -> list[Column | str]:
    """Prepend the hash of ``keys`` to speed up sorting without changing the groups.

    Spark's sort compares full rows only when the leading sort key ties. A leading zone ID almost always
    ties, whereas a hash almost never does.
    """
    return [F.xxhash64(*keys), *keys]
