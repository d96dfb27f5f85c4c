"""Percentage expressions. Division by zero returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, for use in charts."""
    return F.try_divide(part, total) * 100


def report_percent(part: Column | str, total: Column | str) -> Column:
    """Return the percentage rounded half-to-even to two decimal places. For example, 1 of 32 is 3.12."""
    return F.rint(percent(part, total) * 100) / 100
