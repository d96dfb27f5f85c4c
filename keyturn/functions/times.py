"""Date and time expressions on epoch seconds. All use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyturn.model import DAY_S, HOUR_S

# Matches operator-entered timestamps in the format yyyy-MM-dd HH:mm.
MINUTE_TIMESTAMP_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]"
)

_EPOCH = date(1970, 1, 1)
_FIRST_DAY = (date.min - _EPOCH).days
_LAST_DAY = (date.max - _EPOCH).days


def bucket_start(ts: Column, width: Column | int, origin: Column | int = 0) -> Column:
    """Round ``ts`` down to the start of its bucket, for buckets of size ``width`` aligned to ``origin``."""
    return ts - F.pmod(ts - origin, F.lit(width))


def start_of_day(ts: Column) -> Column:
    """Truncate ``ts`` to midnight UTC."""
    return bucket_start(ts, DAY_S)


def in_range(
    value: Column, start: Column | int | None, stop: Column | int | None
) -> Column:
    """Check whether ``value`` is between ``start`` and ``stop``, inclusive. ``None`` means unbounded."""
    after_start = F.lit(True) if start is None else value >= start
    return after_start if stop is None else after_start & (value <= stop)


def explode_min_max(time_col: str) -> Column:
    """Aggregate each group into two rows: one with the minimum ``time_col`` and one with the maximum."""
    return F.explode(F.array(F.min(time_col), F.max(time_col))).alias(time_col)


def utc_date(ts: Column) -> Column:
    """Convert ``ts`` to a UTC date. Out-of-range values are clamped to the supported range instead of failing."""
    day = F.least(F.greatest(F.floor(ts / DAY_S), F.lit(_FIRST_DAY)), F.lit(_LAST_DAY))
    return F.date_from_unix_date(day.cast("int"))


def format_utc_date(ts: int) -> str:
    """Format a single timestamp as ``yyyy-MM-dd``, with the same clamping as ``utc_date``."""
    return (
        _EPOCH + timedelta(min(max(ts // DAY_S, _FIRST_DAY), _LAST_DAY))
    ).isoformat()


def format_minute(ts: Column) -> Column:
    """``ts`` written ``yyyy-MM-dd HH:mm``, seconds dropped."""

    def format_time_field(period: int, unit: int) -> Column:
        return F.lpad(F.floor(F.pmod(ts, F.lit(period)) / unit).cast("string"), 2, "0")

    time_of_day = F.concat(
        format_time_field(DAY_S, HOUR_S), F.lit(":"), format_time_field(HOUR_S, 60)
    )
    return F.concat(utc_date(ts).cast("string"), F.lit(" "), time_of_day)


def parse_minute(text: Column | str) -> Column:
    """Epoch seconds of a real time written exactly ``yyyy-MM-dd HH:mm``; null for anything else."""
    matched = F.regexp_substr(text, F.lit(rf"\A{MINUTE_TIMESTAMP_PATTERN}\z"))
    return F.unix_seconds(F.concat(matched, F.lit(":00Z")).try_cast("timestamp_ltz"))
