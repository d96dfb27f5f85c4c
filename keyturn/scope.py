"""Filters that select the subset of data a job processes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyturn.functions.times import MINUTE_TIMESTAMP_PATTERN, in_range
from keyturn.model import GOALS, LOOK_BACK_S, RECORD_TYPES, TEST_NAMES, TRUST_CHAIN


@dataclass(frozen=True)
class Scope:
    """A filter on goals, zone, query type and an inclusive range of epoch seconds. Unset fields match everything.

    Raises ``ValueError`` if the filter could never match any row.
    """

    goals: tuple[str, ...] = GOALS
    zone_id: int | None = None
    query_type: str | None = None
    start_ts: int | None = None
    stop_ts: int | None = None

    def __post_init__(self) -> None:
        if not self.goals or not set(self.goals) <= set(GOALS):
            raise ValueError(f"goals must be among {GOALS}, not {self.goals}")
        query_types = {
            name
            for goal in self.goals
            for name in (TEST_NAMES if goal == TRUST_CHAIN else RECORD_TYPES)
        }
        if self.query_type is not None and self.query_type not in query_types:
            raise ValueError(
                f"the query type must be one of {sorted(query_types)}, not {self.query_type!r}"
            )
        if None not in (self.start_ts, self.stop_ts) and self.stop_ts < self.start_ts:
            raise ValueError("the time range ends before it starts")

    def covers_kind(self) -> Column:
        """Return a predicate on a row's goal and query type."""
        goal_filter = F.col("monitoring_goal").isin(*self.goals)
        return (
            goal_filter
            if self.query_type is None
            else goal_filter & (F.col("query_type") == self.query_type)
        )

    def covers_observation(self) -> Column:
        """Return a predicate for stored rows. It omits the zone, which is only available from the registry."""
        return self.covers_kind() & in_range(F.col("ts"), self.start_ts, self.stop_ts)


def resolve_goals(goal: str | None) -> tuple[str, ...]:
    """Return ``(goal,)``, or all goals if ``goal`` is ``None``. Raises ``ValueError`` for an unknown goal."""
    return GOALS if goal is None else Scope((goal,)).goals


def parse_date_range(
    start_date: str | None, stop_date: str | None, now: int | None
) -> tuple[int | None, int | None]:
    """The range of a command whose dates are typed as ``yyyy-MM-dd HH:mm``, UTC, in epoch seconds.

    Without ``now`` a missing date leaves that end open. With it, the range ends at ``now`` and starts 140
    minutes before its end unless the dates say otherwise.
    """
    start_ts = _to_epoch_seconds(start_date)
    stop_ts = _to_epoch_seconds(stop_date)
    if now is not None:
        stop_ts = now if stop_ts is None else stop_ts
        start_ts = stop_ts - LOOK_BACK_S if start_ts is None else start_ts
    return start_ts, stop_ts


def measurement_id_filter(msm_ids: Sequence[int] | None) -> Column:
    """Return a predicate matching the given measurement IDs. ``None`` matches all rows."""
    return F.lit(True) if msm_ids is None else F.col("msm_id").isin(list(msm_ids))


def _to_epoch_seconds(date: str | None) -> int | None:
    if date is None:
        return None
    if not re.fullmatch(MINUTE_TIMESTAMP_PATTERN, date):
        raise ValueError(f"dates are written yyyy-MM-dd HH:mm, not {date!r}")
    return int(datetime.fromisoformat(date).replace(tzinfo=UTC).timestamp())
