"""Sessionization settings: timeout rules and event log column mappings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from gapwise.functions.times import HOUR_MS, MINUTE_MS, SECOND_MS

# The event types that producers have agreed on: check-in, check-out, click and page visit.
CHECK_IN = "CIN"
CHECK_OUT = "COUT"
CLICK = "CLICK"
VISIT = "VISIT"
KNOWN_EVENT_TYPES = (CHECK_IN, CHECK_OUT, CLICK, VISIT)

# Streaming job settings: watermark delay, idle state TTL and checkpoint interval.
WATERMARK_DELAY_MS = 5 * SECOND_MS
STATE_TTL_MS = 3 * HOUR_MS
CHECKPOINT_INTERVAL_MS = 30 * SECOND_MS


@dataclass(frozen=True)
class SessionRule:
    """Inactivity timeouts that depend on the event type and the session's earlier events.

    An event keeps its session open for ``long_minutes`` if the session so far, including that
    event, has an ``opening_type`` event and the event is not of ``closing_type``. Otherwise
    the timeout is ``short_minutes``. An event exactly at the expiry time stays in the session.
    """

    short_minutes: int = 30
    long_minutes: int = 180
    opening_type: str = CHECK_IN
    closing_type: str = CHECK_OUT

    def __post_init__(self) -> None:
        if not 0 < self.short_minutes <= self.long_minutes:
            raise ValueError("timeouts must satisfy 0 < short_minutes <= long_minutes")

    def opens(self, event_type: Column) -> Column:
        """Return whether an event activates the long timeout."""
        return event_type == self.opening_type

    def closes(self, event_type: Column) -> Column:
        """Return whether an event uses the short timeout regardless of earlier events."""
        return event_type == self.closing_type

    def timeouts_ms(self, event_type: Column) -> tuple[Column, Column]:
        """Return an event's timeouts with the long timeout inactive and active, respectively."""
        short_ms = lit(self.short_minutes * MINUTE_MS)
        return short_ms, when(self.closes(event_type), short_ms).otherwise(
            self.long_minutes * MINUTE_MS
        )


@dataclass(frozen=True)
class PerEventGap:
    """Per-event timeouts read from a column in minutes, independent of earlier events."""

    minutes_column: str

    def opens(self, event_type: Column) -> Column:
        """Return false, since no event changes the timeout of later events."""
        return lit(False)

    def timeouts_ms(self, event_type: Column) -> tuple[Column, Column]:
        """Return the event's own timeout for both values, regardless of session state."""
        gap_ms = col(self.minutes_column).cast("bigint") * MINUTE_MS
        return gap_ms, gap_ms


@dataclass(frozen=True)
class LogLayout:
    """Column mapping used to sessionize an event log.

    Attributes:
        key: the partition key columns that identify a session's owner.
        order: the columns that sort events within a key. These columns must not be null,
            and events that tie on all of them must be exact duplicates.
        time: event time in epoch milliseconds.
        kind: the event type.
        id_base: the column the session ID is derived from, read from the session's first event.
            Defaults to the last key column.
    """

    key: tuple[str, ...] = ("uid",)
    order: tuple[str, ...] = ("ts", "event_id")
    time: str = "ts"
    kind: str = "log_name"
    id_base: str | None = None

    @property
    def columns(self) -> list[str]:
        """The distinct column names referenced by this layout."""
        names = (*self.key, *self.order, self.time, self.kind, self.id_base)
        return list(dict.fromkeys(filter(None, names)))


DEFAULT_RULE = SessionRule()
BY_EVENT_TIME = LogLayout()
BY_ARRIVAL = LogLayout(order=("arrived_at", "event_id"))
