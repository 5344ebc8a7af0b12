"""Aggregate events to one row per session, without shuffling a key's raw events to one task.

In event-time order, no session can end inside a time bucket as wide as the short timeout. A key's
events in each such bucket, called a *burst*, are therefore pre-aggregated to one row, mostly
map-side, and the session rule runs over bursts. Regardless of its event count, a key has at most
48 bursts a day. Bursts are also mergeable, so streaming jobs can store them instead of events.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from gapwise.functions.records import session_id
from gapwise.functions.stages import with_stages
from gapwise.functions.times import MINUTE_MS, floor_div, saturating_add
from gapwise.operators.boundaries import (
    StepSpec,
    build_boundary_stages,
    session_start_value,
)
from gapwise.rule import BY_EVENT_TIME, DEFAULT_RULE, LogLayout, SessionRule
from gapwise.spark import estimate_input_bytes, get_shuffle_partitions

# Schemas of a burst and of a session's ``bursts`` column (default layout, no extra measures).
BURST_FIELDS = (
    "burst bigint, start_ts bigint, events bigint, first_cin_ts bigint, "
    "last_event struct<ts bigint, event_id bigint, closes boolean>, "
    "last_marker struct<ts bigint, event_id bigint, closes boolean>"
)
BURSTS_TYPE = f"array<struct<{BURST_FIELDS}>>"

# Target input size per burst-sorting task, counting each stored event once per timeout setting.
_BYTES_PER_TASK = 32 * 2**20


@dataclass(frozen=True)
class Measure:
    """A per-event ``value`` and the aggregate (min, max or sum) that rolls it up at any level."""

    value: Column
    merge: Callable[[Column], Column]


class SessionRollup:
    """Rolls events up into bursts, and bursts into sessions.

    Args:
        layout: the log layout, whose first sort column must be the event time.
        measures: additional measures to compute per session.
    """

    def __init__(
        self,
        layout: LogLayout = BY_EVENT_TIME,
        rule: SessionRule = DEFAULT_RULE,
        **measures: Measure,
    ) -> None:
        if layout.order[0] != layout.time:
            raise ValueError(
                "sessions can be rolled up from bursts in event-time order only"
            )
        self._layout, self._rule = layout, rule
        time = col(layout.time)
        kind = col(layout.kind)
        event = struct(*layout.order, rule.closes(kind).alias("closes"))
        self._measures = {
            "start_ts": Measure(time, F.min),
            "events": Measure(lit(1), F.sum),
            "first_cin_ts": Measure(when(rule.opens(kind), time), F.min),
            "last_event": Measure(event, F.max),
            "last_marker": Measure(
                when(rule.opens(kind) | rule.closes(kind), event), F.max
            ),
            **measures,
        }
        if layout.id_base:
            self._measures["id_base"] = first_event_measure(col(layout.id_base), layout)

    def bursts(self, events: DataFrame) -> DataFrame:
        """Aggregate events to one row per key and non-empty time bucket."""
        return self._by_burst(events).agg(
            *(m.merge(m.value).alias(name) for name, m in self._measures.items())
        )

    def sessions(self, events: DataFrame) -> DataFrame:
        """Aggregate events to one row per session.

        Besides the key and the measures, the columns are ``session_id``, ``start_ts``,
        ``last_ts``, ``duration_ms``, ``expire_at``, ``events``, ``cin_opened``, ``first_cin_ts``
        and ``left_checked_in`` (the session has a check-in with no later check-out).
        """
        return self._chain(self.bursts(events), self._layout.key, *self._timeouts())

    def sessions_with_members(self, events: DataFrame, *member_cols: str) -> DataFrame:
        """Return :meth:`sessions` with one row per burst and distinct value of ``member_cols``.

        Use this for metrics that cannot be merged across bursts, such as distinct counts.
        ``member_events`` is each row's event count. Both sides are aggregated before the join,
        and including the burst in the join key spreads a hot key across partitions. If a single
        burst still has too many members, adaptive query execution splits it.
        """
        key = self._layout.key
        burst_ids = collect_list("burst").alias("burst")
        sessions = self._chain(self.bursts(events), key, *self._timeouts(), burst_ids)
        counts = self._by_burst(events, *member_cols).agg(
            count("*").alias("member_events")
        )
        session_bursts = sessions.withColumn("burst", explode("burst"))
        return counts.join(session_bursts, [*key, "burst"]).drop("burst")

    def extend(
        self,
        sessions: DataFrame,
        new_bursts: DataFrame,
        cutoff_ms: Column | None = None,
    ) -> DataFrame:
        """Recompute ``sessions`` with new bursts, which may extend, merge or split them.

        Input and output sessions have a ``bursts`` column, with at most one burst for each time
        bucket they span.

        Args:
            cutoff_ms: a lower bound on the event time of all future events. A session's earlier
                bursts are compacted into one, so state stays bounded even if it never ends.
        """
        key, burst = self._layout.key, col("burst")
        if cutoff_ms is not None:
            burst = when(burst < self._stretch(cutoff_ms), col("_first")).otherwise(
                burst
            )
        bursts = self.merge(
            sessions.select(
                *key, col("bursts")[0]["burst"].alias("_first"), inline("bursts")
            )
            .select(*key, burst.alias("burst"), *self._measures)
            .unionByName(new_bursts)
        )
        burst_list = sort_array(collect_list(struct("burst", *self._measures))).alias(
            "bursts"
        )
        return self._chain(bursts, key, *self._timeouts(), burst_list)

    def merge(self, bursts: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Merge bursts with the same key and time bucket, also computing ``extra_aggs``."""
        key = self._layout.key
        return (
            bursts.repartition(*key)
            .groupBy(*key, "burst")
            .agg(*self._merged(), *extra_aggs)
        )

    def assign(self, bursts: DataFrame) -> DataFrame:
        """Add the session state as of the end of each burst.

        The columns are ``session_start_ts``, ``session_expire_at``, ``cin_opened`` and
        ``opens_session``.
        """
        return self._assign(bursts, self._layout.key, *self._timeouts())

    def sessions_per_setting(
        self, events: DataFrame, settings: Sequence[tuple[int, int]]
    ) -> DataFrame:
        """Compute sessions for each ``(short_minutes, long_minutes)`` in one scan of the events."""
        if any(
            not self._rule.short_minutes <= short <= long for short, long in settings
        ):
            raise ValueError("each setting needs rule.short_minutes <= short <= long")
        # Bursts fan out after the shuffle, so Spark cannot size these tasks from their input.
        num_partitions = _estimate_fanout_partitions(events, len(settings))
        bursts = self.bursts(events).repartition(num_partitions, *self._layout.key)
        return self._chain(
            bursts.select("*", explode_timeout_settings(settings)),
            (*self._layout.key, "short_minutes", "long_minutes"),
            col("short_minutes"),
            col("long_minutes"),
        )

    def _by_burst(self, events: DataFrame, *extra_cols: str) -> GroupedData:
        burst = self._stretch(col(self._layout.time)).alias("burst")
        return events.groupBy(*self._layout.key, burst, *extra_cols)

    def _stretch(self, time: Column) -> Column:
        return floor_div(time, self._rule.short_minutes * MINUTE_MS)

    def _timeouts(self) -> tuple[Column, Column]:
        return lit(self._rule.short_minutes), lit(self._rule.long_minutes)

    def _merged(self) -> list[Column]:
        return [m.merge(col(name)).alias(name) for name, m in self._measures.items()]

    def _assign(
        self,
        bursts: DataFrame,
        key: tuple[str, ...],
        short_minutes: Column,
        long_minutes: Column,
    ) -> DataFrame:
        start_ts = col("start_ts")
        last_ts = col("last_event")[self._layout.time]
        long_minutes = when(col("last_event.closes"), short_minutes).otherwise(
            long_minutes
        )
        step_spec = StepSpec(
            comes_after=lambda expiry: start_ts > expiry,
            checks_in=col("first_cin_ts").isNotNull(),
            short_expiry=saturating_add(
                last_ts, short_minutes.cast("bigint") * MINUTE_MS
            ),
            long_expiry=saturating_add(
                last_ts, long_minutes.cast("bigint") * MINUTE_MS
            ),
        )
        window = Window.partitionBy(*key).orderBy("burst")
        boundaries = with_stages(bursts, build_boundary_stages(window, step_spec))
        return boundaries.withColumn(
            "session_start_ts", session_start_value(start_ts, window)
        )

    def _chain(
        self,
        bursts: DataFrame,
        key: tuple[str, ...],
        short_minutes: Column,
        long_minutes: Column,
        *aggs: Column,
    ) -> DataFrame:
        start_ts = col("start_ts")
        last_ts = col("last_event")[self._layout.time]
        id_base = col("id_base.value" if self._layout.id_base else self._layout.key[-1])
        return (
            self._assign(bursts, key, short_minutes, long_minutes)
            .groupBy(*key, "session_start_ts")
            .agg(
                *self._merged(),
                max_by("session_expire_at", "burst").alias("expire_at"),
                *aggs,
            )
            .withColumns(
                {
                    "session_id": session_id(id_base, start_ts),
                    "last_ts": last_ts,
                    "duration_ms": last_ts - start_ts,
                    "cin_opened": col("first_cin_ts").isNotNull(),
                    "left_checked_in": col("last_marker.closes").eqNullSafe(False),
                }
            )
            .drop("session_start_ts", "last_event", "last_marker", "id_base")
        )


def first_event_measure(value: Column, layout: LogLayout = BY_EVENT_TIME) -> Measure:
    """Build a measure whose ``value`` field comes from the session's first event."""
    return Measure(struct(*layout.order, value.alias("value")), F.min)


def last_event_measure(value: Column, layout: LogLayout = BY_EVENT_TIME) -> Measure:
    """Build a measure whose ``value`` field comes from the session's last event."""
    return Measure(struct(*layout.order, value.alias("value")), F.max)


def count_if_measure(condition: Column) -> Measure:
    """Build a measure that counts the session's events matching ``condition``."""
    return Measure(condition.cast("int"), F.sum)


def explode_timeout_settings(settings: Sequence[tuple[int, int]]) -> Column:
    """Generate one row of ``short_minutes`` and ``long_minutes`` per distinct setting."""
    rows = [
        struct(lit(short).alias("short_minutes"), lit(long).alias("long_minutes"))
        for short, long in dict.fromkeys(settings)
    ]
    return inline(array(*rows))


def _estimate_fanout_partitions(events: DataFrame, fanout: int) -> int:
    partitions = get_shuffle_partitions(events.sparkSession)
    size = estimate_input_bytes(events)
    if size is None:
        return partitions * fanout
    return max(partitions, math.ceil(size * fanout / _BYTES_PER_TASK))
