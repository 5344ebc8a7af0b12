"""Release session state when the live job would, and record the release time and reason."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    greatest,
    lead,
    least,
    lit,
    struct,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

from gapwise.functions.times import event_time_ms, floor_div, saturating_add
from gapwise.operators.decode import usable
from gapwise.operators.eviction import Eviction
from gapwise.operators.sessionize import SessionizationResult, sessionize
from gapwise.operators.skew import split_by_keys
from gapwise.operators.timeline import Timeline, min_before
from gapwise.operators.watermark import with_high_water_mark
from gapwise.rule import (
    BY_ARRIVAL,
    DEFAULT_RULE,
    WATERMARK_DELAY_MS,
    STATE_TTL_MS,
    SessionRule,
)
from gapwise.schemas import get_column_names
from gapwise.sources.tables import app_events
from gapwise.storage.folders import scratch_table, new_work_folder
from gapwise.storage.outputs import BatchSink
from gapwise.streaming.live import is_evicted, state_schema
from gapwise.streaming.replay import replay
from gapwise.streaming.stateful import MicroBatch, StatefulJob

RELEASES_SCHEMA = "event_id bigint, uid string, start_ts bigint, events bigint, reason string, released_ms bigint"

_EVICTION = Eviction()
_EVENT_ID_LAYOUT = replace(BY_ARRIVAL, id_base="event_id")


class SessionReleasesJob(StatefulJob):
    """Appends each session to ``released`` once, with reason ``ttl``, ``gap`` or ``timer``.

    Processing time comes from ``arrived_at``. A row with a null ``event_id`` is a heartbeat that
    only advances the clock, so sessions are still released while the stream is idle. Use
    :func:`gapwise.sources.clock.with_heartbeats` on a stream that does not lag the wall clock.
    """

    def __init__(
        self, spark: SparkSession, output: str, rule: SessionRule = DEFAULT_RULE
    ) -> None:
        super().__init__(spark, sessions=state_schema(_EVICTION))
        self._rule = rule
        self.released = BatchSink(spark, output, RELEASES_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            *BY_ARRIVAL.columns, "ip", col("arrived_at").alias("seen_at")
        )

    def marks(self) -> dict[str, Column]:
        return {
            "now_us": unix_micros("arrived_at"),
            "high_water_ms": when(col("event_id").isNotNull(), event_time_ms()),
        }

    def process(self, batch: MicroBatch) -> None:
        events_df = batch.rows.dropna(subset="event_id")
        prev_high_water = batch.marks_before["high_water_ms"]
        high_water_df = with_high_water_mark(
            events_df, event_time_ms(), BY_ARRIVAL.order, prev_high_water, batch.size
        )
        matched_state_df, idle_state_df = split_by_keys(
            batch.state("sessions"), events_df.select("uid")
        )
        sessions = sessionize(
            usable(batch.cache(high_water_df)),
            _EVENT_ID_LAYOUT,
            self._rule,
            saved=matched_state_df,
            eviction=_EVICTION,
            row_count=batch.size,
        )
        is_closed = col("successor").isNotNull() | is_evicted(_EVICTION, batch)
        with scratch_table(
            _get_final_states(sessions), "last-states"
        ) as final_state_df:
            updated_state_df = batch.cache(_with_successors(final_state_df))
            state_df = updated_state_df.unionByName(
                idle_state_df, allowMissingColumns=True
            )
            with scratch_table(
                _build_timer_rows(state_df.where(is_closed), high_water_df), "timers"
            ) as timers_df:
                self.released.append(_resolve_releases(timers_df), batch.id)
            batch.save(
                "sessions", state_df.where(~is_closed).select(*idle_state_df.columns)
            )


def _arrival_position() -> Column:
    return struct(unix_micros("arrived_at").alias("clock_us"), "event_id")


def _get_final_states(sessions: SessionizationResult) -> DataFrame:
    """Return each session's final state with ``opener`` and ``before`` columns.

    ``opener`` is the session's opening event and ``before`` is the account's prior event count.
    Only the first and last steps of a session are needed, so the rest are dropped before re-sorting.
    """
    boundary_steps = sessions.steps.with_columns(
        before=col("seq_in_key") - col("seq_in_session"),
        is_last=lead("opens_session", default=True).over(sessions.steps.window),
    ).where(col("opens_session") | col("is_last"))
    is_opening_event = col("opens_session") & col("event_id").isNotNull()
    opening_event = F.max(
        when(is_opening_event, struct(_arrival_position().alias("place"), "ts"))
    )
    return replace(sessions, steps=boundary_steps).states(
        "before", opener=opening_event
    )


def _with_successors(state_df: DataFrame) -> DataFrame:
    """Add ``successor``, the opening event of the account's next session, to materialized states."""
    successors_df = state_df.select("uid", "before", "opener").toDF(
        "uid", "end", "successor"
    )
    with_end_df = state_df.withColumn("end", col("before") + col("seq"))
    return with_end_df.join(successors_df, ["uid", "end"], "left")


def _release_candidate(position: Column, reason: str) -> Column:
    return when(
        position.isNotNull(), struct(position.alias("place"), lit(reason).alias("why"))
    )


def _build_timer_rows(
    closed_sessions_df: DataFrame, high_water_df: DataFrame
) -> DataFrame:
    """Union closed sessions with the events that can fire their timers.

    A session's ``other`` column holds its earliest non-timer release candidate (TTL or gap).

    A timer fires on the first event that advances the high-water mark past its threshold. With
    sessions and these events sorted together in descending order, that is the earliest-arriving
    event among the rows preceding the session.
    """
    high_water = col("high_water_ms")
    prev_high_water = col("high_water_before_ms")
    threshold = greatest(
        saturating_add(col("expire_at"), WATERMARK_DELAY_MS), high_water
    )
    advances_df = high_water_df.where(~high_water.eqNullSafe(prev_high_water)).select(
        bitwise_not(high_water).alias("depth"),
        lit(True).alias("is_rise"),
        _arrival_position().alias("place"),
    )
    # Tie-breaking: gap sorts before timer at the same position, and TTL's null ID sorts before both.
    ttl_expiry_us = unix_micros("seen_at") + _EVICTION.lifetime_ms * 1_000
    ttl_position = struct(
        ttl_expiry_us.alias("clock_us"), lit(None).cast("bigint").alias("event_id")
    )
    gap_position = when(col("successor.ts") > col("expire_at"), col("successor.place"))
    pending_df = closed_sessions_df.select(
        bitwise_not(threshold).alias("depth"),
        lit(False).alias("is_rise"),
        substring_index("session_id", "_", 1).cast("bigint").alias("event_id"),
        "uid",
        "start_ts",
        col("seq").alias("events"),
        least(
            _release_candidate(ttl_position, "ttl"),
            _release_candidate(gap_position, "gap"),
        ).alias("other"),
    )
    return pending_df.unionByName(advances_df, allowMissingColumns=True)


def _resolve_releases(timers_df: DataFrame) -> DataFrame:
    """Select each session's earliest release from materialized :func:`_build_timer_rows` output."""
    timeline = Timeline.of(timers_df, (), ("depth", "is_rise"))
    candidates_df = timeline.scan(timer=min_before(col("place"))).rows
    earliest = least(col("other"), _release_candidate(col("timer"), "timer"))
    release_columns = {
        "reason": earliest["why"],
        "released_ms": floor_div(earliest["place"]["clock_us"], 1_000),
    }
    return (
        candidates_df.where(~col("is_rise"))
        .withColumns(release_columns)
        .select(*get_column_names(RELEASES_SCHEMA))
    )


def session_release_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the release time and reason for each live session of ``app_events``.

    A final heartbeat advances the clock past the last event to release the remaining sessions.
    """
    events_df = app_events(spark, data_dir).drop("uuid", "system_type")
    end_us = F.max(unix_micros("arrived_at")) + STATE_TTL_MS * 1_000
    final_heartbeat_df = events_df.agg(
        timestamp_micros(end_us).alias("arrived_at")
    ).dropna()
    job = SessionReleasesJob(spark, new_work_folder(spark, "session-releases"))
    replay(
        events_df.unionByName(final_heartbeat_df, allowMissingColumns=True),
        "arrived_at",
        job.start,
    )
    return job.released.read()
