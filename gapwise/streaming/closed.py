"""Streaming job that emits each session exactly once, after it is finalized."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    sort_array,
    unix_millis,
    when,
)

from gapwise.functions.times import DAY_MS, arrival_delay_ms
from gapwise.operators.bursts import BURSTS_TYPE, SessionRollup
from gapwise.operators.decode import usable
from gapwise.operators.skew import split_by_keys
from gapwise.rule import DEFAULT_RULE, SessionRule
from gapwise.schemas import get_column_names
from gapwise.sources.tables import app_events
from gapwise.storage.folders import new_work_folder
from gapwise.storage.outputs import BatchSink
from gapwise.streaming.replay import replay
from gapwise.streaming.stateful import MicroBatch, StatefulJob

CLOSED_SESSIONS_SCHEMA = (
    "uid string, session_id string, start_ts bigint, last_ts bigint, expire_at bigint, "
    "events bigint, left_checked_in boolean"
)

_EVENTS_SCHEMA = (
    "event_id bigint, arrived_at timestamp, uid string, log_name string, ts bigint"
)
# One row per account, with the earliest expiry and all bursts of its open sessions.
_PENDING_SESSIONS_SCHEMA = f"uid string, expire_at bigint, bursts {BURSTS_TYPE}"


class ClosedSessionsJob(StatefulJob):
    """Appends a session to ``closed`` once its expiry plus the allowed lateness has passed.

    Open sessions are stored as bursts rather than individual events, which keeps state small
    even for the most active accounts.

    Args:
        lateness_ms: Maximum allowed delay between event time and arrival time. Events that
            exceed it are written to ``too_late``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rule: SessionRule = DEFAULT_RULE,
        lateness_ms: int = DAY_MS,
    ) -> None:
        super().__init__(spark, pending=_PENDING_SESSIONS_SCHEMA)
        self._rollup = SessionRollup(rule=rule)
        self._lateness_ms = lateness_ms
        self.closed = BatchSink(spark, f"{output}/closed", CLOSED_SESSIONS_SCHEMA)
        self.too_late = BatchSink(spark, f"{output}/too_late", _EVENTS_SCHEMA)

    def rows_left_out(self) -> int:
        """Return the number of events excluded so far for arriving too late."""
        return self.too_late.read().count()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return usable(stream).select(*get_column_names(_EVENTS_SCHEMA))

    def marks(self) -> dict[str, Column]:
        return {"arrived_ms": when(self._in_time(), unix_millis("arrived_at"))}

    def process(self, batch: MicroBatch) -> None:
        # Out-of-order delivery from the source must not reopen finalized sessions.
        watermark_ms = batch.marks_before["arrived_ms"] - self._lateness_ms
        is_accepted = self._in_time() & (
            watermark_ms.isNull() | (col("ts") >= watermark_ms)
        )
        self.too_late.append(batch.rows.where(~is_accepted), batch.id)

        events = batch.rows.where(is_accepted)
        is_closed = col("expire_at") < batch.marks["arrived_ms"] - self._lateness_ms
        state = batch.state("pending")
        active_state, idle_state = split_by_keys(
            state.where(~is_closed), events.select("uid")
        )
        affected_state = active_state.unionByName(state.where(is_closed))
        sessions = self._rollup.extend(
            affected_state, self._rollup.bursts(events), watermark_ms
        )
        batch.cache(sessions)
        self.closed.append(
            sessions.where(is_closed).select(*get_column_names(CLOSED_SESSIONS_SCHEMA)),
            batch.id,
        )

        bursts = flatten(collect_list(when(~is_closed, col("bursts"))))
        pending = sessions.groupBy("uid").agg(
            F.min(when(~is_closed, col("expire_at"))).alias("expire_at"),
            sort_array(bursts).alias("bursts"),
        )
        batch.save(
            "pending",
            pending.where(col("expire_at").isNotNull()).unionByName(idle_state),
        )

    def _in_time(self) -> Column:
        return arrival_delay_ms() <= self._lateness_ms


def closed_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed sessions in ``app_events``, flagging check-ins with no check-out."""
    job = ClosedSessionsJob(spark, new_work_folder(spark, "closed-sessions"))
    replay(
        app_events(spark, data_dir).drop("uuid", "system_type"), "arrived_at", job.start
    )
    return job.closed.read()
