"""Save and restore open session state between runs, preserving session ids and event counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from gapwise.functions.times import MINUTE_MS, event_time_ms, saturating_add
from gapwise.operators.decode import usable
from gapwise.operators.sessionize import sessionize
from gapwise.operators.skew import fits_broadcast
from gapwise.operators.watermark import watermark_ms
from gapwise.rule import BY_ARRIVAL, DEFAULT_RULE, SessionRule
from gapwise.sources.tables import app_events, read_table
from gapwise.storage.folders import truncate_lineage, new_work_folder
from gapwise.storage.outputs import VersionedOutput


def save_open_sessions(
    events: DataFrame,
    output_dir: str,
    saved: DataFrame | None = None,
    rule: SessionRule = DEFAULT_RULE,
) -> DataFrame:
    """Write and return the sessions that expire after the final watermark.

    The resulting ``saved_sessions`` table can be passed as ``saved`` to this function or to
    :func:`resume_sessions`.
    """
    max_event_time_ms = events.agg(F.max(event_time_ms())).collect()[0][0]
    watermark = watermark_ms(lit(max_event_time_ms).cast("bigint"))
    is_open = col("expire_at") > watermark

    # Most accounts go inactive long before the watermark. Filter them out before the shuffle.
    recent_events = events.where(
        col("ts") > saturating_add(watermark, -rule.long_minutes * MINUTE_MS)
    )
    candidate_uids = recent_events.select("uid")
    if saved is not None:
        candidate_uids = candidate_uids.union(saved.where(is_open).select("uid"))
    candidate_uids = truncate_lineage(candidate_uids.distinct())
    valid_events = usable(events)
    if fits_broadcast(candidate_uids):
        valid_events = valid_events.join(broadcast(candidate_uids), "uid", "left_semi")

    open_sessions = (
        sessionize(valid_events, BY_ARRIVAL, rule, saved=saved).states().where(is_open)
    )
    return VersionedOutput(events.sparkSession, output_dir).replace_with(
        "saved_sessions", open_sessions
    )


def resume_sessions(
    events: DataFrame, saved: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Sessionize valid events in arrival order; ``resumed`` flags those in a saved session."""
    return sessionize(usable(events), BY_ARRIVAL, rule, saved=saved).events.select(
        "event_id",
        "uid",
        "session_id",
        "session_start_ts",
        "session_expire_at",
        "seq_in_session",
        "resumed",
    )


def session_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that are still open at the end of ``app_events``."""
    return save_open_sessions(
        app_events(spark, data_dir), new_work_folder(spark, "open-sessions")
    )


def session_resume_from_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ``app_events`` using ``saved_sessions`` as the initial state."""
    return resume_sessions(
        app_events(spark, data_dir), read_table(spark, data_dir, "saved_sessions")
    )
