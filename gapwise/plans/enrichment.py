"""Events with their sessions in event-time order, under the standard rule and its variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis, when

from gapwise.functions.clients import device_identity, is_pc
from gapwise.functions.records import ACCOUNT_LINE_TEMPLATE, render_template
from gapwise.functions.times import (
    MIN_PLAUSIBLE_EPOCH_MS,
    SECOND_MS,
    to_epoch_ms,
    with_formatted_timestamp,
)
from gapwise.operators.decode import usable
from gapwise.operators.sessionize import sessionize, with_formatted_time
from gapwise.operators.skew import skew_safe_left_join
from gapwise.rule import DEFAULT_RULE, LogLayout, PerEventGap, SessionRule
from gapwise.schemas import ENRICHED_EVENT_SCHEMA, get_column_names
from gapwise.sources.tables import app_events, read_table

_SESSION_COLUMNS = (
    "session_id",
    "session_start_ts",
    "session_expire_at",
    "seq_in_session",
)


def enrich(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Enrich each usable event with its session id, start, expiry and sequence number."""
    enriched_df = sessionize(usable(events), rule=rule).events
    return with_formatted_time(enriched_df).select(
        "event_id", "uid", *get_column_names(ENRICHED_EVENT_SCHEMA)
    )


def enrich_with_gap_table(
    events: DataFrame,
    gap_rules: DataFrame,
    default_minutes: int = DEFAULT_RULE.short_minutes,
) -> DataFrame:
    """Sessionize events using timeouts looked up by event type in ``gap_rules``."""
    with_gaps_df = skew_safe_left_join(usable(events), gap_rules, "log_name").fillna(
        {"gap_minutes": default_minutes}
    )
    result = sessionize(
        with_gaps_df, rule=PerEventGap("gap_minutes"), sample_from=usable(events)
    )
    return result.events.select(
        "event_id", "uid", "log_name", "ts", "gap_minutes", *_SESSION_COLUMNS
    )


def enrich_by_device(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Sessionize by device instead of account, keying PCs by IP and other clients by device id."""
    layout = LogLayout(key=("key_kind", "device_key"))
    keyed_df = events.withColumns(
        {
            "key_kind": when(is_pc(), "ip").otherwise("uuid"),
            "device_key": device_identity(),
        }
    )
    enriched_df = sessionize(usable(keyed_df, layout.key), layout, rule).events
    return enriched_df.select("event_id", *layout.key, "ts", *_SESSION_COLUMNS)


def enrich_generic_log(
    log_df: DataFrame,
    *,
    key: str,
    time: str,
    kind: str,
    tie_break: Sequence[str],
    rule: SessionRule,
) -> DataFrame:
    """Apply the session rule to an event log with an arbitrary schema.

    Args:
        key: the column to sessionize by, such as a user id.
        time: the event time column, as a timestamp or epoch milliseconds; returned as ``ts_ms``.
        kind: the event type column.
        tie_break: columns that order a key's events within the same millisecond.
        rule: the opening and closing event types and the timeouts for this log.
    """
    layout = LogLayout(
        key=(key,), order=("ts_ms", *tie_break, kind), time="ts_ms", kind=kind
    )
    events = log_df.select(
        *tie_break, key, kind, to_epoch_ms(log_df, time).alias("ts_ms")
    )
    has_required_fields = (
        col(key).isNotNull() & col(kind).isNotNull() & col("ts_ms").isNotNull()
    )
    return sessionize(events.where(has_required_fields), layout, rule).events.select(
        *events.columns, *_SESSION_COLUMNS
    )


def enrich_with_repaired_time(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Sessionize events after repairing their timestamps.

    Epoch seconds are converted to milliseconds. Null or non-positive timestamps fall back to the
    arrival time.
    """
    ts = col("ts")
    is_missing = ts.isNull() | (ts <= 0)
    is_seconds = ts < MIN_PLAUSIBLE_EPOCH_MS
    repaired_df = events.withColumns(
        {
            "time_source": (
                when(is_missing, "arrival")
                .when(is_seconds, "seconds")
                .otherwise("millis")
            ),
            "ts": (
                when(is_missing, unix_millis("arrived_at"))
                .when(is_seconds, ts * SECOND_MS)
                .otherwise(ts)
            ),
        }
    )
    return sessionize(usable(repaired_df), rule=rule).events.select(
        "event_id",
        "uid",
        ts.alias("event_ms"),
        "time_source",
        "session_id",
        "session_expire_at",
        "seq_in_session",
    )


def trace_expiry(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Return each event with its applied timeout and the resulting change in session expiry."""
    uses_long_timeout = col("cin_opened") & ~rule.closes(col("log_name"))
    expiry_shift = col("session_expire_at") - col("previous_expire_at")
    return sessionize(usable(events), rule=rule).events.select(
        "event_id",
        "session_id",
        "seq_in_session",
        "log_name",
        "cin_opened",
        when(uses_long_timeout, rule.long_minutes)
        .otherwise(rule.short_minutes)
        .alias("gap_minutes"),
        col("session_expire_at").alias("expire_at"),
        when(~col("opens_session"), expiry_shift).alias("expiry_shift_ms"),
    )


def compare_time_units(events: DataFrame) -> DataFrame:
    """Format each distinct event's ``ts`` as local time, read as milliseconds and as seconds."""
    times_df = events.select("event_id", "ts").distinct()
    times_df = with_formatted_timestamp(times_df, "text_from_ms", "ts", "ms")
    return with_formatted_timestamp(times_df, "text_from_seconds", "ts", "s")


def session_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ``app_events`` by account."""
    return enrich(app_events(spark, data_dir))


def session_enrich_gap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ``app_events`` using ``gap_rules``, so timeouts can change without new code."""
    gap_rules = read_table(spark, data_dir, "gap_rules")
    return enrich_with_gap_table(app_events(spark, data_dir), gap_rules)


def session_enrich_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ``app_events`` by device."""
    return enrich_by_device(app_events(spark, data_dir))


def custom_type_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the shop log ``events``, with signup and purchase as opening and closing types."""
    return enrich_generic_log(
        read_table(spark, data_dir, "events"),
        key="user_id",
        time="ts",
        kind="event_type",
        tie_break=["event_id"],
        rule=SessionRule(opening_type="signup", closing_type="purchase"),
    )


def session_enrich_repaired_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ``app_events``, repairing invalid timestamps so events get the right session."""
    return enrich_with_repaired_time(app_events(spark, data_dir))


def session_expiry_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the session expiry was derived for each event in ``app_events``."""
    return trace_expiry(app_events(spark, data_dir))


def session_debug_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each enriched event in ``app_events`` as one line of debug text."""
    return session_enrich(spark, data_dir).select(
        "event_id", render_template(ACCOUNT_LINE_TEMPLATE).alias("line")
    )


def event_time_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format ``app_events`` timestamps as Korean local time, for both units that clients send."""
    return compare_time_units(app_events(spark, data_dir))
