"""Queries that measure how late and out-of-order events affect the watermark and sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    struct,
    unix_millis,
    when,
)

from gapwise.functions.clients import is_pc
from gapwise.functions.records import session_id
from gapwise.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    arrival_delay_ms,
    event_time_ms,
    saturating_sub,
    tumbling_window_start,
)
from gapwise.operators.decode import usable
from gapwise.operators.eviction import Eviction
from gapwise.operators.quantiles import compute_group_quantiles
from gapwise.operators.sessionize import sessionize
from gapwise.operators.skew import apply_with_hot_key_isolation
from gapwise.operators.timeline import Timeline, max_before, lag_scan
from gapwise.operators.watermark import watermark_ms, with_high_water_mark
from gapwise.rule import (
    BY_ARRIVAL,
    BY_EVENT_TIME,
    CHECKPOINT_INTERVAL_MS,
    DEFAULT_RULE,
    WATERMARK_DELAY_MS,
    SessionRule,
)
from gapwise.sources.tables import app_events
from gapwise.storage.folders import truncate_lineage

DELAY_PER_MILLE = (500, 900, 950, 990, 999)
SWEEP_ALLOWANCES_MS = (
    0,
    WATERMARK_DELAY_MS,
    MINUTE_MS,
    10 * MINUTE_MS,
    HOUR_MS,
    6 * HOUR_MS,
    DAY_MS,
)


def watermark_by_slot(
    events: DataFrame, slot_ms: int = CHECKPOINT_INTERVAL_MS
) -> DataFrame:
    """Return the watermark and its lag at the end of each tumbling window of arrival time."""
    slot_stats = truncate_lineage(
        events.groupBy(
            tumbling_window_start("arrived_at", slot_ms).alias("slot_ms")
        ).agg(count("*").alias("events"), F.max(event_time_ms()).alias("max_event_ms"))
    )
    watermark = watermark_ms(col("high_water_ms"))
    return with_high_water_mark(slot_stats, col("max_event_ms"), ["slot_ms"]).select(
        *slot_stats.columns,
        watermark.alias("watermark_ms"),
        (~col("high_water_ms").eqNullSafe(col("high_water_before_ms"))).alias(
            "advanced"
        ),
        saturating_sub(col("slot_ms") + slot_ms, watermark).alias("lag_ms"),
    )


def find_late_events(events: DataFrame) -> DataFrame:
    """The distinct events whose own time was at or behind the watermark when they arrived."""
    watermark = watermark_ms(col("high_water_before_ms"))
    return (
        with_high_water_mark(events, event_time_ms(), BY_ARRIVAL.order)
        .where(col("is_late") & col("ts").isNotNull())
        .select(
            "event_id",
            "uid",
            "log_name",
            "ts",
            watermark.alias("watermark_ms"),
            saturating_sub(watermark, col("ts")).alias("behind_ms"),
        )
        .distinct()
    )


def compare_watermark_delays(
    events: DataFrame, delays_ms: Sequence[int] = SWEEP_ALLOWANCES_MS
) -> DataFrame:
    """Count the distinct timestamped events that would be late under each watermark delay."""
    behind_ms = saturating_sub(col("high_water_before_ms"), col("ts"))
    late_counts = array(*(count_if(behind_ms > delay_ms) for delay_ms in delays_ms))
    late_counts_by_delay = map_from_arrays(
        lit(list(delays_ms)).cast("array<bigint>"), "late"
    )
    return (
        Timeline.of(events, (), BY_ARRIVAL.order)
        .scan(
            high_water_before_ms=max_before(event_time_ms()),
            before=lag_scan(col("event_id")),
        )
        .rows.where(~col("event_id").eqNullSafe(col("before")))
        .agg(count("ts").alias("events"), late_counts.alias("late"))
        .select(
            explode(late_counts_by_delay).alias("allowance_ms", "late_events"), "events"
        )
        .where(col("events") > 0)
        .withColumn("late_share", col("late_events") / col("events"))
    )


def attribute_lateness_to_clock_skew(events: DataFrame) -> DataFrame:
    """Count, per device, the on-time events marked late only because its clock ran ahead.

    An event is on time if it arrived within the watermark delay of its timestamp. Its lateness is
    attributed to the device that had sent the maximum event time seen before it arrived.
    """
    delay = arrival_delay_ms()
    ahead_ms = saturating_sub(event_time_ms(), unix_millis("arrived_at"))
    high_water_candidate = struct(
        event_time_ms().alias("time_ms"), ahead_ms.alias("ahead_ms"), "uuid"
    )
    return (
        Timeline.of(events, (), BY_ARRIVAL.order)
        .scan(leader=max_before(high_water_candidate))
        .rows.where(
            (delay <= WATERMARK_DELAY_MS)
            & (col("ts") <= watermark_ms(col("leader.time_ms")))
        )
        .groupBy("leader.uuid")
        .agg(
            count("*").alias("events_made_late"),
            F.max("leader.ahead_ms").alias("ahead_ms"),
        )
    )


def simulate_live_sessions(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Sessionize valid events as a streaming job would, including timers and state TTL."""
    watermarked_events = with_high_water_mark(events, event_time_ms(), BY_ARRIVAL.order)
    watermark_cols = ("high_water_before_ms", "high_water_ms", "is_late")
    # Materialize to avoid re-sorting the whole stream on every pass over a hot key.
    valid_events = truncate_lineage(
        usable(watermarked_events).select(*BY_ARRIVAL.columns, *watermark_cols)
    )
    events_with_seen_at = valid_events.withColumn("seen_at", col("arrived_at"))
    return sessionize(events_with_seen_at, BY_ARRIVAL, rule, eviction=Eviction()).events


def explain_starts(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Return one row per session from :func:`simulate_live_sessions`, with its start cause."""
    # Late events can give two sessions of an account the same start time and ID, so group by offset.
    session_offset = col("seq_in_key") - col("seq_in_session")
    return (
        simulate_live_sessions(events, rule)
        .groupBy("uid", session_offset, col("session_start_ts").alias("start_ts"))
        .agg(
            F.max(when(col("opens_session"), col("event_id"))).alias("event_id"),
            F.max("start_cause").alias("cause"),
            count("*").alias("events"),
        )
        .select("event_id", "uid", "start_ts", "cause", "events")
    )


def late_corrections(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """The distinct events whose session in arrival order is not the one in event-time order."""

    def find_session_mismatches(
        account_events: DataFrame, row_count: int | None
    ) -> DataFrame:
        live_events = sessionize(
            account_events, BY_ARRIVAL, rule, row_count=row_count
        ).events.select(
            *BY_EVENT_TIME.columns, col("session_start_ts").alias("live_start_ts")
        )
        return (
            sessionize(
                live_events,
                BY_EVENT_TIME,
                rule,
                sample_from=account_events,
                row_count=row_count,
            )
            .events.where(col("live_start_ts") != col("session_start_ts"))
            .select(
                "event_id",
                "uid",
                "ts",
                session_id(col("uid"), col("live_start_ts")).alias("live_session_id"),
                col("session_id").alias("replay_session_id"),
            )
            .distinct()
        )

    return apply_with_hot_key_isolation(
        usable(events).select(*BY_ARRIVAL.columns), ["uid"], find_session_mismatches
    )


def delay_quantiles(events: DataFrame) -> DataFrame:
    """Compute arrival delay quantiles for PC and non-PC clients."""
    delays = events.where(col("ts").isNotNull()).select(
        is_pc().alias("is_pc"), arrival_delay_ms().alias("delay_ms")
    )
    return compute_group_quantiles(
        delays,
        "is_pc",
        "delay_ms",
        DELAY_PER_MILLE,
        out_of=1_000,
        events=count("*"),
        over_5s=count_if(col("delay_ms") > WATERMARK_DELAY_MS),
    ).withColumnRenamed("point", "per_mille")


def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ``app_events`` watermark per checkpoint to show when it stalls or runs ahead."""
    return watermark_by_slot(app_events(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events of ``app_events`` that arrived behind the watermark, and by how much."""
    return find_late_events(app_events(spark, data_dir))


def watermark_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare late event counts in ``app_events`` across watermark delays."""
    return compare_watermark_delays(app_events(spark, data_dir))


def watermark_culprits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices in ``app_events`` whose clock skew advances the watermark past on-time events."""
    return attribute_lateness_to_clock_skew(app_events(spark, data_dir))


def session_enrich_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the streaming output for ``app_events`` in one batch, for auditing or recovery."""
    return simulate_live_sessions(app_events(spark, data_dir)).select(
        "event_id",
        "uid",
        "ts",
        "is_late",
        "session_id",
        "session_start_ts",
        "session_expire_at",
        "seq_in_session",
    )


def session_start_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each live session in ``app_events`` started: first event, gap, timer or TTL."""
    return explain_starts(app_events(spark, data_dir))


def session_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections that consumers of a streaming run over ``app_events`` must apply."""
    return late_corrections(app_events(spark, data_dir))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``app_events`` arrival delay quantiles to assess the five-second watermark delay."""
    return delay_quantiles(app_events(spark, data_dir))
