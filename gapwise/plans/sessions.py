"""Per-session and aggregate session metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    zeroifnull,
)

from gapwise.functions.clients import is_pc
from gapwise.functions.times import DAY_MS, MINUTE_MS, ceil_div, floor_div, local_date
from gapwise.operators.bursts import (
    SessionRollup,
    count_if_measure,
    explode_timeout_settings,
    first_event_measure,
    last_event_measure,
)
from gapwise.operators.decode import usable
from gapwise.operators.quantiles import compute_group_quantiles
from gapwise.rule import DEFAULT_RULE, KNOWN_EVENT_TYPES, SessionRule
from gapwise.sources.tables import app_events

DURATION_PERCENTILES = (25, 50, 75, 90, 99)

# The (short, long) timeouts in minutes that are compared by default.
SWEEP_SETTINGS = (
    (30, 30),
    (15, 90),
    (15, 180),
    (30, 90),
    (30, 180),
    (30, 360),
    (60, 180),
    (60, 360),
)

_MINUTES_PER_DAY = DAY_MS // MINUTE_MS


def summarize(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Return each session's time range, final expiry, event counts and distinct IP count."""
    event_type = col("log_name")
    type_counts = {
        f"{name.lower()}_events": count_if_measure(event_type == name)
        for name in KNOWN_EVENT_TYPES
    }
    type_counts["other_events"] = count_if_measure(~event_type.isin(*KNOWN_EVENT_TYPES))
    boundary_measures = {
        "first": first_event_measure(event_type),
        "last": last_event_measure(event_type),
    }
    return (
        SessionRollup(rule=rule, **boundary_measures, **type_counts)
        .sessions_with_members(usable(events), "ip")
        .groupBy(
            "uid",
            "session_id",
            "start_ts",
            "last_ts",
            "duration_ms",
            "expire_at",
            col("first.value").alias("first_log_name"),
            col("last.value").alias("last_log_name"),
            "events",
            *type_counts,
        )
        .agg(count_distinct("ip").alias("ips"))
    )


def daily_kpis(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Aggregate session metrics by local start date and the client type of the first event."""
    sessions = SessionRollup(rule=rule, on_pc=first_event_measure(is_pc())).sessions(
        usable(events)
    )
    return sessions.groupBy(
        local_date(col("start_ts")).alias("start_date"),
        col("on_pc.value").alias("is_pc"),
    ).agg(
        count("*").alias("sessions"),
        count_distinct("uid").alias("users"),
        F.sum("events").alias("events"),
        count_if(col("events") == 1).alias("single_event_sessions"),
        count_if("cin_opened").alias("cin_sessions"),
        avg("duration_ms").alias("mean_duration_ms"),
    )


def get_longest_sessions_per_day(
    events: DataFrame, top: int = 10, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return the ``top`` longest sessions for each start date.

    Spark applies the rank limit before the shuffle, so a task sends ``top`` rows per date.
    """
    rank_window = Window.partitionBy("start_date").orderBy(
        desc("duration_ms"), desc("events"), "session_id"
    )
    return (
        SessionRollup(rule=rule)
        .sessions(usable(events))
        .withColumn("start_date", local_date(col("start_ts")))
        .withColumn("day_rank", row_number().over(rank_window))
        .where(col("day_rank") <= top)
        .select("start_date", "day_rank", "uid", "session_id", "duration_ms", "events")
    )


def count_open_sessions_per_minute(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Count the sessions open at each minute boundary, and how many have had a check-in.

    Each session emits a +1 and a -1 delta for every day it overlaps. Deltas are pre-aggregated
    per minute, so each window partition of the running sum holds at most one day of minutes.
    """
    intervals = (
        SessionRollup(rule=rule)
        .sessions(usable(events))
        .select(
            ceil_div(col("start_ts"), MINUTE_MS).alias("first"),
            ceil_div(col("first_cin_ts"), MINUTE_MS).alias("first_cin"),
            floor_div(col("expire_at"), MINUTE_MS).alias("last"),
        )
    )
    days = sequence(
        *(floor_div(col(bound), _MINUTES_PER_DAY) for bound in ("first", "last"))
    )
    start = greatest("first", col("day") * _MINUTES_PER_DAY)
    end = least(col("last") + 1, (col("day") + 1) * _MINUTES_PER_DAY)
    check_in_start = least(greatest(coalesce("first_cin", end), start), end)
    deltas = array(
        _concurrency_delta(start, 1, 0),
        _concurrency_delta(check_in_start, 0, 1),
        _concurrency_delta(end, -1, -1),
    )

    day_window = Window.partitionBy("day").orderBy("minute")
    return (
        intervals.withColumn("day", explode(days))
        .select("day", inline(deltas))
        .groupBy("day", "minute")
        .agg(F.sum("opened").alias("opened"), F.sum("checked_in").alias("checked_in"))
        .select(
            "minute",
            (lead("minute").over(day_window) - 1).alias("until"),
            F.sum("opened").over(day_window).alias("open_sessions"),
            F.sum("checked_in").over(day_window).alias("cin_sessions"),
        )
        .where(col("open_sessions") > 0)
        .withColumn("minute", explode(sequence("minute", "until")))
        .select(
            (col("minute") * MINUTE_MS).alias("minute_ms"),
            "open_sessions",
            "cin_sessions",
        )
    )


def _concurrency_delta(minute: Column, opened: int, checked_in: int) -> Column:
    return struct(
        minute.alias("minute"),
        lit(opened).alias("opened"),
        lit(checked_in).alias("checked_in"),
    )


def compare_timeouts(
    events: DataFrame, settings: Sequence[tuple[int, int]] = SWEEP_SETTINGS
) -> DataFrame:
    """Aggregate session metrics for each ``(short_minutes, long_minutes)`` timeout setting."""
    min_timeout = min(short_minutes for short_minutes, _ in settings)
    sessions = SessionRollup(
        rule=SessionRule(min_timeout, min_timeout)
    ).sessions_per_setting(usable(events), settings)
    # One placeholder row per setting keeps it in the report even when there are no sessions.
    placeholders = events.sparkSession.range(1, numPartitions=1).select(
        explode_timeout_settings(settings)
    )
    return (
        sessions.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("short_minutes", "long_minutes")
        .agg(
            count("events").alias("sessions"),
            count_if(col("events") == 1).alias("single_event_sessions"),
            count_if("left_checked_in").alias("left_checked_in"),
            zeroifnull(F.max("events")).alias("largest_session"),
            zeroifnull(F.sum("duration_ms")).alias("total_duration_ms"),
        )
    )


def duration_quantiles(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Compute duration quantiles for sessions with and without a check-in."""
    sessions = SessionRollup(rule=rule).sessions(usable(events))
    return compute_group_quantiles(
        sessions,
        "cin_opened",
        "duration_ms",
        DURATION_PERCENTILES,
        out_of=100,
        sessions=count("*"),
    ).withColumnsRenamed({"cin_opened": "has_cin", "point": "percent"})


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per session in ``app_events``."""
    return summarize(app_events(spark, data_dir))


def session_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily session metrics for ``app_events``, split by PC and non-PC clients."""
    return daily_kpis(app_events(spark, data_dir))


def longest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten longest sessions in ``app_events``: mostly pollers and shared accounts."""
    return get_longest_sessions_per_day(app_events(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count concurrent sessions per minute in ``app_events``.

    This is also the state size of a streaming job.
    """
    return count_open_sessions_per_minute(app_events(spark, data_dir))


def timeout_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare timeout settings on ``app_events`` to assess the impact of changing them."""
    return compare_timeouts(app_events(spark, data_dir))


def session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session duration quantiles for ``app_events``."""
    return duration_quantiles(app_events(spark, data_dir))
