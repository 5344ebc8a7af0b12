"""User-level metrics across sessions.

These queries window over each user's sessions, which are bounded at 48 per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    first,
    lag,
)

from gapwise.functions.times import local_date, saturating_sub
from gapwise.operators.bursts import SessionRollup
from gapwise.operators.decode import usable
from gapwise.operators.timeline import Timeline, mark_lower_median
from gapwise.rule import DEFAULT_RULE, SessionRule
from gapwise.sources.tables import app_events


def profile_users(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Return each user's session counts, durations, active days and median gap between sessions."""
    previous_end_ts = lag("last_ts").over(Window.partitionBy("uid").orderBy("start_ts"))
    sessions = (
        SessionRollup(rule=rule)
        .sessions(usable(events))
        .withColumn("break_ms", saturating_sub(col("start_ts"), previous_end_ts))
    )
    return (
        mark_lower_median(Timeline(sessions, ("uid",), ("break_ms",)), "median")
        .rows.groupBy("uid")
        .agg(
            count("*").alias("sessions"),
            F.sum("events").alias("events"),
            count_if("cin_opened").alias("cin_sessions"),
            count_distinct(local_date(col("start_ts"))).alias("active_days"),
            F.sum("duration_ms").alias("total_duration_ms"),
            F.max("duration_ms").alias("longest_duration_ms"),
            F.max("median").alias("median_break_ms"),
        )
    )


def compute_retention(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Compute the share of each first-seen-date cohort that starts a session at each day offset."""
    cohort_size = first("active_users").over(
        Window.partitionBy("cohort_date").orderBy("day_offset")
    )
    return (
        SessionRollup(rule=rule)
        .sessions(usable(events))
        .groupBy("uid", local_date(col("start_ts")).alias("date"))
        .agg(count("*").alias("sessions"))
        .withColumn("cohort_date", F.min("date").over(Window.partitionBy("uid")))
        .groupBy("cohort_date", datediff("date", "cohort_date").alias("day_offset"))
        .agg(count("*").alias("active_users"), F.sum("sessions").alias("sessions"))
        .select(
            "cohort_date",
            "day_offset",
            cohort_size.alias("cohort_users"),
            "active_users",
            "sessions",
            (col("active_users") / cohort_size).alias("retention"),
        )
    )


def user_session_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sessions of each user in ``app_events``."""
    return profile_users(app_events(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cohort retention for the users in ``app_events``."""
    return compute_retention(app_events(spark, data_dir))
