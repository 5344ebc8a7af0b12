"""Automated traffic detection based on each account's event timing.

Human users have irregular gaps between events, finite sessions and inactive hours. A polling client
sends events at a fixed interval, keeps its session alive and is active all day. A busy shared
account also shows the last two signals, so periodicity is required and the others only boost it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    least,
    lit,
    pmod,
    when,
    zeroifnull,
)

from gapwise.functions.times import DAY_MS, HOUR_MS, SECOND_MS, trunc_div
from gapwise.operators.decode import usable
from gapwise.operators.sessionize import sessionize
from gapwise.operators.skew import apply_with_hot_key_isolation
from gapwise.operators.timeline import last_non_null_before, lag_scan
from gapwise.rule import BY_EVENT_TIME, DEFAULT_RULE, SessionRule
from gapwise.sources.tables import app_events

# A pause is periodic if it is within this relative tolerance of the previous pause.
PERIODICITY_TOLERANCE = 0.1
# Pause count at which the score gets half weight; a few regular pauses can occur by chance.
HALF_EVIDENCE_PAUSES = 10
# The session length signal saturates at this duration.
LONG_SESSION_THRESHOLD_MS = 12 * HOUR_MS
AUTOMATION_SCORE_THRESHOLD = 0.5

# Score for perfect periodicity alone; session length and active hours contribute the rest.
_PERIODICITY_ONLY_WEIGHT = 0.6


def score_automation(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Return automation signals, a ``score`` from 0 to 1 and ``is_automated`` for each account.

    Pauses are measured within sessions. Those under a second are treated as retries or double
    clicks and ignored.
    """
    projected = usable(events).select(*BY_EVENT_TIME.columns)
    return apply_with_hot_key_isolation(
        projected, ["uid"], partial(_score_accounts, rule)
    )


def _score_accounts(
    rule: SessionRule, events: DataFrame, row_count: int | None
) -> DataFrame:
    ts, pause = col("ts"), col("pause_ms")
    gap = when(~col("opens_session"), ts - col("ts_before"))
    with_pauses = (
        sessionize(events, rule=rule, row_count=row_count)
        .timeline.scan(ts_before=lag_scan(ts))
        .with_columns(pause_ms=when(gap >= SECOND_MS, gap))
        .scan(pause_before=last_non_null_before(pause))
        .rows
    )
    is_periodic = F.abs(pause - col("pause_before")) <= PERIODICITY_TOLERANCE * col(
        "pause_before"
    )
    hour = trunc_div(pmod(ts, lit(DAY_MS)), HOUR_MS).cast("int")
    signals = with_pauses.groupBy("uid").agg(
        count("*").alias("events"),
        count_if("opens_session").alias("sessions"),
        count(pause).alias("pauses"),
        zeroifnull(avg(is_periodic.cast("int"))).alias("on_beat_share"),
        F.max(ts - col("session_start_ts")).alias("longest_session_ms"),
        bit_count(bit_or(call_function("shiftleft", lit(1), hour))).alias(
            "hours_of_day"
        ),
    )
    confidence = col("pauses") / (col("pauses") + HALF_EVIDENCE_PAUSES)
    duration_score = least(
        col("longest_session_ms") / LONG_SESSION_THRESHOLD_MS, lit(1.0)
    )
    uptime_score = (duration_score + col("hours_of_day") / 24) / 2
    score = (
        confidence
        * col("on_beat_share")
        * (_PERIODICITY_ONLY_WEIGHT + (1 - _PERIODICITY_ONLY_WEIGHT) * uptime_score)
    )
    return signals.withColumns(
        {"score": score, "is_automated": score >= AUTOMATION_SCORE_THRESHOLD}
    )


def automated_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account in ``app_events`` so pollers can be excluded from metrics and state."""
    return score_automation(app_events(spark, data_dir))
