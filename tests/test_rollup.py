"""Tests that sessions rolled up from bursts match those defined by the session rule."""

import random

import pytest
from pyspark.sql.functions import col, lit, size, spark_partition_id

from gapwise import BY_ARRIVAL, SessionRollup, SessionRule, usable
from gapwise.operators import bursts
from gapwise.operators.bursts import BURSTS_TYPE, count_if_measure, first_event_measure
from gapwise.spark import estimate_input_bytes, create_empty_df
from tests import brute_force, made_up
from tests.brute_force import SUMMARY_COLUMNS
from tests.compare import values
from tests.made_up import DAY, HOUR, MINUTE, T0, make_event, frame


def make_empty_sessions_df(spark):
    return create_empty_df(spark, f"uid string, bursts {BURSTS_TYPE}")


@pytest.mark.parametrize("rule", [SessionRule(), SessionRule(45, 60, "VISIT", "CLICK")])
def test_sessions_and_measures_match_brute_force(spark, rule):
    rows = made_up.events(2_000)
    event_type = col("log_name")
    rollup = SessionRollup(
        rule=rule,
        opener=first_event_measure(event_type),
        outs=count_if_measure(event_type == "COUT"),
    )
    actual = rollup.sessions(usable(frame(spark, rows)))
    expected = brute_force.sessions(rows, rule=rule)
    assert values(actual, *SUMMARY_COLUMNS) == brute_force.summarize_sessions(
        expected, rule
    )
    assert values(actual, "session_id", "opener.value", "outs") == sorted(
        (
            brute_force.name(s),
            s[0]["log_name"],
            sum(row["log_name"] == "COUT" for row in s),
        )
        for s in expected
    )


def test_events_can_be_added_in_any_order(spark):
    rows = made_up.events(1_000)
    random.Random(0).shuffle(rows)
    rollup = SessionRollup()
    sessions = make_empty_sessions_df(spark)
    for batch in (rows[:700], rows[700:]):
        sessions = rollup.extend(sessions, rollup.bursts(usable(frame(spark, batch))))
    assert values(sessions, *SUMMARY_COLUMNS) == brute_force.summarize_sessions(
        brute_force.sessions(rows)
    )


def test_long_running_session_compacts_finalized_bursts(spark):
    rows = [
        make_event(n, T0 + n * MINUTE, "CIN" if n == 9 else "CLICK")
        for n in range(2 * 1_440)
    ]
    new_rows = [make_event(-1, T0 + 2 * DAY + HOUR)]
    rollup = SessionRollup()
    sessions = rollup.extend(
        make_empty_sessions_df(spark), rollup.bursts(frame(spark, rows))
    )
    assert values(sessions, size("bursts")) == [96]
    compacted = rollup.extend(
        sessions, rollup.bursts(frame(spark, new_rows)), lit(T0 + 47 * HOUR)
    )
    assert values(compacted, size("bursts")) == [4]
    assert values(compacted, *SUMMARY_COLUMNS) == brute_force.summarize_sessions(
        [rows + new_rows]
    )


def test_rollup_rejects_arrival_order():
    with pytest.raises(ValueError, match="event-time order"):
        SessionRollup(BY_ARRIVAL)


def test_more_settings_increase_task_count_not_task_size(spark, tmp_path, monkeypatch):
    rows = [make_event(n, T0, "CLICK", str(n)) for n in range(800)]
    frame(spark, rows).write.parquet(path := f"{tmp_path}/events")
    events = spark.read.parquet(path)
    settings = [(30, 30 + n) for n in range(8)]
    monkeypatch.setattr(bursts, "_BYTES_PER_TASK", estimate_input_bytes(events) // 2)
    sessions = SessionRollup().sessions_per_setting(events, settings)
    rows_per_task = values(sessions.groupBy(spark_partition_id()).count(), "count")
    assert sum(rows_per_task) == len(rows) * len(settings)
    assert max(rows_per_task) < len(rows)
