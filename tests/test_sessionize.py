"""Tests for sessionization: worked examples, boundary cases, brute-force comparisons and the plan."""

import random

import pytest
from pyspark.sql.functions import col, when

from gapwise import (
    BY_ARRIVAL,
    BY_EVENT_TIME,
    Eviction,
    PerEventGap,
    SessionRule,
    sessionize,
    usable,
)
from gapwise.operators.slicing import SLICE_COLUMN
from gapwise.operators.watermark import with_high_water_mark
from gapwise.plans.enrichment import enrich, session_enrich
from gapwise.plans.lateness import explain_starts, simulate_live_sessions
from gapwise.schemas import SAVED_SESSIONS_SCHEMA
from gapwise.storage.folders import truncate_lineage
from tests import brute_force, made_up
from tests.brute_force import ENRICHED_COLUMNS
from tests.compare import get_physical_plan, values
from tests.made_up import HOUR, MINUTE, T0, make_event, frame, from_epoch_ms

SHORT, LONG = 30 * MINUTE, 180 * MINUTE

# Scenario name -> (alternating event types and gaps in ms, expected sequence numbers).
SCENARIOS = {
    "at the short expiry": (["CLICK", SHORT, "CLICK"], [1, 2]),
    "past the short expiry": (["CLICK", SHORT + 1, "CLICK"], [1, 1]),
    "at the long expiry": (["CIN", LONG, "CLICK"], [1, 2]),
    "past the long expiry": (["CIN", LONG + 1, "CLICK"], [1, 1]),
    "a check-in lasts": (["CIN", LONG, "PLAY", LONG, "PLAY"], [1, 2, 3]),
    "a check-out shortens": (["CIN", 1, "COUT", SHORT + 1, "CLICK"], [1, 2, 1]),
    "a check-out does not reset": (
        ["CIN", 1, "COUT", SHORT, "CLICK", LONG, "CLICK"],
        [1, 2, 3, 4],
    ),
    "a new session resets": (["CIN", LONG + 1, "CLICK", SHORT + 1, "CLICK"], [1, 1, 1]),
    "a check-in does not reach back": (["CLICK", SHORT + 1, "CIN"], [1, 1]),
    "types match exactly": (["cin", SHORT + 1, "CIN ", SHORT + 1, "CLICK"], [1, 1, 1]),
    "ties follow the event id": (["CIN", 0, "COUT", HOUR, "CLICK"], [1, 2, 1]),
}


def test_worked_example(spark):
    start = 1_734_144_000_000
    rows = [
        make_event(1, start, "CIN", "u21"),
        make_event(2, start + 500, "CLICK", "u21"),
        make_event(3, start, "COUT", "k2"),
        make_event(4, start, "CIN", "u22"),
    ]
    assert values(enrich(frame(spark, rows)), *ENRICHED_COLUMNS, "ts_str") == [
        (1, "u21_1734144000000", 1_734_154_800_000, 1, "2024-12-14T11:40:00.000+0900"),
        (2, "u21_1734144000000", 1_734_154_800_500, 2, "2024-12-14T11:40:00.500+0900"),
        (3, "k2_1734144000000", 1_734_145_800_000, 1, "2024-12-14T11:40:00.000+0900"),
        (4, "u22_1734144000000", 1_734_154_800_000, 1, "2024-12-14T11:40:00.000+0900"),
    ]


def test_session_rule_boundaries(spark):
    rows = [
        make_event(index, T0 + sum(steps[1 : 2 * index : 2]), event_type, name)
        for name, (steps, _) in SCENARIOS.items()
        for index, event_type in enumerate(steps[::2])
    ]
    actual = values(
        sessionize(frame(spark, rows)).events, "uid", "event_id", "seq_in_session"
    )
    for name, (_, expected) in SCENARIOS.items():
        assert [seq for uid, _, seq in actual if uid == name] == expected, name


@pytest.mark.parametrize(
    "layout", [BY_EVENT_TIME, BY_ARRIVAL], ids=["event time", "arrival"]
)
def test_matches_brute_force(spark, whole_and_sliced, layout):
    rows = made_up.events(3_000)
    rule = SessionRule(30, 90, "VISIT", "CIN")
    enriched_df = sessionize(usable(frame(spark, rows)), layout, rule).events
    expected = brute_force.enriched(
        brute_force.sessions(rows, layout.order, rule), rule
    )
    assert values(enriched_df, *ENRICHED_COLUMNS) == expected


def test_timers_and_ttl_match_brute_force(spark, whole_and_sliced):
    rows = made_up.events(3_000, seed=7)
    expected = brute_force.sessions(rows, BY_ARRIVAL.order, lifetime=True, timers=True)
    assert values(
        simulate_live_sessions(frame(spark, rows)), *ENRICHED_COLUMNS
    ) == brute_force.enriched(expected)


def test_reports_each_session_start_cause(spark):
    rows = [
        make_event(1, T0),
        make_event(2, T0 + SHORT + 5_000, uid=None, arrived_ms=T0),
        make_event(3, T0 - 1, arrived_ms=T0),
        make_event(4, T0, arrived_ms=T0),
        make_event(5, T0 + SHORT + 5_001, uid=None, arrived_ms=T0),
        make_event(6, T0, arrived_ms=T0),
        make_event(7, T0, arrived_ms=T0 + 3 * HOUR - 1),
        make_event(8, T0, arrived_ms=T0 + 6 * HOUR - 1),
        make_event(9, T0 + 7 * HOUR),
    ]
    assert values(
        explain_starts(frame(spark, rows)), "event_id", "cause", "events"
    ) == [
        (1, "first", 3),
        (6, "timer", 2),
        (8, "ttl", 1),
        (9, "gap", 1),
    ]


def test_check_in_state_propagates_across_slices(spark, sliced):
    event_types = {100: "CIN", 400: "COUT"}
    rows = [
        make_event(n, T0 + n * HOUR, event_types.get(n, "CLICK")) for n in range(500)
    ]
    sessions = sessionize(frame(spark, rows))
    assert sessions.frame.select(SLICE_COLUMN).distinct().count() > 20
    actual = [seq for _, seq in values(sessions.events, "event_id", "seq_in_session")]
    assert actual == [1] * 100 + list(range(1, 302)) + [1] * 99


def make_sparse_events(uid, rng):
    """Yield events with few state changes, so sessions depend on state from earlier slices."""
    rare_weight = rng.choice([1, 3, 9])
    arrival_ms = T0
    for _ in range(1_000):
        arrival_ms += rng.choices(
            [MINUTE, SHORT + 1, LONG, LONG + 1], [150, 3 * rare_weight, 1, 1]
        )[0]
        event_type = rng.choices(
            ["CLICK", "CIN", "COUT"], [150, rare_weight, 3 * rare_weight]
        )[0]
        lag = rng.choices([0, HOUR], [150, rare_weight])[0]
        yield make_event(
            rng.getrandbits(60),
            arrival_ms - lag,
            event_type,
            uid,
            arrived_ms=arrival_ms,
        )


def test_slicing_preserves_output_and_state(spark, sliced):
    rng, uids = random.Random(0), "abcdefgh"
    input_df = frame(
        spark, [row for uid in uids for row in make_sparse_events(uid, rng)]
    )
    high_water_df = with_high_water_mark(input_df, col("ts"), BY_ARRIVAL.order)
    events_df = truncate_lineage(high_water_df.withColumn("seen_at", col("arrived_at")))
    state_df = frame(
        spark,
        [
            (uid, "old", 5, T0, T0 + HOUR, 7, uid < "e", from_epoch_ms(T0), T0)
            for uid in uids[1:]
        ],
        f"{SAVED_SESSIONS_SCHEMA}, seen_at timestamp, high_water_ms bigint",
    )
    unsliced_result, sliced_result = (
        sessionize(
            events_df,
            BY_ARRIVAL,
            saved=state_df,
            eviction=Eviction(),
            row_count=row_count_hint,
        )
        for row_count_hint in (1, None)
    )
    assert (
        SLICE_COLUMN in sliced_result.frame.columns
        and SLICE_COLUMN not in unsliced_result.frame.columns
    )
    assert values(sliced_result.events) == values(unsliced_result.events)
    assert values(sliced_result.states()) == values(unsliced_result.states())


def test_duplicate_events_are_split_across_slices(spark, sliced):
    rows = [
        make_event(1, T0, "CIN"),
        *[make_event(2, T0 + HOUR)] * 600,
        make_event(3, T0 + 3 * HOUR),
    ]
    sessions = sessionize(frame(spark, rows))
    assert values(sessions.events, *ENRICHED_COLUMNS) == brute_force.enriched([rows])
    assert max(values(sessions.frame.groupBy(SLICE_COLUMN).count(), "count")) <= 40


def test_incremental_run_matches_full_run(spark, whole_and_sliced):
    rows = [row for row in made_up.events(1_200, seed=3) if brute_force.is_usable(row)]
    first = sessionize(frame(spark, rows[:600]), BY_ARRIVAL)
    second = sessionize(frame(spark, rows[600:]), BY_ARRIVAL, saved=first.states())
    actual = values(first.events, *ENRICHED_COLUMNS) + values(
        second.events, *ENRICHED_COLUMNS
    )
    assert sorted(actual) == brute_force.enriched(
        brute_force.sessions(rows, BY_ARRIVAL.order)
    )


def test_saved_sessions_preserve_id_count_and_check_in_state(spark):
    saved_states = [
        (uid, f"old {uid}", 5, T0 - 1, T0, 7, True) for uid in ("back", "late", "gone")
    ]
    rows = [make_event(1, T0, uid="back"), make_event(2, T0 + 1, uid="late")]
    sessions = sessionize(
        frame(spark, rows), saved=frame(spark, saved_states, SAVED_SESSIONS_SCHEMA)
    )
    assert values(sessions.events, *ENRICHED_COLUMNS, "resumed") == [
        (1, "old back", T0 + LONG, 8, True),
        (2, f"late_{T0 + 1}", T0 + 1 + SHORT, 1, False),
    ]
    assert values(sessions.states().where(col("uid") == "gone")) == saved_states[2:]


def test_per_event_gap_does_not_propagate_to_later_events(spark):
    rows = [
        make_event(1, T0, "CIN"),
        make_event(2, T0 + HOUR),
        make_event(3, T0 + 2 * HOUR),
    ]
    gap_minutes = when(col("log_name") == "CIN", 180).otherwise(30)
    sessions = sessionize(
        frame(spark, rows).withColumn("gap", gap_minutes), rule=PerEventGap("gap")
    )
    assert values(sessions.events, "event_id", "seq_in_session") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_extreme_timestamps_do_not_overflow(spark):
    max_int64 = 2**63 - 1
    rows = [
        make_event(n, ts, arrived_ms=T0)
        for n, ts in enumerate([-max_int64 - 1, max_int64 - 1, max_int64])
    ]
    assert values(
        enrich(frame(spark, rows)), "session_expire_at", "seq_in_session"
    ) == [
        (-max_int64 - 1 + SHORT, 1),
        (max_int64, 1),
        (max_int64, 2),
    ]


@pytest.mark.parametrize("minutes", [(0, 10), (60, 30)])
def test_rejects_invalid_timeouts(minutes):
    with pytest.raises(ValueError, match="timeouts"):
        SessionRule(*minutes)


def test_plan_has_one_shuffle_one_sort_and_no_python_udfs(
    spark, sample_tables, whole_and_sliced, capsys
):
    operators, plan_text = get_physical_plan(
        session_enrich(spark, sample_tables), capsys
    )
    assert [operators.count(name) for name in ("Exchange", "Sort", "Window")] == [
        1,
        1,
        3,
    ]
    assert not [name for name in operators if "Python" in name or "Join" in name]
    assert "PushedFilters: [IsNotNull(uid), IsNotNull(ip)" in plan_text
    assert (
        "struct<event_id:bigint,uid:string,ip:string,log_name:string,ts:bigint>"
        in plan_text
    )
