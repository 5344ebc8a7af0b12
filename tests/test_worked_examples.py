"""Boundary tests for reports, using small inputs and hand-computed expected results."""

from datetime import date

import pytest

from gapwise.catalog import QUERIES
from tests.compare import values
from tests.made_up import (
    DAY,
    HOUR,
    MINUTE,
    T0,
    make_event,
    from_epoch_ms,
    make_topic_record,
    write_tables,
)

SHORT, LONG = 30 * MINUTE, 180 * MINUTE
EVE, TODAY = date(2025, 3, 4), date(2025, 3, 5)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, rows, table="app_events"):
        return values(QUERIES[name](spark, write_tables(tmp_path, {table: rows})))

    return run_query


def make_visit_events(event_types, uid="u", start=T0):
    """Create events of the given space-separated types, one second apart."""
    return [
        make_event(n, start + 1_000 * n, event_type, uid)
        for n, event_type in enumerate(event_types.split())
    ]


def make_events_in_arrival_order(*timestamps):
    """Create events with the given event times, arriving in that order one millisecond apart."""
    return [make_event(n, ts, arrived_ms=T0 + n) for n, ts in enumerate(timestamps)]


def test_stay_ignores_redundant_markers_and_ends_with_session(run):
    rows = [
        *make_visit_events("COUT CIN CIN COUT COUT CIN CLICK"),
        make_event(9, T0 + 6_001 + LONG, "COUT"),
    ]
    assert run("checkin_stays", rows) == [
        (f"u_{T0}", 1, "u", T0 + 1_000, T0 + 3_000, 2_000, 3),
        (f"u_{T0}", 2, "u", T0 + 5_000, None, None, 2),
    ]


def test_funnel_steps_count_only_in_order(run):
    rows = make_visit_events("VISIT PLAY CLICK CIN COUT", start=T0 - 1)
    rows += make_visit_events("CLICK VISIT CIN COUT", "a") + make_visit_events(
        "VISIT CLICK COUT CIN", "b"
    )
    rows += make_visit_events("CIN", "c")
    assert run("session_funnel", rows) == [(EVE, 1, 1, 1, 1, 1), (TODAY, 3, 2, 1, 1, 0)]


def test_transitions_do_not_cross_sessions(run):
    rows = [
        make_event(1, T0, "A"),
        make_event(2, T0 + SHORT, "B"),
        make_event(3, T0 + 2 * SHORT + 1, "A"),
    ]
    assert run("session_transitions", rows) == [
        ("<start>", "A", 2, 1.0, None),
        ("A", "<end>", 1, 0.5, None),
        ("A", "B", 1, 0.5, SHORT),
        ("B", "<end>", 1, 1.0, None),
    ]


def test_session_is_active_from_start_to_expiry_inclusive(run):
    rows = [
        make_event(1, T0),
        make_event(2, T0 + MINUTE, "CIN"),
        make_event(3, T0 + MINUTE, "COUT"),
    ]
    expected = [(T0 + n * MINUTE, 1 + (1 <= n <= 30), int(n >= 1)) for n in range(32)]
    assert (
        run("concurrent_sessions", [*rows, make_event(4, T0 + 1, uid="v")]) == expected
    )


def test_session_is_attributed_to_date_and_client_of_first_event(run):
    rows = [
        make_event(1, T0 - 1, system_type="pc"),
        make_event(2, T0 + 9, "CIN", system_type="app"),
    ]
    rows += [
        make_event(3, T0 - 9, uid="v"),
        make_event(4, T0, uid="w", system_type="PC "),
    ]
    assert run("session_daily_kpis", rows) == [
        (EVE, True, 2, 2, 3, 1, 1, 5.0),
        (TODAY, False, 1, 1, 1, 1, 0, 0.0),
    ]


def test_longest_sessions_break_ties_by_event_count_then_id(run):
    rows = (
        make_visit_events("A A", "z")
        + 2 * make_visit_events("A", "y")
        + [make_event(0, T0, uid=uid) for uid in "ihgfedcbaZ"]
    )
    ranking = [row[1:3] for row in run("longest_sessions", rows)]
    assert ranking == list(enumerate("zyZabcdefg", 1))


def test_timeout_sweep_sessionizes_each_setting_independently(run):
    rows = [
        make_event(1, T0),
        make_event(2, T0 + SHORT, "CIN"),
        make_event(3, T0 + SHORT + LONG),
    ]
    assert run("timeout_sweep", rows) == [
        (15, 90, 3, 3, 1, 1, 0),
        (15, 180, 2, 1, 1, 2, LONG),
        (30, 30, 2, 1, 1, 2, SHORT),
        (30, 90, 2, 1, 1, 2, SHORT),
        *(
            (short, long, 1, 0, 1, 3, SHORT + LONG)
            for short in (30, 60)
            for long in (180, 360)
        ),
    ]


def test_session_spanning_midnight_does_not_count_as_retention(run):
    rows = [
        make_event(n, ts)
        for n, ts in enumerate([T0 - 1, T0, T0 + DAY, T0 + DAY + HOUR])
    ]
    actual = run("user_retention", [*rows, make_event(9, T0 - 1, uid="v")])
    assert actual == [(EVE, 0, 2, 2, 2, 1.0), (EVE, 2, 2, 1, 2, 0.5)]


def test_user_profile_uses_lower_median_of_gaps_between_sessions(run):
    rows = [
        *make_visit_events("CIN COUT"),
        make_event(3, T0 + 1_000 + HOUR),
        make_event(4, T0 + DAY),
        *make_visit_events("A", "v"),
    ]
    assert run("user_session_profile", rows) == [
        ("u", 3, 4, 1, 2, 1_000, 1_000, HOUR),
        ("v", 1, 1, 0, 1, 0, 0, None),
    ]


def test_clock_anomalies_are_flagged_just_past_thresholds(run):
    timestamps = [
        None,
        0,
        1,
        10**11 - 1,
        T0 + 5_001,
        T0 + 5_000,
        T0 - SHORT,
        T0 - SHORT - 1,
    ]
    rows = [make_event(n, ts, arrived_ms=T0) for n, ts in enumerate(timestamps)]
    actual = run("clock_anomalies", [*rows, rows[0], make_event(9, T0, uuid="sound")])
    assert actual == [("d", 8, 1, 1, 2, 1, 1, -5_000)]


def test_slowest_partition_with_parseable_records_limits_watermark(run):
    rows = [
        make_topic_record(3, make_event(0, T0)),
        make_topic_record(7, make_event(0, None, arrived_ms=T0 + 9)),
    ]
    rows += [
        make_topic_record(0, make_event(0, T0 + 1), 1),
        {**make_topic_record(5, make_event(0, T0), 2), "payload": ""},
    ]
    assert run("topic_partition_progress", rows, "raw_log") == [
        (0, 2, 3, 7, 3, 0, T0 + 9 - 5_001, False),
        (1, 1, 0, 0, 0, 8, T0 + 1 - 5_001, True),
        (2, 1, 5, 5, 0, 9, None, False),
    ]


def test_lateness_reports_allow_five_second_delay_and_deduplicate(run):
    rows = 2 * make_events_in_arrival_order(
        None, T0 - 5_000, T0 - 5_001, T0 - MINUTE - 1
    )
    assert [(row[0], *row[4:]) for row in run("late_events", rows)] == [
        (2, T0 - 5_001, 0),
        (3, T0 - 5_001, 55_000),
    ]
    sweep = [row[:3] for row in run("watermark_allowance_sweep", rows)]
    assert sweep[:4] == [(0, 3, 3), (5_000, 2, 3), (MINUTE, 1, 3), (10 * MINUTE, 0, 3)]


def test_watermark_stalls_after_future_timestamp(run):
    rows = [
        make_event(1, T0 + HOUR, arrived_ms=T0 + 29_999, uuid="fast"),
        make_event(2, T0 + 30_000),
    ]
    assert run("watermark_progress", rows) == [
        (T0, 1, T0 + HOUR, T0 + HOUR - 5_001, True, 35_001 - HOUR),
        (T0 + 30_000, 1, T0 + 30_000, T0 + HOUR - 5_001, False, 65_001 - HOUR),
    ]
    rows += [
        make_event(n, T0 + MINUTE, arrived_ms=T0 + MINUTE + n) for n in (5_000, 5_001)
    ]
    assert run("watermark_culprits", rows) == [("fast", 2, HOUR - 29_999)]


def test_late_check_in_reassigns_events_to_extended_session(run):
    rows = [
        *make_events_in_arrival_order(T0, T0 + HOUR),
        make_event(2, T0 + 1, "CIN", arrived_ms=T0 + 2),
    ]
    session_ids = f"u_{T0 + HOUR}", f"u_{T0}"
    actual = run("session_late_corrections", rows)
    assert actual == [(1, "u", T0 + HOUR, *session_ids), (2, "u", T0 + 1, *session_ids)]


def test_anonymous_event_links_two_accounts_in_shared_ip_session(run):
    rows = [make_event(1, T0, uid="b"), make_event(2, T0 + SHORT, uid=None, uuid=None)]
    rows += [
        make_event(3, T0 + HOUR, uid="", uuid=""),
        make_event(4, T0 + HOUR + SHORT + 1, uid="c"),
    ]
    assert run("shared_ip_sessions", rows) == [
        ("192.0.2.1", T0, T0 + HOUR, 3, 2, 2, "", 1)
    ]


def test_null_device_id_collides_with_literal_null_string(run):
    clients = [("x", None, "app"), ("y", "null", None), ("z", "null", "pC")]
    rows = [
        make_event(0, T0, ip=ip, uuid=uuid, system_type=system_type)
        for ip, uuid, system_type in clients
    ]
    actual = run("session_id_collisions", [*rows, make_event(1, T0 + 1, ip="x")])
    assert actual == [(f"null_{T0}", 2, 3, "x", "y")]


def test_mobile_session_spans_ips_and_is_separate_from_pc_session(run):
    clients = [
        ("x", "k", "app"),
        ("y", "k", None),
        ("k", "d", "pc"),
        ("x", None, "app"),
    ]
    rows = [
        make_event(n, T0, ip=c[0], uuid=c[1], system_type=c[2])
        for n, c in enumerate(clients)
    ]
    session = "k", T0, f"k_{T0}", T0, T0 + SHORT
    assert run("session_enrich_by_device", rows) == [
        (0, "uuid", *session, 1),
        (1, "uuid", *session, 2),
        (2, "ip", *session, 1),
    ]


def test_events_are_sessionized_by_repaired_timestamp(run):
    assert run(
        "session_enrich_repaired_time",
        make_events_in_arrival_order(T0 // 1_000, None, 0, 10**11),
    ) == [
        (0, "u", T0, "seconds", f"u_{T0}", T0 + SHORT, 1),
        (1, "u", T0 + 1, "arrival", f"u_{T0}", T0 + 1 + SHORT, 2),
        (2, "u", T0 + 2, "arrival", f"u_{T0}", T0 + 2 + SHORT, 3),
        (3, "u", 10**11, "millis", f"u_{10**11}", 10**11 + SHORT, 1),
    ]


def test_check_out_shortens_timeout_but_preserves_check_in_state(run):
    assert [
        row[3:]
        for row in run("session_expiry_trace", make_visit_events("cin CIN COUT CLICK"))
    ] == [
        ("cin", False, 30, T0 + SHORT, None),
        ("CIN", True, 180, T0 + 1_000 + LONG, 1_000 + LONG - SHORT),
        ("COUT", True, 30, T0 + 2_000 + SHORT, 1_000 - LONG + SHORT),
        ("CLICK", True, 180, T0 + 3_000 + LONG, 1_000 + LONG - SHORT),
    ]


def test_custom_event_types_act_as_check_in_and_check_out(run):
    steps = [
        (T0 + 0.9, "signup"),
        (T0 + LONG + 0.9, "purchase"),
        (T0 + LONG + SHORT + 1, "CIN"),
    ]
    rows = [
        (n, from_epoch_ms(ts), 7, event_type)
        for n, (ts, event_type) in enumerate(steps)
    ]
    next_session_start = T0 + LONG + SHORT + 1
    assert [row[3:] for row in run("custom_type_sessions", rows, "events")] == [
        (T0, f"7_{T0}", T0, T0 + LONG, 1),
        (T0 + LONG, f"7_{T0}", T0, next_session_start - 1, 2),
        (
            next_session_start,
            f"7_{next_session_start}",
            next_session_start,
            next_session_start + SHORT,
            1,
        ),
    ]
