"""Brute-force reference sessionization that rescans a session's events for every new event."""

from collections import defaultdict

from gapwise import SessionRule
from tests.made_up import HOUR, MINUTE, SECOND, to_epoch_ms

BY_TIME = ("ts", "event_id")
BY_ARRIVAL = ("arrived_at", "event_id")


def is_usable(row):
    return all(row[column] is not None for column in ("uid", "ip", "ts", "log_name"))


def compute_expiry(session, rule=SessionRule()):
    """Return the expiry time, in epoch milliseconds, of a session given as a list of events."""
    event_types = [row["log_name"] for row in session]
    use_long_timeout = (
        rule.opening_type in event_types and event_types[-1] != rule.closing_type
    )
    return session[-1]["ts"] + MINUTE * (
        rule.long_minutes if use_long_timeout else rule.short_minutes
    )


def sessions(
    rows, order_by=BY_TIME, rule=SessionRule(), *, lifetime=False, timers=False
):
    """Group rows into sessions and return each session as a list of its events."""
    sorted_rows = sorted(
        (row for row in rows if timers or is_usable(row)),
        key=lambda row: [row[c] for c in order_by],
    )
    all_sessions = []
    open_sessions = {}
    high_water_advances = defaultdict(list)
    high_water_ms = float("-inf")
    for row in sorted_rows:
        event_time_ms = (
            to_epoch_ms(row["arrived_at"]) if row["ts"] is None else row["ts"]
        )
        if is_usable(row):
            session = open_sessions.get(row["uid"])
            if (
                session is None
                or event_time_ms > compute_expiry(session, rule)
                or (lifetime and _idle_ms(session, row) >= 3 * HOUR)
                or any(
                    t > compute_expiry(session, rule) + 5 * SECOND
                    for t in high_water_advances[row["uid"]]
                )
            ):
                session = open_sessions[row["uid"]] = []
                all_sessions.append(session)
            session.append(row)
        if timers and event_time_ms > high_water_ms:
            high_water_ms = event_time_ms
            for uid in open_sessions:
                high_water_advances[uid].append(event_time_ms)
        if is_usable(row):
            high_water_advances[row["uid"]] = []
    return all_sessions


def _idle_ms(session, row):
    return to_epoch_ms(row["arrived_at"]) - to_epoch_ms(session[-1]["arrived_at"])


def name(session):
    return f"{session[0]['uid']}_{session[0]['ts']}"


ENRICHED_COLUMNS = ("event_id", "session_id", "session_expire_at", "seq_in_session")


def enriched(all_sessions, rule=SessionRule()):
    """Return a sorted list of ``ENRICHED_COLUMNS`` tuples, one per event."""
    return sorted(
        (row["event_id"], name(session), compute_expiry(session[:seq], rule), seq)
        for session in all_sessions
        for seq, row in enumerate(session, 1)
    )


SUMMARY_COLUMNS = ("session_id", "last_ts", "expire_at", "events")


def summarize_sessions(all_sessions, rule=SessionRule()):
    """Return a sorted list of ``SUMMARY_COLUMNS`` tuples, one per session."""
    return sorted(
        (name(s), s[-1]["ts"], compute_expiry(s, rule), len(s)) for s in all_sessions
    )
