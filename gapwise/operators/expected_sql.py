"""DuckDB SQL reference implementations of the operators, used to compute expected test results.

The algorithms are independent of the Spark code. In particular, a recursive CTE sessionizes one
event at a time. The ``expected_sql`` modules of the other packages build on these fragments.
"""

from __future__ import annotations

from collections.abc import Sequence

HAS_REQUIRED_FIELDS = "ip IS NOT NULL AND ts IS NOT NULL AND log_name IS NOT NULL"
IS_VALID = f"uid IS NOT NULL AND {HAS_REQUIRED_FIELDS}"
VALID_EVENTS = f"SELECT * FROM app_events WHERE {IS_VALID}"

ARRIVED_MS = "(epoch_us(arrived_at) // 1000)"
BY_ARRIVAL = "arrived_at, event_id"
EVENT_TIME = f"coalesce(ts, {ARRIVED_MS})"
IS_PC = "coalesce(upper(system_type) = 'PC', false)"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

WHEN_TTL_EXPIRED = "WHEN arrived_at - arrived_before >= INTERVAL 3 HOUR THEN 'ttl'"
WHEN_TIMER_FIRED = (
    "WHEN high_now > high_then AND high_now > expire_at + 5000 THEN 'timer'"
)


def seoul_timestamp(ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a local timestamp in Asia/Seoul."""
    return f"timezone('Asia/Seoul', make_timestamptz(({ms}) * 1000))"


def seoul_date(ms: str) -> str:
    """Return SQL that converts epoch milliseconds to a date in Asia/Seoul."""
    return f"{seoul_timestamp(ms)}::DATE"


def format_seoul_time(ms: str) -> str:
    """Return SQL that formats epoch milliseconds as Asia/Seoul time with the UTC offset."""
    offset_minutes = f"((epoch_ms({seoul_timestamp(ms)}) - ({ms})) // 60000)"
    return f"""
        if(year({seoul_timestamp(ms)}) > 9999, '+', '')
        || strftime({seoul_timestamp(ms)}, '%Y-%m-%dT%H:%M:%S.%g')
        || printf('+%02d%02d', {offset_minutes} // 60, {offset_minutes} % 60)"""


def decode_json_sql(table: str, json_col: str, fields: Sequence[str]) -> str:
    """Build a query that adds ``readable``, ``ts`` and the string ``fields`` from ``json_col``."""
    names = ", ".join(f"'{name}'" for name in fields)
    field_exprs = ", ".join(
        f"max(sent) FILTER (key = '{name}') AS {name}" for name in fields
    )
    return f"""
        SELECT * EXCLUDE (body, fits), coalesce(fits, false) AS readable
        FROM {table} LEFT JOIN (
            SELECT body, {field_exprs}, max(number) FILTER (key = 'ts') AS ts,
                bool_and(CASE
                    WHEN key = 'ts' THEN number IS NOT NULL OR coalesce(sent, '') = ''
                    WHEN key IN ({names}) THEN type NOT IN ('OBJECT', 'ARRAY')
                    ELSE true END) AS fits
            FROM (
                SELECT body, key, type, value ->> '$' AS sent, CASE
                    WHEN regexp_full_match(sent, '[+-]?[0-9]+') THEN try_cast(sent AS BIGINT)
                    WHEN type = 'DOUBLE' THEN try_cast(trunc(sent::DOUBLE) AS BIGINT)
                    END AS number
                FROM ({json_fields_sql(table, json_col)}))
            GROUP BY body
        ) ON {json_col} = body"""


def json_fields_sql(table: str, json_col: str) -> str:
    """Build a query for the last ``type`` and ``value`` per ``key`` and distinct JSON object."""
    return f"""
        SELECT body, key, type, value
        FROM (
            SELECT DISTINCT {json_col} AS body FROM {table}
            WHERE json_valid({json_col}) AND regexp_matches({json_col}, '^\\s*[{{]')
        ) LEFT JOIN json_each(body) ON true
        QUALIFY row_number() OVER (PARTITION BY body, key ORDER BY id DESC) = 1"""


def stream_clocks_sql(source: str, order: str) -> str:
    """Select valid stream rows with the inputs of ``WHEN_TTL_EXPIRED`` and ``WHEN_TIMER_FIRED``.

    Duplicate rows get different clock values, so the result must be sessionized in ``place`` order.
    """
    return f"""
        SELECT *, lag(arrived_at) OVER account AS arrived_before,
            lag(greatest(high_now, ts)) OVER account AS high_then
        FROM (
            SELECT *, max({EVENT_TIME}) OVER (ORDER BY place {PRECEDING_ROWS_FRAME}) AS high_now
            FROM (SELECT *, row_number() OVER (ORDER BY {order}) AS place FROM ({source})))
        WHERE {IS_VALID}
        WINDOW account AS (PARTITION BY uid ORDER BY place)"""


def sessionize_sql(
    source: str = VALID_EVENTS,
    key: str = "uid",
    order: str = "ts, event_id",
    *,
    named_after: str = "uid",
    short_minutes: str = "30",
    long_minutes: str = "180",
    also_ends: str = "",
    resumes: bool = False,
) -> str:
    """Build a query that assigns each row of ``source`` to a session.

    The added columns are ``n`` (the row number within its key), ``session_id``, ``start_ts``,
    ``seq``, ``cin_opened``, ``expire_at``, ``resumed`` and ``cause`` (set only on session starts).
    """
    return f"""
        WITH RECURSIVE numbered AS MATERIALIZED (
            SELECT *, {key} AS k, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS n
            FROM ({source})
        ), walk AS (
            SELECT k, 0::BIGINT AS n, session_id, start_ts, seq, cin_opened, expire_at,
                true AS resumed, NULL::TEXT AS cause
            FROM (SELECT DISTINCT k FROM numbered)
            LEFT JOIN saved_sessions ON {"k = uid" if resumes else "false"}
            UNION ALL
            SELECT k, n,
                if(opens, coalesce(({named_after})::TEXT, 'null') || '_' || ts, session_id),
                if(opens, ts, start_ts), if(opens, 1, seq + 1), checked_in,
                ts + 60000 * if(checked_in AND log_name <> 'COUT', {long_minutes}, {short_minutes}),
                resumed AND NOT opens, why
            FROM (
                SELECT numbered.*, walk.* EXCLUDE (k, n),
                    CASE WHEN expire_at IS NULL THEN 'first' WHEN ts > expire_at THEN 'gap'
                    {also_ends} END AS why,
                    why IS NOT NULL AS opens,
                    log_name = 'CIN' OR (cin_opened AND NOT opens) AS checked_in
                FROM walk JOIN numbered ON numbered.k = walk.k AND numbered.n = walk.n + 1)
        )
        SELECT * EXCLUDE (k) FROM numbered JOIN walk USING (k, n)"""


def aggregate_sessions_sql(events: str, key: str = "uid", *extra_aggs: str) -> str:
    """A query for one row per session of :func:`walked` events in event-time order."""
    return f"""
        SELECT {key}, session_id, start_ts, max(ts) AS last_ts, max(ts) - start_ts AS duration_ms,
            arg_max(expire_at, seq) AS expire_at, count(*) AS events,
            bool_or(log_name = 'CIN') AS cin_opened,
            max(if(log_name = 'CIN', seq, 0)) > max(if(log_name = 'COUT', seq, 0))
                AS left_checked_in,
            {", ".join(extra_aggs)}
        FROM ({events})
        GROUP BY {key}, session_id, start_ts"""


DECODED_RECORDS = decode_json_sql(
    "raw_log", "payload", ["log_name", "ip", "uuid", "system_type", "uid"]
)
READABLE_RECORDS = f"SELECT * FROM ({DECODED_RECORDS}) WHERE readable"

SESSION_COLUMNS = (
    "session_id, start_ts AS session_start_ts, expire_at AS session_expire_at, "
    "seq AS seq_in_session"
)
ENRICHED_COLUMNS = f"""
    log_name, ip, ts, {format_seoul_time("ts")} AS ts_str, session_id, start_ts AS session_start_ts,
    ts AS session_last_ts, expire_at AS session_expire_at, seq AS seq_in_session"""
