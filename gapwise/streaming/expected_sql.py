"""Expected final contents of the streaming sinks, as DuckDB SQL over views named after tables."""

from gapwise.operators.expected_sql import (
    ARRIVED_MS,
    BY_ARRIVAL,
    HAS_REQUIRED_FIELDS,
    DECODED_RECORDS,
    ENRICHED_COLUMNS,
    WHEN_TTL_EXPIRED,
    READABLE_RECORDS,
    SESSION_COLUMNS,
    WHEN_TIMER_FIRED,
    IS_VALID,
    VALID_EVENTS,
    aggregate_sessions_sql,
    sessionize_sql,
    stream_clocks_sql,
)

_BY_TOPIC_ARRIVAL = "arrived_at, topic_partition, topic_offset"
_LIVE_RECORDS = sessionize_sql(
    stream_clocks_sql(READABLE_RECORDS, _BY_TOPIC_ARRIVAL),
    order="place",
    also_ends=f"{WHEN_TIMER_FIRED} {WHEN_TTL_EXPIRED}",
)
TOPIC_SESSION_STREAM = f"""
    SELECT topic_partition, topic_offset, {ENRICHED_COLUMNS} FROM ({_LIVE_RECORDS})"""

SESSION_STREAM_RESTART = f"""
    SELECT event_id, uid, ts, {SESSION_COLUMNS}
    FROM ({sessionize_sql(stream_clocks_sql(VALID_EVENTS, BY_ARRIVAL), order="place", also_ends=WHEN_TTL_EXPIRED)})"""

_ON_TIME = f"{VALID_EVENTS} QUALIFY max(ts) OVER (ORDER BY {BY_ARRIVAL}) <= ts + 5000"
SESSION_ORDERED_STREAM = f"""
    SELECT event_id, uid, ts, session_id, expire_at AS session_expire_at, seq AS seq_in_session
    FROM ({sessionize_sql(_ON_TIME)})"""

_WITHIN_A_DAY = f"{VALID_EVENTS} AND {ARRIVED_MS} - ts <= 86400000"
CLOSED_SESSIONS_STREAM = f"""
    SELECT uid, session_id, start_ts, last_ts, expire_at, events, left_checked_in
    FROM ({aggregate_sessions_sql(sessionize_sql(_WITHIN_A_DAY))})
    WHERE expire_at + 86400000 < (SELECT max({ARRIVED_MS}) FROM ({_WITHIN_A_DAY}))"""

SESSION_TABLE_UPSERT_STREAM = f"""
    SELECT uid, session_id, start_ts, last_ts, expire_at, events, cin_opened
    FROM ({aggregate_sessions_sql(sessionize_sql())})"""

EVENT_DEDUP_STREAM = f"""
    SELECT event_id, {ARRIVED_MS} AS arrived_ms, uid, uuid, system_type, ip, log_name, ts
    FROM ({VALID_EVENTS})
    QUALIFY coalesce(arrived_at - INTERVAL 3 HOUR >= lag(arrived_at) OVER (
        PARTITION BY uid, uuid, system_type, ip, log_name, ts ORDER BY {BY_ARRIVAL}), true)"""

TOPIC_READ_FROM_LATEST = f"""
    SELECT topic_partition, topic_offset, {ARRIVED_MS} AS arrived_ms, payload
    FROM raw_log
    QUALIFY coalesce(topic_offset > max(topic_offset)
        FILTER (arrived_at < TIMESTAMPTZ '2025-03-10 00:00:00+09')
        OVER (PARTITION BY topic_partition), true)"""

INGEST_QUALITY_STREAM = f"""
    SELECT {ARRIVED_MS} // 3600000 * 3600000 AS hour_ms, count(*) AS records,
        count(*) FILTER (NOT readable) AS unreadable,
        count(*) FILTER (readable AND NOT ({HAS_REQUIRED_FIELDS})) AS missing_field,
        count(*) FILTER (readable AND {HAS_REQUIRED_FIELDS} AND uid IS NULL) AS null_key,
        count(*) FILTER (readable AND {IS_VALID}) AS accepted,
        count(*) FILTER (readable AND {IS_VALID}
            AND log_name NOT IN ('CIN', 'COUT', 'CLICK', 'VISIT')) AS unlisted_type
    FROM ({DECODED_RECORDS}) GROUP BY 1"""

ORDER_FEED_STREAM = """
    SELECT order_id, price, epoch_us(order_time) // 1000 AS order_time_ms FROM order_feed"""

ORDER_HOURLY_TOTALS_STREAM = """
    SELECT ms // 3600000 * 3600000 AS hour_ms,
        count(*) FILTER (NOT late) AS on_time_orders, sum(if(late, 0, amount)) AS on_time_revenue,
        count(*) FILTER (late) AS late_orders, sum(if(late, amount, 0)) AS late_revenue
    FROM (
        SELECT epoch_us(order_time) // 1000 AS ms,
            max(ms) OVER (ORDER BY order_id) > ms + 5000 AS late,
            if(NOT isnan(price), price, 0) AS amount
        FROM order_feed WHERE order_time IS NOT NULL)
    GROUP BY 1"""
