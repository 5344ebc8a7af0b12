"""Expected batch job outputs, as DuckDB SQL over views named after the input tables."""

from gapwise.operators.expected_sql import (
    ARRIVED_MS,
    BY_ARRIVAL,
    HAS_REQUIRED_FIELDS,
    DECODED_RECORDS,
    ENRICHED_COLUMNS,
    EVENT_TIME,
    READABLE_RECORDS,
    SESSION_COLUMNS,
    IS_VALID,
    decode_json_sql,
    seoul_date,
    sessionize_sql,
)

DEAD_LETTERS = f"""
    SELECT topic_partition, topic_offset,
        CASE WHEN NOT readable THEN 'unreadable' WHEN {HAS_REQUIRED_FIELDS} THEN 'null_key'
            ELSE 'missing_field' END AS reason,
        if(readable, concat_ws(',', if(ip IS NULL, 'ip', NULL),
            if(log_name IS NULL, 'log_name', NULL), if(ts IS NULL, 'ts', NULL),
            if(uid IS NULL, 'uid', NULL)), NULL) AS null_fields,
        payload
    FROM ({DECODED_RECORDS}) WHERE NOT (readable AND {IS_VALID})"""

SESSION_RECORDS = f"""
    SELECT session_id AS record_key, to_json(enriched)::TEXT AS record_value
    FROM (SELECT {ENRICHED_COLUMNS} FROM ({sessionize_sql()})) enriched"""

_ARCHIVED = sessionize_sql(
    f"{READABLE_RECORDS} AND {IS_VALID}", order="ts, topic_partition, topic_offset"
)
TOPIC_SESSION_BACKFILL = f"""
    SELECT topic_partition, topic_offset, {ENRICHED_COLUMNS}, {seoul_date("ts")} AS event_date
    FROM ({_ARCHIVED})"""

_DEVICE_EVENTS = f"""
    SELECT *, if(upper(ctype) = 'PC', ip, uuid) AS device
    FROM ({decode_json_sql("device_lines", "raw_line", ["ip", "uuid", "ctype", "log_name"])})
    WHERE readable AND {HAS_REQUIRED_FIELDS}"""
DEVICE_SESSION_JOB = f"""
    SELECT line_id, session_id, start_ts, ts AS last_ts, seq,
        printf('EnrichedEvent{{session=%s, seq=%d, start=%d, last=%d}}',
            session_id, seq, start_ts, ts) AS printed
    FROM ({sessionize_sql(_DEVICE_EVENTS, "ip", "line_id", named_after="device")})"""

SESSION_RESUME_FROM_STATE = f"""
    SELECT event_id, uid, {SESSION_COLUMNS}, resumed
    FROM ({sessionize_sql(order=BY_ARRIVAL, resumes=True)})"""

SESSION_STATE_SNAPSHOT = f"""
    SELECT uid, session_id, start_ts, ts AS last_event_ts, expire_at, seq, cin_opened
    FROM ({sessionize_sql(order=BY_ARRIVAL)})
    QUALIFY n = max(n) OVER (PARTITION BY uid)
        AND expire_at > (SELECT max({EVENT_TIME}) - 5001 FROM app_events)"""

SESSION_DAILY_INCREMENT = f"""
    SELECT {seoul_date(ARRIVED_MS)} AS run_date, uid, count(*) AS events,
        count(cause) AS sessions_started, arg_min(seq, n) > 1 AS carried_in,
        arg_max(session_id, n) AS session_id, arg_max(expire_at, n) AS expire_at,
        arg_max(seq, n) AS seq, arg_max(cin_opened, n) AS cin_opened
    FROM ({sessionize_sql(order=BY_ARRIVAL)})
    GROUP BY 1, 2"""
