"""Reference DuckDB SQL for the exact batch queries, run against views named after the tables."""

from gapwise.operators.expected_sql import (
    ARRIVED_MS,
    BY_ARRIVAL,
    HAS_REQUIRED_FIELDS,
    DECODED_RECORDS,
    PRECEDING_ROWS_FRAME,
    ENRICHED_COLUMNS,
    EVENT_TIME,
    IS_PC,
    WHEN_TTL_EXPIRED,
    READABLE_RECORDS,
    SESSION_COLUMNS,
    WHEN_TIMER_FIRED,
    VALID_EVENTS,
    json_fields_sql,
    aggregate_sessions_sql,
    seoul_date,
    format_seoul_time,
    sessionize_sql,
    stream_clocks_sql,
)

_EVENTS = sessionize_sql()
_SESSIONS = aggregate_sessions_sql(_EVENTS)
_ADDRESS_EVENTS = sessionize_sql(
    f"SELECT * FROM app_events WHERE {HAS_REQUIRED_FIELDS}",
    "ip",
    named_after=f"if({IS_PC}, ip, uuid)",
)

# Enrichment

SESSION_ENRICH = f"SELECT event_id, uid, {ENRICHED_COLUMNS} FROM ({_EVENTS})"

_WITH_GAPS = f"""
    SELECT * REPLACE (coalesce(gap_minutes, 30) AS gap_minutes)
    FROM ({VALID_EVENTS}) LEFT JOIN gap_rules USING (log_name)"""
SESSION_ENRICH_GAP_TABLE = f"""
    SELECT event_id, uid, log_name, ts, gap_minutes, {SESSION_COLUMNS}
    FROM ({sessionize_sql(_WITH_GAPS, short_minutes="gap_minutes", long_minutes="gap_minutes")})"""

_WITH_DEVICE_KEY = f"""
    SELECT *, if({IS_PC}, 'ip', 'uuid') AS key_kind, if({IS_PC}, ip, uuid) AS device_key
    FROM app_events WHERE {HAS_REQUIRED_FIELDS} AND device_key IS NOT NULL"""
SESSION_ENRICH_BY_DEVICE = f"""
    SELECT event_id, key_kind, device_key, ts, {SESSION_COLUMNS}
    FROM ({sessionize_sql(_WITH_DEVICE_KEY, "key_kind || device_key", named_after="device_key")})"""

_SHOP_LOG = """
    SELECT event_id, user_id AS uid, event_type, epoch_us(ts) // 1000 AS ts,
        CASE event_type WHEN 'signup' THEN 'CIN' WHEN 'purchase' THEN 'COUT' ELSE '' END AS log_name
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL"""
CUSTOM_TYPE_SESSIONS = f"""
    SELECT event_id, uid AS user_id, event_type, ts AS ts_ms, {SESSION_COLUMNS}
    FROM ({sessionize_sql(_SHOP_LOG, order="ts, event_id, event_type")})"""

_REPAIRED = f"""
    SELECT event_id, uid, log_name,
        CASE WHEN coalesce(e.ts, 0) <= 0 THEN 'arrival'
            WHEN e.ts < 100000000000 THEN 'seconds' ELSE 'millis' END AS time_source,
        CASE time_source WHEN 'arrival' THEN {ARRIVED_MS}
            WHEN 'seconds' THEN e.ts * 1000 ELSE e.ts END AS ts
    FROM app_events e WHERE uid IS NOT NULL AND ip IS NOT NULL AND log_name IS NOT NULL"""
SESSION_ENRICH_REPAIRED_TIME = f"""
    SELECT event_id, uid, ts AS event_ms, time_source, session_id,
        expire_at AS session_expire_at, seq AS seq_in_session
    FROM ({sessionize_sql(_REPAIRED)})"""

SESSION_EXPIRY_TRACE = f"""
    SELECT event_id, session_id, seq AS seq_in_session, log_name, cin_opened,
        ((expire_at - ts) // 60000)::INT AS gap_minutes, expire_at,
        expire_at - lag(expire_at) OVER (PARTITION BY session_id ORDER BY seq) AS expiry_shift_ms
    FROM ({_EVENTS})"""

SESSION_DEBUG_LINES = f"""
    SELECT event_id, printf(
        'EnrichedEvent{{log_name=''%s'', ip=''%s'', ts=%d, ts_str=''%s'', session_id=''%s'', '
        || 'session_start_ts=%d, session_last_ts=%d, session_expire_at=%d, seq_in_session=%d}}',
        log_name, ip, ts, ts_str, session_id, session_start_ts, session_last_ts,
        session_expire_at, seq_in_session) AS line
    FROM ({SESSION_ENRICH})"""

EVENT_TIME_TEXT = f"""
    SELECT DISTINCT event_id, ts, {format_seoul_time("ts")} AS text_from_ms,
        {format_seoul_time("ts * 1000")} AS text_from_seconds
    FROM app_events"""

# Ingest

PARSE_EVENTS = f"""
    SELECT topic_partition, topic_offset, log_name, ip, ts, uuid, system_type, uid,
        {EVENT_TIME} AS event_time_ms
    FROM ({READABLE_RECORDS})"""

PAYLOAD_FIELD_PROFILE = f"""
    WITH fields AS (FROM raw_log JOIN ({json_fields_sql("raw_log", "payload")}) ON payload = body)
    SELECT key AS field_name,
        CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
        count(*) AS records,
        count(*) / (SELECT count(DISTINCT (topic_partition, topic_offset)) FROM fields) AS share,
        key IN ('log_name', 'ip', 'ts', 'uuid', 'system_type', 'uid') AS known,
        min({ARRIVED_MS}) AS first_seen_ms, max({ARRIVED_MS}) AS last_seen_ms
    FROM fields WHERE key IS NOT NULL
    GROUP BY 1, 2"""

TOPIC_PARTITION_PROGRESS = f"""
    SELECT *, coalesce(watermark_ms = min(watermark_ms) OVER (), false) AS holds_back
    FROM (
        SELECT topic_partition, count(*) AS records, min(topic_offset) AS first_offset,
            max(topic_offset) AS last_offset,
            last_offset - first_offset + 1 - records AS skipped_offsets,
            (SELECT max({ARRIVED_MS}) FROM raw_log) - max({ARRIVED_MS}) AS idle_ms,
            max({EVENT_TIME}) FILTER (readable) - 5001 AS watermark_ms
        FROM ({DECODED_RECORDS})
        GROUP BY topic_partition)"""

CLOCK_ANOMALIES = f"""
    SELECT uuid, count(*) AS events, count(*) FILTER (fault = 1) AS no_ts,
        count(*) FILTER (fault = 2) AS unset, count(*) FILTER (fault = 3) AS in_seconds,
        count(*) FILTER (fault = 4) AS ahead, count(*) FILTER (fault = 5) AS stale,
        quantile_disc(delay, 0.5) FILTER (ts >= 100000000000) AS median_delay_ms
    FROM (
        SELECT DISTINCT event_id, uuid, ts, {ARRIVED_MS} - ts AS delay,
            CASE WHEN ts IS NULL THEN 1 WHEN ts <= 0 THEN 2 WHEN ts < 100000000000 THEN 3
                WHEN delay < -5000 THEN 4 WHEN delay > 1800000 THEN 5 END AS fault
        FROM app_events WHERE uuid IS NOT NULL)
    GROUP BY uuid HAVING count(fault) > 0"""

# Lateness

WATERMARK_PROGRESS = f"""
    SELECT *, coalesce(watermark_ms > lag(watermark_ms) OVER (ORDER BY slot_ms), true) AS advanced,
        slot_ms + 30000 - watermark_ms AS lag_ms
    FROM (
        SELECT {ARRIVED_MS} // 30000 * 30000 AS slot_ms, count(*) AS events,
            max({EVENT_TIME}) AS max_event_ms,
            max(max_event_ms) OVER (ORDER BY slot_ms) - 5001 AS watermark_ms
        FROM app_events GROUP BY slot_ms)"""

LATE_EVENTS = f"""
    SELECT event_id, uid, log_name, ts,
        max({EVENT_TIME}) OVER (ORDER BY {BY_ARRIVAL} {PRECEDING_ROWS_FRAME}) - 5001 AS watermark_ms,
        watermark_ms - ts AS behind_ms
    FROM (SELECT DISTINCT * FROM app_events)
    QUALIFY ts <= watermark_ms"""

WATERMARK_ALLOWANCE_SWEEP = f"""
    SELECT allowance_ms, count(*) FILTER (behind_ms > allowance_ms) AS late_events,
        count(ts) AS events, late_events / events AS late_share
    FROM (
        SELECT ts, max({EVENT_TIME}) OVER (ORDER BY {BY_ARRIVAL}) - ts AS behind_ms,
            unnest([0, 5000, 60000, 600000, 3600000, 21600000, 86400000])::BIGINT AS allowance_ms
        FROM (SELECT DISTINCT * FROM app_events))
    GROUP BY 1 HAVING events > 0"""

WATERMARK_CULPRITS = f"""
    SELECT leader.uuid, count(*) AS events_made_late, max(leader.ahead_ms) AS ahead_ms
    FROM (
        SELECT *, max(struct_pack(time_ms, ahead_ms := time_ms - {ARRIVED_MS},
            named := uuid IS NOT NULL, uuid)) OVER (ORDER BY {BY_ARRIVAL}) AS leader
        FROM (SELECT *, {EVENT_TIME} AS time_ms FROM app_events))
    WHERE {ARRIVED_MS} <= ts + 5000 AND leader.time_ms > ts + 5000
    GROUP BY 1"""

_LIVE_EVENTS = sessionize_sql(
    stream_clocks_sql("FROM app_events", BY_ARRIVAL),
    order="place",
    also_ends=f"{WHEN_TIMER_FIRED} {WHEN_TTL_EXPIRED}",
)
SESSION_ENRICH_ARRIVAL = f"""
    SELECT event_id, uid, ts, coalesce(high_now > ts + 5000, false) AS is_late, {SESSION_COLUMNS}
    FROM ({_LIVE_EVENTS})"""

SESSION_START_CAUSES = f"""
    SELECT arg_min(event_id, seq) AS event_id, uid, start_ts, max(cause) AS cause,
        count(*) AS events
    FROM ({_LIVE_EVENTS})
    GROUP BY uid, start_ts, n - seq"""

SESSION_LATE_CORRECTIONS = f"""
    SELECT DISTINCT event_id, uid, ts, live.session_id AS live_session_id,
        replayed.session_id AS replay_session_id
    FROM (SELECT DISTINCT event_id, session_id FROM ({sessionize_sql(order=BY_ARRIVAL)})) live
    JOIN ({_EVENTS}) replayed USING (event_id)
    WHERE live.session_id <> replayed.session_id"""

# Sessions

_COUNTS_BY_TYPE = """
    arg_min(log_name, seq) AS first_log_name, arg_max(log_name, seq) AS last_log_name,
    count(*) FILTER (log_name = 'CIN') AS cin_events,
    count(*) FILTER (log_name = 'COUT') AS cout_events,
    count(*) FILTER (log_name = 'CLICK') AS click_events,
    count(*) FILTER (log_name = 'VISIT') AS visit_events,
    count(*) FILTER (log_name NOT IN ('CIN', 'COUT', 'CLICK', 'VISIT')) AS other_events,
    count(DISTINCT ip) AS ips"""
SESSION_SUMMARY = f"""
    SELECT uid, session_id, start_ts, last_ts, duration_ms, expire_at, first_log_name,
        last_log_name, events, cin_events, cout_events, click_events, visit_events,
        other_events, ips
    FROM ({aggregate_sessions_sql(_EVENTS, "uid", _COUNTS_BY_TYPE)})"""

SESSION_DAILY_KPIS = f"""
    SELECT {seoul_date("start_ts")} AS start_date, is_pc, count(*) AS sessions,
        count(DISTINCT uid) AS users, sum(events)::BIGINT AS events,
        count(*) FILTER (events = 1) AS single_event_sessions,
        count(*) FILTER (cin_opened) AS cin_sessions, avg(duration_ms) AS mean_duration_ms
    FROM ({aggregate_sessions_sql(_EVENTS, "uid", f"arg_min({IS_PC}, seq) AS is_pc")})
    GROUP BY 1, 2"""

LONGEST_SESSIONS = f"""
    SELECT {seoul_date("start_ts")} AS start_date,
        row_number() OVER (
            PARTITION BY start_date ORDER BY duration_ms DESC, events DESC, session_id
        )::INT AS day_rank,
        uid, session_id, duration_ms, events
    FROM ({_SESSIONS})
    QUALIFY day_rank <= 10"""

CONCURRENT_SESSIONS = f"""
    SELECT minute_ms, count(*) AS open_sessions,
        count(*) FILTER (cin_ts <= minute_ms) AS cin_sessions
    FROM (
        SELECT start_ts, cin_ts,
            unnest(generate_series(start_ts // 60000 * 60000, expire_at, 60000)) AS minute_ms
        FROM ({aggregate_sessions_sql(_EVENTS, "uid", "min(ts) FILTER (log_name = 'CIN') AS cin_ts")}))
    WHERE minute_ms >= start_ts
    GROUP BY minute_ms"""

_UNDER_EACH_SETTING = sessionize_sql(
    f"FROM ({VALID_EVENTS}), settings",
    "concat_ws(' ', short_minutes, long_minutes, uid)",
    short_minutes="short_minutes",
    long_minutes="long_minutes",
)
TIMEOUT_SWEEP = f"""
    WITH settings (short_minutes, long_minutes) AS (
        VALUES (30, 30), (15, 90), (15, 180), (30, 90), (30, 180), (30, 360), (60, 180), (60, 360))
    SELECT short_minutes, long_minutes, count(events) AS sessions,
        count(*) FILTER (events = 1) AS single_event_sessions,
        count(*) FILTER (left_checked_in) AS left_checked_in,
        coalesce(max(events), 0) AS largest_session,
        coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms
    FROM settings
    LEFT JOIN ({aggregate_sessions_sql(_UNDER_EACH_SETTING, "short_minutes, long_minutes")})
        USING (short_minutes, long_minutes)
    GROUP BY 1, 2"""

# Users

USER_SESSION_PROFILE = f"""
    SELECT uid, count(*) AS sessions, sum(events)::BIGINT AS events,
        count(*) FILTER (cin_opened) AS cin_sessions,
        count(DISTINCT {seoul_date("start_ts")}) AS active_days,
        sum(duration_ms)::BIGINT AS total_duration_ms, max(duration_ms) AS longest_duration_ms,
        quantile_disc(break_ms, 0.5) AS median_break_ms
    FROM (
        SELECT *, start_ts - lag(last_ts) OVER (PARTITION BY uid ORDER BY start_ts) AS break_ms
        FROM ({_SESSIONS}))
    GROUP BY uid"""

USER_RETENTION = f"""
    WITH starts AS (
        SELECT uid, {seoul_date("start_ts")} AS day, min(day) OVER (PARTITION BY uid) AS cohort_date
        FROM ({_SESSIONS})
    ), cohorts AS (SELECT cohort_date, count(DISTINCT uid) AS cohort_users FROM starts GROUP BY 1)
    SELECT cohort_date, (day - cohort_date)::INT AS day_offset, cohort_users,
        count(DISTINCT uid) AS active_users, count(*) AS sessions,
        active_users / cohort_users AS retention
    FROM starts JOIN cohorts USING (cohort_date)
    GROUP BY 1, 2, 3"""

# Journeys and paths

CHECKIN_STAYS = f"""
    WITH ahead AS (
        SELECT *, min(seq) FILTER (log_name = 'COUT') OVER rest AS cout_seq,
            min(ts) FILTER (log_name = 'COUT') OVER rest AS cout_ts, max(seq) OVER rest AS last_seq
        FROM ({_EVENTS})
        WINDOW rest AS (PARTITION BY session_id ORDER BY seq DESC))
    SELECT session_id, row_number() OVER (PARTITION BY session_id ORDER BY min(seq)) AS stay_no,
        uid, min(ts) AS cin_ts, cout_ts, cout_ts - min(ts) AS stay_ms,
        coalesce(cout_seq, last_seq) - min(seq) + 1 AS events
    FROM ahead WHERE log_name = 'CIN'
    GROUP BY session_id, uid, cout_seq, cout_ts, last_seq"""

_STEP_LETTERS = """
    string_agg(CASE log_name WHEN 'VISIT' THEN 'v' WHEN 'CLICK' THEN 'c' WHEN 'CIN' THEN 'i'
        WHEN 'COUT' THEN 'o' ELSE '' END, '' ORDER BY seq) AS steps"""
SESSION_FUNNEL = f"""
    SELECT {seoul_date("start_ts")} AS start_date, count(*) AS sessions,
        count(*) FILTER (regexp_matches(steps, 'v')) AS reached_visit,
        count(*) FILTER (regexp_matches(steps, 'v.*c')) AS reached_click,
        count(*) FILTER (regexp_matches(steps, 'v.*c.*i')) AS reached_cin,
        count(*) FILTER (regexp_matches(steps, 'v.*c.*i.*o')) AS reached_cout
    FROM ({aggregate_sessions_sql(_EVENTS, "uid", _STEP_LETTERS)})
    GROUP BY 1"""

SESSION_TRANSITIONS = f"""
    WITH enriched AS ({_EVENTS}), steps AS (
        SELECT log_name AS from_name, lead(log_name, 1, '<end>') OVER visit AS to_name,
            lead(ts) OVER visit - ts AS gap_ms
        FROM enriched WINDOW visit AS (PARTITION BY session_id ORDER BY seq)
        UNION ALL
        SELECT '<start>', log_name, NULL FROM enriched WHERE seq = 1)
    SELECT from_name, to_name, count(*) AS moves,
        moves / sum(moves) OVER (PARTITION BY from_name) AS share, avg(gap_ms) AS mean_gap_ms
    FROM steps GROUP BY 1, 2"""

SESSION_TOP_PATHS = f"""
    WITH marked AS (
        SELECT *, lag(log_name) OVER (PARTITION BY session_id ORDER BY seq) AS name_before
        FROM ({_EVENTS})
    ), routes AS (
        SELECT uid, count(*) AS size, string_agg(log_name, '>' ORDER BY seq)
            FILTER (log_name IS DISTINCT FROM name_before) AS path
        FROM marked GROUP BY uid, session_id)
    SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INT AS path_rank, path,
        count(*) AS sessions, count(DISTINCT uid) AS users, sum(size)::BIGINT AS events
    FROM routes GROUP BY path
    QUALIFY path_rank <= 100"""

# Identity

_PEOPLE = """
    WITH RECURSIVE named AS (
        SELECT * REPLACE (
            nullif(nullif(uid, ''), 'null') AS uid, nullif(nullif(uuid, ''), 'null') AS uuid)
        FROM app_events
    ), links AS (
        SELECT DISTINCT uid, uuid FROM named WHERE uid IS NOT NULL AND uuid IS NOT NULL
    ), reach AS (
        SELECT uid, uid AS other FROM named WHERE uid IS NOT NULL
        UNION
        SELECT reach.uid, far.uid
        FROM reach JOIN links near ON near.uid = other JOIN links far USING (uuid)
    ), people AS (SELECT uid, min(other) AS person_id FROM reach GROUP BY uid),
    owners AS (SELECT DISTINCT uuid, person_id FROM links JOIN people USING (uid))"""

IDENTITY_CLUSTERS = f"""
    {_PEOPLE}
    SELECT uid, person_id, count(*) OVER (PARTITION BY person_id) AS accounts,
        (SELECT count(*) FROM owners WHERE owners.person_id = people.person_id) AS devices
    FROM people"""

_WITH_PERSON = f"""
    SELECT named.*, if(uid IS NULL, owners.person_id, people.person_id) AS person
    FROM named LEFT JOIN people USING (uid) LEFT JOIN owners USING (uuid)
    WHERE {HAS_REQUIRED_FIELDS} AND person IS NOT NULL"""
CROSS_DEVICE_SESSIONS = f"""
    {_PEOPLE}
    SELECT person AS person_id, start_ts, max(ts) AS last_ts, count(*) AS events,
        count(*) FILTER (uid IS NULL) AS anonymous_events, count(DISTINCT uuid) AS devices
    FROM ({sessionize_sql(_WITH_PERSON, "person")})
    GROUP BY 1, 2"""

SESSION_ID_COLLISIONS = f"""
    SELECT session_id, count(*) AS sessions, sum(events)::BIGINT AS events, min(ip) AS first_ip,
        max(ip) AS last_ip
    FROM ({aggregate_sessions_sql(_ADDRESS_EVENTS, "ip")})
    GROUP BY session_id HAVING count(*) > 1"""

SHARED_IP_SESSIONS = f"""
    SELECT ip, start_ts, max(ts) AS last_ts, count(*) AS events, count(DISTINCT uid) AS users,
        count(DISTINCT uuid) AS devices, first(uid ORDER BY sent DESC, uid) AS top_uid,
        max(sent) AS top_uid_events
    FROM (
        SELECT *, count(uid) OVER (PARTITION BY ip, start_ts, uid) AS sent FROM ({_ADDRESS_EVENTS}))
    GROUP BY 1, 2 HAVING users > 1"""
