"""Explicit schemas for inputs, output records and saved state. Schema inference is not used."""

# String fields of account and device JSON events, in addition to the numeric ``ts``.
ACCOUNT_EVENT_FIELDS = ("log_name", "ip", "uuid", "system_type", "uid")
DEVICE_EVENT_FIELDS = ("ip", "uuid", "ctype", "log_name")

# An event missing any of these fields cannot be sessionized.
REQUIRED_FIELDS = ("ip", "log_name", "ts")

APP_EVENTS_SCHEMA = (
    "event_id bigint, arrived_at timestamp, uid string, uuid string, system_type string, "
    "ip string, log_name string, ts bigint"
)
TOPIC_POSITION_SCHEMA = "topic_partition int, topic_offset bigint"
TOPIC_RECORDS_SCHEMA = f"{TOPIC_POSITION_SCHEMA}, arrived_at timestamp, payload string"
DEVICE_LINES_SCHEMA = "line_id bigint, raw_line string"
ORDERS_SCHEMA = "order_id bigint, price double, order_time timestamp"
GAP_RULES_SCHEMA = "log_name string, gap_minutes int"
SHOP_EVENTS_SCHEMA = "event_id bigint, ts timestamp, user_id bigint, event_type string"

ENRICHED_EVENT_SCHEMA = (
    "log_name string, ip string, ts bigint, ts_str string, session_id string, "
    "session_start_ts bigint, session_last_ts bigint, session_expire_at bigint, "
    "seq_in_session bigint"
)
KEYED_RECORDS_SCHEMA = "key binary, value binary"
REJECTED_RECORDS_SCHEMA = (
    f"{TOPIC_POSITION_SCHEMA}, reason string, null_fields string, payload string"
)
TEXT_LINES_SCHEMA = "value string"

SAVED_SESSIONS_SCHEMA = (
    "uid string, session_id string, start_ts bigint, last_event_ts bigint, expire_at bigint, "
    "seq bigint, cin_opened boolean"
)


def get_column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string. Nested types are not supported."""
    return [column.split()[0] for column in schema.split(",")]
