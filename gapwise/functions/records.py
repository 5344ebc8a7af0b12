"""Output formats for enriched events: keyed JSON records and debug text."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    regexp_replace,
    struct,
    to_json,
)

from gapwise.schemas import ENRICHED_EVENT_SCHEMA, get_column_names

# Output templates for enriched events (with and without accounts) and for malformed lines.
ACCOUNT_LINE_TEMPLATE = (
    "EnrichedEvent{{log_name='{log_name}', ip='{ip}', ts={ts}, ts_str='{ts_str}', "
    "session_id='{session_id}', session_start_ts={session_start_ts}, "
    "session_last_ts={session_last_ts}, session_expire_at={session_expire_at}, "
    "seq_in_session={seq_in_session}}}"
)
DEVICE_LINE_TEMPLATE = (
    "EnrichedEvent{{session={session_id}, seq={seq}, start={start_ts}, last={last_ts}}}"
)
INVALID_LINE_TEMPLATE = "Invalid JSON: {raw_line}"

ORDER_LINE_TEMPLATE = (
    "Order{{order_id={order_id}, price={price}, order_time_ms={order_time_ms}}}"
)


def as_text(value: Column) -> Column:
    """Cast a value to a string for ids and output lines, rendering nulls as ``"null"``."""
    return coalesce(value.cast("string"), lit("null"))


def session_id(prefix: Column, start_ts: Column) -> Column:
    """Build a session id of the form ``<prefix>_<start_ts>``."""
    return concat(as_text(prefix), lit("_"), start_ts.cast("string"))


def extract_account_id(session_id_col: Column | str) -> Column:
    """Extract the account id prefix from a session id."""
    return regexp_replace(session_id_col, r"_[^_]*+\z", "")


def render_template(template: str) -> Column:
    """Replace each ``{name}`` placeholder with that column, without escaping or truncation."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if name:
            parts.append(as_text(col(name)))
    return concat(*parts)


def to_records(enriched: DataFrame, *extra_cols: str) -> DataFrame:
    """Serialise events to UTF-8 ``key`` (session id) and ``value`` (JSON), plus ``extra_cols``."""
    value = to_json(
        struct(*get_column_names(ENRICHED_EVENT_SCHEMA)), {"ignoreNullFields": "false"}
    )
    return enriched.select(
        col("session_id").cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        *extra_cols,
    )


def from_records(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Deserialise :func:`to_records` output into ``extra_cols`` and the enriched event fields."""
    event = from_json(col("value").cast("string"), ENRICHED_EVENT_SCHEMA)
    return records.select(*extra_cols, event.alias("event")).select(
        *extra_cols, "event.*"
    )
