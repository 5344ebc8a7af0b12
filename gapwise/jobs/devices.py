"""Sessionise a bounded JSON Lines log from a service without user accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gapwise.functions.clients import device_identity
from gapwise.functions.records import (
    DEVICE_LINE_TEMPLATE,
    INVALID_LINE_TEMPLATE,
    render_template,
)
from gapwise.operators.decode import decode_events, usable
from gapwise.operators.sessionize import sessionize
from gapwise.rule import DEFAULT_RULE, LogLayout, SessionRule
from gapwise.schemas import DEVICE_EVENT_FIELDS
from gapwise.sources.tables import read_table
from gapwise.storage.folders import scratch_table, new_work_folder
from gapwise.storage.outputs import VersionedOutput, read_folders

DEVICE_SESSIONS_SCHEMA = "line_id bigint, session_id string, start_ts bigint, last_ts bigint, seq bigint, printed string"
INVALID_LINES_SCHEMA = "line_id bigint, message string"

_BY_LINE = LogLayout(key=("ip",), order=("line_id",), id_base="device")


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into its event fields and ``device``, or an error ``message`` if invalid."""
    return decode_events(lines, "raw_line", DEVICE_EVENT_FIELDS).select(
        "line_id",
        "ip",
        "log_name",
        "ts",
        device_identity("ctype").alias("device"),
        when(~col("readable"), render_template(INVALID_LINE_TEMPLATE)).alias("message"),
    )


def sessionize_by_ip(decoded: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Sessionise by IP in line order. Session ids use the IP for PCs, otherwise the device id."""
    events = usable(decoded.where(col("message").isNull()), _BY_LINE.key)
    return (
        sessionize(events, _BY_LINE, rule)
        .events.select(
            "line_id",
            "session_id",
            col("session_start_ts").alias("start_ts"),
            col("session_last_ts").alias("last_ts"),
            col("seq_in_session").alias("seq"),
        )
        .withColumn("printed", render_template(DEVICE_LINE_TEMPLATE))
    )


def sessionize_lines(
    lines: DataFrame, output: str, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Write ``sessions`` and ``unreadable`` tables and ``printed`` text; return ``sessions``."""
    spark = lines.sparkSession
    versioned_output = VersionedOutput(spark, output)
    with scratch_table(
        decode_lines(lines), "decoded"
    ) as decoded, versioned_output.replace() as version:
        invalid_lines = decoded.where(col("message").isNotNull()).select(
            "line_id", "message"
        )
        invalid_lines.write.parquet((version / "unreadable").path)
        sessionize_by_ip(decoded, rule).write.parquet((version / "sessions").path)
        sessions = read_folders(spark, DEVICE_SESSIONS_SCHEMA, [version / "sessions"])
        sessions.select("printed").write.text((version / "printed").path)
    return versioned_output.read("sessions", DEVICE_SESSIONS_SCHEMA)


def device_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line of ``device_lines`` with its IP-based session and formatted text."""
    lines = read_table(spark, data_dir, "device_lines")
    return sessionize_lines(lines, new_work_folder(spark, "device-sessions"))
