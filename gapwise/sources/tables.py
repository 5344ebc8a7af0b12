"""Readers for the input tables, each stored at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwise import schemas

TABLE_SCHEMAS = {
    "app_events": schemas.APP_EVENTS_SCHEMA,
    "raw_log": schemas.TOPIC_RECORDS_SCHEMA,
    "device_lines": schemas.DEVICE_LINES_SCHEMA,
    "order_feed": schemas.ORDERS_SCHEMA,
    "saved_sessions": schemas.SAVED_SESSIONS_SCHEMA,
    "gap_rules": schemas.GAP_RULES_SCHEMA,
    "events": schemas.SHOP_EVENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Timestamps without a time zone are read as UTC."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def app_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed event log, the input to most queries."""
    return read_table(spark, data_dir, "app_events")
