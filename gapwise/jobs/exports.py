"""Exports for downstream teams: rejected records and output topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gapwise.functions.records import to_records
from gapwise.operators.decode import decode_events, get_rejected_records
from gapwise.plans.enrichment import enrich
from gapwise.rule import DEFAULT_RULE, SessionRule
from gapwise.sources.tables import app_events, read_table
from gapwise.storage.folders import new_work_folder
from gapwise.storage.outputs import VersionedOutput


def quarantine_records(records: DataFrame, output_dir: str) -> DataFrame:
    """Write topic records that cannot be sessionized to the ``quarantine`` table and return it."""
    rejected = get_rejected_records(decode_events(records))
    return VersionedOutput(records.sparkSession, output_dir).replace_with(
        "quarantine", rejected
    )


def export_records(
    events: DataFrame, output_dir: str, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Write enriched events to the ``records`` table as UTF-8 ``key``/``value`` and return it."""
    records = to_records(enrich(events, rule))
    return VersionedOutput(events.sparkSession, output_dir).replace_with(
        "records", records
    )


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected ``raw_log`` records with their reason and payload, for repair and replay."""
    return quarantine_records(
        read_table(spark, data_dir, "raw_log"), new_work_folder(spark, "dead-letters")
    )


def session_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed JSON records for ``app_events``, cast to strings."""
    records = export_records(
        app_events(spark, data_dir), new_work_folder(spark, "session-records")
    )
    return records.select(
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("record_value"),
    )
