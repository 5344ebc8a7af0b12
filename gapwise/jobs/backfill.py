"""Backfill enriched events from the archived topic, correcting for late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gapwise.functions.times import local_date
from gapwise.operators.decode import (
    decode_events,
    get_rejected_records,
    usable,
    drop_accepted_payloads,
)
from gapwise.operators.sessionize import sessionize, with_formatted_time
from gapwise.rule import DEFAULT_RULE, LogLayout, SessionRule
from gapwise.schemas import (
    ENRICHED_EVENT_SCHEMA,
    REJECTED_RECORDS_SCHEMA,
    TOPIC_POSITION_SCHEMA,
    get_column_names,
)
from gapwise.sources.tables import read_table
from gapwise.storage.folders import AtomicFolder, scratch_table, new_work_folder
from gapwise.storage.outputs import VersionedOutput

BACKFILLED_EVENTS_SCHEMA = (
    f"{TOPIC_POSITION_SCHEMA}, {ENRICHED_EVENT_SCHEMA}, event_date date"
)
QUARANTINE_SCHEMA = f"{REJECTED_RECORDS_SCHEMA}, arrived_at timestamp"

_BY_TOPIC_EVENT_TIME = LogLayout(order=("ts", "topic_partition", "topic_offset"))


def backfill(
    archive: DataFrame, output: str, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Write ``enriched`` (partitioned by ``event_date``) and ``rejected``; return ``enriched``."""
    versioned_output = VersionedOutput(archive.sparkSession, output)
    decoded = drop_accepted_payloads(decode_events(archive))
    # Parsing is the most expensive step, so materialise the parsed columns once for later passes.
    with (
        scratch_table(decoded.drop("uuid", "system_type"), "decoded") as records,
        versioned_output.replace() as version,
    ):
        get_rejected_records(records, "arrived_at").write.parquet(
            (version / "rejected").path
        )
        write_by_date(
            enrich_records(usable(records.where("readable")), rule),
            version / "enriched",
        )
    return versioned_output.read("enriched", BACKFILLED_EVENTS_SCHEMA)


def enrich_records(
    valid_records: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Give decoded topic records their sessions in event-time order, and their ``event_date``."""
    events = with_formatted_time(
        sessionize(valid_records, _BY_TOPIC_EVENT_TIME, rule).events
    )
    enriched = events.withColumn("event_date", local_date(col("ts")))
    return enriched.select(
        *dict.fromkeys(
            [*get_column_names(BACKFILLED_EVENTS_SCHEMA), *valid_records.columns]
        )
    )


def write_by_date(enriched: DataFrame, table: AtomicFolder) -> None:
    """Write ``BACKFILLED_EVENTS_SCHEMA`` columns partitioned by date, rebalancing file sizes."""
    rebalanced = enriched.select(*get_column_names(BACKFILLED_EVENTS_SCHEMA)).hint(
        "rebalance", "event_date"
    )
    rebalanced.write.partitionBy("event_date").parquet(table.path)


def topic_session_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched event table of ``raw_log`` in event-time order."""
    return backfill(
        read_table(spark, data_dir, "raw_log"), new_work_folder(spark, "backfill")
    )
