"""Raw ingestion and hourly data quality monitoring for the input topic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_millis,
    unix_millis,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from gapwise.functions.times import midnight_ms
from gapwise.operators.decode import REJECTION_REASONS, decode_events, rejection_reason
from gapwise.rule import KNOWN_EVENT_TYPES
from gapwise.schemas import TOPIC_RECORDS_SCHEMA
from gapwise.sources.tables import read_table
from gapwise.sources.topics import FolderTopic, StartPosition, Topic
from gapwise.storage.folders import new_work_folder
from gapwise.storage.outputs import BatchSink, SnapshotTable
from gapwise.streaming.checkpointing import CheckpointConfig
from gapwise.streaming.replay import (
    compute_batch_boundaries,
    replay,
    replay_into_folder,
)

HOURLY_QUALITY_SCHEMA = (
    "hour_ms bigint, records bigint, unreadable bigint, missing_field bigint, null_key bigint, "
    "accepted bigint, unlisted_type bigint"
)

SUBSCRIPTION_DATE = date(2025, 3, 10)


class TopicCopyJob:
    """Copies a topic's records unchanged to the ``records`` table, exactly once."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.records = BatchSink(spark, output, TOPIC_RECORDS_SCHEMA)

    def serve(
        self, source: Topic, start: StartPosition, checkpoint_config: CheckpointConfig
    ) -> StreamingQuery:
        """Subscribe to ``source`` and start the query. Checkpointed offsets override ``start``."""
        records = source.subscribe(start, checkpoint_config.folder)
        return checkpoint_config.for_each_batch(records, self.records.append)


def hourly_quality(records: DataFrame) -> DataFrame:
    """Count accepted records and rejections by reason per arrival hour, in batch or streaming.

    No watermark is set, so partitions can lag arbitrarily. The state is one row per hour.
    """
    reason = col("reason")
    is_known_type = col("log_name").isin(*KNOWN_EVENT_TYPES)
    return (
        decode_events(records)
        .withColumn("reason", rejection_reason())
        .groupBy(window("arrived_at", "1 hour"))
        .agg(
            unix_millis("window.start").alias("hour_ms"),
            count("*").alias("records"),
            *(count_if(reason == name).alias(name) for name in REJECTION_REASONS),
            count_if(reason.isNull()).alias("accepted"),
            count_if(reason.isNull() & ~is_known_type).alias("unlisted_type"),
        )
        .drop("window")
    )


class QualityMonitor:
    """Maintains the :func:`hourly_quality` metrics in the ``hours`` table."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.hours = SnapshotTable(spark, output, HOURLY_QUALITY_SCHEMA)

    def start(
        self, records: DataFrame, checkpoint_config: CheckpointConfig
    ) -> StreamingQuery:
        """Start the job, or resume from an existing checkpoint."""
        return checkpoint_config.for_each_batch(hourly_quality(records), self._update)

    def _update(self, updates: DataFrame, batch_id: int) -> None:
        # Counts never decrease, so the maximum for each hour is its latest value.
        combined = updates.unionByName(self.hours.read(before=batch_id))
        counts = (
            F.max(name).alias(name) for name in updates.columns if name != "hour_ms"
        )
        self.hours.replace(combined.groupBy("hour_ms").agg(*counts), batch_id)


def simulate_subscription_at(archive: DataFrame, subscription_ms: int) -> DataFrame:
    """Return the records read by a consumer that starts at the latest offsets and later restarts."""
    spark = archive.sparkSession
    job = TopicCopyJob(spark, new_work_folder(spark, "topic-copy"))
    new_records = archive.where(
        col("arrived_at") >= timestamp_millis(lit(subscription_ms))
    )
    replay_into_folder(
        archive,
        "arrived_at",
        [subscription_ms, *compute_batch_boundaries(new_records, "arrived_at")],
        lambda path, config: job.serve(
            FolderTopic(spark, path, bounded=False), "latest", config
        ),
    )
    return job.records.read()


def topic_read_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``raw_log`` records read by a consumer first started on ``SUBSCRIPTION_DATE``."""
    records = simulate_subscription_at(
        read_table(spark, data_dir, "raw_log"), midnight_ms(SUBSCRIPTION_DATE)
    )
    arrived_ms = unix_millis("arrived_at").alias("arrived_ms")
    return records.select("topic_partition", "topic_offset", arrived_ms, "payload")


def ingest_quality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all of ``raw_log`` and return the hourly data quality counts."""
    job = QualityMonitor(spark, new_work_folder(spark, "ingest-quality"))
    replay(read_table(spark, data_dir, "raw_log"), "arrived_at", job.start)
    return job.hours.read()
