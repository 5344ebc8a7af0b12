"""Topics of raw records, backed by Kafka or by a directory of incoming files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar, Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays

from gapwise.schemas import TOPIC_RECORDS_SCHEMA
from gapwise.sources.files import read_parquet_stream
from gapwise.spark import get_shuffle_partitions
from gapwise.storage.folders import AtomicFolder

StartPosition = Literal["earliest", "latest"]

BATCH_RECORDS_PER_PARTITION = 500_000


class Topic(Protocol):
    """A log of records identified by partition and offset.

    Attributes:
        has_broker_times: whether ``arrived_at`` is guaranteed to be the broker's log append time,
            and therefore reflects arrival order.
    """

    has_broker_times: ClassVar[bool]

    def subscribe(self, start: StartPosition, checkpoint: str) -> DataFrame:
        """Stream ``TOPIC_RECORDS_SCHEMA`` rows; ``start`` applies only to a new ``checkpoint``."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic to read from or publish to. Requires Spark's Kafka connector on the classpath.

    Attributes:
        options: additional connector options, such as ``kafka.group.id`` or ``minPartitions``.
            ``maxOffsetsPerTrigger`` scales with the cluster size unless set here.
        connector: the connector's Spark data source format name.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    # Record timestamps are set by the producer unless the topic is configured otherwise.
    has_broker_times: ClassVar[bool] = False

    def subscribe(self, start: StartPosition, checkpoint: str) -> DataFrame:
        """Stream records with values cast to strings. The connector checkpoints its own offsets."""
        max_offsets = BATCH_RECORDS_PER_PARTITION * get_shuffle_partitions(self.spark)
        options = {"maxOffsetsPerTrigger": max_offsets, **self._options()}
        reader = self.spark.readStream.format(self.connector).options(**options)
        return reader.load(subscribe=self.name, startingOffsets=start).select(
            col("partition").alias("topic_partition"),
            col("offset").alias("topic_offset"),
            col("timestamp").alias("arrived_at"),
            col("value").cast("string").alias("payload"),
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Publish ``key`` and ``value`` at least once; a retried micro-batch resends them."""
        writer = df.select("key", "value").write.format(self.connector).mode("append")
        writer.options(**self._options()).save(topic=self.name)

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files with ``TOPIC_RECORDS_SCHEMA``.

    For ``bounded`` see :func:`gapwise.sources.files.read_parquet_stream`.
    """

    spark: SparkSession
    path: str
    bounded: bool = True

    has_broker_times: ClassVar[bool] = True

    def subscribe(self, start: StartPosition, checkpoint: str) -> DataFrame:
        """Stream records from each partition's starting offset, persisted once per checkpoint."""
        if start not in ("earliest", "latest"):
            raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
        offsets_dir = AtomicFolder(self.spark, checkpoint) / "first-positions"
        if not offsets_dir.exists():
            with offsets_dir.create() as staging_dir:
                staging_dir.write_json(
                    "skipped.json", self._last_offsets() if start == "latest" else []
                )

        records = read_parquet_stream(
            self.spark, self.path, TOPIC_RECORDS_SCHEMA, self.bounded
        )
        skipped_offsets = dict(offsets_dir.read_json("skipped.json"))
        if not skipped_offsets:
            return records
        offset_by_partition = map_from_arrays(
            lit(list(skipped_offsets)), lit(list(skipped_offsets.values()))
        )
        last_skipped_offset = offset_by_partition[col("topic_partition")]
        return records.where(
            last_skipped_offset.isNull() | (col("topic_offset") > last_skipped_offset)
        )

    def _last_offsets(self) -> list[tuple[int, int]]:
        """Return a ``(partition, max_offset)`` pair for each partition."""
        reader = self.spark.read.schema(TOPIC_RECORDS_SCHEMA).option(
            "recursiveFileLookup", True
        )
        latest_offsets = (
            reader.parquet(self.path)
            .groupBy("topic_partition")
            .agg(F.max("topic_offset"))
        )
        return [tuple(row) for row in latest_offsets.collect()]
