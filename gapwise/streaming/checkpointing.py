"""Checkpoint location and trigger configuration for streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gapwise.rule import CHECKPOINT_INTERVAL_MS
from gapwise.spark import STREAMING_CONF, default_settings

# Trigger interval that starts a micro-batch as soon as the previous one ends and there is input.
IMMEDIATE_TRIGGER = 0


@dataclass(frozen=True)
class CheckpointConfig:
    """A query's trigger interval and checkpoint ``folder``, which persists across restarts.

    If the interval is ``None``, the query processes all available data and then stops.
    """

    folder: str
    interval_ms: int | None = CHECKPOINT_INTERVAL_MS

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer with the checkpoint location and trigger set."""
        writer = stream.writeStream.option("checkpointLocation", self.folder)
        if self.interval_ms is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=f"{self.interval_ms} milliseconds")

    def for_each_batch(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start an update-mode query that passes each micro-batch to ``write_batch``."""
        with default_settings(stream.sparkSession, STREAMING_CONF):
            return (
                self.writer(stream)
                .outputMode("update")
                .foreachBatch(write_batch)
                .start()
            )
