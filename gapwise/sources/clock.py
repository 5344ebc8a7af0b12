"""A wall-clock heartbeat source, since Spark runs no micro-batches while the input is idle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def with_heartbeats(stream: DataFrame, interval_seconds: int) -> DataFrame:
    """Add periodic heartbeat rows with the current time as ``arrived_at`` and other columns null.

    A checkpoint records its sources, so heartbeats cannot be added or removed after the first run.
    """
    rate_stream = stream.sparkSession.readStream.format("rate").load(numPartitions=1)
    ticks = rate_stream.where(col("value") % interval_seconds == 0)
    heartbeats = ticks.select(col("timestamp").alias("arrived_at"))
    return stream.unionByName(heartbeats, allowMissingColumns=True)
