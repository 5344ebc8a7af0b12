"""A total ordering of a topic's records that preserves offset order within each partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from gapwise.operators.timeline import Timeline, max_before

PROCESSING_ORDER = ("turn", "topic_partition", "topic_offset")


def with_monotonic_arrival_time(
    records: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Add ``turn``: the running maximum of ``arrived_at`` per topic partition, in offset order."""
    arrived_at = col("arrived_at")
    timeline = Timeline.of(
        records, ["topic_partition"], ["topic_offset"], row_count=row_count
    )
    with_previous_max = timeline.scan(turn=max_before(arrived_at)).rows
    return with_previous_max.withColumn("turn", greatest("turn", arrived_at))
