"""Deduplicate resent and reloaded events before they inflate sequence numbers and counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, unix_millis

from gapwise.operators.decode import usable
from gapwise.operators.skew import split_by_keys
from gapwise.operators.timeline import Timeline, max_before
from gapwise.rule import BY_ARRIVAL, STATE_TTL_MS
from gapwise.schemas import APP_EVENTS_SCHEMA, get_column_names
from gapwise.sources.tables import app_events
from gapwise.storage.folders import new_work_folder
from gapwise.storage.outputs import BatchSink
from gapwise.streaming.replay import replay
from gapwise.streaming.stateful import MicroBatch, StatefulJob

# Events that match on all these columns are duplicates, regardless of their collector-assigned ID.
_DEDUP_KEY_SCHEMA = (
    "ts bigint, uid string, uuid string, system_type string, ip string, log_name string"
)
_DEDUP_KEY = tuple(get_column_names(_DEDUP_KEY_SCHEMA))


class DeduplicationJob(StatefulJob):
    """Appends each valid event to ``kept`` unless a duplicate arrived less than ``ttl_ms`` earlier.

    Dropped duplicates also refresh the TTL, and expiry is independent of micro-batch
    boundaries. ``dropDuplicatesWithinWatermark`` provides neither guarantee.

    Each micro-batch's keys are written once to ``seen`` and deleted after the TTL expires.
    """

    def __init__(
        self, spark: SparkSession, output: str, ttl_ms: int = STATE_TTL_MS
    ) -> None:
        super().__init__(spark)
        self._memory_us = ttl_ms * 1_000
        self.kept = BatchSink(spark, output, APP_EVENTS_SCHEMA)
        self.seen = BatchSink(
            spark, f"{output}/_seen", f"{_DEDUP_KEY_SCHEMA}, arrived_us bigint"
        )
        self._clock_after: dict[int, int] = {}

    def prepare(self, stream: DataFrame) -> DataFrame:
        arrived_us = unix_micros("arrived_at").alias("arrived_us")
        return usable(stream).select(*get_column_names(APP_EVENTS_SCHEMA), arrived_us)

    def marks(self) -> dict[str, Column]:
        return {"now_us": col("arrived_us")}

    def process(self, batch: MicroBatch) -> None:
        arrived_us = col("arrived_us")
        previous_us = col("before_us")
        seen_keys = self.seen.read([n for n in self.seen.batch_ids() if n < batch.id])
        unexpired_keys = seen_keys.where(
            arrived_us > batch.marks_before["now_us"] - self._memory_us
        )
        matched_keys, _ = split_by_keys(unexpired_keys, batch.rows.select(*_DEDUP_KEY))
        # State rows have a null arrived_at and event_id, so they sort first and are not emitted.
        combined = batch.rows.unionByName(matched_keys, allowMissingColumns=True)
        deduplicated = (
            Timeline.of(combined, _DEDUP_KEY, BY_ARRIVAL.order, batch.rows, batch.size)
            .scan(before_us=max_before(arrived_us))
            .rows.where(
                previous_us.isNull() | (arrived_us - previous_us >= self._memory_us)
            )
            .where(col("event_id").isNotNull())
        )
        self.kept.append(
            deduplicated.select(*get_column_names(APP_EVENTS_SCHEMA)), batch.id
        )
        latest_arrivals = batch.rows.groupBy(*_DEDUP_KEY).agg(
            F.max(arrived_us).alias("arrived_us")
        )
        self.seen.append(latest_arrivals, batch.id)
        self._forget(batch)

    def _forget(self, batch: MicroBatch) -> None:
        """Delete fully expired ``seen`` batches, retaining any needed to retry this batch."""
        batch_times = self._clock_after
        previous_us = max(
            (ts for n, ts in batch_times.items() if n < batch.id), default=None
        )
        batch_times[batch.id] = batch.reached["now_us"]
        if previous_us is not None:
            cutoff_us = previous_us - self._memory_us
            self._clock_after = {
                n: ts for n, ts in batch_times.items() if ts >= cutoff_us
            }
            self.seen.discard_before(min(self._clock_after))


def event_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``app_events`` deduplicated with a three-hour sliding TTL."""
    job = DeduplicationJob(spark, new_work_folder(spark, "deduplicated"))
    replay(app_events(spark, data_dir), "arrived_at", job.start)
    events = job.kept.read().withColumn("arrived_at", unix_millis("arrived_at"))
    return events.withColumnRenamed("arrived_at", "arrived_ms")
