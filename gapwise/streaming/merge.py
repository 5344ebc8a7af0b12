"""Merge a topic's partitions into one stream that uses the minimum partition watermark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from gapwise.functions.times import event_time_ms
from gapwise.operators.decode import decode_events
from gapwise.operators.offsets import with_monotonic_arrival_time
from gapwise.operators.timeline import Timeline, max_before, min_before, sum_before
from gapwise.operators.watermark import watermark_ms
from gapwise.schemas import (
    TOPIC_POSITION_SCHEMA,
    TOPIC_RECORDS_SCHEMA,
    get_column_names,
)
from gapwise.sources.tables import read_table
from gapwise.storage.folders import scratch_table, new_work_folder
from gapwise.storage.outputs import BatchSink
from gapwise.streaming.replay import replay
from gapwise.streaming.stateful import MicroBatch, StatefulJob

MERGED_RECORDS_SCHEMA = (
    f"{TOPIC_POSITION_SCHEMA}, partition_seq bigint, event_time_ms bigint, partition_watermark_ms bigint, "
    "job_watermark_ms bigint, is_late boolean"
)

# A partition's progress is stored as a single record that aggregates all its previous records.
_PROGRESS_SCHEMA = f"{TOPIC_POSITION_SCHEMA}, arrived_at timestamp, event_time_ms bigint, readables bigint"


class PartitionMergeJob(StatefulJob):
    """Appends readable records to ``merged``, flagging late ones by the minimum partition watermark.

    Records are processed in :data:`gapwise.operators.offsets.PROCESSING_ORDER`. The job watermark
    is null until each of the topic's ``partitions`` has produced a readable record, and an idle
    partition prevents it from advancing.
    """

    def __init__(self, spark: SparkSession, output: str, partitions: int) -> None:
        super().__init__(spark, progress=_PROGRESS_SCHEMA)
        self._partitions = partitions
        self.merged = BatchSink(spark, f"{output}/merged", MERGED_RECORDS_SCHEMA)
        self.unreadable = BatchSink(spark, f"{output}/unreadable", TOPIC_RECORDS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_readable = col("readable")
        return decode_events(stream).select(
            *get_column_names(TOPIC_POSITION_SCHEMA),
            "arrived_at",
            when(is_readable, event_time_ms()).alias("event_time_ms"),
            is_readable.cast("bigint").alias("readables"),
            when(~is_readable, col("payload")).alias("payload"),
        )

    def marks(self) -> dict[str, Column]:
        return {}

    def process(self, batch: MicroBatch) -> None:
        unreadable_df = batch.rows.where(col("readables") == 0)
        self.unreadable.append(
            unreadable_df.select(*get_column_names(TOPIC_RECORDS_SCHEMA)), batch.id
        )

        new_df = batch.rows.drop("payload").withColumn("is_new", lit(True))
        combined_df = new_df.unionByName(
            batch.state("progress"), allowMissingColumns=True
        )
        progress_df = combined_df.groupBy("topic_partition").agg(
            *(
                F.max(name).alias(name)
                for name in ("topic_offset", "arrived_at", "event_time_ms")
            ),
            F.sum("readables").alias("readables"),
        )
        batch.save("progress", batch.cache(progress_df))
        ready_partitions, min_high_water_ms = progress_df.agg(
            count("event_time_ms"), F.min("event_time_ms")
        ).first()
        final_min_high_water = lit(
            min_high_water_ms if ready_partitions >= self._partitions else None
        ).cast("bigint")

        readable_df = (
            Timeline.of(
                combined_df, ["topic_partition"], ["topic_offset"], row_count=batch.size
            )
            .scan(
                arrived_before=max_before(col("arrived_at")),
                high_before=max_before(col("event_time_ms")),
                readables_before=sum_before(col("readables")),
            )
            .rows.where(col("is_new") & (col("readables") == 1))
        )
        self.merged.append(
            _with_watermarks(
                batch.cache(readable_df), final_min_high_water, batch.size
            ),
            batch.id,
        )


def _with_watermarks(
    records: DataFrame, final_min_high_water: Column, row_count: int
) -> DataFrame:
    """Add partition and job watermarks without storing every partition's watermark on each record.

    At any point, a partition's high-water mark is the ``high_before`` of its next record, or its
    end-of-batch value if no record follows. High-water marks never decrease, so the minimum across
    partitions can be computed as a minimum over the subsequent records.
    """

    def nulls_first_key(high_water: Column) -> Column:
        """Wrap the value in a struct so that null compares lowest instead of being ignored."""
        return struct(high_water.alias("high"))

    monotonic_arrival_us = unix_micros(greatest("arrived_before", "arrived_at"))
    sort_keys = (monotonic_arrival_us, col("topic_partition"), col("topic_offset"))
    descending_keys = {
        f"back_{index}": bitwise_not(key) for index, key in enumerate(sort_keys)
    }
    partition_high_water = nulls_first_key(col("high_before"))
    reversed_timeline = Timeline.of(
        records.withColumns(descending_keys), (), descending_keys, row_count=row_count
    )
    job_watermark = watermark_ms(
        least(
            partition_high_water, col("later"), nulls_first_key(final_min_high_water)
        )["high"]
    )
    return reversed_timeline.scan(later=min_before(partition_high_water)).rows.select(
        *get_column_names(TOPIC_POSITION_SCHEMA),
        (col("readables_before") + 1).alias("partition_seq"),
        "event_time_ms",
        watermark_ms(col("high_before")).alias("partition_watermark_ms"),
        job_watermark.alias("job_watermark_ms"),
        (col("event_time_ms") <= job_watermark).eqNullSafe(True).alias("is_late"),
    )


def partition_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readable records of ``raw_log`` with their partition and job watermarks."""
    raw_log_df = read_table(spark, data_dir, "raw_log")
    num_partitions = raw_log_df.select("topic_partition").distinct().count()
    job = PartitionMergeJob(
        spark, new_work_folder(spark, "partition-merge"), num_partitions
    )
    with scratch_table(with_monotonic_arrival_time(raw_log_df), "turns") as replay_df:
        replay(replay_df, "turn", job.start)
    return job.merged.read()
