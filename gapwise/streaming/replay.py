"""Replay archived rows through a streaming job in their original arrival order."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size
from pyspark.sql.streaming import StreamingQuery

from gapwise.functions.times import to_epoch_ms
from gapwise.sources.files import read_parquet_stream
from gapwise.spark import default_settings, get_shuffle_partitions
from gapwise.storage.folders import AtomicFolder, new_work_folder
from gapwise.streaming.checkpointing import CheckpointConfig

# Micro-batch size scales with the cluster; a larger archive only increases the number of batches.
BATCH_ROWS_PER_PARTITION = 2_000_000

_RANK_ERROR_PER_BATCH = 0.02

# A task keeps one writer open per output partition and falls back to sorting only at this limit.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


def replay(
    archive_df: DataFrame,
    order_col: str,
    start: Callable[[DataFrame, CheckpointConfig], StreamingQuery],
    min_batches: int = 2,
) -> CheckpointConfig:
    """Stream all of ``archive_df`` through a job and return the job's checkpoint config.

    Args:
        order_col: the timestamp or sequence column that defines arrival order. Rows with equal
            values go into the same micro-batch, where the job orders them.
        start: starts the job. Called once per micro-batch with the same checkpoint.
    """
    spark = archive_df.sparkSession
    schema = archive_df.schema.toDDL()
    return replay_into_folder(
        archive_df,
        order_col,
        compute_batch_boundaries(archive_df, order_col, min_batches),
        lambda path, checkpointing: start(
            read_parquet_stream(spark, path, schema, bounded=False), checkpointing
        ),
    )


def compute_batch_boundaries(
    archive_df: DataFrame, order_col: str, min_batches: int = 2
) -> list[int]:
    """Return boundaries that split ``archive_df`` into micro-batches of similar, bounded size."""
    rows_per_batch = BATCH_ROWS_PER_PARTITION * get_shuffle_partitions(
        archive_df.sparkSession
    )
    num_batches = max(min_batches, math.ceil(archive_df.count() / rows_per_batch))
    boundaries = archive_df.select(
        to_epoch_ms(archive_df, order_col).alias("place")
    ).approxQuantile(
        "place",
        [index / num_batches for index in range(1, num_batches)],
        _RANK_ERROR_PER_BATCH / num_batches,
    )
    return sorted({int(boundary) for boundary in boundaries})


def replay_into_folder(
    archive_df: DataFrame,
    order_col: str,
    boundaries: Sequence[int],
    start: Callable[[str, CheckpointConfig], StreamingQuery],
) -> CheckpointConfig:
    """Publish batches to an input folder one at a time, running the job to completion after each.

    The archive is staged once, without a shuffle, and the staged copy is deleted at the end.

    Args:
        boundaries: the ``order_col`` values at which a new batch starts, in epoch milliseconds
            for timestamps.
        start: starts the job on the input folder.
    """
    spark = archive_df.sparkSession
    checkpointing = CheckpointConfig(
        new_work_folder(spark, "checkpoint"), interval_ms=None
    )
    batched_df = archive_df.withColumn(
        "delivery", _batch_index(to_epoch_ms(archive_df, order_col), boundaries)
    )
    with AtomicFolder.scratch(spark, "staged") as staging_dir, AtomicFolder.scratch(
        spark, "inbox"
    ) as input_dir:
        with default_settings(spark, _UNSORTED_WRITES):
            batched_df.write.mode("append").partitionBy("delivery").parquet(
                staging_dir.path
            )
        for batch_index in range(len(boundaries) + 1):
            batch_dir = staging_dir / f"delivery={batch_index}"
            if batch_dir.exists():
                batch_dir.publish_as(input_dir / str(batch_index))
            start(input_dir.path, checkpointing).awaitTermination()
    return checkpointing


def _batch_index(place: Column, boundaries: Sequence[int]) -> Column:
    return size(
        F.filter(
            lit(list(boundaries)).cast("array<bigint>"),
            lambda boundary: boundary <= place,
        )
    )
