"""File sources: streaming Parquet directories and plain-text logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from gapwise.operators.timeline import Timeline, sum_before
from gapwise.spark import get_shuffle_partitions
from gapwise.storage.folders import truncate_lineage

# Micro-batch size scales with the cluster; a larger backlog just takes more micro-batches.
BATCH_BYTES_PER_PARTITION = 32 * 2**20


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, bounded: bool = True
) -> DataFrame:
    """Read the Parquet files under ``path`` recursively as a stream.

    Args:
        bounded: process a backlog in size-limited micro-batches, oldest files first. If false,
            all pending files form one batch, for writers that enforce their own size limit.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if bounded:
        reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark),
        )
    return reader.parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id`` and ``raw_line``, numbered from 1 in file path order."""
    # The ID follows line order within a split. Materializing it keeps it stable across retries.
    lines = spark.read.text(path).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
        col("value").alias("raw_line"),
    )
    return (
        Timeline.of(
            truncate_lineage(lines), (), ("file_path", "file_block_start", "place")
        )
        .scan(lines_before=sum_before(lit(1)))
        .rows.select((col("lines_before") + 1).alias("line_id"), "raw_line")
    )
