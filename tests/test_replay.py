"""Tests for replaying archived data as streaming input batches."""

from types import SimpleNamespace

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from gapwise.streaming.replay import replay_into_folder
from tests.compare import values


def test_replay_writes_batches_without_sorting_archive(spark, monkeypatch):
    archive = spark.range(100).withColumn("turn", col("id") % 2)
    batches = []
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def spy(writer, path):
        writer_limits.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_write(writer, path)

    def start_query(input_dir, _):
        batches.append(values(spark.read.parquet(f"{input_dir}/{len(batches)}"), "id"))
        return SimpleNamespace(awaitTermination=lambda: None)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    replay_into_folder(archive, "turn", [1], start_query)
    assert batches == [list(range(0, 100, 2)), list(range(1, 100, 2))]
    assert min(writer_limits) > len(batches)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
