"""SparkSession configuration and related helpers."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

# Streaming aggregations keep state in RocksDB and checkpoint only the changelog. They run in
# update mode, so no-data micro-batches would produce no output.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# These affect only performance and cleanup, not results.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Caches are read only a few times, so compression is not worth the cost. Without coalescing,
# even a small cache keeps every shuffle partition, and each partition becomes an output file.
_SHORT_LIVED_CACHE_CONF = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Spark's default size estimate for a relation without statistics.
_UNKNOWN_SIZE = 2**63 - 1


def build_session(
    app_name: str = "gapwise", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with ``settings`` applied over the recommended config."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**RECOMMENDED_CONF, **(settings or {})}).getOrCreate()


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict[str, Any]], schema: str
) -> DataFrame:
    """Embed a few rows as a plan literal; ``createDataFrame`` would need Python on executors."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    return create_literal_df(spark, [], schema).limit(0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, used as a proxy for cluster size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Estimate the input size of ``df`` without running a job, or return ``None`` if unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return total_bytes if total_bytes < _UNKNOWN_SIZE else None


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to at most the cluster's configured parallelism, without a shuffle.

    Each task sends one sketch per group to a single reducer. Coalescing makes the number of
    sketches scale with cluster size rather than data volume.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the SparkSession."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse across several outputs, and unpersist it on exit."""
    with default_settings(df.sparkSession, _SHORT_LIVED_CACHE_CONF):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
