"""A bounded, rate-limited stream of synthetic orders for testing sinks."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    shiftrightunsigned,
    timestamp_millis,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from gapwise.functions.times import SECOND_MS, trunc_div

_MANTISSA_BITS = 53
_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class OrderGenerator:
    """Generates ``count`` orders with IDs from ``first_id``, at ``per_second`` from ``start_ms``.

    Prices are uniform in ``price_range``. They are derived from a hash of the order's index and
    ``seed``, so task retries and stream restarts produce identical orders.
    """

    count: int = 1_000_000
    start_ms: int = 0
    per_second: int = 5
    price_range: tuple[float, float] = (1.0, 1000.0)
    seed: int = 0
    first_id: int = 1

    def stream(self, spark: SparkSession, per_batch: int | None = None) -> DataFrame:
        """Return the order stream, with one second of orders per micro-batch by default."""
        rate_stream = spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=per_batch or self.per_second
        )
        index = col("value")
        hash_bits = shiftrightunsigned(
            xxhash64(index, lit(self.seed)), 64 - _MANTISSA_BITS
        )
        min_price, max_price = self.price_range
        elapsed_ms = trunc_div(index * SECOND_MS, self.per_second)
        return rate_stream.where(index < self.count).select(
            (index + self.first_id).alias("order_id"),
            (
                min_price + (max_price - min_price) * hash_bits / 2**_MANTISSA_BITS
            ).alias("price"),
            timestamp_millis(self.start_ms + elapsed_ms).alias("order_time"),
        )

    def await_last_order(self, query: StreamingQuery) -> None:
        """Wait until a query over :meth:`stream` has committed the last order, and stop it."""
        try:
            while _get_committed_offset(query) < self.count:
                if query.awaitTermination(_POLL_SECONDS):
                    return
        finally:
            query.stop()


def _get_committed_offset(query: StreamingQuery) -> int:
    progress = query.lastProgress
    end_offset = progress and json.loads(progress.json)["sources"][0]["endOffset"]
    return end_offset["offset"] if end_offset else 0
