"""Output topic consumer that computes per-session totals and tolerates redelivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, call_function, col, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from gapwise.functions.records import from_records
from gapwise.functions.times import trunc_div
from gapwise.storage.outputs import BatchSink
from gapwise.streaming.checkpointing import CheckpointConfig

_PARTIAL_TOTALS_SCHEMA = (
    "session_id string, block bigint, seen bigint, deliveries bigint, start_ts bigint, "
    "last_ts bigint, last_seq bigint, expire_at bigint"
)

_BLOCK_BITS = 64


class SessionTotalsJob:
    """Aggregates enriched records that may arrive out of order or more than once.

    Each micro-batch is reduced to partial aggregates that track sequence numbers in 64-bit
    bitmap blocks. These merge exactly, so duplicates are detected however late they arrive,
    the query is stateless, and an unbounded session is spread across many blocks.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._tallies = BatchSink(spark, output, _PARTIAL_TOTALS_SCHEMA)

    def start(
        self, records: DataFrame, checkpoint_config: CheckpointConfig
    ) -> StreamingQuery:
        """Start consuming a stream of keyed JSON records, or resume from the checkpoint."""
        seq = col("seq_in_session")
        bit = call_function(
            "shiftleft", lit(1).cast("bigint"), (seq % _BLOCK_BITS).cast("int")
        )
        per_record_totals = from_records(records).select(
            "session_id",
            trunc_div(seq, _BLOCK_BITS).alias("block"),
            bit.alias("seen"),
            lit(1).alias("deliveries"),
            col("ts").alias("start_ts"),
            col("ts").alias("last_ts"),
            seq.alias("last_seq"),
            col("session_expire_at").alias("expire_at"),
        )
        return checkpoint_config.for_each_batch(
            per_record_totals,
            lambda df, batch_id: self._tallies.append(
                _aggregate_by_block(df), batch_id
            ),
        )

    def read(self) -> DataFrame:
        """Return ``deliveries``, distinct ``events``, time range and latest expiry per session."""
        return (
            _aggregate_by_block(self._tallies.read())
            .groupBy("session_id")
            .agg(
                F.sum("deliveries").alias("deliveries"),
                F.sum(bit_count("seen")).alias("events"),
                F.min("start_ts").alias("start_ts"),
                F.max("last_ts").alias("last_ts"),
                max_by("expire_at", "last_seq").alias("expire_at"),
            )
        )


def _aggregate_by_block(partial_totals: DataFrame) -> DataFrame:
    return partial_totals.groupBy("session_id", "block").agg(
        bit_or("seen").alias("seen"),
        F.sum("deliveries").alias("deliveries"),
        F.min("start_ts").alias("start_ts"),
        F.max("last_ts").alias("last_ts"),
        F.max("last_seq").alias("last_seq"),
        max_by("expire_at", "last_seq").alias("expire_at"),
    )
