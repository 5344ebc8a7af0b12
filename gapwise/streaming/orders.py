"""Streaming jobs that write orders to a table or the console and aggregate them by hour."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnan,
    regexp_extract,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from gapwise.functions.records import ORDER_LINE_TEMPLATE, render_template
from gapwise.functions.times import HOUR_MS, tumbling_window_start
from gapwise.operators.watermark import with_high_water_mark
from gapwise.rule import WATERMARK_DELAY_MS
from gapwise.schemas import ORDERS_SCHEMA, TEXT_LINES_SCHEMA, get_column_names
from gapwise.sources.generator import OrderGenerator
from gapwise.sources.tables import read_table
from gapwise.storage.folders import new_work_folder
from gapwise.storage.outputs import BatchSink, ConsoleSink, SnapshotTable, Sink
from gapwise.streaming.checkpointing import CheckpointConfig
from gapwise.streaming.replay import replay
from gapwise.streaming.stateful import MicroBatch, StatefulJob

HOURLY_TOTALS_SCHEMA = (
    "hour_ms bigint, on_time_orders bigint, on_time_revenue double, late_orders bigint, "
    "late_revenue double"
)


def with_order_watermark(stream: DataFrame) -> DataFrame:
    """Select the three order columns and set a watermark on ``order_time``. No rows are dropped."""
    orders_df = stream.select(*get_column_names(ORDERS_SCHEMA))
    return orders_df.withWatermark("order_time", f"{WATERMARK_DELAY_MS} milliseconds")


def print_orders(
    orders: DataFrame, checkpointing: CheckpointConfig, sink: Sink = ConsoleSink()
) -> StreamingQuery:
    """Start a query that prints each order using ``ORDER_LINE_TEMPLATE``."""
    lines_df = _with_time_in_ms(with_order_watermark(orders)).select(
        render_template(ORDER_LINE_TEMPLATE)
    )
    return checkpointing.for_each_batch(lines_df, sink.append)


class OrderTable:
    """An append-only Parquet table that ingests an order stream with exactly-once semantics."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def start(
        self, orders: DataFrame, checkpointing: CheckpointConfig
    ) -> StreamingQuery:
        """Start writing orders, resuming from the checkpoint if one exists."""
        return (
            checkpointing.writer(with_order_watermark(orders))
            .format("parquet")
            .start(self._path)
        )

    def read(self) -> DataFrame:
        """Return the orders committed so far."""
        return self._spark.read.schema(ORDERS_SCHEMA).parquet(self._path)


class HourlyTotalsJob(StatefulJob):
    """Maintains hourly order counts and revenue in ``totals``, split into on-time and late.

    A windowed aggregation would drop late orders, and which ones it dropped would depend on batch
    boundaries. This job counts every order and determines lateness from orders with lower IDs.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark)
        self.totals = SnapshotTable(spark, output, HOURLY_TOTALS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*get_column_names(ORDERS_SCHEMA)).where(
            col("order_time").isNotNull()
        )

    def marks(self) -> dict[str, Column]:
        return {"high_water_ms": unix_millis("order_time")}

    def process(self, batch: MicroBatch) -> None:
        time_ms = unix_millis("order_time")
        prev_high_water = batch.marks_before["high_water_ms"]
        flagged_df = with_high_water_mark(
            batch.rows, time_ms, ["order_id"], prev_high_water, batch.size
        )
        hour_start = tumbling_window_start("order_time", HOUR_MS).alias("hour_ms")
        metrics_df = flagged_df.select(
            hour_start,
            *_order_metric_columns("on_time", ~col("is_late")),
            *_order_metric_columns("late", col("is_late")),
        )
        prev_totals_df = self.totals.read(before=batch.id)
        sum_exprs = (
            F.sum(name).alias(name) for name in metrics_df.columns if name != "hour_ms"
        )
        self.totals.replace(
            metrics_df.unionByName(prev_totals_df).groupBy("hour_ms").agg(*sum_exprs),
            batch.id,
        )


def _order_metric_columns(prefix: str, condition: Column) -> tuple[Column, Column]:
    revenue = zeroifnull(when(condition & ~isnan("price"), col("price")))
    return condition.cast("bigint").alias(f"{prefix}_orders"), revenue.alias(
        f"{prefix}_revenue"
    )


def _with_time_in_ms(orders: DataFrame) -> DataFrame:
    return orders.select(
        "order_id", "price", unix_millis("order_time").alias("order_time_ms")
    )


def order_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``order_feed`` into the sink table and return the table's contents."""
    table = OrderTable(spark, new_work_folder(spark, "orders"))
    replay(read_table(spark, data_dir, "order_feed"), "order_id", table.start)
    return _with_time_in_ms(table.read())


def order_print_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ``line`` printed for ``order_feed`` with the order fields parsed from it."""

    def parse_field(name: str, data_type: str) -> Column:
        return (
            regexp_extract("value", rf"{name}=([^,}}]*)", 1)
            .try_cast(data_type)
            .alias(name)
        )

    text_sink = BatchSink(
        spark, new_work_folder(spark, "printed-orders"), TEXT_LINES_SCHEMA, "text"
    )
    feed_df = read_table(spark, data_dir, "order_feed")
    replay(feed_df, "order_id", partial(print_orders, sink=text_sink))
    order_columns = (
        parse_field("order_id", "bigint"),
        parse_field("price", "double"),
        parse_field("order_time_ms", "bigint"),
    )
    return text_sink.read().select(*order_columns, col("value").alias("line"))


def order_source_generate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic orders, unthrottled, with the row count and start time of ``order_feed``."""
    feed_df = read_table(spark, data_dir, "order_feed")
    earliest_ms = zeroifnull(unix_millis(F.min("order_time")))
    generator = OrderGenerator(*feed_df.agg(count("*"), earliest_ms).collect()[0])
    table = OrderTable(spark, new_work_folder(spark, "generated-orders"))
    checkpointing = CheckpointConfig(
        new_work_folder(spark, "checkpoint"), interval_ms=None
    )
    table.start(
        generator.stream(spark, per_batch=generator.count), checkpointing
    ).awaitTermination()
    return _with_time_in_ms(table.read())


def order_hourly_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``order_feed`` and return the final hourly totals."""
    job = HourlyTotalsJob(spark, new_work_folder(spark, "order-totals"))
    replay(read_table(spark, data_dir, "order_feed"), "order_id", job.start)
    return job.totals.read()
