"""Tests for the order generator, the order table and the hourly totals."""

from statistics import mean

from gapwise.schemas import ORDERS_SCHEMA
from gapwise.sources.generator import OrderGenerator
from gapwise.streaming.checkpointing import CheckpointConfig
from gapwise.streaming.orders import (
    HourlyTotalsJob,
    OrderTable,
    order_print_stream,
    order_source_generate,
)
from tests.compare import connect_duckdb, values
from tests.feeding import StreamHarness
from tests.made_up import HOUR, T0, from_epoch_ms, write_tables


def test_generated_orders_have_expected_ids_timestamps_and_prices(spark, sample_tables):
    with connect_duckdb(sample_tables) as conn:
        feed_stats = conn.sql(
            "SELECT count(*), epoch_ms(min(order_time)) FROM order_feed"
        )
        [(count, start_ms)] = feed_stats.fetchall()
    ids, prices, timestamps = zip(*values(order_source_generate(spark, sample_tables)))
    assert ids == tuple(range(1, count + 1))
    assert timestamps == tuple(range(start_ms, start_ms + 200 * count, 200))
    assert 1 <= min(prices) < 10 and 990 < max(prices) <= 1000
    assert abs(mean(prices) - 500.5) <= 1500 / count**0.5


def test_generator_terminates_and_restart_is_idempotent(spark, tmp_path):
    generator = OrderGenerator(count=12)
    table = OrderTable(spark, str(tmp_path / "orders"))
    checkpoint_config = CheckpointConfig(str(tmp_path / "checkpoint"), 1_000)
    for _ in range(2):
        query = table.start(generator.stream(spark), checkpoint_config)
        generator.await_last_order(query)
        assert not query.isActive
        assert values(table.read(), "order_id") == list(range(1, 13))


def test_watermark_is_set_and_does_not_drop_orders(spark, tmp_path):
    feed = StreamHarness(spark, tmp_path, ORDERS_SCHEMA)
    table = OrderTable(spark, feed.output)
    feed.run(table, [(1, 2.0, from_epoch_ms(T0))])
    query = feed.run(table, [(2, None, from_epoch_ms(T0 - HOUR)), (3, 4.0, None)])
    assert query.lastProgress.eventTime["watermark"] == "2025-03-04T14:59:55.000Z"
    feed.lose_commit(query.lastProgress.batchId)
    feed.run(table)
    assert values(table.read(), "order_id", "price") == [(1, 2.0), (2, None), (3, 4.0)]


def test_watermark_persists_across_restart_and_totals_are_updated(spark, tmp_path):
    feed = StreamHarness(spark, tmp_path, ORDERS_SCHEMA)
    job = HourlyTotalsJob(spark, feed.output)
    feed.run(job, [(1, 1.0, from_epoch_ms(T0 + 6_000))])
    assert values(job.totals.read()) == [(T0, 1, 1.0, 0, 0.0)]

    timestamps = [
        from_epoch_ms(T0 + 1_000),
        from_epoch_ms(T0 + 999),
        from_epoch_ms(T0 - 1),
        None,
    ]
    feed.run(job, list(zip(range(2, 6), [2.0, 4.0, float("nan"), 8.0], timestamps)))
    assert values(job.totals.read()) == [
        (T0 - HOUR, 0, 0.0, 1, 0.0),
        (T0, 2, 3.0, 1, 4.0),
    ]


def test_printed_orders_round_trip_exactly(spark, tmp_path):
    prices = [0.1 + 0.2, None, float("nan"), float("-inf"), 1e-320]
    orders = [(n, price, [T0, None, -1][n % 3]) for n, price in enumerate(prices)]
    feed_rows = [
        (n, price, time_ms and from_epoch_ms(time_ms + 0.5))
        for n, price, time_ms in orders
    ]
    printed = order_print_stream(
        spark, write_tables(tmp_path, {"order_feed": feed_rows})
    )
    assert repr(values(printed.drop("line"))) == repr(orders)
    assert (
        values(printed, "line")[1]
        == "Order{order_id=1, price=null, order_time_ms=null}"
    )
