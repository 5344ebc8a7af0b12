"""Tests for column expressions: timestamps, client identity and enriched event serialization."""

import json
import random
from datetime import date
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import array, col, lit

from gapwise.functions import times
from gapwise.functions.clients import device_identity
from gapwise.functions.records import (
    ACCOUNT_LINE_TEMPLATE,
    from_records,
    render_template,
    session_id,
    to_records,
)
from gapwise.plans.enrichment import enrich
from tests.compare import values
from tests.made_up import T0, make_event, frame, from_epoch_ms

MAX_BIGINT = 2**63 - 1


def create_ts_df(spark, timestamps):
    return frame(spark, [(ts,) for ts in timestamps], "ts bigint")


def evaluate_expression(spark, timestamps, expression):
    return dict(values(create_ts_df(spark, timestamps), "ts", expression))


def format_timestamps(spark, timestamps, *format_args):
    return dict(
        values(
            times.with_formatted_timestamp(
                create_ts_df(spark, timestamps), "text", "ts", *format_args
            )
        )
    )


@pytest.mark.parametrize("zone", ["Asia/Seoul", "America/St_Johns", "UTC"])
def test_formatted_timestamp_and_local_date_match_python(spark, zone):
    rng = random.Random(0)
    summer_1988_ms = 583_000_000_000
    timestamps = [0, -1, T0 - 1, T0, summer_1988_ms]
    timestamps += [rng.randrange(-(10**12), 4 * 10**12) for _ in range(300)]
    local_times = {
        ms: from_epoch_ms(ms).astimezone(ZoneInfo(zone)) for ms in timestamps
    }
    assert format_timestamps(spark, timestamps, "ms", zone) == {
        ms: f"{dt:%Y-%m-%dT%H:%M:%S}.{ms % 1000:03d}{dt:%z}"
        for ms, dt in local_times.items()
    }
    assert evaluate_expression(
        spark, timestamps, times.local_date(col("ts"), zone)
    ) == {ms: dt.date() for ms, dt in local_times.items()}


def test_formats_timestamps_in_extreme_years(spark):
    expected = {
        1_741_000_000: "2025-03-03T20:06:40.000+0900",
        1_734_144_000_500: "+56922-11-02T11:48:20.000+0900",
        253_402_268_399: "9999-12-31T23:59:59.000+0900",
        253_402_268_400: "+10000-01-01T00:00:00.000+0900",
        MAX_BIGINT: "+292277026596-12-05T00:30:07.000+0900",
        None: None,
    }
    assert format_timestamps(spark, expected, "s") == expected
    before_year_one = {-62_167_219_201: "-0001-12-31T23:59:59.000+0000"}
    assert format_timestamps(spark, before_year_one, "s", "UTC") == before_year_one


def test_division_rounding_and_saturating_arithmetic(spark):
    ts = col("ts")
    inputs = [-MAX_BIGINT - 1, -11, -10, 0, 9, MAX_BIGINT]
    results = array(
        times.floor_div(ts, 10),
        times.ceil_div(ts, 10),
        times.saturating_add(ts, 5),
        times.saturating_sub(lit(1), ts),
    )
    assert evaluate_expression(spark, inputs, results) == {
        n: [n // 10, -(-n // 10), min(n + 5, MAX_BIGINT), min(1 - n, MAX_BIGINT)]
        for n in inputs
    }


def test_to_epoch_ms_converts_supported_types_and_rejects_strings(spark):
    df = spark.sql(
        "select timestamp_ntz'1969-12-31 23:59:59.9985' as plain, -2 as number, 'x' as text, "
        "timestamp'1969-12-31 23:59:59.9985Z' as zoned"
    )
    columns = [times.to_epoch_ms(df, name) for name in ("plain", "zoned", "number")]
    assert values(df, *columns) == [(-2, -2, -2)]
    with pytest.raises(TypeError, match="text"):
        times.to_epoch_ms(df, "text")


def test_midnight_ms():
    assert times.midnight_ms(date(2025, 3, 5)) == T0


def test_session_id_uses_ip_for_pcs_and_device_id_otherwise(spark):
    clients = [("PC", "d"), ("pc", None), ("PC ", "d"), (None, "d"), ("mobile", None)]
    rows = [
        make_event(n, n, ip="ip", system_type=system_type, uuid=uuid)
        for n, (system_type, uuid) in enumerate(clients)
    ]
    session_ids = values(frame(spark, rows), session_id(device_identity(), col("ts")))
    assert session_ids == ["d_2", "d_3", "ip_0", "ip_1", "null_4"]


def test_records_round_trip_as_compact_utf8_json(spark):
    enriched_df = enrich(frame(spark, [make_event(1, T0, "a/b\n", '회"원\\😀')])).drop(
        "event_id", "uid"
    )
    fields = enriched_df.first().asDict()
    expected_json = json.dumps(fields, ensure_ascii=False, separators=(",", ":"))
    assert values(to_records(enriched_df)) == [
        (fields["session_id"].encode(), expected_json.encode())
    ]
    assert from_records(to_records(enriched_df)).first().asDict() == fields


def test_renders_debug_line(spark):
    enriched_df = enrich(frame(spark, [make_event(1, 7, "it's {%s}")]))
    assert values(enriched_df, render_template(ACCOUNT_LINE_TEMPLATE)) == [
        "EnrichedEvent{log_name='it's {%s}', ip='192.0.2.1', ts=7, "
        "ts_str='1970-01-01T09:00:00.007+0900', session_id='u_7', session_start_ts=7, "
        "session_last_ts=7, session_expire_at=1800007, seq_in_session=1}"
    ]
