"""Check that CLI subcommands dispatch to their jobs with the given options."""

import json
import re

import pytest

from gapwise.catalog import QUERIES
from gapwise.cli import parse_kafka_topic, main
from gapwise.schemas import ORDERS_SCHEMA, TOPIC_RECORDS_SCHEMA
from tests.compare import values
from tests.made_up import (
    MINUTE,
    T0,
    make_event,
    from_epoch_ms,
    payload,
    make_topic_record,
    write_file,
)

EVENTS = [
    make_event(0, T0),
    make_event(1, T0 + 10 * MINUTE),
    make_event(2, T0, ip=None),
]
RECORDS = [make_topic_record(offset, row) for offset, row in enumerate(EVENTS)]
EXPECTED_LATE_FLAGS = [False, False, True]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to a temporary directory of small input files."""
    write_file(tmp_path / "events/0.parquet", EVENTS)
    write_file(tmp_path / "topic/0.parquet", RECORDS, TOPIC_RECORDS_SCHEMA)
    write_file(
        tmp_path / "orders/0.parquet", [(7, 1.5, from_epoch_ms(T0))], ORDERS_SCHEMA
    )
    (tmp_path / "lines.log").write_text(
        "\n".join(payload(row, "ctype") for row in EVENTS)
    )
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()], spark
    )


@pytest.mark.parametrize(
    ("line", "table", "column", "expected"),
    [
        (
            "backfill ~/topic ~/out --short-minutes 5",
            "version-1/enriched",
            "seq_in_session",
            [1, 1],
        ),
        ("quarantine ~/topic ~/out", "version-1/quarantine", "null_fields", ["ip"]),
        (
            "daily ~/events ~/out --date 2025-03-05",
            "version-1/events",
            "seq_in_session",
            [1, 2],
        ),
        ("snapshot ~/events ~/out", "version-1/saved_sessions", "seq", [2]),
        ("devices ~/lines.log ~/out", "version-1/sessions", "seq", [1, 2]),
        (
            "stream ~/orders ~/out --job orders --checkpoint ~/c --once",
            "",
            "order_id",
            [7],
        ),
        (
            "merge ~/topic ~/out --partitions 1 --checkpoint ~/c --once",
            "merged",
            "is_late",
            EXPECTED_LATE_FLAGS,
        ),
        (
            "generate --count 3 --checkpoint ~/c --output ~/out",
            "",
            "order_id",
            [1, 2, 3],
        ),
    ],
)
def test_jobs(spark, run, tmp_path, line, table, column, expected):
    run(line)
    assert values(spark.read.parquet(str(tmp_path / "out" / table)), column) == expected


def test_serve(spark, run, tmp_path, capsys):
    options = "--start earliest --unit s --console --once"
    run(f"serve ~/topic ~/out --side-output ~/s --checkpoint ~/c {options}")
    assert capsys.readouterr().out.count("EnrichedEvent{") == 2
    published = values(spark.read.parquet(str(tmp_path / "out")), "value")
    assert [json.loads(value)["ts_str"][:6] for value in published] == ["+57143"] * 2
    run("reconcile ~/topic ~/out ~/report")
    assert spark.read.parquet(str(tmp_path / "report/version-1/differences")).isEmpty()


def test_recover_after_backfill(spark, run, tmp_path):
    run("backfill ~/topic ~/out")
    run("recover ~/out")
    assert spark.read.parquet(str(tmp_path / "out/version-2/enriched")).count() == 2


def test_stream_and_drain_apply_session_rule_options(spark, run, tmp_path):
    run(
        "stream ~/events ~/out --job ordered-sessions --short-minutes 5 --checkpoint ~/c --once"
    )
    run("drain ~/out --short-minutes 5 --checkpoint ~/c")
    enriched_df = spark.read.parquet(str(tmp_path / "out/enriched"))
    assert values(enriched_df, "session_expire_at") == [
        T0 + 5 * MINUTE,
        T0 + 15 * MINUTE,
    ]


def test_generate_prints_every_order_in_large_batch(run, capsys):
    run(
        "generate --count 1500 --per-second 1500 --first-id 11 --prices 2 3 --checkpoint ~/c"
    )
    printed_orders = re.findall(
        r"Order\{order_id=(\d+), price=(.*),", capsys.readouterr().out
    )
    assert sorted(int(order_id) for order_id, _ in printed_orders) == list(
        range(11, 1_511)
    )
    assert all(2 <= float(price) <= 3 for _, price in printed_orders)


def test_devices_prints_every_line_and_output_version(run, tmp_path, capsys):
    lines = (payload(make_event(i, T0 + i), "ctype") for i in range(50))
    (tmp_path / "lines.log").write_text("\n".join(lines))
    run("devices ~/lines.log ~/out --quiet")
    run("devices ~/lines.log ~/out")
    out, err = capsys.readouterr()
    assert sorted(map(int, re.findall(r"seq=(\d+), .*\}\n", out))) == list(range(1, 51))
    assert err.endswith(f"Written to {tmp_path}/out/version-2\n")


def test_query_lists_catalog_and_shows_results(run, sample_tables, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    assert set(QUERIES) <= set(capsys.readouterr().out.split())
    run(f"query heavy_keys_approx {sample_tables}")
    assert "approx_events" in capsys.readouterr().out


def test_parses_kafka_urls():
    topic = parse_kafka_topic(None, "kafka://a:9092,b:9092/raw?kafka.group.id=sessions")
    assert (topic.servers, topic.name) == ("a:9092,b:9092", "raw")
    assert topic.options == {"kafka.group.id": "sessions"}
    assert parse_kafka_topic(None, "hdfs://cluster/raw") is None
