"""Tests for topic sources and sinks, the downstream consumer and archive replay."""

import json
import random

import pytest
from pyspark.sql.functions import rand
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from gapwise.functions.records import to_records
from gapwise.plans.enrichment import enrich
from gapwise.schemas import KEYED_RECORDS_SCHEMA, TOPIC_RECORDS_SCHEMA
from gapwise.sources.topics import FolderTopic, KafkaTopic
from gapwise.streaming import replay
from gapwise.streaming.checkpointing import CheckpointConfig
from gapwise.streaming.consumer import SessionTotalsJob
from gapwise.streaming.intake import QualityMonitor, TopicCopyJob
from gapwise.streaming.live import TopicSessionsJob
from tests import brute_force, made_up
from tests.brute_force import SUMMARY_COLUMNS
from tests.compare import values
from tests.feeding import StreamHarness, split_into_batches
from tests.made_up import (
    DAY,
    HOUR,
    T0,
    make_event,
    frame,
    from_epoch_ms,
    payload,
    make_topic_record,
)


def make_fake_kafka_source(messages, folder):
    """Return a data source with the Kafka connector's columns that records its options and output."""

    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(messages[start["next"] :]), {"next": len(messages)}

        def readBetweenOffsets(self, start, end):
            return iter(messages[start["next"] : end["next"]])

    class Writer(DataSourceWriter):
        def write(self, rows):
            with (folder / "sent").open("ab") as output_file:
                output_file.write(
                    b"".join(key + b" " + value + b"\n" for key, value in rows)
                )
            return WriterCommitMessage()

    class StandIn(DataSource):
        def schema(self):
            return "value binary, partition int, offset bigint, timestamp timestamp"

        def simpleStreamReader(self, schema):
            (folder / "read options").write_text(json.dumps(dict(self.options)))
            return Reader()

        def writer(self, schema, overwrite):
            (folder / "write options").write_text(json.dumps(dict(self.options)))
            return Writer()

    return StandIn


def test_sessions_job_reads_from_and_writes_to_kafka(spark, tmp_path):
    payloads = [
        payload(make_event(0, T0, "CIN", "회원")),
        "cut {",
        payload(make_event(2, T0 + HOUR, uid="회원")),
    ]
    # Decreasing producer timestamps must not change the record order within a partition.
    messages = [
        (text.encode(), 3, n, from_epoch_ms(T0 - n)) for n, text in enumerate(payloads)
    ]
    spark.dataSource.register(make_fake_kafka_source(messages, tmp_path))
    source = KafkaTopic(
        spark, "broker:9092", "raw", {"kafka.group.id": "sessions"}, "StandIn"
    )
    sink = KafkaTopic(spark, "broker:9092", "enriched", connector="StandIn")

    job = TopicSessionsJob(spark, sink, str(tmp_path / "side"), clock="wall")
    query = job.serve(
        source, "latest", CheckpointConfig(str(tmp_path / "checkpoint"), 10)
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    published = [
        line.split(" ") for line in (tmp_path / "sent").read_text("utf-8").splitlines()
    ]
    key_seq_pairs = sorted(
        (key, json.loads(value)["seq_in_session"]) for key, value in published
    )
    assert key_seq_pairs == [(f"회원_{T0}", 1), (f"회원_{T0}", 2)]
    assert values(job.rejected.read()) == [(3, 1, "unreadable", None, "cut {")]
    assert json.loads((tmp_path / "read options").read_text()) == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.group.id": "sessions",
        "maxoffsetspertrigger": "2000000",
        "subscribe": "raw",
        "startingoffsets": "latest",
    }
    assert json.loads((tmp_path / "write options").read_text())["topic"] == "enriched"


def test_saved_offsets_override_starting_offsets(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, TOPIC_RECORDS_SCHEMA)
    job = TopicCopyJob(spark, harness.output)
    topic = FolderTopic(spark, str(harness.inbox))
    batches = [[(0, 4), (0, 9)], [(0, 10), (1, 0)], [(0, 5), (0, 11)]]
    for starting_offsets, offsets in zip(["latest", "latest", "earliest"], batches):
        harness.deliver(
            [
                make_topic_record(offset, make_event(0, T0), partition)
                for partition, offset in offsets
            ]
        )
        job.serve(topic, starting_offsets, harness.once).awaitTermination()
    copied_offsets = values(job.records.read(), "topic_partition", "topic_offset")
    assert copied_offsets == [(0, 10), (0, 11), (1, 0)]


def test_rejects_invalid_starting_offsets(spark, tmp_path):
    with pytest.raises(ValueError, match="newest"):
        FolderTopic(spark, str(tmp_path)).subscribe("newest", str(tmp_path))


def test_hourly_quality_counts_are_upserted(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, TOPIC_RECORDS_SCHEMA)
    job = QualityMonitor(spark, harness.output)
    harness.run(
        job,
        [
            make_topic_record(0, make_event(0, T0, "PLAY")),
            make_topic_record(1, make_event(1, T0, ip=None)),
        ],
    )
    assert values(job.hours.read()) == [(T0, 2, 0, 1, 0, 1, 1)]
    query = harness.run(
        job, [make_topic_record(2, make_event(2, T0 + HOUR - 1, uid=None))]
    )
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    harness.lose_commit(1)
    harness.run(job)
    assert values(job.hours.read()) == [(T0, 3, 0, 1, 1, 1, 1)]


@pytest.mark.parametrize("cuts", [(), (1, 2)])
def test_lagging_partition_is_counted_regardless_of_batching(spark, tmp_path, cuts):
    harness = StreamHarness(spark, tmp_path, TOPIC_RECORDS_SCHEMA)
    timestamps = [T0, T0 + HOUR, T0 - 9 * DAY]
    job = QualityMonitor(spark, harness.output)
    harness.run_live(
        job,
        split_into_batches(
            [
                make_topic_record(0, make_event(n, ts), n)
                for n, ts in enumerate(timestamps)
            ],
            *cuts,
        ),
    )
    assert values(job.hours.read(), "hour_ms", "records") == [
        (ts, 1) for ts in sorted(timestamps)
    ]


def test_consumer_handles_out_of_order_and_duplicate_records(spark, tmp_path):
    rows = made_up.events(300) + [
        make_event(-n, T0 + n, uid="long") for n in range(1, 200)
    ]
    records = values(to_records(enrich(frame(spark, rows))))
    rng = random.Random(0)
    delivered = records + rng.choices(records, k=250)
    rng.shuffle(delivered)

    harness = StreamHarness(spark, tmp_path, KEYED_RECORDS_SCHEMA)
    consumer = SessionTotalsJob(spark, harness.output)
    for batch in split_into_batches(delivered, 300):
        harness.run(consumer, batch)
    assert values(consumer.read(), *SUMMARY_COLUMNS) == brute_force.summarize_sessions(
        brute_force.sessions(rows)
    )
    assert sum(values(consumer.read(), "deliveries")) == len(delivered)


def test_large_archive_is_replayed_in_ordered_batches(spark, monkeypatch):
    monkeypatch.setattr(replay, "BATCH_ROWS_PER_PARTITION", 50)
    batches = []

    def collect_batch(batch_df, _):
        batches.append(values(batch_df, "id"))

    def start_query(stream_df, checkpoint_config):
        return checkpoint_config.for_each_batch(stream_df, collect_batch)

    replay.replay(spark.range(1_000).orderBy(rand(0)), "id", start_query)
    assert [row_id for batch in batches for row_id in batch] == list(range(1_000))
    assert list(map(len, batches)) == pytest.approx([200] * 5, abs=10)
