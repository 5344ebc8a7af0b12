"""Tests for the live streaming jobs: batch boundaries, restarts, crashes and state eviction."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from gapwise.functions.records import from_records
from gapwise.operators.expected_sql import WHEN_TTL_EXPIRED
from gapwise.schemas import TOPIC_RECORDS_SCHEMA
from gapwise.sources.topics import FolderTopic
from gapwise.storage.outputs import BatchSink
from gapwise.streaming.checkpointing import CheckpointConfig
from gapwise.streaming.expected_sql import TOPIC_SESSION_STREAM
from gapwise.streaming.live import (
    PUBLISHED_RECORDS_SCHEMA,
    TopicSessionsJob,
    broker_session_service,
)
from tests import made_up
from tests.compare import assert_matches_sql, values
from tests.feeding import StreamHarness, split_into_batches, run_until
from tests.made_up import HOUR, MINUTE, T0, make_event, make_topic_record


class FailOnceSink:
    """A sink wrapper that raises once, after its first write succeeds."""

    def __init__(self, sink):
        self._sink, self._has_failed = sink, False

    def append(self, df, batch_id):
        self._sink.append(df, batch_id)
        if not self._has_failed:
            self._has_failed = True
            raise ConnectionError("made-up outage")


@pytest.fixture
def topic(spark, tmp_path):
    return StreamHarness(spark, tmp_path, TOPIC_RECORDS_SCHEMA)


@pytest.fixture
def published(spark, topic):
    return BatchSink(spark, f"{topic.output}/records", PUBLISHED_RECORDS_SCHEMA)


def get_sequence_numbers(sink):
    rows = values(
        from_records(sink.read(), "topic_offset"), "topic_offset", "seq_in_session"
    )
    return [seq for _, seq in rows]


def test_output_is_independent_of_batch_boundaries_and_restarts(
    spark, topic, published, tmp_path
):
    records = made_up.records(500, seed=11)
    for batch in split_into_batches(records, 1, 1, 170, 333):
        job = TopicSessionsJob(spark, published, topic.output)
        topic.run(job, batch[::-1])

    result = from_records(published.read(), "topic_partition", "topic_offset")
    tables = made_up.write_tables(tmp_path / "tables", {"raw_log": records})
    assert_matches_sql(result, TOPIC_SESSION_STREAM, tables)
    assert (
        job.debug.read().count()
        == result.count()
        == len(records) - job.rejected.read().count()
    )
    for key, value in values(published.read(), "key", "value"):
        assert json.loads(value)["session_id"] == key.decode()


def test_crash_recovery_does_not_lose_or_duplicate_records(spark, topic, published):
    job = TopicSessionsJob(spark, FailOnceSink(published), topic.output)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        topic.run(
            job,
            [
                make_topic_record(0, make_event(0, T0, "CIN")),
                make_topic_record(1, make_event(1, T0, uid=None)),
            ],
        )
    topic.run(job)
    topic.lose_commit(0)
    topic.run(job, [make_topic_record(2, make_event(2, T0 + 2 * HOUR))])

    assert get_sequence_numbers(published) == [1, 2]
    assert values(job.rejected.read(), "topic_offset", "reason") == [(1, "null_key")]
    assert job.debug.read().count() == 2


def test_timers_and_ttl_evict_state(spark, topic, published):
    job = TopicSessionsJob(spark, published, topic.output)
    now = T0 + 3 * HOUR
    events = [
        make_event(0, now, "CIN", "idle", arrived_ms=T0),
        make_event(1, now, "CLICK", "expired"),
        make_event(2, now, "CIN", "checked in"),
        make_event(3, now + 30 * MINUTE + 5_001, uid="latest"),
        make_event(4, T0, uid="behind the watermark", arrived_ms=now + HOUR),
    ]
    topic.run(job, [make_topic_record(row["event_id"], row) for row in events])
    retained_state = job.state_tables(topic.once)["sessions"].read()
    assert values(retained_state, "uid") == [
        "behind the watermark",
        "checked in",
        "latest",
    ]


def test_wall_clock_ttl_uses_processing_time(spark, topic, published):
    job = TopicSessionsJob(spark, published, topic.output, clock="wall", lifetime_ms=1)
    late_event = make_event(1, T0, arrived_ms=T0 + 9 * HOUR)
    topic.run(
        job, [make_topic_record(0, make_event(0, T0)), make_topic_record(1, late_event)]
    )
    topic.run(job, [make_topic_record(2, late_event)])
    assert get_sequence_numbers(published) == [1, 2, 1]


def test_heartbeats_evict_state_while_topic_is_idle(spark, topic, published):
    job = TopicSessionsJob(spark, published, topic.output, clock="wall", lifetime_ms=1)
    state = job.state_tables(topic.once)["sessions"]
    topic.deliver([make_topic_record(0, make_event(0, T0))])
    source = FolderTopic(spark, str(topic.inbox))
    checkpoint_config = CheckpointConfig(topic.once.folder, 100)
    run_until(
        job.serve(source, "earliest", checkpoint_config, 2),
        lambda: state.versions.batch_ids()[1:],
    )
    assert get_sequence_numbers(published) == [1]
    assert state.read().isEmpty() and job.rejected.read().isEmpty()


def test_state_ttl_does_not_expire_during_short_service_run(spark, hostile_tables):
    sql_without_ttl = TOPIC_SESSION_STREAM.replace(WHEN_TTL_EXPIRED, "")
    result = broker_session_service(spark, hostile_tables)
    assert_matches_sql(result, sql_without_ttl, hostile_tables)


def test_default_checkpoint_interval_is_thirty_seconds(spark, topic, published):
    job = TopicSessionsJob(spark, published, topic.output)
    query = job.start(topic.stream(), CheckpointConfig(topic.once.folder))
    try:
        assert query._jsq.streamingQuery().trigger().intervalMs() == 30_000
    finally:
        query.stop()
