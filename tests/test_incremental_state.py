"""Tests for correct results and timely state eviction when small batches update a large state."""

from pathlib import Path

import pytest

from gapwise.functions.records import from_records
from gapwise.operators.skew import split_by_keys
from gapwise.schemas import TOPIC_RECORDS_SCHEMA
from gapwise.sources import files
from gapwise.storage.outputs import BatchSink
from gapwise.streaming import expected_sql
from gapwise.streaming.closed import ClosedSessionsJob
from gapwise.streaming.dedup import DeduplicationJob
from gapwise.streaming.live import (
    PUBLISHED_RECORDS_SCHEMA,
    EventSessionsJob,
    TopicSessionsJob,
)
from gapwise.streaming.ordered import OrderedSessionsJob
from gapwise.streaming.replay import replay
from tests import made_up
from tests.compare import assert_matches_sql, get_physical_plan, values
from tests.feeding import StreamHarness, split_into_batches
from tests.made_up import DAY, HOUR, T0, make_event, frame, make_topic_record

INACTIVE_USER_EVENTS = [
    make_event(-n, T0 - HOUR, "CIN", f"crowd {n}") for n in range(400, 0, -1)
]
EVENTS = INACTIVE_USER_EVENTS + made_up.events(260, seed=9)
BATCH_BOUNDARIES = (403, 450, 520, 600)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    records = [make_topic_record(offset, row) for offset, row in enumerate(EVENTS)]
    tables_dir = tmp_path_factory.mktemp("trickle")
    return made_up.write_tables(tables_dir, {"app_events": EVENTS, "raw_log": records})


def assert_inactive_users_evicted(state_table):
    assert not [
        uid for uid in values(state_table.read(), "uid") if uid.startswith("crowd")
    ]


def test_topic_sessions(spark, tmp_path, tables):
    feed = StreamHarness(spark, tmp_path, TOPIC_RECORDS_SCHEMA)
    published = BatchSink(spark, f"{feed.output}/records", PUBLISHED_RECORDS_SCHEMA)
    job = TopicSessionsJob(spark, published, feed.output)
    feed.run_live(
        job,
        split_into_batches(
            [make_topic_record(*pair) for pair in enumerate(EVENTS)], *BATCH_BOUNDARIES
        ),
    )
    result = from_records(published.read(), "topic_partition", "topic_offset")
    assert_matches_sql(result, expected_sql.TOPIC_SESSION_STREAM, tables)
    assert_inactive_users_evicted(job.state_tables(feed.once)["sessions"])


def test_ordered_sessions(spark, feed, tables):
    job = OrderedSessionsJob(spark, feed.output)
    feed.run_live(job, split_into_batches(EVENTS, *BATCH_BOUNDARIES))
    job.drain(feed.once)
    assert_matches_sql(job.enriched.read(), expected_sql.SESSION_ORDERED_STREAM, tables)
    assert_inactive_users_evicted(job.state_tables(feed.once)["sessions"])


def test_closed_sessions(spark, feed, tables):
    job = ClosedSessionsJob(spark, feed.output)
    feed.run_live(job, split_into_batches(EVENTS, *BATCH_BOUNDARIES))
    assert_matches_sql(job.closed.read(), expected_sql.CLOSED_SESSIONS_STREAM, tables)
    assert_inactive_users_evicted(job.state_tables(feed.once)["pending"])


def test_deduplication(spark, feed, tables):
    job = DeduplicationJob(spark, feed.output)
    feed.run_live(job, split_into_batches(EVENTS, *BATCH_BOUNDARIES))
    deduplicated = job.kept.read().select("event_id")
    assert_matches_sql(
        deduplicated,
        f"SELECT event_id FROM ({expected_sql.EVENT_DEDUP_STREAM})",
        tables,
    )
    assert_inactive_users_evicted(job.seen)


def test_idle_sessions_close_when_other_users_advance_watermark(spark, feed):
    job = ClosedSessionsJob(spark, feed.output)
    feed.run_live(job, [INACTIVE_USER_EVENTS, [make_event(1, T0 + 2 * DAY)]])
    assert job.closed.read().count() == len(INACTIVE_USER_EVENTS)


def test_split_by_keys_does_not_shuffle_state(spark, capsys):
    matched, unmatched = split_by_keys(
        spark.range(1_000), spark.range(5, 8).union(spark.range(7, 9))
    )
    assert (values(matched, "id"), unmatched.count()) == ([5, 6, 7, 8], 996)
    for df in split_by_keys(spark.range(1_000), spark.range(5)):
        operators = get_physical_plan(df, capsys)[0]
        assert "BroadcastHashJoin" in operators and operators.count("Exchange") == 1


@pytest.mark.parametrize("traffic", [1, 20])
def test_late_event_handling_is_independent_of_unrelated_traffic_volume(
    spark, tmp_path, traffic
):
    check_ins = [make_event(n, T0, "CIN", f"u{n}") for n in range(10)]
    unrelated_events = [
        make_event(100 + n, T0 + 4 * HOUR + n, uid="other") for n in range(traffic)
    ]
    late_events = [make_event(200, T0, "CIN", "u7", arrived_ms=T0 + HOUR)]
    feeds = [StreamHarness(spark, tmp_path / name) for name in ("sessions", "copies")]
    sessions_job = EventSessionsJob(spark, feeds[0].output)
    dedup_job = DeduplicationJob(spark, feeds[1].output)
    for harness, job in zip(feeds, (sessions_job, dedup_job)):
        harness.run_live(job, [check_ins, unrelated_events, late_events])
    assert values(
        sessions_job.enriched.read().where("event_id = 200"), "seq_in_session"
    ) == [1]
    assert 200 in values(dedup_job.kept.read(), "event_id")


def test_only_two_state_versions_are_retained_after_ten_runs(spark, tmp_path):
    job = EventSessionsJob(spark, str(tmp_path))
    checkpoint_config = replay(
        frame(spark, made_up.events(200)), "arrived_at", job.start, 10
    )
    retained_versions = sorted(
        path.name for path in Path(checkpoint_config.folder).glob("*/**/batch=*")
    )
    assert retained_versions == ["batch=8", "batch=8", "batch=9", "batch=9"]


def test_backlog_is_processed_in_bounded_batches(spark, feed, monkeypatch):
    monkeypatch.setattr(files, "BATCH_BYTES_PER_PARTITION", 1)
    for event_id in range(3):
        feed.deliver([make_event(event_id, T0)])
    job = EventSessionsJob(spark, feed.output)
    feed.run(job)
    assert job.enriched.batch_ids() == [0, 1, 2]
    assert values(job.enriched.read(), "seq_in_session") == [1, 2, 3]
