"""Tests for the session release log, partition merging and publish latency."""

import time
from itertools import accumulate

from gapwise.operators.sessionize import SessionizationResult
from gapwise.schemas import TOPIC_RECORDS_SCHEMA
from gapwise.sources.clock import with_heartbeats
from gapwise.streaming.checkpointing import CheckpointConfig
from gapwise.streaming.expected_sql import TOPIC_SESSION_STREAM
from gapwise.streaming.live import session_publish_latency
from gapwise.streaming.merge import PartitionMergeJob, partition_merge_stream
from gapwise.streaming.releases import SessionReleasesJob, session_release_stream
from tests import brute_force, made_up
from tests.compare import connect_duckdb, values
from tests.feeding import StreamHarness, run_until
from tests.made_up import (
    HOUR,
    T0,
    make_event,
    from_epoch_ms,
    to_epoch_ms,
    make_topic_record,
)


def simulate_releases(rows):
    open_sessions, releases, max_event_time = {}, [], float("-inf")

    def release(uid, reason, clock_ms):
        session = open_sessions.pop(uid)
        releases.append(
            (
                session[0]["event_id"],
                uid,
                session[0]["ts"],
                len(session),
                reason,
                clock_ms,
            )
        )

    def evict_expired(clock_ms):
        for uid, session in list(open_sessions.items()):
            if (
                ttl_expiry_ms := to_epoch_ms(session[-1]["arrived_at"]) + 3 * HOUR
            ) <= clock_ms:
                release(uid, "ttl", ttl_expiry_ms)

    for row in sorted(rows, key=lambda row: (row["arrived_at"], row["event_id"])):
        evict_expired(clock_ms := to_epoch_ms(row["arrived_at"]))
        if brute_force.is_usable(row):
            if row["uid"] in open_sessions and row["ts"] > brute_force.compute_expiry(
                open_sessions[row["uid"]]
            ):
                release(row["uid"], "gap", clock_ms)
            open_sessions.setdefault(row["uid"], []).append(row)
        if (
            event_time := clock_ms if row["ts"] is None else row["ts"]
        ) > max_event_time:
            max_event_time = event_time
            for uid in [
                uid
                for uid in open_sessions
                if max_event_time
                > brute_force.compute_expiry(open_sessions[uid]) + 5_000
            ]:
                release(uid, "timer", clock_ms)
    evict_expired(float("inf"))
    return sorted(releases)


def test_releases_match_simulation(spark, log, request):
    if "hostile" in log.folder:
        request.getfixturevalue("sliced")
    expected = simulate_releases(log.events)
    assert {row[4] for row in expected} == {"ttl", "gap", "timer"}
    assert values(session_release_stream(spark, log.folder)) == expected


def test_only_session_boundary_events_are_aggregated(spark, tmp_path, monkeypatch):
    rows = [
        make_event(n, T0 + n // 50 * HOUR + n, arrived_ms=T0 + n) for n in range(100)
    ]
    original_states = SessionizationResult.states
    aggregated_row_counts = []

    def spy(sessions, *args, **kwargs):
        aggregated_row_counts.append(sessions.frame.count())
        return original_states(sessions, *args, **kwargs)

    monkeypatch.setattr(SessionizationResult, "states", spy)
    feed = StreamHarness(spark, tmp_path)
    feed.deliver(rows)
    job = SessionReleasesJob(spark, feed.output)
    job.start(feed.stream(), feed.once).awaitTermination()
    assert values(job.released.read()) == [(0, "u", T0, 50, "gap", T0 + 50)]
    assert aggregated_row_counts == [4]


def get_completed_batch_ids(job, feed):
    return [
        batch_id
        for batch_id in job.released.batch_ids()
        if batch_id < job.batches_done(feed.once)
    ]


def test_wall_clock_ttl_evicts_state_while_stream_is_idle(spark, tmp_path):
    feed = StreamHarness(spark, tmp_path)
    arrived_ms = int(time.time()) * 1_000 - 3 * HOUR + 2_000
    feed.deliver([make_event(1, T0, arrived_ms=arrived_ms)])
    job = SessionReleasesJob(spark, feed.output)
    query = job.start(
        with_heartbeats(feed.stream(), 1), CheckpointConfig(feed.once.folder, 500)
    )
    run_until(
        query, lambda: job.released.read(get_completed_batch_ids(job, feed)).count()
    )
    assert values(job.released.read()) == [
        (1, "u", T0, 1, "ttl", arrived_ms + 3 * HOUR)
    ]
    assert job.state_tables(feed.once)["sessions"].read().isEmpty()


def test_merged_partitions_match_simulation(spark, tmp_path, whole_and_sliced):
    rows = made_up.events(600, seed=3)
    merge_entries = []
    for partition in range(3):
        per_partition = [
            dict(row) for row in rows[partition::3][: 200 - 60 * partition]
        ]
        for row in per_partition[5::7]:
            row["arrived_at"] = from_epoch_ms(to_epoch_ms(row["arrived_at"]) - 2 * HOUR)
        running_max_arrivals = accumulate(
            (row["arrived_at"] for row in per_partition), max
        )
        merge_entries += [
            (merge_time, partition, n, row)
            for n, (merge_time, row) in enumerate(
                zip(running_max_arrivals, per_partition)
            )
        ]

    records = []
    expected = []
    watermarks = [None] * 3
    counts = [0] * 3
    for _, partition, offset, row in sorted(merge_entries):
        records.append(make_topic_record(offset, row, partition))
        if offset % 11 == 0:
            records[-1]["payload"] = "cut off on purpose {"
            continue
        time_ms = to_epoch_ms(row["arrived_at"]) if row["ts"] is None else row["ts"]
        per_partition, job_watermark = watermarks[partition], (
            None if None in watermarks else min(watermarks)
        )
        counts[partition] += 1
        is_late = job_watermark is not None and time_ms <= job_watermark
        expected.append(
            (
                partition,
                offset,
                counts[partition],
                time_ms,
                per_partition,
                job_watermark,
                is_late,
            )
        )
        watermarks[partition] = (
            time_ms - 5_001
            if per_partition is None
            else max(per_partition, time_ms - 5_001)
        )
    tables = made_up.write_tables(tmp_path, {"raw_log": records[::-1]})
    assert values(partition_merge_stream(spark, tables)) == sorted(expected)


def test_idle_partition_blocks_watermark_progress(spark, tmp_path):
    feed = StreamHarness(spark, tmp_path, TOPIC_RECORDS_SCHEMA)
    job = PartitionMergeJob(spark, feed.output, partitions=2)
    empty_record = {**make_topic_record(0, make_event(0, T0), 1), "payload": ""}
    feed.run(
        job,
        [
            empty_record,
            make_topic_record(0, make_event(0, T0)),
            make_topic_record(1, make_event(1, 0, arrived_ms=T0)),
        ],
    )
    assert (
        values(job.merged.read(), "job_watermark_ms", "is_late") == [(None, False)] * 2
    )
    assert values(job.unreadable.read(), "topic_partition") == [1]


def test_all_events_are_published_without_waiting_for_trigger_interval(
    spark, hostile_tables
):
    latencies = session_publish_latency(spark, hostile_tables).collect()
    with connect_duckdb(hostile_tables) as conn:
        assert sum(row.events for row in latencies) == len(
            conn.sql(TOPIC_SESSION_STREAM).fetchall()
        )
    assert all(
        0 < row.delay_ms == row.published_ms - row.read_ms < 30_000 for row in latencies
    )
