"""Tests for streaming jobs that buffer for late events, correct past sessions, or deduplicate."""

import random
import re

import pytest

from gapwise import SessionRule, usable
from gapwise.storage.outputs import read_folders
from gapwise.streaming import expected_sql, session_table
from gapwise.streaming.closed import ClosedSessionsJob
from gapwise.streaming.dedup import DeduplicationJob
from gapwise.streaming.ordered import OrderedSessionsJob
from gapwise.streaming.session_table import SessionTable
from tests import brute_force, made_up
from tests.brute_force import SUMMARY_COLUMNS
from tests.compare import assert_matches_sql, values
from tests.feeding import StreamHarness, split_into_batches
from tests.made_up import DAY, HOUR, MINUTE, T0, make_event, frame


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_ordered_sessions_reorder_events_and_route_late_ones_to_side_output(
    spark, feed
):
    job = OrderedSessionsJob(spark, feed.output)
    feed.run(job, [make_event(1, T0), make_event(2, T0 + 10_000)])
    assert values(job.enriched.read(), "event_id") == [1]

    arrived_ms = T0 + 11_000
    feed.run(
        job,
        [
            make_event(3, T0 + 5_000, arrived_ms=arrived_ms),
            make_event(4, T0 + 4_999, arrived_ms=arrived_ms),
        ],
    )
    for _ in range(2):
        job.drain(feed.once)
    assert values(job.enriched.read(), "event_id", "seq_in_session") == [
        (1, 1),
        (2, 3),
        (3, 2),
    ]
    assert values(job.late.read(), "event_id") == [4]
    with pytest.raises(RuntimeError, match="drained"):
        feed.run(job)


def test_ordered_session_state_is_retained_until_watermark_passes_expiry(spark, feed):
    job = OrderedSessionsJob(spark, feed.output)
    expiry = T0 + 30 * MINUTE
    feed.run(
        job,
        [
            make_event(1, T0 - 1, uid="over"),
            make_event(2, T0),
            make_event(3, expiry + 5_000, uid="new"),
        ],
    )
    assert values(job.state_tables(feed.once)["sessions"].read(), "uid") == ["u"]


def test_session_closes_as_soon_as_watermark_passes_expiry(spark, feed):
    job = ClosedSessionsJob(spark, feed.output)
    expiry = T0 + 3 * HOUR
    feed.run(job, [make_event(1, T0, "CIN"), make_event(2, expiry + DAY, uid="other")])
    assert job.closed.read().isEmpty()

    late_event = make_event(3, expiry, "COUT", arrived_ms=expiry + DAY + 1)
    feed.run(job, [late_event, make_event(4, expiry + DAY + 1, uid="other")])
    assert values(job.closed.read()) == [("u", f"u_{T0}", T0, T0, expiry, 1, True)]
    assert job.rows_left_out() == 1
    assert values(job.state_tables(feed.once)["pending"].read(), "uid") == ["other"]

    out_of_order_event = make_event(5, T0)
    feed.run(job, [out_of_order_event])
    assert (job.closed.read().count(), job.rows_left_out()) == (1, 2)


def test_closed_sessions_do_not_depend_on_batch_boundaries(spark, feed, tmp_path):
    job = ClosedSessionsJob(spark, feed.output)
    rows = made_up.events(800, seed=5)
    for batch in split_into_batches(rows, 150, 330, 600):
        feed.run(job, batch)
    tables_dir = made_up.write_tables(tmp_path / "tables", {"app_events": rows})
    assert_matches_sql(
        job.closed.read(), expected_sql.CLOSED_SESSIONS_STREAM, tables_dir
    )


def test_late_events_merge_split_and_rekey_sessions_in_table(spark, feed):
    job = SessionTable(spark, feed.output)
    processed_events = []
    initial_batch = [
        make_event(1, T0),
        make_event(2, T0 + 2 * HOUR),
        make_event(3, T0, uid="quiet"),
        make_event(4, T0 + DAY),
    ]
    merge_batch = [make_event(5, T0 + MINUTE, "CIN")]
    split_and_rekey_batch = [
        make_event(6, T0 + 2 * MINUTE, "COUT"),
        make_event(7, T0 - MINUTE),
    ]
    for batch in (initial_batch, merge_batch, split_and_rekey_batch):
        feed.run(job, batch)
        processed_events += batch
        assert values(job.read(), *SUMMARY_COLUMNS) == brute_force.summarize_sessions(
            brute_force.sessions(processed_events)
        )

    before_replay = values(job.read())
    feed.lose_commit(2)
    feed.run(job)
    assert values(job.read()) == before_replay


@pytest.mark.parametrize("rule", [SessionRule(), SessionRule(7, 2_000)])
def test_session_table_is_independent_of_arrival_order(spark, tmp_path, rule):
    rows = made_up.events(900, seed=6)
    job = SessionTable(spark, str(tmp_path), rule)
    random.Random(0).shuffle(rows)
    for batch_id, batch in enumerate(split_into_batches(rows, 700, 700, 703, 708)):
        job.apply(usable(frame(spark, batch)), batch_id)
    expected = brute_force.summarize_sessions(
        brute_force.sessions(rows, rule=rule), rule
    )
    assert values(job.read(), *SUMMARY_COLUMNS) == expected


def test_batch_reads_and_writes_only_affected_day_partitions(
    spark, tmp_path, monkeypatch
):
    midnight = T0 // DAY * DAY
    job = SessionTable(spark, str(tmp_path))
    read_paths = []
    rows = [
        make_event(n, midnight + n * HOUR, "CLICK" if n else "CIN")
        for n in range(30 * 24)
    ]
    job.apply(frame(spark, rows), 0)

    def read_folders_spy(spark_session, schema, folders):
        read_paths.extend(folder.path for folder in folders)
        return read_folders(spark_session, schema, folders)

    def parse_day_offsets(paths):
        return {
            int(re.search(r"day=(-?\d+)", str(path))[1]) - T0 // DAY for path in paths
        }

    def apply_and_track_partitions(batch_id, ts, event_type="CLICK"):
        read_paths.clear()
        rows.append(make_event(-batch_id, ts, event_type))
        job.apply(frame(spark, rows[-1:]), batch_id)
        return parse_day_offsets(read_paths), parse_day_offsets(
            tmp_path.glob(f"day=*/batch={batch_id}")
        )

    monkeypatch.setattr(session_table, "read_folders", read_folders_spy)
    assert apply_and_track_partitions(1, midnight + 30 * DAY + HOUR) == ({29}, {29, 30})
    assert values(job.read(), "events") == [30 * 24 + 1]
    assert apply_and_track_partitions(2, 0) == (set(), {-(T0 // DAY)})
    assert (
        apply_and_track_partitions(3, midnight + 28 * DAY + 9 * HOUR + 1, "COUT")
        == ({28, 29, 30},) * 2
    )
    assert values(job.read(), *SUMMARY_COLUMNS) == brute_force.summarize_sessions(
        brute_force.sessions(rows)
    )


def test_drops_duplicates_within_three_hours_of_last_occurrence(spark, feed):
    def make_duplicate(event_id, arrival_offset_ms, **overrides):
        return make_event(
            event_id, 5, arrived_ms=T0 + arrival_offset_ms, uuid=None, **overrides
        )

    job = DeduplicationJob(spark, feed.output)
    feed.run(
        job,
        [
            make_duplicate(2, 0),
            make_duplicate(1, 0),
            make_duplicate(1, 0),
            make_duplicate(3, 1, ip="192.0.2.9"),
        ],
    )
    assert values(job.kept.read(), "event_id") == [1, 3]

    feed.lose_commit(0)
    feed.run(
        job,
        [
            make_duplicate(4, 2 * HOUR),
            make_duplicate(5, 5 * HOUR - 1),
            make_duplicate(6, 8 * HOUR - 1),
        ],
    )
    feed.run(job, [make_duplicate(7, 8 * HOUR)])
    assert values(job.kept.read(), "event_id") == [1, 3, 6]
    assert values(job.seen.read(), "ip") == ["192.0.2.1"] * 2


def test_deduplicates_hot_key_to_single_event(spark, feed, sliced):
    duplicates = [
        make_event(i, T0, uuid=None, arrived_ms=T0 + i * HOUR) for i in range(300)
    ]
    job = DeduplicationJob(spark, feed.output)
    feed.run(job, [*duplicates, *[duplicates[0]] * 300])
    assert values(job.kept.read(), "event_id") == [0]
