"""Tests for batch job outputs and idempotent reruns."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

from gapwise import sessionize
from gapwise.jobs import expected_sql
from gapwise.jobs.backfill import backfill
from gapwise.jobs.daily import DailySessions
from gapwise.jobs.devices import INVALID_LINES_SCHEMA, sessionize_lines
from gapwise.jobs.handover import resume_sessions, save_open_sessions
from gapwise.schemas import (
    DEVICE_LINES_SCHEMA,
    REJECTED_RECORDS_SCHEMA,
    TEXT_LINES_SCHEMA,
    TOPIC_RECORDS_SCHEMA,
)
from gapwise.sources.files import read_lines
from gapwise.spark import default_settings
from gapwise.storage.folders import get_shared_folder
from gapwise.storage.outputs import VersionedOutput
from tests import brute_force, made_up
from tests.brute_force import BY_ARRIVAL, ENRICHED_COLUMNS
from tests.compare import assert_matches_sql, values
from tests.made_up import DAY, HOUR, T0, make_event, frame, make_topic_record


def test_backfill_partitions_by_date_and_rerun_replaces_output(spark, tmp_path):
    timestamps = [T0 - 1, T0, -1, T0 * 1_000, 2**62, None]
    records = [
        make_topic_record(n, make_event(n, ts, arrived_ms=T0))
        for n, ts in enumerate(timestamps)
    ]
    enriched = backfill(frame(spark, records, TOPIC_RECORDS_SCHEMA), str(tmp_path))
    event_date = enriched.event_date.cast("string")
    assert values(enriched, "topic_offset", "seq_in_session", event_date) == [
        (0, 1, "2025-03-04"),
        (1, 2, "2025-03-05"),
        (2, 1, "1970-01-01"),
        (3, 1, "+57143-04-12"),
        (4, 1, None),
    ]
    assert (tmp_path / "version-1/enriched/event_date=2025-03-05").is_dir()
    rejected = VersionedOutput(spark, str(tmp_path)).read(
        "rejected", REJECTED_RECORDS_SCHEMA
    )
    assert values(rejected, "topic_offset", "null_fields") == [(5, "ts")]

    rerun_result = backfill(
        frame(spark, records[:1], TOPIC_RECORDS_SCHEMA), str(tmp_path)
    )
    assert values(rerun_result, "topic_offset") == [0]
    assert not list(Path(get_shared_folder(spark)).glob("decoded-*"))


def test_file_count_per_date_is_independent_of_shuffle_partitions(
    spark, tmp_path, sliced
):
    rows = [make_event(n, T0 + n % 2 * DAY, uid=f"u{n}") for n in range(200)]
    records = frame(
        spark,
        [make_topic_record(*pair) for pair in enumerate(rows)],
        TOPIC_RECORDS_SCHEMA,
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        backfill(records, str(tmp_path / "backfill"))
        daily_job = DailySessions(spark, str(tmp_path / "daily"))
        daily_job.run(frame(spark, rows), date(2025, 3, 5), date(2025, 3, 6))
    assert [
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in tmp_path.rglob("*_date=*")
    ] == [1] * 6


def test_daily_job_carries_idle_accounts_forward_without_sessionizing(
    spark, tmp_path, monkeypatch
):
    events = frame(
        spark,
        [make_event(1, T0), make_event(2, T0, uid="idle"), make_event(3, T0 + DAY)],
    )
    job = DailySessions(spark, str(tmp_path))
    spy = Mock(wraps=sessionize)
    monkeypatch.setattr("gapwise.jobs.daily.sessionize", spy)
    for day in (5, 6):
        job.run(events, date(2025, 3, day))
    assert values(spy.call_args.kwargs["saved"], "uid") == ["u"]
    assert values(job.state_before(date(2025, 3, 7)), "uid") == ["idle", "u"]


def test_device_job_writes_enriched_lines_and_reports_malformed_input(spark, tmp_path):
    template = '{"ip":"192.0.2.1","uuid":"u1","ts":%d,"ctype":"PC","log_name":"%s"}'
    # The second line is intentionally truncated.
    lines = [
        template % (1_000, "CIN"),
        '{"ip":',
        template % (61_000, "CLICK"),
        template % (900, "COUT"),
    ]
    sessionize_lines(
        frame(spark, list(enumerate(lines)), DEVICE_LINES_SCHEMA), str(tmp_path)
    )
    output = VersionedOutput(spark, str(tmp_path))
    assert values(output.read("printed", TEXT_LINES_SCHEMA, "text"), "value") == [
        "EnrichedEvent{session=192.0.2.1_1000, seq=1, start=1000, last=1000}",
        "EnrichedEvent{session=192.0.2.1_1000, seq=2, start=1000, last=61000}",
        "EnrichedEvent{session=192.0.2.1_1000, seq=3, start=1000, last=900}",
    ]
    assert values(output.read("unreadable", INVALID_LINES_SCHEMA)) == [
        (1, 'Invalid JSON: {"ip":')
    ]


def test_text_lines_are_numbered_across_splits_and_files(spark, tmp_path, sliced):
    lines = [f"line {n}" for n in range(600)]
    (tmp_path / "a.log").write_text("\n".join(lines[:100]))
    (tmp_path / "b.log").write_text("\n".join(lines[100:]))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert values(read_lines(spark, str(tmp_path))) == list(enumerate(lines, 1))


def test_open_sessions_resume_from_snapshot(spark, tmp_path):
    earlier_events = [
        make_event(1, T0, "CIN"),
        make_event(2, T0, uid="expired"),
        make_event(3, T0 + HOUR, uid=None),
    ]
    snapshot = save_open_sessions(frame(spark, earlier_events), str(tmp_path))
    assert values(snapshot) == [("u", f"u_{T0}", T0, T0, T0 + 3 * HOUR, 1, True)]
    resumed = resume_sessions(frame(spark, [make_event(4, T0 + 2 * HOUR)]), snapshot)
    assert values(resumed, *ENRICHED_COLUMNS, "resumed") == [
        (4, f"u_{T0}", T0 + 5 * HOUR, 2, True)
    ]


def test_daily_runs_date_ranges_and_reruns_match_single_full_run(spark, tmp_path):
    returning_user_events = [
        make_event(-2, T0, uid="away"),
        make_event(-1, T0, uid="away", arrived_ms=T0 + 3 * DAY),
    ]
    rows = [
        r
        for r in made_up.events(500)
        if T0 <= made_up.to_epoch_ms(r["arrived_at"]) < T0 + 4 * DAY
    ]
    rows += returning_user_events
    events = frame(spark, rows)
    job = DailySessions(spark, str(tmp_path / "daily"))
    job.run(events, date(2025, 3, 5))
    job.run(events, date(2025, 3, 6), date(2025, 3, 8))
    job.run(events, date(2025, 3, 7))
    job.run(events, date(2025, 3, 8))

    tables = made_up.write_tables(tmp_path / "tables", {"app_events": rows})
    assert_matches_sql(job.report(), expected_sql.SESSION_DAILY_INCREMENT, tables)
    expected = brute_force.enriched(brute_force.sessions(rows, BY_ARRIVAL))
    assert values(job.enriched_events(), *ENRICHED_COLUMNS) == expected
