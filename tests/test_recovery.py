"""Tests for repairing quarantined records and reconciling the input and output topics.

The malformed payloads here are synthetic test data.
"""

from gapwise.functions.records import to_records
from gapwise.jobs.backfill import BACKFILLED_EVENTS_SCHEMA, QUARANTINE_SCHEMA, backfill
from gapwise.jobs.reconciliation import reconcile
from gapwise.jobs.recovery import replay_quarantine
from gapwise.operators.decode import decode_with_repairs
from gapwise.plans.enrichment import enrich
from gapwise.schemas import TOPIC_RECORDS_SCHEMA
from gapwise.storage.outputs import VersionedOutput
from tests.compare import values
from tests.made_up import (
    HOUR,
    MINUTE,
    T0,
    make_event,
    frame,
    from_epoch_ms,
    payload,
    make_topic_record,
)


def make_topic_df(spark, payloads):
    rows = [
        (0, offset, from_epoch_ms(T0), text) for offset, text in enumerate(payloads)
    ]
    return frame(spark, rows, TOPIC_RECORDS_SCHEMA)


def test_decoder_applies_only_supported_repairs(spark):
    repairable = {
        ' [ {"UID":"a","Ts":"17"} ] ': (17, "a"),
        '{"uid":{},"Uid":1.50,"ts":"soon"} more': (T0, "1.50"),
        '{"ts":5,"TS":null,"uıd":"a"}': (T0, None),
        '{"ts":[1],"uid":""}': (T0, ""),
        '{"ts":1e30}': (T0, None),
    }
    unrepairable = [
        None,
        "",
        "null",
        "[]",
        "[1]",
        "[null]",
        "[{},{}]",
        "[{},1]",
        "[[{}]]",
        '["{}"]',
    ]
    unrepairable += [
        '{"ts":01}',
        '{"uid":"a","UID":[]}',
        '{"uid":"a","ip":',
        '[{"uid":"a"}',
    ]
    decoded = decode_with_repairs(
        make_topic_df(spark, [*repairable, *unrepairable])
    ).where("readable")
    expected = [(offset, *fields) for offset, fields in enumerate(repairable.values())]
    assert values(decoded, "topic_offset", "ts", "uid") == expected


def test_quarantine_replay_upserts_rows_idempotently(spark, tmp_path):
    timestamps = (T0 - MINUTE, T0 + HOUR, T0 + 9 * HOUR)
    valid_payloads = [payload(make_event(0, ts, uid="a_1")) for ts in timestamps] + [
        payload(make_event(0, T0))
    ]
    repairable_check_in = (
        f"[{payload(make_event(0, None, 'CIN', 'a_1', arrived_ms=0))}]"
    )
    backfill(
        make_topic_df(spark, [*valid_payloads, repairable_check_in, "cut {"]),
        str(tmp_path),
    )
    assert values(replay_quarantine(spark, str(tmp_path))) == [
        (0, 1, False, "a_1", T0 + HOUR, f"a_1_{T0 - MINUTE}", T0 + 4 * HOUR, 3),
        (0, 4, True, "a_1", T0, f"a_1_{T0 - MINUTE}", T0 + 3 * HOUR, 2),
    ]
    output = VersionedOutput(spark, str(tmp_path))
    enriched = output.read("enriched", BACKFILLED_EVENTS_SCHEMA)
    assert [seq for _, seq in values(enriched, "topic_offset", "seq_in_session")] == [
        1,
        3,
        1,
        1,
        2,
    ]

    assert replay_quarantine(spark, str(tmp_path)).isEmpty()
    assert values(output.read("enriched", BACKFILLED_EVENTS_SCHEMA)) == values(enriched)
    assert values(output.read("rejected", QUARANTINE_SCHEMA), "payload") == ["cut {"]


def test_reconcile_reports_lost_and_duplicated_events_but_not_resends(spark, tmp_path):
    resent, lost, duplicated = (
        make_event(n, T0 + n, uid=uid) for n, uid in enumerate(["a_b", "", "a_b"])
    )
    received = [resent, resent, lost, duplicated, make_event(3, T0, ip=None)]
    published = to_records(
        enrich(frame(spark, [resent, resent, duplicated, duplicated]))
    )
    records = frame(
        spark,
        [make_topic_record(*pair) for pair in enumerate(received)],
        TOPIC_RECORDS_SCHEMA,
    )
    report = reconcile(records, published, str(tmp_path))
    assert values(report.drop("ip", "log_name")) == [
        ("", T0 + 1, 1, 0, "lost"),
        ("a_b", T0 + 2, 1, 2, "doubled"),
    ]
