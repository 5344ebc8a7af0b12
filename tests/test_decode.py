"""Check which payloads can be decoded and which field values are parsed from them.

The malformed and edge-case payloads here are synthetic test data.
"""

import pytest

from gapwise import decode_events
from gapwise.operators.decode import get_rejected_records
from gapwise.plans.ingest import profile_fields
from gapwise.schemas import TOPIC_RECORDS_SCHEMA
from tests.compare import get_physical_plan, values
from tests.made_up import T0, frame, from_epoch_ms

# Maps each payload to its expected (ts, uid).
READABLE_PAYLOADS = {
    "{}": (None, None),
    ' \n{ "uid" : "a" ,\t"ts" : 17 } ': (17, "a"),
    '{"ts":"17"}': (17, None),
    '{"ts":"-17"}': (-17, None),
    '{"ts":""}': (None, None),
    '{"ts":null,"uid":null}': (None, None),
    '{"ts":1.9}': (1, None),
    '{"ts":-1.9}': (-1, None),
    '{"ts":-0.5}': (0, None),
    '{"ts":1.741e12}': (1_741_000_000_000, None),
    '{"ts":1e-400}': (0, None),
    '{"ts":1.9999999999999999999999e0}': (1, None),
    '{"ts":-0.99999999999999999999999e0}': (0, None),
    '{"ts":-0.0012399999999999999999999E+5}': (-123, None),
    '{"ts":12345e-2}': (123, None),
    '{"ts":1741000000000.99999999}': (1_741_000_000_000, None),
    '{"ts":9223372036854775807}': (2**63 - 1, None),
    '{"ts":-9223372036854775808}': (-(2**63), None),
    '{"uid":21}': (None, "21"),
    '{"uid":1.50}': (None, "1.50"),
    '{"uid":1e3}': (None, "1e3"),
    '{"uid":123456789012345678901234}': (None, "123456789012345678901234"),
    '{"uid":true}': (None, "true"),
    '{"uid":false,"ts":1.5}': (1, "false"),
    '{"uid":" a "}': (None, " a "),
    '{"uid":"null"}': (None, "null"),
    r'{"uid":"\ud55c\"\\\n\ud83d\ude00"}': (None, '한"\\\n😀'),
    r'{"\u0075id":"escaped name","ts":2.5}': (2, "escaped name"),
    r'{"uid":"{\"looks\":\"nested\"}"}': (None, '{"looks":"nested"}'),
    '{"uid":"[1]"}': (None, "[1]"),
    '{"UID":"a","Ts":"x"}': (None, None),
    '{"uid":"a","uid":"b"}': (None, "b"),
    '{"uid":"a","uid":null}': (None, None),
    '{"uid":{},"ts":"soon","uid":"b","ts":3}': (3, "b"),
    '{"other":{"uid":["x"],"ts":"y"},"uid":"a"}': (None, "a"),
    '{"_corrupt_record":"x","uid":"a"}': (None, "a"),
    '{"uid":"a"} and then "some': (None, "a"),
    '{"ts":1.5}{"ts":2}': (1, None),
    '{"pad":"' + r"x\"" * 20_000 + '","ts":4.5}': (4, None),
}

UNREADABLE_PAYLOADS = [
    None,
    "",
    "  ",
    "null",
    "17",
    '"text"',
    "plain text",
    "[]",
    '[{"uid":"a"}]',
    '{"uid":"a"',
    '{"uid":"a",}',
    "{'uid':'a'}",
    '{uid:"a"}',
    '{"uid":"a\nb"}',
    '{"uid":"a","other":[1,}',
    '{"uid":{"a":1}}',
    '{"ip":[]}',
    '{"ts":"soon"}',
    '{"ts":"1.5"}',
    '{"ts":"1e3"}',
    '{"ts":true}',
    '{"ts":[1]}',
    '{"ts":{}}',
    '{"ts":NaN}',
    '{"ts":017}',
    '{"ts":9223372036854775808}',
    '{"ts":"9223372036854775808"}',
    '{"ts":1e19}',
    '{"ts":1e400}',
]


def create_topic_df(spark, payloads):
    rows = [
        (0, offset, from_epoch_ms(T0 + offset), text)
        for offset, text in enumerate(payloads)
    ]
    return frame(spark, rows, TOPIC_RECORDS_SCHEMA)


@pytest.fixture(scope="module")
def decoded(spark):
    rows = decode_events(
        create_topic_df(spark, [*READABLE_PAYLOADS, *UNREADABLE_PAYLOADS])
    ).collect()
    return {row.payload: row for row in rows}


@pytest.mark.parametrize("payload", READABLE_PAYLOADS, ids=lambda payload: payload[:50])
def test_decodes_readable_payload(decoded, payload):
    row = decoded[payload]
    assert (row.readable, row.ts, row.uid) == (True, *READABLE_PAYLOADS[payload])


@pytest.mark.parametrize("payload", UNREADABLE_PAYLOADS)
def test_flags_unreadable_payload(decoded, payload):
    assert decoded[payload].readable is False


def test_rejected_records_include_first_reason_and_raw_payload(spark):
    payloads = [
        '{"ip":"","log_name":"null","ts":0,"uid":""}',
        '{"ip":"i","log_name":"n","ts":"x"}',
        '{"ts":""}',
        '{"ip":"i","log_name":"n","ts":1}',
    ]
    assert values(
        get_rejected_records(decode_events(create_topic_df(spark, payloads)))
    ) == [
        (0, 1, "unreadable", None, payloads[1]),
        (0, 2, "missing_field", "ip,log_name,ts,uid", payloads[2]),
        (0, 3, "null_key", "uid", payloads[3]),
    ]


def test_filtering_decoded_fields_does_not_reparse_json(spark, sample_tables, capsys):
    events_df = decode_events(spark.read.parquet(f"{sample_tables}/raw_log.parquet"))
    parse_counts = [
        get_physical_plan(df, capsys)[1].count("from_json")
        for df in (events_df, events_df.dropna())
    ]
    assert parse_counts == [2, 2]


def test_field_profile_distinguishes_json_types(spark):
    payloads = [
        '{"ts":"soon","a":1,"a":"{}","":null} tail',
        '{"ts":1.5,"a":{"inner":1},"b":[],"c":false,"TS":"true"}',
        '{"ts":2}',
        "{}",
        '[{"a":1}]',
        '{"a":1',
    ]
    profile_df = profile_fields(create_topic_df(spark, payloads))
    assert values(profile_df, "field_name", "json_type", "share", "known") == [
        ("", "null", 0.25, False),
        ("TS", "string", 0.25, False),
        ("a", "object", 0.25, False),
        ("a", "string", 0.25, False),
        ("b", "array", 0.25, False),
        ("c", "boolean", 0.25, False),
        ("ts", "number", 0.5, True),
        ("ts", "string", 0.25, True),
    ]
