"""Synthetic logs with deliberate corruption and events clustered at every session rule boundary.

All accounts, addresses and malformed records here are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from gapwise.schemas import APP_EVENTS_SCHEMA, get_column_names
from gapwise.sources.tables import TABLE_SCHEMAS

SECOND = 1_000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000
T0 = 1_741_100_400_000  # Midnight in Seoul on 5 March 2025.

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_EVENT_TYPES = (
    ["CLICK"] * 5
    + ["VISIT"] * 3
    + ["COUT"] * 2
    + ["CIN", "cin", "CIN ", "", "a>b", "공유"]
)
_UIDS = ["guest"] * 6 + ["a", "A", "a ", "a_1", "", "null", '"\\', "회원", "😀", "～"]
_DEVICES = ["d1", "d2", "a", "", "null", None]
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def from_epoch_ms(ms):
    return _EPOCH + timedelta(milliseconds=ms)


def to_epoch_ms(dt):
    return (dt - _EPOCH) // timedelta(milliseconds=1)


def make_arrow_table(rows, schema):
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    records = [
        row if isinstance(row, dict) else dict(zip(get_column_names(schema), row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def frame(spark, rows, schema=APP_EVENTS_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_file(path, rows, schema=APP_EVENTS_SCHEMA):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_tables(folder, rows_by_table):
    for name, schema in TABLE_SCHEMAS.items():
        write_file(folder / f"{name}.parquet", rows_by_table.get(name, []), schema)
    return str(folder)


def make_event(event_id, ts, log_name="CLICK", uid="u", arrived_ms=None, **overrides):
    """Build an event with all fields populated. The arrival time defaults to the event time."""
    return {
        "event_id": event_id,
        "arrived_at": from_epoch_ms(ts if arrived_ms is None else arrived_ms),
        "uid": uid,
        "uuid": "d",
        "system_type": "PC",
        "ip": "192.0.2.1",
        "log_name": log_name,
        "ts": ts,
        **overrides,
    }


def events(count, seed=0):
    """Generate events in arrival order, with ties, duplicates, nulls, late data and clock skew."""
    rng, rows, clock_ms = random.Random(seed), [], T0

    def maybe_null(value):
        return None if rng.random() < 0.02 else value

    for event_id in range(count):
        clock_ms += rng.choices([0, 30 * MINUTE, 3 * HOUR], [60, 37, 3])[0]
        arrived_ms = clock_ms + rng.choice([0, 0, 0, 1, -1])
        if rows and rng.random() < 0.08:
            resent_event = rng.choice(rows[-20:])
            rows.append(
                {
                    **resent_event,
                    "event_id": event_id,
                    "arrived_at": from_epoch_ms(arrived_ms),
                }
            )
            continue
        lag = rng.choices(
            [0, 5 * SECOND, 30 * MINUTE, 4 * HOUR, DAY, -HOUR], [70, 12, 8, 5, 3, 2]
        )
        ts = (
            clock_ms - lag[0] + rng.choice([0, 0, 0, 1, -1, 5 * SECOND, 5 * SECOND + 1])
        )
        uid = rng.choice(_UIDS)
        row = make_event(
            event_id,
            maybe_null(rng.choices([ts, 0, -1, ts // SECOND], [96, 1, 1, 2])[0]),
            maybe_null(rng.choice(_EVENT_TYPES)),
            maybe_null(uid),
            arrived_ms,
            uuid=rng.choice(_DEVICES) if uid in ("a", "A", "", "null") else f"of {uid}",
            system_type=rng.choice(["PC", "pc", "PC ", "mobile", None]),
            ip=maybe_null(
                rng.choice(["192.0.2.1"] * 3 + ["192.0.2.2", "2001:db8::1", ""])
            ),
        )
        rows += [row] * rng.choices([1, 2, 3], [94, 4, 2])[0]
    return sorted(rows, key=lambda row: (row["arrived_at"], row["event_id"]))


def payload(row, client_field="system_type"):
    fields = {name: row[name] for name in ("log_name", "ip", "ts", "uuid", "uid")}
    return json.dumps({**fields, client_field: row["system_type"]}, ensure_ascii=False)


def make_topic_record(offset, row, partition=0):
    """Convert an event to a topic record with a JSON payload."""
    return {
        "topic_partition": partition,
        "topic_offset": offset,
        "arrived_at": row["arrived_at"],
        "payload": payload(row),
    }


def _maybe_corrupt(text, rng):
    variants = [
        None,
        " ",
        "null",
        text[:-9],
        f"[{text}]",
        text[:-1] + ', "ts": "soon"}',
        text[:-1] + ', "uid": {"id": 7}}',
        text[:-1] + ', "uid": 7, "UID": "x", "extra": [1, {"ts": 2}], "flag": true}',
        text[:-1] + f', "ts": "{T0}"}}',
        text[:-1] + f', "ts": {T0}.75}}',
        "{}",
    ]
    return rng.choice(variants) if rng.random() < 0.1 else text


def records(count, seed=0):
    """Generate topic records in arrival order, with about 10% of the payloads corrupted."""
    rng = random.Random(seed)
    rows = [
        make_topic_record(2 * i, row, rng.randrange(3))
        for i, row in enumerate(events(count, seed))
    ]
    rows.sort(
        key=lambda row: (row["arrived_at"], row["topic_partition"], row["topic_offset"])
    )
    return [{**row, "payload": _maybe_corrupt(row["payload"], rng)} for row in rows]


def make_orders(count, seed=0):
    """Generate orders sorted by ID, including late orders and missing prices or timestamps."""
    rng = random.Random(seed)
    return [
        {
            "order_id": 3 * i,
            "price": rng.choice([1.25, 80.5, 1000.0, None, float("nan")]),
            "order_time": from_epoch_ms(row["ts"]) if (row["ts"] or 0) > 0 else None,
        }
        for i, row in enumerate(events(count, seed))
    ]


def saved_sessions():
    return [
        dict(zip(get_column_names(TABLE_SCHEMAS["saved_sessions"]), values))
        for values in [
            ("guest", "an older id", T0 - DAY, T0, T0 + DAY, 41, True),
            ("a", "a_5", 5, T0, T0 + 2 * DAY, 2, False),
            ("A", "A_6", 6, 7, T0 - 2 * DAY, 3, True),
            ("gone", "gone_1", 1, T0, T0 + HOUR, 9, False),
        ]
    ]


def tables(count):
    rng = random.Random(count)
    shop_event_types = {"CIN": "signup", "COUT": "purchase"}
    return {
        "app_events": rng.sample(rows := events(count, 1), len(rows)),
        "raw_log": records(count, 2)[::-1],
        "device_lines": [
            (2 * i, _maybe_corrupt(payload(row, "ctype"), rng))
            for i, row in enumerate(events(count, 3))
        ],
        "order_feed": make_orders(count, 4)[::-1],
        "saved_sessions": saved_sessions(),
        "gap_rules": [("CIN", 180), ("VISIT", 60), ("", 0), ("UPLOAD", 5)],
        "events": [
            (
                row["event_id"] // 3,
                from_epoch_ms(row["ts"] + 0.75) if (row["ts"] or 0) > 0 else None,
                row["uid"] and len(row["uid"]) or None,
                shop_event_types.get(row["log_name"], row["log_name"]),
            )
            for row in events(count, 5)
        ],
    }
