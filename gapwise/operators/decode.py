"""Decode JSON payloads into events and assign rejection reasons to invalid records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    explode,
    from_json,
    inline,
    lit,
    map_entries,
    struct,
    transform,
    try_element_at,
    unix_millis,
    when,
)

from gapwise.functions.json_text import (
    STRICT_JSON,
    STRING_TAG,
    json_type,
    tag_numbers,
    tag_strings,
    strip_tag,
    truncate_json_number,
)
from gapwise.schemas import ACCOUNT_EVENT_FIELDS, REQUIRED_FIELDS

REJECTION_REASONS = ("unreadable", "missing_field", "null_key")

_REPAIRABLE_FIELDS = ("ts", *ACCOUNT_EVENT_FIELDS)
_INTEGER_OR_EMPTY_PATTERN = r"\A(?:[+-]?\d+)?\z"
# Matches an object, array or number that ``from_json`` reserialised instead of copying verbatim.
_MAYBE_RESERIALIZED_PATTERN = r'\A(?:[{\["]|(?:0|-?\d+\.\d+(?:E-?\d+)?)\z)'


def decode_events(
    records: DataFrame,
    json_col: str = "payload",
    fields: Sequence[str] = ACCOUNT_EVENT_FIELDS,
) -> DataFrame:
    """Add ``readable``, ``ts`` and the string ``fields``, decoded from the JSON in ``json_col``.

    A record is readable if it is a JSON object whose ``ts`` is missing, null, empty, a number or
    a quoted integer within 64 bits, and whose string fields hold no object or array. Unknown
    fields and trailing content are ignored, and duplicate keys resolve to the last value. The
    decoded fields of an unreadable record are undefined.

    Nearly all records are parsed once. Only those with an ambiguous JSON type go through a
    second, type-preserving parse. Works on batch and streaming DataFrames.
    """
    fast_parse, event = _build_decode_columns(json_col, tuple(fields))
    parsed = records.withColumn("_quick", fast_parse).withColumn("_event", event)
    # The generator blocks predicate pushdown, which would repeat the parse for each later filter.
    return parsed.select(*records.columns, inline(array("_event")))


def decode_with_repairs(records: DataFrame) -> DataFrame:
    """Decode topic records like :func:`decode_events`, but more slowly and with three repairs.

    Single-element arrays are unwrapped, field names are matched case-insensitively (ASCII only),
    and a missing or unparseable ``ts`` falls back to the arrival time.
    """

    def parse_object(text: Column) -> Column:
        objects = from_json(text, "array<map<string, string>>", STRICT_JSON)
        unwrapped = when(array_size(objects) == 1, objects[0])
        return coalesce(unwrapped, from_json(text, "map<string, string>", STRICT_JSON))

    def get_field(name: str) -> Column:
        key_pattern = rf"\A{STRING_TAG}(?i){name}\z"
        matches = F.filter("_fields", lambda field: field["key"].rlike(key_pattern))
        return try_element_at(matches, lit(-1))["value"].alias(STRING_TAG + name)

    payload = col("payload")
    values = col("_values")
    event = _decode_event_exact(values, ACCOUNT_EVENT_FIELDS)
    values_without_ts = values.withField(f"{STRING_TAG}ts", lit(None).cast("string"))
    has_flat_fields = _decode_event_exact(values_without_ts, ACCOUNT_EVENT_FIELDS)[
        "readable"
    ]
    return (
        records.withColumn(
            "_fields", map_entries(parse_object(tag_numbers(tag_strings(payload))))
        )
        .withColumn(
            "_values", explode(array(struct(*map(get_field, _REPAIRABLE_FIELDS))))
        )
        .select(
            *records.columns,
            (parse_object(payload).isNotNull() & has_flat_fields).alias("readable"),
            coalesce(event["ts"], unix_millis("arrived_at")).alias("ts"),
            *(event[name].alias(name) for name in ACCOUNT_EVENT_FIELDS),
        )
    )


@cache
def _build_decode_columns(
    json_col: str, fields: tuple[str, ...]
) -> tuple[Column, Column]:
    """Build the fast parse (``_quick``) and the event, decoded from it or from a fallback parse."""
    names = ("ts", *fields)
    fast_parse = col("_quick")
    is_ambiguous = fast_parse["_corrupt_record"].isNull() & (
        ~fast_parse["ts"].rlike(_INTEGER_OR_EMPTY_PATTERN)
        | _any_of(
            fast_parse[name].rlike(_MAYBE_RESERIALIZED_PATTERN) for name in fields
        )
    )
    tagged = _parse_string_fields(
        tag_numbers(tag_strings(col(json_col))), [STRING_TAG + n for n in names]
    )
    # Inside a lambda the slow path is interpreted, keeping the fast path small enough for codegen.
    exact = transform(
        array(tagged), lambda values: _decode_event_exact(values, fields)
    )[0]
    return (
        _parse_string_fields(col(json_col), (*names, "_corrupt_record")),
        when(is_ambiguous, exact).otherwise(_decode_event_fast(fast_parse, fields)),
    )


def _parse_string_fields(text: Column, names: Sequence[str]) -> Column:
    options = {**STRICT_JSON, "columnNameOfCorruptRecord": "_corrupt_record"}
    return from_json(text, ", ".join(f"{name} string" for name in names), options)


def _decode_event_fast(values: Column, fields: Sequence[str]) -> Column:
    ts = values["ts"].try_cast("bigint")
    is_object = values.isNotNull() & values["_corrupt_record"].isNull()
    return struct(
        (is_object & _is_ts_valid_or_missing(ts, values["ts"])).alias("readable"),
        ts.alias("ts"),
        *(values[name].alias(name) for name in fields),
    )


def _decode_event_exact(values: Column, fields: Sequence[str]) -> Column:
    tagged = {name: values[STRING_TAG + name] for name in ("ts", *fields)}
    ts_text = strip_tag(tagged["ts"])
    ts = when(json_type(tagged["ts"]) == "number", truncate_json_number(ts_text)).when(
        ts_text.rlike(_INTEGER_OR_EMPTY_PATTERN), ts_text.try_cast("bigint")
    )
    has_nested = _any_of(
        json_type(tagged[name]).isin("object", "array") for name in fields
    )
    return struct(
        (~has_nested & _is_ts_valid_or_missing(ts, ts_text)).alias("readable"),
        ts.alias("ts"),
        *(strip_tag(tagged[name]).alias(name) for name in fields),
    )


def _is_ts_valid_or_missing(ts: Column, ts_text: Column) -> Column:
    return ts.isNotNull() | ts_text.isNull() | (ts_text == "")


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def usable(events: DataFrame, key: Sequence[str] = ("uid",)) -> DataFrame:
    """Keep the events valid for sessionization: those with non-null key and required fields."""
    return events.where(
        ~_any_of(col(name).isNull() for name in (*key, *REQUIRED_FIELDS))
    )


def rejection_reason() -> Column:
    """Return the reason a decoded record is rejected, or null if it is valid."""
    unreadable, missing_field, null_key = REJECTION_REASONS
    return (
        when(~col("readable"), unreadable)
        .when(_any_of(col(name).isNull() for name in REQUIRED_FIELDS), missing_field)
        .when(col("uid").isNull(), null_key)
    )


def get_rejected_records(decoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rejected topic records with their rejection reason and original payload."""
    null_fields = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in (*REQUIRED_FIELDS, "uid"))
    )
    return decoded.select(
        "topic_partition",
        "topic_offset",
        rejection_reason().alias("reason"),
        when(col("readable"), null_fields).alias("null_fields"),
        "payload",
        *extra_cols,
    ).where(col("reason").isNotNull())


def drop_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Null out the payload of accepted records to save storage; only rejected records need it."""
    return decoded.withColumn(
        "payload", when(rejection_reason().isNotNull(), col("payload"))
    )
