"""Arithmetic and calendar conversions for epoch timestamps.

Client timestamps can be any 64-bit value, so these functions are overflow-safe. They are also
independent of the system and Spark session time zones.
"""

from __future__ import annotations

from datetime import date, datetime, time
from functools import cache
from typing import Literal
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    lpad,
    overlay,
    pmod,
    signum,
    substring,
    timestamp_seconds,
    try_add,
    try_subtract,
    unix_millis,
    unix_seconds,
    when,
)
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

from gapwise.functions.stages import Stages, with_stages

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

REPORTING_ZONE = "Asia/Seoul"

TimeUnit = Literal["ms", "s"]

# Smaller positive event times are assumed to be seconds: as milliseconds they would predate 1974.
MIN_PLAUSIBLE_EPOCH_MS = 100_000_000_000

_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1
_DAY_SECONDS = DAY_MS // SECOND_MS
_EPOCH = "timestamp_ntz'1970-01-01'"

# The Gregorian calendar repeats, weekdays included, every 400 years.
_CYCLE_YEARS = 400
_CYCLE_SECONDS = 146_097 * _DAY_SECONDS


def trunc_div(value: Column, divisor: int) -> Column:
    """Exact integer division, rounding towards zero."""
    return call_function("div", value, lit(divisor))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer division by a positive number, rounding down."""
    return trunc_div(value, divisor) - (value % divisor < 0).cast("int")


def ceil_div(value: Column, divisor: int) -> Column:
    """Exact integer division by a positive number, rounding up."""
    return trunc_div(value, divisor) + (value % divisor > 0).cast("int")


def saturating_add(value: Column, delta: Column | int) -> Column:
    """Return ``value + delta``, clamped to the 64-bit range."""
    return coalesce(try_add(value, lit(delta)), _saturation_bound(value))


def saturating_sub(value: Column, other: Column) -> Column:
    """Return ``value - other``, clamped to the 64-bit range."""
    return coalesce(
        try_subtract(value, other), when(other.isNotNull(), _saturation_bound(value))
    )


def _saturation_bound(value: Column) -> Column:
    return when(value >= 0, _LONG_MAX).when(value < 0, _LONG_MIN)


def to_epoch_ms(df: DataFrame, time_col: str) -> Column:
    """Convert a column to epoch milliseconds, rounding down. Naive timestamps are read as UTC."""
    data_type = df.schema[time_col].dataType
    if isinstance(data_type, IntegralType):
        return col(time_col).cast("bigint")
    if isinstance(data_type, TimestampType):
        return unix_millis(time_col)
    if isinstance(data_type, TimestampNTZType):
        seconds = (col(time_col) - expr(_EPOCH)).cast("decimal(19,6)")
        return floor(seconds * SECOND_MS).cast("bigint")
    raise TypeError(
        f"{time_col} must hold timestamps or epoch milliseconds, not {data_type.simpleString()}"
    )


def tumbling_window_start(timestamp: Column | str, window_ms: int) -> Column:
    """Return the start of a timestamp's epoch-aligned tumbling window, in epoch milliseconds."""
    millis = unix_millis(timestamp)
    return millis - pmod(millis, lit(window_ms))


def event_time_ms() -> Column:
    """Return the event time, falling back to the arrival time if it is null."""
    return coalesce("ts", unix_millis("arrived_at"))


def arrival_delay_ms() -> Column:
    """Return arrival time minus event time; negative when the client clock is ahead."""
    return saturating_sub(unix_millis("arrived_at"), col("ts"))


def midnight_ms(day: date, zone: str = REPORTING_ZONE) -> int:
    """Return the start of ``day`` in ``zone`` as epoch milliseconds."""
    return int(datetime.combine(day, time(), ZoneInfo(zone)).timestamp()) * SECOND_MS


def local_date(epoch_ms: Column, zone: str = REPORTING_ZONE) -> Column:
    """Return the date in ``zone``, or null outside the timestamp range (+/- 290,000 years)."""
    seconds = floor_div(epoch_ms, SECOND_MS)
    days = floor_div(_wall_clock_seconds(seconds, zone), _DAY_SECONDS)
    max_epoch_ms = _LONG_MAX // 1_000 - DAY_MS
    return when(
        epoch_ms.between(-max_epoch_ms, max_epoch_ms),
        date_from_unix_date(days.cast("int")),
    )


def with_formatted_timestamp(
    df: DataFrame,
    output_col: str,
    epoch_col: str,
    unit: TimeUnit = "ms",
    zone: str = REPORTING_ZONE,
) -> DataFrame:
    """Add ``output_col`` with ``epoch_col`` formatted like ``2025-03-04T09:05:00.120+0900``.

    Uses the UTC offset in effect at that instant. Years above 9999 get a leading ``+``.
    """
    if unit not in ("ms", "s"):
        raise ValueError(f"unit must be 'ms' or 's', not {unit!r}")
    return with_stages(
        df,
        _timestamp_format_stages(
            output_col, epoch_col, SECOND_MS if unit == "ms" else 1, zone
        ),
    )


@cache
def _timestamp_format_stages(
    output_col: str, epoch_col: str, units_per_second: int, zone: str
) -> Stages:
    """Build the column stages that format an epoch timestamp.

    Extreme values are shifted into range by whole 400-year cycles, later added back to the year.
    """
    seconds, cycles, shifted_seconds, local_seconds = map(
        col, ("_seconds", "_cycles", "_near", "_wall")
    )
    whole_cycles = trunc_div(seconds, _CYCLE_SECONDS)
    offset_minutes = col("_offset_minutes")
    local_timestamp = expr(_EPOCH) + expr("interval 1 second") * local_seconds
    formatted = concat(
        _format_year(col("_year")),
        overlay(substring(col("_clock").cast("string"), 5, 15), lit("T"), 7),
        lit("."),
        lpad(pmod(epoch_col, lit(units_per_second)).cast("string"), 3, "0"),
        when(local_seconds < shifted_seconds, "-").otherwise("+"),
        lpad(
            (trunc_div(offset_minutes, 60) * 100 + offset_minutes % 60).cast("string"),
            4,
            "0",
        ),
    )
    return (
        {"_seconds": floor_div(col(epoch_col), units_per_second)},
        {"_cycles": whole_cycles - signum(whole_cycles).cast("bigint")},
        {"_near": seconds - cycles * _CYCLE_SECONDS},
        {"_wall": _wall_clock_seconds(shifted_seconds, zone)},
        {
            "_clock": local_timestamp,
            "_offset_minutes": trunc_div(F.abs(local_seconds - shifted_seconds), 60),
        },
        {"_year": F.year("_clock") + cycles * _CYCLE_YEARS},
        {output_col: formatted},
    )


def _wall_clock_seconds(seconds: Column, zone: str) -> Column:
    return unix_seconds(from_utc_timestamp(timestamp_seconds(seconds), zone))


def _format_year(year: Column) -> Column:
    digits = year.cast("string")
    return (
        when(year > 9999, concat(lit("+"), digits))
        .when(year >= 0, lpad(digits, 4, "0"))
        .otherwise(format_string("%05d", year))
    )
