"""A per-record event-time watermark.

Spark's built-in watermark advances once per micro-batch, so which records are late depends on
batch boundaries. This watermark is a running maximum in arrival order, so it is identical across
a live run, a restart and a replay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, greatest, lit

from gapwise.functions.times import saturating_add
from gapwise.operators.timeline import Timeline, max_before
from gapwise.rule import WATERMARK_DELAY_MS


def watermark_ms(high_water_mark: Column) -> Column:
    """Return the latest event time that counts as late for the given high-water mark."""
    return saturating_add(high_water_mark, -WATERMARK_DELAY_MS - 1)


def with_high_water_mark(
    df: DataFrame,
    event_time_ms: Column,
    order_cols: Sequence[str],
    initial_high_water: Column | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add the stream-wide maximum event time before and after each row, and flag late rows.

    The columns are ``high_water_before_ms`` (null for the very first row), ``high_water_ms`` and
    ``is_late``. ``initial_high_water`` is the maximum event time of earlier batches.
    ``row_count`` is an upper bound on the number of rows, which lets small batches skip slicing.
    """
    arrivals = Timeline.of(df, (), order_cols, row_count=row_count)
    timeline = arrivals.scan(high_water_before_ms=max_before(event_time_ms))
    previous_high_water = greatest(
        "high_water_before_ms", lit(initial_high_water).cast("bigint")
    )
    return timeline.with_columns(
        high_water_before_ms=previous_high_water,
        high_water_ms=greatest(previous_high_water, event_time_ms),
        is_late=coalesce(
            event_time_ms <= watermark_ms(previous_high_water), lit(False)
        ),
    ).rows
