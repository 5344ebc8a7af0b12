"""Skew-safe window functions.

``Window.partitionBy(key).orderBy(...)`` sorts all rows of a key in one task. A
:class:`Timeline` gives the same results, but splits hot keys into contiguous slices. Each slice
is windowed independently and reduced to one row. The same window function over those summary
rows gives each slice's carry-over from the other slices. Without hot keys, the regular plan is
used: one shuffle and one sort, however many scans are chained.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lag,
    last,
    lead,
    least,
    max_by,
    min_by,
    rand,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from gapwise.functions.stages import with_stages
from gapwise.operators.skew import broadcast_if_small, target_rows_per_task
from gapwise.operators.slicing import SLICE_COLUMN, plan_slices
from gapwise.storage.folders import truncate_lineage

_TIE_BREAK_COLUMN = "_tie_break"


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed per slice and then merged.

    Attributes:
        value: the input expression.
        over: applies the function over a window of rows or of slice summaries.
        reduce: aggregates a slice's values, given their sort keys, into the slice's summary.
        merge: combines the result within a slice with the carry-over from other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    reduce: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


@lru_cache
def _get_window_spec(
    partition_cols: tuple[str, ...], order_cols: tuple[str, ...]
) -> WindowSpec:
    """Return a cached window spec, so that column expressions built on it can be reused."""
    return Window.partitionBy(*partition_cols).orderBy(*order_cols)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def lag_scan(value: Column) -> Scan:
    """Scan for the previous row's ``value``, which must be non-null. A key's first row gets null."""
    return Scan(value, lambda v, w: lag(v).over(w), max_by, coalesce)


def lead_scan(value: Column) -> Scan:
    """Scan for the next row's ``value``, which must be non-null. A key's last row gets null."""
    return Scan(value, lambda v, w: lead(v).over(w), min_by, coalesce)


def last_non_null_before(value: Column) -> Scan:
    """Scan for the last non-null ``value`` in the preceding rows."""
    return Scan(
        value,
        lambda v, w: last(v, ignorenulls=True).over(_preceding_rows_frame(w)),
        lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        coalesce,
    )


def max_before(value: Column) -> Scan:
    """Scan for the maximum ``value`` over the preceding rows."""
    return Scan(
        value,
        lambda v, w: F.max(v).over(_preceding_rows_frame(w)),
        lambda v, _: F.max(v),
        greatest,
    )


def min_before(value: Column) -> Scan:
    """Scan for the minimum ``value`` over the preceding rows."""
    return Scan(
        value,
        lambda v, w: F.min(v).over(_preceding_rows_frame(w)),
        lambda v, _: F.min(v),
        least,
    )


def sum_before(value: Column) -> Scan:
    """Scan for the sum of ``value`` over the preceding rows. A key's first row gets 0."""
    return Scan(
        value,
        lambda v, w: zeroifnull(F.sum(v).over(_preceding_rows_frame(w))),
        lambda v, _: F.sum(v),
        lambda local_sum, carryover: local_sum + zeroifnull(carryover),
    )


def sum_over_key(value: Column) -> Scan:
    """Scan for the sum of ``value`` over all rows of the key."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Scan(
        value,
        lambda v, w: F.sum(v).over(w.rowsBetween(*unbounded_frame)),
        lambda v, _: F.sum(v),
        lambda local_sum, carryover: coalesce(carryover, local_sum),
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``key`` and ordered by ``order``, for running scans.

    Use :meth:`of` unless every key is known to be small. Rows that tie on all order columns must
    be interchangeable.
    """

    frame: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    is_sliced: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
        sample_from: DataFrame | None = None,
        row_count: int | None = None,
    ) -> Timeline:
        """Build a timeline with hot keys split into slices. Runs a small sampling job.

        Args:
            key_cols: empty for a global ordering, which is sliced unless there are few rows.
            sample_from: a cheaper DataFrame with the same key and order values, to sample when
                ``df`` is expensive to compute.
            row_count: an upper bound on rows per key, if known. A low bound skips the job.
        """
        key_cols = tuple(key_cols)
        order_cols = tuple(order_cols)
        if row_count is not None and row_count <= target_rows_per_task(df):
            return cls(df, key_cols, order_cols)
        plan = plan_slices(
            df if sample_from is None else sample_from, key_cols, order_cols
        )
        if plan and plan.blocked_by_copies:
            # Ties can be broken randomly; materialise the salt so every pass sees the same order.
            salted_df = truncate_lineage(
                df.where(plan.is_hot).withColumn(_TIE_BREAK_COLUMN, rand())
            )
            df = df.where(~plan.is_hot).unionByName(salted_df, allowMissingColumns=True)
            order_cols = (*order_cols, _TIE_BREAK_COLUMN)
            plan = plan_slices(df, key_cols, order_cols)
        if plan is None:
            return cls(df, key_cols, order_cols)
        return cls(with_stages(df, plan.numbering), key_cols, order_cols, plan.is_hot)

    @property
    def rows(self) -> DataFrame:
        """The rows with all added columns, excluding the internal slicing columns."""
        return self.frame.drop(SLICE_COLUMN, _TIE_BREAK_COLUMN)

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by key, and also by slice if the timeline is sliced."""
        partition_cols = (
            self.key if self.is_sliced is None else (SLICE_COLUMN, *self.key)
        )
        return _get_window_spec(partition_cols, self.order)

    @property
    def across_slices(self) -> WindowSpec:
        """The window over the slice summaries returned by :meth:`per_slice`."""
        return _get_window_spec(self.key, (SLICE_COLUMN,))

    def per_slice(self, **aggregates: Column) -> DataFrame:
        """Aggregate to one row per hot-key slice, at most ``MAX_SLICES + MAX_HOT_KEYS`` rows."""
        grouped = self.frame.where(self.is_sliced).groupBy(SLICE_COLUMN, *self.key)
        return grouped.agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )

    def with_columns(self, **columns: Column) -> Timeline:
        """Add or replace columns that depend only on the current row."""
        return replace(self, frame=self.frame.withColumns(columns))

    def where(self, condition: Column) -> Timeline:
        """Filter rows; later scans see only those that match."""
        return replace(self, frame=self.frame.where(condition))

    def drop(self, *columns: str) -> Timeline:
        """Drop the given columns."""
        return replace(self, frame=self.frame.drop(*columns))

    def within(self, group_col: str, order_col: str) -> Timeline:
        """Sub-partition later scans by ``group_col`` without another shuffle.

        Each group must consist of consecutive rows.
        """
        return replace(self, key=(*self.key, group_col), order=(order_col,))

    def scan(self, **scans: Scan) -> Timeline:
        """Add one column per scan. Scans passed in the same call share one pass."""
        window = self.window
        local_result = self.with_columns(
            **{name: s.over(s.value, window) for name, s in scans.items()}
        )
        if self.is_sliced is None:
            return local_result
        carryover = col("_inherited")
        join_condition = struct(SLICE_COLUMN, *self.key) == col("_heir")
        merged_df = (
            local_result.frame.join(
                broadcast_if_small(self._inheritance(scans)), join_condition, "left"
            )
            .withColumns(
                {name: s.merge(col(name), carryover[name]) for name, s in scans.items()}
            )
            .drop("_heir", "_inherited")
        )
        return replace(self, frame=merged_df)

    def _inheritance(self, scans: dict[str, Scan]) -> DataFrame:
        """Compute each slice's carry-over from the other slices of its key.

        Only keys that span a split point are included, so there are at most ``2 * MAX_SLICES``
        rows. The result is checkpointed so that chained scans do not recompute earlier ones.
        """
        sort_key = struct(*self.order)
        window = self.across_slices
        summaries_df = self.per_slice(
            **{name: s.reduce(s.value, sort_key) for name, s in scans.items()}
        )
        carryover_cols = [
            s.over(col(name), window).alias(name) for name, s in scans.items()
        ]
        adjacent_slice = coalesce(
            lag(SLICE_COLUMN).over(window), lead(SLICE_COLUMN).over(window)
        )
        return truncate_lineage(
            summaries_df.select(
                struct(SLICE_COLUMN, *self.key).alias("_heir"),
                when(adjacent_slice.isNotNull(), struct(*carryover_cols)).alias(
                    "_inherited"
                ),
            ).where(col("_inherited").isNotNull())
        )


def mark_lower_median(timeline: Timeline, output_col: str) -> Timeline:
    """Add ``output_col`` with each key's median on the median row and null on all other rows.

    The median is exact and is computed over the first order column, ignoring nulls. For an even
    count, the lower middle value is used. Use ``max`` to extract it in any per-key aggregation.
    """
    value = col(timeline.order[0])
    non_null_flag = value.isNotNull().cast("int")
    ranked = timeline.scan(
        _below=sum_before(non_null_flag), _all=sum_over_key(non_null_flag)
    )
    is_median = col("_below") == shiftright(col("_all") - 1, 1)
    return ranked.with_columns(**{output_col: when(is_median, value)}).drop(
        "_below", "_all"
    )
