"""Session boundary detection in two window passes.

The session rule appears sequential: a step's timeout depends on whether its session has had a
check-in, which depends on where the session started, which depends on earlier timeouts. However,
check-in state is only cleared by a gap that ends the session *even under* the long timeout. Such a
*reset* can be detected from two adjacent steps alone, which breaks the circular dependency:

1. a step is a reset if it occurs after the previous step's long expiry;
2. a check-in is active if the latest check-in is at or after the latest reset;
3. the check-in state determines every expiry, and therefore every session start.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, lag, last, when

from gapwise.functions.stages import Stages


@dataclass(frozen=True)
class StepSpec:
    """Expressions describing a step: one event, or a run of events aggregated with no prior state.

    Attributes:
        comes_after: whether the step's first event falls after the given session expiry.
        checks_in: whether the step contains a check-in that is still active at its end.
        short_expiry: session expiry after the step if no check-in is active.
        long_expiry: session expiry if a check-in is active; never less than ``short_expiry``.
        breaks_inside: whether a session ends within the run if it starts with no active check-in.
        resets_inside: whether a session ends within the run even if it starts checked in.
    """

    comes_after: Callable[[Column], Column]
    checks_in: Column
    short_expiry: Column
    long_expiry: Column
    breaks_inside: Column | bool = False
    resets_inside: Column | bool = False


def build_boundary_stages(
    window: WindowSpec, step: StepSpec, **extra_columns: Column
) -> Stages:
    """Build the stages that detect session boundaries over ``window``.

    The stages produce ``opens_session``, ``is_reset``, ``cin_opened``, ``session_expire_at`` and
    ``previous_expire_at``. ``extra_columns`` are computed in the first window pass, so
    ``step.comes_after`` may reference them.
    """
    prev_short_expiry = col("_short_before")
    prev_long_expiry = col("_long_before")
    is_reset = col("is_reset")
    was_checked_in = col("_was_in")
    check_in_flag = when(step.checks_in, True).when(is_reset, False)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    prev_expiry = when(was_checked_in, prev_long_expiry).otherwise(prev_short_expiry)
    exceeds_short_timeout = step.comes_after(prev_short_expiry) | step.breaks_inside
    is_checked_in = step.checks_in | (was_checked_in & ~is_reset)
    return (
        {
            "_short_before": lag(step.short_expiry).over(window),
            "_long_before": lag(step.long_expiry).over(window),
            **extra_columns,
        },
        {
            "is_reset": prev_long_expiry.isNull()
            | step.comes_after(prev_long_expiry)
            | step.resets_inside
        },
        {"_was_in": last(check_in_flag, ignorenulls=True).over(preceding_window)},
        {
            "previous_expire_at": prev_expiry,
            "opens_session": is_reset | (exceeds_short_timeout & ~was_checked_in),
            "session_expire_at": when(is_checked_in, step.long_expiry).otherwise(
                step.short_expiry
            ),
            "cin_opened": is_checked_in,
        },
    )


def session_start_value(value: Column, window: WindowSpec) -> Column:
    """Return ``value`` from the session's first row. Apply after :func:`build_boundary_stages`."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return last(when(col("opens_session"), value), ignorenulls=True).over(
        running_window
    )
