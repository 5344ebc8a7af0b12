"""Assign events to sessions, using a configurable event order and optional saved state.

The session rule is evaluated with window functions over *steps*. Most steps are single events.
The rest carry a ``_run`` struct that summarises multiple events, and serve two purposes:

- A saved session becomes a step before the key's first event, so resuming needs no join.
- A hot key is split into slices, and each slice is summarised as one step. Applying the rule to
  these summaries gives each slice's initial session state, as if an earlier run had saved it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from gapwise.functions.records import session_id
from gapwise.functions.stages import Stages, with_stages
from gapwise.functions.times import TimeUnit, saturating_add, with_formatted_timestamp
from gapwise.operators.boundaries import (
    StepSpec,
    build_boundary_stages,
    session_start_value,
)
from gapwise.operators.eviction import Eviction
from gapwise.operators.slicing import SLICE_COLUMN
from gapwise.operators.timeline import Timeline
from gapwise.rule import (
    BY_EVENT_TIME,
    DEFAULT_RULE,
    LogLayout,
    PerEventGap,
    SessionRule,
)
from gapwise.storage.folders import truncate_lineage

# Maps each session state field to its source column on the session's last event.
_STATE_FIELDS = {
    "session_id": "session_id",
    "start_ts": "session_start_ts",
    "last_event_ts": "session_last_ts",
    "expire_at": "session_expire_at",
    "seq": "seq_in_session",
    "cin_opened": "cin_opened",
}


@dataclass(frozen=True)
class SessionizationResult:
    """Result of :func:`sessionize`, with per-event and per-key views."""

    steps: Timeline
    state_fields: dict[str, str]

    @property
    def frame(self) -> DataFrame:
        """The DataFrame underlying all views. Cache it before using more than one view."""
        return self.steps.frame

    @property
    def events(self) -> DataFrame:
        """One row per input event, with its original columns plus the session columns.

        These are ``session_id``, ``session_start_ts``, ``session_last_ts``,
        ``session_expire_at``, ``seq_in_session``, ``cin_opened``, ``resumed`` (continues a saved
        session), ``seq_in_key`` (sequence number across all of the key's events),
        ``previous_expire_at`` (expiry of the key's previous event), ``opens_session`` and
        ``start_cause`` (``first``, ``gap``, ``timer`` or ``ttl``; null unless the event opens a
        session).
        """
        return self.timeline.rows

    @property
    def timeline(self) -> Timeline:
        """The events as a timeline, for further per-key scans without another shuffle."""
        return self.steps.where(col("_run").isNull()).drop("_run")

    def states(self, *extra_group_cols: str, **extra_aggs: Column) -> DataFrame:
        """Return the latest session state per key, in the schema expected by ``saved``.

        Args:
            extra_group_cols: additional grouping columns, e.g. to get the state after each day.
            extra_aggs: additional aggregates over the same groups.
        """
        group_cols = (*extra_group_cols, *self.steps.key)
        return (
            self.frame.groupBy(*group_cols)
            .agg(
                max_by(_build_state_struct(self.state_fields), "seq_in_key").alias(
                    "_state"
                ),
                *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
            )
            .select(*group_cols, "_state.*", *extra_aggs)
        )

    def keeping(self, *columns: str) -> SessionizationResult:
        """Select only ``columns`` and those required by :meth:`states`, to reduce cache size.

        The result lacks the columns needed for further scans of its :attr:`timeline`.
        """
        required_cols = (
            *self.steps.key,
            *columns,
            *self.state_fields.values(),
            "seq_in_key",
            "_run",
        )
        df = self.frame.select(*dict.fromkeys(required_cols))
        return replace(self, steps=replace(self.steps, frame=df))


def sessionize(
    events: DataFrame,
    layout: LogLayout = BY_EVENT_TIME,
    rule: SessionRule | PerEventGap = DEFAULT_RULE,
    *,
    saved: DataFrame | None = None,
    eviction: Eviction | None = None,
    sample_from: DataFrame | None = None,
    row_count: int | None = None,
) -> SessionizationResult:
    """Assign sessions with one shuffle and one sort, plus an extra pass over hot-key rows.

    Args:
        events: rows with non-null key, order, time and kind columns.
        saved: session state from an earlier run, with at most one row per key.
        eviction: additional conditions under which a streaming job ends sessions.
        sample_from, row_count: see :meth:`Timeline.of`.
    """
    assigner = _SessionAssigner(layout, rule, eviction)
    steps = Timeline.of(
        assigner.steps(events, saved),
        layout.key,
        layout.order,
        events if sample_from is None else sample_from,
        row_count,
    )
    df = steps.frame
    if steps.is_sliced is not None:
        df = df.unionByName(
            truncate_lineage(assigner.handovers(steps)), allowMissingColumns=True
        )
    df = assigner.assign(df, steps.window).drop("is_reset", "long_expiry")
    return SessionizationResult(replace(steps, frame=df), assigner.state_fields)


def with_formatted_time(events: DataFrame, unit: TimeUnit = "ms") -> DataFrame:
    """Add ``ts_str``, the only enriched event field that :func:`sessionize` does not produce."""
    return with_formatted_timestamp(events, "ts_str", "ts", unit)


@dataclass(frozen=True)
class _SessionAssigner:
    """Applies a session rule to the steps of a log with the given layout."""

    layout: LogLayout
    rule: SessionRule | PerEventGap
    eviction: Eviction | None

    @property
    def remembered(self) -> tuple[str, ...]:
        """Columns of a session's last event that are stored in its state for eviction."""
        return tuple(self.eviction.remembered) if self.eviction else ()

    @property
    def state_fields(self) -> dict[str, str]:
        """Mapping from state field to source column."""
        return _STATE_FIELDS | {name: name for name in self.remembered}

    def steps(self, events: DataFrame, saved: DataFrame | None) -> DataFrame:
        """Union events with saved sessions, which sort first as their order columns are null."""
        if saved is None:
            return events.withColumn("_run", lit(None))
        run_struct = _build_run_struct(
            struct(*self.state_fields), col("seq"), col("expire_at"), lit(True)
        )
        return events.unionByName(
            saved.select(*self.layout.key, run_struct.alias("_run")),
            allowMissingColumns=True,
        )

    def assign(self, steps_df: DataFrame, window: WindowSpec) -> DataFrame:
        """Add session columns to each step, as of the step's last event."""
        has_runs = dict(steps_df.dtypes)["_run"] != "void"
        return with_stages(steps_df, _session_columns(self, window, has_runs))

    def handovers(self, steps: Timeline) -> DataFrame:
        """Build a step summarising a hot key's prior events for each slice after its first."""
        seq_in_key = col("seq_in_key")
        run_struct = _build_run_struct(
            _build_state_struct(self.state_fields),
            seq_in_key,
            col("long_expiry"),
            col("resumed"),
        )
        time_cols = (self.layout.time, *(self.eviction.clocks if self.eviction else ()))

        # In isolation, a slice's first step always opens a session and is a reset, so only counts
        # above 1 indicate a break or reset inside the slice.
        slice_sessions = replace(steps, frame=self.assign(steps.frame, steps.window))
        summaries_df = slice_sessions.per_slice(
            _entry=min_by(struct(*time_cols), seq_in_key),
            _run=max_by(run_struct, seq_in_key)
            .withField("breaks", count_if("opens_session") > 1)
            .withField("resets", count_if("is_reset") > 1),
        ).select(SLICE_COLUMN, *steps.key, "_entry.*", "_run")

        # Pad the summaries with nulls to match the event schema, so the same expressions apply.
        slices_df = steps.frame.limit(0).unionByName(
            summaries_df, allowMissingColumns=True
        )
        next_slice = lead(SLICE_COLUMN).over(steps.across_slices)
        return (
            self.assign(slices_df, steps.across_slices)
            .select(
                next_slice.alias(SLICE_COLUMN), *steps.key, run_struct.alias("_run")
            )
            .where(col(SLICE_COLUMN).isNotNull())
        )

    def end_cause(self, expiry: Column) -> Column:
        """Return why a session with this expiry ended before the step, or null if still open."""
        gap_cause = when(col(self.layout.time) > expiry, "gap")
        if self.eviction is None:
            return gap_cause
        clock_cols = map(col, self.eviction.clocks)
        return gap_cause.otherwise(
            self.eviction.cause(expiry, col("_then"), *clock_cols)
        )


@lru_cache
def _session_columns(
    assigner: _SessionAssigner, window: WindowSpec, has_runs: bool
) -> Stages:
    """Build the session column stages, reading from ``_run`` and falling back to the event."""
    layout, rule = assigner.layout, assigner.rule
    event_time = col(layout.time)
    event_type = col(layout.kind)

    def get_step_value(field: str, event_value: Column | int | bool) -> Column:
        return (
            coalesce(f"_run.{field}", lit(event_value))
            if has_runs
            else lit(event_value)
        )

    short_ms, long_ms = rule.timeouts_ms(event_type)
    step = StepSpec(
        comes_after=lambda expiry: assigner.end_cause(expiry).isNotNull(),
        checks_in=get_step_value("state.cin_opened", rule.opens(event_type)),
        short_expiry=get_step_value(
            "state.expire_at", saturating_add(event_time, short_ms)
        ),
        long_expiry=get_step_value("long_expiry", saturating_add(event_time, long_ms)),
        breaks_inside=get_step_value("breaks", False),
        resets_inside=get_step_value("resets", False),
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    extra_cols = {"seq_in_key": F.sum(get_step_value("events", 1)).over(running_window)}
    eviction_cols = {
        name: get_step_value(f"state.{name}", col(name)) for name in assigner.remembered
    }
    if eviction_cols:
        values = (value.alias(name) for name, value in eviction_cols.items())
        extra_cols["_then"] = lag(struct(*values)).over(window)

    new_session_id = session_id(col(layout.id_base or layout.key[-1]), event_time)
    seq_in_key = col("seq_in_key")
    previous_expiry = col("previous_expire_at")
    first_event_cause = when(previous_expiry.isNull(), "first")
    session_cols = {
        "session_id": session_start_value(
            get_step_value("state.session_id", new_session_id), window
        ),
        "session_start_ts": session_start_value(
            get_step_value("state.start_ts", event_time), window
        ),
        "session_last_ts": get_step_value("state.last_event_ts", event_time),
        "seq_in_session": seq_in_key
        - session_start_value(seq_in_key - get_step_value("state.seq", 1), window),
        "resumed": session_start_value(get_step_value("resumed", False), window),
        "start_cause": first_event_cause.otherwise(assigner.end_cause(previous_expiry)),
        "long_expiry": step.long_expiry,
        **eviction_cols,
    }
    return (*build_boundary_stages(window, step, **extra_cols), session_cols)


def _build_state_struct(fields: dict[str, str]) -> Column:
    return struct(*(col(source).alias(name) for name, source in fields.items()))


def _build_run_struct(
    state: Column, events: Column, long_expiry: Column, resumed: Column
) -> Column:
    """Build a summary step's ``_run`` struct from its event count and final ``state``.

    For ``long_expiry``, ``breaks`` and ``resets``, see
    :class:`gapwise.operators.boundaries.StepSpec`.
    """
    return struct(
        state.alias("state"),
        events.alias("events"),
        long_expiry.alias("long_expiry"),
        resumed.alias("resumed"),
        lit(False).alias("breaks"),
        lit(False).alias("resets"),
    )
