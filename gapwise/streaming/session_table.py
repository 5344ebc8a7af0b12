"""A session table that is incrementally updated as late events arrive.

The table is stored as bursts, partitioned by event-time day. Each burst carries its session's
running aggregates, so the last burst serves as the session's row and even an unbounded session can
be extended without reading its history. A micro-batch reads and rewrites only the day partitions
that its events can affect.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gapwise.functions.records import session_id
from gapwise.functions.times import DAY_MS, MINUTE_MS, floor_div, saturating_add
from gapwise.operators.boundaries import session_start_value
from gapwise.operators.bursts import BURST_FIELDS, SessionRollup
from gapwise.operators.decode import usable
from gapwise.operators.skew import split_by_keys
from gapwise.rule import DEFAULT_RULE, SessionRule
from gapwise.sources.tables import app_events
from gapwise.spark import cached
from gapwise.storage.folders import AtomicFolder, new_work_folder
from gapwise.storage.outputs import NumberedFolders, read_folders
from gapwise.streaming.checkpointing import CheckpointConfig
from gapwise.streaming.replay import replay

_STORED = (
    f"uid string, {BURST_FIELDS}, ends_session boolean, "
    "session struct<start_ts bigint, expire_at bigint, events bigint, cin_opened boolean>"
)

# Faulty clocks can produce any date, so clamp days before 1970 or after 2106 to one partition each.
_FIRST_DAY, _LAST_DAY = -1, 50_000


class SessionTable:
    """A session table that matches a full batch recomputation after every micro-batch.

    A late event can extend a session, merge two sessions or, if it is a check-out, split one. The
    account's sessions are rebuilt only from that event to the next gap exceeding the long timeout.
    """

    def __init__(
        self, spark: SparkSession, output: str, rule: SessionRule = DEFAULT_RULE
    ) -> None:
        self._spark = spark
        self._rule = rule
        self._rollup = SessionRollup(rule=rule)
        self._days = NumberedFolders(AtomicFolder(spark, output), "day=")
        self._finished = NumberedFolders(
            AtomicFolder(spark, output) / "_finished", "batch="
        )
        self._versions = cache(lambda day: NumberedFolders(self._days[day], "batch="))

    def start(
        self, events: DataFrame, checkpointing: CheckpointConfig
    ) -> StreamingQuery:
        """Start the job, resuming from the checkpoint if one exists."""
        usable_df = usable(events).select("event_id", "uid", "log_name", "ts")
        return checkpointing.for_each_batch(usable_df, self.apply)

    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Idempotently upsert one micro-batch of usable events into the table."""
        if self._finished[batch_id].exists():
            return
        stored_days = set(self._days.numbers())
        with cached(self._rollup.bursts(events)) as bursts_df:
            days = stored_days and stored_days & self._days_near(bursts_df, behind=True)
            while True:
                matched_df, idle_df = split_by_keys(
                    self._load(days, batch_id), bursts_df.select("uid")
                )
                with cached(self._mark_affected(matched_df, bursts_df)) as flagged_df:
                    affected_df = flagged_df.where("affected")
                    extra_days = stored_days - days and (
                        stored_days - days
                    ) & self._days_near(affected_df)
                    if not extra_days:
                        self._replace(flagged_df, idle_df, batch_id)
                        return
                days = days | extra_days

    def read(self) -> DataFrame:
        """Return the sessions as of the last committed micro-batch."""
        bursts_df = self._load(
            self._days.numbers(), max(self._finished.numbers(), default=-1) + 1
        )
        return bursts_df.where("ends_session").select(
            "uid",
            session_id(col("uid"), col("session.start_ts")).alias("session_id"),
            "session.start_ts",
            col("last_event.ts").alias("last_ts"),
            "session.expire_at",
            "session.events",
            "session.cin_opened",
        )

    def _day(self, burst: Column) -> Column:
        bursts_per_day = max(1, DAY_MS // (self._rule.short_minutes * MINUTE_MS))
        return least(
            greatest(floor_div(burst, bursts_per_day), lit(_FIRST_DAY)), lit(_LAST_DAY)
        )

    def _days_near(self, bursts_df: DataFrame, behind: bool = False) -> set[int]:
        """Return the days within the long timeout after the bursts, and before them if ``behind``."""
        max_offset = math.ceil(self._rule.long_minutes / self._rule.short_minutes)
        day_bounds = (
            self._day(col("burst") + offset)
            for offset in (-max_offset * behind, max_offset)
        )
        return _collect_distinct_days(bursts_df, explode(sequence(*day_bounds)))

    def _load(self, days: Iterable[int], before: int) -> DataFrame:
        folders = [
            versions[latest_version] / "bursts"
            for versions in map(self._versions, days)
            for latest_version in [n for n in versions.numbers() if n < before][-1:]
        ]
        return read_folders(self._spark, _STORED, folders)

    def _mark_affected(self, old: DataFrame, new: DataFrame) -> DataFrame:
        """Merge stored and new bursts, flagging those that need rebuilding as ``affected``.

        ``leads_in`` flags an unaffected burst directly followed by an affected one within the long
        timeout.
        """
        window = Window.partitionBy("uid").orderBy("burst")
        merged_df = self._rollup.merge(
            old.unionByName(
                new.withColumn("is_new", lit(True)), allowMissingColumns=True
            ),
            *(
                F.max(name).alias(name)
                for name in ("is_new", "ends_session", "session")
            ),
        )
        prev_max_expiry_ms = saturating_add(
            lag("last_event.ts").over(window), self._rule.long_minutes * MINUTE_MS
        )
        affected_marker = when(col("is_new"), True).when(~col("follows"), False)
        is_affected = (
            last(affected_marker, ignorenulls=True).over(window).eqNullSafe(True)
        )
        precedes_affected = lead(col("affected") & col("follows"), default=False).over(
            window
        )
        return (
            merged_df.withColumn("follows", col("start_ts") <= prev_max_expiry_ms)
            .withColumn("affected", is_affected)
            .withColumn("leads_in", ~col("affected") & precedes_affected)
        )

    def _rebuild(self, bursts_df: DataFrame) -> DataFrame:
        """Reassign bursts to sessions, seeding from the running aggregates of ``leads_in`` bursts."""
        window = Window.partitionBy("uid").orderBy("burst")
        running_aggs = {
            "start_ts": col("session.start_ts"),
            "events": col("session.events"),
            "first_cin_ts": when(col("session.cin_opened"), col("session.start_ts")),
        }
        seeded_df = bursts_df.withColumn("own", struct(*running_aggs)).withColumns(
            {
                name: when(col("leads_in"), value).otherwise(col(name))
                for name, value in running_aggs.items()
            }
        )
        running_count = col("counted")
        session = struct(
            col("session_start_ts").alias("start_ts"),
            col("session_expire_at").alias("expire_at"),
            (
                running_count
                - session_start_value(running_count - col("events"), window)
            ).alias("events"),
            "cin_opened",
        )
        ends_session = lead("opens_session", default=True).over(window)
        return (
            self._rollup.assign(
                seeded_df.withColumn("counted", F.sum("events").over(window))
            )
            .withColumns({"session": session, "ends_session": ends_session})
            .withColumns({name: col("own")[name] for name in running_aggs})
        )

    def _replace(
        self, flagged_df: DataFrame, idle_df: DataFrame, batch_id: int
    ) -> None:
        """Write a new version of each changed day partition, visible only once all are written."""
        needs_rebuild = col("affected") | col("leads_in")
        day_col = self._day(col("burst"))
        changed_days = _collect_distinct_days(flagged_df.where(needs_rebuild), day_col)
        combined_df = idle_df
        for part_df in (
            flagged_df.where(~needs_rebuild),
            self._rebuild(flagged_df.where(needs_rebuild)),
        ):
            combined_df = combined_df.union(part_df.select(*idle_df.columns))
        output_df = combined_df.withColumn("day", day_col).where(
            col("day").isin(*changed_days)
        )
        writer = (
            output_df.hint("rebalance", "day").write.mode("append").partitionBy("day")
        )
        with self._finished.create(batch_id) as staging_dir:
            writer.parquet(staging_dir.path)
            for day in changed_days:
                if not self._versions(day)[batch_id].exists():
                    with self._versions(day).create(batch_id) as version_dir:
                        (staging_dir / f"day={day}").publish_as(version_dir / "bursts")
        # Retain the previous version for queries that are still reading it.
        for versions in map(self._versions, changed_days):
            versions.discard_before(versions.numbers()[-2:][0])
        self._finished.discard_before(batch_id)


def _collect_distinct_days(rows: DataFrame, day_col: Column) -> set[int]:
    return {day for (day,) in rows.select(day_col).distinct().collect()}


def session_table_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``app_events`` and return the final session table."""
    job = SessionTable(spark, new_work_folder(spark, "session-table"))
    events_df = app_events(spark, data_dir).drop("uuid", "system_type")
    replay(events_df, "arrived_at", job.start, min_batches=3)
    return job.read()
