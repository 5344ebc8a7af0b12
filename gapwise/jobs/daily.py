"""Incremental batch sessionisation of each day's arrivals, using the previous run's state."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    regexp_extract,
    struct,
    timestamp_millis,
    unix_millis,
)

from gapwise.functions.times import local_date, midnight_ms
from gapwise.operators.decode import usable
from gapwise.operators.sessionize import sessionize, with_formatted_time
from gapwise.operators.skew import split_by_keys
from gapwise.rule import BY_ARRIVAL, DEFAULT_RULE, SessionRule
from gapwise.schemas import (
    ENRICHED_EVENT_SCHEMA,
    SAVED_SESSIONS_SCHEMA,
    get_column_names,
)
from gapwise.sources.tables import app_events
from gapwise.spark import cached, create_empty_df
from gapwise.storage.folders import AtomicFolder, new_work_folder
from gapwise.storage.outputs import VersionedOutput, read_folders

# Output tables of a run: enriched events, metrics and latest session per account and date, and
# the latest session of every account seen so far.
_TABLE_SCHEMAS = {
    "events": f"event_id bigint, uid string, {ENRICHED_EVENT_SCHEMA}, run_date date",
    "accounts": (
        f"{SAVED_SESSIONS_SCHEMA}, events bigint, sessions_started bigint, carried_in boolean, "
        "run_date date"
    ),
    "state": SAVED_SESSIONS_SCHEMA,
}
_DATES_FILE = "dates.json"
_ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class _Run:
    folder: AtomicFolder
    first: date
    last: date

    def read(self, table: str) -> DataFrame:
        return read_folders(
            self.folder.spark, _TABLE_SCHEMAS[table], [self.folder / table]
        )


class DailySessions:
    """Sessionise events daily in arrival order, carrying session state across midnight.

    For each date, the latest run that covers it takes precedence. If a date is reprocessed with
    different input, all later dates must be reprocessed too.
    """

    def __init__(
        self, spark: SparkSession, output: str, rule: SessionRule = DEFAULT_RULE
    ) -> None:
        self._spark, self._rule = spark, rule
        self._output = VersionedOutput(spark, output)

    def run(
        self, events: DataFrame, start_date: date, end_date: date | None = None
    ) -> None:
        """Process events for one local arrival date, or an inclusive date range, in one pass."""
        end_date = end_date or start_date
        if end_date < start_date:
            raise ValueError(
                f"the last date, {end_date}, is before the first, {start_date}"
            )
        start_ts, end_ts = (
            timestamp_millis(lit(midnight_ms(d)))
            for d in (start_date, end_date + _ONE_DAY)
        )
        arrivals = events.where(
            (col("arrived_at") >= start_ts) & (col("arrived_at") < end_ts)
        )
        valid_events = usable(arrivals).withColumn(
            "run_date", local_date(unix_millis("arrived_at"))
        )
        active_state, idle_state = split_by_keys(
            self.state_before(start_date), valid_events.select("uid")
        )
        sessions = sessionize(
            valid_events, BY_ARRIVAL, self._rule, saved=active_state
        ).keeping("event_id", "log_name", "ip", "ts", "opens_session", "run_date")

        with cached(sessions.frame), self._output.replace() as version:
            accounts = sessions.states(
                "run_date",
                events=count("*"),
                sessions_started=count_if("opens_session"),
                carried_in=~min_by("opens_session", "seq_in_key"),
            ).where(col("run_date").isNotNull())
            partitioned_tables = {
                "events": with_formatted_time(sessions.events),
                "accounts": accounts,
            }
            for name, df in partitioned_tables.items():
                rebalanced = df.select(*get_column_names(_TABLE_SCHEMAS[name])).hint(
                    "rebalance", "run_date"
                )
                rebalanced.write.partitionBy("run_date").parquet((version / name).path)
            sessions.states().unionByName(idle_state).write.parquet(
                (version / "state").path
            )
            version.write_json(
                _DATES_FILE, [start_date.isoformat(), end_date.isoformat()]
            )

    def state_before(self, day: date) -> DataFrame:
        """Return each account's latest session as of the start of ``day``."""
        return self._state_before(day, self._runs())

    def enriched_events(self) -> DataFrame:
        """Return the enriched events for all processed dates."""
        return self._in_force("events")

    def report(self) -> DataFrame:
        """Report events, new and carried-over sessions, and latest session per date and account."""
        return self._in_force("accounts").select(
            "run_date",
            "uid",
            "events",
            "sessions_started",
            "carried_in",
            "session_id",
            "expire_at",
            "seq",
            "cin_opened",
        )

    def _runs(self) -> list[_Run]:
        return [
            _Run(folder, *map(date.fromisoformat, folder.read_json(_DATES_FILE)))
            for folder in self._output.versions()
        ]

    def _in_force(self, table: str) -> DataFrame:
        """Read each date partition from the latest run that covers it, in a single scan."""
        partitions: dict[date, AtomicFolder] = {}
        for run in self._runs():
            partitions = {
                day: partitions[day]
                for day in partitions
                if not run.first <= day <= run.last
            }
            for name in (run.folder / table).names():
                partitions[date.fromisoformat(name.partition("=")[2])] = (
                    run.folder / table / name
                )
        if not partitions:
            return create_empty_df(self._spark, _TABLE_SCHEMAS[table])
        run_date = regexp_extract("_metadata.file_path", "run_date=([^/]+)/[^/]+$", 1)
        df = read_folders(self._spark, _TABLE_SCHEMAS[table], list(partitions.values()))
        return df.withColumn("run_date", run_date.cast("date"))

    def _state_before(self, day: date, runs: Sequence[_Run]) -> DataFrame:
        previous_day = day - _ONE_DAY
        candidates = [
            (min(run.last, previous_day), run_index)
            for run_index, run in enumerate(runs)
            if run.first < day
        ]
        if not candidates:
            return create_empty_df(self._spark, SAVED_SESSIONS_SCHEMA)
        _, run_index = max(candidates)
        run = runs[run_index]
        if run.last < day:
            return run.read("state")

        # The date falls within a multi-day run, which saved no state for it, so rebuild the state.
        latest_state = (
            run.read("accounts")
            .where(col("run_date") < day)
            .groupBy("uid")
            .agg(
                max_by(
                    struct(*get_column_names(SAVED_SESSIONS_SCHEMA)), "run_date"
                ).alias("state")
            )
            .select("state.*")
        )
        initial_state = self._state_before(run.first, runs[:run_index])
        return initial_state.join(latest_state, "uid", "left_anti").unionByName(
            latest_state
        )


def session_daily_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily ``app_events`` report: catch up, then process the last date incrementally."""
    events = app_events(spark, data_dir)
    job = DailySessions(spark, new_work_folder(spark, "daily-sessions"))
    date_bounds = (
        local_date(unix_millis(agg_fn("arrived_at"))) for agg_fn in (F.min, F.max)
    )
    start_date, end_date = events.agg(*date_bounds).collect()[0]
    if start_date != end_date:
        job.run(events, start_date, end_date - _ONE_DAY)
    if end_date is not None:
        job.run(events, end_date)
    return job.report()
