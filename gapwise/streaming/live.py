"""Real-time sessionization jobs that assign each event a session immediately, in arrival order.

Late events are never dropped. A late event joins its account's session if that session is still
in state, and otherwise starts a new session at its own event time.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gapwise.functions.records import (
    ACCOUNT_LINE_TEMPLATE,
    from_records,
    render_template,
    to_records,
)
from gapwise.functions.times import TimeUnit, event_time_ms
from gapwise.operators.decode import (
    decode_events,
    get_rejected_records,
    usable,
    drop_accepted_payloads,
)
from gapwise.operators.eviction import Eviction
from gapwise.operators.offsets import PROCESSING_ORDER, with_monotonic_arrival_time
from gapwise.operators.sessionize import sessionize, with_formatted_time
from gapwise.operators.skew import split_by_keys
from gapwise.operators.watermark import with_high_water_mark
from gapwise.rule import BY_ARRIVAL, DEFAULT_RULE, STATE_TTL_MS, LogLayout, SessionRule
from gapwise.schemas import (
    KEYED_RECORDS_SCHEMA,
    REJECTED_RECORDS_SCHEMA,
    SAVED_SESSIONS_SCHEMA,
    TEXT_LINES_SCHEMA,
    TOPIC_POSITION_SCHEMA,
    get_column_names,
)
from gapwise.sources.clock import with_heartbeats
from gapwise.sources.tables import app_events, read_table
from gapwise.sources.topics import FolderTopic, StartPosition, Topic
from gapwise.storage.folders import new_work_folder
from gapwise.storage.outputs import BatchSink, Sink, print_lines
from gapwise.streaming.checkpointing import IMMEDIATE_TRIGGER, CheckpointConfig
from gapwise.streaming.replay import (
    compute_batch_boundaries,
    replay,
    replay_into_folder,
)
from gapwise.streaming.stateful import MicroBatch, StatefulJob

Clock = Literal["arrival", "wall"]

PUBLISHED_RECORDS_SCHEMA = f"{KEYED_RECORDS_SCHEMA}, {TOPIC_POSITION_SCHEMA}"
SESSION_EVENTS_SCHEMA = (
    "event_id bigint, uid string, ts bigint, session_id string, session_start_ts bigint, "
    "session_expire_at bigint, seq_in_session bigint"
)

PUBLISHING_DELAYS_SCHEMA = "batch_id bigint, events bigint, read_ms bigint, published_ms bigint, delay_ms bigint"

_POSITION_COLUMNS = get_column_names(TOPIC_POSITION_SCHEMA)
_BY_PROCESSING_ORDER = LogLayout(order=PROCESSING_ORDER)


class TopicSessionsJob(StatefulJob):
    """The main job: sessionizes JSON records and publishes the enriched events as keyed JSON.

    Records are processed in broker timestamp order. Without broker timestamps, offset order is
    preserved within each partition and record timestamps are only used to interleave partitions.

    Args:
        sink: Destination for ``PUBLISHED_RECORDS_SCHEMA`` rows, such as a Kafka topic or a
            :class:`BatchSink`.
        side_output: Directory for the ``rejected`` records and the ``debug`` lines.
        clock: Time source for the idle state TTL. ``arrival`` uses broker timestamps, so a
            replay produces the same sessions as the live run. ``wall`` uses processing time.
        time_text_unit: Unit used to interpret ``ts`` when formatting ``ts_str``.
        console: Whether to also print the debug lines to standard output.
        report_delays: Whether to record each micro-batch's publish latency in ``delays``.
    """

    def __init__(
        self,
        spark: SparkSession,
        sink: Sink,
        side_output: str,
        *,
        rule: SessionRule = DEFAULT_RULE,
        lifetime_ms: int = STATE_TTL_MS,
        clock: Clock = "arrival",
        time_text_unit: TimeUnit = "ms",
        console: bool = False,
        report_delays: bool = False,
    ) -> None:
        self._eviction = Eviction(lifetime_ms)
        super().__init__(spark, sessions=state_schema(self._eviction))
        self._sink = sink
        self._rule = rule
        self._clock = clock
        self._unit = time_text_unit
        self.rejected = BatchSink(
            spark, f"{side_output}/rejected", REJECTED_RECORDS_SCHEMA
        )
        self.debug = BatchSink(spark, f"{side_output}/debug", TEXT_LINES_SCHEMA, "text")
        self.delays = BatchSink(
            spark, f"{side_output}/delays", PUBLISHING_DELAYS_SCHEMA
        )
        self._console = console
        self._report_delays = report_delays

    def serve(
        self,
        source: Topic,
        start: StartPosition,
        checkpoint_config: CheckpointConfig,
        heartbeat_seconds: int | None = None,
    ) -> StreamingQuery:
        """Subscribe to ``source`` and start the query. Checkpointed offsets override ``start``.

        Args:
            heartbeat_seconds: How often to evict idle state, even when no records arrive.
        """
        if heartbeat_seconds and self._clock != "wall":
            raise ValueError(
                "only state that ages by the wall clock can be freed by its ticks"
            )
        records = source.subscribe(start, checkpoint_config.folder)
        if heartbeat_seconds:
            records = with_heartbeats(records, heartbeat_seconds)
        if source.has_broker_times:
            records = records.withColumn("turn", col("arrived_at"))
        return self.start(records, checkpoint_config)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # In streaming, current_timestamp() is the micro-batch timestamp and is stable on retry.
        now = current_timestamp()
        seen_at = {"arrival": col("arrived_at"), "wall": now}[self._clock]
        decoded = drop_accepted_payloads(decode_events(stream)).drop(
            "uuid", "system_type"
        )
        return decoded.withColumns({"seen_at": seen_at, "read_ms": unix_millis(now)})

    def marks(self) -> dict[str, Column]:
        return {
            "read_ms": col("read_ms"),
            "now_us": unix_micros("seen_at"),
            "high_water_ms": when(col("readable"), event_time_ms()),
        }

    def process(self, batch: MicroBatch) -> None:
        # Every parsed record advances the watermark, even if it cannot be sessionized.
        parsed = batch.rows.where("readable")
        if "turn" not in parsed.columns:
            parsed = batch.cache(with_monotonic_arrival_time(parsed, batch.size))
        prev_high_water_ms = batch.marks_before["high_water_ms"]
        watermarked = with_high_water_mark(
            parsed, event_time_ms(), PROCESSING_ORDER, prev_high_water_ms, batch.size
        )
        active_state, idle_state = split_by_keys(
            batch.state("sessions"), parsed.select("uid")
        )
        sessions = sessionize(
            usable(watermarked),
            _BY_PROCESSING_ORDER,
            self._rule,
            saved=active_state,
            eviction=self._eviction,
            sample_from=usable(parsed),
            row_count=batch.size,
        ).keeping(*_POSITION_COLUMNS, "log_name", "ip", "ts")
        batch.cache(sessions.frame)

        enriched = with_formatted_time(sessions.events, self._unit)
        self._sink.append(to_records(enriched, *_POSITION_COLUMNS), batch.id)
        if self._report_delays:
            self.delays.append(_compute_publishing_delay(enriched, batch), batch.id)
        self.rejected.append(
            get_rejected_records(batch.rows.dropna(subset=_POSITION_COLUMNS)), batch.id
        )
        self.debug.append(
            enriched.select(render_template(ACCOUNT_LINE_TEMPLATE)), batch.id
        )
        if self._console:
            print_lines(self.debug.read([batch.id]))
        new_state = sessions.states().unionByName(idle_state)
        batch.save("sessions", new_state.where(~is_evicted(self._eviction, batch)))


class EventSessionsJob(StatefulJob):
    """Sessionizes parsed events. Sessions end only on an inactivity gap or state TTL expiry."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rule: SessionRule = DEFAULT_RULE,
        lifetime_ms: int = STATE_TTL_MS,
    ) -> None:
        self._rule = rule
        self._eviction = Eviction(lifetime_ms, timers=False)
        super().__init__(spark, sessions=state_schema(self._eviction))
        self.enriched = BatchSink(spark, output, SESSION_EVENTS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return usable(stream).select("event_id", "arrived_at", "uid", "log_name", "ts")

    def marks(self) -> dict[str, Column]:
        return {"now_us": unix_micros("arrived_at")}

    def process(self, batch: MicroBatch) -> None:
        active_state, idle_state = split_by_keys(
            batch.state("sessions"), batch.rows.select("uid")
        )
        sessions = sessionize(
            batch.rows.withColumn("seen_at", col("arrived_at")),
            BY_ARRIVAL,
            self._rule,
            saved=active_state,
            eviction=self._eviction,
            row_count=batch.size,
        ).keeping("event_id", "ts")
        batch.cache(sessions.frame)
        self.enriched.append(
            sessions.events.select(*get_column_names(SESSION_EVENTS_SCHEMA)), batch.id
        )
        new_state = sessions.states().unionByName(idle_state)
        batch.save("sessions", new_state.where(~is_evicted(self._eviction, batch)))


def _compute_publishing_delay(published: DataFrame, batch: MicroBatch) -> DataFrame:
    read_ms = batch.marks["read_ms"]
    now_ms = unix_millis(current_timestamp())
    metrics = (
        lit(batch.id).cast("bigint"),
        count("*"),
        read_ms,
        now_ms,
        now_ms - read_ms,
    )
    return (
        published.agg(*metrics)
        .toDF(*get_column_names(PUBLISHING_DELAYS_SCHEMA))
        .where(col("events") > 0)
    )


def state_schema(eviction: Eviction) -> str:
    """Return the session state schema, including the columns needed for eviction."""
    return ", ".join(
        [SAVED_SESSIONS_SCHEMA, *map(" ".join, eviction.remembered.items())]
    )


def is_evicted(eviction: Eviction, batch: MicroBatch) -> Column:
    """Return whether a saved session can no longer receive events, assuming monotonic clocks."""
    return eviction.cause(
        col("expire_at"),
        struct(*eviction.remembered),
        timestamp_micros(batch.marks["now_us"]),
        batch.marks.get("high_water_ms"),
    ).isNotNull()


def replay_topic(archive: DataFrame, clock: Clock = "arrival") -> DataFrame:
    """Run the main job on an archived topic and return its decoded output with source offsets."""
    spark = archive.sparkSession
    output = new_work_folder(spark, "topic-sessions")
    sink = BatchSink(spark, f"{output}/records", PUBLISHED_RECORDS_SCHEMA)
    job = TopicSessionsJob(spark, sink, output, clock=clock)
    replay_into_folder(
        archive,
        "arrived_at",
        compute_batch_boundaries(archive, "arrived_at"),
        lambda path, config: job.serve(
            FolderTopic(spark, path, bounded=False), "earliest", config
        ),
    )
    return from_records(sink.read(), *_POSITION_COLUMNS)


def topic_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job on ``raw_log`` with the state TTL based on arrival time."""
    return replay_topic(read_table(spark, data_dir, "raw_log"))


def broker_session_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job in its service configuration, with the state TTL based on wall-clock time.

    The input and output topics are simulated with directories, and the input is loaded from
    ``raw_log``. ``python -m gapwise serve`` runs the same job against Kafka topics.
    """
    return replay_topic(read_table(spark, data_dir, "raw_log"), clock="wall")


def session_publish_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure read-to-publish latency per micro-batch of ``raw_log`` with no trigger delay."""
    archive = read_table(spark, data_dir, "raw_log")
    output = new_work_folder(spark, "prompt-sessions")
    sink = BatchSink(spark, f"{output}/records", PUBLISHED_RECORDS_SCHEMA)
    job = TopicSessionsJob(spark, sink, output, report_delays=True)

    def process_available(path: str, config: CheckpointConfig) -> StreamingQuery:
        topic = FolderTopic(spark, path, bounded=False)
        query = job.serve(
            topic, "earliest", replace(config, interval_ms=IMMEDIATE_TRIGGER)
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return query

    replay_into_folder(
        archive,
        "arrived_at",
        compute_batch_boundaries(archive, "arrived_at", 3),
        process_available,
    )
    return job.delays.read()


def session_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize ``app_events`` as a stream, restarting the query while sessions are open."""
    job = EventSessionsJob(spark, new_work_folder(spark, "event-sessions"))
    replay(
        app_events(spark, data_dir).drop("uuid", "system_type"), "arrived_at", job.start
    )
    return job.enriched.read()
