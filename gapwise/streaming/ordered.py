"""Sessions in event-time order on a live stream, at the price of a short wait."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gapwise.operators.decode import usable
from gapwise.operators.sessionize import SessionizationResult, sessionize
from gapwise.operators.skew import split_by_keys
from gapwise.operators.watermark import watermark_ms, with_high_water_mark
from gapwise.rule import BY_ARRIVAL, DEFAULT_RULE, SessionRule
from gapwise.schemas import APP_EVENTS_SCHEMA, SAVED_SESSIONS_SCHEMA, get_column_names
from gapwise.sources.tables import app_events
from gapwise.storage.folders import AtomicFolder, new_work_folder
from gapwise.storage.outputs import BatchSink
from gapwise.streaming.checkpointing import CheckpointConfig
from gapwise.streaming.replay import replay
from gapwise.streaming.stateful import MicroBatch, StatefulJob

ORDERED_EVENTS_SCHEMA = (
    "event_id bigint, uid string, ts bigint, session_id string, session_expire_at bigint, "
    "seq_in_session bigint"
)

_BUFFERED_EVENTS_SCHEMA = "event_id bigint, uid string, log_name string, ts bigint"
_DRAINED_MARKER_FILE = "drained.json"


class OrderedSessionsJob(StatefulJob):
    """Buffers each event until the watermark passes it, so emitted results are final.

    Events that are already behind the watermark on arrival are written to ``late`` instead.
    """

    def __init__(
        self, spark: SparkSession, output: str, rule: SessionRule = DEFAULT_RULE
    ) -> None:
        super().__init__(
            spark, sessions=SAVED_SESSIONS_SCHEMA, waiting=_BUFFERED_EVENTS_SCHEMA
        )
        self._rule = rule
        self.enriched = BatchSink(spark, f"{output}/enriched", ORDERED_EVENTS_SCHEMA)
        self.late = BatchSink(spark, f"{output}/late", APP_EVENTS_SCHEMA)

    def start(
        self, stream: DataFrame, checkpointing: CheckpointConfig
    ) -> StreamingQuery:
        if (
            AtomicFolder(self._spark, checkpointing.folder) / _DRAINED_MARKER_FILE
        ).exists():
            raise RuntimeError(
                f"the stream in {checkpointing.folder} was drained and cannot go on"
            )
        return super().start(stream, checkpointing)

    def drain(self, checkpointing: CheckpointConfig) -> None:
        """Flush the remaining buffered events after the input has permanently ended."""
        final_batch_id = self.batches_done(checkpointing)
        checkpoint_dir = AtomicFolder(self._spark, checkpointing.folder)
        if not (checkpoint_dir / _DRAINED_MARKER_FILE).exists():
            if final_batch_id in self.late.batch_ids():
                raise RuntimeError(
                    "a micro-batch was cut short; run the stream before draining it"
                )
            checkpoint_dir.write_json(
                _DRAINED_MARKER_FILE, {"batch_id": final_batch_id}
            )
        state = {
            name: table.read()
            for name, table in self.state_tables(checkpointing).items()
        }
        self._emit(
            sessionize(state["waiting"], rule=self._rule, saved=state["sessions"]),
            final_batch_id,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return usable(stream)

    def marks(self) -> dict[str, Column]:
        return {"high_water_ms": col("ts")}

    def process(self, batch: MicroBatch) -> None:
        ts = col("ts")
        prev_high_water = batch.marks_before["high_water_ms"]
        flagged_df = batch.cache(
            with_high_water_mark(
                batch.rows, ts, BY_ARRIVAL.order, prev_high_water, batch.size
            )
        )
        self.late.append(
            flagged_df.where("is_late").select(*batch.rows.columns), batch.id
        )

        on_time_df = flagged_df.where(~col("is_late")).select(
            *get_column_names(_BUFFERED_EVENTS_SCHEMA)
        )
        buffered_df = on_time_df.unionByName(batch.state("waiting"))
        watermark = watermark_ms(batch.marks["high_water_ms"])
        batch.save("waiting", buffered_df.where(ts > watermark))

        ready_df = buffered_df.where(ts <= watermark)
        matched_state_df, idle_state_df = split_by_keys(
            batch.state("sessions"), ready_df.select("uid")
        )
        sessions = sessionize(
            ready_df, rule=self._rule, saved=matched_state_df
        ).keeping("event_id", "ts")
        batch.cache(sessions.frame)
        self._emit(sessions, batch.id)
        state_df = sessions.states().unionByName(idle_state_df)
        batch.save("sessions", state_df.where(col("expire_at") > watermark))

    def _emit(self, sessions: SessionizationResult, batch_id: int) -> None:
        self.enriched.append(
            sessions.events.select(*get_column_names(ORDERED_EVENTS_SCHEMA)), batch_id
        )


def session_ordered_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time events of ``app_events``, sessionized in event-time order."""
    job = OrderedSessionsJob(spark, new_work_folder(spark, "ordered-sessions"))
    job.drain(replay(app_events(spark, data_dir), "arrived_at", job.start))
    return job.enriched.read()
