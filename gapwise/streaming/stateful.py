"""Streaming jobs that persist state between micro-batches in ordinary tables.

Spark's keyed state sends all rows for a key to one task and updates the watermark only once per
micro-batch. That is not enough for sessionization: a shared account can be a hot key with a third
of the stream, and expiry depends on the stream's maximum event time at each record. These jobs
instead run the batch operators on each micro-batch, using the state that previous batches saved in
the checkpoint folder.

State is stored in plain Parquet tables. A batch sorts only the keys it has events for. It copies
the other keys without a shuffle and drops expired ones, so only live state is ever stored.

All writes are keyed by batch ID. An interrupted micro-batch is retried from the same state, and
its sinks keep any output they have already committed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from gapwise.spark import cached
from gapwise.storage.folders import AtomicFolder
from gapwise.storage.outputs import SnapshotTable, NumberedFolders
from gapwise.streaming.checkpointing import CheckpointConfig


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and the state accumulated by previous batches.

    Attributes:
        rows: the cached input rows; ``size`` is their count.
        marks_before, marks: the high-water marks as literal columns, before and after this batch.
        reached: the Python values of ``marks``.
        cache: caches a DataFrame until the micro-batch completes.
    """

    id: int
    rows: DataFrame
    size: int
    marks_before: Mapping[str, Column]
    marks: Mapping[str, Column]
    reached: Mapping[str, int | None]
    cache: Callable[[DataFrame], DataFrame]
    _tables: Mapping[str, SnapshotTable]

    def state(self, name: str) -> DataFrame:
        """Read a state table as of the previous batch."""
        return self._tables[name].read(before=self.id)

    def save(self, name: str, df: DataFrame) -> None:
        """Save ``df`` as the state table snapshot for the next batch."""
        self._tables[name].replace(df, self.id)


class _CheckpointState(NamedTuple):
    """A checkpoint's state tables and the high-water marks each batch writes last to commit."""

    tables: dict[str, SnapshotTable]
    finished: NumberedFolders


class StatefulJob(ABC):
    """A streaming job with high-water marks and state tables declared by name and schema."""

    def __init__(self, spark: SparkSession, **state_schemas: str) -> None:
        self._spark = spark
        self._state_schemas = state_schemas
        # Only the instance that wrote a version may delete it, so reuse instances across restarts.
        self._saved = cache(self._open)

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the stateless transformations: decode, filter and drop unused columns."""

    @abstractmethod
    def marks(self) -> dict[str, Column]:
        """Return integer columns whose maxima (high-water marks) track the stream's progress."""

    @abstractmethod
    def process(self, batch: MicroBatch) -> None:
        """Write a micro-batch's outputs and save each state table. Not called for empty batches."""

    def state_tables(self, checkpointing: CheckpointConfig) -> dict[str, SnapshotTable]:
        """Return a checkpoint's state tables, which can be queried like any other table."""
        return self._saved(checkpointing.folder).tables

    def batches_done(self, checkpointing: CheckpointConfig) -> int:
        """Return the number of committed micro-batches, which is also the next batch ID."""
        return max(self._saved(checkpointing.folder).finished.numbers(), default=-1) + 1

    def start(
        self, stream: DataFrame, checkpointing: CheckpointConfig
    ) -> StreamingQuery:
        """Start the job, resuming from the checkpoint if one exists."""
        run_batch = partial(self._run_batch, self._saved(checkpointing.folder))
        return checkpointing.for_each_batch(self.prepare(stream), run_batch)

    def _open(self, folder: str) -> _CheckpointState:
        tables = {
            name: SnapshotTable(self._spark, f"{folder}/tables/{name}", schema)
            for name, schema in self._state_schemas.items()
        }
        return _CheckpointState(
            tables,
            NumberedFolders(AtomicFolder(self._spark, folder) / "marks", "batch="),
        )

    def _run_batch(
        self, checkpoint: _CheckpointState, batch_df: DataFrame, batch_id: int
    ) -> None:
        tables, commits = checkpoint
        if commits[batch_id].exists():
            return
        mark_exprs = self.marks()
        saved_marks = commits[batch_id - 1].read_json("marks.json") if batch_id else {}
        marks_before = {
            name: _bigint_literal(saved_marks.get(name)) for name in mark_exprs
        }
        max_exprs = (
            greatest(F.max(expr), marks_before[name])
            for name, expr in mark_exprs.items()
        )
        with ExitStack() as cache_stack:

            def cache_for_batch(df: DataFrame) -> DataFrame:
                return cache_stack.enter_context(cached(df))

            row_count, *mark_values = (
                cache_for_batch(batch_df).agg(count("*"), *max_exprs).collect()[0]
            )
            marks = dict(zip(mark_exprs, mark_values, strict=True))
            marks_after = {name: _bigint_literal(mark) for name, mark in marks.items()}
            if row_count:
                self.process(
                    MicroBatch(
                        batch_id,
                        batch_df,
                        row_count,
                        marks_before,
                        marks_after,
                        marks,
                        cache_for_batch,
                        tables,
                    )
                )
        with commits.create(batch_id) as staging_dir:
            staging_dir.write_json("marks.json", marks)
        commits.discard_before(batch_id - 1)


def _bigint_literal(value: int | None) -> Column:
    return lit(value).cast("bigint")
