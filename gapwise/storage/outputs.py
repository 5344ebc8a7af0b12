"""Outputs and sinks that prevent duplicate or corrupt data on reruns and micro-batch retries."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from gapwise.spark import create_empty_df
from gapwise.storage.folders import AtomicFolder


def read_folders(
    spark: SparkSession,
    schema: str,
    folders: Sequence[AtomicFolder],
    form: str = "parquet",
) -> DataFrame:
    """Read ``folders`` into one DataFrame, which is empty if no folders are given."""
    if not folders:
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema).format(form).load([folder.path for folder in folders])
    )


class NumberedFolders:
    """Manages the subdirectories ``<prefix>0``, ``<prefix>1``, etc. under ``root``."""

    def __init__(self, root: AtomicFolder, prefix: str) -> None:
        self.root, self._prefix = root, prefix
        self._created: dict[int, AtomicFolder] = {}

    def __getitem__(self, number: int) -> AtomicFolder:
        return self.root / f"{self._prefix}{number}"

    def numbers(self) -> list[int]:
        """Return the existing directory numbers in ascending order."""
        names = (name for name in self.root.names() if name.startswith(self._prefix))
        return sorted(int(name.removeprefix(self._prefix)) for name in names)

    @contextmanager
    def create(self, number: int) -> Iterator[AtomicFolder]:
        """Yield a staging directory and commit it under ``number`` on success."""
        folder = self[number]
        with folder.create() as staging_dir:
            yield staging_dir
        self._created[number] = folder

    def discard_before(self, number: int) -> None:
        """Delete the directories numbered below ``number`` that this instance created."""
        for old_number in [n for n in self._created if n < number]:
            self._created.pop(old_number).discard()


class VersionedOutput:
    """Batch job output that each run replaces atomically.

    Each run writes all its tables to a new ``version-N`` directory, and the highest version is
    current. Readers never see partial output, and a failed run leaves the last successful
    version in place. The output's owner is responsible for expiring old versions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = NumberedFolders(AtomicFolder(spark, path), "version-")

    def versions(self) -> list[AtomicFolder]:
        """Return all committed versions, oldest first."""
        return [self._versions[number] for number in self._versions.numbers()]

    def current(self) -> AtomicFolder:
        """Return the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(
                f"no finished run has written to {self._versions.root.path}"
            )
        return versions[-1]

    def replace(self) -> AbstractContextManager[AtomicFolder]:
        """Open a staging directory that is committed as the current version on success."""
        return self._versions.create(max(self._versions.numbers(), default=0) + 1)

    def replace_with(self, table: str, rows: DataFrame) -> DataFrame:
        """Write a new version containing a single table and read it back."""
        with self.replace() as version:
            rows.write.parquet((version / table).path)
        return self.read(table, rows.schema.toDDL())

    def read(self, table: str, schema: str, form: str = "parquet") -> DataFrame:
        """Read a table from the current version."""
        current = self.current()
        return read_folders(current.spark, schema, [current / table], form)


class Sink(Protocol):
    """Destination for the output of a streaming query."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append the rows of a micro-batch."""


class BatchSink:
    """An append-only table with one ``batch=N`` directory per micro-batch.

    Spark retries interrupted micro-batches. A batch directory is either missing or complete,
    so skipping batches that already exist gives exactly-once semantics.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, form: str = "parquet"
    ) -> None:
        self._batches = NumberedFolders(AtomicFolder(spark, path), "batch=")
        self._spark = spark
        self._schema = schema
        self._form = form

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append the rows of a micro-batch unless it is already committed."""
        writer = rows.write.mode("append")
        if self._batches[batch_id].exists():
            # A stateful stream commits its state only when its rows are consumed.
            writer.format("noop").save()
            return
        with self._batches.create(batch_id) as staging_dir:
            writer.format(self._form).save(staging_dir.path)

    def batch_ids(self) -> list[int]:
        """Return the IDs of the committed micro-batches."""
        return self._batches.numbers()

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given micro-batches, or all of them by default."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        folders = [self._batches[batch_id] for batch_id in selected_ids]
        return read_folders(self._spark, self._schema, folders, self._form)

    def discard_before(self, batch_id: int) -> None:
        """Delete the micro-batches before ``batch_id`` that this instance wrote."""
        self._batches.discard_before(batch_id)


class SnapshotTable:
    """A table of current state that each micro-batch rewrites in full.

    The previous snapshot is retained because a retried micro-batch needs it as input.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.versions = BatchSink(spark, path, schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest one with a batch ID less than ``before``."""
        batch_ids = [
            n for n in self.versions.batch_ids() if before is None or n < before
        ]
        return self.versions.read(batch_ids[-1:])

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as the new snapshot unless this micro-batch is already committed."""
        self.versions.append(rows, batch_id)
        self.versions.discard_before(self.versions.batch_ids()[-2:][0])


class ConsoleSink:
    """Writes to standard output. A micro-batch retried after a crash is printed again."""

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Print each row of a single-column DataFrame."""
        print_lines(rows)


def print_lines(lines_df: DataFrame) -> None:
    """Print a single string column without truncation, fetching one partition at a time."""
    for (line,) in lines_df.toLocalIterator():
        print(line)
    sys.stdout.flush()
