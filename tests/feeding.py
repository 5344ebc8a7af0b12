"""Helpers for testing streaming jobs with controlled input batches and restarts."""

import time
from itertools import count, pairwise

from gapwise.schemas import APP_EVENTS_SCHEMA
from gapwise.sources.files import read_parquet_stream
from gapwise.streaming.checkpointing import CheckpointConfig
from tests.made_up import write_file


class StreamHarness:
    """Manages the input, checkpoint and output directories of a streaming job under test."""

    def __init__(self, spark, base_dir, schema=APP_EVENTS_SCHEMA):
        self._spark = spark
        self._schema = schema
        self._numbers = count()
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir(parents=True)
        self.output = str(base_dir / "output")
        self.checkpoint = base_dir / "checkpoint"
        self.once = CheckpointConfig(str(self.checkpoint), interval_ms=None)

    def stream(self):
        return read_parquet_stream(self._spark, str(self.inbox), self._schema)

    def deliver(self, rows):
        staging_path = self.inbox / ".arriving"
        write_file(staging_path, rows, self._schema)
        staging_path.rename(self.inbox / f"{next(self._numbers)}.parquet")

    def run(self, job, rows=None):
        """Write the input rows, if any, and run the job until all available data is processed."""
        if rows is not None:
            self.deliver(rows)
        query = job.start(self.stream(), self.once)
        query.awaitTermination()
        return query

    def run_live(self, job, batches):
        """Start the job once and process each input batch as a separate micro-batch."""
        query = job.start(
            self.stream(), CheckpointConfig(self.once.folder, interval_ms=10)
        )
        try:
            for rows in batches:
                self.deliver(rows)
                query.processAllAvailable()
        finally:
            query.stop()

    def lose_commit(self, batch_id):
        """Delete the batch's commit log entry to simulate a crash just before the commit."""
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            (self.checkpoint / "commits" / name).unlink()


def split_into_batches(rows, *split_indices):
    return [rows[start:end] for start, end in pairwise([0, *split_indices, len(rows)])]


def run_until(query, is_done, timeout_seconds=90):
    """Run an unbounded streaming query until a condition holds, failing on timeout."""
    deadline = time.monotonic() + timeout_seconds
    try:
        while not query.awaitTermination(1) and not is_done():
            assert time.monotonic() < deadline
    finally:
        query.stop()
