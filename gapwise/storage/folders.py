"""Directory utilities for Spark's configured file systems and the shared checkpoint directory."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="gapwise-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`truncate_lineage`, but write Parquet to allow column pruning on large data."""
    return _written(rows, new_work_folder(rows.sparkSession, prefix))


@contextmanager
def scratch_table(rows: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the data when the context exits."""
    with AtomicFolder.scratch(rows.sparkSession, prefix) as folder:
        yield _written(rows, (folder / "rows").path)


@contextmanager
def loop_table(prefix: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes each iteration's result and deletes the previous one.

    A checkpoint would preserve Spark's size estimate, which is raised to a power by every
    iteration that contains a join.
    """
    with ExitStack() as stack:

        def materialize_iteration(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(scratch_table(rows, prefix))

        yield materialize_iteration


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class AtomicFolder:
    """A directory that is created atomically and can only be deleted by the creating instance.

    Like Spark's streaming checkpoints, this requires a file system with atomic renames.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._made_here = False

    @classmethod
    @contextmanager
    def scratch(cls, spark: SparkSession, prefix: str) -> Iterator[AtomicFolder]:
        """Yield a temporary directory under the shared directory and delete it on exit."""
        folder = cls(spark, new_work_folder(spark, prefix))
        folder._make()
        try:
            yield folder
        finally:
            folder.discard()

    def __truediv__(self, name: str) -> AtomicFolder:
        return AtomicFolder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    @contextmanager
    def create(self) -> Iterator[AtomicFolder]:
        """Yield a hidden staging directory and rename it to this path on success."""
        parent = self.path.rpartition("/")[0] or "."
        staging_dir = AtomicFolder(self.spark, f"{parent}/.draft-{uuid.uuid4().hex}")
        staging_dir._make()
        try:
            yield staging_dir
            staging_dir.publish_as(self)
        except BaseException:
            staging_dir.discard()
            raise
        self._made_here = True

    def publish_as(self, target: AtomicFolder) -> None:
        """Atomically rename this directory to ``target``, which must not exist."""
        fs, path = self._resolve()
        target_path = target._resolve()[1]
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise FileExistsError(
                f"cannot create {target.path}: is another job writing there?"
            )

    def discard(self) -> None:
        """Delete the directory only if this instance created it."""
        if self._made_here:
            fs, path = self._resolve()
            fs.delete(path, True)
            self._made_here = False

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON document to a new file in this directory."""
        fs, path = (self / name)._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read a JSON document written by :meth:`write_json`."""
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _make(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)
        self._made_here = True

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
