"""Tests that writes are atomic and idempotent, and that the library deletes only its own data."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from gapwise.catalog import QUERIES
from gapwise.storage.folders import (
    SHARED_FOLDER_SETTING,
    AtomicFolder,
    truncate_lineage,
    get_shared_folder,
)
from gapwise.storage.outputs import (
    BatchSink,
    SnapshotTable,
    NumberedFolders,
    VersionedOutput,
)
from tests.compare import values


def test_checkpoints_are_written_to_shared_folder(spark):
    folder = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    paths_before = set(folder.glob("*/rdd-*"))
    checkpointed_df = truncate_lineage(spark.range(3))
    assert set(folder.glob("*/rdd-*")) - paths_before
    assert values(checkpointed_df, "id") == [0, 1, 2]


def test_cluster_requires_shared_folder_setting():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_spark)


def test_failed_run_preserves_previous_version(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.read("numbers", "id bigint")
    output.replace_with("numbers", spark.range(2))
    with pytest.raises(InterruptedError), output.replace() as version:
        spark.range(9).write.parquet((version / "numbers").path)
        raise InterruptedError
    assert values(output.read("numbers", "id bigint"), "id") == [0, 1]
    assert [entry.name for entry in tmp_path.iterdir()] == ["version-1"]


def test_unmanaged_folder_is_not_overwritten_or_deleted(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = AtomicFolder(spark, str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError), folder.create() as staging_folder:
        staging_folder.write_json("note.json", 1)
    folder.discard()
    assert list(tmp_path.rglob("*")) == [tmp_path / "theirs"]


def test_numbered_folder_cleanup_skips_unmanaged_folders(spark, tmp_path):
    (tmp_path / "n=2").mkdir()
    folders = NumberedFolders(AtomicFolder(spark, str(tmp_path)), "n=")
    for number in (8, 9, 10):
        with folders.create(number) as staging_folder:
            staging_folder.write_json("note.json", number)
    folders.discard_before(9)
    assert folders.numbers() == [2, 9, 10]
    assert folders[10].read_json("note.json") == 10


def test_batch_sink_append_is_idempotent(spark, tmp_path):
    sink = BatchSink(spark, str(tmp_path), "id bigint")
    assert values(sink.read()) == []
    for batch_id in (0, 1, 1):
        sink.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert values(sink.read(), "id") == [0, 1]


def test_snapshot_table_retains_previous_version_for_batch_retry(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for batch_id in (0, 1, 2, 2):
        table.replace(table.read(before=batch_id).union(spark.range(1)), batch_id)
    assert (table.read().count(), table.versions.batch_ids()) == (3, [1, 2])


@pytest.mark.parametrize(
    "name",
    "cross_device_sessions session_top_paths session_continuation_model session_segments".split(),
)
def test_intermediate_tables_are_cleaned_up(spark, hostile_tables, name):
    folder = Path(get_shared_folder(spark))
    paths_before = set(folder.iterdir())
    assert QUERIES[name](spark, hostile_tables).count()
    assert set(folder.iterdir()) == paths_before
