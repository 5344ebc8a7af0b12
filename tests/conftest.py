"""Shared Spark session and test dataset fixtures."""

import os
from functools import cache
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from gapwise import build_session
from gapwise.operators.skew import TASK_ROWS_SETTING
from gapwise.sources.tables import table_path
from gapwise.spark import default_settings, get_shuffle_partitions
from gapwise.storage.folders import SHARED_FOLDER_SETTING
from tests import brute_force, made_up


class LogDataset(NamedTuple):
    """A dataset directory, with its events and brute-force reference sessions in memory."""

    folder: str
    events: list[dict]
    sessions: list[list[dict]]


@cache
def _load_log(data_dir):
    events = pq.read_table(table_path(data_dir, "app_events")).to_pylist()
    return LogDataset(data_dir, events, brute_force.sessions(events))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "gapwise tests",
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use an unusual UTC offset, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    yield session
    session.stop()


@pytest.fixture
def sliced(spark):
    """Lower the hot-key threshold to a few dozen rows and 1/16 of the total row count."""
    original_partitions = get_shuffle_partitions(spark)
    spark.conf.set("spark.sql.shuffle.partitions", 16)
    with default_settings(spark, {TASK_ROWS_SETTING: "40"}):
        yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(params=["whole", "sliced"])
def whole_and_sliced(request):
    if request.param == "sliced":
        request.getfixturevalue("sliced")


@pytest.fixture(scope="session")
def sample_tables():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_tables(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("hostile"), made_up.tables(1_500)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def sample_log(sample_tables):
    return _load_log(sample_tables)


@pytest.fixture(params=["sample_tables", "hostile_tables"])
def log(request):
    return _load_log(request.getfixturevalue(request.param))
