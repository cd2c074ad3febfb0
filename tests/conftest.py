from __future__ import annotations

import os

import pytest

from hazeline.operators.joins import BROADCAST_BYTES_SETTING
from hazeline.operators.windows import DEFAULT_SLICE_HOURS, SLICE_HOURS_SETTING
from hazeline.schemas import TABLES
from hazeline.session import get_session
from hazeline.sources.store import STATION_BUCKETS_SETTING
from tests.awkward import write_edge_case_tables
from tests.helpers import load_table, save_table


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving so that any dependence on the session time zone fails a test.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[3]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory, small_tables) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), small_tables)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory, small_tables) -> str:
    """Write empty input tables, populating only the station registry, standards and stored models."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        is_static = name in ("stations", "tree_nodes", "stored_scaler", "index_bands")
        save_table(data_dir, name, load_table(small_tables, name) if is_static else [])
    return str(data_dir)


def _temporary_conf(spark, key: str, value: str):
    spark.conf.set(key, value)
    yield
    spark.conf.unset(key)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep several partitions, as large ones would."""
    yield from _temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )


@pytest.fixture(
    params=[3, DEFAULT_SLICE_HOURS], ids=["narrow slices", "default slices"]
)
def any_slice_width(spark, request):
    yield from _temporary_conf(spark, SLICE_HOURS_SETTING, str(request.param))


@pytest.fixture
def tiny_batches(spark):
    """Limit the Arrow batch size so that even small tables span many batches."""
    yield from _temporary_conf(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"
    )


@pytest.fixture
def no_broadcasts(spark):
    """Force shuffle joins to simulate tables that are too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield from _temporary_conf(spark, BROADCAST_BYTES_SETTING, "-1")
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def small_splits(spark):
    """Reduce the input split size so that a file of a few hundred KB is read by several tasks, like a large one."""
    yield from _temporary_conf(spark, "spark.sql.files.maxPartitionBytes", "64k")


@pytest.fixture
def station_buckets(spark):
    yield from _temporary_conf(spark, STATION_BUCKETS_SETTING, "4")
