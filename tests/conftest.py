import os
from pathlib import Path

import pytest
from rollcall.session import build_session
from rollcall.sinks.archive import Archive
from rollcall.sinks.documents import FolderCollection
from rollcall.sinks.store import Store
from rollcall.sources.topic import FolderTopic
from tests import awkward, scrambled
from tests.support import settings

# Disable AQE partition coalescing and automatic broadcast joins so small inputs get the same plans as large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "rollcall-tests",
        "local[8]",
        {
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_export(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module", params=["sample", "awkward", "scrambled", "empty"])
def export(spark, request):
    """Yield each test export. The tiny `awkward` export uses large-data settings so it spans multiple partitions."""
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "awkward" else {}):
        yield request.getfixturevalue(f"{request.param}_export")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, tmp_path / "topic", partitions=2)


@pytest.fixture
def archive(spark, tmp_path) -> Archive:
    return Archive(spark, tmp_path / "archive")


@pytest.fixture
def collection(spark, tmp_path) -> FolderCollection:
    return FolderCollection(spark, tmp_path / "collection")
