"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Kiritimati")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcast(spark) -> Iterator[None]:
    """Disable automatic broadcast joins to simulate tables that are too large to broadcast."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Return a data directory with enough ratings for meaningful held-out accuracy."""
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def unlabelled_tables(tmp_path_factory) -> str:
    rows = samples.make_edge_case_rows()
    rows["score_requests"] = [
        (*request[:3], None) for request in rows["score_requests"]
    ]
    return write_tables(tmp_path_factory.mktemp("unlabelled"), rows)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def raw_folder(tmp_path):
    """Return a directory containing the hand-written sample data as raw files."""
    folder = tmp_path / "raw"
    folder.mkdir()
    for name, lines in samples.RAW_FILES.items():
        (folder / name).write_text("\n".join(lines) + "\n")
    return folder
