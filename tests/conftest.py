import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from martwright import Datamart
from martwright.session import session_settings
from martwright.warehouse.datamart import generate_unique_name
from tests.made_up import write_edge_case_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # A time zone with DST exposes code that converts naive timestamps via the session zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_data(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    if request.param == "awkward":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing, which would hide partition boundary bugs in small shuffles."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def mart(tmp_path):
    return Datamart(generate_unique_name("test"), str(tmp_path / "mart"))


@pytest.fixture
def table(mart):
    return mart.table("target")
