"""Shared fixtures for the Spark session, workspaces and input tables."""

import os
import uuid

import pytest

from barolake import scratch
from barolake.session import apply_defaults, start_session
from barolake.sources.sql import Database
from barolake.weather.workspace import Workspace
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a Spark session in a time zone that observes DST, which must not affect any result."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # Keep small results in multiple partitions to mimic large datasets.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    session = start_session("tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    yield apply_defaults(session)
    session.stop()


@pytest.fixture
def work(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "lake"), n_buckets=4)


@pytest.fixture
def database():
    """Return an in-memory Derby database embedded in the test JVM; no server or port is needed."""
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, spark, monkeypatch):
    """Run a test once with small lookup tables broadcast and once with broadcasting disabled."""
    if request.param == "salted":
        monkeypatch.setattr(scratch, "BROADCAST_LIMIT_BYTES", -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield request.param
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write empty input tables, except for the watermarks and catalog that some jobs require."""
    control_tables = {
        name: generate_edge_case_tables(seed=1)[name]
        for name in ("ingest_marks", "source_catalog")
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **control_tables)
