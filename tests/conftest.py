"""Shared fixtures for the Spark session and test data."""

import os

import pytest

from rooftally.session import MAX_BROADCAST_BYTES_KEY, MAX_GROUP_ROWS_KEY, build_session
from rooftally.sources.datasets import Output
from tests.builders import write_dirty_landing
from tests.compare import physical_plan


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving time to expose date logic that depends on the session time zone.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny jobs, too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_market():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def market():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_market():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory):
    return write_dirty_landing(tmp_path_factory.mktemp("odd_market"))


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "output"))


@pytest.fixture
def large_data_plans(spark):
    """Lower the size thresholds so that small inputs use the query plans for large groups and tables."""
    thresholds = {MAX_GROUP_ROWS_KEY: "8", MAX_BROADCAST_BYTES_KEY: "0"}
    for key, value in thresholds.items():
        spark.conf.set(key, value)
    yield
    for key in thresholds:
        spark.conf.unset(key)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small shuffles stay partitioned like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(params=["plain", "large"])
def either_plan(request):
    if request.param == "large":
        request.getfixturevalue("large_data_plans")


@pytest.fixture
def scans(spark, monkeypatch):
    """Capture the FileScan plan lines of every DataFrame that is written, checkpointed, counted or collected."""
    df_class, scan_lines = type(spark.range(0)), []

    def capture_scans(action):
        def wrapper(df):
            scan_lines.extend(
                line for line in physical_plan(df).splitlines() if "FileScan" in line
            )
            return action(df)

        return wrapper

    for name in ("checkpoint", "count", "collect"):
        monkeypatch.setattr(df_class, name, capture_scans(getattr(df_class, name)))
    monkeypatch.setattr(df_class, "write", property(capture_scans(df_class.write.fget)))
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield scan_lines
    spark.conf.unset("spark.sql.maxMetadataStringLength")
