import os
from functools import partial

import pytest

from clusterframe import Centroids
from clusterframe.operators.blocks import PointBlocks
from clusterframe.queries.inputs import archive, class_model
from clusterframe.session import build_session
from clusterframe.sources.small import MAX_BYTES_SETTING, MAX_ROWS_SETTING
from tests.frames import session_setting
from tests.odd_tables import write_edge_case_tables

# Test jobs are too short to benefit from the optimizing JIT compiler or gradual heap growth.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.001", help="the subfolder of TEST_DATA_DIR to use"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def broadcast_bound(spark):
    """Override the collect row limit so that small tables exercise the large-table code paths."""
    return partial(session_setting, spark, MAX_ROWS_SETTING)


@pytest.fixture
def byte_bound(spark):
    """Override the collect byte limit so that small tables exercise the large-table code paths."""
    return partial(session_setting, spark, MAX_BYTES_SETTING)


class ScanLog(list):
    """The number of newly cached tables at the time of each `PointBlocks.scan` call."""

    def clock(self) -> float:
        return float(len(self))


@pytest.fixture
def scan_log(spark, monkeypatch):
    log = ScanLog()
    scan = PointBlocks.scan
    get_cached = spark.sparkContext._jsc.getPersistentRDDs
    initially_cached = set(get_cached())

    def scan_spy(*args):
        log.append(len(set(get_cached()) - initially_cached))
        return scan(*args)

    monkeypatch.setattr(PointBlocks, "scan", scan_spy)
    return log


@pytest.fixture(scope="session")
def tiny(spark):
    """Return four corner points and one point equidistant from the first two `tiny_seeds`."""
    rows = [
        (0, [0.0, 0.0], "a"),
        (1, [0.0, 2.0], "b"),
        (2, [10.0, 0.0], "b"),
        (3, [10.0, 2.0], "b"),
        (4, [5.0, 1.0], "b"),
    ]
    return spark.createDataFrame(
        rows, "id long, features array<double>, label string"
    ).checkpoint()


@pytest.fixture(scope="session")
def tiny_seeds():
    return Centroids.numbered([[0, 0], [10, 0], [100, 100]])


@pytest.fixture(scope="session")
def odd_archive(spark, odd_dir):
    return archive(spark, odd_dir)


@pytest.fixture(scope="session")
def odd_model(odd_archive):
    return class_model(odd_archive)
