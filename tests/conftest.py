import os
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from parcelweave.session import build_session
from parcelweave.sources import files
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import connect, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Start outside the repo so tasks cannot import the package, as on a cluster that lacks it.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def scans(monkeypatch, no_broadcast) -> list[str]:
    """Record the root paths of each file scan in DataFrames the test writes or collects."""
    scanned_paths = []

    def track_scans(action):
        def wrapper(df: DataFrame):
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName() == "LogicalRelation":
                    scanned_paths.append(
                        leaf.relation().location().rootPaths().mkString(" ")
                    )
            return action(df)

        return wrapper

    monkeypatch.setattr(DataFrame, "write", property(track_scans(DataFrame.write.fget)))
    for name in ("collect", "isEmpty", "toArrow"):
        monkeypatch.setattr(DataFrame, name, track_scans(getattr(DataFrame, name)))
    return scanned_paths


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(params=["offsets", "concatenation", "neither"])
def any_storage(request, monkeypatch):
    """Simulate storage that allows parallel writes to a file by offset, concatenation or neither."""
    monkeypatch.setattr(
        files, "allows_offset_writes", lambda _: request.param == "offsets"
    )
    if request.param == "concatenation":
        checksummed_hadoop_path = files.hadoop_path

        def raw_hadoop_path(spark, path):
            fs, location = checksummed_hadoop_path(spark, path)
            return fs.getRawFileSystem(), location

        monkeypatch.setattr(files, "hadoop_path", raw_hadoop_path)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory of the sf0.01 tables, with edge-case rows added to each."""
    base_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    return write_tables(tmp_path_factory.mktemp("tables"), base_dir, **EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect(data_dir)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output folder")
