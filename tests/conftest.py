import os
import sys

import pytest
from reeltally.session import build_session
from tests import awkward
from tests.support import write_files, write_tables

# The suite creates thousands of tiny jobs and files. These settings disable the optimizing JIT
# compiler and checksum files, and speed up launching the `chmod` Hadoop runs for each local file.
FAST_JVM_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC"
    + " -Djdk.lang.Process.launchMechanism=VFORK" * (sys.platform == "linux"),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "reeltally-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            **FAST_JVM_SETTINGS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.make_tables())


@pytest.fixture(scope="session")
def raw_dir(tmp_path_factory):
    """Write the edge-case rating and title lines as raw input files and return their folder."""
    tables = awkward.make_tables()
    lines = tables["rating_lines"] + tables["title_lines"]
    return write_files(tmp_path_factory.mktemp("raw") / "new delivery", lines)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the small, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
