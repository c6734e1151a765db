import os
import time

import pytest
from pyspark.sql import SparkSession

from tests import awkward, rows

JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Djdk.lang.Process.launchMechanism=vfork",
]
CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        # Reduce planning and compilation overhead, which dominates across hundreds of tiny jobs.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.extraJavaOptions", " ".join(JVM_OPTIONS))
        .config("spark.driver.memory", "4g")
        # Hadoop spawns a process for each local file, so write fewer files and disable checksums.
        .config("spark.default.parallelism", "3")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config(
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config(
            "spark.sql.streaming.checkpointFileManagerClass", CHECKPOINT_FILE_MANAGER
        )
        # Use a time zone with daylight saving time to expose any dependence on the session zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return session


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return rows.write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return rows.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def database(tmp_path):
    """Return the JDBC URL of an embedded in-memory Derby database, which opens no port."""
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


@pytest.fixture
def task_output(spark, tmp_path_factory, monkeypatch):
    """Yield a function that waits for Python tasks to print given strings and returns all output.

    The JVM forwards task output to the stderr stream that was set when the workers started.
    Changing the environment forces it to start new workers, which use the redirected stream.
    """
    output_file = tmp_path_factory.mktemp("tasks") / "printed.txt"
    jvm_system = spark._jvm.System
    original_stderr = jvm_system.err
    jvm_system.setErr(spark._jvm.java.io.PrintStream(str(output_file)))
    monkeypatch.setitem(spark.sparkContext.environment, "PRINTING_TO", str(output_file))

    def wait_for_output(*texts: str) -> str:
        deadline = time.monotonic() + 10
        while (
            not all(text in output_file.read_text() for text in texts)
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        return output_file.read_text()

    yield wait_for_output
    jvm_system.setErr(original_stderr)
