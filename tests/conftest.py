import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from granary.jobs import get_all_jobs
from granary.session import default_settings, get_session
from granary.sinks.output import Output
from granary.sources.database import Database
from granary.sources.tables import SCHEMAS
from tests.awkward_tables import write_edge_case_tables
from tests.support import write_table

MAX_CONCURRENT_JOBS = 6
SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = get_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small inputs exercise partition boundaries as large ones do."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def database(spark: SparkSession, tmp_path: Path) -> Database:
    """Return an in-memory Derby database embedded in the Spark JVM; it starts no server and opens no port."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture
def remote(spark: SparkSession, tmp_path: Path) -> str:
    """Return a ViewFs URI for ``tmp_path`` that is only accessible through the Hadoop FileSystem API."""
    mount_table = f"store{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/data"


@pytest.fixture(scope="session")
def data_sets(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the input directories, keyed by dataset name."""
    provided_dirs = {
        name: str(Path(os.environ["TEST_DATA_DIR"]) / name)
        for name in ("sf0.001", "sf0.01")
    }
    empty_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_table(empty_dir, table, [])
    return {
        **provided_dirs,
        "empty": str(empty_dir),
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
    }


@pytest.fixture(scope="session")
def job_result(
    spark: SparkSession, data_sets: dict[str, str], request: pytest.FixtureRequest
) -> Callable[..., pa.Table]:
    """Return a function that looks up a job's result on a dataset after ``runs`` runs into one output directory.

    Query planning dominates the runtime on small inputs, so the jobs for all selected tests run concurrently.
    """
    jobs = get_all_jobs()
    cases = [
        item.callspec.params
        for item in request.session.items
        if "job_result" in item.fixturenames
    ]

    def run_job(name: str, data_set: str, runs: int) -> pa.Table:
        options = {"output_dir": Output(spark).path} if runs > 1 else {}
        results = [
            jobs[name](spark, data_sets[data_set], **options) for _ in range(runs)
        ]
        return results[-1].toArrow()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        unique_cases = dict.fromkeys(
            (case["name"], case["data_set"], case.get("runs", 1)) for case in cases
        )
        futures = {case: pool.submit(run_job, *case) for case in unique_cases}
    return lambda name, data_set, runs=1: futures[name, data_set, runs].result()
