import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.odd_tables import build_edge_case_tables
from tests.support import write_tables
from tickertone.plans.inputs import default_scoring
from tickertone.session import build_session
from tickertone.sources.lake import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a non-UTC time zone to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request):
    """Run a test against both the sample tables and the edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def started_jobs(request, spark, data_dir):
    """Run the jobs for a module's selected tests concurrently; one job leaves most cores idle."""

    def run_job(job):
        return job(spark, data_dir).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    jobs = [
        test.callspec.params["job"] for test in tests if "result" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(run_job, job) for job in dict.fromkeys(jobs)}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_jobs, job):
    """Return the Arrow table that the job set by ``parametrize_jobs`` produces for ``data_dir``."""
    return started_jobs[job].result()


@pytest.fixture
def lake(tmp_path):
    return Lake.under(str(tmp_path / "lake"))


@pytest.fixture
def scoring(odd_dir):
    return default_scoring(odd_dir)
