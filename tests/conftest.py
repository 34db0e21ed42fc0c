import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support.hamlet import hamlet, write_tables
from tests.support.rows import to_tuples
from zonetally import build_session
from zonetally.catalog import discover_jobs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # The JVM's optimising JIT compiler is not worth its overhead on tiny tables.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample tables for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder with the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def hamlet_data(spark, tmp_path_factory) -> str:
    return write_tables(hamlet(), tmp_path_factory.mktemp("hamlet"))


@pytest.fixture(scope="session")
def data_folders(hamlet_data, tmp_path_factory) -> dict[str, str]:
    """Map each available dataset to its directory. The synthetic datasets are always available."""
    root = os.environ.get("TEST_DATA_DIR")
    configured = {
        kind: f"{root}/{name}"
        for kind, name in (("sample", "sf0.01"), ("odd", "odd"))
        if root
    }
    available = {
        kind: path
        for kind, path in configured.items()
        if kind == "sample" or os.path.isdir(path)
    }
    return {
        **available,
        "hamlet": hamlet_data,
        "empty": write_tables({}, tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def started_jobs(spark, data_folders, request):
    """Run the selected tests' jobs concurrently, since a single job on small tables leaves most cores idle."""

    def run_job(job, data):
        result = discover_jobs()[job](spark, data_folders[data])
        return result.columns, to_tuples(result)

    job_tests = [
        item for item in request.session.items if "job_result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        item.nodeid: pool.submit(run_job, **item.callspec.params) for item in job_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def job_result(
    started_jobs, data_folders, data, request
) -> tuple[list[str], list[tuple]]:
    """Return the columns and rows produced by running the test's ``job`` on its ``data``."""
    if data not in data_folders:
        pytest.skip(f"TEST_DATA_DIR has no {data} tables")
    return started_jobs[request.node.nodeid].result()


def pytest_collection_modifyitems(items):
    """Run tests that use background jobs last, so that no other test changes the config while those jobs run."""
    items.sort(key=lambda item: "job_result" in item.fixturenames)
