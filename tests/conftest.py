import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from storeloss.plans.catalog import get_all_jobs
from tests import datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to expose arithmetic that depends on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark SQL settings."""

    @contextmanager
    def override_conf(settings):
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture(scope="session")
def supplied():
    """Return the path to the supplied dataset of about 300 stores."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Write a synthetic edge-case dataset of a few dozen stores and return its path."""
    return datasets.write(
        tmp_path_factory.mktemp("awkward"), **datasets.edge_case_tables()
    )


@pytest.fixture(scope="session", params=["supplied", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def finished_jobs():
    return {}


@pytest.fixture
def run_job(request, spark, finished_jobs):
    """Return a caching job runner. For speed, all jobs selected for the test run concurrently."""
    cases = (
        item for item in request.session.items if item.function is request.function
    )
    job_names = dict.fromkeys(case.callspec.params["name"] for case in cases)

    def get_result(name, data_dir):
        def run(job):
            return get_all_jobs()[job](spark, data_dir).toArrow()

        if (name, data_dir) not in finished_jobs:
            with ThreadPoolExecutor(6) as pool:
                finished_jobs.update(
                    {(job, data_dir): pool.submit(run, job) for job in job_names}
                )
        return finished_jobs[name, data_dir].result()

    return get_result
