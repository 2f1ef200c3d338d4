"""Shared fixtures: the Spark session, the sample tables, and small per-test catalogs."""

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

from cellarscope import Catalog, build_session, settings
from tests.tables import write_tables

# Force the large-table query plans on small inputs. The unusual time zone exposes any
# dependence on the session time zone.
LARGE_TABLE_CONF = {
    settings.SLICE_THRESHOLD_BYTES.key: "0",
    settings.MEASURE_THRESHOLD_BYTES.key: "0",
    settings.BROADCAST_BYTES.key: "0",
    settings.GROUP_ROWS.key: "40",
    "spark.sql.session.timeZone": "America/St_Johns",
}
PLAN_CONFS = {
    "whole": {
        settings.SLICE_THRESHOLD_BYTES.key: str(2**80),
        settings.MEASURE_THRESHOLD_BYTES.key: str(2**80),
    },
    "sliced": {
        settings.SLICE_THRESHOLD_BYTES.key: "0",
        settings.MEASURE_THRESHOLD_BYTES.key: str(2**80),
    },
    "measured": LARGE_TABLE_CONF,
}


@contextmanager
def options(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    request: pytest.FixtureRequest, run_job: Callable
) -> dict[str, Future]:
    """Call ``run_job`` with the ``name`` parameter of each selected test using the calling fixture.

    Jobs run concurrently because a single job over small tables leaves most cores idle.
    """
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = [item.callspec.params["name"] for item in dependent_tests]
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_job, name) for name in names}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark):
    with options(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=PLAN_CONFS)
def each_plan(spark, request):
    with options(spark, PLAN_CONFS[request.param]):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def cellar(spark, tmp_path):
    """Provide a factory that adds rows to the test's own input tables and returns their catalog."""

    def add_rows(**rows_by_table: list[dict]) -> Catalog:
        return Catalog(
            spark,
            write_tables(tmp_path / "data", **rows_by_table),
            str(tmp_path / "warehouse"),
        )

    return add_rows
