"""Compare every job that has an equivalent SQL query against DuckDB's result.

Spark scheduling overhead dominates on small tables, so each test's jobs run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.portable_sql import has_statement, load_statement
from starloom.registry import discover_jobs
from tests import awkward
from tests.support import LARGE_DATA_CONF, assert_matches_sql, settings, write_tables

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]


def run_selected_jobs(request, spark, folder):
    """Run the jobs that the selected tests need from this fixture and return the folder and futures by job name."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return folder, {
            name: pool.submit(lambda job: job(spark, folder).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="module")
def sample_runs(request, spark, data_dir):
    return run_selected_jobs(request, spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def awkward_runs(request, spark, tmp_path_factory):
    with settings(spark, LARGE_DATA_CONF):
        return run_selected_jobs(
            request,
            spark,
            write_tables(tmp_path_factory.mktemp("awkward"), awkward.generate_tables()),
        )


@pytest.fixture(scope="module")
def small_batch_runs(request, spark, data_dir):
    """Run the jobs with a broadcast threshold that fits a batch's keys but not the stored tables."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, conf):
        return run_selected_jobs(request, spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    return run_selected_jobs(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"), {})
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_on_sample_tables(spark, sample_runs, name):
    folder, futures = sample_runs
    assert_matches_sql(spark, folder, futures[name].result(), load_statement(name))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_on_edge_case_tables_with_large_input_plans(spark, awkward_runs, name):
    folder, futures = awkward_runs
    assert_matches_sql(spark, folder, futures[name].result(), load_statement(name))


@pytest.mark.parametrize(
    "name", ["transform_star_schema", "load_with_unique_keys", "run_feed_loads"]
)
def test_with_small_batch_large_warehouse_plans(spark, small_batch_runs, name):
    folder, futures = small_batch_runs
    assert_matches_sql(spark, folder, futures[name].result(), load_statement(name))


@pytest.mark.parametrize("name", JOBS)
def test_on_empty_tables(spark, empty_runs, name):
    folder, futures = empty_runs
    if name in JOBS_WITH_SQL:
        assert_matches_sql(spark, folder, futures[name].result(), load_statement(name))
    else:
        assert futures[name].result().num_rows == 0
