"""Test that jobs match their SQL equivalents on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barolake.cli import discover_jobs
from barolake.plans.equivalents import load_equivalent_sql, get_sql_path
from tests.comparison import assert_same_table, query_duckdb

JOBS_WITH_SQL = [job for job in discover_jobs().values() if get_sql_path(job).exists()]


@pytest.fixture(scope="module")
def outcomes(request, spark, medium_dir, awkward_dir, empty_dir):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""
    dataset_dirs = {"usual": medium_dir, "odd": awkward_dir, "empty": empty_dir}

    def compute_actual_and_expected(job, tables):
        tables_dir = dataset_dirs[tables]
        return job(spark, tables_dir).toArrow(), query_duckdb(
            tables_dir, load_equivalent_sql(job)
        )

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (c["job"], c["tables"]): pool.submit(compute_actual_and_expected, **c)
            for c in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["usual", "odd", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(outcomes, job, tables):
    assert_same_table(*outcomes.pop((job, tables)).result())
