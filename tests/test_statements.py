"""Check that each job with a reference SQL query returns the same result as that query in DuckDB."""

import pytest

from shelfwise.catalog import jobs
from shelfwise.statements import has_statement
from tests.support import assert_same_rows, collect_as_dicts, run_reference_sql

parametrize_sql_jobs = pytest.mark.parametrize(
    "name", [name for name in jobs() if has_statement(name)]
)


def assert_job_matches_sql(spark, data_dir, job_name):
    expected = run_reference_sql(data_dir, job_name)
    assert_same_rows(collect_as_dicts(jobs()[job_name](spark, data_dir)), expected)
    return expected


@pytest.mark.parametrize("name", ["evaluation_summary"])
def test_main_jobs_match_reference_sql_on_sample_data(spark, sample_dir, name):
    assert assert_job_matches_sql(spark, sample_dir("sf0.001"), name)


@pytest.mark.slow
@parametrize_sql_jobs
def test_all_sql_jobs_match_reference_sql_on_sample_data(spark, sample_dir, name):
    assert assert_job_matches_sql(spark, sample_dir("sf0.01"), name)
