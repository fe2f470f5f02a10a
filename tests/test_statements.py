"""Tests that each job with a SQL equivalent returns the same schema and rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_duckdb_query
from tillstar.jobs import all_jobs
from tillstar.sql import has_sql_equivalent, statement

SQL_JOBS = [name for name in all_jobs() if has_sql_equivalent(name)]

ORDERED_JOBS = {
    "country_sales_by_store_type",
    "sale_gap_by_year",
    "staff_by_country",
    "store_type_share",
    "stores_by_country",
    "top_sales_months",
    "top_sales_year_months",
    "top_store_localities",
}

# The edge-case extracts run with automatic broadcast joins disabled, to simulate large tables,
# and in a session time zone that observes daylight saving time.
SETTINGS = {
    "sample_extracts": {},
    "awkward_extracts": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty_extracts": {},
}


@pytest.fixture(scope="module", params=SETTINGS)
def outcomes(request, spark):
    """Run the selected jobs on one extracts folder and yield their futures by job name.

    Jobs run concurrently because a single job leaves cores idle.
    """
    folder = request.getfixturevalue(request.param)
    selected_tests = {item.name for item in request.session.items}

    def run_job_and_sql(name: str) -> tuple:
        session = spark.newSession()
        for key, value in SETTINGS[request.param].items():
            session.conf.set(key, value)
        result_df = all_jobs()[name](session, folder)
        return (result_df.dtypes, result_df.collect()), run_duckdb_query(
            folder, statement(name)
        )

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(run_job_and_sql, name)
        for name in SQL_JOBS
        if f"test_job_matches_its_sql[{request.param}-{name}]" in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_its_sql(outcomes, name):
    (dtypes, rows), (expected_dtypes, expected_rows) = outcomes[name].result()
    assert dtypes == expected_dtypes
    assert_same_rows(rows, expected_rows, ordered=name in ORDERED_JOBS)
