"""Check that jobs match their SQL definitions, run in DuckDB on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fornada.definitions import sql_files
from fornada.registry import all_jobs
from tests.support import assert_matches_definition

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in sql_files()]
JOIN_HEAVY_JOBS = ("fact_sales", "star_export", "cascade_delete", "product_pairs")
DATASET_FIXTURES = [
    "awkward_dir",
    "medium_dir",
    pytest.param("empty_dir", marks=pytest.mark.exhaustive),
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield job futures for the selected tests. Small jobs mostly wait, so run them concurrently."""

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    selected_tests = request.session.items
    cases = [
        test.callspec.params
        for test in selected_tests
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [
        n if n in JOIN_HEAVY_JOBS else pytest.param(n, marks=pytest.mark.exhaustive)
        for n in JOBS_WITH_SQL
    ],
)
def test_large_table_code_paths_match_sql_definition(
    spark, as_if_large, medium_dir, name
):
    assert_matches_definition(JOBS[name](spark, medium_dir).toArrow(), medium_dir, name)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_jobs_without_sql_definition_handle_empty_tables(spark, empty_dir, name):
    expected = 84 if name == "forecast_daily_sales" else 0
    assert len(JOBS[name](spark, empty_dir).collect()) == expected
