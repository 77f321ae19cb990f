"""Compare each job that has a SQL definition with the result of running that SQL in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from filingscope.operators import sieve, skew
from filingscope.registry import all_jobs
from filingscope.sql_definitions import has_definition
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    run_sql_definition,
    session_settings,
)

JOBS = {name: job for name, job in all_jobs().items() if has_definition(name)}

parametrize_jobs = pytest.mark.parametrize("name", JOBS)


def run_selected_jobs(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the selected tests' jobs concurrently, since a single job leaves most cores idle on small tables."""

    def run_job(name: str) -> tuple:
        result_df = JOBS[name](spark, data_dir)
        return result_df.columns, result_df.collect()

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            item.callspec.id: pool.submit(run_job, item.callspec.id)
            for item in selected_tests
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_selected_jobs(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_odd(request, spark, odd_dir):
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, LARGE_TABLE_CONF
    ):
        patch.setattr(skew, "CROWDED_ROWS", 1)
        patch.setattr(skew, "CROWDED_FILING_ROWS", 1)
        patch.setattr(sieve, "MAX_LISTED_KEYS", 0)
        patch.setattr(sieve, "BITMAP_WORDS", 1)
        return run_selected_jobs(request, spark, odd_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


def check_against_sql(future: Future, data_dir: str, name: str) -> list:
    (columns, rows), expected = future.result(), run_sql_definition(data_dir, name)
    assert columns == expected.column_names
    assert_same_rows(rows, expected)
    return rows


@parametrize_jobs
def test_sample_tables(name, on_sample, sample_dir):
    assert check_against_sql(on_sample[name], sample_dir, name)


@parametrize_jobs
def test_edge_case_tables_with_salted_hot_keys(name, on_odd, odd_dir):
    assert check_against_sql(on_odd[name], odd_dir, name)


@parametrize_jobs
def test_empty_tables(name, on_empty, empty_dir):
    check_against_sql(on_empty[name], empty_dir, name)
