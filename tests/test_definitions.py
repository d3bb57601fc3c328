"""Tests that every report, job and stream with a SQL definition returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from holdfast.catalog import JOBS, REPORTS, STREAMS
from holdfast.definitions import has_sql_definition
from tests.builders import large_table_paths, get_physical_plan
from tests.comparing import assert_same_rows, run_reference_query
from tests.odd_tables import write_edge_case_tables

JOBS_WITH_DEFINITIONS = {
    name: job
    for name, job in (JOBS | STREAMS | REPORTS).items()
    if has_sql_definition(name)
}


def run_all(spark, data_dir):
    """Return a completed future of (rows, physical plan) per job. Small jobs finish much faster concurrently."""

    def run_job(job):
        result_df = job(spark, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_job, job)
            for name, job in JOBS_WITH_DEFINITIONS.items()
        }


@pytest.fixture(scope="module")
def sample_runs(spark, sample_dir):
    return run_all(spark, sample_dir)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_runs(spark, odd_dir):
    with large_table_paths(spark):
        return run_all(spark, odd_dir)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_matches_sql_on_sample_tables(name, sample_runs, sample_dir):
    rows, _ = sample_runs[name].result()
    assert rows.num_rows > 0
    assert_same_rows(rows, run_reference_query(name, sample_dir))


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_large_table_code_paths_match_sql_on_edge_case_tables(name, odd_runs, odd_dir):
    rows, plan = odd_runs[name].result()
    assert_same_rows(rows, run_reference_query(name, odd_dir))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
