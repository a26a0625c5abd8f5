"""Tests that each job with a reference SQL query returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyglass.catalog import JOBS
from tests.building import write_exports
from tests.comparison import REFERENCE_SQL, assert_table_equal, run_sql


@pytest.fixture(scope="module")
def sources(data_dir, awkward, awkward_rows, tmp_path_factory) -> dict[str, str]:
    empty_tables = {name: table.slice(0, 0) for name, table in awkward_rows.items()}
    empty_source = write_exports(tmp_path_factory.mktemp("empty"), **empty_tables)
    return {
        "exports": str(data_dir / "sf0.01"),
        "awkward": awkward,
        "empty": empty_source,
    }


@pytest.fixture(scope="module")
def results(request, spark, sources):
    """Run the selected test cases' jobs concurrently, since a small job leaves most cores idle."""

    def run_job(name: str, tables: str):
        return JOBS[name](spark, sources[tables]).toArrow()

    cases = [item for item in request.session.items if "results" in item.fixturenames]
    pool = ThreadPoolExecutor(4)
    yield {case.nodeid: pool.submit(run_job, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_only_separately_tested_jobs_lack_reference_sql():
    assert JOBS.keys() - REFERENCE_SQL.keys() == {
        "approval_model",
        "dashboard_refresh",
        "distinct_applicants_estimate",
        "latency_percentile_estimate",
        "service_day_replay",
        "slow_query_diagnosis",
    }


@pytest.mark.parametrize("tables", ["exports", "awkward", "empty"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_result_matches_reference_sql(request, results, sources, name, tables):
    expected = run_sql(REFERENCE_SQL[name], sources[tables])
    assert tables == "empty" or expected.num_rows > 0
    assert_table_equal(results[request.node.nodeid].result(), expected)


@pytest.mark.parametrize("name", sorted(JOBS.keys() - REFERENCE_SQL.keys()))
def test_jobs_without_reference_sql_return_no_data_for_empty_input(
    spark, sources, name
):
    result_df = JOBS[name](spark, sources["empty"])
    assert (
        result_df.filter("points > 0") if name == "dashboard_refresh" else result_df
    ).isEmpty()
