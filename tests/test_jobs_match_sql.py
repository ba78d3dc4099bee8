"""Tests comparing each job that has an exact result with its cross-check SQL on sample, corrupted and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse import crosscheck
from tallyhouse.jobs import all_jobs
from tests.support import (
    assert_same_table,
    write_corrupted_source,
    run_crosscheck_sql,
    write_source,
)

EXACT_JOBS = sorted(set(all_jobs()) & set(crosscheck.list_statement_names()))
# These jobs overwrite tables or schemas that other jobs are reading, so they use an isolated location.
REBUILDING_PREFIXES = ("warehouse_", "bronze_", "entity_folders_")


def run_selected_jobs(request, spark, source_dir, **options):
    """Run the jobs for the selected tests concurrently, which is much faster than running them sequentially."""
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]

    def run_job_and_sql(name):
        job_options = {} if name.startswith(REBUILDING_PREFIXES) else options
        return all_jobs()[name](
            spark, source_dir, **job_options
        ).toArrow(), run_crosscheck_sql(source_dir, name)

    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_job_and_sql, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def from_stored_tables(request, spark, sample_source, built_location):
    return run_selected_jobs(request, spark, sample_source, location=built_location)


@pytest.fixture(scope="module")
def from_rough_extracts(request, spark, tiny_source, tmp_path_factory):
    return run_selected_jobs(
        request,
        spark,
        write_corrupted_source(tiny_source, tmp_path_factory.mktemp("rough")),
    )


@pytest.fixture(scope="module")
def from_empty_extracts(request, spark, tmp_path_factory):
    return run_selected_jobs(
        request, spark, write_source(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_built_warehouse(from_stored_tables, name):
    assert_same_table(*from_stored_tables[name].result())


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_corrupted_extracts(from_rough_extracts, name):
    assert_same_table(*from_rough_extracts[name].result())


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_on_empty_extracts(from_empty_extracts, name):
    assert_same_table(*from_empty_extracts[name].result())


def test_only_jobs_with_dedicated_tests_lack_crosscheck_sql():
    assert set(all_jobs()) - set(EXACT_JOBS) == {
        "agent_knowledge_export",
        "approx_column_profile",
        "approx_cycle_percentiles",
        "catalog_describe",
        "demand_forecast",
        "landed_files_to_silver",
        "lead_time_model",
        "lot_rejection_model",
        "mart_discovery",
    }
