"""Test each job against its reference SQL on realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rowfold.jobs.catalog import discover_jobs, get_reference_sql
from rowfold.session import temporary_settings
from tests.support import LARGE_DATA_CONFIG, assert_matches_sql

JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}
SETTINGS_BY_DATA = {
    "medium_data": {},
    "awkward_data": LARGE_DATA_CONFIG,
    "empty_data": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATA)
def comparisons(request, spark):
    """Return a completed comparison future per selected job. Small jobs mostly wait, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def compare_with_reference(job):
        assert_matches_sql(job(spark, data_dir), get_reference_sql(job), data_dir)

    with temporary_settings(spark, SETTINGS_BY_DATA[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        return {
            name: pool.submit(compare_with_reference, JOBS[name]) for name in job_names
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
