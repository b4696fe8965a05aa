"""Tests that run every job on empty input tables, as in a newly created lake."""

import pytest

from tests.support import parametrize_jobs, collect_rows
from tickertone.catalog import JOBS
from tickertone.plans.market.assets import asset_summary


@pytest.fixture(scope="module")
def data_dir(empty_dir):
    return empty_dir


@parametrize_jobs(*JOBS.values())
def test_job_handles_empty_input(result, job):
    assert collect_rows(result) == ([(0, "")] if job is asset_summary else [])
