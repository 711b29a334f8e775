"""Test each built-in job against its brute-force reference on sample data, edge-case rows and empty tables."""

import pytest

from quayside import queries
from tests.expected import feeds, landing, loads, profiles, runs, scripts, streams
from tests.expected.data import load
from tests.helpers import assert_rows

JOBS = queries.discover_jobs()
EXPECTED = {
    name: getattr(module, name)
    for module in (feeds, landing, loads, profiles, runs, scripts, streams)
    for name in JOBS
    if hasattr(module, name)
}


def test_only_jobs_without_exact_expected_output_lack_a_reference():
    assert JOBS.keys() - EXPECTED.keys() == {
        "approx_dominant_values",
        "port_inserts_to_strict_sql",
    }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_brute_force(spark, data_dir, name):
    assert_rows(JOBS[name](spark, data_dir), EXPECTED[name](load(data_dir)))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", EXPECTED)
def test_large_input_plan_matches_brute_force(spark, odd_dir, name):
    assert_rows(JOBS[name](spark, odd_dir), EXPECTED[name](load(odd_dir)))
