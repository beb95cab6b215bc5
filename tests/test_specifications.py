"""Test that every job with a SQL specification returns the same result as its query."""

import pytest

from footfall.catalog import JOBS
from footfall.specifications import load_specifications
from tests.helpers import assert_meets_specification

BATCH_JOBS = [name for name in load_specifications() if not name.startswith("stream_")]


@pytest.mark.parametrize("name", load_specifications())
def test_job_matches_specification_on_sample_tables(spark, sample, name):
    assert_meets_specification(JOBS[name](spark, sample), sample, name)


# Streaming jobs are tested on the edge-case tables in test_streaming.py, where they are interrupted mid-run.
@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_specification_on_edge_case_tables(spark, awkward, name):
    assert_meets_specification(JOBS[name](spark, awkward), awkward, name)


@pytest.mark.parametrize(
    "name",
    [
        "forecast_tod_mean",
        "forecast_by_rule",
        "model_matrix",
        "encode_sorted",
        "input_quality_report",
        "refresh_tod_profile",
        "stream_dedupe_readings",
    ],
)
def test_job_matches_specification_on_empty_tables(spark, empty, name):
    assert_meets_specification(JOBS[name](spark, empty), empty, name)
