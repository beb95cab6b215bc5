"""Test scoring of forecasts with out-of-range passenger counts."""

import math

import pytest

from footfall.functions.numbers import exact_error
from footfall.plans.outputs import FORECAST_SCHEMA


@pytest.fixture
def table(spark):
    return lambda *counts: spark.createDataFrame(
        [(n, tag, "slot") for n, tag in zip(counts, "ab")], FORECAST_SCHEMA
    )


def test_exact_error_raises_on_overflow(table):
    with pytest.raises(Exception, match="too large a head count"):
        table(math.inf).select(exact_error("passenger_count", "slot")).collect()
