"""Approximate aggregations over raw rows using mergeable sketches, which stay small regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from footfall.functions.places import extract_area
from footfall.functions.slots import hour_of_day, time_of_day
from footfall.functions.times import FeedTimes
from footfall.operators.checks import parse_valid_checks
from footfall.operators.readings import filter_valid_readings
from footfall.operators.rules import expand_tod_to_horizon
from footfall.periods import Horizon

# 2^14 registers give a distinct count a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_forecast_quantiles(readings: DataFrame, horizon: Horizon) -> DataFrame:
    """Estimate ``p10``, ``p50`` and ``p90`` per access point and horizon slot from raw counts at that time of day."""
    counts = _filter_valid_counts(readings.filter(horizon.covers_tod("time_stamp")))
    quantiles = counts.groupBy("ap_tag", time_of_day("time_stamp").alias("tod")).agg(
        count("*").alias("n_counts"), *_approx_percentiles((10, 50, 90), accuracy=1_000)
    )
    return expand_tod_to_horizon(quantiles, horizon).select(
        "ap_tag", "slot", "n_counts", "p10", "p50", "p90"
    )


def estimate_area_count_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate ``p50``, ``p95`` and ``p99`` of raw counts per area and hour of day, along with the exact maximum."""
    grouped = _filter_valid_counts(readings).groupBy(
        extract_area("ap_tag").alias("area"),
        hour_of_day("time_stamp").alias("hour_of_day"),
    )
    return grouped.agg(
        count("*").alias("n_counts"),
        F.max("passenger_count").alias("max_count"),
        *_approx_percentiles((50, 95, 99), accuracy=5_000),
    )


def estimate_distinct_passengers(
    checks: DataFrame, routes: DataFrame, times: FeedTimes = FeedTimes()
) -> DataFrame:
    """Compute the exact ``n_matches`` and the approximate distinct passenger count per area and date.

    Checks are pre-aggregated into one sketch per flight and day before the join, so raw checks are never shuffled.
    """
    # Hash the ids because the HLL sketch ignores empty strings.
    passenger_hash = when(col("passenger_id").isNotNull(), xxhash64("passenger_id"))
    area_sketches = (
        parse_valid_checks(checks, times)
        .select("flight_id", "day", passenger_hash.alias("passenger"))
        .groupBy("flight_id", "day")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("passenger", _HLL_LG_CONFIG_K).alias("sketch"),
        )
        .join(routes, ["flight_id", "day"])
        .groupBy("area", col("day").alias("check_date"))
        .agg(
            F.sum(col("n") * col("n_pairs")).alias("n_matches"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    # Self-union for determinism: a sketch's estimate depends on input order until it is merged with one as large.
    estimate = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return area_sketches.withColumn("approx_passengers", estimate).drop("sketch")


def _filter_valid_counts(readings: DataFrame) -> DataFrame:
    return filter_valid_readings(readings.filter(col("passenger_count").isNotNull()))


def _approx_percentiles(percentiles: Sequence[int], accuracy: int) -> list[Column]:
    """Estimate count percentiles from one shared sketch. Each is an observed value with rank error <= 1 / accuracy."""
    values = percentile_approx(
        "passenger_count", [percentile / 100 for percentile in percentiles], accuracy
    )
    return [
        values[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
