"""Test approximation and optimisation jobs against brute-force results."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from footfall.catalog import JOBS
from footfall.models.clusters import cluster_shapes
from footfall.operators.blending import fit_blend_weights
from tests.helpers import create_input_dataframes, query, collect_rows


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(values, estimates, probabilities, tolerance):
    values = np.array(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities):
        assert estimate in values
        assert (values < estimate).mean() <= probability + tolerance
        assert (values <= estimate).mean() >= probability - tolerance


def test_forecast_bands(spark, folder):
    sql = """
        SELECT ap_tag, next_hours.slot, list(passenger_count) FROM usable_readings JOIN next_hours USING (tod)
        WHERE passenger_count IS NOT NULL GROUP BY ALL
    """
    groups = {row[:2]: row[2] for row in query(folder, sql)}
    bands = collect_rows(JOBS["approx_forecast_bands"](spark, folder))
    assert sorted(row[:3] for row in bands) == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in bands:
        assert_quantiles(groups[row[:2]], row[3:], (0.1, 0.5, 0.9), tolerance=0.01)


def test_area_quantiles(spark, folder):
    sql = """
        SELECT area, hour(ts), list(passenger_count) FROM usable_readings WHERE passenger_count IS NOT NULL GROUP BY ALL
    """
    groups = {row[:2]: row[2] for row in query(folder, sql)}
    result = collect_rows(JOBS["approx_area_count_quantiles"](spark, folder))
    assert sorted(row[:4] for row in result) == sorted(
        (*key, len(values), max(values)) for key, values in groups.items()
    )
    for row in result:
        assert_quantiles(groups[row[:2]], row[4:], (0.5, 0.95, 0.99), tolerance=0.001)


def test_quantiles_for_large_group_of_distinct_values(spark):
    n_rows = 200_003
    readings_df = spark.range(n_rows, numPartitions=16).select(
        lit("K1-a").alias("ap_tag"),
        (col("id") * 7919 % n_rows).alias("passenger_count"),
        lit("2016-09-24-15-00").alias("time_stamp"),
    )
    (band_row,) = collect_rows(
        JOBS["approx_forecast_bands"](spark, {"wifi_readings": readings_df})
    )
    assert_quantiles(range(n_rows), band_row[3:], (0.1, 0.5, 0.9), tolerance=0.01)
    (area_row,) = collect_rows(
        JOBS["approx_area_count_quantiles"](spark, {"wifi_readings": readings_df})
    )
    assert_quantiles(range(n_rows), area_row[4:], (0.5, 0.95, 0.99), tolerance=0.001)


def test_distinct_passengers(spark, folder):
    sql = """
        SELECT area, day, count(*), count(DISTINCT passenger_id)
        FROM timed_checks JOIN timed_flights USING (flight_id, day) JOIN gates USING (gate_id)
        WHERE area IS NOT NULL GROUP BY ALL
    """
    exact = sorted(query(folder, sql))
    estimated = sorted(collect_rows(JOBS["approx_distinct_passengers"](spark, folder)))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05
    )


def test_large_distinct_count_is_accurate_and_invariant_to_duplicates_and_partitioning(
    spark,
):
    inputs = create_input_dataframes(
        spark, flights=[("F1", "2016/9/24 4:00:00", None, "G1")], gates=[("G1", "K1")]
    )
    checks_df = spark.range(50_000, numPartitions=1).select(
        col("id").cast("string").alias("passenger_id"),
        lit("2016-09-24 10:00").alias("security_time"),
        lit("F1").alias("flight_id"),
    )
    baseline, with_duplicates = (
        JOBS["approx_distinct_passengers"](
            spark, inputs | {"security_checks": df}
        ).first()
        for df in (checks_df, checks_df.union(checks_df).repartition(7))
    )
    assert (baseline.n_matches, with_duplicates.n_matches) == (50_000, 100_000)
    assert (
        baseline.approx_passengers
        == with_duplicates.approx_passengers
        == pytest.approx(50_000, rel=0.03)
    )


def assert_best_blends(result_df, samples):
    """Assert that a fine grid search over weights finds no lower SSE. ``samples`` are (area, truth, ap_mean, tod_mean, tod_median)."""
    samples_by_area = defaultdict(list)
    for area, *values in samples:
        samples_by_area[area].append([float(value or 0) for value in values])
    weight_grid = (
        np.array([(a, b, 100 - a - b) for a in range(101) for b in range(101 - a)]).T
        / 100
    )
    rows = collect_rows(result_df)
    assert sorted(row[:2] for row in rows) == sorted(
        (area, len(values)) for area, values in samples_by_area.items()
    )
    for area, _, *weights, sse in rows:
        actuals, forecasts = np.hsplit(np.array(samples_by_area[area]), [1])
        assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
        assert sse == pytest.approx(
            ((forecasts @ weights - actuals[:, 0]) ** 2).sum(), abs=1e-7
        )
        assert (
            sse <= ((forecasts @ weight_grid - actuals) ** 2).sum(axis=0).min() + 1e-7
        )


def test_blending_handles_identical_null_and_collinear_forecasts(spark):
    choice = random.Random(3).choice
    values = [0.0, 0.1, 0.2, 0.3, 5.0, 70.25]
    samples = [
        (f"area {area}", choice(values), *(choice([None, *values]) for _ in range(3)))
        for area in range(400)
        for _ in range(choice([1, 1, 2, 3, 8]))
    ]
    df = spark.createDataFrame(
        samples, ["area", "truth", "ap_mean", "tod_mean", "tod_median"]
    )
    assert_best_blends(fit_blend_weights(df, by="area"), samples)


def test_access_points_are_assigned_to_nearest_centroid(spark, folder):
    hourly_means = defaultdict(lambda: np.zeros(24))
    for tag, hour, mean in query(
        folder, "SELECT ap_tag, tod[1:2]::INT, avg(total / 10) FROM slots GROUP BY ALL"
    ):
        hourly_means[tag][hour] = max(mean, 0)
    tags, profiles, cluster_ids, distances = zip(
        *collect_rows(JOBS["ap_profile_clusters"](spark, folder))
    )
    profiles, cluster_ids = np.array(profiles), np.array(cluster_ids)

    assert sorted(tags) == sorted(
        tag for tag, means in hourly_means.items() if means.any()
    )
    assert profiles == pytest.approx(
        np.array([hourly_means[tag] / hourly_means[tag].sum() for tag in tags])
    )
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroid_distances = np.array(
        [
            np.linalg.norm(profiles - profiles[cluster_ids == k].mean(axis=0), axis=1)
            for k in range(4)
        ]
    )
    assert list(centroid_distances.argmin(axis=0)) == list(cluster_ids)
    assert list(distances) == pytest.approx(centroid_distances.min(axis=0))


@pytest.mark.parametrize("n_shapes", [0, 1, 3, 4])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, n_shapes):
    peak_hours = [*range(n_shapes), *[0] * (200 if n_shapes else 0)]
    rows = [
        (f"tag {n}", [float(hour == peak) for hour in range(24)])
        for n, peak in enumerate(peak_hours)
    ]
    clustered = cluster_shapes(
        spark.createDataFrame(rows, "ap_tag string, shape array<double>"), 4
    ).collect()
    assert {row.cluster_id for row in clustered} == set(range(n_shapes))
    assert [row.distance for row in clustered] == [0] * len(rows)
