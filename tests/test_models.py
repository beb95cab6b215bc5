"""Test model jobs for holdout accuracy and against brute-force reference results."""

import math
import random

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import bit_xor, col, lit, when, xxhash64
from footfall.catalog import JOBS
from footfall.models import boosting, matrix
from footfall.models.learners import BoostedTrees, Forest, LeastSquares, SparkRegressor
from footfall.models.matrix import TrainingSet, in_hash_sample
from footfall.specifications import load_specifications
from tests.helpers import (
    assert_same_rows,
    data_files,
    query,
    collect_rows,
)


def assert_forecast_covers_grid(forecast_df, folder, scale):
    rows = forecast_df.collect()
    grid = query(folder, "SELECT ap_tag, slot FROM features WHERE is_train = 0")
    assert sorted((row.ap_tag, row.slot) for row in rows) == sorted(grid)
    assert all(
        row.passenger_count == math.trunc(scale * math.expm1(row.prediction))
        for row in rows
    )


def relative_squared_error(forecast_df, folder):
    """Return the holdout squared error relative to a baseline that predicts the mean training label."""
    ((mean_label,),) = query(
        folder, "SELECT avg(label) FROM features WHERE is_train = 1"
    )
    labels = dict(
        query(
            folder, "SELECT (ap_tag, slot), ln(1 + truth) FROM trials WHERE truth > -1"
        )
    )
    predictions = {
        (row.ap_tag, row.slot): row.prediction for row in forecast_df.collect()
    }
    actual, predicted = np.array(
        [(labels[key], predictions[key]) for key in labels.keys() & predictions]
    ).T
    assert len(actual) >= 300
    return ((predicted - actual) ** 2).sum() / ((mean_label - actual) ** 2).sum()


def assert_halves_baseline_error(forecast_df, folder):
    assert relative_squared_error(forecast_df, folder) < 0.5


def get_holdout_values(folder):
    return {
        row[:2]: row[2]
        for row in query(folder, "SELECT ap_tag, slot, truth::DOUBLE FROM trials")
    }


@pytest.fixture(scope="module")
def boosted_fits():
    return {}


@pytest.fixture
def shared_fits(boosted_fits, monkeypatch):
    """Cache fitted boosted models across tests, keyed by hyperparameters and training data."""
    original_fit = BoostedTrees.fit

    def cached_fit(learner, data):
        key = (
            learner,
            data.feature_names,
            data.rows.agg(bit_xor(xxhash64(*data.rows.columns))).first(),
        )
        if key not in boosted_fits:
            boosted_fits[key] = original_fit(learner, data)
        return boosted_fits[key]

    monkeypatch.setattr(BoostedTrees, "fit", cached_fit)


def make_training_set(spark, feature_cols, rows, is_validation):
    """Build a TrainingSet from ``(label, *features)`` tuples."""
    keyed_rows = [
        (f"tag {i % 7}", f"slot {i:04}", 1, *map(float, row))
        for i, row in enumerate(rows)
    ]
    df = spark.createDataFrame(
        keyed_rows, ["ap_tag", "slot", "is_train", "label", *feature_cols]
    )
    return TrainingSet.of(df, feature_cols, is_validation)


def test_least_squares_handles_constant_and_collinear_features(spark):
    rand = random.Random(5).random
    rows = [
        (3 * x + y + rand(), x, 2 * x, y, x + y, 0, 8)
        for x, y in ((rand(), rand()) for _ in range(300))
    ]
    data = make_training_set(
        spark, ["x", "twice", "y", "both", "zero", "constant"], rows, lit(False)
    )
    predictions = LeastSquares().fit(data).transform(data.fitting).collect()
    design_matrix = np.array([(1, *row.features) for row in predictions])
    expected = (
        design_matrix
        @ np.linalg.lstsq(design_matrix, [row.label for row in predictions])[0]
    )
    assert [row.prediction for row in predictions] == pytest.approx(expected, abs=1e-4)


def test_validation_split_is_one_percent_and_deterministic(spark, planted):
    split = collect_rows(JOBS["validation_split"](spark, planted))
    training_rows = query(
        planted, "SELECT ap_tag, slot, total / 10 FROM training_slots"
    )
    assert sorted(row[:3] for row in split) == sorted(training_rows)
    early, late = (
        [row for row in split if (row[1] >= "2016-09-18") == is_late]
        for is_late in (False, True)
    )
    for subset in (split, early, late):
        assert (
            abs(sum(row[3] for row in subset) - len(subset) / 100)
            <= 0.4 * math.sqrt(len(subset)) + 2
        )

    shuffled_inputs = {
        "wifi_readings": spark.read.parquet(
            f"{planted}/wifi_readings.parquet"
        ).repartition(5)
    }
    assert set(collect_rows(JOBS["validation_split"](spark, shuffled_inputs))) == set(
        split
    )
    assert set(collect_rows(JOBS["validation_split"](spark, planted, seed=1))) != set(
        split
    )


@pytest.mark.parametrize(
    ("errors", "best", "stop"),
    [
        ([3, 2, 1], [1, 2, 3], 3),
        ([2, 1, 1, 1, 0], [1, 2, 2, 2, 5], 4),
        ([2, 3, 1, 3, 0], [1, 1, 3, 3, 5], 5),
    ],
)
def test_early_stopping_respects_patience(errors, best, stop):
    assert boosting.running_best_iterations(errors) == best
    assert boosting.early_stopping_iteration(errors, patience=2) == stop


def test_learning_rate_scales_residual_fit_and_feature_importance(spark):
    rows = [
        (4 * big + small, big, small)
        for _ in range(7)
        for big in (-1, 1)
        for small in (-1, 1)
    ]
    data = make_training_set(spark, ["big", "small"], rows, lit(False)).without(
        ["ap_tag", "slot"]
    )
    model = BoostedTrees(max_trees=2, max_depth=1, rate=0.3, row_sample=1.0).fit(data)
    assert boosting.rmse_by_tree(model, data.fitting) == pytest.approx([1, 0.7])

    mse_reductions = np.array([4**2, 1 - 0.7**2])
    importance = collect_rows(
        boosting.feature_importance(spark, model, data.feature_names)
    )
    assert [row[:3] for row in importance] == [("big", 0, 1), ("small", 1, 1)]
    assert [row[3] for row in importance] == pytest.approx(
        mse_reductions / mse_reductions.sum()
    )


@pytest.mark.parametrize(
    "learner", [Forest(), BoostedTrees(max_trees=4)], ids=["forest", "boosted"]
)
def test_model_is_independent_of_cluster_size(
    spark, planted, monkeypatch, set_conf, learner
):
    monkeypatch.setattr(matrix, "_MIN_ROWS_PER_TASK", 1000)
    forecasts = []
    for num_cores in (2, 7):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        set_conf(
            {
                "spark.sql.shuffle.partitions": num_cores,
                "spark.sql.leafNodeDefaultParallelism": num_cores,
            }
        )
        forecasts.append(
            collect_rows(JOBS["forecast_with_model"](spark, planted, learner))
        )
    assert_same_rows(*forecasts)


def expected_date_split_metrics(folder):
    labels = query(
        folder,
        "SELECT label, slot >= '2016-09-24' FROM features WHERE is_train = 1 AND label IS NOT NULL",
    )
    train, validation = (
        np.array([label for label, is_val in labels if is_val == flag])
        for flag in (False, True)
    )
    return (
        len(train),
        len(validation),
        pytest.approx(np.sqrt(((validation - train.mean()) ** 2).mean())),
    )


def test_custom_spark_regressor_forecasts_without_holdout_leakage(spark, awkward):
    tables = {
        name: f"{awkward}/{name}.parquet"
        for name in ("gates", "flights", "security_checks")
    }
    readings_df = spark.read.parquet(f"{awkward}/wifi_readings.parquet")
    is_holdout = col("time_stamp").rlike("^2016-09-25-1[234]")
    modified_df = readings_df.withColumn(
        "passenger_count", when(is_holdout, 999).otherwise(col("passenger_count"))
    )
    learner = SparkRegressor(DecisionTreeRegressor(), scale=2)
    original_forecast_df, modified_forecast_df = (
        JOBS["forecast_with_model"](spark, tables | {"wifi_readings": df}, learner)
        for df in (readings_df, modified_df.repartition(3))
    )
    assert_forecast_covers_grid(original_forecast_df, awkward, scale=2)
    assert sorted(collect_rows(original_forecast_df)) == sorted(
        collect_rows(modified_forecast_df)
    )
