"""Test gradient boosting on packed columns against Spark ML trees trained on the same data."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col, floor, lit, rand, randn, sin, when, zeroifnull

from footfall.models import histograms, learners, matrix
from footfall.models.learners import BoostedTrees
from footfall.models.matrix import TrainingSet, in_hash_sample
from tests.helpers import collect_rows


@pytest.fixture
def as_large(monkeypatch):
    """Return a function that forces packed training for any table size and disables Spark ML's row-based fit."""

    def force_packed_training():
        monkeypatch.setattr(learners, "_MIN_PACKED_ROWS", 0)
        monkeypatch.setattr(GBTRegressor, "fit", None)

    return force_packed_training


def make_random_training_set(spark, n_rows, label):
    df = spark.range(n_rows, numPartitions=4).select(
        (col("id") % 997).cast("string").alias("ap_tag"),
        floor(col("id") / 997).cast("string").alias("slot"),
        lit(1).alias("is_train"),
        randn(1).alias("x"),
        when(rand(20) < 0.6, floor(rand(30) * 5)).alias("sparse"),
        lit(3).alias("constant"),
    )
    return TrainingSet.of(
        df.withColumn("label", label), ["x", "sparse", "constant"], in_hash_sample(0.1)
    )


def noisy_sine_label():
    return sin(2 * col("x")) + zeroifnull("sparse") / 3 + rand(400)


def collect_predictions(model, df):
    return np.array(collect_rows(model.transform(df).select("prediction")))


@pytest.mark.parametrize(("depth", "is_constant"), [(0, False), (3, False), (3, True)])
def test_multilevel_histogram_aggregation_matches_spark_ml(
    spark, as_large, monkeypatch, depth, is_constant
):
    monkeypatch.setattr(matrix, "_MIN_ROWS_PER_TASK", 300)
    monkeypatch.setattr(histograms, "_TASKS_ADDED_AT_ONCE", 3)
    data = make_random_training_set(
        spark, 2000, lit(0.5) if is_constant else noisy_sine_label()
    )
    learner = BoostedTrees(max_trees=2, max_depth=depth, row_sample=1.0, patience=None)
    reference_model = learner.fit(data)
    as_large()
    model = learner.fit(data)
    assert model.totalNumNodes == reference_model.totalNumNodes
    assert collect_predictions(model, data.fitting) == pytest.approx(
        collect_predictions(reference_model, data.fitting), abs=1e-10
    )
