"""Test random forests on packed columns against Spark ML forests trained on the same data."""

import pytest

from footfall.models import learners
from footfall.models.learners import Forest
from tests.test_large_boosting import noisy_sine_label, make_random_training_set


def test_forest_falls_back_to_spark_ml_when_histograms_are_too_large(
    spark, monkeypatch
):
    monkeypatch.setattr(learners, "_MIN_PACKED_ROWS", 0)
    monkeypatch.setattr(learners, "fit_forest", None)
    assert (
        Forest(n_trees=2, max_depth=12)
        .fit(make_random_training_set(spark, 50, noisy_sine_label()))
        .getNumTrees
        == 2
    )
