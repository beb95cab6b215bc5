"""Tests for the recomputation, memory and shuffle costs of model jobs."""

import time

import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import col, lit
from footfall.models import matrix
from footfall.models.learners import BoostedTrees, Forest
from footfall.operators import features
from footfall.sources.workspace import materialize_table
from tests.helpers import assert_same_rows, physical_plan


@pytest.fixture
def fit_spans(monkeypatch):
    """Stub the tree learners to return a constant model and record the start and end time of each fit."""
    spans = []

    def fake_fit(learner, data):
        start = time.monotonic()
        time.sleep(0.5)
        spans.append((start, time.monotonic()))
        return SQLTransformer(statement="SELECT *, 1D AS prediction FROM __THIS__")

    for learner_cls in (BoostedTrees, Forest):
        monkeypatch.setattr(learner_cls, "fit", fake_fit)
    return spans


def record_calls(monkeypatch, module, name):
    original, calls = getattr(module, name), []

    def spy(*args):
        calls.append(args)
        return original(*args)

    monkeypatch.setattr(module, name, spy)
    return calls


def make_labelled_rows(spark, n_rows):
    key_cols = (col("id") % 7).cast("string").alias("ap_tag"), col("id").cast(
        "string"
    ).alias("slot")
    return spark.range(n_rows).select(
        *key_cols, lit(1).alias("is_train"), lit(1.0).alias("label")
    )


@pytest.mark.parametrize(
    ("n_rows", "n_tasks"), [(50, 2), (2_000, 12), (20_000, 12), (40_000, 20)]
)
def test_training_partition_count_respects_rows_per_task_limits(
    spark, monkeypatch, n_rows, n_tasks
):
    monkeypatch.setattr(matrix, "_MIN_ROWS_PER_TASK", 25)
    monkeypatch.setattr(matrix, "_MAX_ROWS_PER_TASK", 2_000)
    data = matrix.TrainingSet.of(make_labelled_rows(spark, n_rows), [], lit(False))
    assert (data.fitting.count(), data.fitting.rdd.getNumPartitions()) == (
        n_rows,
        n_tasks,
    )


def test_rate_forward_fill_sorts_by_ap_tag_first(spark):
    rows = [("b", "1", 1, 2.0), ("a", "2", 0, None), ("a", "1", 1, 1.0)]
    input_df = spark.createDataFrame(
        rows, "ap_tag string, slot string, is_train int, security_rate double"
    )
    plans = []

    def materialize_spy(df):
        plans.append(physical_plan(df))
        return materialize_table(df)

    assert_same_rows(
        features.forward_fill_rate_globally(input_df, materialize_spy),
        [rows[0], ("a", "2", 0, 2.0), rows[2]],
    )
    assert "Sort [ap_tag" in plans[0]
