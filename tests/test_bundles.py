"""Feature bundling stores correlated features in one column without changing the fitted trees."""

import pickle

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, rand

from footfall.models import histograms, learners
from footfall.models.bundles import BinnedColumns, bundle_features
from footfall.models.learners import BoostedTrees
from footfall.models.matrix import TrainingSet, in_hash_sample
from tests.helpers import collect_rows


@pytest.fixture(scope="module")
def shared_features(spark):
    """Return a training set of 60 access points whose flight counts depend only on the slot."""
    slot = col("id") % 100
    flight_cols = {
        f"flights_{lead}": pmod(F.hash(slot, lit(lead)), lit(9)) for lead in range(8)
    }
    key_cols = floor(col("id") / 100).cast("string").alias("ap_tag"), slot.cast(
        "string"
    ).alias("slot")
    df = (
        spark.range(6000, numPartitions=2)
        .withColumns(flight_cols)
        .select(*key_cols, *flight_cols, lit(1).alias("is_train"))
    )
    label = col("flights_0") + col("flights_5") / 2 + 3 * rand(1)
    return TrainingSet.of(
        df.withColumn("label", label), list(flight_cols), in_hash_sample(0.1)
    )


@pytest.fixture
def level_bytes(monkeypatch):
    """Record the bytes read at each tree level when boosting on packed columns."""
    sizes = []
    original_tree_reduce = histograms.RDD.treeReduce

    def tree_reduce_spy(rdd, *args):
        sizes.append(rdd.prev.map(lambda partition: len(pickle.dumps(partition))).sum())
        return original_tree_reduce(rdd, *args)

    monkeypatch.setattr(histograms.RDD, "treeReduce", tree_reduce_spy)
    return sizes


@pytest.mark.parametrize(
    ("n_rows", "groups"), [(1, [[0], [1], [2]]), (5000, [[0, 2], [1]])]
)
def test_bundling_preserves_bins_and_histogram_sums(n_rows, groups):
    rng = np.random.default_rng(0)
    slot, uncorrelated = rng.integers(300, size=(2, n_rows), dtype=np.uint16)
    features = [slot, uncorrelated, slot % 7]
    totals = rng.random(n_rows)
    row_indices = np.arange(0, n_rows, 3)
    bundles = bundle_features(features)
    histogram = np.zeros((2, 900))
    assert sorted(sorted(bundle.bins) for bundle in bundles) == groups
    assert [BinnedColumns(bundles)[feature].tolist() for feature in range(3)] == [
        bins.tolist() for bins in features
    ]
    BinnedColumns(bundles).add_to(
        histogram, np.arange(4) * 300, row_indices, None, totals[row_indices]
    )
    for sums, weights in zip(histogram, (None, totals[row_indices])):
        assert sums == pytest.approx(
            np.hstack(
                [np.bincount(bins[row_indices], weights, 300) for bins in features]
            )
        )


def test_sample_masks_are_bit_packed_into_int_columns(spark):
    df = spark.range(50, numPartitions=2)
    estimator = GBTRegressor(maxIter=65, subsamplingRate=0.8, seed=7)
    packed_masks = np.array(
        collect_rows(df.select(*histograms._sample_mask_columns(estimator))), np.int32
    ).T
    expected = np.array(
        collect_rows(
            df.select(*(rand(8 + tree_index) < 0.8 for tree_index in range(65)))
        )
    ).T
    assert len(packed_masks) == 3
    assert np.array_equal(
        np.unpackbits(
            histograms._unpack_sample_masks(65, packed_masks), axis=1, count=50
        ),
        expected,
    )


def test_bytes_read_per_tree_level_stay_close_to_residual_size(
    shared_features, level_bytes, monkeypatch
):
    monkeypatch.setattr(learners, "_MIN_PACKED_ROWS", 0)
    BoostedTrees(max_trees=2, max_depth=1, patience=None).fit(shared_features)
    assert max(level_bytes) < 12 * shared_features.n_fitting
