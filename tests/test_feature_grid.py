"""Tests for building a saved model's scoring grid without computing the full feature table."""

import pytest

from footfall import Horizon
from footfall.defaults import HOLDOUT_HORIZON, TRAINING_DAYS
from footfall.operators.features import LEAK_FREE, STANDARD, FeatureSet
from footfall.plans import shared
from tests.helpers import assert_same_rows, collect_rows

MIDNIGHT_HORIZON = Horizon.parse("20160923233000", "20160924003000")


@pytest.mark.parametrize(
    ("tables", "horizon", "feature_set"),
    [
        ("awkward", HOLDOUT_HORIZON, STANDARD),
        ("awkward", MIDNIGHT_HORIZON, LEAK_FREE),
        (
            "planted",
            HOLDOUT_HORIZON.days_earlier(2),
            FeatureSet(mean="previous_value", fill_scope="ap"),
        ),
    ],
)
def test_grid_matches_feature_table_using_fewer_training_rows(
    spark, request, monkeypatch, tables, horizon, feature_set
):
    original_feature_table = shared.feature_table
    row_counts = []

    def feature_table_spy(slots_df, *args):
        row_counts.append(slots_df.count())
        return original_feature_table(slots_df, *args)

    monkeypatch.setattr(shared, "feature_table", feature_table_spy)
    args = spark, request.getfixturevalue(tables), horizon, TRAINING_DAYS, feature_set
    grid_df = shared.read_feature_grid(*args)
    assert_same_rows(
        grid_df, collect_rows(shared.read_feature_table(*args).filter("is_train = 0"))
    )
    assert row_counts[0] < row_counts[1]
