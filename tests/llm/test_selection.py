"""Filtering documents by key returns the same rows regardless of the number of keys."""

import pytest
from pyspark.sql.functions import col

from footfall.llm import selection
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpora import table

LISTED_ROWS = [
    (1, "a"),
    (1, "a"),
    (None, "b"),
    (2, None),
    (None, None),
    *((doc_id, "many") for doc_id in range(10, 200)),
]
UNLISTED_ROWS = [
    (1, "b"),
    (None, "a"),
    (3, None),
    (4, ""),
    (4, ""),
    *((doc_id, "many") for doc_id in range(200, 400)),
]


def select(spark, how):
    documents_df = table(
        spark,
        LISTED_ROWS + UNLISTED_ROWS,
        clashing=["key", "row", "is_listed", "_word", "a.b"],
    )
    keys_df = selection.select_key_and_text(
        table(spark, LISTED_ROWS), "doc_id", "text"
    ).select("key")
    filtered_df = selection.filter_by_keys(
        documents_df, selection.document_key(col("doc_id"), col("text")), keys_df, how
    )
    assert filtered_df.columns == documents_df.columns
    return filtered_df


@pytest.mark.parametrize(
    ("how", "expected"),
    [("semi", LISTED_ROWS), ("anti", UNLISTED_ROWS)],
    ids=["semi", "anti"],
)
@pytest.mark.parametrize(
    "limits", [(1000, 1000), (1, 1000), (1, 1)], ids=["broadcast", "bitmap", "shuffle"]
)
def test_all_join_strategies_return_same_rows(
    spark, monkeypatch, limits, how, expected
):
    monkeypatch.setattr(selection, "MAX_BROADCAST_KEYS", limits[0])
    monkeypatch.setattr(selection, "MAX_BITMAP_KEYS", limits[1])
    # Use a small bitmap to force many false positives.
    monkeypatch.setattr("footfall.operators.joins._BITMAP_BITS", 256)
    assert_same_rows(select(spark, how).select("doc_id", "text"), expected)


@pytest.mark.parametrize("how", ["semi", "anti"])
def test_bitmap_filter_is_applied_before_shuffle(spark, set_conf, monkeypatch, how):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(selection, "MAX_BROADCAST_KEYS", 1)
    _, join_subplan = physical_plan(select(spark, how)).split("SortMergeJoin")
    assert "BroadcastHashJoin" in join_subplan.split("Exchange hashpartitioning")[1]
