"""Test global ordering against plain Python, using DataFrames with many range partitions."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import desc, lit

from footfall.operators import ordering
from tests.helpers import assert_same_rows, largest_partition_fraction, collect_rows


@pytest.fixture(autouse=True)
def many_ranges(set_conf):
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        }
    )


@pytest.fixture
def rows():
    """Return skewed data in which half of the rows are duplicates of a single row."""
    rng = random.Random(1)
    rows = [(rng.choice("abcdefg"), rng.randrange(40)) for _ in range(600)] + [
        ("d", 20)
    ] * 600
    rng.shuffle(rows)
    return rows + [("alone", 99)]


@pytest.fixture
def table(spark, rows):
    return spark.createDataFrame(rows, "key string, value int").repartition(8)


def test_row_index_sorts_globally_and_spreads_duplicates_across_partitions(table, rows):
    indexed_df = ordering.with_row_index(table, ["key", "value"], "position")
    assert collect_rows(indexed_df) == [
        (*row, index) for index, row in enumerate(sorted(rows))
    ]
    assert largest_partition_fraction(indexed_df) < 0.25


def test_ties_share_rank_across_partitions(table, rows):
    expected = [
        (key, value, 1 + sum(other > value for _, other in rows)) for key, value in rows
    ]
    assert_same_rows(ordering.with_rank(table, "value", "rank"), expected)


@pytest.mark.parametrize("max_group_rows", [100, ordering.MAX_GROUP_ROWS])
def test_group_row_index_is_independent_of_group_splitting(table, rows, max_group_rows):
    groups = groupby(sorted(rows), key=lambda row: row[0])
    expected = [(*row, index) for _, group in groups for index, row in enumerate(group)]
    indexed_df = ordering.with_group_row_index(
        table, ["key"], ["value"], "number", max_group_rows
    )
    assert_same_rows(indexed_df, expected)
    assert (largest_partition_fraction(indexed_df) < 0.25) == (max_group_rows == 100)


def test_null_keys_form_splittable_group(spark):
    df = spark.range(300).select(lit(None).cast("string").alias("key"), "id")
    indexed_df = ordering.with_group_row_index(
        df, ["key"], ["id"], "number", max_group_rows=10
    )
    assert_same_rows(indexed_df, [(None, i, i) for i in range(300)])


@pytest.mark.parametrize(
    "places_with_values", [[], [0], [57, 58, 333], list(range(3, 600, 7))]
)
def test_forward_fill_spans_all_null_groups_and_partitions(spark, places_with_values):
    rows = [
        (99 - i // 6, i % 6, float(i) if i in places_with_values else None)
        for i in range(600)
    ]
    expected, last_non_null = [], None
    for key, step, value in rows:
        last_non_null = last_non_null if value is None else value
        expected.append((key, step, last_non_null))
    df = spark.createDataFrame(rows, "key int, step int, value double").repartition(5)
    assert_same_rows(
        ordering.forward_fill_across_groups(
            df, "value", ["key"], "step", [desc("key")]
        ),
        expected,
    )
