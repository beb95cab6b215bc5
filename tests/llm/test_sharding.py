"""Tests for Hilbert curve indexing, shard balance and data skipping."""

import random
import re
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    length,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from footfall.llm.sharding import (
    assign_shards,
    shard_bounds,
    with_hilbert_index,
    write_shards,
)
from tests.helpers import largest_partition_fraction, physical_plan, collect_rows
from tests.llm.corpora import table

SCHEMA = "id bigint, source string, day date, size bigint, text string"


@pytest.fixture(autouse=True)
def many_ranges(set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize(("n_dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, n_dimensions, bits):
    col_names = "abcd"[:n_dimensions]
    cells_df = table(
        spark,
        product(range(2**bits), repeat=n_dimensions),
        ", ".join(f"{name} int" for name in col_names),
    )
    path = sorted(
        collect_rows(
            with_hilbert_index(cells_df, [*map(col, col_names)], bits, "index")
        ),
        key=lambda row: row[-1],
    )
    assert [row[-1] for row in path] == list(range(2 ** (bits * n_dimensions)))
    assert all(
        sum(abs(a - b) for a, b in zip(cell[:-1], next_cell)) == 1
        for cell, next_cell in pairwise(path)
    )


@pytest.mark.parametrize("weight", [None, "size"])
def test_shards_are_balanced_and_contiguous_with_skewed_keys(spark, weight):
    rng = random.Random(1)
    sources = ["a", "b", "é", "", None]
    days = [None, *(date(2024, 5, day) for day in range(1, 20))]
    rows = [
        (n, rng.choice(sources), rng.choice(days), rng.randint(1, 99), "")
        for n in range(1200)
    ]
    rows += [(7, "a", days[3], 50, "copy")] * 600 + [
        (None,) * 5,
        (-1, "b", days[1], -4, "x" * 2_000_000),
    ]
    rng.shuffle(rows)
    input_df = table(
        spark, rows, SCHEMA, clashing=["row", "_index", "a.b", "SHARD"]
    ).repartition(8)
    sharded_df = assign_shards(
        input_df, ["source", "day"], 7, tie_break=["id"], weight=weight
    )
    assert sharded_df.columns == [
        *input_df.columns[:-1],
        "curve_index",
        "shard",
        "slot",
    ]
    assert largest_partition_fraction(sharded_df) < 0.3 and not re.search(
        "Python|Arrow|Pandas|RDD", physical_plan(sharded_df)
    )

    result = sharded_df.orderBy("shard", "slot").collect()
    assert Counter(row[:5] for row in result) == Counter(rows)
    sort_keys = [(row.curve_index, -9 if row.id is None else row.id) for row in result]
    assert sort_keys == sorted(sort_keys)
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in result:
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += max(1, row.size or 1) if weight else 1
    assert list(slots_by_shard) == list(range(7)) and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(
        abs(load - loads.total() / 7) < (99 if weight else 1) for load in loads.values()
    )


def test_filter_on_either_dimension_skips_most_files(spark, tmp_path):
    points_df = spark.range(4096).select(
        (col("id") % 64).alias("x"), exp(floor(col("id") / 64)).alias("y")
    )
    sharded_df = assign_shards(points_df, ["x", "y"], 16)
    bounds_df = shard_bounds(sharded_df, ["x", "y"])
    assert (
        bounds_df.where("40 BETWEEN x.min AND x.max").count()
        == bounds_df.where("100 BETWEEN y.min AND y.max").count()
        == 4
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    shard_dirs = tmp_path.glob("shards/shard=*")
    assert [
        sorted(pq.read_table(shard_dir)["slot"].to_pylist()) for shard_dir in shard_dirs
    ] == [list(range(256))] * 16


def test_handles_fewer_rows_than_shards_and_single_cell(spark):
    assert assign_shards(spark.range(0), ["id"], 8).isEmpty()
    rows = assign_shards(
        table(spark, [(1, "a", None, 5, "")] * 3, SCHEMA), ["source", "day", "size"], 8
    ).collect()
    assert len({row.shard for row in rows}) == 3 and {row.slot for row in rows} == {0}


def test_long_texts_adjacent_on_curve_are_spread_across_partitions(spark, set_conf):
    set_conf(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(2000, numPartitions=4).withColumn(
        "size", when(col("id") % 50 == 0, 400_000).otherwise(100)
    )
    sharded_df = assign_shards(
        df.withColumn("text", repeat(lit("x"), col("size"))), ["size"], 8, ["id"]
    )
    partition_sizes = (
        sharded_df.groupBy(spark_partition_id())
        .agg(F.sum(length("text")).alias("n_bytes"))
        .collect()
    )
    assert max(row.n_bytes for row in partition_sizes) < 0.3 * sum(
        row.n_bytes for row in partition_sizes
    )
    assert sorted(map(tuple, sharded_df["shard", "slot"].collect())) == [
        divmod(position, 250) for position in range(2000)
    ]
