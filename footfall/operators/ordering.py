"""Globally ordered operations that avoid moving the whole table into a single partition.

The table is range-partitioned and sorted. Each partition is processed independently and gets the state of preceding
partitions from a summary with one row per partition. The summary's size is bounded by the shuffle partition count
regardless of the data, so it is safe to collect and broadcast.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from footfall.functions.columns import ColumnOrName
from footfall.operators.joins import join_lookup_table
from footfall.sources.literals import create_local_dataframe
from footfall.sources.workspace import Store, materialize, materialize_table

MAX_GROUP_ROWS = 100_000
_LARGE_GROUP_SAMPLE_ROWS = 200


def with_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a consecutive zero-based row index. The result is also sorted in that order across partitions."""
    partitioned = _range_partition_and_sort(df, order_by, materialize)
    stats = _collect_range_stats(
        partitioned, count("*").alias("size"), F.min("_place").alias("first_place")
    )
    start_indices = accumulate((row.size for row in stats), initial=0)
    offsets = create_local_dataframe(
        df.sparkSession,
        (
            (row.range, start - row.first_place)
            for row, start in zip(stats, start_indices)
        ),
        "_range int, _shift bigint",
    )
    with_offsets = partitioned.join(broadcast(offsets), "_range")
    return with_offsets.select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def with_row_number_from_files(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add a one-based row number to :func:`~footfall.sources.csv_files.store_sorted` output. Each file is one range.

    A single task reads each file sequentially, so a running counter numbers its rows without a shuffle or a sort.
    """
    df = sorted_df.withColumn(
        "_range", regexp_extract("_metadata.file_name", r"\d+", 0).cast("int")
    )
    stats = _collect_range_stats(df, count("*").alias("size"))
    start_numbers = dict(
        zip(
            (row.range for row in stats),
            accumulate((row.size for row in stats), initial=1),
        )
    )

    def add_row_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_numbers = dict(start_numbers)
        for batch in batches:
            range_ids = batch["_range"].to_numpy()
            row_numbers = np.empty(batch.num_rows, np.int64)
            for range_id, size in zip(*np.unique(range_ids, return_counts=True)):
                row_numbers[range_ids == range_id] = next_numbers[range_id] + np.arange(
                    size
                )
                next_numbers[range_id] += size
            yield batch.drop_columns("_range").append_column(
                output_col, pa.array(row_numbers)
            )

    return df.mapInArrow(
        add_row_numbers,
        sorted_df.withColumn(output_col, lit(None).cast("bigint")).schema,
    )


def with_rank(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Rank the rows by descending ``column``: 1 plus the number of rows with a strictly larger value."""
    indexed = with_row_index(df, [desc(column)], "_position")
    return _with_group_start(indexed, [column]).select(
        *df.columns, (col("_start") + 1).alias(output_col)
    )


def with_group_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add a consecutive zero-based row index within each group.

    A window needs only one shuffle, but processes each group in a single task. If a group nears ``max_group_rows``,
    a global row index is used instead, which lets groups span partitions. Both plans give the same indices.
    """
    if _has_large_group(df, keys, max_group_rows):
        indexed = _with_group_start(
            with_row_index(df, [*keys, *order_by], "_position"), keys
        )
        return indexed.select(
            *df.columns, (col("_position") - col("_start")).alias(output_col)
        )
    return df.withColumn(
        output_col,
        row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint")
        - 1,
    )


def forward_fill_within_groups(
    df: DataFrame, column: str, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Forward-fill nulls within each group. Groups must be small enough for one task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn(column, last(column, ignorenulls=True).over(window))


def forward_fill_across_groups(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    order_by: str,
    key_order: Sequence[ColumnOrName] | None = None,
    store: Store = materialize_table,
) -> DataFrame:
    """Forward-fill nulls across the whole table, leaving leading nulls unchanged.

    Rows are ordered by ``key_order`` (ascending ``keys`` by default), then by ``order_by``. Each group is filled
    independently, and only its last row is used to propagate a value to later groups. Only rows that are still null
    are joined to the propagated values. The result is materialized. Keys must not be null.
    """
    is_last = lead(lit(False), 1, True).over(
        Window.partitionBy(*keys).orderBy(order_by)
    )
    filled = store(
        forward_fill_within_groups(df, column, keys, order_by).withColumn(
            "_is_last", is_last
        )
    )
    last_rows = filled.filter("_is_last").select(*keys, column)
    fill_values = _with_previous_non_null(
        last_rows, column, key_order or keys, store
    ).select(*keys, "_inherited")
    gaps = (
        filled.filter(col(column).isNull())
        .join(fill_values, list(keys))
        .withColumn(column, col("_inherited"))
    )
    return (
        filled.filter(col(column).isNotNull())
        .select(*df.columns)
        .union(store(gaps.select(*df.columns)))
    )


def _with_previous_non_null(
    df: DataFrame, column: str, order_by: Sequence[ColumnOrName], store: Store
) -> DataFrame:
    """Add the last non-null value of ``column`` in the rows strictly before each row."""
    partitioned = _range_partition_and_sort(df, order_by, store)
    non_null_position = when(col(column).isNotNull(), col("_place"))
    stats = _collect_range_stats(
        partitioned, max_by(column, non_null_position).alias("last_value")
    )
    carry_rows, last_value = [], None
    for row in stats:
        carry_rows.append((row.range, last_value))
        last_value = last_value if row.last_value is None else row.last_value
    carry_df = create_local_dataframe(
        df.sparkSession, carry_rows, f"_range int, _carried {dict(df.dtypes)[column]}"
    )
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_value = coalesce(
        last(column, ignorenulls=True).over(preceding_window), "_carried"
    )
    return partitioned.join(broadcast(carry_df), "_range").withColumn(
        "_inherited", previous_value
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName], store: Store
) -> DataFrame:
    """Sort globally, adding the partition ID as ``_range`` and a ``_place`` that is consecutive within a partition."""
    # Break ties by source partition ID so that a large run of duplicates can span multiple range partitions.
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    position_cols = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    # Range boundaries are sampled. Materialize so that the rows and their summary use the same boundaries.
    return store(sorted_df.withColumns(position_cols))


def _collect_range_stats(partitioned: DataFrame, *aggregates: Column) -> list[Row]:
    """Collect one row of aggregates per ``range``, in range order."""
    return sorted(
        partitioned.groupBy(col("_range").alias("range")).agg(*aggregates).collect()
    )


def _with_group_start(indexed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the minimum ``_position`` of each row's group. Null keys also form a group."""
    grouped = indexed.withColumn("_group", struct(*keys))
    group_stats = grouped.groupBy("_group").agg(
        F.min("_position").alias("_start"), count("*").alias("_size")
    )
    group_starts = group_stats.filter(col("_size") > 1).drop("_size")
    return join_lookup_table(grouped, group_starts, ["_group"]).withColumn(
        "_start", coalesce("_start", "_position")
    )


def _has_large_group(df: DataFrame, keys: Sequence[str], max_group_rows: int) -> bool:
    """Estimate from a sample whether any group exceeds half of ``max_group_rows``. Affects only the choice of plan."""
    fraction = min(1.0, _LARGE_GROUP_SAMPLE_ROWS / max_group_rows)
    sizes = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_size"))
    )
    return not sizes.filter(col("_size") > max_group_rows * fraction / 2).isEmpty()
