"""Shard data along a Hilbert curve, so that a filter on any clustering column can skip most shards.

Each dimension is quantised into equal-frequency, order-preserving cells. Rows are sorted by the Hilbert index of their
cells and split into contiguous shards. Neighbours on the curve are close in every dimension, so each shard covers a
small bounding box, described by the min/max statistics in its file footers.

Only DataFrame functions are used. Global operations run on sorted range partitions and are combined through a summary
with one row per partition.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    explode,
    floor,
    getbit,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from footfall.llm.columns import column, unique_column_name
from footfall.sources.workspace import Store, materialize_table, scratch_tables

CELL_BITS = 6

# When sorting, each row gets one placeholder per this many bytes of string data. A row cannot be split, so the count
# is capped to stop one huge row from taking up the range partitions that the other rows need.
_BYTES_PER_PLACEHOLDER = 2_048
_MAX_PLACEHOLDERS = 100


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    tie_break: Sequence[str] = (),
    weight: str | None = None,
    bits: int = CELL_BITS,
) -> DataFrame:
    """Add each row's ``curve_index``, zero-based ``shard``, and ``slot`` (its zero-based position within the shard).

    Without ``weight``, shard row counts differ by at most one. With it, each shard's total weight differs from an even
    split by at most the largest row weight; weights that are null or below 1 count as 1. Rows in the same cell are
    ordered by ``tie_break``, and a cell may span shards, so hot values do not cause skew. Each dimension has
    ``2**bits`` cells.

    Dimensions may be of any orderable type, and nulls sort first. Duplicate rows get distinct slots. Other columns are
    preserved, including text of any length, but existing columns with any of the three new names are overwritten. With
    fewer rows than shards, some shards are empty. Empty input gives empty output.
    """
    if (
        n_shards < 1
        or not dimensions
        or not 1 <= bits <= 10
        or bits * len(dimensions) > 63
    ):
        raise ValueError(
            "sharding needs a shard, a dimension, 1 to 10 bits for each and at most 63 in all"
        )
    with scratch_tables(df.sparkSession) as store:
        cells = [
            _find_cell(column(name), _cell_bounds(df, name, 2**bits, store))
            for name in dimensions
        ]
    index_column = unique_column_name(df, "index")
    size_column = unique_column_name(df, "size")
    weighted = with_hilbert_index(df, cells, bits, index_column).withColumn(
        size_column,
        lit(1) if weight is None else greatest(column(weight).cast("bigint"), lit(1)),
    )
    bucketed = _split_into_buckets(
        weighted, [index_column, *tie_break], size_column, n_shards, materialize_table
    )
    passthrough_columns = [
        name
        for name in df.columns
        if name.lower() not in ("curve_index", "shard", "slot")
    ]
    return bucketed.select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        col("row")[index_column].alias("curve_index"),
        col("run").alias("shard"),
        "slot",
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new folder as Parquet, partitioned by shard.

    The rows are already range-partitioned along the curve, so there is no shuffle and many tasks write a large shard.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return data-skipping statistics for each shard: ``n_rows`` and the ``min`` and ``max`` of every dimension."""
    min_max = {
        name: (F.min(column(name)).alias("min"), F.max(column(name)).alias("max"))
        for name in dimensions
    }
    bounds = (struct(*aggregates).alias(name) for name, aggregates in min_max.items())
    return sharded.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)


def with_hilbert_index(
    df: DataFrame, cells: Sequence[Column], bits: int, output_column: str
) -> DataFrame:
    """Add the Hilbert index of coordinates below ``2**bits``, using Skilling's transform (2004).

    Each step is a separate projection, because a single expression would grow exponentially. Spark would still collapse
    the projections for constant coordinates, so the coordinates are passed through a generator to prevent that.
    """
    axes = [unique_column_name(df, f"axis{i}") for i in range(len(cells))]
    coordinates = struct(
        *(cell.cast("bigint").alias(axis) for axis, cell in zip(axes, cells))
    )
    df = df.select("*", inline(array(coordinates)))
    first_axis = col(axes[0])
    for bit in range(bits - 1, 0, -1):
        lower_bits = 2**bit - 1
        for axis in axes:
            is_set = getbit(axis, lit(bit)) == 1
            swap_mask = when(is_set, 0).otherwise(
                first_axis.bitwiseXOR(col(axis)).bitwiseAND(lower_bits)
            )
            first_axis_mask = when(is_set, lower_bits).otherwise(swap_mask)
            df = df.withColumns(
                {axis: col(axis).bitwiseXOR(swap_mask)}
                | {axes[0]: first_axis.bitwiseXOR(first_axis_mask)}
            )

    # Interleaving the bits of the axes now gives the Gray code of the index.
    interleaved = (
        shiftleft(getbit(axis, lit(bit)).cast("bigint"), bit * len(axes) + offset)
        for bit in range(bits)
        for offset, axis in enumerate(reversed(axes))
    )
    df = df.withColumn(
        output_column, reduce(lambda acc, bit: acc.bitwiseOR(bit), interleaved)
    )
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            output_column,
            column(output_column).bitwiseXOR(shiftright(column(output_column), shift)),
        )
    return df.drop(*axes)


def _cell_bounds(
    df: DataFrame, dimension: str, n_cells: int, store: Store
) -> list[tuple[int, object]]:
    """Return sorted (cell, lower bound) pairs for up to ``n_cells`` non-empty cells, from exact counts over all rows."""
    counts = (
        df.select(column(dimension).alias("value")).dropna().groupBy("value").count()
    )
    cells = (
        _split_into_buckets(counts, ["value"], "count", n_cells, store)
        .groupBy("run")
        .agg(F.min("row.value"))
    )
    return sorted(cells.collect())


def _find_cell(value: Column, bounds: list[tuple[int, object]]) -> Column:
    """Build a binary search expression that maps ``value`` to its cell."""
    if len(bounds) <= 1:
        return lit(bounds[0][0] if bounds else 0)
    mid = len(bounds) // 2
    return when(value >= bounds[mid][1], _find_cell(value, bounds[mid:])).otherwise(
        _find_cell(value, bounds[:mid])
    )


def _split_into_buckets(
    df: DataFrame,
    sort_columns: Sequence[str],
    size_column: str,
    n_buckets: int,
    store: Store,
) -> DataFrame:
    """Sort into equal-size buckets. Return each ``row``, the bucket (``run``) holding its midpoint, and its ``slot``."""
    # Range partition boundaries are sampled, so materialize the result to keep them stable.
    partitioned = store(
        _range_partition_by_size(df, sort_columns).withColumn(
            "place", monotonically_increasing_id()
        )
    )

    sizes = partitioned.select("range", "place", col("row")[size_column].alias("size"))
    # This window is unpartitioned, but it only sees one row per shuffle partition, regardless of data size.
    totals = _with_cumulative_sums(
        sizes.groupBy("range").agg(F.sum("size").alias("range_size")),
        "range_size",
        [],
        "range",
    )
    doubled_midpoint = 2 * (
        col("before") + F.sum("size").over(Window.partitionBy("range").orderBy("place"))
    ) - col("size")
    bucket = call_function(
        "div", doubled_midpoint.cast("decimal(20)") * n_buckets, 2 * col("total")
    ).cast("int")

    # A segment is the overlap of one range and one bucket. There are fewer segments than ranges and buckets combined.
    segments = (
        sizes.join(broadcast(totals), "range")
        .withColumn("run", bucket)
        .groupBy("range", "run")
    )
    segments = _with_cumulative_sums(
        segments.agg(F.min("place").alias("start"), count("*").alias("n")),
        "n",
        ["run"],
        "range",
    )
    offset = col("place") - col("start")
    bucketed = partitioned.join(broadcast(segments), "range").filter(
        (offset >= 0) & (offset < col("n"))
    )
    return bucketed.select("row", "run", (col("before") + offset).alias("slot"))


def _range_partition_by_size(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Sort into range partitions of roughly equal byte size, returning each ``row`` with its partition id (``range``).

    Spark balances partitions by row count, but using size as a curve dimension clusters long texts together. To avoid
    skew, large rows are padded during the sort with placeholder rows that contain only their sort keys.
    """
    string_columns = (
        column(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    )
    n_bytes = sum(
        (zeroifnull(octet_length(string)) for string in string_columns),
        lit(0).cast("bigint"),
    )
    # Use the input partition id as a tiebreaker, so that many rows with equal keys can span several ranges.
    sort_keys = {
        f"key{i}": key
        for i, key in enumerate([*map(column, sort_columns), spark_partition_id()])
    }
    packed = df.select(
        struct(*map(column, df.columns)).alias("row"),
        least(floor(n_bytes / _BYTES_PER_PLACEHOLDER), lit(_MAX_PLACEHOLDERS)).alias(
            "n_stand_ins"
        ),
        *(key.alias(name) for name, key in sort_keys.items()),
    )
    exploded = packed.withColumn("copy", explode(sequence(lit(0), "n_stand_ins")))
    ordered = exploded.select(
        when(col("copy") == 0, col("row")).alias("row"), *sort_keys
    ).orderBy(*sort_keys)
    return ordered.select("row", spark_partition_id().alias("range")).filter(
        col("row").isNotNull()
    )


def _with_cumulative_sums(
    summary: DataFrame, measure: str, partition_columns: Sequence[str], sort_column: str
) -> DataFrame:
    """Add the sum of ``measure`` over the preceding rows of each group (``before``) and the whole group (``total``)."""
    window = Window.partitionBy(*partition_columns)
    preceding_sum = F.sum(measure).over(window.orderBy(sort_column)) - col(measure)
    return summary.withColumns(
        {"before": preceding_sum, "total": F.sum(measure).over(window)}
    )
