"""Mix sources to target weights using proportionate-fair scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks. For a source with weight ``w``, block ``j`` (zero-based) is released at
step ``floor(j / w)`` and due before step ``ceil((j + 1) / w)``. Each step picks the released block with the earliest
deadline. No deadline is missed, so after ``t`` steps a source's block count differs from ``w * t`` by less than one.

The schedule is periodic in the common denominator of the weights. One period is precomputed and joined to the blocks,
which avoids a sequential pass over the corpus.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    rank,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from footfall.llm.columns import column
from footfall.sources.literals import create_local_dataframe
from footfall.sources.workspace import materialize_table

# Weights with a larger common denominator are rounded down to multiples of 1 / MAX_PERIOD to bound the broadcast size.
MAX_PERIOD = 2**16
MAX_SOURCES = 2**14

Source = str | None

_SCHEDULE_COLUMNS = (
    "target_weight",
    "block",
    "release",
    "deadline",
    "position",
    "selected",
)


def schedule(
    documents: DataFrame,
    weights: Mapping[Source, float] | None = None,
    exponent: float = 0.5,
    block_size: int = 1,
    size_column: str | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add the mixture schedule to each row: its ``block`` within its source, that block's ``release``, ``deadline`` and
    ``position``, the source's ``target_weight``, and a ``selected`` flag.

    ``weights`` are relative, and sources without a weight are excluded from the mixture. By default, sources up to the
    mean size are weighted by size, and larger ones are damped to ``mean * (size / mean) ** exponent``. A block spans
    ``block_size`` rows, or that many units of ``size_column`` (such as tokens), and contains the rows that start in it.
    The mixture ends at the first step whose source is exhausted. The rows before that step are selected and form the
    longest mixture that satisfies the weights. Only a source weighted below one step in :data:`MAX_PERIOD` may be
    exhausted earlier, leaving its steps empty.

    Null is treated as a separate source, and sizes that are null or below 1 count as 1. Weights of missing sources are
    redistributed among the rest. Zero-weight sources get a null release, deadline and position. Deadline ties are
    broken by source sort order. Duplicate rows and null ids are scheduled normally. Other columns are preserved,
    including text of any length, but existing columns with any of the six new names are overwritten. Empty input gives
    empty output, and more than :data:`MAX_SOURCES` sources raises an error.
    """
    scheduled = _build_schedule(
        _with_shuffle_key(documents, size_column, seed, id_column, source_column),
        weights,
        exponent,
        block_size,
    )
    passthrough_columns = (
        col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in _SCHEDULE_COLUMNS
    )
    return scheduled.select(*passthrough_columns, *_SCHEDULE_COLUMNS)


def mix(
    documents: DataFrame,
    weights: Mapping[Source, float] | None = None,
    exponent: float = 0.5,
    block_size: int = 1,
    size_column: str | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return the rows selected by :func:`schedule`, with their original columns and in no particular order.

    Each source is consumed in shuffle key (``draw``) order, so its first excluded key is the cutoff for all its rows.
    The cutoff (``end``) is computed from ids and sizes only, so the text is filtered without a shuffle.
    """
    keyed = _with_shuffle_key(documents, size_column, seed, id_column, source_column)
    excluded = _build_schedule(keyed, weights, exponent, block_size).filter(
        ~col("selected")
    )
    # Safe to broadcast: one row per source, so at most MAX_SOURCES rows.
    cutoffs = materialize_table(
        excluded.groupBy("source").agg(
            F.min(struct("draw", "n_tied_before")).alias("end")
        )
    )
    keyed = keyed.join(broadcast(cutoffs), "source", "left")
    selected = keyed.filter(
        col("end").isNull() | (col("draw") < col("end.draw"))
    ).select("row.*")
    if cutoffs.filter(col("end.n_tied_before") > 0).isEmpty():
        return selected
    # The cutoff falls within a group of rows that share an id and therefore a shuffle key.
    row_number = F.row_number().over(Window.partitionBy("source").orderBy("draw"))
    tied = keyed.filter(col("draw") == col("end.draw")).withColumn("number", row_number)
    return selected.union(
        tied.filter(col("number") <= col("end.n_tied_before")).select("row.*")
    )


def earliest_deadline_first(shares: list[int]) -> Iterator[tuple[int, int]]:
    """Yield the source index and block index for each step of one period. Shares must be positive integers."""
    period = sum(shares)
    pending = [(0, source, 0) for source in range(len(shares))]
    released = []
    for step in range(period):
        while pending and pending[0][0] <= step:
            _, source, block = heapq.heappop(pending)
            heapq.heappush(
                released, (-(-(block + 1) * period // shares[source]), source, block)
            )
        _, source, block = heapq.heappop(released)
        heapq.heappush(
            pending, ((block + 1) * period // shares[source], source, block + 1)
        )
        yield source, block


def _with_shuffle_key(
    documents: DataFrame,
    size_column: str | None,
    seed: int,
    id_column: str,
    source_column: str,
) -> DataFrame:
    """Pack each record into a ``row`` struct and add its ``source``, ``size`` and random shuffle key (``draw``)."""
    size = (
        lit(1)
        if size_column is None
        else greatest(column(size_column).cast("bigint"), lit(1))
    )
    return documents.select(
        struct(*map(column, documents.columns)).alias("row"),
        # Wrap the source in a struct to make it a null-safe join key.
        struct(column(source_column).cast("string").alias("name")).alias("source"),
        xxhash64(lit(seed), column(id_column), size).alias("draw"),
        size.alias("size"),
    )


def _build_schedule(
    df: DataFrame,
    weights: Mapping[Source, float] | None,
    exponent: float,
    block_size: int,
) -> DataFrame:
    if block_size < 1 or not all(
        0 <= weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError(
            "block_size must be at least 1, and weights finite and not negative"
        )
    with_offsets, source_sizes = _shuffle_sources(df)
    target_weights = (
        _damp_source_sizes(source_sizes, exponent) if weights is None else weights
    )
    fractions = _normalise_weights(
        {
            name: target_weights[name]
            for name in source_sizes
            if target_weights.get(name)
        }
    )
    denominator = reduce(
        lambda acc, fraction: min(math.lcm(acc, fraction.denominator), MAX_PERIOD),
        fractions.values(),
        1,
    )
    shares = {
        name: max(1, math.floor(fraction * denominator))
        for name, fraction in fractions.items()
    }
    names = list(shares)
    period = max(1, sum(shares.values()))
    period_schedule = earliest_deadline_first(list(shares.values()))
    steps = {
        (names[source], block_offset): step
        for step, (source, block_offset) in enumerate(period_schedule)
    }

    limiting_sources = (name for name in names if fractions[name] * denominator >= 1)
    exhausted_at = {
        name: divmod(-(-source_sizes[name] // block_size), shares[name])
        for name in limiting_sources
    }
    mixture_length = min(
        (
            n_periods * period + steps[name, block_offset]
            for name, (n_periods, block_offset) in exhausted_at.items()
        ),
        default=0,
    )

    spark = df.sparkSession
    key_schema = "source struct<name: string>"
    share_table = create_local_dataframe(
        spark,
        (({"name": name}, n) for name, n in shares.items()),
        f"{key_schema}, share bigint",
    )
    step_rows = (
        ({"name": name}, block_offset, step)
        for (name, block_offset), step in steps.items()
    )
    step_table = create_local_dataframe(
        spark, step_rows, f"{key_schema}, turn bigint, step bigint"
    )
    block, share = col("block"), col("share")
    return (
        with_offsets.withColumn("block", _integer_divide(col("start"), lit(block_size)))
        .join(broadcast(share_table), "source", "left")
        .withColumn("turn", block % share)
        .join(broadcast(step_table), ["source", "turn"], "left")
        .select(
            *with_offsets.columns,
            (zeroifnull(share) / period).alias("target_weight"),
            "block",
            _integer_divide(block * period, share).alias("release"),
            _integer_divide((block + 1) * period + share - 1, share).alias("deadline"),
            (_integer_divide(block, share) * period + col("step")).alias("position"),
        )
        .withColumn("selected", coalesce(col("position") < mixture_length, lit(False)))
    )


def _shuffle_sources(df: DataFrame) -> tuple[DataFrame, dict[Source, int]]:
    """Return the rows with their ``start`` offset (cumulative size per source in ``draw`` order), and the source sizes.

    ``n_tied_before`` counts the preceding rows with the same shuffle key. Keys are bucketed into equal-width ranges, so
    the largest source is spread across all tasks. The number of ranges does not affect the order.
    """
    n_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 3
    )
    df = df.withColumn("range", shiftright("draw", 64 - n_bits))
    ranges = df.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    cumulative_size = F.sum("range_size").over(
        Window.partitionBy("source").orderBy("range")
    )
    ranges = materialize_table(
        ranges.withColumn("range_start", cumulative_size - col("range_size"))
    )

    source_sizes = (
        ranges.groupBy("source.name")
        .agg(F.sum("range_size"))
        .orderBy("name")
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"at most {MAX_SOURCES} sources can be mixed; group the small ones first"
        )
    range_window = Window.partitionBy("source", "range").orderBy("draw")
    offset_in_range = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("size")
    n_tied_before = F.row_number().over(range_window) - rank().over(range_window)
    joined = df.join(ranges, ["source", "range"])
    return joined.withColumns(
        {"start": col("range_start") + offset_in_range, "n_tied_before": n_tied_before}
    ), dict(source_sizes)


def _damp_source_sizes(
    sizes: dict[Source, int], exponent: float
) -> dict[Source, float]:
    mean = sum(sizes.values()) / max(1, len(sizes))
    return {
        name: min(size, mean * (size / mean) ** exponent)
        for name, size in sizes.items()
    }


def _normalise_weights(weights: dict[Source, float]) -> dict[Source, Fraction]:
    """Normalise the weights to exact fractions that sum to 1, parsing each from its decimal string representation."""
    exact_weights = {name: Fraction(str(weight)) for name, weight in weights.items()}
    total = sum(exact_weights.values())
    return {name: weight / total for name, weight in exact_weights.items()}


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
