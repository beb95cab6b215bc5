"""Data quality checks for the input tables and gap detection for readings."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    struct,
    when,
)

from footfall.functions.numbers import sum_or_zero
from footfall.functions.places import extract_area
from footfall.functions.slots import SLOT_MINUTES, slot_date, slot_index, slot_start
from footfall.functions.times import FeedTimes, is_reading_time
from footfall.operators.profiles import mean_value
from footfall.operators.readings import has_tag
from footfall.sources.schemas import CHECKS, FLIGHTS, GATES, READINGS


def count_input_problems(
    readings: DataFrame,
    flights: DataFrame,
    checks: DataFrame,
    gates: DataFrame,
    times: FeedTimes = FeedTimes(),
) -> DataFrame:
    """Count the affected rows (``n_rows``) and total rows (``table_rows``) per ``table_name`` and ``problem``."""
    reading_problems = {
        "no_tag": ~has_tag(),
        "bad_time": ~is_reading_time("time_stamp"),
        "null_count": col("passenger_count").isNull(),
        "negative_count": col("passenger_count") < 0,
    }
    is_duplicate_id = col("gate_id").isNotNull() & (col("count") > 1)
    reports = [
        _count_row_problems(READINGS, readings, reading_problems),
        _count_row_problems(FLIGHTS, flights, {"bad_time": times.of_flight().isNull()}),
        _count_row_problems(CHECKS, checks, {"bad_time": times.of_check().isNull()}),
        _count_row_problems(GATES, gates, {"null_area": col("area").isNull()}),
        _count_unmatched_keys(FLIGHTS, flights, "gate_id", gates, "unknown_gate"),
        _count_unmatched_keys(CHECKS, checks, "flight_id", flights, "unknown_flight"),
        _count_affected_rows(
            GATES,
            gates.groupBy("gate_id").count(),
            {"shared_id": when(is_duplicate_id, col("count"))},
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def count_invalid_timestamps(
    flights: DataFrame, checks: DataFrame, times: FeedTimes
) -> DataFrame:
    """Count flights and checks without a valid timestamp, as ``n_rows`` out of ``table_rows`` per ``table_name``."""
    reports = (
        df.agg(lit(table_name), count_if(ts.isNull()), count("*")).toDF(
            "table_name", "n_rows", "table_rows"
        )
        for table_name, df, ts in (
            (FLIGHTS, flights, times.of_flight()),
            (CHECKS, checks, times.of_check()),
        )
    )
    return reduce(DataFrame.union, reports)


def _count_row_problems(
    table_name: str, df: DataFrame, problems: Mapping[str, Column]
) -> DataFrame:
    """Count duplicates and the rows that match each condition, in one pass over the distinct rows."""
    affected = {
        problem: when(condition, col("count"))
        for problem, condition in problems.items()
    }
    return _count_affected_rows(
        table_name,
        df.groupBy(*df.columns).count(),
        affected | {"repeated_row": col("count") - 1},
    )


def _count_unmatched_keys(
    table_name: str, df: DataFrame, key: str, lookup: DataFrame, problem: str
) -> DataFrame:
    known_keys = lookup.select(key, lit(True).alias("is_known")).distinct()
    key_counts = df.groupBy(key).count().join(known_keys, key, "left")
    return _count_affected_rows(
        table_name, key_counts, {problem: when(col("is_known").isNull(), col("count"))}
    )


def _count_affected_rows(
    table_name: str, groups: DataFrame, affected_rows: Mapping[str, Column]
) -> DataFrame:
    """Sum the rows affected by each problem across ``groups``, whose ``count`` column holds each group's size."""
    problems = [
        struct(lit(problem).alias("problem"), sum_or_zero(n_rows).alias("n_rows"))
        for problem, n_rows in affected_rows.items()
    ]
    totals = groups.agg(
        array(*problems).alias("problems"), sum_or_zero("count").alias("table_rows")
    )
    return totals.select(
        lit(table_name).alias("table_name"), inline("problems"), "table_rows"
    )


def compute_daily_coverage(slots: DataFrame) -> DataFrame:
    """Count the slots per area and date with fewer than, exactly and more than one non-null count per minute.

    A slot's value is a true mean only in the second case, since its total is always divided by ten.
    """
    count_exprs = {
        "n_slots": count("*"),
        "short_slots": count_if(col("n_counts") < SLOT_MINUTES),
        "full_slots": count_if(col("n_counts") == SLOT_MINUTES),
        "over_slots": count_if(col("n_counts") > SLOT_MINUTES),
    }
    return slots.groupBy(
        extract_area("ap_tag").alias("area"), slot_date("slot").alias("reading_date")
    ).agg(
        count_distinct("ap_tag").alias("n_aps"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
        mean_value(F.sum("total"), count("*")).alias("mean_value"),
    )


def find_reading_gaps(slots: DataFrame) -> DataFrame:
    """Return each gap in an access point's slots, with the slots before and after it and the number missing."""
    window = Window.partitionBy("ap_tag").orderBy("index")
    adjacent_slots = slots.withColumn("index", slot_index(slot_start("slot"))).select(
        "ap_tag",
        lag("slot").over(window).alias("slot_before"),
        col("slot").alias("slot_after"),
        (col("index") - lag("index").over(window) - 1)
        .cast("bigint")
        .alias("missing_slots"),
    )
    return adjacent_slots.filter(col("missing_slots") > 0)
