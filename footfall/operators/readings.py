"""Aggregate raw Wi-Fi readings into the ten-minute slot table.

Most operators start from *slot totals*: one row per access point and slot with the integer sum of its counts.
A slot's value is its total divided by ten. Keeping the total lets later steps sum exactly and divide once. A tag has
at most 144 slot totals per day regardless of its number of readings, so this step removes skew from hot tags.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from footfall.functions.columns import prevent_pushdown
from footfall.functions.numbers import sum_or_zero
from footfall.functions.places import extract_area
from footfall.functions.slots import date_hour, per_minute, slot_from_text, time_of_day
from footfall.functions.times import (
    has_minute_digit,
    is_reading_time,
    is_real_slot,
    parse_reading_time,
)
from footfall.periods import DaySelection, Horizon, parse_date


def has_tag() -> Column:
    """Return whether a reading has a non-empty access point tag. Never null."""
    return col("ap_tag").isNotNull() & (col("ap_tag") != "")


def reject_reason(has_valid_time: Column) -> Column:
    """Return why a reading is invalid for all jobs (``no_tag`` or ``bad_time``), or null if it is valid."""
    return when(~has_tag(), "no_tag").when(~has_valid_time, "bad_time")


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings that have a tag and a timestamp that is valid up to the minute."""
    return readings.filter(has_tag() & is_reading_time("time_stamp"))


def with_calendar_keys(readings: DataFrame) -> DataFrame:
    """Add each reading's parsed minute, date, hour, slot, time of day and area, and its ``reject_reason``."""
    has_valid_time = col("ts").isNotNull()
    return readings.withColumn(
        "ts", prevent_pushdown(parse_reading_time("time_stamp"))
    ).withColumns(
        {
            "reading_date": col("ts").cast("date"),
            "date_hour": when(has_valid_time, date_hour("time_stamp")),
            "slot": when(has_valid_time, slot_from_text("time_stamp")),
            "tod": when(has_valid_time, time_of_day("time_stamp")),
            "area": extract_area("ap_tag"),
            "reject_reason": reject_reason(has_valid_time),
        }
    )


def filter_valid_slots(groups: DataFrame) -> DataFrame:
    """Drop the groups with an invalid ``slot``. The check is expensive, so it runs per group and not per reading."""
    return (
        groups.withColumn("_is_real", prevent_pushdown(is_real_slot("slot")))
        .filter("_is_real")
        .drop("_is_real")
    )


def compute_slot_totals(readings: DataFrame) -> DataFrame:
    """Aggregate the valid readings by ``ap_tag`` and ``slot``. Also works on streaming DataFrames.

    ``total`` sums the counts, treating nulls as 0. ``n_readings`` counts the rows and ``n_counts`` the non-null counts.
    """
    totals = (
        readings.filter(has_tag() & has_minute_digit("time_stamp"))
        .groupBy("ap_tag", slot_from_text("time_stamp").alias("slot"))
        .agg(
            sum_or_zero("passenger_count").alias("total"),
            count("*").alias("n_readings"),
            count("passenger_count").alias("n_counts"),
        )
    )
    return filter_valid_slots(totals)


def slot_value() -> Column:
    """Convert a slot total to the per-minute ``passenger_count`` reported in results."""
    return per_minute("total").alias("passenger_count")


def build_slot_table(readings: DataFrame) -> DataFrame:
    """Build the slot table: ``ap_tag``, ``slot``, its value as ``passenger_count``, and ``n_readings``."""
    return compute_slot_totals(readings).select(
        "ap_tag", "slot", slot_value(), "n_readings"
    )


def get_training_slots(
    readings: DataFrame, horizon: Horizon, days: DaySelection
) -> DataFrame:
    """Return the slot totals for training: those on the selected days and outside the horizon."""
    training_readings = readings.filter(
        days.keeps("time_stamp") & ~horizon.covers("time_stamp")
    )
    return compute_slot_totals(training_readings).select("ap_tag", "slot", "total")


def distinct_aps(df: DataFrame) -> DataFrame:
    """Return the distinct access point tags."""
    return df.select("ap_tag").distinct()


def split_holdout(
    readings: DataFrame, hours: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the valid readings into (history, holdout) by a list of hours in ``yyyy-MM-dd-HH`` format.

    Only the listed hours are held out: later readings stay in the history.
    """
    for hour in hours:
        if not re.fullmatch(".{10}-([01][0-9]|2[0-3])", hour):
            raise ValueError(f"{hour!r} is not an hour written yyyy-MM-dd-HH")
        parse_date(hour[:10])
    is_holdout = reduce(
        lambda acc, hour: acc | col("time_stamp").startswith(hour), hours, lit(False)
    )
    return filter_valid_readings(readings.filter(~is_holdout)), filter_valid_readings(
        readings.filter(is_holdout)
    )
