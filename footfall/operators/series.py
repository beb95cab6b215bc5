"""Exploratory tables: time series for charts, the access point catalog, and predictors of area passenger counts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    covar_pop,
    flatten,
    inline,
    lit,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from footfall.functions.numbers import sum_or_zero
from footfall.functions.places import extract_area
from footfall.functions.slots import (
    SLOT_MINUTES,
    slot_minute_of_day,
    minute_digit,
    per_minute,
    slot_date,
    slot_from_text,
    slot_label,
    time_of_day,
)
from footfall.functions.times import has_minute_digit, parse_reading_time
from footfall.operators.features import add_gate_count
from footfall.operators.flights import LEADS, lead_column_names, compute_lead_counts
from footfall.operators.readings import has_tag, filter_valid_slots, slot_value


def reading_sort_order() -> list[Column]:
    """Return the sort keys for readings: tag, timestamp and count, with strings in lexicographic order and nulls last."""
    return [
        asc_nulls_last(name) for name in ("ap_tag", "time_stamp", "passenger_count")
    ]


def build_daily_series(readings: DataFrame) -> DataFrame:
    """Build ``points`` per access point and date: the minimum and maximum count for every minute with a reading.

    Readings are pre-aggregated to one row per slot, holding its ten minutes, before any shuffle. A series therefore
    has at most 1,440 points regardless of how many devices share the tag.
    """

    def aggregate_minute(minute: int) -> Column:
        in_minute = col("minute") == minute
        count = when(in_minute, col("passenger_count"))
        minute_of_day = (slot_minute_of_day("slot") + minute).alias("minute_of_day")
        min_max = F.min(count).alias("low"), F.max(count).alias("high")
        return when(bool_or(in_minute), struct(minute_of_day, *min_max))

    slots = (
        readings.filter(has_tag() & has_minute_digit("time_stamp"))
        .withColumns(
            {
                "slot": slot_from_text("time_stamp"),
                "minute": minute_digit("time_stamp").try_cast("int"),
            }
        )
        .groupBy("ap_tag", "slot")
        .agg(
            F.count("*").alias("n"),
            array(*map(aggregate_minute, range(SLOT_MINUTES))).alias("points"),
        )
    )
    sorted_slots = sort_array(collect_list(struct("slot", "points")))
    return (
        filter_valid_slots(slots)
        .groupBy("ap_tag", slot_date("slot").alias("reading_date"))
        .agg(
            F.sum("n").alias("n_readings"),
            array_compact(flatten(sorted_slots["points"])).alias("points"),
        )
    )


def build_tod_series(slots: DataFrame) -> DataFrame:
    """Collect slot values per access point and time of day into ``points``, one per date and sorted by date."""
    points = sort_array(collect_list(struct("slot", slot_value())))
    grouped = slots.groupBy("ap_tag", time_of_day("slot").alias("tod"))
    return grouped.agg(F.count("*").alias("n_days"), points.alias("points"))


def ap_catalog(readings: DataFrame, gates: DataFrame) -> DataFrame:
    """List each access point with its area, the area's gate count, its row count, and its first and last valid slot."""
    parsed = readings.filter(has_tag()).select(
        "ap_tag", parse_reading_time("time_stamp").alias("ts")
    )
    aps = parsed.groupBy("ap_tag").agg(
        F.count("*").alias("n_readings"),
        slot_label(F.min("ts")).alias("first_slot"),
        slot_label(F.max("ts")).alias("last_slot"),
    )
    return add_gate_count(aps, gates).select(
        "ap_tag", "area", "gate_count", "n_readings", "first_slot", "last_slot"
    )


def compute_area_totals(slots: DataFrame) -> DataFrame:
    """Count the reporting access points (``n_aps``) and sum their ``total`` per ``area`` and ``slot``."""
    grouped = slots.groupBy(extract_area("ap_tag").alias("area"), "slot")
    return grouped.agg(F.count("*").alias("n_aps"), F.sum("total").alias("total"))


def compute_area_activity(
    slots: DataFrame,
    departures: DataFrame,
    gates: DataFrame,
    security_counts: DataFrame,
) -> DataFrame:
    """Compute the passenger count, departures and security rate for every area and slot that has any of the three."""
    # A union followed by one aggregation replaces two full outer joins with a single shuffle.
    metric_dfs = [
        compute_area_totals(slots),
        compute_lead_counts(departures, gates, leads=[0]),
        security_counts,
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return unioned.groupBy("area", "slot").agg(
        sum_or_zero("n_aps").alias("n_aps"),
        per_minute(F.sum("total")).alias("passenger_count"),
        sum_or_zero("flights_0").alias("departures"),
        per_minute(sum_or_zero("n_matches")).alias("security_rate"),
    )


def compute_lead_correlation(
    slots: DataFrame,
    departures: DataFrame,
    gates: DataFrame,
    leads: Sequence[int] = LEADS,
) -> DataFrame:
    """Compute the Pearson ``correlation`` between each area's passenger count and its departures at each lead time.

    Only slots in which the area has readings are included. The correlation is null if either series is constant.
    """
    joined = compute_area_totals(slots).join(
        compute_lead_counts(departures, gates, leads), ["area", "slot"], "left"
    )
    lead_counts = [
        struct(
            lit(lead).alias("lead_minutes"), coalesce(column, lit(0)).alias("flights")
        )
        for lead, column in zip(leads, lead_column_names(leads))
    ]
    unpivoted = joined.select("area", "total", inline(array(*lead_counts)))
    return unpivoted.groupBy("area", "lead_minutes").agg(
        F.count("*").alias("n_slots"),
        F.sum("flights").alias("n_flights"),
        _correlation("total", "flights").alias("correlation"),
    )


def _correlation(x: str, y: str) -> Column:
    # The built-in corr raises a division-by-zero error on a constant column.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
