"""Match security checks to flights and areas, and compute checks per minute.

A check matches the flights with the same flight number scheduled on the same date. Placeholder flight numbers such as
``STAFF`` make ``flight_id`` a skewed join key, so checks are aggregated before joining wherever possible.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_sub, desc, explode, lit, when

from footfall.functions.columns import prevent_pushdown
from footfall.functions.numbers import sum_or_zero
from footfall.functions.slots import (
    per_minute,
    slot_index_to_label,
    slot_index,
    slot_label,
)
from footfall.functions.times import FeedTimes, seconds_between
from footfall.operators.flights import get_departures, count_gate_area_pairs, with_area
from footfall.operators.joins import join_lookup_table

_SECONDS_PER_DAY = 24 * 60 * 60


def parse_checks(checks_df: DataFrame, times: FeedTimes = FeedTimes()) -> DataFrame:
    """Add ``check_ts``, ``day`` and ``slot``. All three are null if the timestamp matches none of the formats."""
    parsed_df = checks_df.withColumn("check_ts", prevent_pushdown(times.of_check()))
    return parsed_df.withColumns(
        {"day": col("check_ts").cast("date"), "slot": slot_label("check_ts")}
    )


def parse_valid_checks(
    checks_df: DataFrame, times: FeedTimes = FeedTimes()
) -> DataFrame:
    """Parse checks and drop those without a valid timestamp."""
    return parse_checks(checks_df, times).filter(col("check_ts").isNotNull())


def join_checks_to_flights(
    checks_df: DataFrame, flights_df: DataFrame, times: FeedTimes = FeedTimes()
) -> DataFrame:
    """Left join parsed checks to same-day flights, one row per match. Adds ``gate_id``, which is null if unmatched."""
    day = col("departure_ts").cast("date").alias("day")
    schedule_df = get_departures(flights_df, times).select("flight_id", day, "gate_id")
    return parse_checks(checks_df, times).join(
        schedule_df, ["flight_id", "day"], "left"
    )


def checks_with_area(
    checks_df: DataFrame,
    flights_df: DataFrame,
    gates_df: DataFrame,
    times: FeedTimes = FeedTimes(),
) -> DataFrame:
    """Add each gate's ``area`` to the result of :func:`join_checks_to_flights`."""
    return with_area(join_checks_to_flights(checks_df, flights_df, times), gates_df)


def count_checks_per_flight(
    checks_df: DataFrame, times: FeedTimes = FeedTimes()
) -> DataFrame:
    """Count checks (``n_checks``) by ``flight_id``, ``day`` and ``slot_index``."""
    grouped = parse_valid_checks(checks_df, times).groupBy(
        "flight_id", "day", slot_index("check_ts").alias("slot_index")
    )
    return grouped.agg(count("*").alias("n_checks"))


def compute_security_counts(
    check_counts_df: DataFrame, routes_df: DataFrame
) -> DataFrame:
    """Count (check, flight row, gate row) matches as ``n_matches`` by ``area``, ``slot`` and ``day``.

    Takes the results of :func:`count_checks_per_flight` and :func:`~footfall.operators.flights.build_flight_routes`.
    """
    return (
        check_counts_df.join(routes_df, ["flight_id", "day"])
        .groupBy("area", "slot_index", "day")
        .agg(F.sum(col("n_checks") * col("n_pairs")).alias("n_matches"))
        .select(
            "area", slot_index_to_label("slot_index").alias("slot"), "n_matches", "day"
        )
    )


def compute_security_rates(counts_df: DataFrame) -> DataFrame:
    """Convert :func:`compute_security_counts` output to checks per minute (``security_rate``) by area and slot."""
    return counts_df.select(
        "area", "slot", per_minute("n_matches").alias("security_rate")
    )


def audit_check_matches(
    checks_df: DataFrame,
    flights_df: DataFrame,
    gates_df: DataFrame,
    times: FeedTimes = FeedTimes(),
) -> DataFrame:
    """Count checks (``n_checks``) and their join matches (``n_counted``) by ``check_date`` and match ``outcome``.

    Outcomes, in order of precedence: ``unknown_flight``, ``other_day`` (the flight is not scheduled that day),
    ``no_area`` (the gate has no area), ``once`` (one match) and ``multiplied`` (multiple matches).
    """
    known_flights_df = flights_df.select(
        "flight_id", lit(True).alias("is_known")
    ).distinct()
    schedule_df = (
        get_departures(flights_df, times)
        .join(count_gate_area_pairs(gates_df), "gate_id", "left")
        .groupBy("flight_id", col("departure_ts").cast("date").alias("day"))
        .agg(sum_or_zero("n_listings").alias("n_pairs"))
    )
    outcome = (
        when(col("is_known").isNull(), "unknown_flight")
        .when(col("n_pairs").isNull(), "other_day")
        .when(col("n_pairs") == 0, "no_area")
        .when(col("n_pairs") == 1, "once")
        .otherwise("multiplied")
    )
    check_counts_df = (
        parse_valid_checks(checks_df, times)
        .groupBy("flight_id", "day")
        .agg(count("*").alias("n"))
    )
    return (
        check_counts_df.join(schedule_df, ["flight_id", "day"], "left")
        .join(known_flights_df, "flight_id", "left")
        .groupBy(col("day").alias("check_date"), outcome.alias("outcome"))
        .agg(
            F.sum("n").alias("n_checks"),
            sum_or_zero(col("n") * col("n_pairs")).alias("n_counted"),
        )
    )


def with_next_departure(
    checks_df: DataFrame, flights_df: DataFrame, times: FeedTimes = FeedTimes()
) -> DataFrame:
    """Match each check with a valid timestamp to its flight's next scheduled departure, if less than 24 hours away.

    Adds ``scheduled_ts``, ``lead_seconds`` and ``next_day``. This as-of join avoids pairing every check with every
    departure: their distinct timestamps are unioned into one timeline per flight and day, and a window finds the first
    departure at or after each timestamp. Departures are also added to the previous day's timeline, so each window
    partition has at most one row per second over two days.
    """
    valid_checks_df = parse_valid_checks(checks_df, times)
    departure_day = col("departure_ts").cast("date")
    departures_df = get_departures(flights_df, times).select(
        "flight_id",
        explode(array(departure_day, date_sub(departure_day, 1))),
        "departure_ts",
        lit(True),
    )
    events_df = valid_checks_df.select(
        "flight_id", "day", "check_ts", lit(False)
    ).union(departures_df)
    timelines_df = (
        events_df.toDF("flight_id", "day", "moment", "is_departure")
        .groupBy("flight_id", "day", "moment")
        .agg(F.max("is_departure").alias("is_departure"))
    )
    lookahead_window = Window.partitionBy("flight_id", "day").orderBy(desc("moment"))
    next_departure = F.min(when(col("is_departure"), col("moment"))).over(
        lookahead_window
    )
    lookup_df = timelines_df.select(
        "flight_id",
        "day",
        col("moment").alias("check_ts"),
        next_departure.alias("scheduled_ts"),
    )
    lead_seconds = seconds_between("check_ts", "scheduled_ts")
    joined_df = join_lookup_table(
        valid_checks_df,
        lookup_df.filter(lead_seconds < _SECONDS_PER_DAY),
        ["flight_id", "day", "check_ts"],
    )
    return joined_df.withColumns(
        {
            "lead_seconds": lead_seconds,
            "next_day": col("scheduled_ts").cast("date") != col("day"),
        }
    )
