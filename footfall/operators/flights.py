"""Parse flights, resolve their gates and count upcoming departures per area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, explode, lit, when

from footfall.functions.columns import prevent_pushdown
from footfall.functions.places import split_gates, resolve_gate
from footfall.functions.slots import SLOT_MINUTES, slot_index_to_label, slot_index
from footfall.functions.times import FeedTimes
from footfall.operators.joins import join_lookup_table

# Lead times, in minutes, at which upcoming departures are counted.
LEADS = (60, 50, 40, 30, 20, 10)


def lead_column_names(leads: Sequence[int] = LEADS) -> list[str]:
    """Return the names of the lead count columns, such as ``flights_60``."""
    return [f"flights_{lead}" for lead in leads]


def parse_flights(flights: DataFrame, times: FeedTimes = FeedTimes()) -> DataFrame:
    """Add both timestamps in airport local time, the scheduled ``flight_date`` and a ``bad_time`` parse error flag."""
    parsed = flights.withColumns(
        {
            f"{kind}_ts": times.of_flight(f"{kind}_time")
            for kind in ("scheduled", "actual")
        }
    )
    bad_scheduled = col("scheduled_time").isNotNull() & col("scheduled_ts").isNull()
    bad_actual = col("actual_time").isNotNull() & col("actual_ts").isNull()
    return parsed.withColumns(
        {
            "flight_date": col("scheduled_ts").cast("date"),
            "bad_time": bad_scheduled | bad_actual,
        }
    )


def get_departures(
    flights: DataFrame,
    times: FeedTimes = FeedTimes(),
    time_column: str = "scheduled_time",
    gate_pick: str = "whole",
) -> DataFrame:
    """Return the ``flight_id``, local ``departure_ts`` and resolved ``gate_id`` of flights with a valid timestamp."""
    departures = flights.select(
        "flight_id",
        prevent_pushdown(times.of_flight(time_column)).alias("departure_ts"),
        resolve_gate("gate_id", gate_pick).alias("gate_id"),
    )
    return departures.filter(col("departure_ts").isNotNull())


def gates_per_area(gates: DataFrame) -> DataFrame:
    """Return each area's ``gate_count``: its rows with a non-null ``gate_id``, including duplicates."""
    return (
        gates.filter(col("area").isNotNull())
        .groupBy("area")
        .agg(count("gate_id").alias("gate_count"))
    )


def count_gate_area_pairs(gates: DataFrame) -> DataFrame:
    """Count the rows per gate and area. Downstream counts use this as a weight instead of duplicating rows."""
    return gates.dropna().groupBy("gate_id", "area").agg(count("*").alias("n_listings"))


def with_area(df: DataFrame, gates: DataFrame) -> DataFrame:
    """Left join to the gates table on the full ``gate_id``, with one row per match. Unmatched rows get a null area."""
    return df.join(gates, "gate_id", "left")


def resolve_gate_changes(flights: DataFrame, gates: DataFrame) -> DataFrame:
    """Add each flight's ``n_gates``, ``second_gate`` and ``last_gate``, and whether each gate is in the gates table."""
    resolved = flights.withColumn(
        "n_gates", coalesce(array_size(split_gates("gate_id")), lit(0))
    )
    known_gates = gates.select("gate_id", lit(True)).distinct()
    for strategy in ("second", "last"):
        gate_col = f"{strategy}_gate"
        flag_col = f"{strategy}_known"
        resolved = resolved.withColumn(gate_col, resolve_gate("gate_id", strategy))
        resolved = join_lookup_table(
            resolved, known_gates.toDF(gate_col, flag_col), [gate_col]
        ).fillna({flag_col: False})
    return resolved


def compute_lead_counts(
    departures: DataFrame, gates: DataFrame, leads: Sequence[int] = LEADS
) -> DataFrame:
    """For each ``area`` and ``slot``, count the departures in the slot at each lead time in ``leads`` (minutes).

    The columns are separate ten-minute buckets, not running totals. A single aggregation computes them all, so this
    also works on a stream of departures.
    """
    if (
        not leads
        or len(set(leads)) != len(leads)
        or any(lead % SLOT_MINUTES for lead in leads)
    ):
        raise ValueError(
            f"leads must be distinct multiples of {SLOT_MINUTES} minutes, not {list(leads)}"
        )
    joined = departures.withColumn("slot", slot_index("departure_ts")).join(
        count_gate_area_pairs(gates), "gate_id"
    )
    exploded = joined.withColumn("lead", explode(lit(list(leads))))
    counts = [
        F.sum(when(col("lead") == lead, col("n_listings")).otherwise(0)).alias(name)
        for lead, name in zip(leads, lead_column_names(leads))
    ]
    earlier_slot = col("slot") - (col("lead") / SLOT_MINUTES).cast("int")
    return (
        exploded.groupBy("area", earlier_slot.alias("slot"))
        .agg(*counts)
        .withColumn("slot", slot_index_to_label("slot"))
    )


def build_flight_routes(departures: DataFrame, gates: DataFrame) -> DataFrame:
    """Map each ``flight_id`` and ``day`` to every ``area`` it departs from, weighted by ``n_pairs``.

    ``n_pairs`` is the number of (flight row, gate row) pairs for that area, and so how many times each check counts.
    """
    joined = departures.filter(col("flight_id").isNotNull()).join(
        count_gate_area_pairs(gates), "gate_id"
    )
    day = col("departure_ts").cast("date").alias("day")
    return joined.groupBy("flight_id", day, "area").agg(
        F.sum("n_listings").alias("n_pairs")
    )
