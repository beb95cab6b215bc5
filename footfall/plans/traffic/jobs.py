"""Jobs that map flights and security checks to terminal areas and relate them to area occupancy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from footfall.operators import checks, flights, series, sketches
from footfall.operators.flights import LEADS
from footfall.operators.ordering import with_group_row_index
from footfall.operators.readings import compute_slot_totals
from footfall.plans.shared import read_departures, read_routes, read_security_counts
from footfall.sources.csv_files import store_stage
from footfall.sources.inputs import Inputs, read_table, get_feed_times
from footfall.sources.schemas import CHECKS, FLIGHTS, GATES, READINGS
from footfall.sources.workspace import output_path


def flights_with_area(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Join each flight to its gate's area, keeping flights whose gate is unknown."""
    parsed = flights.parse_flights(
        read_table(spark, inputs, FLIGHTS), get_feed_times(inputs)
    )
    enriched = flights.with_area(parsed, read_table(spark, inputs, GATES))
    return enriched.select("flight_id", "scheduled_ts", "gate_id", "area")


def resolve_gate_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Extract the second and last gates from each flight's gate list and flag whether they are in the gates table."""
    resolved = flights.resolve_gate_changes(
        read_table(spark, inputs, FLIGHTS), read_table(spark, inputs, GATES)
    )
    return resolved.select(
        "flight_id",
        "scheduled_time",
        "gate_id",
        "n_gates",
        "second_gate",
        "last_gate",
        "second_known",
        "last_known",
    )


def flight_lead_counts(
    spark: SparkSession, inputs: Inputs, leads: Sequence[int] = LEADS
) -> DataFrame:
    """Count, for each area and slot, the flights scheduled to depart 10 to 60 minutes later."""
    return flights.compute_lead_counts(
        read_departures(spark, inputs), read_table(spark, inputs, GATES), leads
    )


def flight_lead_counts_actual(
    spark: SparkSession, inputs: Inputs, leads: Sequence[int] = LEADS
) -> DataFrame:
    """Compute lead counts from each flight's actual departure time and last gate."""
    departures = flights.get_departures(
        read_table(spark, inputs, FLIGHTS),
        get_feed_times(inputs),
        "actual_time",
        gate_pick="last",
    )
    return flights.compute_lead_counts(
        departures, read_table(spark, inputs, GATES), leads
    )


def checks_with_area(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Join each security check to the gate and area of its same-day flight, and write ``matched_checks``."""
    tables = (read_table(spark, inputs, name) for name in (CHECKS, FLIGHTS, GATES))
    matched = checks.checks_with_area(*tables, get_feed_times(inputs))
    result = matched.select(
        "passenger_id", "flight_id", "check_ts", "slot", "gate_id", "area"
    )
    return store_stage(result, output_path(spark, output, "matched_checks"))


def security_rate(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write the security checks per minute for each departure area and slot to ``security_rates``."""
    rates = checks.compute_security_rates(read_security_counts(spark, inputs))
    return store_stage(rates, output_path(spark, output, "security_rates"))


def number_checks_within_group(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Number the checks within each flight and check time, ordered by passenger, to give each a unique key."""
    valid_checks = checks.parse_valid_checks(
        read_table(spark, inputs, CHECKS).dropna(subset="flight_id"),
        get_feed_times(inputs),
    )
    selected = valid_checks.select("flight_id", "check_ts", "passenger_id")
    numbered = with_group_row_index(
        selected, ["flight_id", "check_ts"], [asc_nulls_last("passenger_id")], "seq_no"
    )
    return numbered.select("flight_id", "check_ts", "seq_no", "passenger_id")


def check_match_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report how many checks the security feature drops or counts more than once, by day and reason."""
    return checks.audit_check_matches(
        *(read_table(spark, inputs, name) for name in (CHECKS, FLIGHTS, GATES)),
        get_feed_times(inputs)
    )


def checks_next_departure(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Match each check to its flight's next departure, also across midnight, and measure how early it came."""
    tables = (read_table(spark, inputs, name) for name in (CHECKS, FLIGHTS))
    matched = checks.with_next_departure(*tables, get_feed_times(inputs))
    return matched.select(
        "passenger_id",
        "flight_id",
        "check_ts",
        "scheduled_ts",
        "lead_seconds",
        "next_day",
    )


def approx_distinct_passengers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the distinct passengers per departure area and day, alongside the raw match count."""
    return sketches.estimate_distinct_passengers(
        read_table(spark, inputs, CHECKS),
        read_routes(spark, inputs),
        get_feed_times(inputs),
    )


def area_slot_activity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Combine occupancy, departures and security flow for every area and slot."""
    return series.compute_area_activity(
        compute_slot_totals(read_table(spark, inputs, READINGS)),
        read_departures(spark, inputs),
        read_table(spark, inputs, GATES),
        read_security_counts(spark, inputs),
    )


def flight_lead_correlation(
    spark: SparkSession, inputs: Inputs, leads: Sequence[int] = LEADS
) -> DataFrame:
    """Correlate each area's occupancy with each lead count to find how far occupancy leads departures."""
    return series.compute_lead_correlation(
        compute_slot_totals(read_table(spark, inputs, READINGS)),
        read_departures(spark, inputs),
        read_table(spark, inputs, GATES),
        leads,
    )
