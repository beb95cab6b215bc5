"""Derived tables shared by several jobs."""

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession

from footfall.concurrency import run_concurrently
from footfall.models.matrix import TrainingSet, in_hash_sample, is_forecast_row
from footfall.operators.checks import count_checks_per_flight, compute_security_counts
from footfall.operators.features import (
    STANDARD,
    FeatureSet,
    area_activity,
    feature_table,
    select_slots_for_grid,
)
from footfall.operators.flights import get_departures, build_flight_routes
from footfall.operators.readings import get_training_slots
from footfall.periods import DaySelection, Horizon
from footfall.sources.csv_files import read_stage
from footfall.sources.inputs import Inputs, read_table, get_feed_times
from footfall.sources.schemas import CHECKS, FLIGHTS, GATES, READINGS
from footfall.sources.workspace import materialize_table


def read_departures(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the flights with a valid scheduled time, in airport local time."""
    return get_departures(read_table(spark, inputs, FLIGHTS), get_feed_times(inputs))


def read_routes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the departure areas for each flight and day."""
    return build_flight_routes(
        read_departures(spark, inputs), read_table(spark, inputs, GATES)
    )


def read_security_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the matched security checks per area and slot."""
    checks_per_flight = count_checks_per_flight(
        read_table(spark, inputs, CHECKS), get_feed_times(inputs)
    )
    return compute_security_counts(checks_per_flight, read_routes(spark, inputs))


def read_saved_profile(spark: SparkSession, path: str) -> DataFrame:
    """Read the time-of-day means saved by a previous run."""
    return read_stage(spark, path, "ap_tag string, tod string, profile_mean double")


def read_feature_table(
    spark: SparkSession,
    inputs: Inputs,
    horizon: Horizon,
    days: DaySelection,
    feature_set: FeatureSet,
) -> DataFrame:
    """Build the feature table for a horizon. Readings within the horizon do not leak into it."""
    (table,) = read_feature_tables(spark, inputs, horizon, days, [feature_set])
    return table


def read_feature_grid(
    spark: SparkSession,
    inputs: Inputs,
    horizon: Horizon,
    days: DaySelection,
    feature_set: FeatureSet,
) -> DataFrame:
    """Build the grid rows of :func:`read_feature_table` without sorting and materializing all training rows."""
    (grid,) = read_feature_tables(
        spark, inputs, horizon, days, [feature_set], grid_only=True
    )
    return grid


def read_feature_tables(
    spark: SparkSession,
    inputs: Inputs,
    horizon: Horizon,
    days: DaySelection,
    feature_sets: Sequence[FeatureSet],
    grid_only: bool = False,
) -> list[DataFrame]:
    """Build the feature table, or only its grid, for each feature set. Shared intermediates are computed once."""
    read_tasks = (
        partial(read_table, spark, inputs, name)
        for name in (READINGS, GATES, FLIGHTS, CHECKS)
    )
    readings, gates, flights, checks = run_concurrently(spark, read_tasks)
    slots, times = get_training_slots(readings, horizon, days), get_feed_times(inputs)
    if len(feature_sets) > 1:
        slots = materialize_table(slots)
    get_activity = cache(partial(area_activity, gates, flights, checks, times=times))

    def build_table(feature_set: FeatureSet) -> DataFrame:
        profile = (
            read_saved_profile(spark, feature_set.profile)
            if feature_set.profile
            else None
        )
        activity = get_activity(feature_set.gate_pick, tuple(feature_set.leads))
        required_slots = (
            select_slots_for_grid(slots, activity, horizon, feature_set)
            if grid_only
            else slots
        )
        table = feature_table(
            required_slots,
            gates,
            flights,
            checks,
            horizon,
            feature_set,
            times,
            profile,
            activity,
        )
        return table.filter(is_forecast_row()) if grid_only else table

    return [build_table(feature_set) for feature_set in feature_sets]


def prepare_training(
    spark: SparkSession,
    inputs: Inputs,
    horizon: Horizon,
    days: DaySelection,
    feature_set: FeatureSet = STANDARD,
    is_validation: Column | None = None,
) -> tuple[DataFrame, TrainingSet]:
    """Build the feature table and its training set. By default, a seeded 1% sample is held out for validation."""
    table = read_feature_table(spark, inputs, horizon, days, feature_set)
    validation_condition = in_hash_sample() if is_validation is None else is_validation
    return table, TrainingSet.of(table, feature_set.columns, validation_condition)
