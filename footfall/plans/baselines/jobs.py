"""Jobs that produce rule-based forecasts and write the underlying slot and profile tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.defaults import DAY_SELECTIONS, HOLDOUT_HORIZON, NEXT_HOURS_HORIZON
from footfall.operators import blending, profiles, readings, requests, rules
from footfall.periods import DaySelection, Horizon
from footfall.plans.outputs import AP_SORT_ORDER, SLOT_SORT_ORDER, store_forecast
from footfall.sources.csv_files import read_stage, store_stage, write_stage
from footfall.sources.inputs import Inputs, read_table
from footfall.sources.schemas import READINGS, RUNS
from footfall.sources.workspace import resolve_output_folder, output_path


def forecast_with_rule(
    spark: SparkSession,
    inputs: Inputs,
    rule: str,
    horizon: Horizon = NEXT_HOURS_HORIZON,
    output: str | None = None,
    export_headers: bool = False,
) -> DataFrame:
    """Forecast every access point with the given rule and write the result to ``forecast``."""
    forecast = rules.rule_forecast(read_table(spark, inputs, READINGS), horizon, rule)
    sort_order = AP_SORT_ORDER if rule == "ap_mean" else SLOT_SORT_ORDER
    return store_forecast(
        forecast, output_path(spark, output, "forecast"), sort_order, export_headers
    )


def forecast_tod_mean(
    spark: SparkSession,
    inputs: Inputs,
    horizon: Horizon = NEXT_HOURS_HORIZON,
    output: str | None = None,
) -> DataFrame:
    """Run the primary forecast: each access point's mean slot value at that time of day, over all dates with data."""
    return forecast_with_rule(spark, inputs, "tod_mean", horizon, output)


def forecast_tod_median(
    spark: SparkSession,
    inputs: Inputs,
    horizon: Horizon = NEXT_HOURS_HORIZON,
    output: str | None = None,
) -> DataFrame:
    """Forecast each access point's median slot value at that time of day. More robust to outlier days than the mean."""
    return forecast_with_rule(spark, inputs, "tod_median", horizon, output)


def forecast_ap_mean(
    spark: SparkSession,
    inputs: Inputs,
    horizon: Horizon = NEXT_HOURS_HORIZON,
    output: str | None = None,
) -> DataFrame:
    """Forecast the constant baseline: each access point's mean raw count, repeated in every slot."""
    return forecast_with_rule(spark, inputs, "ap_mean", horizon, output)


def forecast_by_rule(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Process every request in ``forecast_runs``, each with its own rule and horizon.

    Results are written to ``forecasts``, partitioned by run. Invalid requests go to ``rejected_runs`` with a reject
    reason and do not block the others. A single write overwrites all runs, so reruns are idempotent.
    """
    folder = resolve_output_folder(spark, output)
    raw_runs = read_table(spark, inputs, RUNS)
    runs = requests.validate_runs(raw_runs)
    rejected = runs.filter(col("reject_reason").isNotNull()).select(
        *raw_runs.columns, "reject_reason"
    )
    write_stage(rejected, output_path(spark, folder, "rejected_runs"))

    forecasts = requests.forecast_accepted_runs(
        read_table(spark, inputs, READINGS), runs
    )
    path = output_path(spark, folder, "forecasts")
    write_stage(forecasts, path, partition_by=["run_id", "rule_name"])
    return read_stage(spark, path, forecasts.schema).select(*forecasts.columns)


def forecast_selected_days(
    spark: SparkSession,
    inputs: Inputs,
    horizon: Horizon = NEXT_HOURS_HORIZON,
    selections: Mapping[str, DaySelection] = DAY_SELECTIONS,
) -> DataFrame:
    """Compute the ``tod_mean`` forecast for each day selection to show its sensitivity to outlier days."""
    slots = readings.compute_slot_totals(
        read_table(spark, inputs, READINGS).filter(horizon.covers_tod("time_stamp"))
    )
    profile = profiles.build_tod_profiles(
        slots,
        {name: days.keeps("slot") for name, days in selections.items()},
        "selection",
    )
    forecasts = rules.expand_tod_to_horizon(profile, horizon)
    return forecasts.select(
        "selection",
        "ap_tag",
        "slot",
        "n_days",
        col("rounded_mean").alias("passenger_count"),
    )


def forecast_best_rule_per_ap(
    spark: SparkSession,
    inputs: Inputs,
    horizon: Horizon = NEXT_HOURS_HORIZON,
    held_out: Horizon = HOLDOUT_HORIZON,
) -> DataFrame:
    """Select each access point's best rule on the holdout period, then forecast the horizon with it.

    Access points with no readings in the holdout period fall back to ``tod_mean``.
    """
    slots = readings.compute_slot_totals(read_table(spark, inputs, READINGS))
    return blending.forecast_with_best_rules(slots, held_out, horizon)


def forecast_rule_blend(
    spark: SparkSession,
    inputs: Inputs,
    horizon: Horizon = NEXT_HOURS_HORIZON,
    held_out: Horizon = HOLDOUT_HORIZON,
    output: str | None = None,
) -> DataFrame:
    """Find each area's best blend of the three rules on the holdout period, then forecast the horizon with it."""
    slots = readings.compute_slot_totals(read_table(spark, inputs, READINGS))
    forecast = blending.forecast_with_blends(slots, held_out, horizon)
    return store_forecast(
        forecast, output_path(spark, output, "forecast"), SLOT_SORT_ORDER
    )


def slot_rollup(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Aggregate the readings into the ten-minute slot table and write it to ``slots``."""
    return store_stage(
        readings.build_slot_table(read_table(spark, inputs, READINGS)),
        output_path(spark, output, "slots"),
    )


def tod_profile(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write the mean and median slot value per access point and time of day to ``profile``."""
    profile = profiles.build_tod_profile(
        readings.compute_slot_totals(read_table(spark, inputs, READINGS))
    )
    profile_stats = profile.select("ap_tag", "tod", "n_days", "tod_mean", "tod_median")
    return store_stage(profile_stats, output_path(spark, output, "profile"))
