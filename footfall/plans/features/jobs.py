"""Jobs that build the model feature table or its individual components."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from footfall.defaults import (
    FIRST_PROFILE_DATE,
    HOLDOUT_HORIZON,
    PROFILE_TARGET_DATES,
    TRAINING_DAYS,
)
from footfall.functions.slots import slot_number, slot_start
from footfall.models import matrix
from footfall.operators import encoding, ordering, profiles, requests
from footfall.operators.checks import compute_security_rates
from footfall.operators.features import (
    LEAK_FREE,
    STANDARD,
    FeatureSet,
    add_area_activity,
)
from footfall.operators.readings import (
    distinct_aps,
    compute_slot_totals,
    slot_value,
    get_training_slots,
    filter_valid_readings,
)
from footfall.operators.rules import cross_join_horizon
from footfall.periods import DaySelection, Horizon, parse_date
from footfall.plans.shared import (
    read_feature_table,
    read_saved_profile,
    read_security_counts,
)
from footfall.sources.csv_files import store_stage
from footfall.sources.inputs import Inputs, read_table
from footfall.sources.schemas import READINGS, RUNS, UPDATES
from footfall.sources.workspace import materialize, output_path


def build_features(
    spark: SparkSession,
    inputs: Inputs,
    horizon: Horizon = HOLDOUT_HORIZON,
    days: DaySelection = TRAINING_DAYS,
    feature_set: FeatureSet = STANDARD,
    output: str | None = None,
) -> DataFrame:
    """Build the feature table for the training slots and the forecast grid, and write it to ``features``.

    The features are the area's gate count, the time-of-day mean, upcoming departures and the security rate.
    """
    feature_table = read_feature_table(spark, inputs, horizon, days, feature_set)
    return store_stage(feature_table, output_path(spark, output, "features"))


def build_features_prior_days(
    spark: SparkSession,
    inputs: Inputs,
    horizon: Horizon = HOLDOUT_HORIZON,
    days: DaySelection = TRAINING_DAYS,
) -> DataFrame:
    """Build the leak-free feature table: prior-day means, resolved gate changes, and rates filled per access point."""
    return read_feature_table(spark, inputs, horizon, days, LEAK_FREE)


def model_matrix(
    spark: SparkSession,
    inputs: Inputs,
    horizon: Horizon = HOLDOUT_HORIZON,
    days: DaySelection = TRAINING_DAYS,
    feature_set: FeatureSet = STANDARD,
) -> DataFrame:
    """Encode the feature table as numeric ``train`` and ``score`` rows suitable for any regressor."""
    feature_table = read_feature_table(spark, inputs, horizon, days, feature_set)
    encoded = matrix.KeyEncoder.fit(feature_table).encode(
        feature_table.filter(matrix.is_labelled() | matrix.is_forecast_row())
    )
    return encoded.select(
        "ap_tag",
        "slot",
        when(matrix.is_forecast_row(), "score").otherwise("train").alias("row_role"),
        matrix.feature_array([*matrix.CODE_COLUMNS, *feature_set.columns]).alias(
            "features"
        ),
        when(~matrix.is_forecast_row(), col("label")).alias("label"),
    )


def validation_split(
    spark: SparkSession,
    inputs: Inputs,
    horizon: Horizon = HOLDOUT_HORIZON,
    days: DaySelection = TRAINING_DAYS,
    share: float = matrix.VALIDATION_SHARE,
    seed: int = matrix.SEED,
) -> DataFrame:
    """Flag a seeded random sample of the training slots as the validation set."""
    slots = get_training_slots(read_table(spark, inputs, READINGS), horizon, days)
    return slots.select(
        "ap_tag",
        "slot",
        slot_value(),
        matrix.in_hash_sample(share, seed).alias("is_validation"),
    )


def forecast_grid(
    spark: SparkSession,
    inputs: Inputs,
    days: DaySelection = TRAINING_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Write the (access point, slot) pairs to predict for each requested horizon to ``grid``."""
    aps = distinct_aps(
        filter_valid_readings(
            read_table(spark, inputs, READINGS).filter(days.keeps("time_stamp"))
        )
    )
    grid = requests.build_run_grids(
        aps, requests.validate_runs(read_table(spark, inputs, RUNS))
    )
    return store_stage(grid, output_path(spark, output, "grid"))


def forward_fill_security_rate(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each slot's security rate: raw, forward-filled per access point, and forward-filled across the table."""
    slots = compute_slot_totals(read_table(spark, inputs, READINGS)).select(
        "ap_tag", "slot"
    )
    raw_rates = add_area_activity(
        slots, compute_security_rates(read_security_counts(spark, inputs))
    )
    rate_columns = [
        col("security_rate").alias(name)
        for name in ("raw_rate", "ap_rate", "table_rate")
    ]
    filled = ordering.forward_fill_within_groups(
        raw_rates.select("ap_tag", "slot", *rate_columns), "ap_rate", ["ap_tag"], "slot"
    )
    return ordering.forward_fill_across_groups(filled, "table_rate", ["ap_tag"], "slot")


def prior_days_mean(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each slot's leak-free mean feature: the mean for its access point and time of day over prior days."""
    slots = profiles.add_prior_mean(
        compute_slot_totals(read_table(spark, inputs, READINGS))
    )
    return slots.select("ap_tag", "slot", slot_value(), "n_prior", "prior_mean")


def previous_day_value(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Add a one-day lag feature: the previous day's slot value for the same access point and time of day."""
    slots = profiles.add_previous_day(
        compute_slot_totals(read_table(spark, inputs, READINGS))
    )
    return slots.select(
        "ap_tag", "slot", slot_value(), "previous_value", "has_previous"
    )


def stacked_daily_profiles(
    spark: SparkSession,
    inputs: Inputs,
    first_date: str = FIRST_PROFILE_DATE,
    target_dates: Sequence[str] = PROFILE_TARGET_DATES,
) -> DataFrame:
    """Build one profile per target date, labelled with that date, using data from ``first_date`` to the day before."""
    in_date_range = (col("time_stamp") >= str(parse_date(first_date))) & (
        col("time_stamp") < max(target_dates)
    )
    slots = compute_slot_totals(
        read_table(spark, inputs, READINGS).filter(in_date_range)
    )
    return profiles.stack_daily_profiles(slots, target_dates)


def save_profile(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write the rounded mean per access point and time of day to ``saved_profile`` for reuse in later runs."""
    profile = profiles.build_tod_profile(
        compute_slot_totals(read_table(spark, inputs, READINGS))
    )
    means = profile.select("ap_tag", "tod", col("rounded_mean").alias("profile_mean"))
    return store_stage(means, output_path(spark, output, "saved_profile"))


def stored_profile_feature(
    spark: SparkSession,
    inputs: Inputs,
    profile: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Join a saved profile to the slots of the incoming batch, ``wifi_updates``.

    If ``profile`` (a folder written by :func:`save_profile`) is given, the historical readings are not read.
    Otherwise, the profile is built and saved first.
    """
    saved_profile = (
        read_saved_profile(spark, profile)
        if profile
        else save_profile(spark, inputs, output)
    )
    slots = profiles.add_stored_profile(
        compute_slot_totals(read_table(spark, inputs, UPDATES)), saved_profile
    )
    return slots.select("ap_tag", "slot", slot_value(), "profile_mean", "has_profile")


def encode_sorted(
    spark: SparkSession,
    inputs: Inputs,
    horizon: Horizon = HOLDOUT_HORIZON,
    days: DaySelection = TRAINING_DAYS,
) -> DataFrame:
    """Build the lookup tables that map access point tags and slots to the ordinal codes used by the models."""
    slots = get_training_slots(read_table(spark, inputs, READINGS), horizon, days)
    grid_slots = cross_join_horizon(spark.range(1, numPartitions=1), horizon)
    return encoding.build_sorted_codes(
        slots.unionByName(grid_slots, allowMissingColumns=True),
        list(matrix.CODE_COLUMNS),
    )


def encode_first_seen(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Apply the alternative key encoding: access points by first appearance, and slots as day-hour-digit numbers."""
    slots = materialize(
        compute_slot_totals(read_table(spark, inputs, READINGS)).select(
            "ap_tag", "slot"
        )
    )
    encoded = slots.join(
        encoding.build_first_seen_codes(slots, "ap_tag", slot_start("slot")), "ap_tag"
    )
    return encoded.select(
        "ap_tag",
        "slot",
        col("code").alias("ap_code"),
        slot_number("slot").alias("slot_number"),
    )
