"""The three rule-based forecasts.

``tod_mean``
    The access point's mean slot value at that time of day, rounded to two decimals. The primary forecast.
``tod_median``
    The median instead of the mean, unrounded. More robust to outlier days.
``ap_mean``
    The mean of all the access point's raw counts, rounded to one decimal, in every slot. The constant baseline.

The time-of-day rules emit no row where an access point has never reported at that time of day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, split

from footfall.functions.columns import ColumnOrName
from footfall.functions.numbers import round_half_even
from footfall.functions.slots import slot_on_date
from footfall.operators.profiles import build_tod_profile
from footfall.operators.readings import has_tag, compute_slot_totals
from footfall.periods import Horizon

# Listed in tie-break order: on equal scores, the earlier rule is selected.
RULES = ("tod_mean", "tod_median", "ap_mean")

# Maps each time-of-day rule to the profile column it uses as its forecast.
PROFILE_COLUMNS = {"tod_mean": "rounded_mean", "tod_median": "tod_median"}

FORECAST_COLUMNS = ("passenger_count", "ap_tag", "slot")


def mean_count(total: ColumnOrName, n_counts: ColumnOrName) -> Column:
    """Return the mean raw count for ``ap_mean``, rounded half to even to one decimal, or null if there are no counts."""
    return round_half_even(total, n_counts, digits=1)


def ap_mean(readings: DataFrame) -> DataFrame:
    """Compute each access point's mean raw count as ``passenger_count``, ignoring timestamps."""
    mean = mean_count(F.sum("passenger_count"), count("passenger_count"))
    return (
        readings.filter(has_tag()).groupBy("ap_tag").agg(mean.alias("passenger_count"))
    )


def cross_join_horizon(df: DataFrame, horizon: Horizon) -> DataFrame:
    """Repeat each row for every ``slot`` of the horizon."""
    return df.withColumn("slot", explode(split(lit(",".join(horizon.slots)), ",")))


def expand_tod_to_horizon(profile: DataFrame, horizon: Horizon) -> DataFrame:
    """Explode each row's ``tod`` into every ``slot`` of the horizon with that time of day."""
    slots = array(*(slot_on_date("tod", lit(date)) for date in horizon.dates))
    return (
        profile.withColumn("slot", explode(slots))
        .filter(horizon.covers("slot"))
        .drop("tod")
    )


def rule_forecast(readings: DataFrame, horizon: Horizon, rule: str) -> DataFrame:
    """Forecast the horizon with one rule, returning (``passenger_count``, ``ap_tag``, ``slot``)."""
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}; choose from {', '.join(RULES)}")
    if rule == "ap_mean":
        return cross_join_horizon(ap_mean(readings), horizon).select(*FORECAST_COLUMNS)
    profile = build_tod_profile(
        compute_slot_totals(readings.filter(horizon.covers_tod("time_stamp")))
    )
    return (
        expand_tod_to_horizon(profile, horizon)
        .select(PROFILE_COLUMNS[rule], "ap_tag", "slot")
        .toDF(*FORECAST_COLUMNS)
    )


def forecast_with_all_rules(slots: DataFrame, horizon: Horizon) -> DataFrame:
    """Forecast the horizon from slot totals with every rule, labelled by ``rule_name``. Forecasts are never null."""
    baseline = slots.groupBy("ap_tag").agg(
        mean_count(F.sum("total"), F.sum("n_counts")).alias("passenger_count")
    )
    baseline = cross_join_horizon(baseline.dropna(), horizon).withColumn(
        "rule_name", lit("ap_mean")
    )
    tod_forecasts = expand_tod_to_horizon(
        compute_tod_rule_values(slots.filter(horizon.covers_tod("slot"))), horizon
    )
    return baseline.unionByName(tod_forecasts).select(*FORECAST_COLUMNS, "rule_name")


def compute_tod_rule_values(slots: DataFrame) -> DataFrame:
    """Compute each time-of-day rule's forecast as (``ap_tag``, ``tod``, ``rule_name``, ``passenger_count``)."""
    value_columns = [
        col(column).alias(rule) for rule, column in PROFILE_COLUMNS.items()
    ]
    return build_tod_profile(slots).unpivot(
        ["ap_tag", "tod"], value_columns, "rule_name", "passenger_count"
    )
