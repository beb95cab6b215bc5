"""Build time-of-day profiles for each access point from slot totals.

A date without readings in a slot is treated as missing, not zero. Every group and window here covers one access point
at one time of day, so it has at most one row per date.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lag,
    lit,
    median,
    try_divide,
    when,
)

from footfall.functions.columns import ColumnOrName, as_column
from footfall.functions.numbers import round_half_even
from footfall.functions.slots import (
    SLOT_MINUTES,
    per_minute,
    slot_on_date,
    slot_date,
    time_of_day,
)
from footfall.periods import parse_date


def mean_value(total: ColumnOrName, n_slots: ColumnOrName) -> Column:
    """Return the unrounded mean value of slots whose totals sum to ``total``, or null if there are no slots."""
    return try_divide(total, as_column(n_slots) * SLOT_MINUTES)


def rounded_mean_value(total: ColumnOrName, n_slots: ColumnOrName) -> Column:
    """Return :func:`mean_value` rounded half to even to two decimals, as reported in forecasts."""
    return round_half_even(total, as_column(n_slots) * SLOT_MINUTES, digits=2)


def tod_window() -> WindowSpec:
    """Return a window partitioned by access point and time of day."""
    return Window.partitionBy("ap_tag", time_of_day("slot"))


def build_tod_profile(
    slots: DataFrame, by: Sequence[str] = (), also_sum: Sequence[str] = ()
) -> DataFrame:
    """Aggregate slot totals across dates, grouped by ``ap_tag``, ``tod`` and any extra columns in ``by``.

    Returns ``n_days``, their ``total``, ``tod_mean``, ``rounded_mean``, the exact ``tod_median`` and the sum of each
    column in ``also_sum``. Spark prunes any aggregates that the caller does not use.
    """
    groups = slots.groupBy(*by, "ap_tag", time_of_day("slot").alias("tod"))
    sums = (F.sum(name).alias(name) for name in ("total", *also_sum))
    profile = groups.agg(
        count("*").alias("n_days"),
        *sums,
        per_minute(median("total")).alias("tod_median"),
    )
    return profile.withColumns(
        {
            "tod_mean": mean_value("total", "n_days"),
            "rounded_mean": rounded_mean_value("total", "n_days"),
        }
    )


def build_tod_profiles(
    slots: DataFrame, subsets: Mapping[str, Column], subset_col: str
) -> DataFrame:
    """Run :func:`build_tod_profile` on each named subset of the slots in one pass. ``subset_col`` holds its name."""
    if not subsets:
        raise ValueError(f"at least one {subset_col} is needed")
    memberships = array(
        *(when(condition, subset) for subset, condition in subsets.items())
    )
    return build_tod_profile(
        slots.withColumn(subset_col, explode(memberships)).filter(
            col(subset_col).isNotNull()
        ),
        by=[subset_col],
    )


def stack_daily_profiles(slots: DataFrame, target_dates: Sequence[str]) -> DataFrame:
    """Build a profile from the slots before each target date and return it as slots on that date."""
    profiles = build_tod_profiles(
        slots,
        {day: slot_date("slot") < lit(parse_date(day)) for day in target_dates},
        "target",
    )
    return profiles.select(
        "ap_tag",
        slot_on_date("tod", "target").alias("slot"),
        "n_days",
        col("tod_mean").alias("profile_mean"),
    )


def add_stored_profile(slots: DataFrame, profile: DataFrame) -> DataFrame:
    """Left join a saved (``ap_tag``, ``tod``, ``profile_mean``) table. Unmatched slots get a mean of 0."""
    joined = slots.withColumn("tod", time_of_day("slot")).join(
        profile, ["ap_tag", "tod"], "left"
    )
    return (
        joined.withColumn("has_profile", col("profile_mean").isNotNull())
        .fillna({"profile_mean": 0})
        .drop("tod")
    )


def add_tod_mean(slots: DataFrame) -> DataFrame:
    """Add ``tod_mean``: the mean value at this time of day over all dates, including the row's own, or 0 if none.

    Rows with a null ``total`` receive the mean but do not contribute to it.
    """
    mean = mean_value(
        F.sum("total").over(tod_window()), count("total").over(tod_window())
    )
    return slots.withColumn("tod_mean", coalesce(mean, lit(0.0)))


def add_prior_mean(slots: DataFrame) -> DataFrame:
    """Add ``prior_mean``, the time-of-day mean over strictly earlier dates (0 if none), and their count ``n_prior``.

    Rows with a null ``total`` receive the mean but do not contribute to it.
    """
    preceding_window = (
        tod_window().orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    )
    n_prior = count("total").over(preceding_window)
    mean = mean_value(F.sum("total").over(preceding_window), n_prior)
    return slots.withColumns(
        {"n_prior": n_prior, "prior_mean": coalesce(mean, lit(0.0))}
    )


def add_previous_day(slots: DataFrame) -> DataFrame:
    """Add ``previous_value``, the value exactly one day earlier (0 if missing), and a ``has_previous`` flag."""
    window = tod_window().orderBy("slot")
    has_previous = slot_date(lag("slot").over(window)).eqNullSafe(
        date_sub(slot_date("slot"), 1)
    )
    value = coalesce(
        when(has_previous, per_minute(lag("total").over(window))), lit(0.0)
    )
    return slots.withColumns({"previous_value": value, "has_previous": has_previous})
