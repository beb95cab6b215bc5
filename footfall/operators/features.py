"""Build the feature table for model training and forecasting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    lit,
    posexplode,
    row_number,
    split,
    when,
)

from footfall.functions.numbers import log_label
from footfall.functions.places import GATE_STRATEGIES, extract_area
from footfall.functions.slots import (
    per_minute,
    slot_index_to_label,
    slot_label_to_index,
)
from footfall.functions.times import FeedTimes
from footfall.operators.checks import (
    count_checks_per_flight,
    compute_security_counts,
    compute_security_rates,
)
from footfall.operators.flights import (
    LEADS,
    get_departures,
    build_flight_routes,
    gates_per_area,
    lead_column_names,
    compute_lead_counts,
)
from footfall.operators.joins import join_lookup_table, repartition_by_keys
from footfall.operators.ordering import (
    forward_fill_across_groups,
    forward_fill_within_groups,
)
from footfall.operators.profiles import (
    add_previous_day,
    add_prior_mean,
    add_stored_profile,
    add_tod_mean,
)
from footfall.periods import Horizon
from footfall.sources.workspace import Store, materialize_table

_MEANS = ("tod_mean", "prior_mean", "previous_value", "profile_mean")
_FILL_SCOPES = ("table", "ap")


@dataclass(frozen=True)
class FeatureSet:
    """Configuration for a feature table.

    ``mean``
        ``tod_mean`` averages all dates, so it leaks a training row's own target. ``prior_mean`` uses only earlier
        dates, ``previous_value`` the previous day, and ``profile_mean`` an earlier run's profile saved at ``profile``.
    ``gate_pick``
        Which listed gate to use for a flight with gate changes. With ``whole``, such a flight matches no area.
    ``fill_scope``
        How far a security rate is forward-filled into slots without checks: over the whole ``table``, across access
        points, or within each ``ap``, where it starts at 0.
    ``leads``
        Lead times, in minutes, at which upcoming departures are counted.
    """

    mean: str = "tod_mean"
    gate_pick: str = "whole"
    fill_scope: str = "table"
    leads: tuple[int, ...] = LEADS
    profile: str | None = None

    def __post_init__(self) -> None:
        if (self.mean == "profile_mean") != (self.profile is not None):
            raise ValueError(
                "the mean profile_mean, and no other, needs the path of a saved profile"
            )
        for setting, choices in (
            ("mean", _MEANS),
            ("gate_pick", GATE_STRATEGIES),
            ("fill_scope", _FILL_SCOPES),
        ):
            if getattr(self, setting) not in choices:
                raise ValueError(
                    f"unknown {setting} {getattr(self, setting)!r}; choose from {', '.join(choices)}"
                )

    @property
    def groups(self) -> dict[str, list[str]]:
        """The feature columns, grouped by category."""
        return {
            "gates": ["gate_count"],
            "history": [self.mean],
            "flights": lead_column_names(self.leads),
            "security": ["security_rate"],
        }

    @property
    def columns(self) -> list[str]:
        """The feature columns, in table order."""
        return [column for group in self.groups.values() for column in group]


STANDARD = FeatureSet()
LEAK_FREE = FeatureSet(mean="prior_mean", gate_pick="second", fill_scope="ap")
FEATURE_SETS = {"standard": STANDARD, "leak_free": LEAK_FREE}


def feature_table(
    slots: DataFrame,
    gates: DataFrame,
    flights: DataFrame,
    checks: DataFrame,
    horizon: Horizon,
    feature_set: FeatureSet = STANDARD,
    times: FeedTimes = FeedTimes(),
    profile: DataFrame | None = None,
    activity: DataFrame | None = None,
) -> DataFrame:
    """Union the training slot totals with the forecast grid and add the ``label`` and all features.

    Flights and checks are aggregated to one row per area and slot before a single join to the slots. The result is
    materialized once. ``profile`` holds the rows of the feature set's saved profile, if it has one.
    ``activity`` is an optional precomputed :func:`area_activity` result for the feature set.
    """
    if activity is None:
        activity = area_activity(
            gates, flights, checks, feature_set.gate_pick, feature_set.leads, times
        )

    # The grid, mean and forward-fill windows all reuse one shuffle by access point.
    df = _add_mean(
        union_train_and_grid(repartition_by_keys(slots, "ap_tag"), horizon),
        feature_set.mean,
        profile,
    )
    df = add_gate_count(add_area_activity(df, activity), gates)
    passenger_count = coalesce(per_minute("total"), lit(0.0))
    df = df.fillna(0, lead_column_names(feature_set.leads)).select(
        "ap_tag",
        "slot",
        "is_train",
        passenger_count.alias("passenger_count"),
        log_label(passenger_count).alias("label"),
        *feature_set.columns,
    )
    if feature_set.fill_scope == "table":
        return forward_fill_rate_globally(df)
    return materialize_table(
        forward_fill_within_groups(df, "security_rate", ["ap_tag"], "slot").fillna(
            {"security_rate": 0}
        )
    )


def area_activity(
    gates: DataFrame,
    flights: DataFrame,
    checks: DataFrame,
    gate_pick: str,
    leads: tuple[int, ...],
    times: FeedTimes,
) -> DataFrame:
    """Compute and materialize upcoming departure counts and the ``security_rate`` per ``area`` and ``slot``."""
    schedule = get_departures(flights, times, gate_pick=gate_pick)
    rates = compute_security_rates(
        compute_security_counts(
            count_checks_per_flight(checks, times), build_flight_routes(schedule, gates)
        )
    )
    return materialize_table(
        compute_lead_counts(schedule, gates, leads).join(
            rates, ["area", "slot"], "full"
        )
    )


def union_train_and_grid(slots: DataFrame, horizon: Horizon) -> DataFrame:
    """Return the slots (``is_train`` 1) plus a row per access point and horizon slot (``is_train`` 0, null total)."""
    # Explode the grid from each access point's first row so that the slots are computed only once.
    is_first = row_number().over(Window.partitionBy("ap_tag").orderBy("ap_tag")) == 1
    train_slot = array("slot")
    grid_slots = split(lit(",".join(horizon.slots)), ",")
    with_arrays = slots.withColumn(
        "_slots", when(is_first, concat(train_slot, grid_slots)).otherwise(train_slot)
    )
    exploded = with_arrays.select(
        "ap_tag", "total", posexplode("_slots").alias("_place", "slot")
    )
    is_train = col("_place") == 0
    return exploded.select(
        "ap_tag",
        "slot",
        when(is_train, col("total")).alias("total"),
        is_train.cast("int").alias("is_train"),
    )


def _add_mean(df: DataFrame, mean: str, profile: DataFrame | None) -> DataFrame:
    if mean == "profile_mean":
        return add_stored_profile(df, profile)
    return {
        "tod_mean": add_tod_mean,
        "prior_mean": add_prior_mean,
        "previous_value": add_previous_day,
    }[mean](df)


def add_gate_count(df: DataFrame, gates: DataFrame) -> DataFrame:
    """Add each access point's ``area`` and that area's ``gate_count``, which is 0 if it has no gates."""
    df_with_area = df.withColumn("area", extract_area("ap_tag"))
    return join_lookup_table(df_with_area, gates_per_area(gates), ["area"]).fillna(
        {"gate_count": 0}
    )


def add_area_activity(df: DataFrame, activity: DataFrame) -> DataFrame:
    """Left join each access point's slots to a table keyed by ``area`` and ``slot``. Unmatched slots get nulls."""
    return join_lookup_table(
        df.withColumn("area", extract_area("ap_tag")), activity, ["area", "slot"]
    ).drop("area")


def forward_fill_rate_globally(
    df: DataFrame, store: Store = materialize_table
) -> DataFrame:
    """Forward-fill ``security_rate`` over the training rows, then the grid, each ordered by access point and slot."""
    key_order = [desc("is_train"), "ap_tag"]
    # Put the tag first: the input is grouped by tag, and a sort resolves most comparisons on its first key alone.
    return forward_fill_across_groups(
        df, "security_rate", ["ap_tag", "is_train"], "slot", key_order, store
    )


def select_rows_for_grid_fill(features: DataFrame) -> DataFrame:
    """Prune a feature table without changing the grid rates that :func:`forward_fill_rate_globally` produces.

    The grid can inherit only from the last training row with a rate. Rates are keyed by area and slot, so that row is
    the last access point of some area and slot. The result contains the grid plus only the keys of those rows.
    """
    training = features.filter(col("is_train") == 1).groupBy(
        "is_train", extract_area("ap_tag").alias("area"), "slot"
    )
    last_aps = training.agg(F.max("ap_tag").alias("ap_tag")).drop("area")
    return features.filter(col("is_train") == 0).unionByName(
        last_aps, allowMissingColumns=True
    )


def select_slots_for_grid(
    slots: DataFrame, activity: DataFrame, horizon: Horizon, feature_set: FeatureSet
) -> DataFrame:
    """Prune the training slots, which must be outside the horizon, without changing the :func:`feature_table` grid.

    Means need only the horizon's times of day. One other slot is kept per access point, with a null total: the latest
    whose security rate can be forward-filled into the grid, or the latest overall if there is none.
    """
    with_rates = add_area_activity(
        slots, activity.select("area", "slot", "security_rate")
    )
    is_fill_source = col("security_rate").isNotNull()
    if feature_set.fill_scope == "ap":
        is_fill_source &= col("slot") < horizon.slots[0]
    index = slot_label_to_index("slot")
    in_mean = horizon.covers_tod("slot")
    groups = with_rates.groupBy(
        "ap_tag", when(in_mean, col("slot")).alias("_slot")
    ).agg(
        coalesce(F.max(when(is_fill_source, index)), F.max(index)).alias("_last"),
        F.max(when(in_mean, col("total"))).alias("total"),
    )
    return groups.select(
        "ap_tag", coalesce("_slot", slot_index_to_label("_last")).alias("slot"), "total"
    )
