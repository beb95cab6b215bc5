"""Process a table of forecast run requests, each with its own rule and horizon, in a single query plan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from footfall.functions.columns import prevent_pushdown
from footfall.functions.numbers import sum_or_zero
from footfall.functions.slots import (
    SLOT_SECONDS,
    SLOTS_PER_DAY,
    slot_index_to_label,
    slot_from_text,
    slot_index,
    time_of_day,
)
from footfall.functions.times import (
    REQUEST_TIME_FORMAT,
    has_minute_digit,
    is_real_slot,
    parse_time,
    seconds_between,
)
from footfall.operators.joins import fan_out_to_requests, repartition_by_keys
from footfall.operators.profiles import build_tod_profile
from footfall.operators.readings import has_tag
from footfall.operators.rules import (
    FORECAST_COLUMNS,
    PROFILE_COLUMNS,
    RULES,
    mean_count,
)

_ANY_TOD = "any"


def validate_runs(runs: DataFrame) -> DataFrame:
    """Add ``start_ts``, ``end_ts``, ``has_horizon`` (the range is valid) and ``reject_reason`` (null if accepted)."""
    for bound in ("start", "end"):
        runs = runs.withColumn(
            f"{bound}_ts",
            prevent_pushdown(parse_time(f"{bound}_time", [REQUEST_TIME_FORMAT])),
        )
    horizon_error = (
        when(col("start_ts").isNull(), "bad_start_time")
        .when(col("end_ts").isNull(), "bad_end_time")
        .when(col("end_ts") < col("start_ts"), "end_before_start")
    )
    rule_error = when(col("rule_name").isin(*RULES), None).otherwise("unknown_rule")
    return runs.withColumns(
        {
            "has_horizon": horizon_error.isNull(),
            "reject_reason": coalesce(rule_error, horizon_error),
        }
    )


def explode_run_steps(runs: DataFrame) -> DataFrame:
    """Explode validated runs into ten-minute steps: ``run_id``, ``rule_name``, zero-based ``step_no`` and ``slot``."""
    last_step = floor(seconds_between("start_ts", "end_ts") / SLOT_SECONDS).cast("int")
    # Explode by day, then by step, to keep arrays small even for multi-year horizons.
    day_starts = sequence(lit(0), last_step, lit(SLOTS_PER_DAY))
    day_steps = sequence(
        "_day_start", least(col("_day_start") + SLOTS_PER_DAY - 1, last_step)
    )
    run_days = runs.filter("has_horizon").withColumn("_day_start", explode(day_starts))
    slot = prevent_pushdown(
        slot_index_to_label(slot_index("start_ts") + col("step_no"))
    )
    return run_days.withColumn("step_no", explode(day_steps)).select(
        "run_id", "rule_name", "step_no", slot.alias("slot")
    )


def forecast_accepted_runs(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Forecast all accepted runs, scanning and aggregating the readings only once."""
    is_tod_rule = col("rule_name") != "ap_mean"
    steps = explode_run_steps(runs.filter(col("reject_reason").isNull()))
    steps = steps.withColumn(
        "tod", when(is_tod_rule, time_of_day("slot")).otherwise(_ANY_TOD)
    )

    # Collects at most 145 values. Inlining them as literals lets all other readings be combined before the first shuffle.
    tods, n_steps = steps.agg(collect_set("tod"), count("*")).first()
    forecasts = fan_out_to_requests(
        _compute_rule_values(readings, tods),
        steps,
        "ap_tag",
        ["rule_name", "tod"],
        n_steps,
    )
    return forecasts.select("run_id", "rule_name", *FORECAST_COLUMNS)


def _compute_rule_values(readings: DataFrame, tods: Sequence[str]) -> DataFrame:
    """Compute each rule's forecast for ``tods`` as (``ap_tag``, ``rule_name``, ``tod``, ``passenger_count``).

    Readings at other times of day or with invalid timestamps only affect ``ap_mean``, so they share a null slot.
    """
    is_requested = time_of_day("time_stamp").isin(tods) & has_minute_digit("time_stamp")
    grouped = readings.filter(has_tag()).groupBy(
        "ap_tag", when(is_requested, slot_from_text("time_stamp")).alias("slot")
    )
    slots = grouped.agg(
        sum_or_zero("passenger_count").alias("total"),
        count("passenger_count").alias("n_counts"),
    )
    # Repartition by access point so the profile aggregation and the window sums share one shuffle.
    slots = repartition_by_keys(slots, "ap_tag").withColumn(
        "slot", when(is_real_slot("slot"), col("slot"))
    )
    profile = build_tod_profile(slots, also_sum=["n_counts"])

    ap_window = Window.partitionBy("ap_tag")
    ap_mean_tod = when(row_number().over(ap_window.orderBy("tod")) == 1, _ANY_TOD)
    rule_values = {
        rule: (col("tod"), col(column)) for rule, column in PROFILE_COLUMNS.items()
    }
    rule_values["ap_mean"] = ap_mean_tod, mean_count(
        F.sum("total").over(ap_window), F.sum("n_counts").over(ap_window)
    )
    entries = (
        struct(
            lit(rule).alias("rule_name"),
            tod.alias("tod"),
            value.alias("passenger_count"),
        )
        for rule, (tod, value) in rule_values.items()
    )
    return (
        profile.withColumn("entries", array(*entries))
        .select("ap_tag", inline("entries"))
        .dropna(subset="tod")
    )


def build_run_grids(aps: DataFrame, runs: DataFrame) -> DataFrame:
    """Cross join access points with the slots of each run that has a valid horizon, with a placeholder count of 0."""
    steps = explode_run_steps(runs)
    grid = fan_out_to_requests(
        repartition_by_keys(aps, "ap_tag"), steps, "ap_tag", n_requests=steps.count()
    )
    return grid.select(
        "run_id", "ap_tag", "slot", "step_no", lit(0.0).alias("passenger_count")
    )
