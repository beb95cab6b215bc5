"""Source-agnostic logic for the streaming jobs. Each builder takes input streams and returns a :class:`Flow`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from footfall.functions.columns import prevent_pushdown
from footfall.functions.places import extract_area
from footfall.functions.slots import date_hour, slot_date, slot_from_text
from footfall.functions.times import FeedTimes, is_reading_time
from footfall.models.forecaster import Forecaster
from footfall.operators.checks import (
    count_checks_per_flight,
    compute_security_counts,
    compute_security_rates,
)
from footfall.operators.deliveries import (
    summarize_incoming_slots,
    compute_profile_increments,
    deduplicate_new_readings,
)
from footfall.operators.features import add_area_activity, forward_fill_rate_globally
from footfall.operators.flights import (
    LEADS,
    get_departures,
    lead_column_names,
    compute_lead_counts,
)
from footfall.operators.profiles import rounded_mean_value
from footfall.operators.readings import reject_reason, compute_slot_totals, slot_value
from footfall.operators.rules import FORECAST_COLUMNS, expand_tod_to_horizon
from footfall.operators.scoring import align_with_truth, score
from footfall.periods import Horizon
from footfall.sources import files
from footfall.sources.schemas import CHECKS, FLIGHTS, READINGS, SCHEMAS
from footfall.sources.tables import (
    AppendTable,
    MergeTable,
    merge_additive_measures,
    cached,
)
from footfall.sources.workspace import Store, scratch_tables
from footfall.streaming.feeds import Feed
from footfall.streaming.flow import Flow, get_feed_session

_READING_SCHEMA = "ap_tag string, passenger_count bigint, time_stamp string"
_ROUTES_SCHEMA = "flight_id string, area string, n_pairs bigint, day date"
_SECURITY_COUNTS_SCHEMA = (
    "area string, slot string, n_matches bigint, n_added bigint, day date"
)


def build_slot_rollup_flow(readings: Feed, folder: str) -> Flow:
    """Build a flow that adds each batch's slot totals to the ``slots`` table."""
    schema = (
        "ap_tag string, slot string, total bigint, n_readings bigint, date_hour string"
    )
    slots = MergeTable(
        get_feed_session(readings), files.join(folder, "slots"), schema, "date_hour"
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        slots.add(
            _batch_change_id(batch_id),
            _with_date_hour(compute_slot_totals(batch_df)),
            measures=["total", "n_readings"],
        )

    def read_result() -> DataFrame:
        return slots.read().select("ap_tag", "slot", slot_value(), "n_readings")

    return Flow({READINGS: readings}, process_batch, read_result, folder)


def build_deduplication_flow(readings: Feed, folder: str) -> Flow:
    """Build a flow that appends deduplicated valid readings to ``readings`` and invalid ones to ``quarantine``."""
    spark = get_feed_session(readings)
    columns = SCHEMAS[READINGS].names
    target = AppendTable(
        spark,
        files.join(folder, "readings"),
        f"{_READING_SCHEMA}, date_hour string",
        "date_hour",
    )
    quarantine = AppendTable(
        spark,
        files.join(folder, "quarantine"),
        f"{_READING_SCHEMA}, reject_reason string",
        "reject_reason",
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        flagged = batch_df.withColumn(
            "reject_reason",
            prevent_pushdown(reject_reason(is_reading_time("time_stamp"))),
        )
        quarantine.append(batch_id, flagged.filter(col("reject_reason").isNotNull()))
        valid_readings = flagged.filter(col("reject_reason").isNull()).select(*columns)
        with cached(_with_date_hour(summarize_incoming_slots(batch_df))) as slots:
            # Duplicates share an hourly partition. Skip files from a failed attempt at this batch; they get overwritten.
            existing_readings = target.read_partitions_of(slots).filter(
                col("batch") < batch_id
            )
            new_readings = deduplicate_new_readings(
                valid_readings, slots, existing_readings
            )
            target.append(
                batch_id, new_readings.withColumn("date_hour", date_hour("time_stamp"))
            )

    def read_result() -> DataFrame:
        return target.read().select(
            *columns, slot_from_text("time_stamp").alias("slot")
        )

    return Flow({READINGS: readings}, process_batch, read_result, folder)


def build_tod_forecast_flow(readings: Feed, horizon: Horizon, folder: str) -> Flow:
    """Build a flow that maintains the main time-of-day forecast in the ``forecast`` table.

    The ``slots`` table stores the totals for the horizon's times of day, along with their values before the last batch.
    The forecast is updated from those deltas, so a slot split across batches still counts as one day.
    """
    spark = get_feed_session(readings)
    schema = (
        "ap_tag string, slot string, total bigint, old_total bigint, date_hour string"
    )
    slots = MergeTable(spark, files.join(folder, "slots"), schema, "date_hour")
    schema = "passenger_count double, ap_tag string, slot string, n_days bigint, total bigint"
    forecast = MergeTable(spark, files.join(folder, "forecast"), schema, "slot")

    def merge_slot_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return merge_additive_measures(
            existing.withColumn("old_total", col("total")),
            updates,
            ["total", "old_total"],
        )

    def merge_forecast_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
        increments = deltas.withColumnsRenamed(
            {"added_total": "total", "added_days": "n_days"}
        )
        merged = merge_additive_measures(
            existing.drop("passenger_count"), increments, ["total", "n_days"]
        )
        return merged.withColumn(
            "passenger_count", rounded_mean_value("total", "n_days")
        )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        totals = _with_date_hour(
            compute_slot_totals(batch_df.filter(horizon.covers_tod("time_stamp")))
        )
        slots.merge(
            _batch_change_id(batch_id), totals.to(slots.schema), merge_slot_totals
        )
        deltas = expand_tod_to_horizon(
            compute_profile_increments(slots.read_last_change()), horizon
        )
        forecast.merge(_batch_change_id(batch_id), deltas, merge_forecast_deltas)

    return Flow(
        {READINGS: readings},
        process_batch,
        lambda: forecast.read().select(*FORECAST_COLUMNS, "n_days"),
        folder,
    )


def flight_lead_counts(
    flights: Feed,
    gates: DataFrame,
    folder: str,
    leads: Sequence[int] = LEADS,
    times: FeedTimes = FeedTimes(),
) -> Flow:
    """Build a flow that adds each batch's upcoming departure counts to the ``lead_counts`` table."""
    measures = lead_column_names(leads)
    schema = ", ".join(
        [
            "area string, slot string",
            *(f"{name} bigint" for name in measures),
            "day date",
        ]
    )
    counts = MergeTable(
        get_feed_session(flights), files.join(folder, "lead_counts"), schema, "day"
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        counts.add(
            _batch_change_id(batch_id),
            _with_day(
                compute_lead_counts(get_departures(batch_df, times), gates, leads)
            ),
            measures,
        )

    return Flow(
        {FLIGHTS: flights}, process_batch, lambda: counts.read().drop("day"), folder
    )


def security_rate(
    checks: Feed, routes: DataFrame, folder: str, times: FeedTimes = FeedTimes()
) -> Flow:
    """Build a flow that adds each batch's matched security checks to the ``security_counts`` table."""
    counts = _SecurityCountsTable(routes, folder, times)
    return Flow(
        {CHECKS: checks},
        counts.add,
        lambda: compute_security_rates(counts.table.read()),
        folder,
    )


def build_security_rate_flow(
    readings: Feed,
    checks: Feed,
    routes: DataFrame,
    folder: str,
    times: FeedTimes = FeedTimes(),
) -> Flow:
    """Build a flow that maintains the ``slots`` table, enriching each slot with its area's security rate.

    Either stream may lag the other. Each batch recomputes the join only for hours in which either side changed.
    """
    counts = _SecurityCountsTable(routes, folder, times)
    schema = "ap_tag string, slot string, total bigint, security_rate double, date_hour string"
    slots = MergeTable(
        get_feed_session(readings), files.join(folder, "slots"), schema, "date_hour"
    )

    def recompute_partitions(new_totals: DataFrame) -> DataFrame:
        affected = _with_day(
            _with_date_hour(new_totals.select("slot").union(counts.changed_slots()))
        )
        totals = merge_additive_measures(
            slots.read_partitions_of(affected).drop("security_rate"),
            new_totals,
            ["total"],
        )
        return add_area_activity(
            totals, compute_security_rates(counts.table.read_partitions_of(affected))
        )

    def process_batch(
        batch_id: int, new_readings: DataFrame, new_checks: DataFrame
    ) -> None:
        counts.add(batch_id, new_checks)
        with cached(
            _with_date_hour(
                compute_slot_totals(new_readings).select("ap_tag", "slot", "total")
            )
        ) as new_totals:
            slots.replace(
                _batch_change_id(batch_id), lambda: recompute_partitions(new_totals)
            )

    def read_result() -> DataFrame:
        return slots.read().select("ap_tag", "slot", slot_value(), "security_rate")

    return Flow(
        {READINGS: readings, CHECKS: checks}, process_batch, read_result, folder
    )


def build_forecast_error_flow(
    readings: Feed, forecast: DataFrame, horizon: Horizon, folder: str
) -> Flow:
    """Build a flow that maintains a forecast's error metrics by area and slot in the ``scores`` table.

    Squared errors are not additive across partial slots, so the ``truth`` table accumulates the slot totals
    and each batch recomputes the metrics for the slots it changed.
    """
    spark = get_feed_session(readings)
    truth = MergeTable(
        spark,
        files.join(folder, "truth"),
        "ap_tag string, slot string, total bigint",
        "slot",
    )
    schema = "area string, slot string, n_truth bigint, n_matched bigint, sse double"
    scores = MergeTable(spark, files.join(folder, "scores"), schema, "slot")

    def score_changed_slots() -> DataFrame:
        changed_slots = truth.read_last_change().select("ap_tag", "slot", slot_value())
        return score(
            align_with_truth(changed_slots, forecast),
            [extract_area("ap_tag").alias("area"), "slot"],
        )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        truth.add(
            _batch_change_id(batch_id),
            compute_slot_totals(batch_df.filter(horizon.covers("time_stamp"))),
            measures=["total"],
        )
        scores.replace(_batch_change_id(batch_id), score_changed_slots)

    return Flow({READINGS: readings}, process_batch, scores.read, folder)


def build_model_forecast_flow(
    checks: Feed,
    routes: DataFrame,
    forecaster: Forecaster,
    grid_features: DataFrame,
    folder: str,
    times: FeedTimes = FeedTimes(),
) -> Flow:
    """Build a flow that updates a model's predictions in the ``forecast`` table as the grid's security rates change.

    ``grid_features`` is the output of :func:`~footfall.operators.features.select_rows_for_grid_fill`, without
    ``security_rate``. One new rate can be forward-filled across the entire grid, so every batch rescores all of it.
    """
    spark = get_feed_session(checks)
    counts = _SecurityCountsTable(routes, folder, times)
    schema = "passenger_count bigint, ap_tag string, slot string, security_rate double, prediction double, day date"
    forecast = MergeTable(spark, files.join(folder, "forecast"), schema, "day")

    def score_grid(materialize_fn: Store) -> DataFrame:
        features = forward_fill_rate_globally(
            add_area_activity(
                grid_features, compute_security_rates(counts.table.read())
            ),
            materialize_fn,
        )
        return _with_day(forecaster.forecast(features.fillna({"security_rate": 0})))

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        counts.add(batch_id, batch_df)
        with scratch_tables(spark) as materialize_fn:
            forecast.replace(
                _batch_change_id(batch_id), lambda: score_grid(materialize_fn)
            )

    return Flow(
        {CHECKS: checks}, process_batch, lambda: forecast.read().drop("day"), folder
    )


def _batch_change_id(batch_id: int) -> str:
    return f"batch-{batch_id}"


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", slot_date("slot"))


def _with_date_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("date_hour", date_hour("slot"))


class _SecurityCountsTable:
    """Matched check counts by area and slot. Routes are partitioned by day so a batch reads only the days it needs.

    A daily partition has 144 rows per area regardless of check volume, too few to justify hourly partitioning.
    """

    def __init__(self, routes: DataFrame, folder: str, times: FeedTimes) -> None:
        spark, self._times = routes.sparkSession, times
        self.table = MergeTable(
            spark, files.join(folder, "security_counts"), _SECURITY_COUNTS_SCHEMA, "day"
        )
        self._routes = MergeTable(
            spark, files.join(folder, "routes"), _ROUTES_SCHEMA, "day"
        )
        self._routes.load(routes)

    def add(self, batch_id: int, checks: DataFrame) -> None:
        def merge_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
            increments = updates.withColumn("n_added", col("n_matches"))
            return merge_additive_measures(
                existing.withColumn("n_added", lit(0)),
                increments,
                ["n_matches", "n_added"],
            )

        with cached(count_checks_per_flight(checks, self._times)) as checks_per_flight:
            counts = compute_security_counts(
                checks_per_flight, self._routes.read_partitions_of(checks_per_flight)
            )
            self.table.merge(_batch_change_id(batch_id), counts, merge_counts)

    def changed_slots(self) -> DataFrame:
        """Return the slots whose counts increased in the last batch."""
        return self.table.read_last_change().filter(col("n_added") > 0).select("slot")
