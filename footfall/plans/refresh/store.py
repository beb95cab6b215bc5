"""Stored readings, and the slot table and profile maintained incrementally from them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from footfall.functions.columns import ascii_substring
from footfall.functions.slots import slot_date
from footfall.operators import deliveries
from footfall.operators.profiles import build_tod_profile
from footfall.operators.readings import compute_slot_totals, filter_valid_readings
from footfall.sources import files
from footfall.sources.tables import MergeTable
from footfall.sources.workspace import scratch_tables

_READINGS_SCHEMA = "ap_tag string, passenger_count bigint, time_stamp string, origin string, delivery string, day date"
_SLOTS_SCHEMA = "ap_tag string, slot string, total bigint, old_total bigint, delivery string, day date"
_PROFILE_SCHEMA = (
    "ap_tag string, tod string, total bigint, n_days bigint, old_total bigint, old_n_days bigint, delivery string, "
    "hour int"
)


class ReadingStore:
    """Readings, slots and profile tables in one folder, each updated from the last change to its upstream table.

    A delivery rewrites only the date partitions it has readings for, and applies their deltas to the profile.
    A rewritten row records its ``delivery`` and its previous state. The slots and profile tables are optional; once
    added, they are updated on every delivery. Every method is safe to retry after an interruption.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.readings = MergeTable(
            spark,
            files.join(folder, "readings"),
            _READINGS_SCHEMA,
            "day",
            rebalance=False,
        )
        self.slots = MergeTable(
            spark, files.join(folder, "slots"), _SLOTS_SCHEMA, "day"
        )
        self.profile = MergeTable(
            spark, files.join(folder, "profile"), _PROFILE_SCHEMA, "hour"
        )

    def load(self, get_initial_readings: Callable[[], DataFrame]) -> None:
        """Load the valid initial readings, unless a previous run already loaded them."""
        if not self.readings.is_loaded():
            self.readings.load(_valid_readings_with_day(get_initial_readings()))
        self._catch_up()

    def add_slots(self) -> None:
        """Initialise the slot table if it is not loaded yet."""
        if not self.slots.is_loaded():
            self.slots.load(
                _slot_totals_with_day(self.readings.read()),
                including=self.readings.last_change(),
            )

    def add_profile(self) -> None:
        """Initialise the time-of-day profile if it is not loaded yet."""
        self.add_slots()
        if not self.profile.is_loaded():
            self.profile.load(
                _with_hour(build_tod_profile(self.slots.read())),
                including=self.readings.last_change(),
            )

    def read_profile(self, tods: Sequence[str]) -> DataFrame:
        """Read the profile for the given times of day, pruning partitions by hour."""
        hours = sorted({int(tod[:2]) for tod in tods})
        return self.profile.read().filter(
            col("hour").isin(hours) & col("tod").isin(*tods)
        )

    def apply(self, delivery: DataFrame, delivery_name: str | None = None) -> str:
        """Apply a delivery idempotently and return its name, which defaults to a fingerprint of its rows."""
        delivery_name = delivery_name or deliveries.compute_fingerprint(delivery)
        self._catch_up()
        if not self.readings.has_applied(delivery_name):
            self._update_readings(delivery_name, delivery)
            self._catch_up()
        return delivery_name

    def _catch_up(self) -> None:
        """Finish applying the last delivery to every loaded table."""
        self.readings.recover()
        delivery_name = self.readings.last_change()
        for table, update in (
            (self.slots, self._update_slots),
            (self.profile, self._update_profile),
        ):
            if (
                delivery_name is not None
                and table.is_loaded()
                and not table.has_applied(delivery_name)
            ):
                update(delivery_name)

    def _update_readings(self, delivery_name: str, delivery: DataFrame) -> None:
        def upsert_readings(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return deliveries.merge_readings(existing, updates, materialize).withColumn(
                "delivery", lit(delivery_name)
            )

        with scratch_tables(delivery.sparkSession) as materialize:
            self.readings.merge(
                delivery_name, _valid_readings_with_day(delivery), upsert_readings
            )

    def _update_slots(self, delivery_name: str) -> None:
        def add_old_totals(existing: DataFrame, recomputed: DataFrame) -> DataFrame:
            return deliveries.with_old_totals(recomputed, existing).withColumn(
                "delivery", lit(delivery_name)
            )

        self.slots.merge(
            delivery_name,
            _slot_totals_with_day(self.readings.read_last_change()),
            add_old_totals,
        )

    def _update_profile(self, delivery_name: str) -> None:
        def apply_increments(existing: DataFrame, increments: DataFrame) -> DataFrame:
            return _with_hour(
                deliveries.apply_profile_increments(existing, increments)
            ).withColumn("delivery", lit(delivery_name))

        self.profile.merge(
            delivery_name,
            _with_hour(
                deliveries.compute_profile_increments(self.slots.read_last_change())
            ),
            apply_increments,
        )


def value_before_delivery(delivery_name: str, column: str) -> Column:
    """Return the value of a slots or profile column before the delivery was applied."""
    return when(col("delivery") == delivery_name, col(f"old_{column}")).otherwise(
        col(column)
    )


def _valid_readings_with_day(readings: DataFrame) -> DataFrame:
    return filter_valid_readings(readings).withColumn("day", slot_date("time_stamp"))


def _slot_totals_with_day(readings: DataFrame) -> DataFrame:
    return compute_slot_totals(readings).select(
        "ap_tag", "slot", "total", slot_date("slot").alias("day")
    )


def _with_hour(profile: DataFrame) -> DataFrame:
    return profile.withColumn("hour", ascii_substring("tod", 1, 2).cast("int"))
