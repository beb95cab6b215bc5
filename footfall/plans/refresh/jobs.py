"""Jobs that incrementally merge the next delivery, ``wifi_updates``, into stored tables.

The first run loads ``wifi_readings`` into ``store``. Later runs with the same ``output`` read only their delivery and
the affected date partitions. Applying a delivery is idempotent, and a rerun completes an interrupted delivery.
A delivery is identified by a fingerprint of its rows unless ``delivery_name`` is provided.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from footfall.defaults import NEXT_DAY_HORIZON
from footfall.functions.slots import per_minute
from footfall.operators.profiles import rounded_mean_value
from footfall.operators.readings import slot_value
from footfall.operators.rules import expand_tod_to_horizon
from footfall.periods import Horizon
from footfall.plans.outputs import SLOT_SORT_ORDER, store_forecast
from footfall.plans.refresh.store import ReadingStore, value_before_delivery
from footfall.sources.inputs import Inputs, read_table
from footfall.sources.schemas import READINGS, UPDATES
from footfall.sources.workspace import resolve_output_folder, output_path


def merge_reading_updates(
    spark: SparkSession,
    inputs: Inputs,
    delivery_name: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert a delivery into the stored readings, so that resent rows replace existing ones.

    Returns the stored readings. ``origin`` marks each row as ``added``, ``replaced`` or ``kept`` by the delivery.
    """
    store = _open_store(spark, inputs, resolve_output_folder(spark, output))
    applied_name = store.apply(read_table(spark, inputs, UPDATES), delivery_name)
    origin = when(col("delivery") == applied_name, col("origin")).otherwise("kept")
    return store.readings.read().select(
        "ap_tag", "passenger_count", "time_stamp", origin.alias("origin")
    )


def refresh_slot_table(
    spark: SparkSession,
    inputs: Inputs,
    delivery_name: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Update the stored slot table with new, late and corrected readings, rewriting only the affected dates.

    Returns every slot with its ``old_count`` and whether it was ``inserted``, ``updated`` or ``unchanged``.
    """
    store = _open_store(spark, inputs, resolve_output_folder(spark, output))
    store.add_slots()
    old_total = value_before_delivery(
        store.apply(read_table(spark, inputs, UPDATES), delivery_name), "total"
    )
    change = (
        when(old_total.isNull(), "inserted")
        .when(old_total != col("total"), "updated")
        .otherwise("unchanged")
    )
    return store.slots.read().select(
        "ap_tag",
        "slot",
        slot_value(),
        per_minute(old_total).alias("old_count"),
        change.alias("change_kind"),
    )


def refresh_tod_profile(
    spark: SparkSession,
    inputs: Inputs,
    horizon: Horizon = NEXT_DAY_HORIZON,
    delivery_name: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge a delivery into the stored time-of-day profile and write the resulting main forecast to ``forecast``.

    Returns the forecast, with ``old_count`` holding the value predicted before the delivery.
    """
    folder = resolve_output_folder(spark, output)
    store = _open_store(spark, inputs, folder)
    store.add_profile()
    applied_name = store.apply(read_table(spark, inputs, UPDATES), delivery_name)
    forecast = expand_tod_to_horizon(store.read_profile(horizon.tods), horizon).select(
        "ap_tag",
        "slot",
        "n_days",
        rounded_mean_value("total", "n_days").alias("passenger_count"),
        rounded_mean_value(
            value_before_delivery(applied_name, "total"),
            value_before_delivery(applied_name, "n_days"),
        ).alias("old_count"),
    )
    store_forecast(forecast, output_path(spark, folder, "forecast"), SLOT_SORT_ORDER)
    return forecast


def _open_store(spark: SparkSession, inputs: Inputs, folder: str) -> ReadingStore:
    store = ReadingStore(spark, output_path(spark, folder, "store"))
    store.load(lambda: read_table(spark, inputs, READINGS))
    return store
