"""Exploratory jobs over the readings: time series, coverage, outages, quantiles and access point clusters."""

from pyspark.sql import DataFrame, SparkSession

from footfall.defaults import NEXT_HOURS_HORIZON
from footfall.models import clusters
from footfall.operators import quality, series, sketches
from footfall.operators.ordering import with_row_number_from_files
from footfall.operators.readings import compute_slot_totals
from footfall.periods import Horizon
from footfall.sources.csv_files import store_sorted
from footfall.sources.inputs import Inputs, read_table
from footfall.sources.schemas import GATES, READINGS
from footfall.sources.workspace import output_path


def sorted_readings_export(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Write all readings to ``sorted_readings``, sorted by access point and time, and return them with row numbers.

    Reading the files in filename order gives ``row_no`` order. Row numbers are derived from these files, so no second
    copy is stored.
    """
    sort_order = series.reading_sort_order()
    path = output_path(spark, output, "sorted_readings")
    stored = store_sorted(read_table(spark, inputs, READINGS), sort_order, path)
    return with_row_number_from_files(stored, "row_no").select(
        "row_no", *stored.columns
    )


def ap_daily_series(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build a per-minute time series of counts for each access point and day, for charting."""
    return series.build_daily_series(read_table(spark, inputs, READINGS))


def tod_series(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the series of slot values across days for each access point and time of day."""
    return series.build_tod_series(
        compute_slot_totals(read_table(spark, inputs, READINGS))
    )


def ap_catalog(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List each access point with its area, the area's gate count, and its reporting period."""
    return series.ap_catalog(
        read_table(spark, inputs, READINGS), read_table(spark, inputs, GATES)
    )


def daily_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report slot completeness per area and day, to help decide which days to exclude."""
    return quality.compute_daily_coverage(
        compute_slot_totals(read_table(spark, inputs, READINGS))
    )


def reading_gaps(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List each access point's outages: consecutive missing slots, which reduce its profile's sample size."""
    return quality.find_reading_gaps(
        compute_slot_totals(read_table(spark, inputs, READINGS))
    )


def approx_forecast_bands(
    spark: SparkSession, inputs: Inputs, horizon: Horizon = NEXT_HOURS_HORIZON
) -> DataFrame:
    """Estimate p10, p50 and p90 per access point and horizon slot from historical counts at that time of day."""
    return sketches.estimate_forecast_quantiles(
        read_table(spark, inputs, READINGS), horizon
    )


def approx_area_count_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the median and peak passenger count at an access point, for each area and hour of day."""
    return sketches.estimate_area_count_quantiles(read_table(spark, inputs, READINGS))


def ap_profile_clusters(
    spark: SparkSession, inputs: Inputs, n_clusters: int = 4
) -> DataFrame:
    """Cluster access points by daily profile shape, to avoid inspecting each chart individually."""
    return clusters.cluster_shapes(
        clusters.compute_daily_shapes(
            compute_slot_totals(read_table(spark, inputs, READINGS))
        ),
        n_clusters,
    )
