"""Jobs that load the raw feeds into typed tables and report data quality issues."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from footfall.operators import checks, flights, quality, readings
from footfall.sources import files
from footfall.sources.csv_files import store_stage
from footfall.sources.inputs import (
    Feeds,
    Inputs,
    read_records,
    read_table,
    get_feed_times,
)
from footfall.sources.schemas import CHECKS, FLIGHTS, GATES, READINGS
from footfall.sources.workspace import output_path


def ingest_readings(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Load Wi-Fi readings into a typed table with calendar and slot keys, and quarantine invalid rows.

    Accepted rows go to ``readings/status=accepted``, partitioned by ``reading_date``. Rejected rows go to
    ``readings/status=quarantined`` with their raw values and ``reject_reason``, plus ``raw_record`` for malformed CSV
    records. A single write overwrites both, so reruns are idempotent. Returns both accepted and quarantined rows.
    """
    parsed = readings.with_calendar_keys(read_records(spark, inputs, READINGS))
    parsed = parsed.withColumn(
        "reject_reason", coalesce("problem", "reject_reason")
    ).drop("problem")
    status = when(col("reject_reason").isNull(), "accepted").otherwise("quarantined")
    path = files.prepare_output_path(spark, output_path(spark, output, "readings"))
    # Input files are roughly time-ordered, so each task covers few dates and no shuffle is needed to avoid small files.
    parsed.withColumn("status", status).write.partitionBy(
        "status", "reading_date"
    ).parquet(path)
    return (
        spark.read.schema(parsed.schema)
        .parquet(path)
        .select(*parsed.columns)
        .drop("raw_record")
    )


def ingest_flights(
    spark: SparkSession,
    inputs: Inputs,
    shift_hours: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load flights, convert both departure times to airport local time and write the cleaned rows to ``flights``."""
    parsed = flights.parse_flights(
        read_table(spark, inputs, FLIGHTS),
        Feeds.of(inputs, shift_hours=shift_hours).times,
    )
    cleaned = parsed.select(
        "flight_id", "scheduled_ts", "actual_ts", "gate_id", "flight_date", "bad_time"
    )
    return store_stage(cleaned, output_path(spark, output, "flights"))


def ingest_security_checks(
    spark: SparkSession, inputs: Inputs, formats: Sequence[str] | None = None
) -> DataFrame:
    """Load security checks with mixed time formats and derive each row's timestamp, date and slot."""
    parsed = checks.parse_checks(
        read_table(spark, inputs, CHECKS), Feeds.of(inputs, formats).times
    )
    return parsed.withColumnRenamed("day", "check_date")


def gates_per_area(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the gates table and count boarding gates per area, which the models use as an area size feature."""
    return flights.gates_per_area(read_table(spark, inputs, GATES))


def input_quality_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the rows of each input that the other jobs would drop, fail to match or double-count."""
    tables = (
        read_table(spark, inputs, name) for name in (READINGS, FLIGHTS, CHECKS, GATES)
    )
    return quality.count_input_problems(*tables, get_feed_times(inputs))
