"""Input table schemas. Timestamps are stored as strings because the source feeds do not validate them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

READINGS = "wifi_readings"
UPDATES = "wifi_updates"
FLIGHTS = "flights"
CHECKS = "security_checks"
GATES = "gates"
RUNS = "forecast_runs"
FORECASTS = "outside_forecasts"


def _build_schema(**column_types: type) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in column_types.items()]
    )


_READING_SCHEMA = _build_schema(
    ap_tag=StringType, passenger_count=LongType, time_stamp=StringType
)

SCHEMAS = {
    READINGS: _READING_SCHEMA,
    UPDATES: _READING_SCHEMA,
    FLIGHTS: _build_schema(
        flight_id=StringType,
        scheduled_time=StringType,
        actual_time=StringType,
        gate_id=StringType,
    ),
    CHECKS: _build_schema(
        passenger_id=StringType, security_time=StringType, flight_id=StringType
    ),
    GATES: _build_schema(gate_id=StringType, area=StringType),
    RUNS: _build_schema(
        run_id=LongType,
        rule_name=StringType,
        start_time=StringType,
        end_time=StringType,
    ),
    FORECASTS: _build_schema(
        forecast_name=StringType,
        passenger_count=StringType,
        ap_tag=StringType,
        slot=StringType,
    ),
}

# Maps column names to the headers used in the airport's exports.
EXPORT_HEADERS = {
    "ap_tag": "WIFIAPTag",
    "passenger_count": "passengerCount",
    "time_stamp": "timeStamp",
    "slot": "slice10min",
    "flight_id": "flight_ID",
    "scheduled_time": "scheduled_flt_time",
    "actual_time": "actual_flt_time",
    "gate_id": "BGATE_ID",
    "area": "BGATE_AREA",
    "passenger_id": "passenger_ID",
}


class MissingColumnError(ValueError):
    """Raised when an input is missing a column required by its schema."""


def match_columns(
    available_columns: Sequence[str], schema: StructType, source: str
) -> dict[str, str]:
    """Map each schema column to its name in ``available_columns``, falling back to its export header."""
    column_mapping = {
        name: name if name in available_columns else EXPORT_HEADERS.get(name)
        for name in schema.names
    }
    missing = [
        name
        for name, header in column_mapping.items()
        if header not in available_columns
    ]
    if missing:
        raise MissingColumnError(
            f"{source} has no column {', '.join(missing)}; it has {', '.join(available_columns)}"
        )
    return column_mapping


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select the schema's columns by name and cast them. A value that cannot be cast raises an error when read."""
    column_mapping = match_columns(df.columns, schema, source)
    columns = []
    for field in schema:
        output_col = source_col = col(column_mapping[field.name])
        if df.schema[column_mapping[field.name]].dataType != field.dataType:
            cast_col = try_cast_string(source_col.cast("string"), field.dataType)
            error_message = concat(
                lit(f"bad_value in {source}: {field.name} is "),
                source_col.cast("string"),
            )
            output_col = coalesce(
                cast_col, when(source_col.isNotNull(), raise_error(error_message))
            )
        columns.append(output_col.alias(field.name))
    return df.select(*columns)


def try_cast_string(column: Column, data_type: DataType) -> Column:
    """Cast a string column to ``data_type``, returning null for invalid values."""
    if data_type != LongType():
        return column.try_cast(data_type)
    # Tools that store nullable integer columns as floats export values such as "12.0".
    return coalesce(
        column.try_cast("bigint"),
        regexp_replace(column, r"\.0*\z", "").try_cast("bigint"),
    )
