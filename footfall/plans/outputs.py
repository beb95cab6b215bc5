"""Shared helpers for writing forecast files and tracking the settings that produced reusable results."""

import json
from collections.abc import Sequence
from dataclasses import fields, is_dataclass

from pyspark.ml.param import Params
from pyspark.sql import DataFrame, SparkSession

from footfall.operators.rules import FORECAST_COLUMNS
from footfall.sources import files
from footfall.sources.csv_files import store_sorted
from footfall.sources.schemas import EXPORT_HEADERS

FORECAST_SCHEMA = "passenger_count double, ap_tag string, slot string"
SLOT_SORT_ORDER = ("slot", "ap_tag")
AP_SORT_ORDER = ("ap_tag", "slot")


def store_forecast(
    forecast: DataFrame,
    path: str,
    sort_order: Sequence[str],
    export_headers: bool = False,
) -> DataFrame:
    """Write a forecast as CSV files with headers, globally sorted in filename order, and return the stored table.

    If ``export_headers`` is set, the files use the column names from the airport's own exports.
    """
    headers = {
        name: EXPORT_HEADERS[name] if export_headers else name
        for name in FORECAST_COLUMNS
    }
    renamed = forecast.select(*headers).toDF(*headers.values())
    return store_sorted(renamed, [headers[name] for name in sort_order], path).toDF(
        *headers
    )


def require_same_settings(spark: SparkSession, folder: str, **settings: object) -> None:
    """Record a folder's settings on first use, and raise ``ValueError`` if a later run uses different values."""
    path = files.join(folder, "_settings.json")
    current_json = json.dumps(settings, default=_serialize_setting)
    stored_json = (
        files.read_bytes(spark, path).decode() if files.exists(spark, path) else ""
    )
    if not stored_json:
        files.write_bytes(spark, path, current_json.encode())
    elif changed := [
        name
        for name, value in json.loads(current_json).items()
        if json.loads(stored_json).get(name) != value
    ]:
        raise ValueError(
            f"{folder} was made with other settings for {', '.join(changed)}; choose another output"
        )


def _serialize_setting(setting: object) -> object:
    if is_dataclass(setting):
        return {
            type(setting).__name__: {
                field.name: getattr(setting, field.name) for field in fields(setting)
            }
        }
    if isinstance(setting, Params):
        explicit_params = (param for param in setting.params if setting.isSet(param))
        return {
            type(setting).__name__: {
                param.name: setting.getOrDefault(param) for param in explicit_params
            }
        }
    return str(setting)
