"""Locate and read the input tables.

Jobs take their inputs in one of two forms:

* a folder containing each table as ``NAME.parquet`` or ``NAME.csv``, either a single file or a folder of files;
* a mapping from table name to a path, a :class:`TableLocation` or a DataFrame, such as ``spark.table(...)``.

Wrap either form in :class:`Feeds` if the feeds use non-default timestamp formats or offsets.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.functions.times import FeedTimes
from footfall.sources import files
from footfall.sources.csv_files import read_csv, read_csv_records
from footfall.sources.schemas import SCHEMAS, conform_to_schema

_CSV_PATH_PATTERN = r"(?i)\.csv(\.[^/]*)?/*$"


@dataclass(frozen=True)
class TableLocation:
    """The path and Spark file format of a table."""

    path: str
    format: str = "parquet"

    @classmethod
    def of(cls, spark: SparkSession, path: str | os.PathLike) -> TableLocation:
        """Infer CSV if the path or a file in it has a ``.csv`` extension, compressed or not; otherwise Parquet."""
        path = os.fspath(path)
        has_csv_name = col("file_name").rlike(_CSV_PATH_PATTERN)
        is_csv = (
            re.search(_CSV_PATH_PATTERN, path)
            or not files.list_data_files(spark, path).filter(has_csv_name).isEmpty()
        )
        return cls(path, "csv" if is_csv else "parquet")


Tables = str | os.PathLike | Mapping[str, str | os.PathLike | TableLocation | DataFrame]


@dataclass(frozen=True)
class Feeds:
    """The input tables and their timestamp settings, which apply to every job that parses those timestamps."""

    tables: Tables
    times: FeedTimes = FeedTimes()

    @classmethod
    def of(
        cls,
        inputs: Inputs,
        formats: Sequence[str] | None = None,
        shift_hours: int | None = None,
    ) -> Feeds:
        """Wrap the inputs, overriding their check-time formats and flight time offset where provided."""
        feeds = inputs if isinstance(inputs, cls) else cls(inputs)
        settings = {"check_formats": formats, "flight_shift_hours": shift_hours}
        overrides = {
            setting: value for setting, value in settings.items() if value is not None
        }
        return cls(feeds.tables, replace(feeds.times, **overrides))


Inputs = Tables | Feeds


def get_feed_times(inputs: Inputs) -> FeedTimes:
    """Return the timestamp settings of the inputs."""
    return Feeds.of(inputs).times


def find_tables(
    spark: SparkSession, folder: str | os.PathLike, names: Iterable[str] = SCHEMAS
) -> dict[str, TableLocation]:
    """Locate the named tables that exist in a folder. Parquet takes precedence if both formats are present."""
    locations = {}
    for name, extension in product(names, ("csv", "parquet")):
        path = files.join(os.fspath(folder), f"{name}.{extension}")
        if files.exists(spark, path):
            locations[name] = TableLocation(path, extension)
    return locations


def resolve_table(
    spark: SparkSession, inputs: Inputs, name: str
) -> TableLocation | DataFrame:
    """Return the location of the input table ``name``, or the DataFrame provided for it."""
    inputs = Feeds.of(inputs).tables
    tables = (
        inputs if isinstance(inputs, Mapping) else find_tables(spark, inputs, [name])
    )
    if name not in tables:
        search_location = "the given inputs" if isinstance(inputs, Mapping) else inputs
        raise FileNotFoundError(
            f"the job needs the table {name}, which is not in {search_location}"
        )
    source = tables[name]
    return (
        source
        if isinstance(source, (TableLocation, DataFrame))
        else TableLocation.of(spark, source)
    )


def read_table(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read the input table ``name`` with its declared schema, without cleaning its values."""
    source = resolve_table(spark, inputs, name)
    schema = SCHEMAS[name]
    if isinstance(source, DataFrame):
        return conform_to_schema(source, schema, name)
    if source.format == "csv":
        return read_csv(spark, source.path, schema)
    return conform_to_schema(
        spark.read.format(source.format).load(source.path), schema, source.path
    )


def filter_input_table(
    spark: SparkSession, inputs: Inputs, name: str, condition: Column
) -> Feeds:
    """Return the inputs with the table ``name`` filtered by ``condition``."""
    feeds = Feeds.of(inputs)
    tables = (
        feeds.tables
        if isinstance(feeds.tables, Mapping)
        else find_tables(spark, feeds.tables)
    )
    return Feeds(
        {**tables, name: read_table(spark, inputs, name).filter(condition)}, feeds.times
    )


def read_records(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Like :func:`read_table`, but keep malformed CSV records with their ``problem`` and ``raw_record``."""
    source = resolve_table(spark, inputs, name)
    if isinstance(source, TableLocation) and source.format == "csv":
        return read_csv_records(spark, source.path, SCHEMAS[name])
    null_string = lit(None).cast("string")
    return read_table(spark, {name: source}, name).withColumns(
        {"problem": null_string, "raw_record": null_string}
    )
