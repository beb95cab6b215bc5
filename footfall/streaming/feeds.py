"""Streaming readers for the input tables."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from footfall.sources import files
from footfall.sources.csv_records import (
    LINE_COLUMNS,
    parse_lines,
    require_valid_records,
    with_file_metadata,
)
from footfall.sources.inputs import Inputs, TableLocation, resolve_table, read_table
from footfall.sources.schemas import SCHEMAS, conform_to_schema, match_columns

# One or more streams that together make up a table. Each contains either table rows or raw CSV lines.
Feed = DataFrame | Sequence[DataFrame]


@dataclass(frozen=True)
class BatchingConfig:
    """Micro-batch sizing. Each batch reads whole files totaling up to ``max_batch_bytes``, and at least one file.

    The initial backlog is split into roughly ``min_batches`` batches even if it would fit into fewer.
    """

    max_batch_bytes: int = 2**36
    min_batches: int = 3

    def __post_init__(self) -> None:
        if self.max_batch_bytes < 1 or self.min_batches < 1:
            raise ValueError("a stream needs at least one batch of at least one byte")


def open_feed(
    spark: SparkSession,
    inputs: Inputs,
    name: str,
    folder: str,
    batching: BatchingConfig = BatchingConfig(),
) -> Feed:
    """Open the input table ``name`` as a feed for a :class:`~footfall.streaming.flow.Flow`.

    * A streaming DataFrame, such as a Kafka source, is returned unchanged.
    * A single file or static DataFrame is replayed: it is split once into files under ``folder``, preserving row order.
    * A folder is streamed in place and monitored for new files. If it contains exactly one file when the stream first
      starts, that file is replayed.
    """
    source = resolve_table(spark, inputs, name)
    replay_path = files.join(folder, "replay", name)
    if isinstance(source, DataFrame) and source.isStreaming:
        return source
    if isinstance(source, DataFrame) or files.is_file(spark, source.path):
        return _replay_as_stream(spark, source, name, replay_path, batching)

    # A restarted query must have the same sources, so record which file, if any, is replayed.
    manifest_path = f"{replay_path}.file"
    if not files.exists(spark, manifest_path):
        first_files = files.list_data_files(spark, source.path).head(2)
        files.write_bytes(
            spark,
            manifest_path,
            first_files[0].file_path.encode() if len(first_files) == 1 else b"",
        )
    replayed_file = files.read_bytes(spark, manifest_path).decode()
    live_stream = _read_file_stream(
        spark, source, name, batching, skipping=replayed_file
    )
    if not replayed_file:
        return live_stream
    return [
        live_stream,
        _replay_as_stream(
            spark,
            TableLocation(files.url_to_escaped_glob(replayed_file), source.format),
            name,
            replay_path,
            batching,
        ),
    ]


def parse_micro_batch(batch_df: DataFrame, name: str) -> DataFrame:
    """Parse one stream's micro-batch into the schema of table ``name``. A malformed record fails the query."""
    if batch_df.columns == LINE_COLUMNS:
        return require_valid_records(parse_lines(batch_df, SCHEMAS[name]), name)
    return conform_to_schema(batch_df, SCHEMAS[name], name)


def _replay_as_stream(
    spark: SparkSession,
    source: TableLocation | DataFrame,
    name: str,
    path: str,
    batching: BatchingConfig,
) -> DataFrame:
    if not files.is_complete(spark, path):
        df = read_table(spark, {name: source}, name)
        rows_per_file = math.ceil(df.count() / batching.min_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            files.prepare_output_path(spark, path)
        )
        files.mark_complete(spark, path)
    return _read_file_stream(spark, TableLocation(path), name, batching)


def _read_file_stream(
    spark: SparkSession,
    source: TableLocation,
    name: str,
    batching: BatchingConfig,
    skipping: str = "",
) -> DataFrame:
    backlog_bytes = (
        files.list_data_files(spark, source.path).agg(F.sum("file_size")).first()[0]
    )
    max_bytes = min(
        batching.max_batch_bytes,
        math.ceil(backlog_bytes / batching.min_batches) if backlog_bytes else math.inf,
    )
    # By default, Spark ignores new files whose modification time is over a week older than the newest file's.
    reader = spark.readStream.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")
    file_filter = col("_metadata.file_path") != skipping
    if source.format == "csv":
        return with_file_metadata(
            reader.text(source.path, lineSep="\n").filter(file_filter)
        )

    # Validate the existing files first, because a missing column would silently be read as null.
    schema = SCHEMAS[name]
    source_columns = (
        spark.read.format(source.format).load(source.path).columns
        if backlog_bytes
        else schema.names
    )
    column_mapping = match_columns(source_columns, schema, source.path)
    read_schema = StructType(
        [StructField(column_mapping[field.name], field.dataType) for field in schema]
    )
    return (
        reader.format(source.format)
        .schema(read_schema)
        .load(source.path)
        .filter(file_filter)
    )
