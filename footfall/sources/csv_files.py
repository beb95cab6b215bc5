"""Read and write CSV files with headers: deliveries from upstream systems and job outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from footfall.functions.columns import ColumnOrName
from footfall.sources import files
from footfall.sources.csv_records import (
    parse_lines,
    require_valid_records,
    with_file_metadata,
)

# RFC 4180: a quote is escaped by doubling it, and backslashes and leading or trailing spaces are literal text.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Spark writes null as an empty field and an empty string as "", but reads both as null unless nullValue is overridden.
_UNUSED_NULL_SPELLING = "\ufdd0null\ufdd0"

# Spark pads part-file numbers to five digits, so more files than this would not sort correctly by name.
MAX_SORTED_FILES = 100_000
_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the schema's columns from a CSV file, folder or glob. Empty strings become null.

    Columns are matched by name, so files may reorder them or have extra columns; a missing column immediately raises
    :class:`~footfall.sources.schemas.MissingColumnError`. Quoted values may span lines. A malformed record fails the
    job; :func:`read_csv_records` returns it instead.
    """
    return require_valid_records(read_csv_records(spark, path, schema), path)


def read_csv_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like :func:`read_csv`, but keep malformed records with their ``problem`` and ``raw_record``."""
    return parse_lines(with_file_metadata(spark.read.text(path, lineSep="\n")), schema)


def write_stage(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame as CSV files with headers, one per partition. Existing output is archived to ``_earlier``."""
    writer = df.write.partitionBy(*partition_by).options(
        **_DIALECT, lineSep="\n", maxRecordsPerFile=0
    )
    writer.csv(files.prepare_output_path(df.sparkSession, path))
    files.mark_complete(df.sparkSession, path)


def read_stage(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_stage`, preserving types and values."""
    options = {"multiLine": True, "lineSep": "\n", "nullValue": _UNUSED_NULL_SPELLING}
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, **options, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )


def store_stage(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame and read it back, so that downstream actions do not recompute it."""
    write_stage(df, path)
    return read_stage(df.sparkSession, path, df.schema)


def store_sorted(df: DataFrame, order: Sequence[ColumnOrName], path: str) -> DataFrame:
    """Like :func:`store_stage`, but globally sorted by ``order`` when the files are read in name order."""
    # Break ties by source partition ID, so that a heavily duplicated key can span many files.
    keyed_df = df.withColumn("_origin", spark_partition_id())
    sort_keys = [*order, "_origin"]
    if (
        max(
            int(df.sparkSession.conf.get(setting) or 0)
            for setting in _PARTITION_SETTINGS
        )
        > MAX_SORTED_FILES
    ):
        sorted_df = keyed_df.repartitionByRange(
            MAX_SORTED_FILES, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    else:
        sorted_df = keyed_df.orderBy(*sort_keys)
    return store_stage(sorted_df.drop("_origin"), path)
