"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.columns import column, unique_column_name
from footfall.sources.workspace import distribute_package

# Processing a batch uses tens of bytes per character, so this bounds task memory. A single longer text is never split.
BATCH_BYTES = 2**20
_BYTES_PER_ROW = 64

# By default Spark sends Python up to 64 MB per batch, and both the JVM and the Python worker keep off-heap copies.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 2**22

Columns = dict[str, np.ndarray | pa.Array | list]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts of columns keyed by name."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def annotate(
    df: DataFrame, text: Column, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that ``func`` computes for each text, overwriting existing columns with the same names."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def annotate_batch(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(func(texts[batch_slice]), arrow_schema)
            for batch_slice in _batch_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF as nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    result_column = unique_column_name(df, "result")
    annotated = df.withColumn(
        result_column,
        arrow_udf(annotate_batch, spark_schema).asNondeterministic()(
            text.cast("string")
        ),
    )
    return annotated.withColumns(
        {name: column(result_column)[name] for name in spark_schema.names}
    ).drop(result_column)


def split_batches(
    batches: Iterable[pa.RecordBatch], text_column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about :data:`BATCH_BYTES` of ``text_column``."""
    for batch in batches:
        for batch_slice in _batch_slices(batch[text_column]):
            yield batch[batch_slice]


def list_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and per-row ``lengths``."""
    return pa.ListArray.from_arrays(
        np.cumulative_sum(lengths, dtype=np.int32, include_initial=True), values
    )


def _batch_slices(texts: pa.Array) -> list[slice]:
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_BYTES)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    ]


def _prepare_session(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already configures it, and distribute the package to the workers."""
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    distribute_package(spark)
