"""Dictionary encoding of string keys as integers. Dictionaries are DataFrames, so they can be any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from footfall.functions.columns import ColumnOrName
from footfall.operators.ordering import with_row_index
from footfall.sources.workspace import materialize_table


def build_sorted_codes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each distinct non-null ``text_value`` a zero-based ``code`` per ``column_name``, in code-point order.

    All columns share one pass over the rows and one sort.
    """
    values = (
        rows.unpivot([], list(columns), "column_name", "text_value").dropna().distinct()
    )
    indexed = with_row_index(values, ["column_name", "text_value"], "_position")
    # Safe to broadcast: one row per column.
    offsets = broadcast(
        indexed.groupBy("column_name").agg(F.min("_position").alias("_start"))
    )
    code = col("_position") - col("_start")
    return indexed.join(offsets, "column_name").select(
        "column_name", "text_value", code.alias("code")
    )


def sorted_dictionary(rows: DataFrame, column: str) -> DataFrame:
    """Materialize the ``text_value`` and ``code`` pairs for one column, encoded as in :func:`build_sorted_codes`."""
    values = rows.select(col(column).alias("text_value")).dropna().distinct()
    return materialize_table(with_row_index(values, ["text_value"], "code"))


def build_unknown_value_codes(
    dictionary: DataFrame, unknown_values: DataFrame
) -> DataFrame:
    """Assign each ``text_value`` missing from a sorted dictionary its insertion index as its ``code``.

    The number of dictionary values that sort before it is its index among all values minus its index among unknowns.
    """
    indexed_unknowns = with_row_index(unknown_values, ["text_value"], "_among_unknown")
    all_values = dictionary.select("text_value").unionByName(
        indexed_unknowns, allowMissingColumns=True
    )
    code = col("_among_all") - col("_among_unknown")
    return (
        with_row_index(all_values, ["text_value"], "_among_all")
        .select("text_value", code.alias("code"))
        .dropna()
    )


def build_first_seen_codes(
    rows: DataFrame, column: str, time_column: ColumnOrName
) -> DataFrame:
    """Assign a ``code`` to each distinct value of ``column``, ordered by earliest ``time_column``, then by value."""
    first_seen = rows.groupBy(column).agg(F.min(time_column).alias("_first_seen"))
    return with_row_index(first_seen, ["_first_seen", column], "code").drop(
        "_first_seen"
    )
