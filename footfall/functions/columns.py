"""Shared helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, substring

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def ascii_substring(text: ColumnOrName, start: int, length: int) -> Column:
    """Return a substring of ASCII text such as a timestamp. Slices bytes to avoid the cost of counting characters."""
    return substring(as_column(text).cast("binary"), start, length).cast("string")


def prevent_pushdown(column: Column) -> Column:
    """Block predicate pushdown through an expression without changing its value.

    The optimizer inlines an expression into every filter on its result and pushes those filters towards the scan.
    That repeats an expensive parse, or moves it below the aggregation meant to reduce its input. A filter on a
    generator's output is never pushed through it, and this generator yields exactly one row per input row.
    """
    return explode(array(column))
