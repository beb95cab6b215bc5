"""Column helpers for operators that pass through arbitrarily named columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any lowercased column name in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only ``id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return documents.select(
        column(id_column).cast("bigint").alias("id"),
        column(text_column).cast("string").alias("text"),
    )
