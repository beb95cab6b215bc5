"""Test helpers for building input tables and comparing results."""

import csv
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from footfall.sources.schemas import SCHEMAS
from footfall.sources.tables import PartitionedTable
from footfall.specifications import load_specifications, with_common_terms


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def inject_failure_after_write(monkeypatch, n_writes):
    """Raise ``Stopped`` right after table write number ``n_writes``, before that write is recorded anywhere."""
    original_write = PartitionedTable._write
    writes = []

    def write_then_fail(table, *args):
        original_write(table, *args)
        writes.append(table)
        if len(writes) == n_writes:
            raise Stopped

    monkeypatch.setattr(PartitionedTable, "_write", write_then_fail)


def write_parquet(path, table_name, rows):
    schema = to_arrow_schema(SCHEMAS[table_name])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet(Path(data_dir) / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def create_input_dataframes(spark, **tables):
    """Create a DataFrame for each given input table, keyed by table name."""
    return {
        name: spark.createDataFrame(rows, SCHEMAS[name])
        for name, rows in tables.items()
    }


def collect_rows(result):
    """Collect a DataFrame or Arrow table as a list of tuples, converting nested values to tuples too."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [_normalize_value(row) for row in table.to_pylist()]


def run_sql(data_dir, sql):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], [
            _normalize_value(row) for row in cursor.fetchall()
        ]


def query(data_dir, sql):
    """Run a query that may reference the shared SQL definitions and return its rows."""
    return run_sql(data_dir, with_common_terms(sql))[1]


def assert_same_rows(actual, expected):
    """Assert rows match in any order, including duplicates. Float tolerance covers summation order, not rounding."""
    actual = actual if isinstance(actual, list) else collect_rows(actual)
    assert len(actual) == len(expected)
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _close(got, wanted), f"{got} != {wanted}"


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df, expected)


def assert_meets_specification(df, data_dir, job_name):
    assert_matches_sql(df, data_dir, load_specifications()[job_name])


def read_csv_folder(data_dir):
    """Return the shared header and all rows of the CSV files under ``data_dir``, read in path order."""
    headers, rows = set(), []
    for path in sorted(Path(data_dir).rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *body = csv.reader(file)
        headers.add(tuple(header))
        rows += map(tuple, body)
    (header,) = headers
    return header, rows


def data_files(data_dir):
    """Return the Parquet and CSV part files under ``data_dir``. Spark never reuses a file name."""
    return {path for path in Path(data_dir).rglob("part-*")}


def largest_partition_fraction(df):
    """Return the fraction of rows in the DataFrame's largest partition."""
    partition_sizes = Counter(
        row[-1]
        for row in collect_rows(df.withColumn("partition", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row):
    return repr(
        [value for value in row if not isinstance(value, (float, tuple))]
    ), repr(row)


def _close(got, wanted):
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return type(got) is type(wanted) and got == wanted
