"""Partitioned Parquet tables with in-place updates and crash recovery.

Data is stored in ``<folder>/data`` as plain partitioned Parquet that any tool can read. An update reads and writes only
the affected partitions. Each table supports one writer at a time, and other readers must wait for an update to finish.

A writer overwrites only its own files. The first time it replaces a partition from a previous run, the old files are
archived in ``<folder>/_earlier``. Each run therefore keeps at most one backup per partition, even with many updates.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from footfall.sources import files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FIRST_LOAD = "first-load"
_STAGED_MARKER = "_change-"

# Each open file buffers one row group, so together these bound the memory of a task that writes without sorting.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 32
_ROW_GROUP_BYTES = 2**23


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Enable one open file per partition in each task. A task falls back to sorting at the open file limit."""
    was_disabled = spark.conf.get(_OPEN_FILES_SETTING) == "0"
    try:
        if was_disabled:
            spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
        yield
    finally:
        if was_disabled:
            spark.conf.unset(_OPEN_FILES_SETTING)


def merge_additive_measures(
    existing: DataFrame, rows: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Merge ``rows`` into ``existing``, summing ``measures`` with all other columns as the grouping key.

    Only keys present in ``rows`` are aggregated. Other existing rows pass through unchanged.
    """
    key_cols = [name for name in existing.columns if name not in measures]
    new_keys = rows.select(struct(*key_cols).alias("_key"))
    join_condition = struct(*key_cols) == col("_key")
    grouped = (
        existing.join(new_keys, join_condition, "semi")
        .unionByName(rows)
        .groupBy(*key_cols)
    )
    return existing.join(new_keys, join_condition, "anti").unionByName(
        grouped.agg(*(F.sum(m).alias(m) for m in measures))
    )


@dataclass
class PartitionedTable:
    """A Parquet table partitioned by one low-cardinality column with path-safe values, such as dates or hours.

    With ``rebalance``, rows are shuffled into a few large files per partition. This suits aggregates, where every task
    holds a few rows for every date. Raw data arrives roughly in date order and is too large to shuffle or sort on write.
    """

    spark: SparkSession
    folder: str
    columns: str
    partition_by: str
    rebalance: bool = True
    _claimed: set[str] = field(default_factory=set, init=False, repr=False)

    @cached_property
    def schema(self) -> StructType:
        """The table schema, including the partition column."""
        return StructType.fromDDL(self.columns)

    def read(self) -> DataFrame:
        """Read the full table. Return an empty DataFrame if nothing has been written yet."""
        return self._read_folders(
            [self._data] if files.exists(self.spark, self._data) else []
        )

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions whose values appear in ``rows``, without listing files in other partitions."""
        if partitions := self._stored_partitions():
            partitions &= self._partitions_of(rows)
        return self._read_folders(
            [files.join(self._data, name) for name in sorted(partitions)]
        )

    @property
    def _data(self) -> str:
        return files.join(self.folder, "data")

    def _stored_partitions(self) -> set[str]:
        return set(files.list_names(self.spark, self._data, f"{self.partition_by}="))

    def _partitions_of(self, rows: DataFrame) -> set[str]:
        # Safe to collect: one value per partition, regardless of row count.
        values = rows.select(col(self.partition_by).cast("string")).distinct().collect()
        return {
            f"{self.partition_by}={value or _NULL_PARTITION}" for (value,) in values
        }

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if folders:
            reader = reader.option("basePath", self._data)
        return reader.parquet(*folders).select(*self.schema.names)

    def _claim(self, *subfolders: str) -> None:
        """Take ownership of subfolders, archiving any files from a previous run."""
        files.archive_existing(
            self.spark, self.folder, sorted(set(subfolders) - self._claimed)
        )
        self._claimed.update(subfolders)

    def _claim_partitions(
        self, get_partitions: Callable[[], set[str]], *subfolder: str
    ) -> None:
        """Take ownership of the given partitions (or one subfolder of each), or of the whole table if it is new."""
        if not files.exists(self.spark, self._data):
            self._claim("data")
        elif "data" not in self._claimed:
            self._claim(
                *(files.join("data", name, *subfolder) for name in get_partitions())
            )

    def _write(
        self, rows: DataFrame, overwrite_mode: str, *subpartition_cols: str
    ) -> None:
        """Write ``rows`` with the table schema, filling missing columns with null."""
        rows = rows.to(self.schema)
        if self.rebalance:
            rows = rows.hint("rebalance", self.partition_by)
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer = writer.partitionBy(self.partition_by, *subpartition_cols)
        if self.rebalance:
            writer.parquet(self._data)
        else:
            with _concurrent_file_writers(rows.sparkSession):
                writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
                    self._data
                )


class AppendTable(PartitionedTable):
    """An append-only table, subpartitioned by batch ID."""

    @cached_property
    def schema(self) -> StructType:
        """The table schema, including the ``batch`` ID column."""
        return StructType.fromDDL(f"{self.columns}, batch bigint")

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch idempotently. A retry overwrites the files from the previous attempt."""
        # Batches arrive in order, so only a writer's first batch can have been partially written by a previous run.
        if not self._claimed:
            self._claim_partitions(self._stored_partitions, f"batch={batch_id}")
        self._write(
            rows.withColumn("batch", lit(batch_id).cast("bigint")), "dynamic", "batch"
        )


class MergeTable(PartitionedTable):
    """A table updated by partition overwrites, with each change ID applied exactly once.

    A change writes the new contents of its partitions to ``staged``, copies them over the existing partitions, and
    then writes a commit marker to ``applied``. Existing data is untouched until staging completes, the copy is
    idempotent, and committed changes are skipped.
    """

    def is_loaded(self) -> bool:
        """Return whether :meth:`load` has completed."""
        return self.has_applied(_FIRST_LOAD)

    def load(self, rows: DataFrame, including: str | None = None) -> None:
        """Run the initial load. ``including`` is the ID of a change already reflected in ``rows``."""
        self._claim("data")
        self._write(rows, "static")
        if including is not None:
            files.touch(self.spark, self._marker(including))
        files.touch(self.spark, self._marker(_FIRST_LOAD))

    def has_applied(self, change_id: str) -> bool:
        """Return whether the change has been committed."""
        return files.exists(self.spark, self._marker(change_id))

    def last_change(self) -> str | None:
        """Return the ID of the currently staged change, if any."""
        markers = files.list_names(self.spark, self._staged, _STAGED_MARKER)
        return markers[0].removeprefix(_STAGED_MARKER) if markers else None

    def read_last_change(self) -> DataFrame:
        """Read the full contents of the partitions written by the last change."""
        return self.spark.read.schema(self.schema).parquet(self._staged)

    def recover(self) -> None:
        """Commit any pending staged change, such as one left by an interrupted run."""
        change_id = self.last_change()
        if change_id is not None and not self.has_applied(change_id):
            staged = self.read_last_change()
            self._claim_partitions(partial(self._partitions_of, staged))
            self._write(staged, "dynamic")
            files.touch(self.spark, self._marker(change_id))

    def replace(self, change_id: str, build_fn: Callable[[], DataFrame]) -> None:
        """Overwrite the partitions that ``build_fn`` returns rows for, unless the change is already committed."""
        self.recover()
        if not self.has_applied(change_id):
            rows = build_fn().to(self.schema)
            self._claim("staged")
            rows.write.mode("overwrite").parquet(self._staged)
            files.touch(
                self.spark, files.join(self._staged, _STAGED_MARKER + change_id)
            )
            self.recover()

    def merge(
        self,
        change_id: str,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``rows`` with ``merge_fn(existing_rows, rows)``."""
        with cached(rows):
            self.replace(
                change_id, lambda: merge_fn(self.read_partitions_of(rows), rows)
            )

    def upsert(self, change_id: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``rows`` by ``key``, which must be unique."""
        self.merge(
            change_id,
            rows.to(self.schema),
            lambda old, new: old.join(new, list(key), "anti").unionByName(new),
        )

    def add(self, change_id: str, rows: DataFrame, measures: Sequence[str]) -> None:
        """Merge ``rows`` into the table, summing ``measures`` where all other columns match."""
        self.merge(
            change_id,
            rows.to(self.schema),
            lambda old, new: merge_additive_measures(old, new, measures),
        )

    @property
    def _staged(self) -> str:
        return files.join(self.folder, "staged")

    def _marker(self, change_id: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", change_id):
            raise ValueError(
                f"the name of a change may hold only letters, digits, '_', '.' and '-', not {change_id!r}"
            )
        return files.join(self.folder, "applied", change_id)
