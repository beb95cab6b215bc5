"""Encode the feature table as numeric input for a regressor."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    raise_error,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from footfall.concurrency import run_concurrently
from footfall.operators.encoding import build_unknown_value_codes, sorted_dictionary
from footfall.sources import files
from footfall.sources.workspace import materialize, materialize_table

SEED = 42
VALIDATION_SHARE = 0.01

# Maps each string key that is also a feature to its encoded column.
CODE_COLUMNS = {"ap_tag": "ap_code", "slot": "slot_code"}

# Tree training runs one Spark job per level, so scheduling overhead outweighs the benefit of very small tasks.
_MIN_ROWS_PER_TASK = 25_000
_MAX_ROWS_PER_TASK = 2_000_000

# Each task shuffles every node's histogram regardless of its row count, so beyond this many, prefer larger tasks.
_TASKS_BEFORE_THEY_GROW = 12

_DICTIONARY_SCHEMA = "text_value string, code bigint"


@dataclass(frozen=True)
class KeyEncoder:
    """Ordinal encoder for tags and slots, backed by (``text_value``, ``code``) dictionaries.

    The dictionaries are stored separately, so the small slot dictionary is broadcast regardless of tag cardinality.
    """

    dictionaries: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, table: DataFrame) -> KeyEncoder:
        """Assign codes to a feature table's tags and slots in sorted order, across both training and grid rows."""
        builders = (partial(sorted_dictionary, table, key) for key in CODE_COLUMNS)
        return cls(
            dict(zip(CODE_COLUMNS, run_concurrently(table.sparkSession, builders)))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KeyEncoder:
        """Load an encoder written by :meth:`save`."""
        reader = spark.read.schema(_DICTIONARY_SCHEMA)
        return cls(
            {key: reader.parquet(files.join(folder, key)) for key in CODE_COLUMNS}
        )

    def save(self, folder: str) -> None:
        """Write the dictionaries to a new folder as Parquet."""
        for key, dictionary in self.dictionaries.items():
            dictionary.write.parquet(files.join(folder, key))

    def covering(self, table: DataFrame) -> KeyEncoder:
        """Return an encoder extended with the unseen keys in ``table``.

        An unseen key gets the code of the next known value, or the last code plus one if there is none.
        """
        extended = {}
        for key, dictionary in self.dictionaries.items():
            unseen_df = (
                table.select(col(key).alias("text_value"))
                .distinct()
                .join(dictionary, "text_value", "anti")
            )
            extended[key] = dictionary.union(
                materialize_table(build_unknown_value_codes(dictionary, unseen_df))
            )
        return KeyEncoder(extended)

    def encode(self, table: DataFrame) -> DataFrame:
        """Add both code columns. Unseen keys raise an error; use :meth:`covering` to assign them codes first."""
        for key, code_col in CODE_COLUMNS.items():
            missing_code_error = raise_error(
                concat(lit(f"there is no code for the {key} "), key)
            )
            joined_df = table.join(
                self.dictionaries[key].toDF(key, code_col), key, "left"
            )
            table = joined_df.withColumn(
                code_col, coalesce(code_col, missing_code_error)
            )
        return table


def feature_array(feature_names: Sequence[str]) -> Column:
    """Build an array of doubles from the named features, replacing keys with their codes and nulls with 0."""
    return array(
        *(
            zeroifnull(CODE_COLUMNS.get(name, name)).cast("double")
            for name in feature_names
        )
    )


def with_feature_vector(
    encoded_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Add the ``features`` vector. It has no categorical metadata, so trees treat the codes as continuous features."""
    return encoded_df.withColumn(
        "features", array_to_vector(feature_array(feature_names))
    )


def in_hash_sample(share: float = VALIDATION_SHARE, seed: int = SEED) -> Column:
    """Return a predicate that samples a fraction ``share`` of slots.

    It hashes the key, so the sample is deterministic across row order, partitioning and retries.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"a share lies between 0 and 1, not at {share}")
    return shiftrightunsigned(xxhash64(lit(seed), "ap_tag", "slot"), 11) < share * 2**53


def is_labelled() -> Column:
    """Return a predicate that selects the labelled training rows of the feature table."""
    return (col("is_train") == 1) & col("label").isNotNull()


def is_forecast_row() -> Column:
    """Return a predicate that selects the feature table rows to forecast."""
    return col("is_train") == 0


@dataclass(frozen=True)
class TrainingSet:
    """The labelled rows of a feature table, encoded and materialized once for reuse across fits."""

    rows: DataFrame
    codes: KeyEncoder
    feature_names: tuple[str, ...]
    n_fitting: int
    n_validation: int

    @classmethod
    def of(
        cls, table: DataFrame, feature_columns: Sequence[str], is_validation: Column
    ) -> TrainingSet:
        """Build a training set from both key codes and ``feature_columns``, holding out ``is_validation`` rows."""
        labelled_df = table.filter(is_labelled()).withColumn(
            "is_validation", is_validation
        )
        counts_df = labelled_df.agg(count("*"), count_if("is_validation"))
        (n_rows, n_validation), encoder = run_concurrently(
            table.sparkSession, [counts_df.first, partial(KeyEncoder.fit, table)]
        )
        if n_rows == n_validation:
            raise ValueError("there are no labelled slots to fit a model on")
        min_partitions = min(
            _TASKS_BEFORE_THEY_GROW, math.ceil(n_rows / _MIN_ROWS_PER_TASK)
        )
        n_partitions = max(min_partitions, math.ceil(n_rows / _MAX_ROWS_PER_TASK))
        # Spark ML samples rows by their position within a partition. Partitioning and sort order depend only on the
        # data, so the same seed gives the same model on any cluster.
        encoded_df = (
            encoder.encode(labelled_df)
            .repartition(n_partitions, *CODE_COLUMNS)
            .sortWithinPartitions(*CODE_COLUMNS.values())
        )
        return cls(
            materialize(encoded_df),
            encoder,
            (*CODE_COLUMNS, *feature_columns),
            n_rows - n_validation,
            n_validation,
        )

    @property
    def fitting(self) -> DataFrame:
        """The training split, with ``features`` and ``label`` columns."""
        return with_feature_vector(
            self.rows.filter(~col("is_validation")), self.feature_names
        )

    @property
    def validation(self) -> DataFrame:
        """The validation split, with ``features`` and ``label`` columns."""
        return with_feature_vector(
            self.rows.filter("is_validation"), self.feature_names
        )

    def require_validation(self) -> None:
        """Fail fast before training if the validation split is empty."""
        if self.n_validation == 0:
            raise ValueError("there are no labelled slots to validate a model on")

    def without(self, feature_names: Sequence[str]) -> TrainingSet:
        """Return a copy that excludes the given features."""
        return replace(
            self,
            feature_names=tuple(
                name for name in self.feature_names if name not in feature_names
            ),
        )
