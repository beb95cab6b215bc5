"""Shared storage for checkpoints and default job output."""

import io
import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from footfall.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]

_PACKAGE = Path(__file__).parents[1]
_contexts_with_package = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, accessible to all executors.

    The setting is required on a cluster. Local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_SETTING, None)
        if folder is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors can read and write"
                )
            folder = tempfile.mkdtemp(prefix="footfall-")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output: str | os.PathLike | None = None
) -> str:
    """Return ``output`` if given, otherwise a unique path in the shared folder."""
    if output is not None:
        return os.fspath(output)
    return files.join(get_shared_folder(spark), f"footfall-{uuid.uuid4().hex}")


def output_path(
    spark: SparkSession, output: str | os.PathLike | None, name: str
) -> str:
    """Return the subfolder of ``output`` for the job result ``name``. A rerun replaces its contents.

    A marker file next to the subfolder records that a job created it. An existing path without a marker is rejected,
    so that a misconfigured ``output`` does not cause unrelated files to be archived.
    """
    folder = resolve_output_folder(spark, output)
    path = files.join(folder, name)
    marker = files.join(folder, f"_{name}.footfall")
    if output is not None and not files.exists(spark, marker):
        if files.exists(spark, path):
            raise FileExistsError(
                f"{path} exists and was not written by a job; choose another output folder"
            )
        files.touch(spark, marker)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that it survives executor loss, preserving its partitions."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that Spark has size statistics and can broadcast small tables."""
    return _materialize(rows, resolve_output_folder(rows.sparkSession))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a variant of :func:`materialize_table` for intermediate results, whose files are deleted on exit."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield lambda rows: _materialize(rows, files.join(folder, uuid.uuid4().hex))


def distribute_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per application, unless it was imported from an archive."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    path = f"{resolve_output_folder(spark)}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write to Parquet and read it back. Upstream shuffle files are no longer needed and are cleaned up immediately."""
    spark = rows.sparkSession
    was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
    try:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        rows.write.parquet(path)
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
    return spark.read.schema(rows.schema).parquet(path)
