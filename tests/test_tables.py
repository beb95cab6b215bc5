"""Tests for merge and append tables, including recovery from a failure at each update step."""

import pytest

from footfall.sources import files
from footfall.sources.tables import AppendTable, MergeTable
from tests.helpers import Stopped, assert_same_rows, data_files

SCHEMA = "key string, n bigint, day int"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows):
    table = MergeTable(spark, str(tmp_path), SCHEMA, "day")
    table.load(rows(("a", 1, 1), ("a", 2, 2), ("b", 3, 2)))
    return table


def test_add_is_idempotent_and_preserves_unaffected_partitions(
    spark, tmp_path, table, rows
):
    unaffected_files = data_files(tmp_path / "data" / "day=1")
    for change_id in ("first", "second", "first"):
        table.add(change_id, rows(("a", 10, 2), ("c", 5, 3)), measures=["n"])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "data")),
        [("a", 1, 1), ("a", 22, 2), ("b", 3, 2), ("c", 10, 3)],
    )
    assert data_files(tmp_path / "data" / "day=1") == unaffected_files


def test_reads_only_affected_partitions(table, rows):
    input_files = table.read_partitions_of(rows(("x", 0, 2), ("x", 0, 9))).inputFiles()
    assert input_files and all("day=2" in path for path in input_files)


def test_merges_rows_with_null_partition_value(table, rows):
    for change_id in ("first", "second"):
        table.add(change_id, rows(("a", 10, None)), measures=["n"])
    assert_same_rows(table.read().filter("day IS NULL"), [("a", 20, None)])


def test_upsert_replaces_by_key(table, rows):
    table.upsert("change", rows(("b", 7, 2)), key=["key", "day"])
    assert_same_rows(table.read(), [("a", 1, 1), ("a", 2, 2), ("b", 7, 2)])


@pytest.mark.parametrize("marker", ["staged", "applied"])
def test_retry_completes_change_after_marker_write_failure(
    table, rows, monkeypatch, marker
):
    original_touch = files.touch

    def fail_on_marker(spark, path):
        if f"/{marker}/" in path:
            raise Stopped
        original_touch(spark, path)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "touch", fail_on_marker)
        table.add("change", rows(("a", 10, 2)), measures=["n"])
    table.add("change", rows(("a", 10, 2)), measures=["n"])
    assert_same_rows(table.read(), [("a", 1, 1), ("a", 12, 2), ("b", 3, 2)])


def test_failure_between_partition_drop_and_rewrite_loses_no_data(
    tmp_path, table, rows, monkeypatch
):
    def drop_partition_and_fail(*_):
        for path in data_files(tmp_path / "data" / "day=2"):
            path.unlink()
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(table, "_write", drop_partition_and_fail)
        table.add("change", rows(("a", 10, 2)), measures=["n"])
    table.add("next-change", rows(("b", 100, 2)), measures=["n"])
    assert_same_rows(table.read(), [("a", 1, 1), ("a", 12, 2), ("b", 103, 2)])


def test_subsequent_run_backs_up_each_overwritten_partition_once(
    spark, tmp_path, table, rows
):
    reopened_table = MergeTable(spark, str(tmp_path), SCHEMA, "day")
    for change_id in ("first", "second", "third"):
        reopened_table.add(change_id, rows(("a", 10, 2), ("c", 1, 3)), measures=["n"])
    assert_same_rows(
        reopened_table.read(), [("a", 1, 1), ("a", 32, 2), ("b", 3, 2), ("c", 3, 3)]
    )
    (backup_dir,) = tmp_path.glob("_earlier/*/*")
    assert_same_rows(spark.read.parquet(str(backup_dir)), [("a", 2, 2), ("b", 3, 2)])


def test_failure_after_partition_backup_loses_no_data(
    spark, tmp_path, table, rows, monkeypatch
):
    def fail_write(*_):
        raise Stopped

    failing_table, resumed_table = (
        MergeTable(spark, str(tmp_path), SCHEMA, "day") for _ in range(2)
    )
    monkeypatch.setattr(failing_table, "_write", fail_write)
    with pytest.raises(Stopped):
        failing_table.add("change", rows(("a", 10, 2)), measures=["n"])
    resumed_table.add("next-change", rows(("b", 100, 2)), measures=["n"])
    assert_same_rows(resumed_table.read(), [("a", 1, 1), ("a", 12, 2), ("b", 103, 2)])


def test_rejects_path_traversal_in_change_id(table, rows):
    with pytest.raises(ValueError, match="name of a change"):
        table.upsert("../elsewhere", rows(("a", 1, 1)), key=["key"])


def test_append_overwrites_batch_with_same_id(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA, "day")
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.append(batch_id, rows(("a", 1, 1)))
    assert_same_rows(table.read(), [("a", 1, 1, 0), ("a", 1, 1, 1)])
    assert not (tmp_path / "_earlier").exists()

    AppendTable(spark, str(tmp_path), SCHEMA, "day").append(1, rows(("b", 2, 1)))
    assert_same_rows(table.read(), [("a", 1, 1, 0), ("b", 2, 1, 1)])
    (backup_dir,) = tmp_path.glob("_earlier/*/data")
    assert_same_rows(spark.read.parquet(str(backup_dir)), [("a", 1, 1, 1)])
