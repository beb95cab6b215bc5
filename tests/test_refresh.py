"""Test incremental refresh: idempotency, successive deliveries and failure recovery."""

import pytest
from pyspark.sql.functions import col, concat, date_add, lit

from footfall.catalog import JOBS
from footfall.operators.deliveries import compute_fingerprint
from footfall.plans.refresh.store import ReadingStore
from footfall.sources import files
from tests.helpers import (
    Stopped,
    assert_meets_specification,
    assert_same_rows,
    data_files,
    create_input_dataframes,
    read_csv_folder,
)

REFRESH_JOBS = ("refresh_tod_profile", "refresh_slot_table", "merge_reading_updates")


def test_rerun_recovers_from_failure_before_each_marker(
    spark, awkward, tmp_path, monkeypatch
):
    original_touch, failed_paths = files.touch, []

    def fail_once_per_marker(spark, path):
        if path not in failed_paths:
            failed_paths.append(path)
            raise Stopped
        original_touch(spark, path)

    monkeypatch.setattr(files, "touch", fail_once_per_marker)
    # One failure per marker: 3 tables x (load, stage, apply), 2 for output folder ownership, 1 for forecast completion.
    for _ in range(3 * 3 + 2 + 1):
        with pytest.raises(Stopped):
            JOBS["refresh_tod_profile"](spark, awkward, output=tmp_path)
    JOBS["refresh_tod_profile"](spark, awkward, output=tmp_path)

    stored_files = data_files(tmp_path / "store")
    for name in REFRESH_JOBS:
        assert_meets_specification(
            JOBS[name](spark, awkward, output=tmp_path), awkward, name
        )
    assert data_files(tmp_path / "store") == stored_files


def test_incremental_refresh_skips_initial_table_and_unaffected_partitions(
    spark, tmp_path
):
    initial_inputs = create_input_dataframes(
        spark,
        wifi_readings=[
            ("a", 10, "2016-09-22-15-00"),
            ("a", 20, "2016-09-23-15-00"),
            ("a", 20, "2016-09-23-15-00"),
        ],
        wifi_updates=[("a", 40, "2016-09-24-15-00")],
    )
    # The slot and profile tables are created only after the first delivery is merged into the readings.
    JOBS["merge_reading_updates"](spark, initial_inputs, output=tmp_path)
    assert (
        JOBS["refresh_tod_profile"](spark, initial_inputs, output=tmp_path)
        .first()
        .passenger_count
        == 3.0
    )

    # Corrupt this date partition so that any attempt to read it again fails.
    backups = {
        path: path.read_bytes()
        for path in data_files(tmp_path / "store")
        if "2016-09-22" in str(path)
    }
    for path in backups:
        path.write_bytes(b"unreadable")
    updates = create_input_dataframes(
        spark,
        wifi_updates=[("a", None, "2016-09-23-15-00"), ("a", 10, "2016-09-24-15-01")],
    )
    forecast_df = JOBS["refresh_tod_profile"](spark, updates, output=tmp_path)
    assert_same_rows(forecast_df, [("a", "2016-09-26-15-0", 3, 2.0, 3.0)])
    assert read_csv_folder(tmp_path / "forecast")[1] == [
        ("2.0", "a", "2016-09-26-15-0")
    ]

    for path, contents in backups.items():
        path.write_bytes(contents)
    assert_same_rows(
        JOBS["merge_reading_updates"](spark, updates, output=tmp_path),
        [
            ("a", 10, "2016-09-22-15-00", "kept"),
            ("a", None, "2016-09-23-15-00", "replaced"),
            ("a", 40, "2016-09-24-15-00", "kept"),
            ("a", 10, "2016-09-24-15-01", "added"),
        ],
    )


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    row_a, row_b = ("a", 1, None), (None, 1, "a")
    deliveries = [[row_a, row_b], [row_b, row_a], [row_a, row_a], [row_a], [row_b], []]
    hashes = [
        compute_fingerprint(
            create_input_dataframes(spark, wifi_updates=rows)["wifi_updates"]
        )
        for rows in deliveries
    ]
    assert hashes[0] == hashes[1]
    assert len(set(hashes)) == 5


def test_readings_are_written_and_rewritten_without_sort(spark, tmp_path):
    readings = [("a", day, f"2016-09-{day}-15-00") for day in (22, 23, 22)]
    JOBS["merge_reading_updates"](
        spark,
        create_input_dataframes(spark, wifi_readings=readings, wifi_updates=readings),
        output=tmp_path,
    )

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(50)
    )
    plans = (
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    )
    write_plans = [
        plan
        for plan in plans
        if f"Arguments: file:{tmp_path}/store/readings/data," in plan
    ]
    assert len(write_plans) == 2 and not any("Sort" in plan for plan in write_plans)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_task_writes_more_date_partitions_than_concurrent_writer_limit(spark, tmp_path):
    day = date_add(lit("2016-01-01"), (col("id") % 50).cast("int")).cast("string")
    readings_df = spark.range(200, numPartitions=1).select(
        lit("a"), "id", concat(day, lit("-15-00"))
    )
    readings_df = readings_df.toDF("ap_tag", "passenger_count", "time_stamp")
    store = ReadingStore(spark, str(tmp_path))
    store.load(lambda: readings_df)
    assert (
        sorted(store.readings.read().select(*readings_df.columns).collect())
        == readings_df.collect()
    )
