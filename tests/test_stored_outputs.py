"""Test the output files written by batch jobs."""

from collections import Counter
from pathlib import Path

import pytest

from footfall.catalog import JOBS
from footfall.sources.schemas import UPDATES
from footfall.sources.workspace import output_path
from tests.helpers import (
    assert_meets_specification,
    assert_same_rows,
    query,
    read_csv_folder,
    collect_rows,
)

FORECAST_HEADER = ("passenger_count", "ap_tag", "slot")


def stringify_rows(rows):
    return [tuple("" if value is None else str(value) for value in row) for row in rows]


@pytest.fixture(autouse=True)
def many_files(set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize(
    ("job", "order"),
    [
        ("forecast_tod_mean", (2, 1)),
        ("forecast_tod_median", (2, 1)),
        ("forecast_ap_mean", (1, 2)),
    ],
)
def test_forecast_is_sorted_and_rerun_replaces_only_forecast_files(
    spark, sample, awkward, tmp_path, job, order
):
    (tmp_path / "notes.txt").write_text("not the job's")
    JOBS[job](spark, sample, output=tmp_path)
    first_forecast = read_csv_folder(tmp_path / "forecast")
    keys = [
        tuple(row[index] for index in order)
        for row in collect_rows(JOBS[job](spark, awkward, output=tmp_path))
    ]
    header, rows = read_csv_folder(tmp_path / "forecast")
    assert header == FORECAST_HEADER
    assert [tuple(row[index] for index in order) for row in rows] == sorted(keys)
    assert {row[1] for row in rows} <= {
        tag for (tag,) in query(awkward, "SELECT ap_tag FROM wifi_readings")
    }
    assert (tmp_path / "notes.txt").exists()
    assert [
        read_csv_folder(backup_dir)
        for backup_dir in tmp_path.glob("_earlier/*/forecast")
    ] == [first_forecast]


def test_unmanaged_folder_is_never_overwritten(spark, awkward, tmp_path):
    (tmp_path / "flights").mkdir()
    (tmp_path / "flights" / "only copy.csv").touch()
    with pytest.raises(FileExistsError):
        JOBS["ingest_flights"](spark, awkward, output=tmp_path)
    assert (tmp_path / "flights" / "only copy.csv").exists()


def test_saved_profile_is_reusable_without_historical_readings(
    spark, awkward, tmp_path
):
    JOBS["save_profile"](spark, awkward, tmp_path)
    inputs = {UPDATES: f"{awkward}/{UPDATES}.parquet"}
    slots_df = JOBS["stored_profile_feature"](
        spark, inputs, profile=str(tmp_path / "saved_profile")
    )
    assert_meets_specification(slots_df, awkward, "stored_profile_feature")


def test_forecast_rejects_unknown_rule(spark, awkward):
    with pytest.raises(ValueError, match="unknown rule"):
        JOBS["forecast_with_rule"](spark, awkward, "weekly_max")


def test_forecasts_are_partitioned_by_run_and_rejected_runs_have_reasons(
    spark, awkward, tmp_path
):
    # Simulate partial output from a run that was killed mid-write.
    stale_dir = Path(
        output_path(spark, tmp_path, "forecasts"), "run_id=1", "rule_name=tod_mean"
    )
    stale_dir.mkdir(parents=True)
    (stale_dir / "part-00000.csv").write_text(
        "passenger_count,ap_tag,slot\n1.0,half written,2016-"
    )

    forecasts = collect_rows(JOBS["forecast_by_rule"](spark, awkward, output=tmp_path))
    assert all(row[3] != "half written" for row in forecasts)
    for run_id in range(1, 7):
        header, rows = read_csv_folder(tmp_path / "forecasts" / f"run_id={run_id}")
        assert header == FORECAST_HEADER
        assert sorted(row[1:] for row in rows) == sorted(
            row[3:] for row in forecasts if row[0] == run_id
        )
    _, rejected_runs = read_csv_folder(tmp_path / "rejected_runs")
    assert {int(row[0]): row[-1] for row in rejected_runs} == {
        7: "end_before_start",
        8: "bad_start_time",
        9: "bad_end_time",
        10: "unknown_rule",
        11: "unknown_rule",
        -12: "bad_start_time",
    }


def test_forecast_can_be_written_with_export_headers(spark, awkward, tmp_path):
    forecast_df = JOBS["forecast_with_rule"](
        spark, awkward, "tod_mean", output=tmp_path, export_headers=True
    )
    assert read_csv_folder(tmp_path / "forecast")[0] == (
        "passengerCount",
        "WIFIAPTag",
        "slice10min",
    )
    assert_meets_specification(forecast_df, awkward, "forecast_tod_mean")


def test_exported_files_are_ordered_by_row_number(spark, awkward, tmp_path):
    export_df = JOBS["sorted_readings_export"](spark, awkward, tmp_path)
    assert export_df.inputFiles() and all(
        "/sorted_readings/" in path for path in export_df.inputFiles()
    )
    sorted_rows = sorted(collect_rows(export_df))
    assert len(list((tmp_path / "sorted_readings").glob("*.csv"))) > 4
    assert read_csv_folder(tmp_path / "sorted_readings")[1] == stringify_rows(
        row[1:] for row in sorted_rows
    )


def test_ingest_readings_partitions_by_date_and_quarantines_idempotently(
    spark, awkward, tmp_path
):
    for _ in range(2):
        result_df = JOBS["ingest_readings"](spark, awkward, tmp_path)
    assert [(result_df.count(),)] == query(
        awkward, "SELECT count(*) FROM wifi_readings"
    )

    partition_df = spark.read.parquet(
        str(tmp_path / "readings" / "status=accepted" / "reading_date=2016-03-13")
    )
    valid_sql = "SELECT ap_tag, passenger_count, ts, slot, tod, area FROM usable_readings WHERE day = '2016-03-13'"
    assert_same_rows(
        partition_df["ap_tag", "passenger_count", "ts", "slot", "tod", "area"],
        query(awkward, valid_sql),
    )
    quarantined_df = spark.read.parquet(
        str(tmp_path / "readings" / "status=quarantined")
    )
    invalid_sql = """
        SELECT ap_tag, passenger_count, time_stamp, if(ap_tag <> '', 'bad_time', 'no_tag')
        FROM timed_readings WHERE coalesce(ap_tag, '') = '' OR ts IS NULL
    """
    assert_same_rows(
        quarantined_df["ap_tag", "passenger_count", "time_stamp", "reject_reason"],
        query(awkward, invalid_sql),
    )


def test_malformed_csv_records_are_quarantined_with_raw_text(spark, tmp_path):
    # The first two records are synthetic and deliberately malformed.
    lines = [
        '"a,1,2016-09-24-15-00',
        "a,12.5,2016-09-24-15-00",
        *["a,1,2016-09-24-15-00"] * 98,
    ]
    (tmp_path / "wifi_readings.csv").write_text(
        "\n".join(["ap_tag,passenger_count,time_stamp", *lines])
    )
    result_df = JOBS["ingest_readings"](spark, tmp_path, tmp_path)
    assert Counter(row.reject_reason for row in result_df.collect()) == {
        None: 98,
        "bad_record": 1,
        "bad_value": 1,
    }
    quarantined_df = spark.read.parquet(
        str(tmp_path / "readings" / "status=quarantined")
    )
    assert sorted(row.raw_record for row in quarantined_df.collect()) == lines[:2]


def test_ingest_flights_applies_time_offset(spark, tmp_path):
    (tmp_path / "flights.csv").write_text(
        'gate_id,actual_time,scheduled_time,flight_id\n"G1,G2",,2016/9/24 23:00:00,F1\nG1,cancelled,,F2\n'
    )
    JOBS["ingest_flights"](spark, tmp_path, shift_hours=2, output=tmp_path / "out")
    assert read_csv_folder(tmp_path / "out" / "flights") == (
        (
            "flight_id",
            "scheduled_ts",
            "actual_ts",
            "gate_id",
            "flight_date",
            "bad_time",
        ),
        [
            ("F1", "2016-09-25 01:00:00", "", "G1,G2", "2016-09-25", "false"),
            ("F2", "", "", "G1", "", "true"),
        ],
    )


def test_ingest_security_checks_uses_given_timestamp_formats(spark, tmp_path):
    (tmp_path / "security_checks.csv").write_text(
        "passenger_id,security_time,flight_id\nP1,24.9.2016 7:15,F1\nP2,2016-09-24 07:15,F1\n"
    )
    checks_df = JOBS["ingest_security_checks"](
        spark, tmp_path, formats=["d.M.yyyy H:m"]
    )
    assert collect_rows(checks_df.select("passenger_id", "slot")) == [
        ("P1", "2016-09-24-07-1"),
        ("P2", None),
    ]


def test_gates_per_area_counts_duplicate_gates(spark, awkward):
    counts = dict(collect_rows(JOBS["gates_per_area"](spark, awkward)))
    assert counts == {
        "K1": 3,
        "k1": 1,
        "B2": 1,
        "B2 ": 1,
        "北廊": 1,
        "ZR": 1,
        "XQ": 0,
        "": 1,
    }
