"""Tests for streaming jobs: failure recovery, late data and continuous execution."""

import pytest
from pyspark.errors import StreamingQueryException

from footfall.catalog import JOBS
from footfall.sources.schemas import CHECKS, READINGS, SCHEMAS
from footfall.specifications import load_specifications
from footfall.streaming import flows
from footfall.streaming.feeds import BatchingConfig
from tests.helpers import (
    assert_meets_specification,
    assert_same_rows,
    data_files,
    create_input_dataframes,
    collect_rows,
    inject_failure_after_write,
    write_parquet,
)


@pytest.mark.parametrize(
    "name", [name for name in load_specifications() if name.startswith("stream_")]
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, awkward, tmp_path, monkeypatch, name
):
    inject_failure_after_write(monkeypatch, 2)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        JOBS[name](spark, awkward, output=tmp_path)
    assert_meets_specification(
        JOBS[name](spark, awkward, output=tmp_path), awkward, name
    )
    assert len(list(tmp_path.glob(f"{name}*/checkpoint/commits/[0-9]*"))) == 3


def test_table_is_replayed_once_without_success_markers(spark, tmp_path, set_conf):
    set_conf({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    inputs = create_input_dataframes(
        spark, wifi_readings=[("a", 5, "2016-09-24-15-00")]
    )
    for _ in range(2):
        assert collect_rows(
            JOBS["stream_slot_rollup"](spark, inputs, output=tmp_path)
        ) == [("a", "2016-09-24-15-0", 0.5, 1)]


def test_deduplicates_across_files_and_quarantines_invalid_rows(spark, tmp_path):
    landing_dir = tmp_path / "wifi_readings.csv"
    landing_dir.mkdir()
    header = "time_stamp,ap_tag,passenger_count\n"
    (landing_dir / "1.csv").write_text(
        header + "2016-09-25-15-00,a,\n2000-01-01-00-00,a,1\nno clock,a,1\n"
    )
    JOBS["stream_dedupe_readings"](spark, tmp_path, output=tmp_path)
    (landing_dir / "2.csv").write_text(
        header + "2016-09-25-15-00,a,\n2000-01-01-00-00,a,2\n2016-09-25-15-00,,1\n"
    )
    assert_same_rows(
        JOBS["stream_dedupe_readings"](spark, tmp_path, output=tmp_path).drop("slot"),
        [
            ("a", None, "2016-09-25-15-00"),
            ("a", 1, "2000-01-01-00-00"),
            ("a", 2, "2000-01-01-00-00"),
        ],
    )
    quarantine_df = spark.read.parquet(
        str(tmp_path / "stream_dedupe_readings" / "quarantine" / "data")
    )
    assert_same_rows(
        quarantine_df,
        [
            ("a", 1, "no clock", "bad_time", 2),
            (None, 1, "2016-09-25-15-00", "no_tag", 3),
        ],
    )


def count_committed_batches(output_dir):
    return len(list(output_dir.glob("*/checkpoint/commits/[0-9]*")))


def test_single_file_directory_is_split_into_multiple_batches(spark, tmp_path):
    write_parquet(
        tmp_path / "landing" / "all [1] 100%",
        READINGS,
        [("a", 1, "2016-09-24-15-00")] * 30,
    )
    slots_df = JOBS["stream_slot_rollup"](
        spark, {READINGS: tmp_path / "landing"}, output=tmp_path
    )
    assert collect_rows(slots_df) == [("a", "2016-09-24-15-0", 3.0, 30)]
    assert count_committed_batches(tmp_path) == 3


def test_batches_respect_max_batch_bytes(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    csv_text = 'ap_tag,passenger_count,time_stamp\n"a\nb",1,2016-09-24-15-00\r\n'
    for file_number in range(4):
        (tmp_path / "landing" / f"{file_number}.csv").write_text(csv_text)
    batching = BatchingConfig(max_batch_bytes=2 * len(csv_text), min_batches=1)
    slots_df = JOBS["stream_slot_rollup"](
        spark, {READINGS: tmp_path / "landing"}, batching, tmp_path
    )
    assert collect_rows(slots_df) == [("a\nb", "2016-09-24-15-0", 0.4, 4)]
    assert count_committed_batches(tmp_path) == 2


@pytest.mark.parametrize(
    "name",
    [
        "stream_slot_rollup",
        "stream_dedupe_readings",
        "stream_tod_forecast",
        "stream_slots_with_security_rate",
    ],
)
def test_batch_does_not_read_or_rewrite_unaffected_hourly_partitions(
    spark, tmp_path, name
):
    inputs = create_input_dataframes(
        spark, flights=[("F1", "2016/9/24 9:00:00", None, "G1")], gates=[("G1", "K1")]
    )
    inputs |= {READINGS: tmp_path / "readings", CHECKS: tmp_path / "checks"}

    def write_and_run(filename, *hours):
        write_parquet(
            inputs[READINGS] / filename,
            READINGS,
            [("K1-a", 5, f"2016-09-24-{hour}-0{filename}") for hour in hours],
        )
        write_parquet(
            inputs[CHECKS] / filename,
            CHECKS,
            [("P1", f"2016-09-24 {hour}:00", "F1") for hour in hours],
        )
        return JOBS[name](
            spark,
            inputs,
            batching=BatchingConfig(min_batches=1),
            output=tmp_path / "out",
        )

    write_and_run("1", 15, 16)
    # Corrupt the 16:00 partition so that any attempt to read it fails.
    original_bytes = {
        path: path.read_bytes()
        for path in data_files(tmp_path / "out")
        if "=2016-09-24-16" in str(path)
    }
    for path in original_bytes:
        path.write_bytes(b"unreadable")
    write_and_run("2", 15)
    assert original_bytes and all(
        path.read_bytes() == b"unreadable" for path in original_bytes
    )
    for path, contents in original_bytes.items():
        path.write_bytes(contents)
    assert {row.slot[-4:] for row in write_and_run("3").collect()} == {"15-0", "16-0"}


def test_join_handles_either_side_arriving_first(spark, tmp_path):
    inputs = create_input_dataframes(
        spark, flights=[("F1", "2016/9/24 9:00:00", None, "G1")], gates=[("G1", "K1")]
    )
    inputs |= {READINGS: tmp_path / "readings", CHECKS: tmp_path / "checks"}
    inputs[CHECKS].mkdir()

    def write_and_run(table_name, filename, rows):
        write_parquet(inputs[table_name] / filename, table_name, rows)
        return sorted(
            collect_rows(
                JOBS["stream_slots_with_security_rate"](spark, inputs, output=tmp_path)
            )
        )

    assert write_and_run(READINGS, "1", [("K1-a", 5, "2016-09-24-15-00")]) == [
        ("K1-a", "2016-09-24-15-0", 0.5, None)
    ]
    checks = [
        ("P1", "2016-09-24 15:01", "F1"),
        ("P2", "2016-09-24 15:11", "F1"),
        ("P3", "2016-09-24 15:12", "F1"),
    ]
    assert write_and_run(CHECKS, "2", checks) == [("K1-a", "2016-09-24-15-0", 0.5, 0.1)]
    assert write_and_run(READINGS, "3", [("K1-a", 7, "2016-09-24-15-10")]) == [
        ("K1-a", "2016-09-24-15-0", 0.5, 0.1),
        ("K1-a", "2016-09-24-15-1", 0.7, 0.2),
    ]


def test_running_flow_updates_table_as_files_arrive(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    flow = flows.build_slot_rollup_flow(
        spark.readStream.schema(SCHEMAS[READINGS]).parquet(str(landing_dir)),
        str(tmp_path / "flow"),
    )
    query = flow.start(every="100 milliseconds")
    try:
        for file_number in (1, 2):
            write_parquet(tmp_path / "next", READINGS, [("a", 5, "2016-09-24-15-00")])
            (tmp_path / "next").rename(landing_dir / str(file_number))
            query.processAllAvailable()
            assert collect_rows(flow.result()) == [
                ("a", "2016-09-24-15-0", file_number * 0.5, file_number)
            ]
    finally:
        query.stop()
