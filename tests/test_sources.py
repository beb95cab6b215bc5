"""Test reading inputs and writing results to files."""

import csv
import gzip
import random
from collections import Counter
from datetime import date, datetime
from itertools import product
from types import SimpleNamespace

import pytest

from footfall.sources import csv_files, csv_records, files
from footfall.sources.csv_files import (
    read_csv,
    read_csv_records,
    read_stage,
    store_stage,
    write_stage,
)
from footfall.sources.inputs import TableLocation, read_table
from footfall.sources.schemas import GATES, READINGS, SCHEMAS, MissingColumnError
from footfall.sources.workspace import (
    CHECKPOINT_SETTING,
    resolve_output_folder,
    scratch_tables,
    get_shared_folder,
)
from tests.helpers import assert_same_rows, read_csv_folder, collect_rows, write_parquet

# Synthetic strings covering every short combination of characters that CSV dialects treat specially.
EDGE_CASE_STRINGS = [
    "".join(chars) for n in range(4) for chars in product('a ,"\\\n\r\x00#🧸', repeat=n)
]


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    rows = [
        (text, i, text)
        for i, text in enumerate([None, "null", "ap_tag", *EDGE_CASE_STRINGS])
    ]
    rows.append((None, None, None))
    path = str(tmp_path / "a folder")
    assert Counter(
        collect_rows(store_stage(spark.createDataFrame(rows, SCHEMAS[READINGS]), path))
    ) == Counter(rows)

    normalized_rows = [
        tuple(None if value == "" else value for value in row) for row in rows
    ]
    assert Counter(collect_rows(read_csv(spark, path, SCHEMAS[READINGS]))) == Counter(
        normalized_rows
    )


def test_csv_round_trip_preserves_types(spark, tmp_path):
    rows = [
        (0.1 + 0.2, 2**62, date(2016, 2, 29), datetime(2016, 3, 13, 2, 30, 59), True)
    ]
    df = spark.createDataFrame(
        rows, "a double, b bigint, c date, d timestamp_ntz, e boolean"
    )
    stored_df = store_stage(df, str(tmp_path / "stage"))
    assert stored_df.dtypes == df.dtypes
    assert collect_rows(stored_df) == rows


def test_read_stage_rejects_schema_mismatch(spark, tmp_path):
    write_stage(
        spark.createDataFrame([("G1", "K1")], SCHEMAS[GATES]), str(tmp_path / "stage")
    )
    with pytest.raises(Exception, match="header"):
        read_stage(
            spark, str(tmp_path / "stage"), "area string, gate_id string"
        ).collect()


def test_read_csv_handles_per_file_headers_and_encodings(spark, tmp_path):
    (tmp_path / "plain.csv").write_text(
        "ap_tag,passenger_count,time_stamp\na,1,t1\nshort\n"
    )
    (tmp_path / "odd [1] 100%.csv").write_bytes(
        b"\xef\xbb\xbftime_stamp,x,x,passenger_count,ap_tag\r\nt2,,,2.0,b\r\n"
    )
    (tmp_path / "export.csv.gz").write_bytes(
        gzip.compress(b"passengerCount,WIFIAPTag,timeStamp\n,c,t3\n")
    )
    (tmp_path / "nothing.csv").write_text("")
    assert_same_rows(
        read_csv(spark, str(tmp_path), SCHEMAS[READINGS]),
        [("a", 1, "t1"), ("short", None, None), ("b", 2, "t2"), ("c", None, "t3")],
    )


def test_missing_column_error_names_column_and_file(spark, tmp_path):
    (tmp_path / "good.csv").write_text("gate_id,area\nG1,K1\n")
    (tmp_path / "bad.csv").write_text("gate_id,zone\nG1,K1\n")
    with pytest.raises(MissingColumnError, match="bad.csv has no column area"):
        read_csv(spark, str(tmp_path), SCHEMAS[GATES])
    with pytest.raises(MissingColumnError, match="no column gate_id, area"):
        read_table(spark, {GATES: spark.range(1)}, GATES)


@pytest.fixture(params=["128m", "1k"], ids=["whole", "split"])
def any_split(request, set_conf):
    set_conf({"spark.sql.files.maxPartitionBytes": request.param})


@pytest.mark.parametrize("area", ['K1, "north"', "K1\nnorth"])
def test_large_file_is_split_even_with_multiline_values(
    spark, tmp_path, set_conf, area
):
    set_conf({"spark.sql.files.maxPartitionBytes": "2k"})
    rows = [(f"G{i}", area) for i in range(1000)]
    with (tmp_path / "all gates.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("gate_id", "area"), *rows])
    gates_df = read_csv(spark, str(tmp_path), SCHEMAS[GATES])
    assert gates_df.rdd.getNumPartitions() > 4
    assert_same_rows(gates_df, rows)


def test_quoted_values_are_preserved_across_split_boundaries(
    spark, tmp_path, any_split
):
    rng = random.Random(4)
    rows = [
        (rng.choice(EDGE_CASE_STRINGS), rng.choice(EDGE_CASE_STRINGS) * 2)
        for _ in range(600)
    ]
    rows.insert(300, ("gate_id", "area"))
    with (tmp_path / "gates.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("gate_id", "area"), *rows])
    expected = Counter(tuple(value or None for value in row) for row in rows)
    assert (
        Counter(collect_rows(read_csv(spark, str(tmp_path), SCHEMAS[GATES])))
        == expected
    )


def test_read_csv_handles_mixed_line_endings_and_skips_only_empty_lines(
    spark, tmp_path, any_split
):
    lines = b'G1,K1\r\nG2,"K2"\r\n\r\nG3,K3\n\n  \nG4,5" wide\n'
    (tmp_path / "gates.csv").write_bytes(b"gate_id,area\r\n" + lines * 60)
    expected = [
        ("G1", "K1"),
        ("G2", "K2"),
        ("G3", "K3"),
        ("  ", None),
        ("G4", '5" wide'),
    ] * 60
    assert_same_rows(read_csv(spark, str(tmp_path), SCHEMAS[GATES]), expected)


def test_malformed_records_are_reported_without_affecting_valid_rows(
    spark, tmp_path, any_split
):
    # Synthetic malformed records, keyed by row index.
    bad = {
        10: '"never closed,1,t',
        400: "a,12.5,t",
        500: "a,1,t,surplus",
        600: '"a"b,1,t',
        900: 'a,1,"open again',
    }
    lines = [bad.get(i, f"a,{i},t") for i in range(1000)]
    lines[700] = '"two\nlines",700,t'
    (tmp_path / "readings.csv").write_text(
        "\n".join(["ap_tag,passenger_count,time_stamp", *lines])
    )

    records = read_csv_records(spark, str(tmp_path), SCHEMAS[READINGS]).collect()
    assert sorted(row.passenger_count for row in records if not row.problem) == sorted(
        set(range(1000)) - set(bad)
    )
    assert {row.raw_record: row.problem for row in records if row.problem} == {
        line: "bad_value" if "12.5" in line else "bad_record" for line in bad.values()
    }
    with pytest.raises(Exception, match="bad_(record|value) in"):
        read_csv(spark, str(tmp_path), SCHEMAS[READINGS]).count()


def test_rows_are_unchanged_when_irregular_files_exceed_listing_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "_MAX_LISTED_FILES", 0)
    (tmp_path / "plain.csv").write_text("gate_id,area\nG1,K1\n")
    (tmp_path / "spanning.csv").write_text('\ngate_id,area\nG2,"K\n\n2"\n')
    assert_same_rows(
        read_csv(spark, str(tmp_path), SCHEMAS[GATES]), [("G1", "K1"), ("G2", "K\n\n2")]
    )


def test_read_csv_rejects_cr_only_line_endings(spark, tmp_path):
    (tmp_path / "gates.csv").write_bytes(b"gate_id,area,note\rG1,K1,x\r")
    with pytest.raises(ValueError, match="LF or CRLF"):
        read_csv(spark, str(tmp_path), SCHEMAS[GATES])


def test_read_table_rejects_fractional_count_in_typed_input(spark):
    def read_with_count(count):
        df = spark.createDataFrame(
            [("a", count, "t")],
            "ap_tag string, passenger_count double, time_stamp string",
        )
        return collect_rows(read_table(spark, {READINGS: df}, READINGS))

    assert read_with_count(12.0) + read_with_count(None) == [
        ("a", 12, "t"),
        ("a", None, "t"),
    ]
    with pytest.raises(Exception, match="passenger_count is 12.5"):
        read_with_count(12.5)


def test_sorted_output_caps_file_count_to_preserve_filename_order(
    spark, tmp_path, monkeypatch, set_conf
):
    monkeypatch.setattr(csv_files, "MAX_SORTED_FILES", 3)
    set_conf(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "7",
        }
    )
    csv_files.store_sorted(
        spark.range(500).repartition(4), ["id"], str(tmp_path / "sorted")
    )
    assert len(list(tmp_path.glob("sorted/*.csv"))) == 3
    assert read_csv_folder(tmp_path)[1] == [(str(i),) for i in range(500)]


def test_read_table_supports_all_source_types(spark, tmp_path):
    rows = [("G1", "K1")]
    df = spark.createDataFrame(rows, SCHEMAS[GATES])
    write_parquet(tmp_path / "gates.parquet", GATES, rows)
    write_stage(df, str(tmp_path / "delivery"))
    df.write.orc(str(tmp_path / "archive"))
    sources = [
        tmp_path / "gates.parquet",
        tmp_path / "delivery",
        TableLocation(str(tmp_path / "archive"), "orc"),
        df,
    ]
    for inputs in [tmp_path, *({GATES: source} for source in sources)]:
        assert collect_rows(read_table(spark, inputs, GATES)) == rows
    with pytest.raises(FileNotFoundError, match=READINGS):
        read_table(spark, tmp_path, READINGS)


def mock_session_without_checkpoint_dir(master, conf):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_must_be_configured_on_cluster():
    assert (
        get_shared_folder(
            mock_session_without_checkpoint_dir(
                "yarn", {CHECKPOINT_SETTING: "hdfs:///work"}
            )
        )
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_session_without_checkpoint_dir("yarn", {}))


def test_default_output_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = resolve_output_folder(spark)
    second_path = resolve_output_folder(spark)
    assert first_path != second_path
    assert first_path.startswith(spark.sparkContext.getCheckpointDir())


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        scratch_df = materialize(spark.range(3))
        assert scratch_df.count() == 3
        paths = scratch_df.inputFiles()
    assert paths and not any(files.exists(spark, path) for path in paths)
