import pytest

from footfall import cli
from footfall.catalog import JOBS
from tests.helpers import read_csv_folder, collect_rows


@pytest.fixture
def readings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)
    path = tmp_path / "wifi_readings.csv"
    path.write_text(
        "ap_tag,passenger_count,time_stamp\na,10,2024-05-01-08-00\na,30,2024-05-02-08-05\n"
    )
    return path


def test_forecast_reads_and_writes_csv(readings, tmp_path, capsys):
    horizon_args = ["--horizon", "20240503080000", "20240503085959"]
    cli.main(
        [
            "forecast_tod_mean",
            "--input",
            str(tmp_path),
            "--output",
            str(tmp_path),
            *horizon_args,
        ]
    )
    assert read_csv_folder(tmp_path / "forecast")[1] == [
        ("2.0", "a", "2024-05-03-08-0")
    ]
    assert "2024-05-03-08-0" in capsys.readouterr().out


def test_table_drop_dates_and_save_options(spark, readings, tmp_path):
    options = [
        "--drop-dates",
        "2024-05-01",
        "--share",
        "1",
        "--save",
        str(tmp_path / "result"),
    ]
    cli.main(["validation_split", "--table", "wifi_readings", str(readings), *options])
    assert collect_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        ("a", "2024-05-02-08-0", 3.0, True)
    ]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["forecast_tod_mean", "--horizon", "20240503090000", "20240503080000"],
            "before it starts",
        ),
        (["forecast_with_model", "--model", "crystal_ball"], "invalid choice"),
        (["forecast_with_rule", "--rule", "weekly_max"], "unknown rule"),
        (["ap_catalog"], "needs the table gates"),
    ],
)
def test_usage_errors_are_reported_without_traceback(
    readings, tmp_path, capsys, arguments, message
):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*arguments, "--input", str(tmp_path)])
    assert exc_info.value.code == 2
    assert message in capsys.readouterr().err


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)
