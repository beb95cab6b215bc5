"""Test the per-row cost of parsing text input."""

import re
from datetime import datetime

from footfall.defaults import HOLDOUT_HORIZON, TRAINING_DAYS
from footfall.functions.times import parse_time
from footfall.operators.readings import get_training_slots
from footfall.sources.inputs import read_table
from footfall.sources.schemas import READINGS
from tests.helpers import physical_plan, collect_rows

# The JVM never JIT-compiles methods above this bytecode size, however often they run.
MAX_JIT_METHOD_BYTES = 8_000


def test_csv_aggregation_codegen_stays_under_jit_limit(
    spark, tmp_path, set_conf, capsys
):
    (tmp_path / "wifi_readings.csv").write_text(
        "WIFIAPTag,passengerCount,timeStamp\na,3,2016-09-24-15-01\n"
    )
    set_conf({"spark.sql.adaptive.enabled": "false"})
    slots_df = get_training_slots(
        read_table(spark, tmp_path, READINGS), HOLDOUT_HORIZON, TRAINING_DAYS
    )
    slots_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_JIT_METHOD_BYTES
    )
    assert collect_rows(slots_df) == [("a", "2016-09-24-15-0", 3)]


def test_fixed_width_timestamps_are_parsed_without_regexp_replace(spark):
    expected = {
        "25.09.2016 13:04:09": datetime(2016, 9, 25, 13, 4, 9),
        "20160925": datetime(2016, 9, 25),
        "31.09.2016 13:04:09": None,
        "5.09.2016 13:04:09": None,
        None: None,
    }
    raw_df = spark.createDataFrame([(text,) for text in expected], "text string")
    parsed_df = raw_df.select(
        "text", parse_time("text", ["dd.MM.yyyy HH:mm:ss", "yyyyMMdd"]).alias("time")
    )
    assert "regexp_replace" not in physical_plan(parsed_df)
    assert dict(collect_rows(parsed_df)) == expected
