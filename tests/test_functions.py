"""Test column expressions against pure Python reference implementations."""

import math
import re
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from footfall.functions import numbers, places, slots, times
from tests.helpers import collect_rows


def evaluate(spark, values, schema, *columns):
    return collect_rows(
        spark.createDataFrame(values, schema).select(
            *(c.alias(f"c{i}") for i, c in enumerate(columns))
        )
    )


def generate_corrupted_strings(text):
    """Yield synthetic variants of ``text`` with a truncation, deletion, substitution or insertion at each position."""
    for index in range(len(text) + 1):
        yield text[:index]
        for char in ["", *"012369 -/:.+TZ\n٣é"]:
            yield text[:index] + char + text[index + 1 :]
            yield text[:index] + char + text[index:]


def parse_expected_timestamp(pattern, text):
    match = re.fullmatch(pattern, text, re.ASCII | re.DOTALL)
    try:
        return match and datetime(
            *(int(field) for field in match.groups() if field and field.isdigit())
        )
    except ValueError:
        return None


def test_reading_time_parsing_requires_exact_format(spark):
    texts = [
        text
        for seed in ("2016-02-29-23-59-30", "1000-10-31-02-00")
        for text in generate_corrupted_strings(seed)
    ]
    expected = [
        parse_expected_timestamp(r"(\d{4})-(\d\d)-(\d\d)-(\d\d)-(\d\d).*", text)
        for text in texts
    ]
    actual = evaluate(
        spark,
        texts,
        "string",
        times.parse_reading_time("value"),
        times.is_reading_time("value"),
    )
    assert actual == [(ts, ts is not None) for ts in expected]


def test_check_time_parsing_requires_supported_format(spark):
    texts = [
        text
        for seed in ("2016-03-13 02:30:59", "2016/2/29 2:5")
        for text in generate_corrupted_strings(seed)
    ]
    expected = [
        parse_expected_timestamp(
            r"(\d{4})([-/])(\d\d?)\2(\d\d?) (\d\d?):(\d\d?)(?::(\d\d?))?", text
        )
        for text in texts
    ]
    assert evaluate(
        spark, texts, "string", times.parse_time("value", times.CHECK_TIME_FORMATS)
    ) == list(zip(expected))


def test_flight_times_use_fixed_offset_across_dst(spark):
    texts = list(generate_corrupted_strings("2016/3/12 18:30:00"))
    parsed = [
        parse_expected_timestamp(
            r"(\d{4})/(\d\d?)/(\d\d?) (\d\d?):(\d\d?):(\d\d?)", text
        )
        for text in texts
    ]
    expected = [(ts and ts + timedelta(hours=8),) for ts in parsed]
    assert (
        evaluate(spark, texts, "string", times.parse_flight_time("value")) == expected
    )


def test_parse_time_uses_first_format_that_yields_valid_timestamp(spark):
    parsed = times.parse_time("value", ["d.M.yyyy H", "M.d.yyyy H", "yyyyMMdd"])
    texts = ["2.3.2016 7", "2.30.2016 7", "3.30.2016 7", "20160330", "2x3.2016 7"]
    assert evaluate(spark, texts, "string", parsed) == [
        (datetime(2016, 3, 2, 7),),
        (None,),
        (datetime(2016, 3, 30, 7),),
        (datetime(2016, 3, 30),),
        (None,),
    ]


@pytest.mark.parametrize("formats", [[], "yyyy-M-d", ["H:m"], ["yyyy-MMM-d"]])
def test_parse_time_rejects_invalid_formats(spark, formats):
    with pytest.raises(ValueError, match="format"):
        times.parse_time("value", formats)


def test_slot_labels_round_trip_on_dst_and_boundary_dates(spark):
    days = ["2016-03-13", "2016-11-06", "1969-12-31", "0001-01-01", "9999-12-31"]
    labels = [
        f"{day}-{hour:02}-{slot_index}"
        for day in days
        for hour in range(24)
        for slot_index in range(6)
    ]
    last_minute = slots.slot_start("value") + lit(timedelta(minutes=9))
    assert evaluate(spark, labels, "string", slots.slot_label(last_minute)) == list(
        zip(labels)
    )


def test_extracts_slot_components(spark):
    extractors = [
        slots.time_of_day,
        slots.date_hour,
        slots.day_of_month,
        slots.hour_of_day,
        slots.slot_number,
    ]
    actual = evaluate(
        spark,
        ["2016-09-25-15-1"],
        "string",
        *(extract("value") for extract in extractors),
    )
    assert actual == [("15-1", "2016-09-25-15", 25, 15, 25151)]


def test_round_half_even_is_exact(spark):
    pairs = [(total, n) for total in range(-130, 131) for n in (1, 3, 8, 40, 200, 1000)]
    pairs += [(1015, 1000), (9 * 10**15 + 1, 8 * 10**15)]
    actual = evaluate(
        spark,
        pairs + [(1, 0), (None, 1)],
        "a bigint, b bigint",
        numbers.round_half_even("a", "b", 2),
    )
    assert actual == [(float(round(Fraction(*pair), 2)),) for pair in pairs] + [
        (None,),
        (None,),
    ]


def test_counts_are_scaled_and_truncated_toward_zero(spark):
    predictions = [math.log1p(2.9), math.log1p(-0.9), 50.0]
    actual = evaluate(
        spark,
        predictions,
        "double",
        numbers.to_count("value"),
        numbers.to_count("value", 1.5),
    )
    assert actual == [(2, 4), (0, -1), (None, None)]


def test_resolve_gate_strategies(spark):
    gate_cols = [
        places.resolve_gate("value", strategy) for strategy in ("second", "last")
    ]
    actual = evaluate(spark, ["A", "A,B", "A, B,C", "A,", None], "string", *gate_cols)
    assert actual == [("A", "A"), ("B", "B"), (" B", "C"), ("", ""), (None, None)]
    with pytest.raises(ValueError, match="unknown gate pick"):
        places.resolve_gate("value", "first")
