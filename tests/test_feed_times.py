"""Feeds with custom timestamp formats and offsets give the same results when ``FeedTimes`` is configured to match."""

import pytest

from footfall import Feeds, FeedTimes
from footfall.catalog import JOBS
from tests.helpers import assert_same_rows, collect_rows, write_tables

CUSTOM_FEED_TIMES = FeedTimes(
    check_formats=["yyyy-MM-ddTHH:mm:ss"], flight_shift_hours=0
)


def write_airport_tables(output_dir, departure_time, check_time):
    return write_tables(
        output_dir,
        wifi_readings=[
            ("K1-a", 5 * slot_index, f"2016-09-24-12-{slot_index}0")
            for slot_index in range(6)
        ],
        gates=[("G1", "K1")],
        flights=[
            ("F1", departure_time, departure_time, "G1"),
            ("F2", "cancelled", None, "G1"),
        ],
        security_checks=[
            ("P1", check_time, "F1"),
            ("P2", None, "F1"),
            ("P3", "--", "F1"),
        ],
    )


@pytest.fixture(scope="module")
def usual(tmp_path_factory):
    return write_airport_tables(
        tmp_path_factory.mktemp("usual"), "2016/9/24 4:50:00", "2016-09-24 12:15"
    )


@pytest.fixture(scope="module")
def other(tmp_path_factory):
    return write_airport_tables(
        tmp_path_factory.mktemp("other"), "2016/9/24 12:50:00", "2016-09-24T12:15:00"
    )


@pytest.mark.parametrize(
    "name",
    [
        "flights_with_area",
        "flight_lead_counts_actual",
        "checks_with_area",
        "number_checks_within_group",
        "check_match_audit",
        "checks_next_departure",
        "approx_distinct_passengers",
        "area_slot_activity",
        "input_quality_report",
        "build_features",
        "stream_flight_lead_counts",
        "stream_slots_with_security_rate",
    ],
)
def test_jobs_respect_custom_feed_times(spark, usual, other, name):
    assert_same_rows(
        JOBS[name](spark, Feeds(other, CUSTOM_FEED_TIMES)),
        collect_rows(JOBS[name](spark, usual)),
    )


def test_stream_restart_rejects_changed_feed_times(spark, usual, tmp_path):
    JOBS["stream_security_rate"](spark, usual, output=tmp_path)
    with pytest.raises(ValueError, match="other settings for times"):
        JOBS["stream_security_rate"](
            spark, Feeds(usual, CUSTOM_FEED_TIMES), output=tmp_path
        )
