"""End-to-end tests on a small airport dataset with hand-calculated expected results."""

from datetime import datetime

import pytest

from footfall import DaySelection, Horizon
from footfall.catalog import JOBS
from tests.helpers import assert_same_rows, collect_rows

HORIZON = Horizon.parse("20160925150000", "20160925151959")
FIRST = "2016-09-25-15-0"
SECOND = "2016-09-25-15-1"

# Synthetic test data with the same headers as the airport's exports.
FILES = {
    "wifi_readings": """WIFIAPTag,passengerCount,timeStamp
EA-a,10,2016-09-22-15-00-01
EA-a,20,2016-09-22-15-09-59
EA-a,7,2016-09-22-15-10-00
EA-a,10,2016-09-23-15-05-00
EA-a,91,2016-09-24-15-05-00
TC-c,5,2016-09-24-09-00-00
WE-b,1,2016-09-21-15-00-00
WE-b,1,2016-09-22-15-00-00
WE-b,1,2016-09-23-15-00-00
WE-b,2,2016-09-24-15-00-00
""",
    "gates": "BGATE_ID,BGATE_AREA\nG1,EA\nG2,EA\nG3,WE\n",
    "flights": """flight_ID,scheduled_flt_time,actual_flt_time,BGATE_ID
XY1,2016/09/24 08:05:00,2016/09/24 08:20:00,G1
XY2,2016/9/24 7:35:00,,G2
XY3,2016/09/24 07:15:00,2016/09/24 07:15:00,"G1,G3"
XY4,2016/09/23 16:30:00,2016/09/23 16:40:00,G3
""",
    "security_checks": """passenger_ID,security_time,flight_ID
pax1,2016-09-24 15:01:00,XY1
pax2,2016-09-24 15:09:00,XY1
pax3,2016-09-23 23:10:00,XY4
pax4,2016-09-24 15:02:00,XY9
""",
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("example")
    for table_name, csv_text in FILES.items():
        (input_dir / f"{table_name}.csv").write_text(csv_text)
    return lambda job_name, **settings: JOBS[job_name](spark, input_dir, **settings)


def test_time_of_day_mean_skips_missing_days_and_rounds_half_to_even(run):
    expected = {(4.37, "EA-a", FIRST), (0.7, "EA-a", SECOND), (0.12, "WE-b", FIRST)}
    assert set(collect_rows(run("forecast_tod_mean", horizon=HORIZON))) == expected


def test_time_of_day_median(run):
    expected = {(3.0, "EA-a", FIRST), (0.7, "EA-a", SECOND), (0.1, "WE-b", FIRST)}
    assert set(collect_rows(run("forecast_tod_median", horizon=HORIZON))) == expected


def test_access_point_mean_fills_every_slot(run):
    mean_by_tag = {"EA-a": 27.6, "TC-c": 5.0, "WE-b": 1.2}
    expected = {
        (mean, tag, slot)
        for tag, mean in mean_by_tag.items()
        for slot in (FIRST, SECOND)
    }
    assert set(collect_rows(run("forecast_ap_mean", horizon=HORIZON))) == expected


def test_multi_day_horizon_repeats_daily_profile(run):
    forecast_df = run(
        "forecast_tod_mean", horizon=Horizon.parse("20161231151000", "20170101150000")
    )
    assert set(collect_rows(forecast_df)) == {
        (0.7, "EA-a", "2016-12-31-15-1"),
        (0.5, "TC-c", "2017-01-01-09-0"),
        (4.37, "EA-a", "2017-01-01-15-0"),
        (0.12, "WE-b", "2017-01-01-15-0"),
    }


def test_lead_count_buckets_are_disjoint_and_cross_midnight(run):
    counts = {row[:2]: row[2:] for row in collect_rows(run("flight_lead_counts"))}
    assert counts["EA", "2016-09-24-15-0"] == (1, 0, 0, 1, 0, 0)
    assert counts["WE", "2016-09-23-23-3"] == (1, 0, 0, 0, 0, 0)
    assert [sum(column) for column in zip(*counts.values())] == [3] * 6


def test_actual_lead_counts_include_resolved_gate_changes(run):
    assert_same_rows(
        run("flight_lead_counts_actual", leads=[10]),
        [
            ("EA", "2016-09-24-16-1", 1),
            ("WE", "2016-09-24-15-0", 1),
            ("WE", "2016-09-24-00-3", 1),
        ],
    )


def test_flight_after_midnight_matches_next_departure_join_but_not_same_day_join(run):
    assert collect_rows(run("security_rate")) == [("EA", "2016-09-24-15-0", 0.2)]
    matches = {row[0]: row[3:] for row in collect_rows(run("checks_next_departure"))}
    assert matches["pax3"] == (datetime(2016, 9, 24, 0, 30), 80 * 60, True)
    assert matches["pax4"] == (None, None, None)


def test_security_rate_is_forward_filled_across_access_points(run):
    features_df = run("build_features", horizon=HORIZON, days=DaySelection())
    sorted_df = features_df.orderBy(features_df.is_train.desc(), "ap_tag", "slot")
    assert [row.security_rate for row in sorted_df.collect()] == [None] * 3 + [0.2] * 12


def test_prior_mean_excludes_current_day(run):
    means = {
        row.slot: row.prior_mean
        for row in run("prior_days_mean").collect()
        if row.ap_tag == "EA-a"
    }
    assert [means[f"2016-09-{day}-15-0"] for day in (22, 23, 24)] == [0, 3.0, 2.0]
