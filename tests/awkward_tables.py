"""Small input tables consisting mostly of edge cases. All values, including the malformed ones, are synthetic."""

import random

TAGS = [
    "K1-a",
    "K1-b",
    "k1-a",
    " K1-a",
    "K1-a ",
    "B2-c",
    "LH-hall",
    "?",
    "北廊-1",
    "🧸x-2",
    "～-wide",
    "K1-café",
    "K1-café",
    'B2-d (rack A\\7, "quiet", two\nlines)',
    "#3",
    "",
    None,
]
DATES = [
    "2000-01-01",
    "2016-02-29",
    "2016-03-01",
    "2016-03-13",
    "2016-08-11",
    "2016-09-10",
    "2016-09-11",
    "2016-09-12",
    "2016-09-14",
    "2016-09-23",
    "2016-09-24",
    "2016-09-25",
    "2016-09-25",
    "2016-09-26",
]
READING_TIMES = [
    "00-00",
    "02-30",
    "11-59",
    "12-00",
    "12-09",
    "14-59",
    "15-00",
    "15-10",
    "17-59",
    "18-00",
    "23-50",
]
TIMESTAMP_SUFFIXES = ["", "-00", "-59", "-07.500", " and words"]
BAD_TIMESTAMPS = [
    None,
    "",
    "no clock",
    "2016-09-25-15",
    "2016-09-25-15-0",
    "2016-09-25-15-0x",
    "2016-09-25-12-0٣",
    "2016-09-31-15-00",
    "2015-02-29-15-00",
    "2016-09-25-24-00",
    "2016-09-25-12-60",
    " 2016-09-25-15-00",
    "2016/09/25 15:00:00",
    "2016-9-25-15-00-00",
    "0000-01-01-15-00",
    "２016-09-25-15-00",
]
COUNTS = [None, -1, -25, 0, 0, 1, 1, 2, 5, 12, 37, 511]

FLIGHT_IDS = ["F1", "F2", "F3", "f1", " F1", "", None]
GATE_LISTS = [
    "G1",
    "G1",
    "G2",
    "G3",
    "G4",
    "G5",
    "g1",
    "G9",
    "G1,G3",
    "G9,G2,G3",
    "G1, G3",
    "G2,",
    ",",
    "",
    None,
]
FLIGHT_DATES = ["2016/3/12", "2016/09/23", "2016/9/24", "2016/9/25"]
FLIGHT_TIMES = [
    "4:05:00",
    "04:30:00",
    "5:0:0",
    "7:15:30",
    "15:59:59",
    "16:00:00",
    "16:20:00",
    "18:40:00",
]
BAD_FLIGHT_TIMES = [
    None,
    "",
    "cancelled",
    "2016/9/31 4:00:00",
    "2016/9/24 4:05",
    "2016/9/24 24:00:00",
    " 2016/9/24 4:5:0",
]

PASSENGERS = ["P1", "P2", "P3", "p1", "UNREAD", 'gar"bled,\\\x00\r\n', "", None]
CHECK_DATES = [
    "2016-03-13",
    "2016-09-23",
    "2016-9-24",
    "2016/09/24",
    "2016/9/25",
    "2016-09-25",
    "2016-09-28",
]
CHECK_TIMES = [
    "0:00",
    "2:30:00",
    "12:05",
    "12:05:00",
    "12:5:1",
    "14:59:59",
    "15:15:30",
    "23:59:59",
]
BAD_CHECK_TIMES = [
    None,
    "",
    "--",
    "2016-09-24",
    "12:05:00",
    "2016-09/24 12:05",
    "2016-09-24 12:05:60",
    "2016-09-24 1:05\n",
]

GATES = [
    ("G1", "K1"),
    ("G1", "K1"),
    ("G2", "K1"),
    ("G3", "B2"),
    ("G3", "北廊"),
    ("G4", None),
    ("G5", "ZR"),
    ("", "k1"),
    (None, "K1"),
    (None, "XQ"),
    (None, None),
    ("G6 ", "B2 "),
    ("G7", ""),
]
RUNS = [
    (1, "tod_mean", "20160925150000", "20160925175959"),
    (2, "tod_mean", "20160925150000", "20160925175959"),
    (3, "tod_median", "20160925150500", "20160925152200"),
    (4, "ap_mean", "20160925170000", "20160925170000"),
    (5, "tod_median", "20161231233000", "20170102001000"),
    (6, "tod_mean", "20160313013000", "20160313033000"),
    (7, "tod_mean", "20160925180000", "20160925150000"),
    (8, "ap_mean", "20160931150000", "20160931175959"),
    (9, "ap_mean", "20160925150000", "2016092517"),
    (10, "TOD_MEAN", "20160926120000", "20160926121000"),
    (11, None, "20160926120000", "20160926120000"),
    (-12, "tod_mean", None, None),
]


def make_edge_case_tables():
    """Return the rows of each input table, keyed by table name."""
    choice = random.Random(7).choice

    def generate_reading(dates, tags=TAGS):
        return (
            choice(tags),
            choice(COUNTS),
            f"{choice(dates)}-{choice(READING_TIMES)}{choice(TIMESTAMP_SUFFIXES)}",
        )

    def generate_flight_time():
        return choice(
            [f"{choice(FLIGHT_DATES)} {choice(FLIGHT_TIMES)}"] * 5
            + [choice(BAD_FLIGHT_TIMES)]
        )

    def generate_check_time():
        return choice(
            [f"{choice(CHECK_DATES)} {choice(CHECK_TIMES)}"] * 9
            + [choice(BAD_CHECK_TIMES)]
        )

    bad_timestamp_rows = [
        (tag, 9, ts) for ts in BAD_TIMESTAMPS for tag in ("K1-a", "N0-never timed")
    ]
    special_cases = [
        ("B2-no counts", None, "2016-09-24-15-00"),
        ("B2-no counts", None, "2016-09-25-12-00"),
        ("B2-first day only", 4, "2016-09-10-15-00"),
        ("B2-held out only", 4, "2016-09-25-13-00"),
        ("Q7-never held out", 6, "2016-09-24-15-00"),
        ("B2-huge", 3_000_000_000, "2016-09-12-09-00"),
        *(("K1-full", -1, f"2016-09-12-08-0{minute}") for minute in range(10)),
        *[("K1-full", 3, "2016-09-12-08-10-00")] * 11,
    ]
    readings = (
        [generate_reading(DATES) for _ in range(1500)]
        + bad_timestamp_rows
        + special_cases
    )
    resent_readings = [
        (tag, choice(COUNTS), ts)
        for tag, _, ts in readings[:400]
        if ts.startswith("2016-09-2")
    ]
    updates = [
        generate_reading(["2016-09-24", "2016-09-25", "2016-09-27"], [*TAGS, "Z9-new"])
        for _ in range(200)
    ]
    flights = [
        (
            choice(FLIGHT_IDS),
            generate_flight_time(),
            generate_flight_time(),
            choice(GATE_LISTS),
        )
        for _ in range(90)
    ]
    checks = [
        (choice(PASSENGERS), generate_check_time(), choice([*FLIGHT_IDS, "STAFF"]))
        for _ in range(400)
    ]
    return {
        "wifi_readings": readings + readings[:40],
        "wifi_updates": updates + updates[:5] + resent_readings + bad_timestamp_rows,
        "flights": flights + flights[:5],
        "security_checks": checks + checks[:20],
        "gates": GATES,
        "forecast_runs": RUNS,
    }
