"""Synthetic test data for a small airport, with passenger counts that follow a known formula for models to learn."""

import math
import random
from datetime import datetime, timedelta

from tests.awkward_tables import BAD_CHECK_TIMES, BAD_FLIGHT_TIMES, BAD_TIMESTAMPS

GATE_BY_AREA = {"K1": "G1", "B2": "G2", "北廊": "G3"}


def make_synthetic_tables():
    """Generate tables where counts are an access point baseline times daily seasonality, doubled 30 minutes before a departure."""
    rng = random.Random(11)
    baselines = {
        f'{area}-{i}, "seats"': rng.uniform(30, 900)
        for area in GATE_BY_AREA
        for i in range(7)
    }
    readings, flights, checks = [], [], []
    for day in (10, 15, 16, 17, 22, 23, 24, 25):
        for step in range(30):
            reading_time = datetime(2016, 9, day, 10) + timedelta(minutes=10 * step)
            boarding_areas = [area for area in GATE_BY_AREA if rng.random() < 0.3]
            for area in boarding_areas:
                departure_time = reading_time + timedelta(minutes=30, hours=-8)
                flights.append(
                    (
                        f"{area}{step}",
                        f"{departure_time:%Y/%m/%d %H:%M:%S}",
                        None,
                        GATE_BY_AREA[area],
                    )
                )
                check_time = reading_time - timedelta(minutes=rng.randrange(10, 120))
                checks.append((f"P{len(checks)}", str(check_time), f"{area}{step}"))
            for tag, baseline in baselines.items():
                count = (
                    baseline
                    * (1.5 + math.sin(step / 5))
                    * (2 if tag[:2] in boarding_areas else 1)
                )
                readings.append(
                    (
                        tag,
                        round(count * rng.uniform(0.9, 1.1)),
                        f"{reading_time:%Y-%m-%d-%H-%M-%S}",
                    )
                )

    edge_case_readings = [
        *readings[::97],
        *(("K1-never timed", 9, timestamp) for timestamp in BAD_TIMESTAMPS),
        (None, 5, "2016-09-24-12-00"),
        ("", 5, "2016-09-24-12-00"),
        ("?", None, "2000-01-01-12-00"),
        ("LH-no label", -25, "2016-09-24-12-00"),
        ("K1-held out only", 4, "2016-09-25-13-00"),
    ]
    return {
        "wifi_readings": readings + edge_case_readings,
        "flights": flights + [(None, time, time, "G1,G2") for time in BAD_FLIGHT_TIMES],
        "security_checks": checks + [(None, time, "STAFF") for time in BAD_CHECK_TIMES],
        "gates": [
            *((gate, area) for area, gate in GATE_BY_AREA.items()),
            ("G4", "K1"),
            ("G5", None),
            (None, "B2"),
        ],
    }
