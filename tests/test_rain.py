"""Drivers in an invented series of wet and dry races."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest

from gridcast.operators.rain import slots_by_period, wet_factors
from gridcast.schemas import FORECASTS, RACES

NOON = datetime(2024, 3, 1, 12, 0, tzinfo=timezone.utc)
LAPS = "race_id BIGINT, driver STRING, lap_number INT, session STRING, lap_s DOUBLE, sector1_s DOUBLE, sector2_s DOUBLE, sector3_s DOUBLE, lap_end TIMESTAMP"


def test_earlier_laps_in_rain_are_set_against_dry_ones(spark):
    # Race 1 begins dry; the rain comes at three o'clock, and nothing is known from six on.
    slots = [("12:00", 0.1), ("15:00", 0.75), ("15:00", 0.0)]
    body = {"list": [{"dt_txt": f"2024-03-01 {time}:00", "pop": rain, "main": {"temp": 15.0}} for time, rain in slots]}
    hours = {0: (100.0, 100.0), 2.999: (100.0, 100.0), 3: (98.0, 102.0), 5.999: (98.0, 102.0), 6: (50.0, 150.0)}
    laps = [
        (1, driver, n, "R", seconds, 30.0, 30.0, 30.0, NOON + timedelta(hours=hour))
        for n, (hour, times) in enumerate(hours.items(), 1)
        for driver, seconds in zip("AB", times)
    ]
    races = [
        {"race_id": race, "series": str(race), "season": 2024, "round": 1, "session": "R", "event_name": "x", "start_time": NOON + timedelta(days=days)}
        for race, days in ((1, 0), (2, 0), (3, 1))
    ]
    entrants = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (3, "B"), (3, "C"), (4, "A")], "race_id BIGINT, driver STRING")
    found = wet_factors(
        entrants,
        spark.createDataFrame(laps, LAPS),
        spark.createDataFrame(races, RACES),
        spark.createDataFrame([(1, NOON, json.dumps(body))], FORECASTS),
    )
    found = {(r["race_id"], r["driver"]): (r["wet_laps"], r["dry_laps"], r["wet_factor"]) for r in found.collect()}
    nothing = (0, 0, None)
    # Race 2 starts together with race 1 and sees none of it; race 4 is unknown.
    assert found.pop((3, "A")) == (2, 2, pytest.approx(0.98))
    assert found.pop((3, "B")) == (2, 2, pytest.approx(1.02))
    assert found == {(1, "A"): nothing, (2, "A"): nothing, (3, "C"): nothing}


def test_a_lap_meets_only_the_slots_around_its_time(spark):
    times = [NOON + timedelta(hours=3 * n) for n in range(40)]
    body = {"list": [{"dt_txt": f"{time:%Y-%m-%d %H:%M:%S}", "pop": 0.5, "main": {"temp": 15.0}} for time in times]}
    found = slots_by_period(spark.createDataFrame([(1, NOON, json.dumps(body))], FORECASTS)).collect()
    assert len(found) == 41 and max(len(r["slots"]) for r in found) == 2
