"""Pit stops in an invented race."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from gridcast.operators.pit_stops import pit_stop_cost, stop_cost_by_event
from gridcast.schemas import LAP_STATUS, RACES

NOON = datetime(2024, 3, 1, 12, 0, tzinfo=timezone.utc)
LAPS = "race_id BIGINT, driver STRING, lap_number INT, session STRING, lap_s DOUBLE, lap_end TIMESTAMP"


def at(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def test_a_stop_costs_time_and_places(spark):
    lap_times = {"A": [90, 91, 115, 92], "B": [91, 91, 91, None], "C": [92, 92, 92, 92]}
    laps = []
    for driver, times in lap_times.items():
        end = 0.0
        for n, seconds in enumerate(times, 1):
            end += seconds or 93
            laps.append((1, driver, n, "R", None if seconds is None else float(seconds), at(end)))
    stop = (1, "A", 3, at(250), at(272.5), None)
    # The repeated row is the same stop, B never left the pits, and C stops on a lap that no record shows.
    status = [stop, stop, (1, "B", 4, at(360), None, None), (1, "C", 9, at(900), at(920), None), (1, "A", 2, None, None, "YELLOW")]
    stops = pit_stop_cost(spark.createDataFrame(laps, LAPS), spark.createDataFrame(status, LAP_STATUS))
    a, b = stops.orderBy("driver").collect()
    assert (a["driver"], a["lap_number"], a["stop"], a["pit_lane_s"], a["places_lost"]) == ("A", 3, 1, 22.5, 2)
    assert a["time_lost_s"] == pytest.approx(115 - (90 + 92) / 2)
    assert (b["driver"], b["pit_lane_s"], b["time_lost_s"], b["places_lost"]) == ("B", None, None, 0)

    race = {"race_id": 1, "series": "Cup", "season": 2024, "round": 1, "session": "R", "event_name": " Hill  ", "start_time": NOON}
    (event,) = stop_cost_by_event(stops, spark.createDataFrame([race], RACES)).collect()
    assert (event["event"], event["stops"], event["mean_time_lost_s"], event["mean_places_lost"]) == ("hill", 2, 24.0, 1.0)
