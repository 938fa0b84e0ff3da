"""Laps behind other cars in an invented race."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from gridcast.operators.traffic import in_traffic

NOON = datetime(2024, 3, 1, 12, 0, tzinfo=timezone.utc)


def test_only_cars_up_to_two_seconds_ahead_count(spark):
    ends = [("A", 1, 10.0), ("B", 1, 12.0), ("C", 1, 14.5), ("A", 2, 99.999999), ("B", 2, 102.0), ("C", 2, 102.0), ("D", 9, 104.0), ("D", 10, 105.0)]
    laps = [(1, d, n, "R", 90.0, NOON + timedelta(seconds=s)) for d, n, s in ends] + [(2, "E", 1, "R", 90.0, NOON + timedelta(seconds=10))]
    laps = spark.createDataFrame(laps, "race_id BIGINT, driver STRING, lap_number INT, session STRING, lap_s DOUBLE, lap_end TIMESTAMP")
    found = {(r["driver"], r["lap_number"]) for r in in_traffic(laps).where("traffic").collect()}
    # B and C end lap 2 together, just over two seconds after A; D's own lap before is no traffic.
    assert found == {("B", 1), ("B", 2), ("C", 2), ("D", 9)}
    assert in_traffic(laps).count() == len(ends) + 1
