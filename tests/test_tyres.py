"""Tyre wear against planted slopes and a fit of the single laps."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from gridcast import jobs
from gridcast.operators.tyres import tyre_degradation
from gridcast.schemas import LAP_STATUS

NOON = datetime(2024, 3, 1, 12, 0, tzinfo=timezone.utc)
LAPS = "race_id BIGINT, driver STRING, lap_number INT, session STRING, lap_s DOUBLE, compound STRING"
WEAR = {"SOFT": 0.08, "HARD": 0.02}


def made_up_race(race: int, changes: dict[str, int], slower: float = 0.0) -> list[tuple]:
    """An invented race of 30 laps in which each driver changes from soft to hard tyres after some lap."""
    rows = []
    for place, (driver, change) in enumerate(changes.items()):
        for n in range(1, 31):
            tyre, age = ("SOFT", n) if n <= change else ("HARD", n - change)
            seconds = 90 + place + (slower if place == 0 else 0) + (1.5 if tyre == "HARD" else 0) - 0.03 * n + WEAR[tyre] * age
            rows.append((race, driver, n, "R", round(seconds + (99 if n == 1 else 0), 3), tyre))
    return rows


@pytest.mark.parametrize("block_laps", [1, 7, 1000])
def test_planted_slopes_are_recovered(spark, block_laps):
    rows = [*made_up_race(1, {"A": 10, "B": 17, "C": 22}), *made_up_race(2, {"A": 10, "B": 17, "C": 22}, slower=4.0), *made_up_race(3, {"A": 30, "B": 30})]
    status = [(r, d, n, NOON, None, None) for r in (1, 2) for d, n in (("A", 10), ("B", 17), ("C", 22))]
    laps = spark.createDataFrame([r for r in rows if r[:3] != (1, "B", 5)], LAPS)
    found = {(r["race_id"], r["compound"]): r for r in tyre_degradation(laps, spark.createDataFrame(status, LAP_STATUS), block_laps).collect()}
    assert sorted(found) == [(1, "HARD"), (1, "SOFT"), (2, "HARD"), (2, "SOFT"), (3, "SOFT")]
    for tyre, wear in WEAR.items():
        # Another level of one driver changes nothing.
        assert found[2, tyre]["wear_s"] == pytest.approx(wear, abs=1e-9)
        assert found[2, tyre]["fuel_s"] == pytest.approx(-0.03, abs=1e-9)
        # A missing lap makes the later ones of its stint count as younger.
        assert found[1, tyre]["wear_s"] == pytest.approx(wear, abs=0.02)
    # Nobody changes tyres in race 3, so age and fuel can't be told apart.
    assert found[3, "SOFT"]["laps"] == 58
    assert found[3, "SOFT"]["wear_s"] is None and found[3, "SOFT"]["fuel_s"] is None


def test_sums_give_the_fit_of_single_laps(spark, sf01):
    found = {(r["race_id"], r["compound"]): r for r in jobs.tyre_degradation(spark, sf01).collect()}
    status = defaultdict(lambda: (False, False))
    for r in spark.read.parquet(f"{sf01}/lap_status.parquet").collect():
        key = (r["race_id"], r["driver"], r["lap_number"])
        marked = any(r[c] is not None for c in ("pit_in", "pit_out", "track_status"))
        status[key] = (status[key][0] or r["pit_in"] is not None, status[key][1] or marked)
    stops = defaultdict(list)
    for (race, driver, n), (pitted, _) in status.items():
        if pitted:
            stops[race, driver].append(n)
    by_race = defaultdict(list)
    age, last = 0, None
    for r in jobs._current(spark, sf01).where("session = 'R'").orderBy("race_id", "driver", "lap_number").collect():
        race, driver, n = r["race_id"], r["driver"], r["lap_number"]
        stint = (race, driver, r["compound"] or "UNKNOWN", sum(s < n for s in stops[race, driver]))
        age, last = (age + 1 if stint == last else 1), stint
        if n > 1 and r["lap_s"] is not None and not status[race, driver, n][1]:
            by_race[race].append((driver, stint[2], n, age, r["lap_s"]))
    assert {race for race, _ in found} == set(by_race)
    for race, rows in by_race.items():
        drivers, compounds = (sorted({row[k] for row in rows}) for k in (0, 1))
        x = np.zeros((len(rows), len(drivers) + 2 * len(compounds) + 1))
        for i, (driver, compound, n, age, _) in enumerate(rows):
            x[i, drivers.index(driver)] = x[i, len(drivers) + compounds.index(compound)] = 1
            x[i, len(drivers) + len(compounds)] = n / 100
            x[i, len(drivers) + len(compounds) + 1 + compounds.index(compound)] = age / 100
        fit = np.linalg.lstsq(x, np.array([row[4] for row in rows]), rcond=None)[0] / 100
        for k, compound in enumerate(compounds):
            r = found[race, compound]
            assert r["laps"] == sum(row[1] == compound for row in rows)
            if r["wear_s"] is not None:
                assert r["wear_s"] == pytest.approx(fit[len(drivers) + len(compounds) + 1 + k], abs=1e-6)
            if r["fuel_s"] is not None:
                assert r["fuel_s"] == pytest.approx(fit[len(drivers) + len(compounds)], abs=1e-6)
    assert sum(r["wear_s"] is not None for r in found.values()) > len(found) / 2
