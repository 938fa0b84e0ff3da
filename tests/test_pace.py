"""Phases of pace against every possible cut."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from statistics import fmean, median
from time import process_time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast import jobs
from gridcast.operators.pace import cut_into_phases


def cost(seconds, starts) -> float:
    parts = [seconds[a:b] for a, b in zip(starts, [*starts[1:], len(seconds)])]
    return sum(5 + sum((s - fmean(part)) ** 2 for s in part) for part in parts)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 12), min_size=1, max_size=10))
def test_no_other_cut_costs_less(steps):
    seconds = [90 + step / 2 for step in steps]
    cuts = ([0, *cut] for k in range(len(seconds)) for cut in combinations(range(1, len(seconds)), k))
    assert cost(seconds, cut_into_phases(np.array(seconds))) == pytest.approx(min(cost(seconds, cut) for cut in cuts))


def test_only_lasting_changes_count():
    assert cut_into_phases(np.array([90.0] * 10 + [92.0] * 10)) == [0, 10]
    assert cut_into_phases(np.array([90.0] * 10 + [90.5] * 10)) == [0]
    assert cut_into_phases(np.array([90.0] * 9 + [92.0] + [90.0] * 9)) == [0]


def test_long_steady_races_take_time_in_proportion_to_their_laps():
    seconds = np.random.default_rng(1).normal(90, 0.4, 60_000).round(3)
    began = process_time()
    assert cut_into_phases(seconds) == [0]
    assert process_time() - began < 8


def test_phases_hold_the_steady_laps_of_each_driver(spark, sf001):
    marked = {
        (r["race_id"], r["driver"], r["lap_number"])
        for r in spark.read.parquet(f"{sf001}/lap_status.parquet").collect()
        if any(r[c] is not None for c in ("pit_in", "pit_out", "track_status"))
    }
    times = defaultdict(dict)
    for r in jobs.drop_untimed_laps(spark, sf001).collect():
        if r["lap_number"] > 1 and (r["race_id"], r["driver"], r["lap_number"]) not in marked:
            times[r["race_id"], r["driver"]][r["lap_number"]] = round(r["lap_s"] * 1000)
    phases = defaultdict(list)
    for r in jobs.pace_changes(spark, sf001).orderBy("race_id", "driver", "phase").collect():
        phases[r["race_id"], r["driver"]].append(r)
    races = {r["race_id"] for r in spark.read.parquet(f"{sf001}/races.parquet").where("session = 'R'").collect()}
    assert set(phases) == {key for key in times if key[0] in races}
    for key, found in phases.items():
        slowest = 1.07 * median(times[key].values())
        steady = {n: ms for n, ms in times[key].items() if ms <= slowest}
        assert [r["phase"] for r in found] == list(range(1, len(found) + 1))
        assert sum(r["laps"] for r in found) == len(steady)
        for r in found:
            own = [ms for n, ms in steady.items() if r["first_lap"] <= n <= r["last_lap"]]
            assert len(own) == r["laps"] and r["mean_lap_s"] == pytest.approx(fmean(own) / 1000)
