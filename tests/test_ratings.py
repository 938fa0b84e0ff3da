"""Ratings against their defining equation."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from gridcast import jobs
from gridcast.operators.ratings import driver_ratings


def rated(spark, *races: str) -> dict[str, float]:
    """Ratings after invented races, each a string of one-letter drivers in finishing order."""
    rows = [(race, driver, n) for race, order in enumerate(races) for n, driver in enumerate(order, 1)]
    return {r["driver"]: r["rating"] for r in driver_ratings(spark.createDataFrame(rows, "race_id BIGINT, driver STRING, position INT")).collect()}


def test_few_races(spark):
    found = rated(spark, "AB", "C")
    assert found == {"A": pytest.approx(1558.6, abs=0.05), "B": pytest.approx(1441.4, abs=0.05), "C": 1500.0}
    assert rated(spark) == {}


def test_reversed_orders_mirror_the_ratings(spark):
    races = ["ABCD", "ACBE", "EFA", "XY", "XY", "YX"]
    found, mirrored = rated(spark, *races), rated(spark, *[order[::-1] for order in races])
    assert {d: 3000 - r for d, r in mirrored.items()} == {d: pytest.approx(r, abs=0.01) for d, r in found.items()}


def test_every_rating_explains_the_wins(spark, sf01):
    found = {r["driver"]: r for r in jobs.driver_ratings(spark, sf01).collect()}
    races: dict[int, list[str]] = {}
    for r in jobs.race_classification(spark, sf01).orderBy("race_id", "position").collect():
        races.setdefault(r["race_id"], []).append(r["driver"])
    wins, comparisons, expected = Counter(), Counter(), Counter()
    for order in races.values():
        for i, j in permutations(range(len(order)), 2):
            comparisons[order[i]] += 1
            wins[order[i]] += i < j
            expected[order[i]] += 1 / (1 + 10 ** ((found[order[j]]["rating"] - found[order[i]]["rating"]) / 400))
    assert set(found) == {driver for order in races.values() for driver in order}
    for driver, r in found.items():
        assert (r["comparisons"], r["wins"]) == (comparisons[driver], wins[driver])
        assert (r["rating"] - 1500) * np.log(10) / 400 == pytest.approx(wins[driver] - expected[driver], abs=1e-5)
    assert np.mean([r["rating"] for r in found.values()]) == pytest.approx(1500, abs=0.01)
