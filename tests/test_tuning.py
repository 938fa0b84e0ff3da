"""The grid search against plain refits, and its folds."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from gridcast.operators import boosting
from gridcast.operators.split import deal_into_folds
from gridcast.plans.recipes import RECIPES

PLANS = "plan_id BIGINT, random_state INT, n_trees INT, learning_rate DOUBLE, max_depth INT"


@pytest.fixture(scope="module")
def plans(spark):
    rows = [(1, 42, 10, 0.1, None), (2, 7, 25, 0.1, 3), (3, 7, 5, 0.5, 2), (4, 7, 5, 0.5, 2)]
    return spark.createDataFrame(rows, PLANS)


def made_up_features(spark, recipe):
    """Features of invented entrants; plan 4 has too few, and one entrant has no label."""
    rng = np.random.default_rng(5)
    rows = []
    for plan, n in ((1, 12), (2, 5), (3, 23), (4, 4)):
        for i in range(n):
            x = [float(v) for v in rng.integers(0, 4, len(recipe.features))]
            rows.append((plan, f"D{i:02}", i, *x, 80.0 + x[0] + float(rng.normal())))
    rows.append((2, "NEW", 99, *[0.0] * len(recipe.features), None))
    columns = ["plan_id BIGINT, driver STRING, lap_number INT", *[f"{f} DOUBLE" for f in recipe.features], "label DOUBLE"]
    return spark.createDataFrame(rows, ", ".join(columns))


def test_folds_differ_by_one_row_at_most(spark, plans):
    rows = made_up_features(spark, RECIPES["china"])
    dealt = deal_into_folds(rows, plans, ["driver", "lap_number"], 5).select("plan_id", "driver", "fold").collect()
    again = deal_into_folds(rows.repartition(7, "label"), plans, ["driver", "lap_number"], 5)
    assert sorted(map(tuple, dealt)) == sorted(map(tuple, again.select("plan_id", "driver", "fold").collect()))
    sizes = defaultdict(Counter)
    for row in dealt:
        sizes[row["plan_id"]][row["fold"]] += 1
    assert {plan: sorted(n.values()) for plan, n in sizes.items()} == {1: [2, 2, 2, 3, 3], 2: [1, 1, 1, 1, 2], 3: [4, 4, 5, 5, 5]}


def test_the_first_trees_of_a_long_run_are_the_short_run():
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(20, 3)), rng.normal(size=20)
    long = boosting.fit(x, np.ones(20), y, y * y, 40, 0.2, 3)
    short = boosting.fit(x, np.ones(20), y, y * y, 15, 0.2, 3)
    after = long.predict_after(x, [40, 15])
    assert np.array_equal(after[1], short.predict(x)) and np.array_equal(after[0], long.predict(x))
