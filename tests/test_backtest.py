"""Predicted orders against results."""

from __future__ import annotations

import pytest

from gridcast import jobs
from gridcast.config import table_path

ORDER = "race_id BIGINT, driver STRING, position INT"


def test_job_equals_a_plain_comparison(spark, sf001):
    found = {r["plan_id"]: r for r in jobs.forecast_backtest(spark, sf001).collect()}
    actual: dict[int, list[str]] = {}
    for r in jobs.race_classification(spark, sf001).orderBy("race_id", "position").collect():
        actual.setdefault(r["race_id"], []).append(r["driver"])
    predicted: dict[tuple[int, int], list[str]] = {}
    for r in jobs.forecast_all_plans(spark, sf001).orderBy("plan_id", "position").collect():
        predicted.setdefault((r["plan_id"], r["race_id"]), []).append(r["driver"])
    compared = 0
    for (plan, race), order in predicted.items():
        result = [d for d in actual.get(race, []) if d in order]
        order = [d for d in order if d in result]
        if order:
            compared += 1
            error = sum(abs(result.index(d) - n) for n, d in enumerate(order)) / len(order)
            assert found[plan]["position_error"] == pytest.approx(error)
            assert found[plan]["podium_hits"] == len({*order[:3]} & {*result[:3]})
    assert compared == len(found) > 0
    summary = spark.read.parquet(table_path(spark, sf001, "recipe_scores")).collect()
    assert sum(r["plans"] for r in summary) == compared
