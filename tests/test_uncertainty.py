"""Ranges and chances of invented forecasts against plain counts."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pytest

from gridcast import jobs
from gridcast.config import table_path

FORECASTS = "plan_id BIGINT, race_id BIGINT, recipe STRING, driver STRING, predicted_lap_s DOUBLE, actual_lap_s DOUBLE, start BIGINT"


def test_jobs_cover_every_forecast(spark, sf001):
    forecasts = jobs.forecast_all_plans(spark, sf001).where("predicted_lap_s IS NOT NULL").count()
    assert jobs.forecast_intervals(spark, sf001).count() == forecasts
    assert {r["recipe"] for r in spark.read.parquet(table_path(spark, sf001, "interval_coverage")).collect()}
    chances = jobs.win_probabilities(spark, sf001)
    assert chances.count() == forecasts
    sums = chances.where("past_errors > 0").groupBy("plan_id").sum("win_chance").collect()
    assert all(r[1] == pytest.approx(1, abs=0.01) for r in sums)
