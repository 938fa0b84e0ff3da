"""Forecast parsing edge cases, the exact holdout split and the sketches."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import functions as F

from gridcast.operators import laps as LA
from gridcast.operators.split import holdout_split
from gridcast.schemas import FORECAST_PLANS, FORECASTS
from gridcast.sources import forecasts as FC
from gridcast.sources import laps as L
from gridcast.sources.tables import Tables

FETCH = datetime(2024, 3, 1, 0, 0, tzinfo=timezone.utc)


def _plan(plan_id, race_id, slot):
    return (plan_id, race_id, None, "jeddah", 10, 0.1, 3, 0.2, 1, slot, 0.75, None)


def _payload(slots):
    return json.dumps({"cod": "200", "list": slots})


def test_plan_weather_defaults_and_first_exact_match(spark):
    at = datetime(2024, 3, 2, 15, 0)
    good = {"dt_txt": "2024-03-02 15:00:00", "pop": 0.8, "main": {"temp": 14.5}}
    # Made-up stored forecast responses, several deliberately broken.
    forecasts = [
        (1, FETCH, _payload([{"dt_txt": "2024-03-02 12:00:00", "pop": 0.1, "main": {"temp": 9.0}}])),
        (2, FETCH, '{"cod":"200","list":[{"dt_txt":"2024-03-02 15:00:00","pop":0.'),
        (3, FETCH, '{"cod":"401","message":"Invalid API key"}'),
        (4, FETCH, _payload([{"dt_txt": "2024-03-02 15:00:00", "main": {"temp": 9.0}}])),
        (5, FETCH, _payload([good, {"dt_txt": "2024-03-02 15:00:00", "pop": 0.2, "main": {"temp": 1.0}}])),
        (6, FETCH, _payload([{"pop": 0.3, "main": {"temp": 2.0}}, good])),
        (7, FETCH, None),
        (8, FETCH, _payload([good])),
    ]
    plans = [_plan(i, i, at) for i in range(1, 9)] + [_plan(9, 9, at), _plan(10, 8, None)]
    out = {
        r["plan_id"]: r
        for r in FC.plan_weather(
            spark.createDataFrame(plans, FORECAST_PLANS), spark.createDataFrame(forecasts, FORECASTS)
        ).collect()
    }
    for pid in (1, 2, 3, 4, 7, 9, 10):
        assert (out[pid]["rain_probability"], out[pid]["temperature_c"], out[pid]["weather_defaulted"]) == (
            0.0,
            20.0,
            True,
        ), pid
    for pid in (5, 6, 8):
        assert (out[pid]["rain_probability"], out[pid]["temperature_c"], out[pid]["weather_defaulted"]) == (
            0.8,
            14.5,
            False,
        ), pid


def test_latest_fetch_is_used(spark):
    at = datetime(2024, 3, 2, 15, 0)
    early = _payload([{"dt_txt": "2024-03-02 15:00:00", "pop": 0.1, "main": {"temp": 5.0}}])
    late = _payload([{"dt_txt": "2024-03-02 15:00:00", "pop": 0.9, "main": {"temp": 7.0}}])
    rows = [(1, FETCH, early), (1, FETCH.replace(hour=6), late)]
    got = FC.plan_weather(
        spark.createDataFrame([_plan(1, 1, at)], FORECAST_PLANS), spark.createDataFrame(rows, FORECASTS)
    ).first()
    assert (got["rain_probability"], got["temperature_c"]) == (0.9, 7.0)


def test_slot_table_quarantines_unreadable_bodies(spark):
    rows = [
        (1, FETCH, _payload([{"dt_txt": "2024-03-02 15:00:00", "pop": 0.5, "main": {"temp": 3.0}}, {"pop": 0.1}])),
        (1, FETCH, _payload([{"dt_txt": "2024-03-02 15:00:00", "pop": 0.5, "main": {"temp": 3.0}}, {"pop": 0.1}])),
        (2, FETCH, '{"list": [ {"dt_txt": "2024-'),
        (3, FETCH, None),
    ]
    df = spark.createDataFrame(rows, FORECASTS)
    slots = FC.forecast_slots(df).orderBy("pos").collect()
    assert [(r["race_id"], r["pos"]) for r in slots] == [(1, 0), (1, 1)]
    assert slots[0]["slot_time"] == datetime(2024, 3, 2, 15, 0) and slots[1]["slot_time"] is None
    assert sorted(r["reason"] for r in FC.quarantined_forecasts(df).collect()) == ["null_payload", "unreadable_payload"]


def test_split_sizes_are_exact_and_independent_of_partitioning(spark):
    cases = [(1, 13, 0.1), (2, 13, 0.2), (3, 13, 0.3), (4, 20, 0.2), (5, 10, 0.3), (6, 1, 0.2)]
    plans = spark.createDataFrame(
        [(p, p, None, "china", 10, 0.1, 3, share, 7 + p, None, 0.75, None) for p, _, share in cases], FORECAST_PLANS
    )
    rows = spark.createDataFrame(
        [(p, f"D{i:02d}", None) for p, n, _ in cases for i in range(n)], "plan_id bigint, driver string, lap_number int"
    )
    split = holdout_split(rows, plans, ["driver", "lap_number"])
    counts = {r["plan_id"]: r["n"] for r in split.where("is_test").groupBy("plan_id").agg(F.count("*").alias("n")).collect()}
    # 10 * 0.3 is exactly 3.0 in double precision, so ten rows hold out three.
    assert counts == {1: 2, 2: 3, 3: 4, 4: 4, 5: 3, 6: 1}
    again = holdout_split(rows.repartition(5), plans, ["driver", "lap_number"])
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_lap_level_split_is_exact_over_many_rows(spark):
    plans = spark.createDataFrame([(1, 1, None, "australia", 10, 0.1, 3, 0.2, 39, None, 0.75, None)], FORECAST_PLANS)
    rows = spark.range(50_000).select(
        F.lit(1).cast("long").alias("plan_id"),
        F.concat(F.lit("D"), (F.col("id") % 40).cast("string")).alias("driver"),
        (F.col("id") / 40).cast("int").alias("lap_number"),
    )
    n_test = holdout_split(rows, plans, ["driver", "lap_number"]).where("is_test").count()
    assert n_test == math.ceil(50_000 * 0.2)


def test_quantile_sketch_ranks_are_within_tolerance(spark, sf01):
    t = Tables(spark, sf01)
    cur = L.current_laps(t.laps, t.races)
    approx = {(r["race_id"], r["driver"]): r for r in LA.approx_lap_quantiles(cur).collect()}
    exact = cur.where(F.col("lap_s").isNotNull()).groupBy("race_id", "driver").agg(F.sort_array(F.collect_list("lap_s")).alias("v"))
    for r in exact.collect():
        values = np.asarray(r["v"])
        got = approx[(r["race_id"], r["driver"])]
        n = len(values)
        assert got["n_laps"] == n
        for q, col in ((0.5, "median_lap_s"), (0.9, "p90_lap_s")):
            target = math.ceil(q * n)
            ranks = np.nonzero(values == got[col])[0] + 1
            assert ranks.size and np.min(np.abs(ranks - target)) <= max(0.01 * n, 0), (r["driver"], q)


def test_distinct_driver_sketch_is_exact_when_small(spark, sf01):
    t = Tables(spark, sf01)
    cur = L.current_laps(t.laps, t.races)
    approx = {(r["series"], r["season"]): r["drivers_approx"] for r in LA.approx_driver_count(cur, t.races).collect()}
    exact = (
        cur.where(F.col("lap_s").isNotNull())
        .select("race_id", "driver")
        .join(t.races.select("race_id", "series", "season"), "race_id")
        .groupBy("series", "season")
        .agg(F.count_distinct("driver").alias("n"))
        .collect()
    )
    for r in exact:
        got = approx[(r["series"], r["season"])]
        if r["n"] <= 100:
            assert got == r["n"]
        else:
            assert abs(got - r["n"]) <= 0.05 * r["n"]
