"""Laws of the forecast jobs on the sf0.01 tables, and plan shape checks."""

from __future__ import annotations

import os
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast import jobs
from gridcast.operators import models as M
from gridcast.plans import forecast as FO
from gridcast.plans.inputs import ForecastInputs
from gridcast.plans.recipes import RECIPES
from gridcast.sources.tables import Tables


@pytest.fixture(scope="module")
def inputs(spark, sf01):
    return ForecastInputs(Tables(spark, sf01))


@pytest.mark.parametrize("name", RECIPES)
def test_positions_are_consecutive_and_training_beats_the_mean(inputs, name):
    run = FO.RecipeRun(inputs, RECIPES[name])
    by_plan: dict[int, list[int]] = {}
    for r in run.predictions.collect():
        by_plan.setdefault(r["plan_id"], []).append(r["position"])
    for positions in by_plan.values():
        assert sorted(positions) == list(range(1, len(positions) + 1))
    # No plan's squared error over its training rows exceeds that of their mean label.
    train = run.split.where(~F.col("is_test")).join(M.predictions(run.model_out), ["plan_id", "driver"])
    label, guess = F.col("label"), F.col("predicted_lap_s")
    errors = (
        train.where(guess.isNotNull())
        .groupBy("plan_id")
        .agg(F.avg((label - guess) ** 2).alias("model"), F.var_pop("label").alias("mean"), F.min(guess) < F.max(guess))
        .collect()
    )
    assert errors
    assert all(model <= mean + 1e-9 and (model < mean or not split) for _, model, mean, split in errors)


def test_lap_level_model_reaches_the_per_driver_mean(inputs):
    """With one feature constant per driver, squared-loss boosting converges
    to each driver's mean training lap."""
    run = FO.RecipeRun(inputs, RECIPES["australia"])
    train = run.split.where(~F.col("is_test") & F.col("quali_s").isNotNull())
    means = train.groupBy("plan_id", "driver").agg(F.avg("label").alias("m"))
    got = means.join(M.predictions(run.model_out), ["plan_id", "driver"]).collect()
    assert got
    spread = max(abs(r["m"] - r["predicted_lap_s"]) for r in got)
    assert spread < 0.5


def test_per_plan_fit_laws(spark, sf01, inputs):
    fits = jobs.fit_per_race(spark, sf01)
    curve = jobs.boosting_training_curve(spark, sf01)
    var = {}
    for name, r in RECIPES.items():
        split = FO.RecipeRun(inputs, r).split.where(~F.col("is_test"))
        if r.lap_level:
            split = split.where(F.col("quali_s").isNotNull())
        for row in split.groupBy("plan_id").agg(F.var_pop("label").alias("v")).collect():
            var[row["plan_id"]] = row["v"]
    rows = {r["plan_id"]: r for r in fits.collect()}
    assert rows
    for pid, r in rows.items():
        if r["train_mse"] is not None:
            assert r["train_mse"] <= var[pid] + 1e-9
    per_plan: dict[int, list[tuple[int, float]]] = {}
    for r in curve.collect():
        per_plan.setdefault(r["plan_id"], []).append((r["round"], r["train_mse"]))
    for pid, pts in per_plan.items():
        pts.sort()
        values = [v for _, v in pts]
        assert abs(values[0] - var[pid]) <= 1e-6 * max(var[pid], 1)
        assert all(b <= a + 1e-9 * max(a, 1) for a, b in zip(values, values[1:]))
        assert abs(values[-1] - rows[pid]["train_mse"]) <= 1e-9 * max(values[-1], 1)


def test_a_plan_does_not_depend_on_other_plans(spark, sf01, inputs):
    recipe = RECIPES["jeddah"]
    full = {(r["plan_id"], r["driver"]): r["predicted_lap_s"] for r in M.predictions(FO.RecipeRun(inputs, recipe).model_out).collect()}
    one = sorted({pid for pid, _ in full})[0]

    class Subset(ForecastInputs):
        pass

    subset = Subset(Tables(spark, sf01))
    subset.__dict__["plans"] = inputs.plans.where(F.col("plan_id") == one).repartition(3)
    alone = {(r["plan_id"], r["driver"]): r["predicted_lap_s"] for r in M.predictions(FO.RecipeRun(subset, recipe).model_out).collect()}
    assert alone and all(abs(v - full[k]) < 1e-9 for k, v in alone.items())


def test_importances_sum_to_one_and_weather_gets_none(spark, sf01):
    rows = jobs.feature_importance(spark, sf01).collect()
    per_plan: dict[int, float] = {}
    for r in rows:
        per_plan[r["plan_id"]] = per_plan.get(r["plan_id"], 0.0) + r["importance"]
        if r["feature"] in ("rain_probability", "temperature_c"):
            assert r["importance"] == 0.0
    assert all(abs(v - 1.0) < 1e-9 or v == 0.0 for v in per_plan.values())


def test_constrained_plans_get_plain_ensembles_too(spark, sf01, inputs):
    """``fit_per_race`` reports plain boosting for every plan; ``fit_monotone``
    and ``predict_entrants`` use the constrained model of abu_dhabi plans."""
    recipe = RECIPES["abu_dhabi"]
    plain = FO.RecipeRun(inputs, replace(recipe, monotone={}))
    constrained = FO.RecipeRun(inputs, recipe)
    reported = {r["plan_id"]: r["train_mse"] for r in jobs.fit_per_race(spark, sf01).collect()}
    fits = plain.metrics.collect()
    assert fits and all(reported[r["plan_id"]] == pytest.approx(r["train_mse"], abs=1e-12) for r in fits)
    monotone = {tuple(r) for r in jobs.fit_monotone(spark, sf01).collect()}
    assert monotone == {tuple(r) for r in M.predictions(constrained.model_out).collect()}
    scored = {(r["plan_id"], r["driver"], r["predicted_lap_s"]) for r in jobs.predict_entrants(spark, sf01).collect()}
    assert monotone < scored

    # Entrants that differ in one constrained feature are ordered by its sign.
    rows = constrained.features.join(M.predictions(constrained.model_out), ["plan_id", "driver"]).collect()
    for a in rows:
        for b in rows:
            differs = [f for f in recipe.features if a[f] != b[f]]
            if a["plan_id"] == b["plan_id"] and len(differs) == 1 and a[differs[0]] < b[differs[0]]:
                assert (b["predicted_lap_s"] - a["predicted_lap_s"]) * recipe.monotone[differs[0]] >= 0


def test_predictions_cover_every_entrant_of_trained_plans(spark, sf01, inputs):
    scored: dict[int, dict[str, float]] = {}
    for r in jobs.predict_entrants(spark, sf01).collect():
        assert r["driver"] not in scored.setdefault(r["plan_id"], {})
        scored[r["plan_id"]][r["driver"]] = r["predicted_lap_s"]
    status = {r["plan_id"]: r["status"] for r in jobs.training_row_counts(spark, sf01).collect()}
    assert set(scored) == {plan for plan, found in status.items() if found == "ok"}
    # The lap-level recipe scores on qualifying time alone, so only a missing one leaves a gap.
    australia = inputs.plan_rows.where("recipe = 'australia'").collect()
    for r in australia:
        if r["plan_id"] in scored:
            assert (scored[r["plan_id"]][r["driver"]] is None) == (r["quali_s"] is None)


def test_pooled_model_beats_the_mean_on_held_out_rows(spark, sf01, inputs):
    found = {r["plan_id"]: r for r in jobs.fit_boosted_trees(spark, sf01, "china").collect()}
    split = inputs.split(RECIPES["china"]).collect()
    mean = np.mean([r["label"] for r in split if not r["is_test"]])
    by_plan: dict[int, list[bool]] = {r["plan_id"]: [] for r in inputs.plans.where("recipe = 'china'").collect()}
    for r in split:
        by_plan[r["plan_id"]].append(r["is_test"])
    assert {p: (r["n_train"], r["n_test"]) for p, r in found.items()} == {p: (t.count(False), t.count(True)) for p, t in by_plan.items()}
    tested = [r for r in found.values() if r["n_test"]]
    error = sum(r["mae_s"] * r["n_test"] for r in tested) / sum(r["n_test"] for r in tested)
    assert error < np.mean([abs(r["label"] - mean) for r in split if r["is_test"]])


def test_best_stump_equals_an_exhaustive_search(spark):
    # Invented laps: plan 1 has drivers without a qualifying time, plan 2 only one distinct time.
    laps = [(1, x, y) for x, y in [(1.0, 10.0), (2.0, 10.0), (3.0, 20.0), (4.0, 20.0), (None, 40.0)]] + [(2, 5.0, 8.0), (2, 5.0, 10.0)]
    rows = spark.createDataFrame(laps, "plan_id BIGINT, quali_s DOUBLE, label DOUBLE")
    plans = spark.createDataFrame([(1, 0.1), (2, 0.1)], "plan_id BIGINT, learning_rate DOUBLE")
    one, two = M.best_stump_split(rows, plans, RECIPES["australia"]).orderBy("plan_id").collect()
    assert tuple(one) == (1, "quali_s", 2.5, pytest.approx(20 + 0.1 * (10 - 20)), pytest.approx(20.0), pytest.approx(0.0))
    assert tuple(two) == (2, None, None, 9.0, 9.0, pytest.approx(2.0))


def test_summary_repeats_the_forecast_tables(spark, sf01, inputs):
    summary = {r["plan_id"]: r for r in jobs.forecast_summary(spark, sf01).collect()}
    assert set(summary) == {r["plan_id"] for r in inputs.plans.collect()}
    counts = {r["plan_id"]: r for r in jobs.training_row_counts(spark, sf01).collect()}
    weather = {r["plan_id"]: r for r in inputs.weather.collect()}
    podium = {(r["plan_id"], r["position"]): r["driver"] for r in jobs.forecast_all_plans(spark, sf01).collect()}
    for plan, r in summary.items():
        assert r["status"] == counts[plan]["status"]
        assert r["rain_probability"] == weather[plan]["rain_probability"]
        assert (r["p1"], r["p2"], r["p3"]) == tuple(podium.get((plan, n)) for n in (1, 2, 3))
        assert r["n_train"] + r["n_test"] >= counts[plan]["training_rows"]
        assert (r["mae_s"] is None) == (r["status"] != "ok" or r["n_test"] == 0)


def _status_files(out):
    status = os.path.join(out, "status")
    return {os.path.join(d, f) for d, _, files in os.walk(status) for f in files if f.startswith("part-")}


def test_forecast_all_plans_resumes_after_a_stop(spark, sf01, scratch_dir, monkeypatch):
    out = os.path.join(scratch_dir, "forecasts")
    write_runs, commits = FO.write_runs, []

    def stop_at_the_second(*args):
        if commits:
            raise InterruptedError
        commits.append(1)
        write_runs(*args)

    monkeypatch.setattr(FO, "write_runs", stop_at_the_second)
    with pytest.raises(InterruptedError):
        FO.forecast_all_plans(ForecastInputs(Tables(spark, sf01)), out, group_plans=16)
    monkeypatch.setattr(FO, "write_runs", write_runs)
    committed = _status_files(out)
    assert committed

    inputs = ForecastInputs(Tables(spark, sf01))
    result = FO.forecast_all_plans(inputs, out)
    n = result.count()
    assert result.select("plan_id", "driver").distinct().count() == n
    assert FO.current_results(inputs, out, "status").count() == inputs.plans.count()
    # Finished groups aren't written again.
    finished = _status_files(out)
    assert committed < finished

    # A changed plan is redone with the plans of its race, a deleted one is left out.
    plans = inputs.plans.orderBy("plan_id").collect()
    changed, deleted = plans[1], plans[-1]
    trees = F.when(F.col("plan_id") == changed["plan_id"], 1).otherwise(F.col("n_trees"))
    edited = inputs.plans.where(F.col("plan_id") != deleted["plan_id"]).withColumn("n_trees", trees.cast("int"))
    again = FO.forecast_all_plans(ForecastInputs(Tables(spark, sf01), plans=edited), out)
    assert again.where(F.col("plan_id") == deleted["plan_id"]).count() == 0
    rewritten = finished - _status_files(out)
    assert rewritten and all(f"race_id={changed['race_id']}/" in f for f in rewritten)
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_the_fit_of_all_recipes_has_a_small_plan(inputs):
    runs = [FO.RecipeRun(inputs, r) for r in RECIPES.values()]
    fit = M.fit_and_score_recipes([run.model_inputs() for run in runs], inputs.plans)
    assert len(fit._jdf.queryExecution().toString()) < 3_000_000


def test_feature_plans_stay_in_the_jvm(inputs):
    for recipe in RECIPES.values():
        plan = inputs.features(recipe)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
