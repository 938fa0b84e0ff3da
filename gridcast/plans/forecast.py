"""Forecast jobs: train, score and rank every plan of a recipe, and write the
result tables.

For one recipe the plan is: feature table -> holdout split -> weighted cells
-> per-plan boosting (``applyInPandas``) -> predictions -> positions.  The
model output is saved once, because predictions, errors, importances
and the other reports all read it.

Several recipes are fitted together (:func:`fit_runs`): their training cells
are laid out alike and every plan of every recipe is boosted in the same
``applyInPandas`` stage, and each result table is written once for all of
them.

Result tables are written under one folder, partitioned by ``recipe`` and
``race_id``, with dynamic partition overwrite.  :func:`forecast_all_plans`
works through the plans in groups of whole partitions and writes the status
rows of a group last, as its commit marker.  A status row holds a fingerprint
of the plan's settings and feature rows, so a rerun redoes only plans that a
stop left out or whose settings or data have changed.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import at_once, side_by_side, staged
from gridcast.operators import diagnostics as D
from gridcast.operators import models as M
from gridcast.operators import ranking as R
from gridcast.plans.inputs import ForecastInputs
from gridcast.plans.recipes import RECIPES, Recipe
from gridcast.sources.laps import store_exists

JEDDAH_CORRELATED = D.JEDDAH_CORRELATED

#: Plans whose results are committed together, about.
GROUP_PLANS = 10_000


def _status(training_rows: F.Column) -> F.Column:
    return (
        F.when(training_rows == 0, F.lit("empty")).when(training_rows == 1, F.lit("too_small")).otherwise(F.lit("ok"))
    )


@dataclass
class RecipeRun:
    inputs: ForecastInputs
    recipe: Recipe
    # Model output shared with other runs fitted in the same job, if any.
    fitted: DataFrame | None = field(default=None, repr=False)

    @cached_property
    def plans(self) -> DataFrame:
        return self.inputs.plans.where(F.col("recipe") == self.recipe.name)

    @cached_property
    def unfilled(self) -> DataFrame:
        return self.inputs.unfilled(self.recipe)

    @cached_property
    def features(self) -> DataFrame:
        return self.inputs.features(self.recipe)

    @cached_property
    def split(self) -> DataFrame:
        return self.inputs.split(self.recipe)

    @cached_property
    def counts(self) -> DataFrame:
        """Per plan: entrants, training rows and status."""
        rows = self.features
        if self.recipe.lap_level:
            per_plan = rows.groupBy("plan_id").agg(
                F.count_distinct("driver").alias("entrants"),
                F.count(F.when(F.col("quali_s").isNotNull(), F.lit(1))).alias("training_rows"),
            )
        else:
            per_plan = rows.groupBy("plan_id").agg(
                F.count(F.lit(1)).alias("entrants"),
                F.count(F.when(F.col("label").isNotNull(), F.lit(1))).alias("training_rows"),
            )
        sizes = self.split.groupBy("plan_id").agg(
            F.sum((~F.col("is_test")).cast("long")).alias("n_train"),
            F.sum(F.col("is_test").cast("long")).alias("n_test"),
        )
        zero = F.lit(0).cast("long")
        return (
            self.plans.select("plan_id", "recipe")
            .join(per_plan, "plan_id", "left")
            .join(sizes, "plan_id", "left")
            .select(
                "plan_id",
                "recipe",
                F.coalesce("entrants", zero).alias("entrants"),
                F.coalesce("training_rows", zero).alias("training_rows"),
                F.coalesce("n_train", zero).alias("n_train"),
                F.coalesce("n_test", zero).alias("n_test"),
            )
            .withColumn("status", _status(F.col("training_rows")))
        )

    @cached_property
    def trainable(self) -> DataFrame:
        return self.counts.where(F.col("status") == "ok").select("plan_id")

    @cached_property
    def score_rows(self) -> DataFrame:
        if self.recipe.lap_level:
            rows = self.inputs.plan_rows.where(F.col("recipe") == self.recipe.name).select(
                "plan_id", "race_id", "driver", "quali_s"
            )
        else:
            rows = self.features
        return rows.join(self.trainable, "plan_id", "left_semi")

    def model_inputs(self) -> tuple[Recipe, DataFrame, DataFrame]:
        """The recipe, its training rows (trainable plans, holdout removed)
        and the rows to score."""
        train = self.split.where(~F.col("is_test")).join(self.trainable, "plan_id", "left_semi")
        return self.recipe, train, self.score_rows

    @cached_property
    def model_out(self) -> DataFrame:
        if self.fitted is None:
            fit_runs([self])
        return self.fitted.join(self.plans.select("plan_id"), "plan_id", "left_semi")

    @cached_property
    def predictions(self) -> DataFrame:
        """Scored entrants with positions: prediction ascending, missing last,
        then the recipe's tie-break, then driver."""
        preds = M.predictions(self.model_out)
        base = self.score_rows.select("plan_id", "race_id", "driver", *([self.recipe.tiebreak] if self.recipe.tiebreak else []))
        ranked = R.finishing_position(base.join(preds, ["plan_id", "driver"]), tiebreak=self.recipe.tiebreak)
        return ranked.select("plan_id", "race_id", "driver", "predicted_lap_s", "position")

    @cached_property
    def metrics(self) -> DataFrame:
        preds = M.predictions(self.model_out)
        scored = self.split.join(self.trainable, "plan_id", "left_semi").join(preds, ["plan_id", "driver"], "left")
        errors = D.holdout_mae(scored, self.plans)
        trained = self.trainable.join(M.final_train_mse(self.model_out), "plan_id", "left")
        return (
            errors.join(self.plans.select("plan_id", "race_id"), "plan_id")
            .join(trained, "plan_id")
            .select("plan_id", "race_id", "n_train", "n_test", "train_mse", "mae_s")
        )

    @cached_property
    def importances(self) -> DataFrame:
        return M.importances(self.model_out)

    @cached_property
    def scored(self) -> DataFrame:
        preds = M.predictions(self.model_out)
        return self.features.join(preds, ["plan_id", "driver"], "left")

    def scored_features(self) -> DataFrame:
        return self.scored

    def extra_outputs(self) -> dict[str, DataFrame]:
        out: dict[str, DataFrame] = {}
        outputs = self.recipe.outputs
        if "importances" in outputs:
            out["importances"] = self.importances.join(self.plans.select("plan_id", "race_id"), "plan_id")
        if "podium" in outputs:
            out["podium"] = R.podium(self.predictions)
        if "residuals" in outputs:
            out["residuals"] = D.driver_residuals(self.scored_features()).join(
                self.plans.select("plan_id", "race_id"), "plan_id"
            )
        if "correlations" in outputs:
            out["correlations"] = D.correlation_matrix(self.features, JEDDAH_CORRELATED).join(
                self.plans.select("plan_id", "race_id"), "plan_id"
            )
        if "team_effect" in outputs:
            rows = self.scored_features()
            out["team_effect"] = rows.select(
                "plan_id", "race_id", "driver", "team_score", "quali_adj_sq", "predicted_lap_s"
            )
        if "pace_effect" in outputs:
            rows = self.scored_features()
            out["pace_effect"] = rows.select("plan_id", "race_id", "driver", "clean_air_pace_s", "predicted_lap_s")
        return out

    def result_tables(self) -> dict[str, DataFrame]:
        return {"predictions": self.predictions, "metrics": self.metrics, **self.extra_outputs()}

    def write(self, out_dir: str) -> None:
        """Write every result table of this recipe, then its status rows."""
        write_runs([self], out_dir)


def fit_runs(runs: list[RecipeRun]) -> DataFrame:
    """Fit the plans of all ``runs`` in one job and hand each run the shared,
    saved model output (predictions, errors and reports all read it)."""
    runs[0].inputs.prepare([run.recipe for run in runs])
    out = staged(M.fit_and_score_recipes([run.model_inputs() for run in runs], runs[0].inputs.plans))
    for run in runs:
        run.fitted = out
    return out


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_runs(runs: list[RecipeRun], out_dir: str, fingerprints: DataFrame | None = None) -> None:
    """Write each result table once for all ``runs`` (partitioned by recipe
    and race), then the status rows of every run as the commit marker."""
    spark = runs[0].inputs.spark
    tables: dict[str, list[DataFrame]] = {}
    for run in runs:
        for name, df in run.result_tables().items():
            tables.setdefault(name, []).append(df.withColumn("recipe", F.lit(run.recipe.name)))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        at_once(
            [
                partial(
                    side_by_side(_union_all(parts), "recipe", "race_id").write.mode("overwrite").partitionBy("recipe", "race_id").parquet,
                    os.path.join(out_dir, name),
                )
                for name, parts in tables.items()
            ]
        )
        if fingerprints is None:
            fingerprints = plan_fingerprints(runs)
        status = _union_all([run.counts for run in runs]).join(fingerprints, ["plan_id", "recipe"])
        side_by_side(status, "recipe", "race_id").write.mode("overwrite").partitionBy("recipe", "race_id").parquet(os.path.join(out_dir, "status"))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def forecast(inputs: ForecastInputs, recipe: Recipe, out_dir: str | None = None) -> DataFrame:
    """Predicted finishing order of every plan of ``recipe``; writes the
    recipe's result tables under ``out_dir`` when given."""
    run = RecipeRun(inputs, recipe)
    if out_dir:
        run.write(out_dir)
    return run.predictions


def plan_fingerprints(runs: list[RecipeRun]) -> DataFrame:
    """Per plan (plan_id, recipe, race_id): a digest of its settings and of all
    rows that its forecast is made from."""
    parts = []
    for run in runs:
        rows = run.features.select("plan_id", F.xxhash64(*run.features.columns).alias("h"))
        if run.recipe.lap_level:
            scored = run.inputs.plan_rows.join(run.plans.select("plan_id"), "plan_id", "left_semi")
            rows = rows.unionByName(scored.select("plan_id", F.xxhash64("driver", "quali_s").alias("h")))
        parts.append(rows)
    data = _union_all(parts).groupBy("plan_id").agg(F.sum(F.col("h").cast("decimal(38,0)")).cast("string").alias("d"))
    plans = runs[0].inputs.plans
    settings = plans.select("plan_id", "recipe", "race_id", F.xxhash64(*plans.columns).alias("s"))
    return settings.join(data, "plan_id", "left").select(
        "plan_id", "recipe", "race_id", F.xxhash64("s", "d").alias("fingerprint")
    )


def pending_plans(fingerprints: DataFrame, out_dir: str) -> DataFrame:
    """The fingerprints of all plans of every recipe and race in which some
    plan has no result under ``out_dir`` or one of other settings or data."""
    status_path = os.path.join(out_dir, "status")
    spark = fingerprints.sparkSession
    if not store_exists(spark, status_path):
        return fingerprints
    done = spark.read.parquet(status_path).select("plan_id", "recipe", "fingerprint")
    stale = fingerprints.join(done, ["plan_id", "recipe", "fingerprint"], "left_anti").select("recipe", "race_id")
    return fingerprints.join(stale.distinct(), ["recipe", "race_id"], "left_semi")


def forecast_all_plans(inputs: ForecastInputs, out_dir: str, group_plans: int = GROUP_PLANS) -> DataFrame:
    """Run every plan with its own recipe and settings, writing all result
    tables under ``out_dir``, and return the prediction rows of the current
    plans.

    Plans are fitted and committed in groups of about ``group_plans``, so a
    stop loses one group at most.  Results of plans that no longer exist stay
    in the tables but aren't returned.
    """
    runs = [RecipeRun(inputs, recipe) for recipe in RECIPES.values()]
    inputs.prepare(RECIPES.values())
    fingerprints = staged(plan_fingerprints(runs))
    pending = staged(pending_plans(fingerprints, out_dir))
    groups = -(-pending.count() // group_plans)
    group = F.pmod(F.xxhash64("recipe", "race_id"), F.lit(max(groups, 1)))
    for number in range(groups):
        chosen = pending.where(group == number)
        names = {row["recipe"] for row in chosen.select("recipe").distinct().collect()}
        if names:
            part = inputs.restricted(staged(inputs.plans.join(chosen.select("plan_id"), "plan_id", "left_semi")))
            some = [RecipeRun(part, recipe) for name, recipe in RECIPES.items() if name in names]
            fit_runs(some)
            write_runs(some, out_dir, chosen)
    return current_results(inputs, out_dir, "predictions").select(
        "plan_id",
        F.col("race_id").cast("long").alias("race_id"),
        "recipe",
        "driver",
        "predicted_lap_s",
        F.col("position").cast("int").alias("position"),
    )


def current_results(inputs: ForecastInputs, out_dir: str, name: str) -> DataFrame:
    """Result table ``name`` without the rows of plans that no longer exist or
    have moved to another recipe or race."""
    path = os.path.join(out_dir, name)
    if not store_exists(inputs.spark, path):
        columns = "plan_id bigint, race_id bigint, recipe string, driver string, predicted_lap_s double, position int"
        return inputs.spark.createDataFrame([], columns)
    rows = inputs.spark.read.parquet(path)
    return rows.join(inputs.plans.select("plan_id", "recipe", "race_id"), ["plan_id", "recipe", "race_id"], "left_semi")


def training_row_counts(inputs: ForecastInputs) -> DataFrame:
    return _union_all(
        [
            RecipeRun(inputs, r).counts.select("plan_id", "recipe", "entrants", "training_rows", "status")
            for r in RECIPES.values()
        ]
    )


def forecast_summary(inputs: ForecastInputs, out_dir: str) -> DataFrame:
    """One report row per plan: status, weather, split sizes, holdout error
    and predicted podium, read from the forecast tables under ``out_dir``
    (running or resuming :func:`forecast_all_plans` first)."""
    forecast_all_plans(inputs, out_dir)
    status = current_results(inputs, out_dir, "status").select("plan_id", "recipe", "status", "n_train", "n_test")
    metrics = current_results(inputs, out_dir, "metrics").select("plan_id", "mae_s")
    preds = current_results(inputs, out_dir, "predictions").select("plan_id", "driver", "position")
    return (
        status.join(
            inputs.weather.select("plan_id", "rain_probability", "temperature_c", "weather_defaulted"), "plan_id", "left"
        )
        .join(metrics, "plan_id", "left")
        .join(R.podium_columns(preds), "plan_id", "left")
        .select(
            "plan_id",
            "recipe",
            "status",
            "rain_probability",
            "temperature_c",
            "weather_defaulted",
            F.col("n_train").cast("long").alias("n_train"),
            F.col("n_test").cast("long").alias("n_test"),
            "mae_s",
            "p1",
            "p2",
            "p3",
        )
    )
