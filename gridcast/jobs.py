"""Named jobs over a folder of input tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame.  Jobs that write result
tables put them under :func:`gridcast.config.table_path`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import staged, table_path
from gridcast.functions import LAP_KEY, stand_in_prediction
from gridcast.operators import backtest as B
from gridcast.operators import blending as BL
from gridcast.operators import diagnostics as D
from gridcast.operators import entrants as E
from gridcast.operators import features as FT
from gridcast.operators import history as H
from gridcast.operators import laps as LA
from gridcast.operators import models as M
from gridcast.operators import pace as PC
from gridcast.operators import pit_stops as PS
from gridcast.operators import race_pace as P
from gridcast.operators import rain as RA
from gridcast.operators import ranking as R
from gridcast.operators import ratings as RT
from gridcast.operators import standings as ST
from gridcast.operators import traffic as TR
from gridcast.operators import tuning as TU
from gridcast.operators import tyres as TY
from gridcast.operators import uncertainty as UN
from gridcast.plans import forecast as FO
from gridcast.plans.inputs import ForecastInputs
from gridcast.plans.recipes import MEDIAN_FILLED, RECIPES, recipe
from gridcast.sources import forecasts as FC
from gridcast.sources import laps as L
from gridcast.sources import lookups as LK
from gridcast.sources import qualifying as QU
from gridcast.sources.tables import Tables


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return L.current_laps(t.laps, t.races)


def _replace(table: DataFrame, path: str) -> None:
    table.write.mode("overwrite").parquet(path)


# -- ingestion ---------------------------------------------------------------


def ingest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated, deduplicated lap store partitioned by season, round, session."""
    t = Tables(spark, data_dir)
    return L.ingest_laps(
        t.laps,
        t.races,
        table_path(spark, data_dir, "lap_store"),
        table_path(spark, data_dir, "lap_quarantine"),
    )


def lap_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return LA.lap_quality_report(t.laps, t.races)


def ingest_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return QU.ingest_qualifying(
        t.qualifying,
        t.driver_names,
        table_path(spark, data_dir, "entrants"),
        table_path(spark, data_dir, "entrant_quarantine"),
    )


def map_driver_code(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return QU.map_driver_code(t.qualifying, t.driver_names)


def ingest_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    resolved = LK.resolved_lookups(t.driver_stats, t.driver_teams)
    resolved.where(F.size("conflicts") > 0).select("race_id", "driver", "conflicts").write.mode("overwrite").parquet(
        table_path(spark, data_dir, "lookup_conflicts")
    )
    path = table_path(spark, data_dir, "lookups")
    resolved.select("race_id", "driver", *LK.LOOKUP_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    FC.quarantined_forecasts(t.forecasts).write.mode("overwrite").parquet(
        table_path(spark, data_dir, "forecast_quarantine")
    )
    path = table_path(spark, data_dir, "forecast_slots")
    FC.forecast_slots(t.forecasts).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -- lap scans and aggregates ------------------------------------------------


def scan_session_by_round(
    spark: SparkSession,
    data_dir: str,
    series: str = "Grand Endurance Trophy",
    season: int = 2025,
    round_: int = 1,
    session: str = "R",
) -> DataFrame:
    t = Tables(spark, data_dir)
    return L.scan_sessions(t.laps, t.races, L.sessions_by_round(t.races, series, season, round_, session))


def scan_session_by_name(
    spark: SparkSession,
    data_dir: str,
    season: int = 2025,
    event_name: str = "  grand endurance CLASSIC ",
    session: str = "R",
) -> DataFrame:
    t = Tables(spark, data_dir)
    return L.scan_sessions(t.laps, t.races, L.sessions_by_name(t.races, season, event_name, session))


def drop_untimed_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return LA.drop_untimed_laps(_current(spark, data_dir))


def driver_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return LA.driver_means(_current(spark, data_dir))


def driver_means_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    return LA.driver_means_timed(_current(spark, data_dir))


def race_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.race_classification(_current(spark, data_dir))


def pace_delta_to_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pace_delta_to_leader(_current(spark, data_dir))


def lap_stint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.lap_stint_summary(_current(spark, data_dir), Tables(spark, data_dir).lap_status)


def distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return LA.distinct_drivers(_current(spark, data_dir))


def season_driver_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return LA.season_driver_pace(L.current_laps(t.laps, t.races), t.races)


def approx_lap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return LA.approx_lap_quantiles(_current(spark, data_dir))


def approx_driver_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return LA.approx_driver_count(L.current_laps(t.laps, t.races), t.races)


def tyre_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    return TY.tyre_degradation(_current(spark, data_dir), Tables(spark, data_dir).lap_status)


def championship_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    teams = LK.ingest_lookups(t.driver_stats, t.driver_teams)
    return ST.championship_standings(race_classification(spark, data_dir), teams, t.races)


def clean_air_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.clean_air_pace(_current(spark, data_dir), Tables(spark, data_dir).lap_status)


def pace_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return PC.pace_changes(_current(spark, data_dir), Tables(spark, data_dir).lap_status)


def overtakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-track overtakes per race and driver; the mean number a race at each
    event is written to the table ``overtakes_by_event``."""
    t = Tables(spark, data_dir)
    passes = staged(P.overtakes(_current(spark, data_dir), t.lap_status))
    _replace(P.overtakes_by_event(passes, t.races), table_path(spark, data_dir, "overtakes_by_event"))
    return passes


def driver_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.driver_ratings(race_classification(spark, data_dir))


def pit_stop_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every pit stop cost; the usual cost at each event is written to the
    table ``pit_stop_cost_by_event``."""
    t = Tables(spark, data_dir)
    # Times and places come from the same laps, so their versions are settled once.
    laps = staged(_current(spark, data_dir).where("session = 'R'").select(*LAP_KEY, "session", "lap_s", "lap_end"))
    stops = staged(PS.pit_stop_cost(laps, t.lap_status))
    _replace(PS.stop_cost_by_event(stops, t.races), table_path(spark, data_dir, "pit_stop_cost_by_event"))
    return stops


def wet_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entrant's pace in the rain against that in the dry, from earlier races."""
    t = Tables(spark, data_dir)
    return RA.wet_factors(QU.entrants(t.qualifying, t.driver_names), _current(spark, data_dir), t.races, t.forecasts)


def driver_history_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season pace and places gained at the track before each race."""
    t = Tables(spark, data_dir)
    return H.driver_history_stats(QU.entrants(t.qualifying, t.driver_names), _current(spark, data_dir), t.races)


# -- plan entrants -----------------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str, stage: bool = False) -> ForecastInputs:
    """Inputs of one lazy result, or with ``stage`` of a job over many recipes."""
    return ForecastInputs(Tables(spark, data_dir), stage)


def join_qualifying_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return E.join_qualifying_laps(i.plan_rows, i.laps)


def entrants_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return E.entrants_without_history(i.plan_rows, i.drivers).select("plan_id", "race_id", "driver", "quali_s")


def plan_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return i.weather


def team_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return LK.team_score(Tables(spark, data_dir).team_points)


def driver_team_score(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return LK.driver_team_score(t.driver_teams, t.team_points)


def rain_adjusted_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    rows = E.rain_adjusted_qualifying(i.plan_rows, i.weather, i.lookups)
    return rows.select("plan_id", "driver", "quali_s", "rain_probability", "quali_adj", "quali_adj_sq")


def last_winner_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return E.last_winner_flag(i.plan_rows).select("plan_id", "driver", F.col("last_winner_flag").alias("last_winner"))


def entrant_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return E.entrant_labels(i.plan_rows, i.means).select("plan_id", "driver", "label")


def labelled_entrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return entrant_labels(spark, data_dir).where(F.col("label").isNotNull())


def keep_drivers_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return E.keep_drivers_with_history(i.plan_rows, i.drivers).select("plan_id", "driver", "quali_s")


def training_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return FO.training_row_counts(_inputs(spark, data_dir, stage=True))


# -- feature tables ----------------------------------------------------------


def _features(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _inputs(spark, data_dir).features(recipe(name))

    job.__name__ = f"features_{name}"
    job.__doc__ = f"Feature table of recipe {name}."
    return job


features_australia = _features("australia")
features_china = _features("china")
features_japan = _features("japan")
features_bahrain = _features("bahrain")
features_jeddah = _features("jeddah")
features_miami = _features("miami")
features_emilia = _features("emilia")
features_monaco = _features("monaco")
features_abu_dhabi = _features("abu_dhabi")


def _median_recipes(i: ForecastInputs):
    for name in MEDIAN_FILLED:
        r = RECIPES[name]
        yield r, i.unfilled(r)


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, stage=True)
    parts = [FT.feature_medians(rows, r.features) for r, rows in _median_recipes(i)]
    return _union(parts)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, stage=True)
    parts = [FT.impute_median_long(rows, r.features) for r, rows in _median_recipes(i)]
    return _union(parts)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _inputs(spark, data_dir, stage=True).all_splits()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- models ------------------------------------------------------------------


def _runs(i: ForecastInputs, constrained_only: bool = False) -> list[FO.RecipeRun]:
    """Runs of every recipe, or of the constrained ones, fitted together in one
    job."""
    runs = [FO.RecipeRun(i, r) for r in RECIPES.values() if r.constrained or not constrained_only]
    FO.fit_runs(runs)
    return runs


def _plain_runs(i: ForecastInputs) -> list[FO.RecipeRun]:
    """Runs of every recipe without its constraints."""
    runs = [FO.RecipeRun(i, replace(r, monotone={})) for r in RECIPES.values()]
    FO.fit_runs(runs)
    return runs


def fit_per_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plan with two labelled rows or more: train and test counts, final
    training error and holdout error of plain boosting, also where the recipe's
    forecast is constrained."""
    runs = _plain_runs(_inputs(spark, data_dir, stage=True))
    return _union([run.metrics.select("plan_id", "n_train", "n_test", "train_mse", "mae_s") for run in runs])


def fit_monotone(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, stage=True)
    parts = [M.predictions(run.model_out) for run in _runs(i, constrained_only=True)]
    return _union(parts)


def predict_entrants(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, stage=True)
    parts = []
    for run in _runs(i):
        preds = M.predictions(run.model_out)
        parts.append(run.score_rows.select("plan_id", "race_id", "driver").join(preds, ["plan_id", "driver"]))
    return _union(parts).select("plan_id", "race_id", "driver", "predicted_lap_s")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, stage=True)
    return _union([run.importances for run in _runs(i)])


def boosting_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training error after each round of every ensemble of ``fit_per_race``."""
    runs = _plain_runs(_inputs(spark, data_dir, stage=True))
    return _union([M.training_curve(run.model_out) for run in runs])


def best_stump_split(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir, stage=True)
    parts = []
    for r in RECIPES.values():
        plans = i.plans.where(F.col("recipe") == r.name)
        parts.append(M.best_stump_split(i.features(r), plans, r))
    return _union(parts)


def fit_boosted_trees(spark: SparkSession, data_dir: str, recipe_name: str = "australia") -> DataFrame:
    """One pooled MLlib model over every plan of a recipe; holdout error per plan."""
    i = _inputs(spark, data_dir, stage=True)
    r = recipe(recipe_name)
    run = FO.RecipeRun(i, r)
    settings = run.plans.agg(
        F.max("n_trees").alias("n"), F.max("learning_rate").alias("lr"), F.max("max_depth").alias("d"),
        F.min("random_state").alias("seed"),
    ).first()
    depth = settings["d"] if settings["d"] is not None else M.DEFAULT_DEPTH
    split = run.split
    assembler, model = M.fit_pooled(split.where(~F.col("is_test")), r, settings["n"], settings["lr"], depth, settings["seed"])
    scored = M.score_pooled(assembler, model, split.where(F.col("is_test")), r)
    errors = scored.groupBy("plan_id").agg(F.avg(F.abs(F.col("label") - F.col("predicted_lap_s"))).alias("mae_s"))
    counts = split.groupBy("plan_id").agg(
        F.sum((~F.col("is_test")).cast("long")).alias("n_train"),
        F.sum(F.col("is_test").cast("long")).alias("n_test"),
    )
    none = F.lit(0).cast("long")
    return (
        run.plans.select("plan_id")
        .join(counts, "plan_id", "left")
        .join(errors, "plan_id", "left")
        .select("plan_id", F.coalesce("n_train", none).alias("n_train"), F.coalesce("n_test", none).alias("n_test"), "mae_s")
    )


def tune_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model setting cross-validated for every recipe; the best one of each
    recipe is written to the table ``best_settings``."""
    i = _inputs(spark, data_dir, stage=True)
    i.prepare(RECIPES.values(), splits=False)
    rows = _union([TU.tuning_rows(i.features(r), r) for r in RECIPES.values()])
    scores = staged(TU.tune_recipes(rows, i.plans, list(RECIPES.values())))
    _replace(scores.where("place = 1").drop("place"), table_path(spark, data_dir, "best_settings"))
    return scores


# -- forecasts ---------------------------------------------------------------


def _forecast(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        i = _inputs(spark, data_dir, stage=True)
        return FO.forecast(i, recipe(name), table_path(spark, data_dir, f"forecast_{name}"))

    job.__name__ = f"forecast_{name}"
    job.__doc__ = f"Finishing-order forecast of every plan of recipe {name}; writes its result tables."
    return job


forecast_australia = _forecast("australia")
forecast_china = _forecast("china")
forecast_japan = _forecast("japan")
forecast_bahrain = _forecast("bahrain")
forecast_jeddah = _forecast("jeddah")
forecast_miami = _forecast("miami")
forecast_emilia = _forecast("emilia")
forecast_monaco = _forecast("monaco")
forecast_abu_dhabi = _forecast("abu_dhabi")


def forecast_all_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return FO.forecast_all_plans(_inputs(spark, data_dir, stage=True), table_path(spark, data_dir, "forecast_all_plans"))


def forecast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return FO.forecast_summary(_inputs(spark, data_dir, stage=True), table_path(spark, data_dir, "forecast_all_plans"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forecast against the race's result; the means of each recipe are
    written to the table ``recipe_scores``."""
    i = _inputs(spark, data_dir, stage=True)
    forecasts = FO.forecast_all_plans(i, table_path(spark, data_dir, "forecast_all_plans"))
    t = i.tables
    results = P.race_classification(L.current_laps(L.laps_of_races(t.laps, i.plans), t.races))
    scores = staged(B.backtest(forecasts, results, i.entrants))
    _replace(B.recipe_scores(scores), table_path(spark, data_dir, "recipe_scores"))
    return scores


def _race_means(t: Tables) -> DataFrame:
    """What drivers really drove in the races that plans forecast."""
    return LA.driver_means(L.current_laps(L.laps_of_races(t.laps, t.forecast_plans), t.races))


def blended_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every race forecast with every recipe and blended; each plan's weights are
    written to the table ``blend_weights``."""
    t = Tables(spark, data_dir)
    runs = _runs(ForecastInputs(t, True, staged(BL.plans_for_every_recipe(t.forecast_plans))))
    forecasts = staged(BL.side_by_side(M.predictions(runs[0].fitted)))
    blended = staged(BL.blend(forecasts, t.forecast_plans, _race_means(t), t.races))
    _replace(BL.plan_weights(blended), table_path(spark, data_dir, "blend_weights"))
    return blended.drop("weights")


def _forecasts_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    forecasts = forecast_all_plans(spark, data_dir).where(F.col("predicted_lap_s").isNotNull())
    return staged(B.with_outcomes(forecasts, _race_means(t), t.races))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 90% range around every forecast; how often each recipe's ranges held is
    written to the table ``interval_coverage``."""
    ranges = staged(UN.forecast_intervals(_forecasts_with_outcomes(spark, data_dir)))
    _replace(UN.interval_coverage(ranges), table_path(spark, data_dir, "interval_coverage"))
    return ranges


def win_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return UN.win_probabilities(_forecasts_with_outcomes(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    i = _inputs(spark, data_dir)
    return D.correlation_matrix(i.features(recipe("jeddah")), FO.JEDDAH_CORRELATED)


# -- rankings and diagnostics with the closed-form stand-in prediction --------


def _stand_in(spark: SparkSession, data_dir: str) -> tuple[ForecastInputs, DataFrame]:
    i = _inputs(spark, data_dir)
    rows = i.plan_rows.withColumn("predicted_lap_s", stand_in_prediction("quali_s"))
    return i, rows


def finishing_position(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rows = _stand_in(spark, data_dir)
    return R.finishing_position(rows).select("plan_id", "driver", "predicted_lap_s", "position")


def order_with_tiebreak(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rows = _stand_in(spark, data_dir)
    return R.finishing_position(rows, tiebreak="quali_s").select(
        "plan_id", "driver", "predicted_lap_s", "quali_s", "position"
    )


def podium(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rows = _stand_in(spark, data_dir)
    return R.podium(R.finishing_position(rows)).select("plan_id", "position", "driver", "predicted_lap_s")


def _stand_in_labelled(spark: SparkSession, data_dir: str) -> tuple[ForecastInputs, DataFrame]:
    i, rows = _stand_in(spark, data_dir)
    labelled = E.entrant_labels(rows, i.means)
    return i, labelled


def holdout_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    i, rows = _stand_in_labelled(spark, data_dir)
    usable = rows.where(F.col("label").isNotNull() & F.col("predicted_lap_s").isNotNull())
    split = D.first_by_driver_holdout(usable, i.plans)
    return D.holdout_mae(split, i.plans).select("plan_id", "n_train", "n_test", "mae_s")


def driver_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    _, rows = _stand_in_labelled(spark, data_dir)
    return D.driver_residuals(rows)


def order_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.order_residuals(driver_residuals(spark, data_dir))


def pace_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    i, rows = _stand_in(spark, data_dir)
    rows = rows.join(i.lookups.select("race_id", "driver", "clean_air_pace_s"), ["race_id", "driver"], "left")
    return D.pace_effect(rows)


def team_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    i, rows = _stand_in(spark, data_dir)
    adjusted = E.rain_adjusted_qualifying(rows, i.weather, i.lookups)
    scored = adjusted.join(i.team_scores.select("race_id", "driver", "team_score"), ["race_id", "driver"], "left")
    return D.team_effect(scored)


def write_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in predictions and holdout errors written per race, read back."""
    from gridcast.plans import results

    i, rows = _stand_in(spark, data_dir)
    ranked = R.finishing_position(rows).select("plan_id", "race_id", "driver", "predicted_lap_s", "position")
    errors = holdout_mae(spark, data_dir).join(i.plans.select("plan_id", "race_id"), "plan_id")
    out = table_path(spark, data_dir, "results")
    results.write_results(ranked, errors, out)
    return results.read_predictions(spark, out)
