"""Recipe feature tables, median imputation and their long forms.

A feature table has one row per plan entrant (per plan, entrant and history
lap for lap-level recipes) with the recipe's features in order and the label
(mean history lap, or the lap time itself for lap-level recipes).  Only the
joins a recipe needs are added to its plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import DRIVER_KEY
from gridcast.operators.entrants import (
    JOIN_QUALIFYING_LAPS_SQL,
    PLAN_BASE_SQL,
    RAIN_ADJUSTED_RECIPES,
    join_qualifying_laps,
    keep_drivers_with_history,
    plan_entrants,
)
from gridcast.operators.laps import COMPLETE_LAP_SQL
from gridcast.plans.recipes import MEDIAN_FILLED, RECIPES, Recipe
from gridcast.sources.forecasts import PLAN_WEATHER_SQL_CTE
from gridcast.sources.lookups import LOOKUPS_SQL

KEY_COLUMNS = ["plan_id", "race_id", "driver"]
HISTORY_COLUMNS = ("sector1_s", "sector2_s", "sector3_s", "total_sector_s")
LOOKUP_FEATURES = ("wet_factor", "season_points", "season_pace_s", "clean_air_pace_s", "position_change")
WEATHER_FEATURES = ("rain_probability", "temperature_c")


def unfilled_features(
    recipe: Recipe,
    plans: DataFrame,
    entrants: DataFrame,
    laps: DataFrame,
    means: DataFrame,
    drivers: DataFrame,
    lookups: DataFrame,
    team_scores: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """The recipe's feature rows before any filling, for the given plans."""
    plans = plans.where(F.col("recipe") == recipe.name)
    rows = plan_entrants(plans, entrants)
    if recipe.lap_level:
        return join_qualifying_laps(rows, laps).withColumnRenamed("lap_s", "label")

    if recipe.rows == "history":
        rows = keep_drivers_with_history(rows, drivers)
    wanted = set(recipe.features)
    hist = [c for c in HISTORY_COLUMNS if c in wanted]
    history = means.select(
        F.col("race_id").alias("history_race_id"), "driver", F.col("mean_lap_s").alias("label"), *hist
    )
    rows = rows.join(history, ["history_race_id", "driver"], "left")
    if recipe.rows == "labelled":
        rows = rows.where(F.col("label").isNotNull())

    adjusted = wanted & {"quali_adj", "quali_adj_sq"}
    needs_wet = adjusted and recipe.name in RAIN_ADJUSTED_RECIPES
    look = [c for c in LOOKUP_FEATURES if c in wanted or (c == "wet_factor" and needs_wet)]
    if look:
        rows = rows.join(lookups.select(*DRIVER_KEY, *look), DRIVER_KEY, "left")
    if "team_score" in wanted:
        rows = rows.join(team_scores.select(*DRIVER_KEY, "team_score"), DRIVER_KEY, "left")
    if wanted & set(WEATHER_FEATURES) or adjusted:
        rows = rows.join(weather.select("plan_id", *WEATHER_FEATURES), "plan_id", "left")
    if adjusted:
        if needs_wet:
            wet = F.col("rain_probability") >= F.col("rain_threshold")
            adj = F.when(wet, F.col("quali_s") * F.col("wet_factor")).otherwise(F.col("quali_s"))
        else:
            adj = F.col("quali_s")
        rows = rows.withColumn("quali_adj", adj).withColumn("quali_adj_sq", F.col("quali_adj") * F.col("quali_adj"))

    extra = ["quali_adj_raw"] if recipe.tiebreak == "quali_adj_raw" else []
    if extra:
        rows = rows.withColumn("quali_adj_raw", F.col("quali_adj"))
    return rows.select(*KEY_COLUMNS, *recipe.features, *extra, "label")


def median_table(rows: DataFrame, features: tuple[str, ...] | list[str]) -> DataFrame:
    """Per plan, the exact median of each feature over the plan's rows (the
    mean of the two middle values for an even count; NULL when all are NULL).

    Grouping is per plan; a plan's rows are its entrants, a bounded set."""
    return rows.groupBy("plan_id").agg(
        *[F.median(F.col(f).cast("double")).alias(f"_median_{f}") for f in features]
    )


def fill_features(rows: DataFrame, recipe: Recipe) -> DataFrame:
    """Fill missing features by the recipe's rule; the label is never filled."""
    features = list(recipe.features)
    if recipe.fill == "zero":
        return rows.fillna(0, subset=features)
    if recipe.fill == "median":
        medians = median_table(rows, features)
        filled = rows.join(medians, "plan_id", "left")
        cols = []
        for c in rows.columns:
            if c in features:
                cols.append(F.coalesce(F.col(c), F.col(f"_median_{c}"), F.lit(0.0)).alias(c))
            else:
                cols.append(F.col(c))
        return filled.select(*cols)
    return rows


def long_features(rows: DataFrame, features: tuple[str, ...] | list[str], value_name: str) -> DataFrame:
    """Unpivot feature columns to ``(plan_id, driver, feature, <value_name>)``."""
    return rows.select(
        "plan_id", "driver", *[F.col(f).cast("double").alias(f) for f in features]
    ).unpivot(["plan_id", "driver"], list(features), "feature", value_name)


def feature_medians(rows: DataFrame, features: tuple[str, ...] | list[str]) -> DataFrame:
    """Long form of :func:`median_table`: one row per plan and feature."""
    wide = median_table(rows, features)
    return wide.unpivot(
        ["plan_id"], [f"_median_{f}" for f in features], "feature", "median"
    ).select("plan_id", F.regexp_replace("feature", "^_median_", "").alias("feature"), "median")


def impute_median_long(rows: DataFrame, features: tuple[str, ...] | list[str]) -> DataFrame:
    """Per plan, driver and feature: the unfilled value and the value after
    median filling (0 where the plan's median is NULL)."""
    raw = long_features(rows, features, "raw")
    med = feature_medians(rows, features)
    return raw.join(med, ["plan_id", "feature"], "left").select(
        "plan_id",
        "driver",
        "feature",
        "raw",
        F.coalesce(F.col("raw"), F.col("median"), F.lit(0.0)).alias("value"),
    )


# Reference SQL (DuckDB) for the feature tables.  ``FEATURE_BASE_SQL`` opens a
# WITH clause ending in ``feat``: every plan entrant with every candidate
# feature before filling and its history label (NULL without history, which
# is also how "entrants with history" are told apart).
FEATURE_BASE_SQL = (
    PLAN_BASE_SQL
    + ","
    + LOOKUPS_SQL
    + ","
    + PLAN_WEATHER_SQL_CTE
    + f""",
history AS (
    SELECT race_id, driver, avg(sector1_ms) / 1000 AS sector1_s, avg(sector2_ms) / 1000 AS sector2_s,
           avg(sector3_ms) / 1000 AS sector3_s,
           avg(sector1_ms) / 1000 + avg(sector2_ms) / 1000 + avg(sector3_ms) / 1000 AS total_sector_s
    FROM current_laps WHERE {COMPLETE_LAP_SQL}
    GROUP BY race_id, driver
),
feat AS (
    SELECT pr.plan_id, pr.race_id, pr.driver, pr.recipe, pr.quali_s,
           h.sector1_s, h.sector2_s, h.sector3_s, h.total_sector_s, m.mean_lap_s AS label,
           l.wet_factor, l.season_points, l.season_pace_s, l.clean_air_pace_s, l.position_change,
           t.team_score, w.rain_probability, w.temperature_c,
           CASE WHEN pr.recipe = 'jeddah' AND w.rain_probability >= pr.rain_threshold
                THEN pr.quali_s * l.wet_factor ELSE pr.quali_s END AS quali_adj
    FROM plan_rows pr
    LEFT JOIN means m ON m.race_id = pr.history_race_id AND m.driver = pr.driver
    LEFT JOIN history h ON h.race_id = pr.history_race_id AND h.driver = pr.driver
    LEFT JOIN lookups l ON l.race_id = pr.race_id AND l.driver = pr.driver
    LEFT JOIN driver_team_scores t ON t.race_id = pr.race_id AND t.driver = pr.driver
    LEFT JOIN weather w ON w.plan_id = pr.plan_id
),
unfilled AS (
    SELECT *, quali_adj * quali_adj AS quali_adj_sq FROM feat
    WHERE recipe IN ('china', 'japan', 'bahrain', 'miami', 'emilia')
       OR (recipe IN ('jeddah', 'monaco', 'abu_dhabi') AND label IS NOT NULL)
)"""
)


def _zero_filled_sql(name: str) -> str:
    cols = ", ".join(f"coalesce({f}, 0) AS {f}" for f in RECIPES[name].features)
    return f"{FEATURE_BASE_SQL}\nSELECT plan_id, race_id, driver, {cols}, label FROM unfilled WHERE recipe = '{name}'\n"


def _median_filled_sql(name: str, extra: str = "") -> str:
    cols = ", ".join(
        f"coalesce({f}, median({f}) OVER (PARTITION BY plan_id), 0) AS {f}" for f in RECIPES[name].features
    )
    return f"{FEATURE_BASE_SQL}\nSELECT plan_id, race_id, driver, {cols}, {extra}label FROM unfilled WHERE recipe = '{name}'\n"


FEATURES_AUSTRALIA_SQL = (
    "SELECT plan_id, race_id, driver, lap_number, quali_s, lap_s AS label FROM (\n"
    + JOIN_QUALIFYING_LAPS_SQL
    + ") WHERE plan_id IN (SELECT plan_id FROM forecast_plans WHERE recipe = 'australia')\n"
)
FEATURES_CHINA_SQL = _zero_filled_sql("china")
FEATURES_JAPAN_SQL = _zero_filled_sql("japan")
FEATURES_BAHRAIN_SQL = _zero_filled_sql("bahrain")
FEATURES_JEDDAH_SQL = _zero_filled_sql("jeddah")
FEATURES_MIAMI_SQL = _median_filled_sql("miami")
FEATURES_EMILIA_SQL = _median_filled_sql("emilia")
FEATURES_MONACO_SQL = _median_filled_sql("monaco")
FEATURES_ABU_DHABI_SQL = _median_filled_sql("abu_dhabi", "quali_adj AS quali_adj_raw, ")

# Long form of the unfilled features of the median-filled recipes.
_UNFILLED_LONG_SQL = "\nUNION ALL\n".join(
    f"SELECT plan_id, driver, '{f}' AS feature, CAST({f} AS DOUBLE) AS raw FROM unfilled WHERE recipe = '{name}'"
    for name in MEDIAN_FILLED
    for f in RECIPES[name].features
)

FEATURE_MEDIANS_SQL = (
    FEATURE_BASE_SQL
    + f""",
unfilled_long AS (
{_UNFILLED_LONG_SQL}
)
SELECT plan_id, feature, median(raw) AS median FROM unfilled_long GROUP BY plan_id, feature
"""
)

IMPUTE_MEDIAN_SQL = (
    FEATURE_BASE_SQL
    + f""",
unfilled_long AS (
{_UNFILLED_LONG_SQL}
)
SELECT plan_id, driver, feature, raw,
       coalesce(raw, median(raw) OVER (PARTITION BY plan_id, feature), 0) AS value
FROM unfilled_long
"""
)

TRAINING_ROW_COUNTS_SQL = (
    FEATURE_BASE_SQL
    + """,
lap_rows AS (
    SELECT pr.plan_id, pr.driver, pr.quali_s FROM plan_rows pr
    JOIN current_laps c ON c.race_id = pr.history_race_id AND c.driver = pr.driver
    WHERE pr.recipe = 'australia' AND c.lap_ms IS NOT NULL
),
per_plan AS (
    SELECT plan_id, count(DISTINCT driver) AS entrants, count(quali_s) AS training_rows FROM lap_rows GROUP BY plan_id
    UNION ALL
    SELECT plan_id, count(*) AS entrants, count(label) AS training_rows FROM unfilled GROUP BY plan_id
)
SELECT p.plan_id, p.recipe, coalesce(c.entrants, 0) AS entrants, coalesce(c.training_rows, 0) AS training_rows,
       CASE WHEN coalesce(c.training_rows, 0) = 0 THEN 'empty'
            WHEN coalesce(c.training_rows, 0) = 1 THEN 'too_small' ELSE 'ok' END AS status
FROM forecast_plans p LEFT JOIN per_plan c ON c.plan_id = p.plan_id
"""
)
