"""Forecast-plan entrants, their history labels and per-entrant adjustments.

A forecast plan names the race to forecast (``race_id``: its entrants,
lookups and weather) and the history session (``history_race_id``: laps that
give features and labels).  Everything here is keyed by ``(plan_id, driver)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import DRIVER_KEY
from gridcast.sources.forecasts import PLAN_WEATHER_SQL_CTE
from gridcast.sources.laps import CURRENT_LAPS_SQL
from gridcast.sources.lookups import LOOKUPS_SQL
from gridcast.sources.qualifying import ENTRANTS_SQL

PLAN_COLUMNS = [
    "plan_id",
    "race_id",
    "history_race_id",
    "recipe",
    "n_trees",
    "learning_rate",
    "max_depth",
    "test_share",
    "random_state",
    "forecast_time",
    "rain_threshold",
    "last_winner",
]


def plan_entrants(plans: DataFrame, entrants: DataFrame) -> DataFrame:
    """Every entrant of every plan's race, with the plan's settings."""
    return plans.select(*PLAN_COLUMNS).join(entrants, "race_id")


def _history(df: DataFrame, cols: list[str], prefix: str = "") -> DataFrame:
    """A per-(race, driver) table renamed so it joins on the history race."""
    return df.select(
        F.col("race_id").alias("history_race_id"), "driver", *[F.col(c).alias(prefix + c) for c in cols]
    )


def join_qualifying_laps(plan_rows: DataFrame, laps: DataFrame) -> DataFrame:
    """Lap-level training rows: each timed history lap of an entrant with the
    entrant's qualifying time (inner join, one row per plan, entrant and lap).

    The join is on ``(history race, driver)``; adaptive execution broadcasts
    the entrant side when its measured size allows and otherwise splits
    skewed lap partitions, so one driver with very many laps does not land in
    a single task.
    """
    timed = laps.where(F.col("lap_s").isNotNull()).select(
        F.col("race_id").alias("history_race_id"), "driver", "lap_number", "lap_s"
    )
    return plan_rows.join(timed, ["history_race_id", "driver"]).select(
        "plan_id", "race_id", "driver", "lap_number", "quali_s", "lap_s"
    )


def entrant_labels(plan_rows: DataFrame, means: DataFrame) -> DataFrame:
    """Each plan entrant with ``label``: the mean history lap over complete
    laps, NULL without history."""
    labels = _history(means, ["mean_lap_s"])
    return plan_rows.join(labels, ["history_race_id", "driver"], "left").withColumnRenamed("mean_lap_s", "label")


def keep_drivers_with_history(plan_rows: DataFrame, drivers: DataFrame) -> DataFrame:
    """Plan entrants with at least one complete lap in the history session."""
    return plan_rows.join(_history(drivers, []), ["history_race_id", "driver"], "left_semi")


def entrants_without_history(plan_rows: DataFrame, drivers: DataFrame) -> DataFrame:
    """Plan entrants with no complete lap in the history session (all entrants
    of a plan without a history session)."""
    return plan_rows.join(_history(drivers, []), ["history_race_id", "driver"], "left_anti")


def last_winner_flag(plan_rows: DataFrame) -> DataFrame:
    """1 when the entrant is the plan's last winner of the event (exact code
    comparison), else 0."""
    flag = F.when(F.col("driver") == F.col("last_winner"), F.lit(1)).otherwise(F.lit(0)).cast("int")
    return plan_rows.withColumn("last_winner_flag", flag)


# Recipes whose qualifying time is scaled by the driver's wet factor in rain.
RAIN_ADJUSTED_RECIPES = ("jeddah",)


def rain_adjusted_qualifying(plan_rows: DataFrame, weather: DataFrame, lookups: DataFrame) -> DataFrame:
    """Adds ``rain_probability``, ``quali_adj`` and ``quali_adj_sq``.

    For rain-adjusted recipes, when forecast rain reaches the plan's threshold
    the qualifying time is multiplied by the driver's wet factor; a missing
    factor then gives a missing time.  Other recipes keep the qualifying time.
    """
    rows = plan_rows.join(weather.select("plan_id", "rain_probability"), "plan_id", "left")
    if "wet_factor" not in rows.columns:
        rows = rows.join(lookups.select(*DRIVER_KEY, "wet_factor"), DRIVER_KEY, "left")
    wet = F.col("recipe").isin(*RAIN_ADJUSTED_RECIPES) & (F.col("rain_probability") >= F.col("rain_threshold"))
    adj = F.when(wet, F.col("quali_s") * F.col("wet_factor")).otherwise(F.col("quali_s"))
    return rows.withColumn("quali_adj", adj).withColumn("quali_adj_sq", F.col("quali_adj") * F.col("quali_adj"))


# Reference SQL (DuckDB) for the plan-entrant jobs.  ``PLAN_BASE_SQL`` opens a
# WITH clause defining current laps, entrants, history means and plan rows.
PLAN_BASE_SQL = (
    "WITH"
    + CURRENT_LAPS_SQL
    + ","
    + ENTRANTS_SQL
    + """,
means AS (
    SELECT race_id, driver, avg(lap_ms) / 1000 AS mean_lap_s
    FROM current_laps
    WHERE lap_ms IS NOT NULL AND sector1_ms IS NOT NULL AND sector2_ms IS NOT NULL AND sector3_ms IS NOT NULL
    GROUP BY race_id, driver
),
plan_rows AS (
    SELECT p.*, e.driver, e.quali_s FROM forecast_plans p JOIN entrants e ON p.race_id = e.race_id
)"""
)

JOIN_QUALIFYING_LAPS_SQL = (
    PLAN_BASE_SQL
    + """
SELECT pr.plan_id, pr.race_id, pr.driver, c.lap_number, pr.quali_s, c.lap_s
FROM plan_rows pr JOIN current_laps c ON c.race_id = pr.history_race_id AND c.driver = pr.driver
WHERE c.lap_ms IS NOT NULL
"""
)

ENTRANT_LABELS_SQL = (
    PLAN_BASE_SQL
    + """
SELECT pr.plan_id, pr.driver, m.mean_lap_s AS label
FROM plan_rows pr LEFT JOIN means m ON m.race_id = pr.history_race_id AND m.driver = pr.driver
"""
)

LABELLED_ENTRANTS_SQL = (
    PLAN_BASE_SQL
    + """
SELECT pr.plan_id, pr.driver, m.mean_lap_s AS label
FROM plan_rows pr JOIN means m ON m.race_id = pr.history_race_id AND m.driver = pr.driver
"""
)

KEEP_DRIVERS_WITH_HISTORY_SQL = (
    PLAN_BASE_SQL
    + """
SELECT pr.plan_id, pr.driver, pr.quali_s FROM plan_rows pr
WHERE EXISTS (SELECT 1 FROM means m WHERE m.race_id = pr.history_race_id AND m.driver = pr.driver)
"""
)

ENTRANTS_WITHOUT_HISTORY_SQL = (
    PLAN_BASE_SQL
    + """
SELECT pr.plan_id, pr.race_id, pr.driver, pr.quali_s FROM plan_rows pr
WHERE NOT EXISTS (SELECT 1 FROM means m WHERE m.race_id = pr.history_race_id AND m.driver = pr.driver)
"""
)

LAST_WINNER_FLAG_SQL = (
    PLAN_BASE_SQL
    + """
SELECT plan_id, driver, CASE WHEN driver = last_winner THEN 1 ELSE 0 END AS last_winner FROM plan_rows
"""
)

RAIN_ADJUSTED_QUALIFYING_SQL = (
    PLAN_BASE_SQL
    + ","
    + LOOKUPS_SQL
    + ","
    + PLAN_WEATHER_SQL_CTE
    + """,
adjusted AS (
    SELECT pr.plan_id, pr.driver, pr.quali_s, w.rain_probability,
           CASE WHEN pr.recipe = 'jeddah' AND w.rain_probability >= pr.rain_threshold
                THEN pr.quali_s * l.wet_factor ELSE pr.quali_s END AS quali_adj
    FROM plan_rows pr
    LEFT JOIN weather w ON pr.plan_id = w.plan_id
    LEFT JOIN lookups l ON pr.race_id = l.race_id AND pr.driver = l.driver
)
SELECT plan_id, driver, quali_s, rain_probability, quali_adj, quali_adj * quali_adj AS quali_adj_sq FROM adjusted
"""
)
