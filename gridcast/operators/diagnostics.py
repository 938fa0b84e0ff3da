"""Model diagnostics: holdout error, residuals, correlations and chart data.

These accept any prediction column, so they can be checked with a
closed-form stand-in prediction as well as with fitted models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.entrants import PLAN_BASE_SQL
from gridcast.operators.features import FEATURE_BASE_SQL
from gridcast.operators.ranking import STAND_IN_SQL
from gridcast.operators.split import test_size
from gridcast.sources.forecasts import PLAN_WEATHER_SQL_CTE
from gridcast.sources.lookups import LOOKUPS_SQL


def first_by_driver_holdout(labelled: DataFrame, plans: DataFrame) -> DataFrame:
    """A deterministic stand-in holdout: the first ``ceil(n * test_share)``
    labelled entrants of each plan by driver code.  Adds ``is_test``."""
    share = plans.select("plan_id", "test_share")
    w = Window.partitionBy("plan_id").orderBy("driver")
    n = F.count(F.lit(1)).over(Window.partitionBy("plan_id"))
    return (
        labelled.drop("test_share")
        .join(share, "plan_id")
        .withColumn("is_test", F.row_number().over(w) <= test_size(n, F.col("test_share")))
        .drop("test_share")
    )


def holdout_mae(split_rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Per plan: train and test counts and the mean absolute error on test
    rows (NULL without test rows).  ``split_rows`` carries ``label``,
    ``predicted_lap_s`` and ``is_test``; plans without rows report zeros."""
    stats = split_rows.groupBy("plan_id").agg(
        F.sum((~F.col("is_test")).cast("long")).alias("n_train"),
        F.sum(F.col("is_test").cast("long")).alias("n_test"),
        F.avg(F.when(F.col("is_test"), F.abs(F.col("label") - F.col("predicted_lap_s")))).alias("mae_s"),
    )
    zero = F.lit(0).cast("long")
    return (
        plans.select("plan_id")
        .join(stats, "plan_id", "left")
        .select(
            "plan_id",
            F.coalesce("n_train", zero).alias("n_train"),
            F.coalesce("n_test", zero).alias("n_test"),
            "mae_s",
        )
    )


def driver_residuals(rows: DataFrame) -> DataFrame:
    """Per plan and entrant with both a label and a prediction: label minus
    prediction."""
    return rows.where(F.col("label").isNotNull() & F.col("predicted_lap_s").isNotNull()).select(
        "plan_id", "driver", (F.col("label") - F.col("predicted_lap_s")).alias("residual")
    )


def pace_effect(rows: DataFrame) -> DataFrame:
    """Clean-air pace beside the predicted lap, per plan entrant."""
    return rows.select("plan_id", "driver", "clean_air_pace_s", "predicted_lap_s")


def team_effect(rows: DataFrame) -> DataFrame:
    """Team score, squared adjusted qualifying time and predicted lap."""
    return rows.select("plan_id", "driver", "team_score", "quali_adj_sq", "predicted_lap_s")


def correlation_matrix(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per plan and ordered pair of columns (diagonal included): the sample
    Pearson correlation over rows where both are present.  NULL when fewer
    than two such rows remain or either column is constant over them.

    One aggregation per plan computes every pair; divisions are ``try_divide``
    so a constant column yields NULL rather than an error.
    """
    aggs = []
    # Each unordered pair is computed once and reported in both orders, so
    # r(a, b) and r(b, a) are the same number.
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        n = F.count(xa)
        constant = (F.min(xa) == F.max(xa)) | (F.min(xb) == F.max(xb))
        r = F.try_divide(F.covar_samp(xa, xb), F.stddev_samp(xa) * F.stddev_samp(xb))
        aggs.append(F.when((n >= 2) & ~F.coalesce(constant, F.lit(True)), r).alias(f"_r{i}"))
    wide = rows.groupBy("plan_id").agg(*aggs)
    cells = []
    for i, (a, b) in enumerate(pairs):
        cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"_r{i}").alias("r")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), F.col(f"_r{i}").alias("r")))
    return wide.select("plan_id", F.inline(F.array(*cells)))


# Reference SQL (DuckDB) for the diagnostics over the closed-form stand-in
# prediction.
_LABELLED_STAND_IN_SQL = (
    PLAN_BASE_SQL
    + ","
    + STAND_IN_SQL
    + """,
labelled AS (
    SELECT s.plan_id, s.race_id, s.driver, s.test_share, s.predicted_lap_s, m.mean_lap_s AS label
    FROM stand_in s LEFT JOIN means m ON m.race_id = s.history_race_id AND m.driver = s.driver
)"""
)

HOLDOUT_MAE_SQL = (
    _LABELLED_STAND_IN_SQL
    + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY driver) AS rn,
           count(*) OVER (PARTITION BY plan_id) AS n
    FROM labelled WHERE label IS NOT NULL AND predicted_lap_s IS NOT NULL
),
marked AS (SELECT *, rn <= ceil(n * test_share) AS is_test FROM ranked)
SELECT p.plan_id,
       coalesce(sum(CASE WHEN NOT m.is_test THEN 1 ELSE 0 END), 0)::BIGINT AS n_train,
       coalesce(sum(CASE WHEN m.is_test THEN 1 ELSE 0 END), 0)::BIGINT AS n_test,
       avg(CASE WHEN m.is_test THEN abs(m.label - m.predicted_lap_s) END) AS mae_s
FROM forecast_plans p LEFT JOIN marked m ON p.plan_id = m.plan_id
GROUP BY p.plan_id
"""
)

DRIVER_RESIDUALS_SQL = (
    _LABELLED_STAND_IN_SQL
    + """
SELECT plan_id, driver, label - predicted_lap_s AS residual
FROM labelled WHERE label IS NOT NULL AND predicted_lap_s IS NOT NULL
"""
)

ORDER_RESIDUALS_SQL = (
    _LABELLED_STAND_IN_SQL
    + """
SELECT plan_id, driver, label - predicted_lap_s AS residual,
       CAST(row_number() OVER (PARTITION BY plan_id ORDER BY label - predicted_lap_s, driver) AS INTEGER) AS rank
FROM labelled WHERE label IS NOT NULL AND predicted_lap_s IS NOT NULL
"""
)

PACE_EFFECT_SQL = (
    PLAN_BASE_SQL
    + ","
    + STAND_IN_SQL
    + ","
    + LOOKUPS_SQL
    + """
SELECT s.plan_id, s.driver, l.clean_air_pace_s, s.predicted_lap_s
FROM stand_in s LEFT JOIN lookups l ON s.race_id = l.race_id AND s.driver = l.driver
"""
)

TEAM_EFFECT_SQL = (
    PLAN_BASE_SQL
    + ","
    + STAND_IN_SQL
    + ","
    + LOOKUPS_SQL
    + ","
    + PLAN_WEATHER_SQL_CTE
    + """
SELECT s.plan_id, s.driver, t.team_score,
       power(CASE WHEN s.recipe = 'jeddah' AND w.rain_probability >= s.rain_threshold
                  THEN s.quali_s * l.wet_factor ELSE s.quali_s END, 2) AS quali_adj_sq,
       s.predicted_lap_s
FROM stand_in s
LEFT JOIN weather w ON w.plan_id = s.plan_id
LEFT JOIN lookups l ON l.race_id = s.race_id AND l.driver = s.driver
LEFT JOIN driver_team_scores t ON t.race_id = s.race_id AND t.driver = s.driver
"""
)

# Columns of the jeddah feature table that are correlated pairwise.
JEDDAH_CORRELATED = [
    "quali_adj_sq",
    "team_score",
    "rain_probability",
    "temperature_c",
    "total_sector_s",
    "season_pace_s",
    "label",
]

_JEDDAH_PAIRS_SQL = "\nUNION ALL\n".join(
    f"""SELECT plan_id, '{a}' AS col_a, '{b}' AS col_b,
       CASE WHEN count({a} + {b}) < 2
              OR stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) = 0
              OR stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL
            ELSE corr({a}, {b}) END AS r
FROM jeddah GROUP BY plan_id"""
    for a in JEDDAH_CORRELATED
    for b in JEDDAH_CORRELATED
)

CORRELATION_MATRIX_SQL = (
    FEATURE_BASE_SQL
    + """,
jeddah AS (
    SELECT plan_id, coalesce(quali_adj_sq, 0) AS quali_adj_sq, coalesce(team_score, 0) AS team_score,
           coalesce(rain_probability, 0) AS rain_probability, coalesce(temperature_c, 0) AS temperature_c,
           coalesce(total_sector_s, 0) AS total_sector_s, coalesce(season_pace_s, 0) AS season_pace_s, label
    FROM unfilled WHERE recipe = 'jeddah'
)
"""
    + _JEDDAH_PAIRS_SQL
    + "\n"
)
