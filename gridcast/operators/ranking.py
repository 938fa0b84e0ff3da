"""Finishing orders, podiums and residual rankings.

Orders are windows partitioned by plan; a plan's rows are its entrants, a
bounded set, and every ordering ends with the driver code so that tied
predictions still get distinct, reproducible places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.operators.entrants import PLAN_BASE_SQL


def finishing_position(preds: DataFrame, tiebreak: str | None = None, value: str = "predicted_lap_s") -> DataFrame:
    """Adds ``position`` 1..n per plan: prediction ascending (missing last),
    then ``tiebreak`` ascending (missing last) if given, then driver."""
    keys = [F.col(value).asc_nulls_last()]
    if tiebreak:
        keys.append(F.col(tiebreak).asc_nulls_last())
    keys.append(F.col("driver").asc())
    w = Window.partitionBy("plan_id").orderBy(*keys)
    return preds.withColumn("position", F.row_number().over(w).cast("int"))


def podium(ranked: DataFrame, places: int = 3) -> DataFrame:
    """The first ``places`` rows of each plan's order (fewer if the plan has
    fewer entrants)."""
    return ranked.where(F.col("position") <= places)


def podium_columns(ranked: DataFrame) -> DataFrame:
    """One row per plan with the drivers in places 1, 2 and 3 (NULL when absent)."""
    top = podium(ranked)
    return top.groupBy("plan_id").agg(
        *[F.max(F.when(F.col("position") == p, F.col("driver"))).alias(f"p{p}") for p in (1, 2, 3)]
    )


def order_residuals(residuals: DataFrame) -> DataFrame:
    """Adds ``rank`` 1..n per plan by signed residual ascending (most
    over-predicted first), then driver."""
    w = Window.partitionBy("plan_id").orderBy(F.col("residual").asc(), F.col("driver").asc())
    return residuals.withColumn("rank", F.row_number().over(w).cast("int"))


# Reference SQL (DuckDB) for the orders built on the closed-form stand-in
# prediction (see ``gridcast.functions.stand_in_prediction``).
STAND_IN_SQL = """
stand_in AS (
    SELECT pr.*, (4000 + floor(round(pr.quali_s * 1000) / 100) * 100) / 1000.0::DOUBLE AS predicted_lap_s
    FROM plan_rows pr
)"""

FINISHING_POSITION_SQL = (
    PLAN_BASE_SQL
    + ","
    + STAND_IN_SQL
    + """
SELECT plan_id, driver, predicted_lap_s,
       CAST(row_number() OVER (PARTITION BY plan_id ORDER BY predicted_lap_s ASC NULLS LAST, driver) AS INTEGER)
           AS position
FROM stand_in
"""
)

ORDER_WITH_TIEBREAK_SQL = (
    PLAN_BASE_SQL
    + ","
    + STAND_IN_SQL
    + """
SELECT plan_id, driver, predicted_lap_s, quali_s,
       CAST(row_number() OVER (PARTITION BY plan_id
                               ORDER BY predicted_lap_s ASC NULLS LAST, quali_s ASC NULLS LAST, driver) AS INTEGER)
           AS position
FROM stand_in
"""
)

PODIUM_SQL = (
    PLAN_BASE_SQL
    + ","
    + STAND_IN_SQL
    + """
SELECT plan_id, position, driver, predicted_lap_s FROM (
    SELECT plan_id, driver, predicted_lap_s,
           CAST(row_number() OVER (PARTITION BY plan_id ORDER BY predicted_lap_s ASC NULLS LAST, driver) AS INTEGER)
               AS position
    FROM stand_in)
WHERE position <= 3
"""
)

# The prediction table written by the result writer and read back: the
# finishing positions with each plan's race.
WRITE_RESULTS_SQL = (
    PLAN_BASE_SQL
    + ","
    + STAND_IN_SQL
    + """
SELECT plan_id, race_id, driver, predicted_lap_s,
       CAST(row_number() OVER (PARTITION BY plan_id ORDER BY predicted_lap_s ASC NULLS LAST, driver) AS INTEGER)
           AS position
FROM stand_in
"""
)
