"""Qualifying sheets: resolving entrants to driver codes.

A sheet lists each entrant either by three-letter code or by full name as
typed.  Names resolve through ``driver_names`` by exact comparison (case,
spacing and accents matter); several spellings may map to one code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_driver_code(qualifying: DataFrame, driver_names: DataFrame) -> DataFrame:
    """Every qualifying row that carries a full name, with the code it maps to
    (NULL for an unknown name).  Repeated rows are kept."""
    names = driver_names.select("driver_name", F.col("driver").alias("driver_code"))
    return (
        qualifying.where(F.col("driver_name").isNotNull())
        .join(names, "driver_name", "left")
        .select("race_id", "driver_name", "quali_s", "driver_code")
    )


def resolve_codes(qualifying: DataFrame, driver_names: DataFrame) -> DataFrame:
    """Qualifying rows with ``code``: the given code, else the code of the name
    (NULL when neither resolves)."""
    names = driver_names.select(F.col("driver_name").alias("_name"), F.col("driver").alias("_named_code"))
    return (
        qualifying.join(names, qualifying["driver_name"] == names["_name"], "left")
        .withColumn("code", F.coalesce(F.col("driver"), F.col("_named_code")))
        .drop("_name", "_named_code")
    )


def entrants(qualifying: DataFrame, driver_names: DataFrame) -> DataFrame:
    """One entrant row per race and driver code: the smallest qualifying time
    among that driver's rows (NULL when none has a time).  Repeated rows and
    several spellings of one driver collapse."""
    return (
        resolve_codes(qualifying, driver_names)
        .where(F.col("code").isNotNull())
        .groupBy("race_id", F.col("code").alias("driver"))
        .agg(F.min("quali_s").alias("quali_s"))
    )


def unresolved_qualifying(qualifying: DataFrame, driver_names: DataFrame) -> DataFrame:
    """Qualifying rows whose entrant cannot be resolved to a code."""
    return (
        resolve_codes(qualifying, driver_names)
        .where(F.col("code").isNull())
        .drop("code")
        .withColumn("reason", F.lit("unresolved_driver"))
    )


def ingest_qualifying(
    qualifying: DataFrame, driver_names: DataFrame, path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """Validate qualifying into the entrant table; optionally store it and the
    rows that could not be resolved."""
    result = entrants(qualifying, driver_names)
    if quarantine_path:
        unresolved_qualifying(qualifying, driver_names).write.mode("overwrite").parquet(quarantine_path)
    if path:
        result.write.mode("overwrite").parquet(path)
        return result.sparkSession.read.parquet(path)
    return result


# Reference SQL (DuckDB): the entrant table as a common table expression.
ENTRANTS_SQL = """
entrants AS (
    SELECT q.race_id, coalesce(q.driver, n.driver) AS driver, min(q.quali_s) AS quali_s
    FROM qualifying q LEFT JOIN driver_names n ON q.driver_name = n.driver_name
    WHERE coalesce(q.driver, n.driver) IS NOT NULL
    GROUP BY q.race_id, coalesce(q.driver, n.driver)
)"""

INGEST_QUALIFYING_SQL = "WITH" + ENTRANTS_SQL + "\nSELECT race_id, driver, quali_s FROM entrants\n"

MAP_DRIVER_CODE_SQL = """
SELECT q.race_id, q.driver_name, q.quali_s, n.driver AS driver_code
FROM qualifying q LEFT JOIN driver_names n ON q.driver_name = n.driver_name
WHERE q.driver_name IS NOT NULL
"""
