"""Race pace in clean air and behind other cars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import DRIVER_KEY, LAP_KEY
from gridcast.operators.laps import mean_seconds
from gridcast.sources.laps import CURRENT_LAPS_SQL

#: A car that crossed the line at most this long before is in the way.
GAP_MICROS = 2_000_000


def in_traffic(laps: DataFrame) -> DataFrame:
    """Laps of race sessions with ``traffic``: whether another driver ended any lap
    at the same moment or up to two seconds earlier.

    Such a lap ends in the same stretch of two seconds or in the one before, so
    laps meet by race and stretch, which spreads even the longest race over many
    tasks and never gathers more than passes the line in four seconds.
    """
    raced = laps.where(F.col("session") == "R").select(*LAP_KEY, "lap_s", F.unix_micros("lap_end").alias("ended"))
    stretch = F.floor(F.col("ended") / GAP_MICROS)
    cars = (
        raced.select("race_id", F.explode(F.array(stretch, stretch + 1)).alias("stretch"), F.struct("driver", "ended").alias("car"))
        .groupBy("race_id", "stretch")
        .agg(F.collect_list("car").alias("cars"))
    )
    since = F.col("ended") - GAP_MICROS
    ahead = F.exists("cars", lambda car: (car["driver"] != F.col("driver")) & car["ended"].between(since, F.col("ended")))
    return raced.withColumn("stretch", stretch).join(cars, ["race_id", "stretch"]).select(*LAP_KEY, "lap_s", ahead.alias("traffic"))


def clean_air_pace(laps: DataFrame, lap_status: DataFrame) -> DataFrame:
    """Per driver of each race session, laps and mean lap in clean air and in
    traffic, over timed laps without a pit visit or flag."""
    marked = lap_status.where(F.coalesce("pit_in", "pit_out").isNotNull() | F.col("track_status").isNotNull())
    undisturbed = in_traffic(laps).where(F.col("lap_s").isNotNull()).join(marked.select(*LAP_KEY), LAP_KEY, "left_anti")
    return (
        undisturbed.withColumn("clean_s", F.when(~F.col("traffic"), F.col("lap_s")))
        .withColumn("traffic_s", F.when(F.col("traffic"), F.col("lap_s")))
        .groupBy(*DRIVER_KEY)
        .agg(
            F.count("clean_s").alias("clean_air_laps"),
            mean_seconds("clean_s").alias("clean_air_pace_s"),
            F.count("traffic_s").alias("traffic_laps"),
            mean_seconds("traffic_s").alias("traffic_pace_s"),
        )
    )


# Reference SQL (DuckDB) over the input tables.
CLEAN_AIR_PACE_SQL = (
    "WITH" + CURRENT_LAPS_SQL + """,
raced AS (SELECT race_id, driver, lap_number, lap_ms, lap_end FROM current_laps WHERE "session" = 'R'),
behind AS (
    SELECT DISTINCT a.race_id, a.driver, a.lap_number
    FROM raced a JOIN raced b ON a.race_id = b.race_id AND a.driver <> b.driver
        AND b.lap_end BETWEEN a.lap_end - INTERVAL 2 SECOND AND a.lap_end
),
marked AS (
    SELECT DISTINCT race_id, driver, lap_number FROM lap_status
    WHERE pit_in IS NOT NULL OR pit_out IS NOT NULL OR track_status IS NOT NULL
),
undisturbed AS (
    SELECT r.race_id, r.driver, r.lap_ms, b.driver IS NOT NULL AS traffic
    FROM raced r
    LEFT JOIN behind b ON b.race_id = r.race_id AND b.driver = r.driver AND b.lap_number = r.lap_number
    ANTI JOIN marked m ON m.race_id = r.race_id AND m.driver = r.driver AND m.lap_number = r.lap_number
    WHERE r.lap_ms IS NOT NULL
)
SELECT race_id, driver, count(*) FILTER (WHERE NOT traffic) AS clean_air_laps,
       avg(lap_ms) FILTER (WHERE NOT traffic) / 1000 AS clean_air_pace_s,
       count(*) FILTER (WHERE traffic) AS traffic_laps, avg(lap_ms) FILTER (WHERE traffic) / 1000 AS traffic_pace_s
FROM undisturbed GROUP BY race_id, driver
"""
)
