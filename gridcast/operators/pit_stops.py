"""What pit stops cost in time and places."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import DRIVER_KEY, LAP_KEY, ms_to_seconds, trimmed
from gridcast.operators.laps import lap_ms
from gridcast.sources.laps import CURRENT_LAPS_SQL


def lap_places(laps: DataFrame) -> DataFrame:
    """Each lap's ``place``: 1 plus the cars that ended the lap of the same number
    earlier.  A window holds one lap of each driver."""
    return laps.select(*LAP_KEY, F.rank().over(Window.partitionBy("race_id", "lap_number").orderBy("lap_end")).alias("place"))


def pit_stop_cost(laps: DataFrame, lap_status: DataFrame) -> DataFrame:
    """Per lap of a race session on which the car entered the pits: the time in
    the pit lane, the time lost against the driver's median undisturbed lap, and
    the places lost since the lap before (negative if gained).

    Undisturbed laps have neither a pit visit nor a flag.  Their median is exact
    and comes from mergeable counts of lap times, so the laps of a very long race
    never meet in one task.
    """
    raced = laps.where(F.col("session") == "R")
    status = lap_status.select(*LAP_KEY, "pit_in", "pit_out", "track_status").dropDuplicates(LAP_KEY)
    rows = raced.select(*LAP_KEY, lap_ms("lap_s").alias("ms")).join(status, LAP_KEY, "left")
    undisturbed = rows.where(F.coalesce("pit_in", "pit_out").isNull() & F.col("track_status").isNull())
    usual = undisturbed.groupBy(*DRIVER_KEY).agg(F.median("ms").alias("usual_ms"))
    places = lap_places(raced)
    before = places.select(*DRIVER_KEY, (F.col("lap_number") + 1).alias("lap_number"), F.col("place").alias("place_before"))
    in_pits = F.unix_micros("pit_out") - F.unix_micros("pit_in")
    return (
        rows.where(F.col("pit_in").isNotNull())
        .join(places, LAP_KEY)
        .join(before, LAP_KEY, "left")
        .join(usual, DRIVER_KEY, "left")
        .select(
            *LAP_KEY,
            F.row_number().over(Window.partitionBy(*DRIVER_KEY).orderBy("lap_number")).alias("stop"),
            (in_pits / F.lit(1_000_000)).alias("pit_lane_s"),
            ms_to_seconds(F.col("ms") - F.col("usual_ms")).alias("time_lost_s"),
            (F.col("place") - F.col("place_before")).alias("places_lost"),
        )
    )


def stop_cost_by_event(stops: DataFrame, races: DataFrame) -> DataFrame:
    """What a stop usually costs at each series' events."""
    event = F.lower(trimmed("event_name")).alias("event")
    return (
        stops.join(races.select("race_id", "series", event), "race_id")
        .groupBy("series", "event")
        .agg(
            F.count(F.lit(1)).alias("stops"),
            F.avg("time_lost_s").alias("mean_time_lost_s"),
            F.avg("places_lost").alias("mean_places_lost"),
        )
    )


# Reference SQL (DuckDB) over the input tables.
PIT_STOP_COST_SQL = (
    "WITH" + CURRENT_LAPS_SQL + """,
raced AS (SELECT race_id, driver, lap_number, lap_ms, lap_end FROM current_laps WHERE "session" = 'R'),
status AS (SELECT DISTINCT race_id, driver, lap_number, pit_in, pit_out, track_status FROM lap_status),
usual AS (
    SELECT r.race_id, r.driver, median(r.lap_ms) AS usual_ms
    FROM raced r
    LEFT JOIN status s ON s.race_id = r.race_id AND s.driver = r.driver AND s.lap_number = r.lap_number
    WHERE s.pit_in IS NULL AND s.pit_out IS NULL AND s.track_status IS NULL
    GROUP BY r.race_id, r.driver
),
places AS (
    SELECT race_id, driver, lap_number,
           1 + (SELECT count(*) FROM raced o WHERE o.race_id = r.race_id AND o.lap_number = r.lap_number
                AND o.lap_end < r.lap_end) AS place
    FROM raced r
)
SELECT r.race_id, r.driver, r.lap_number,
       row_number() OVER (PARTITION BY r.race_id, r.driver ORDER BY r.lap_number) AS stop,
       (epoch_us(s.pit_out) - epoch_us(s.pit_in)) / 1000000 AS pit_lane_s,
       (r.lap_ms - u.usual_ms) / 1000 AS time_lost_s, p.place - b.place AS places_lost
FROM raced r
JOIN status s ON s.race_id = r.race_id AND s.driver = r.driver AND s.lap_number = r.lap_number AND s.pit_in IS NOT NULL
JOIN places p ON p.race_id = r.race_id AND p.driver = r.driver AND p.lap_number = r.lap_number
LEFT JOIN places b ON b.race_id = r.race_id AND b.driver = r.driver AND b.lap_number = r.lap_number - 1
LEFT JOIN usual u ON u.race_id = r.race_id AND u.driver = r.driver
"""
)
