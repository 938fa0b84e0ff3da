"""How drivers do in the rain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import DRIVER_KEY
from gridcast.operators.laps import COMPLETE_LAP_SQL, complete, lap_ms
from gridcast.sources.forecasts import PLAN_WEATHER_SQL_CTE, latest_forecast, parsed_slots, slot_time
from gridcast.sources.laps import CURRENT_LAPS_SQL
from gridcast.sources.qualifying import ENTRANTS_SQL

#: Rain probability from which a lap counts as wet.
WET = 0.75
#: A forecast slot speaks for the time until the next one.
SLOT_HOURS = 3


def _period(time: Column) -> Column:
    """Wall-clock time in whole periods of a slot's length."""
    hours = F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), time)
    return F.floor(hours / SLOT_HOURS)


def slots_by_period(forecasts: DataFrame) -> DataFrame:
    """The slots of each race's last stored forecast that may speak for laps of a
    period: those that began in it or in the one before."""
    slots = latest_forecast(forecasts).select("race_id", F.posexplode(parsed_slots("payload")).alias("position", "slot"))
    slots = slots.withColumn("began", slot_time(F.col("slot")["dt_txt"])).where(F.col("began").isNotNull())
    own = _period(F.col("began"))
    slot = F.struct("began", (-F.col("position")).alias("order"), F.col("slot")["pop"].alias("rain"))
    return (
        slots.withColumn("period", F.explode(F.array(own, own + 1)))
        .groupBy("race_id", "period")
        .agg(F.collect_list(slot).alias("slots"))
    )


def wet_or_dry(laps: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Laps with ``wet``, by the race's last stored forecast: the latest slot up to
    the lap's end counts, if it began less than three hours before.  Laps without
    such a slot, or without its rain probability, are left out.

    A lap meets one row, with the few slots around its time.
    """
    ended = F.col("lap_end").cast("timestamp_ntz")
    length = F.expr(f"INTERVAL {SLOT_HOURS} HOURS")
    current = F.filter("slots", lambda s: (s["began"] <= ended) & (s["began"] > ended - length))
    rain = F.array_max(current)["rain"]
    near = laps.withColumn("period", _period(ended)).join(slots_by_period(forecasts), ["race_id", "period"])
    return near.withColumn("wet", rain >= WET).where(F.col("wet").isNotNull()).drop("slots", "period")


def wet_factors(entrants: DataFrame, laps: DataFrame, races: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per race entrant, how much the driver's pace in the rain differs from that in
    the dry, over all races that started strictly earlier: below 1 for a driver who
    is better in the rain.

    Each lap counts relative to the mean lap of the same race in the same weather.
    Laps are summed per race, driver and weather first; running sums over a driver's
    earlier races then give every race its history in one pass.
    """
    raced = complete(laps.where(F.col("session") == "R")).select(*DRIVER_KEY, "lap_end", lap_ms("lap_s").alias("ms"))
    sums = wet_or_dry(raced, forecasts).groupBy(*DRIVER_KEY, "wet").agg(F.sum("ms").alias("ms"), F.count(F.lit(1)).alias("n"))
    weather = Window.partitionBy("race_id", "wet")
    relative = sums.withColumn("relative", F.col("ms") * F.sum("n").over(weather) / F.sum("ms").over(weather))

    def of(wet: bool, column: str) -> Column:
        return F.sum(F.when(F.col("wet") == wet, F.col(column)))

    driven = relative.groupBy(*DRIVER_KEY).agg(
        of(True, "n").alias("wet_n"),
        of(True, "relative").alias("wet_time"),
        of(False, "n").alias("dry_n"),
        of(False, "relative").alias("dry_time"),
    )
    starts = races.select("race_id", F.unix_micros("start_time").alias("start"))
    earlier = Window.partitionBy("driver").orderBy("start").rangeBetween(Window.unboundedPreceding, -1)
    before = {c: F.sum(c).over(earlier) for c in ("wet_n", "wet_time", "dry_n", "dry_time")}
    return (
        entrants.select(*DRIVER_KEY, F.lit(True).alias("entered"))
        .join(driven, DRIVER_KEY, "full")
        .join(starts, "race_id")
        .select(
            *DRIVER_KEY,
            "entered",
            F.coalesce(before["wet_n"], F.lit(0)).alias("wet_laps"),
            F.coalesce(before["dry_n"], F.lit(0)).alias("dry_laps"),
            (before["wet_time"] / before["wet_n"] / (before["dry_time"] / before["dry_n"])).alias("wet_factor"),
        )
        .where("entered")
        .drop("entered")
    )


# Reference SQL (DuckDB) over the input tables.
WET_FACTORS_SQL = (
    "WITH" + CURRENT_LAPS_SQL + "," + ENTRANTS_SQL + "," + PLAN_WEATHER_SQL_CTE + f""",
positions AS (SELECT race_id, slots, unnest(range(1, len(slots) + 1)) AS pos FROM forecast_lists),
slots AS (
    SELECT race_id, pos, TRY_CAST(json_extract_string(slots[pos], '$.dt_txt') AS TIMESTAMP) AS began,
           TRY_CAST(json_extract(slots[pos], '$.pop') AS DOUBLE) AS rain
    FROM positions
),
raced AS (
    SELECT race_id, driver, lap_number, lap_ms, lap_end AT TIME ZONE 'UTC' AS ended
    FROM current_laps WHERE "session" = 'R' AND {COMPLETE_LAP_SQL}
),
lap_rain AS (
    SELECT r.race_id, r.driver, r.lap_ms, s.rain
    FROM raced r JOIN slots s ON s.race_id = r.race_id AND s.began <= r.ended AND s.began > r.ended - INTERVAL 3 HOUR
    QUALIFY row_number() OVER (PARTITION BY r.race_id, r.driver, r.lap_number ORDER BY s.began DESC, s.pos) = 1
),
relative AS (
    SELECT race_id, driver, rain >= {WET} AS wet, lap_ms / avg(lap_ms) OVER (PARTITION BY race_id, rain >= {WET}) AS t
    FROM lap_rain WHERE rain IS NOT NULL
)
SELECT e.race_id, e.driver, count(*) FILTER (WHERE l.wet) AS wet_laps, count(*) FILTER (WHERE NOT l.wet) AS dry_laps,
       avg(l.t) FILTER (WHERE l.wet) / avg(l.t) FILTER (WHERE NOT l.wet) AS wet_factor
FROM entrants e JOIN races r ON r.race_id = e.race_id
LEFT JOIN (SELECT v.*, h.start_time FROM relative v JOIN races h ON h.race_id = v.race_id) l
    ON l.driver = e.driver AND l.start_time < r.start_time
GROUP BY e.race_id, e.driver
"""
)
