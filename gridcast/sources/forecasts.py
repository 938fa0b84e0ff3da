"""Stored weather forecast responses.

Each stored response is a JSON body with a ``list`` of three-hourly slots.
Parsing uses ``from_json`` with a declared schema (permissive: unreadable text
gives a NULL list), so bodies are parsed in the JVM without a Python pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions import slot_text
from gridcast.schemas import FORECAST_PAYLOAD

# Weather used when the forecast for the requested slot is unavailable:
# no rain and 20 degrees Celsius, as in the original forecasts.
DEFAULT_RAIN = 0.0
DEFAULT_TEMP_C = 20.0

_SLOT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parsed_slots(payload: str | Column = "payload") -> Column:
    """The slot array of a stored response; NULL for a NULL, unreadable or
    list-less body."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.from_json(c, FORECAST_PAYLOAD, {"mode": "PERMISSIVE"}).getField("list")


def slot_time(dt_txt: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text to a wall-clock timestamp; NULL when
    missing or not of that form."""
    return F.when(dt_txt.rlike(_SLOT_PATTERN), dt_txt.try_cast("timestamp_ntz"))


def tag_forecasts(forecasts: DataFrame) -> DataFrame:
    """Distinct stored responses with their parsed slots and a ``reason`` that
    is NULL when the body can be used."""
    return (
        forecasts.dropDuplicates()
        .withColumn("slots", parsed_slots("payload"))
        .withColumn(
            "reason",
            F.when(F.col("payload").isNull(), F.lit("null_payload")).when(
                F.col("slots").isNull(), F.lit("unreadable_payload")
            ),
        )
    )


def forecast_slots(forecasts: DataFrame) -> DataFrame:
    """One row per slot of every readable stored response, with its 0-based
    position."""
    usable = tag_forecasts(forecasts).where(F.col("reason").isNull())
    return usable.select("race_id", "fetched_at", F.posexplode("slots").alias("pos", "slot")).select(
        "race_id",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        slot_time(F.col("slot.dt_txt")).alias("slot_time"),
        F.col("slot.pop").alias("rain_probability"),
        F.col("slot.main.temp").alias("temperature_c"),
    )


def quarantined_forecasts(forecasts: DataFrame) -> DataFrame:
    return tag_forecasts(forecasts).where(F.col("reason").isNotNull()).drop("slots")


def latest_forecast(forecasts: DataFrame) -> DataFrame:
    """Per race, the response fetched last; among distinct rows fetched at the
    same instant, the smallest non-null body."""
    rank = F.struct(-F.unix_micros("fetched_at"), F.col("payload").isNull(), F.col("payload"))
    return forecasts.groupBy("race_id").agg(F.min_by("payload", rank).alias("payload"))


def plan_weather(plans: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Rain probability and temperature at each plan's forecast time.

    The plan's race's latest stored response is searched for the first slot
    labelled exactly with the forecast time.  The fixed default (no rain,
    20 degrees) applies, with ``weather_defaulted`` true, when the plan has no
    forecast time, no response exists, the body is unusable, no slot matches,
    or the matching slot lacks rain or temperature.  No nearest-slot lookup is
    done.  The slot search runs on the array in the JVM; nothing is exploded
    or shuffled per slot.
    """
    latest = latest_forecast(forecasts.join(plans.select("race_id"), "race_id", "left_semi"))
    target = slot_text("forecast_time")
    joined = plans.select("plan_id", "race_id", "forecast_time").join(latest, "race_id", "left")
    matches = F.filter(parsed_slots("payload"), lambda s: s.getField("dt_txt") == target)
    first = F.get(matches, 0)
    rain = first.getField("pop")
    temp = first.getField("main").getField("temp")
    usable = F.col("forecast_time").isNotNull() & rain.isNotNull() & temp.isNotNull()
    usable = F.coalesce(usable, F.lit(False))
    return joined.select(
        "plan_id",
        "race_id",
        F.when(usable, rain).otherwise(F.lit(DEFAULT_RAIN)).alias("rain_probability"),
        F.when(usable, temp).otherwise(F.lit(DEFAULT_TEMP_C)).alias("temperature_c"),
        (~usable).alias("weather_defaulted"),
    )


# Reference SQL (DuckDB): the weather of every plan as a common table expression.
PLAN_WEATHER_SQL_CTE = """
latest_forecast AS (
    SELECT race_id, payload FROM (SELECT DISTINCT race_id, fetched_at, payload FROM forecasts)
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY fetched_at DESC, payload ASC NULLS LAST) = 1
),
forecast_lists AS (
    SELECT race_id,
           CASE WHEN json_valid(payload) AND json_type(payload, '$.list') = 'ARRAY'
                THEN CAST(json_extract(payload, '$.list') AS JSON[]) END AS slots
    FROM latest_forecast
),
plan_match AS (
    SELECT p.plan_id, p.race_id,
           (SELECT s FROM unnest(f.slots) AS u(s)
            WHERE json_extract_string(s, '$.dt_txt') = strftime(p.forecast_time, '%Y-%m-%d %H:%M:%S')
            LIMIT 1) AS slot
    FROM forecast_plans p LEFT JOIN forecast_lists f ON p.race_id = f.race_id
),
plan_weather AS (
    SELECT plan_id, race_id,
           TRY_CAST(json_extract(slot, '$.pop') AS DOUBLE) AS pop,
           TRY_CAST(json_extract(slot, '$.main.temp') AS DOUBLE) AS temp
    FROM plan_match
),
weather AS (
    SELECT plan_id, race_id,
           CASE WHEN pop IS NOT NULL AND temp IS NOT NULL THEN pop ELSE 0.0 END AS rain_probability,
           CASE WHEN pop IS NOT NULL AND temp IS NOT NULL THEN temp ELSE 20.0 END AS temperature_c,
           NOT (pop IS NOT NULL AND temp IS NOT NULL) AS weather_defaulted
    FROM plan_weather
)"""

PLAN_WEATHER_SQL = "WITH" + PLAN_WEATHER_SQL_CTE + "\nSELECT * FROM weather\n"
