"""Declared schemas of the input tables and of the stored lap table.

Reading with a declared schema keeps column types stable across files and
lets the Parquet reader prune columns and push filters without inference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


RACES = _schema(
    ("race_id", LongType(), False),
    ("series", StringType(), False),
    ("season", IntegerType(), False),
    ("round", IntegerType(), False),
    ("event_name", StringType(), False),
    ("session", StringType(), False),
    ("start_time", TimestampType(), False),
    ("latitude", DoubleType(), True),
    ("longitude", DoubleType(), True),
)

LAPS = _schema(
    ("race_id", LongType(), True),
    ("driver", StringType(), True),
    ("lap_number", IntegerType(), True),
    ("lap_ms", LongType(), True),
    ("sector1_ms", LongType(), True),
    ("sector2_ms", LongType(), True),
    ("sector3_ms", LongType(), True),
    ("compound", StringType(), True),
    ("lap_end", TimestampType(), True),
    ("received_at", TimestampType(), True),
)

LAP_STATUS = _schema(
    ("race_id", LongType(), True),
    ("driver", StringType(), True),
    ("lap_number", IntegerType(), True),
    ("pit_in", TimestampType(), True),
    ("pit_out", TimestampType(), True),
    ("track_status", StringType(), True),
)

QUALIFYING = _schema(
    ("race_id", LongType(), True),
    ("driver", StringType(), True),
    ("driver_name", StringType(), True),
    ("quali_s", DoubleType(), True),
)

DRIVER_NAMES = _schema(
    ("driver_name", StringType(), True),
    ("driver", StringType(), True),
)

DRIVER_STATS = _schema(
    ("race_id", LongType(), True),
    ("driver", StringType(), True),
    ("wet_factor", DoubleType(), True),
    ("season_points", LongType(), True),
    ("season_pace_s", DoubleType(), True),
    ("clean_air_pace_s", DoubleType(), True),
    ("position_change", DoubleType(), True),
)

DRIVER_TEAMS = _schema(
    ("race_id", LongType(), True),
    ("driver", StringType(), True),
    ("team", StringType(), True),
)

TEAM_POINTS = _schema(
    ("race_id", LongType(), True),
    ("team", StringType(), True),
    ("points", LongType(), True),
)

FORECASTS = _schema(
    ("race_id", LongType(), True),
    ("fetched_at", TimestampType(), True),
    ("payload", StringType(), True),
)

FORECAST_PLANS = _schema(
    ("plan_id", LongType(), False),
    ("race_id", LongType(), False),
    ("history_race_id", LongType(), True),
    ("recipe", StringType(), False),
    ("n_trees", IntegerType(), False),
    ("learning_rate", DoubleType(), False),
    ("max_depth", IntegerType(), True),
    ("test_share", DoubleType(), False),
    ("random_state", IntegerType(), False),
    ("forecast_time", TimestampNTZType(), True),
    ("rain_threshold", DoubleType(), False),
    ("last_winner", StringType(), True),
)

INPUT_SCHEMAS: dict[str, StructType] = {
    "races": RACES,
    "laps": LAPS,
    "lap_status": LAP_STATUS,
    "qualifying": QUALIFYING,
    "driver_names": DRIVER_NAMES,
    "driver_stats": DRIVER_STATS,
    "driver_teams": DRIVER_TEAMS,
    "team_points": TEAM_POINTS,
    "forecasts": FORECASTS,
    "forecast_plans": FORECAST_PLANS,
}

# The cleaned lap table ("lap store"): one row per current lap, times in seconds.
LAP_STORE = _schema(
    ("race_id", LongType(), True),
    ("driver", StringType(), True),
    ("lap_number", IntegerType(), True),
    ("season", IntegerType(), True),
    ("round", IntegerType(), True),
    ("session", StringType(), True),
    ("lap_s", DoubleType(), True),
    ("sector1_s", DoubleType(), True),
    ("sector2_s", DoubleType(), True),
    ("sector3_s", DoubleType(), True),
    ("compound", StringType(), True),
    ("lap_end", TimestampType(), True),
    ("received_at", TimestampType(), True),
)

# Weather slot as found in a stored forecast response.
FORECAST_PAYLOAD = _schema(
    (
        "list",
        ArrayType(
            _schema(
                ("dt_txt", StringType(), True),
                ("pop", DoubleType(), True),
                ("main", _schema(("temp", DoubleType(), True)), True),
            )
        ),
        True,
    ),
)
