"""Aggregates over current laps.

All operators take current laps in the lap-store layout (times in seconds).
Means are computed from integer milliseconds: the sum of integers does not
depend on the order Spark adds partial sums in, so the result is the same
however the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import DRIVER_KEY, DURATION_MS, LAP_KEY, all_not_null
from gridcast.sources.laps import CURRENT_LAPS_SQL, tag_laps, version_rank

LAP_S = ["lap_s", "sector1_s", "sector2_s", "sector3_s"]


def lap_ms(col: str) -> F.Column:
    """A seconds column as integer milliseconds."""
    return F.round(F.col(col) * F.lit(1000)).cast("long")


def mean_seconds(col: str) -> F.Column:
    """Mean of a seconds column, summed as integer milliseconds."""
    return F.try_divide(F.sum(lap_ms(col)), F.count(F.col(col))) / F.lit(1000)


def complete(laps: DataFrame) -> DataFrame:
    """Laps with a lap time and all three sector times."""
    return laps.where(all_not_null(*LAP_S))


def timed(laps: DataFrame) -> DataFrame:
    """Laps with a lap time (a missing sector is allowed)."""
    return laps.where(F.col("lap_s").isNotNull())


def drop_untimed_laps(laps: DataFrame) -> DataFrame:
    return timed(laps).select(*LAP_KEY, *LAP_S)


def driver_means(laps: DataFrame) -> DataFrame:
    """Per race and driver: sector means, their total and the mean lap over
    complete laps, with the lap count.  The history features and label of most
    forecast recipes."""
    agg = complete(laps).groupBy(*DRIVER_KEY).agg(
        mean_seconds("sector1_s").alias("sector1_s"),
        mean_seconds("sector2_s").alias("sector2_s"),
        mean_seconds("sector3_s").alias("sector3_s"),
        mean_seconds("lap_s").alias("mean_lap_s"),
        F.count(F.lit(1)).alias("n_laps"),
    )
    return agg.select(
        *DRIVER_KEY,
        "sector1_s",
        "sector2_s",
        "sector3_s",
        (F.col("sector1_s") + F.col("sector2_s") + F.col("sector3_s")).alias("total_sector_s"),
        "mean_lap_s",
        "n_laps",
    )


def driver_means_timed(laps: DataFrame) -> DataFrame:
    """Per race and driver: mean lap over every timed lap; sector means over the
    sectors present on those laps."""
    return (
        timed(laps)
        .groupBy(*DRIVER_KEY)
        .agg(
            mean_seconds("lap_s").alias("mean_lap_s"),
            F.count(F.lit(1)).alias("n_laps"),
            mean_seconds("sector1_s").alias("sector1_s"),
            mean_seconds("sector2_s").alias("sector2_s"),
            mean_seconds("sector3_s").alias("sector3_s"),
        )
    )


def distinct_drivers(laps: DataFrame) -> DataFrame:
    """Drivers with at least one complete lap, per race."""
    return complete(laps).select(*DRIVER_KEY).distinct()


def season_driver_pace(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Per series, season and driver over complete race-session laps: races
    entered, laps, mean lap over all laps and best lap.

    Aggregates per race first, so the distinct race count needs no separate
    distinct shuffle and the second step only sees one row per driver and race.
    """
    race_info = races.where(F.col("session") == "R").select("race_id", "series", "season")
    per_race = (
        complete(laps)
        .select(*DRIVER_KEY, "lap_s", "sector1_s", "sector2_s", "sector3_s")
        .join(race_info.select("race_id"), "race_id", "left_semi")
        .groupBy(*DRIVER_KEY)
        .agg(
            F.sum(lap_ms("lap_s")).alias("sum_ms"),
            F.count(F.lit(1)).alias("n"),
            F.min(lap_ms("lap_s")).alias("best_ms"),
        )
    )
    return (
        per_race.join(race_info, "race_id")
        .groupBy("series", "season", "driver")
        .agg(
            F.count(F.lit(1)).alias("races"),
            F.sum("n").alias("laps"),
            (F.try_divide(F.sum("sum_ms"), F.sum("n")) / F.lit(1000)).alias("mean_lap_s"),
            (F.min("best_ms") / F.lit(1000)).alias("best_lap_s"),
        )
    )


# Relative rank accuracy of the quantile sketch: 1 / 10000 of the group size,
# far inside the 1 % tolerance the report promises.
QUANTILE_ACCURACY = 10000


def approx_lap_quantiles(laps: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile lap per race and driver.

    ``percentile_approx`` keeps a mergeable sketch per group, so a driver with
    an enormous number of laps (an endurance race) is summarised map-side and
    never gathered in one task.
    """
    q = F.percentile_approx("lap_s", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        timed(laps)
        .groupBy(*DRIVER_KEY)
        .agg(F.count(F.lit(1)).alias("n_laps"), q.alias("_q"))
        .select(*DRIVER_KEY, "n_laps", F.col("_q")[0].alias("median_lap_s"), F.col("_q")[1].alias("p90_lap_s"))
    )


# HyperLogLog sketch size (log2 of the bucket count): about 0.8 % relative error.
HLL_LG_K = 14


def approx_driver_count(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Approximate distinct drivers with timed laps per series and season, from
    mergeable HyperLogLog sketches (exact for small counts)."""
    return (
        timed(laps)
        .select("race_id", "driver")
        .join(races.select("race_id", "series", "season"), "race_id")
        .groupBy("series", "season")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("driver", HLL_LG_K)).alias("drivers_approx"))
    )


RAW_COLUMNS = ["race_id", "driver", "lap_number", *DURATION_MS, "compound", "lap_end", "received_at"]


def lap_quality_report(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Per race found in the raw feed (unknown races included): raw rows, exact
    repeats, extra corrected versions, invalid rows, and over current laps the
    counts of laps, untimed laps, incomplete laps and drivers.

    Works on distinct raw rows with their multiplicity, then on lap keys, then
    on drivers, each step a partial aggregation that shrinks the data before
    the next shuffle.
    """
    tagged = tag_laps(laps, races)
    distinct_rows = tagged.groupBy(*RAW_COLUMNS, "reason").agg(F.count(F.lit(1)).alias("mult"))
    raw = distinct_rows.groupBy("race_id").agg(
        F.sum("mult").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("reason").isNotNull(), F.col("mult"))), F.lit(0)).cast("long").alias(
            "invalid_rows"
        ),
    )
    per_key = (
        distinct_rows.where(F.col("reason").isNull())
        .groupBy(*LAP_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min_by(F.struct(*DURATION_MS), version_rank(DURATION_MS)).alias("cur"),
        )
        .select(
            *LAP_KEY,
            "versions",
            F.col("cur.lap_ms").isNull().alias("untimed"),
            (~all_not_null(*[f"cur.{c}" for c in DURATION_MS])).alias("incomplete"),
        )
    )
    per_driver = per_key.groupBy(*DRIVER_KEY).agg(
        F.count(F.lit(1)).alias("laps"),
        F.sum("versions").alias("versions"),
        F.sum(F.col("untimed").cast("long")).alias("untimed_laps"),
        F.sum(F.col("incomplete").cast("long")).alias("incomplete_laps"),
    )
    per_race = per_driver.groupBy("race_id").agg(
        F.sum("laps").alias("laps"),
        (F.sum("versions") - F.sum("laps")).alias("extra_versions"),
        F.sum("untimed_laps").alias("untimed_laps"),
        F.sum("incomplete_laps").alias("incomplete_laps"),
        F.count(F.lit(1)).alias("drivers"),
    )
    zero = F.lit(0).cast("long")
    return raw.join(per_race, "race_id", "left").select(
        "race_id",
        F.col("rows").cast("long").alias("rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("exact_repeats"),
        F.coalesce("extra_versions", zero).cast("long").alias("extra_versions"),
        F.col("invalid_rows"),
        F.coalesce("laps", zero).cast("long").alias("laps"),
        F.coalesce("untimed_laps", zero).cast("long").alias("untimed_laps"),
        F.coalesce("incomplete_laps", zero).cast("long").alias("incomplete_laps"),
        F.coalesce("drivers", zero).cast("long").alias("drivers"),
    )


# Reference SQL (DuckDB) over the input tables, stating what the lap
# aggregates return.

COMPLETE_LAP_SQL = "lap_ms IS NOT NULL AND sector1_ms IS NOT NULL AND sector2_ms IS NOT NULL AND sector3_ms IS NOT NULL"

DROP_UNTIMED_LAPS_SQL = (
    "WITH" + CURRENT_LAPS_SQL + """
SELECT race_id, driver, lap_number, lap_s, sector1_s, sector2_s, sector3_s
FROM current_laps WHERE lap_ms IS NOT NULL
"""
)

DRIVER_MEANS_SQL = (
    "WITH" + CURRENT_LAPS_SQL + f"""
SELECT race_id, driver, avg(sector1_ms) / 1000 AS sector1_s, avg(sector2_ms) / 1000 AS sector2_s,
       avg(sector3_ms) / 1000 AS sector3_s,
       avg(sector1_ms) / 1000 + avg(sector2_ms) / 1000 + avg(sector3_ms) / 1000 AS total_sector_s,
       avg(lap_ms) / 1000 AS mean_lap_s, count(*) AS n_laps
FROM current_laps WHERE {COMPLETE_LAP_SQL}
GROUP BY race_id, driver
"""
)

DRIVER_MEANS_TIMED_SQL = (
    "WITH" + CURRENT_LAPS_SQL + """
SELECT race_id, driver, avg(lap_ms) / 1000 AS mean_lap_s, count(*) AS n_laps,
       avg(sector1_ms) / 1000 AS sector1_s, avg(sector2_ms) / 1000 AS sector2_s, avg(sector3_ms) / 1000 AS sector3_s
FROM current_laps WHERE lap_ms IS NOT NULL
GROUP BY race_id, driver
"""
)

DISTINCT_DRIVERS_SQL = (
    "WITH" + CURRENT_LAPS_SQL + f"""
SELECT DISTINCT race_id, driver FROM current_laps WHERE {COMPLETE_LAP_SQL}
"""
)

SEASON_DRIVER_PACE_SQL = (
    "WITH" + CURRENT_LAPS_SQL + f"""
SELECT r.series, r.season, c.driver, count(DISTINCT c.race_id) AS races, count(*) AS laps,
       avg(c.lap_ms) / 1000 AS mean_lap_s, min(c.lap_ms) / 1000 AS best_lap_s
FROM current_laps c JOIN races r ON c.race_id = r.race_id
WHERE r."session" = 'R' AND {COMPLETE_LAP_SQL.replace("lap_ms", "c.lap_ms").replace("sector", "c.sector")}
GROUP BY r.series, r.season, c.driver
"""
)

LAP_QUALITY_REPORT_SQL = (
    "WITH" + CURRENT_LAPS_SQL + f""",
raw AS (
    SELECT l.*, (l.driver IS NULL OR r.race_id IS NULL OR l.lap_number < 1
                 OR coalesce(l.lap_ms <= 0, false) OR coalesce(l.sector1_ms <= 0, false)
                 OR coalesce(l.sector2_ms <= 0, false) OR coalesce(l.sector3_ms <= 0, false)) AS invalid
    FROM laps l LEFT JOIN races r ON l.race_id = r.race_id
),
raw_stats AS (
    SELECT race_id, count(*) AS n_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM laps d WHERE d.race_id = raw.race_id)) AS exact_repeats,
           count(*) FILTER (WHERE invalid) AS invalid_rows
    FROM raw GROUP BY race_id
),
versions AS (
    SELECT race_id, count(*) AS distinct_valid,
           count(DISTINCT (driver, lap_number)) AS valid_keys
    FROM (SELECT DISTINCT race_id, driver, lap_number, lap_ms, sector1_ms, sector2_ms, sector3_ms,
                 compound, lap_end, received_at FROM raw WHERE NOT invalid)
    GROUP BY race_id
),
cur AS (
    SELECT race_id, count(*) AS laps, count(*) FILTER (WHERE lap_ms IS NULL) AS untimed_laps,
           count(*) FILTER (WHERE NOT ({COMPLETE_LAP_SQL})) AS incomplete_laps,
           count(DISTINCT driver) AS drivers
    FROM current_laps GROUP BY race_id
)
SELECT s.race_id, s.n_rows AS "rows", s.exact_repeats,
       coalesce(v.distinct_valid - v.valid_keys, 0) AS extra_versions, s.invalid_rows,
       coalesce(c.laps, 0) AS laps, coalesce(c.untimed_laps, 0) AS untimed_laps,
       coalesce(c.incomplete_laps, 0) AS incomplete_laps, coalesce(c.drivers, 0) AS drivers
FROM raw_stats s LEFT JOIN versions v ON s.race_id = v.race_id LEFT JOIN cur c ON s.race_id = c.race_id
"""
)
