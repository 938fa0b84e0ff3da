"""Championship points before and after every race, counted from results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import DRIVER_KEY
from gridcast.sources.laps import CURRENT_LAPS_SQL
from gridcast.sources.lookups import LOOKUPS_SQL

#: Points of the first places; later ones score nothing.
POINTS = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)


def championship_standings(classification: DataFrame, teams: DataFrame, races: DataFrame) -> DataFrame:
    """Per race session, the points and place of every driver and team that had a
    result in the season by then, also where they sat this race out.

    A season's names meet its races, which makes one row for each row of the
    result, and running sums by start time give the points.  Races that start
    together count for each other, but not before each other.
    """
    season = ["series", "season"]
    held = races.where(F.col("session") == "R").select("race_id", *season, F.unix_micros("start_time").alias("start"))
    won = F.coalesce(F.get(F.array(*map(F.lit, POINTS)), F.col("position") - 1), F.lit(0)).cast("long")
    results = classification.select(*DRIVER_KEY, won.alias("won")).join(teams.select(*DRIVER_KEY, "team"), DRIVER_KEY, "left")
    names = F.explode(F.create_map(F.lit("driver"), F.col("driver"), F.lit("team"), F.col("team"))).alias("kind", "name")
    scored = results.select("race_id", "won", names).where("name IS NOT NULL").groupBy("race_id", "kind", "name").agg(F.sum("won").alias("won"))

    entered = scored.join(held, "race_id").groupBy(*season, "kind", "name").agg(F.min("start").alias("first"))
    rows = held.join(entered, season).where(F.col("first") <= F.col("start")).join(scored, ["race_id", "kind", "name"], "left")
    by_start = Window.partitionBy(*season, "kind", "name").orderBy("start")
    none = F.lit(0)
    return (
        rows.withColumn("points", F.coalesce(F.sum("won").over(by_start.rangeBetween(Window.unboundedPreceding, 0)), none))
        .withColumn("points_before", F.coalesce(F.sum("won").over(by_start.rangeBetween(Window.unboundedPreceding, -1)), none))
        .withColumn("place", F.rank().over(Window.partitionBy("race_id", "kind").orderBy(F.desc("points"))))
        .select("race_id", "kind", "name", "points", "points_before", "place")
    )


# Reference SQL (DuckDB) over the input tables.
CHAMPIONSHIP_STANDINGS_SQL = (
    "WITH" + CURRENT_LAPS_SQL + "," + LOOKUPS_SQL + f""",
finishes AS (
    SELECT race_id, driver, lap_number, lap_end FROM current_laps WHERE "session" = 'R'
    QUALIFY row_number() OVER (PARTITION BY race_id, driver ORDER BY lap_number DESC) = 1
),
placed AS (
    SELECT race_id, driver,
           coalesce({list(POINTS)}[row_number() OVER (PARTITION BY race_id ORDER BY lap_number DESC, lap_end, driver)], 0) AS won
    FROM finishes
),
scored AS (
    SELECT r.series, r.season, r.start_time, 'driver' AS kind, p.driver AS name, p.won
    FROM placed p JOIN races r ON r.race_id = p.race_id
    UNION ALL
    SELECT r.series, r.season, r.start_time, 'team', l.team, p.won
    FROM placed p JOIN races r ON r.race_id = p.race_id JOIN lookups l ON l.race_id = p.race_id AND l.driver = p.driver
    WHERE l.team IS NOT NULL
),
standings AS (
    SELECT r.race_id, s.kind, s.name, sum(s.won)::BIGINT AS points,
           coalesce(sum(s.won) FILTER (WHERE s.start_time < r.start_time), 0)::BIGINT AS points_before
    FROM races r JOIN scored s ON s.series = r.series AND s.season = r.season AND s.start_time <= r.start_time
    WHERE r."session" = 'R'
    GROUP BY r.race_id, s.kind, s.name
)
SELECT *, (rank() OVER (PARTITION BY race_id, kind ORDER BY points DESC))::INT AS place FROM standings
"""
)
