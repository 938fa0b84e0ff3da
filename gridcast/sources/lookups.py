"""Per-race driver lookups and team standings.

The lookup tables may repeat a ``(race_id, driver)`` key, exactly or with
different values.  A dictionary in the original scripts could never hold two
values for one key, so a key whose rows disagree on a column gets NULL in that
column and is reported as a conflict; identical repeats count once.  A NULL
against a value counts as a disagreement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import DRIVER_KEY, trimmed

STAT_COLUMNS = ["wet_factor", "season_points", "season_pace_s", "clean_air_pace_s", "position_change"]
LOOKUP_COLUMNS = [*STAT_COLUMNS, "team"]


def _agreed(col: str) -> tuple[F.Column, F.Column]:
    """The value all of a key's rows agree on (NULL otherwise) and a flag
    telling whether they disagreed.  NULL is treated as one more value."""
    c = F.col(col)
    n_present = F.count(c)
    conflict = (F.min(c) != F.max(c)) | ((n_present > 0) & (n_present < F.count(F.lit(1))))
    conflict = F.coalesce(conflict, F.lit(False))
    return F.when(~conflict, F.max(c)).alias(col), conflict.alias(f"_conflict_{col}")


def _resolve(df: DataFrame, cols: list[str]) -> DataFrame:
    pairs = [_agreed(c) for c in cols]
    aggs = [v for v, _ in pairs] + [f for _, f in pairs]
    return df.groupBy(*DRIVER_KEY).agg(*aggs)


def resolved_lookups(driver_stats: DataFrame, driver_teams: DataFrame) -> DataFrame:
    """One row per ``(race_id, driver)`` in either table, with agreed values
    and a ``conflicts`` array naming the columns whose rows disagreed."""
    stats = _resolve(driver_stats, STAT_COLUMNS)
    teams = _resolve(
        driver_teams.select(*DRIVER_KEY, trimmed("team").alias("team")), ["team"]
    )
    joined = stats.join(teams, DRIVER_KEY, "full")
    flags = [F.when(F.coalesce(F.col(f"_conflict_{c}"), F.lit(False)), F.lit(c)) for c in LOOKUP_COLUMNS]
    return joined.select(
        *DRIVER_KEY,
        *LOOKUP_COLUMNS,
        F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("conflicts"),
    )


def ingest_lookups(driver_stats: DataFrame, driver_teams: DataFrame) -> DataFrame:
    """The validated lookup table: one row per race and driver."""
    return resolved_lookups(driver_stats, driver_teams).select(*DRIVER_KEY, *LOOKUP_COLUMNS)


def team_score(team_points: DataFrame) -> DataFrame:
    """Per race and team: points divided by the best team's points in that
    race's standings (all teams count, entrants or not); NULL when the best is 0.

    The maximum is a per-race aggregate joined back, so no race's standings
    have to be gathered and sorted in one window partition.
    """
    pts = team_points.select("race_id", trimmed("team").alias("team"), "points").dropDuplicates()
    best = pts.groupBy("race_id").agg(F.max("points").alias("_best"))
    return pts.join(best, "race_id").select(
        "race_id", "team", "points", F.try_divide(F.col("points").cast("double"), F.col("_best")).alias("team_score")
    )


def driver_team_score(driver_teams: DataFrame, team_points: DataFrame) -> DataFrame:
    """Each driver's agreed team for a race and that team's score."""
    teams = _resolve(
        driver_teams.select(*DRIVER_KEY, trimmed("team").alias("team")), ["team"]
    ).select(*DRIVER_KEY, "team")
    scores = team_score(team_points).select("race_id", "team", "team_score")
    return teams.join(scores, ["race_id", "team"], "left").select(*DRIVER_KEY, "team", "team_score")



# Reference SQL (DuckDB).  A column is kept when all of a key's rows agree on
# it, NULL included as a value.
def _agreed_sql(col: str) -> str:
    return (
        f"CASE WHEN min({col}) IS DISTINCT FROM max({col}) "
        f"OR (count({col}) > 0 AND count({col}) < count(*)) THEN NULL ELSE max({col}) END AS {col}"
    )


LOOKUPS_SQL = f"""
stats AS (
    SELECT race_id, driver, {", ".join(_agreed_sql(c) for c in STAT_COLUMNS)}
    FROM driver_stats GROUP BY race_id, driver
),
teams AS (
    SELECT race_id, driver, {_agreed_sql("team")}
    FROM (SELECT race_id, driver, trim(team) AS team FROM driver_teams) GROUP BY race_id, driver
),
lookups AS (
    SELECT coalesce(s.race_id, t.race_id) AS race_id, coalesce(s.driver, t.driver) AS driver,
           {", ".join("s." + c for c in STAT_COLUMNS)}, t.team
    FROM stats s FULL JOIN teams t ON s.race_id = t.race_id AND s.driver = t.driver
),
team_scores AS (
    SELECT race_id, team, points,
           CASE WHEN max(points) OVER (PARTITION BY race_id) = 0 THEN NULL
                ELSE points / max(points) OVER (PARTITION BY race_id) END AS team_score
    FROM (SELECT DISTINCT race_id, trim(team) AS team, points FROM team_points)
),
driver_team_scores AS (
    SELECT t.race_id, t.driver, t.team, s.team_score
    FROM teams t LEFT JOIN team_scores s ON t.race_id = s.race_id AND t.team = s.team
)"""

INGEST_LOOKUPS_SQL = "WITH" + LOOKUPS_SQL + "\nSELECT * FROM lookups\n"
TEAM_SCORE_SQL = "WITH" + LOOKUPS_SQL + "\nSELECT race_id, team, points, team_score FROM team_scores\n"
DRIVER_TEAM_SCORE_SQL = "WITH" + LOOKUPS_SQL + "\nSELECT race_id, driver, team, team_score FROM driver_team_scores\n"
