"""The validated inputs every forecast shares, built once per job.

``ForecastInputs`` derives, lazily and at most once, the current laps, the
per-driver history aggregates, the entrant table, the agreed lookups, team
scores and the weather of every plan.  Recipe jobs take what they need.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import at_once, staged
from gridcast.operators import entrants as E
from gridcast.operators import features as FT
from gridcast.operators import laps as LA
from gridcast.operators.split import holdout_split
from gridcast.plans.recipes import RECIPES, Recipe
from gridcast.sources import forecasts as FC
from gridcast.sources import laps as L
from gridcast.sources import lookups as LK
from gridcast.sources import qualifying as QU
from gridcast.sources.tables import Tables


class ForecastInputs:
    """``stage`` saves each shared table once, for jobs that read it many
    times; without it everything stays one lazy plan.  ``plans`` restricts the
    job to some forecast plans."""

    def __init__(self, tables: Tables, stage: bool = True, plans: DataFrame | None = None):
        self.tables = tables
        self.spark = tables.spark
        self.stage = stage
        self._plans = plans
        self._features: dict[str, DataFrame] = {}
        self._splits: dict[str, DataFrame] = {}

    def keep(self, df: DataFrame) -> DataFrame:
        return staged(df) if self.stage else df

    def prepare(self, recipes: Iterable[Recipe], splits: bool = True) -> None:
        """Save the shared tables, then the features and, if wanted, the splits
        of ``recipes``."""
        shared = ("means", "entrants", "lookups", "team_scores", "weather")
        at_once([partial(getattr, self, name) for name in shared])
        at_once([partial(getattr, self, "plan_rows")])
        at_once([partial(self.split if splits else self.features, recipe) for recipe in recipes])

    def restricted(self, plans: DataFrame) -> ForecastInputs:
        """The same inputs for some of the plans, sharing the tables,
        features and splits that are already there."""
        part = ForecastInputs(self.tables, self.stage, plans)
        for name in ("means", "entrants", "lookups", "team_scores", "weather"):
            part.__dict__[name] = getattr(self, name)
        chosen = plans.select("plan_id")
        for mine, its in ((self._features, part._features), (self._splits, part._splits)):
            its.update({name: rows.join(chosen, "plan_id", "left_semi") for name, rows in mine.items()})
        return part

    @cached_property
    def plans(self) -> DataFrame:
        return self.tables.forecast_plans if self._plans is None else self._plans

    @cached_property
    def laps(self) -> DataFrame:
        """Current laps of the sessions used as history by any plan."""
        t = self.tables
        history = t.races.join(
            self.plans.select(F.col("history_race_id").alias("race_id")).where(F.col("race_id").isNotNull()),
            "race_id",
            "left_semi",
        )
        return L.current_laps(L.laps_of_races(t.laps, history), t.races)

    @cached_property
    def means(self) -> DataFrame:
        return self.keep(LA.driver_means(self.laps))

    @cached_property
    def drivers(self) -> DataFrame:
        return self.means.select("race_id", "driver")

    @cached_property
    def entrants(self) -> DataFrame:
        return self.keep(QU.entrants(self.tables.qualifying, self.tables.driver_names))

    @cached_property
    def plan_rows(self) -> DataFrame:
        return self.keep(E.plan_entrants(self.plans, self.entrants))

    @cached_property
    def lookups(self) -> DataFrame:
        return self.keep(LK.ingest_lookups(self.tables.driver_stats, self.tables.driver_teams))

    @cached_property
    def team_scores(self) -> DataFrame:
        return self.keep(LK.driver_team_score(self.tables.driver_teams, self.tables.team_points))

    @cached_property
    def weather(self) -> DataFrame:
        return self.keep(FC.plan_weather(self.plans, self.tables.forecasts))

    def unfilled(self, recipe: Recipe) -> DataFrame:
        return FT.unfilled_features(
            recipe,
            self.plans,
            self.entrants,
            self.laps,
            self.means,
            self.drivers,
            self.lookups,
            self.team_scores,
            self.weather,
        )

    def features(self, recipe: Recipe) -> DataFrame:
        if recipe.name not in self._features:
            self._features[recipe.name] = self.keep(FT.fill_features(self.unfilled(recipe), recipe))
        return self._features[recipe.name]

    def split(self, recipe: Recipe) -> DataFrame:
        """Labelled feature rows with ``is_test`` (``lap_number`` NULL except
        for lap-level recipes)."""
        if recipe.name not in self._splits:
            rows = self.features(recipe).where(F.col("label").isNotNull())
            if not recipe.lap_level:
                rows = rows.withColumn("lap_number", F.lit(None).cast("int"))
            self._splits[recipe.name] = self.keep(holdout_split(rows, self.plans, ["driver", "lap_number"]))
        return self._splits[recipe.name]

    def all_splits(self) -> DataFrame:
        parts = [
            self.split(r).select("plan_id", "driver", "lap_number", "is_test") for r in RECIPES.values()
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
