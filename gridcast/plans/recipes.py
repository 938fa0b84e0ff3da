"""Forecast recipes.

A recipe fixes which entrants a forecast keeps, the ordered feature list, how
missing features are filled, the model family and which extra result tables
it reports.  Model settings (trees, rate, depth, holdout share, seed) and all
data (history session, forecast slot, entrants, lookups) come from the
``forecast_plans`` rows bound to the recipe.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Recipe:
    name: str
    # Ordered model features.
    features: tuple[str, ...]
    # "laps": one training row per history lap (entrants scored on qualifying);
    # "all": every entrant; "labelled": entrants with a history label;
    # "history": entrants with a complete history lap.
    rows: str
    # "none", "zero" or "median".
    fill: str
    # Monotone constraint per feature (+1 rising, -1 falling) for constrained
    # boosting with an L2 leaf penalty; empty for plain boosting.
    monotone: dict[str, int] = field(default_factory=dict)
    # Second ordering key after the prediction (before driver), if any.
    tiebreak: str | None = None
    # Extra result tables written by the forecast.
    outputs: tuple[str, ...] = ()

    @property
    def constrained(self) -> bool:
        return bool(self.monotone)

    @property
    def lap_level(self) -> bool:
        return self.rows == "laps"


SECTORS = ("sector1_s", "sector2_s", "sector3_s")
WEATHER = ("rain_probability", "temperature_c")
EMILIA_FEATURES = ("quali_adj", *WEATHER, "team_score", "clean_air_pace_s")

RECIPES: dict[str, Recipe] = {
    r.name: r
    for r in [
        Recipe("australia", ("quali_s",), rows="laps", fill="none"),
        Recipe("china", ("quali_s", *SECTORS), rows="all", fill="zero"),
        Recipe("japan", ("quali_s", *SECTORS, "wet_factor", *WEATHER), rows="all", fill="zero"),
        Recipe(
            "bahrain",
            ("quali_s", *SECTORS, "wet_factor", *WEATHER, "season_points"),
            rows="all",
            fill="zero",
            outputs=("importances",),
        ),
        Recipe(
            "jeddah",
            ("quali_adj_sq", "team_score", *WEATHER, "total_sector_s", "season_pace_s"),
            rows="labelled",
            fill="zero",
            outputs=("importances", "residuals", "correlations", "team_effect"),
        ),
        Recipe(
            "miami",
            ("quali_adj_sq", *WEATHER, "team_score", "clean_air_pace_s"),
            rows="all",
            fill="median",
            outputs=("pace_effect",),
        ),
        Recipe(
            "emilia",
            EMILIA_FEATURES,
            rows="all",
            fill="median",
            outputs=("importances", "podium", "pace_effect"),
        ),
        Recipe(
            "monaco",
            (*EMILIA_FEATURES, "position_change"),
            rows="history",
            fill="median",
            outputs=("importances", "podium", "pace_effect"),
        ),
        Recipe(
            "abu_dhabi",
            EMILIA_FEATURES,
            rows="history",
            fill="median",
            monotone={
                "quali_adj": 1,
                "rain_probability": 0,
                "temperature_c": 0,
                "team_score": -1,
                "clean_air_pace_s": -1,
            },
            tiebreak="quali_adj_raw",
            outputs=("importances", "podium"),
        ),
    ]
}

MEDIAN_FILLED = tuple(name for name, r in RECIPES.items() if r.fill == "median")


def recipe(name: str) -> Recipe:
    try:
        return RECIPES[name]
    except KeyError:
        raise ValueError(f"unknown recipe {name!r}; known: {', '.join(RECIPES)}") from None
