"""Championship points over an invented season."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from gridcast.operators.standings import championship_standings
from gridcast.schemas import RACES

NOON = datetime(2024, 3, 1, 12, 0, tzinfo=timezone.utc)


def test_points_add_up_over_the_season(spark):
    # Races 3 and 4 start together; race 5 is in the next season, race 6 had no finishers.
    races = [(1, 2024, 0), (2, 2024, 7), (3, 2024, 14), (4, 2024, 14), (5, 2025, 400), (6, 2024, 21)]
    races = spark.createDataFrame([(i, "S", y, i, "GP", "R", NOON + timedelta(days=d), None, None) for i, y, d in races], RACES)
    orders = {1: "AB", 2: "AC", 3: "BA", 4: "CA", 5: "B"}
    places = [(race, d, n) for race, order in orders.items() for n, d in enumerate(order, 1)]
    places += [(2, f"X{n:02}", n) for n in range(3, 13)]
    results = spark.createDataFrame(places, "race_id BIGINT, driver STRING, position INT")
    teams = spark.createDataFrame([(r, d, "T" if d in "AB" else None) for r in range(1, 6) for d in "ABC"], "race_id BIGINT, driver STRING, team STRING")
    found = {(r["race_id"], r["kind"], r["name"]): tuple(r)[3:] for r in championship_standings(results, teams, races).collect()}
    assert {name for race, kind, name in found if (race, kind) == (1, "driver")} == {"A", "B"}
    assert found[2, "driver", "A"] == (50, 25, 1)
    assert found[2, "driver", "B"] == found[2, "driver", "C"][:1] + (18, 2)
    assert found[2, "driver", "X10"] == (1, 0, 11) and found[2, "driver", "X11"] == found[2, "driver", "X12"] == (0, 0, 12)
    assert found[3, "driver", "A"] == found[4, "driver", "A"] == (86, 50, 1)
    assert found[6, "driver", "A"] == (86, 86, 1)
    assert found[5, "driver", "B"] == (25, 0, 1) and (5, "driver", "A") not in found
    assert found[1, "team", "T"] == (43, 0, 1) and found[2, "team", "T"] == (68, 43, 1)
