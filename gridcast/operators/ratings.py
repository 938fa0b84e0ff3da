"""One scale for all drivers, from who finished ahead of whom."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import staged

MEAN_RATING = 1500.0
#: Rating points by which a driver's odds grow e-fold: 400 for ten to one.
POINTS = 400 / np.log(10)
#: Largest error of a rating.
TOLERANCE = 0.001
#: Earlier steps that the search for the ratings learns the curvature from.
MEMORY = 20
MAX_STEPS = 1000


def meetings(classification: DataFrame) -> DataFrame:
    """How often each driver met each other one.  A race brings the pairs of its
    grid, which are counted before they are shuffled."""
    placed = classification.select("race_id", "driver")
    others = placed.withColumnRenamed("driver", "opponent")
    return placed.join(others, "race_id").where("driver <> opponent").groupBy("driver", "opponent").agg(F.count(F.lit(1)).alias("n"))


def solve(slopes: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], size: int, tolerance: float) -> np.ndarray:
    """The point where ``slopes`` vanish, by the limited-memory BFGS method.

    ``slopes`` gives the gradient of a convex function whose curvature is 1 at
    least, so that the gradient's length bounds the distance to the solution, and
    the curvature along each axis, which scales the first guess of a step.
    """
    at = np.zeros(size)
    slope, curvature = slopes(at)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(MAX_STEPS):
        if np.linalg.norm(slope) <= tolerance:
            return at
        step, weights = -slope, []
        for moved, changed in reversed(past):
            weights.append(moved @ step / (moved @ changed))
            step = step - weights[-1] * changed
        step = step / curvature
        for (moved, changed), weight in zip(past, reversed(weights), strict=True):
            step = step + (weight - changed @ step / (moved @ changed)) * moved
        # Lengthen or shorten the step until the function is much flatter along it.
        length, start = 1.0, slope @ step
        while True:
            new_slope, curvature = slopes(at + length * step)
            end = new_slope @ step
            if abs(end) <= 0.9 * abs(start):
                break
            length *= np.clip(start / (start - end), 0.1, 4.0) if end > start else 4.0
        past = [*past, (length * step, new_slope - slope)][-MEMORY:]
        at, slope = at + length * step, new_slope
    raise RuntimeError(f"ratings did not settle within {MAX_STEPS} steps")


def expected_wins(table: DataFrame, strength: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Wins that ``strength`` lets each driver expect, and how fast they grow with
    the driver's own strength."""

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            row = np.repeat(np.arange(len(rows)), rows["opponents"].map(len))
            opponent, n = np.concatenate([*rows["opponents"], []]).astype(int), np.concatenate([*rows["n"], []])
            ahead = strength[rows["id"].to_numpy()[row]] - strength[opponent]
            chance = (1 + np.tanh(ahead / 2)) / 2
            sums = [np.bincount(row, n * share, len(rows)) for share in (chance, chance * (1 - chance))]
            yield pd.DataFrame({"id": rows["id"], "wins": sums[0], "growth": sums[1]})

    found = table.mapInPandas(expect, "id INT, wins DOUBLE, growth DOUBLE").toPandas()
    wins, growth = np.zeros(len(strength)), np.zeros(len(strength))
    wins[found["id"]], growth[found["id"]] = found["wins"], found["growth"]
    return wins, growth


def driver_ratings(classification: DataFrame) -> DataFrame:
    """Rate every driver by all races: each two drivers of a race are compared, and
    400 points more mean odds of ten to one to finish ahead.

    A rating is as far from 1500 as the driver won more comparisons than the
    ratings let expect, which keeps drivers with few races near the mean and makes
    the solution unique.  The table of meetings has a row for each driver and is
    saved once; every step of the search is one pass over it without a shuffle.
    Only a few numbers for each driver reach Spark's driver, and there are no more
    drivers than three-letter codes.
    """
    spark = classification.sparkSession
    classification = staged(classification.select("race_id", "driver", "position"))
    sizes = classification.groupBy("race_id").agg(F.count(F.lit(1)).alias("n"))
    totals = classification.join(sizes, "race_id").groupBy("driver")
    records = totals.agg(F.sum(F.col("n") - 1).alias("comparisons"), F.sum(F.col("n") - F.col("position")).alias("wins")).toPandas()
    records = records.sort_values("driver", ignore_index=True)
    ids = spark.createDataFrame([*zip(records["driver"], range(len(records)))], "driver STRING, id INT")
    opponents = ids.select(F.col("driver").alias("opponent"), F.col("id").alias("other"))
    met = meetings(classification).join(ids, "driver").join(opponents, "opponent").groupBy("id").agg(F.collect_list(F.struct("other", "n")).alias("met"))
    table = staged(met.select("id", F.col("met.other").alias("opponents"), F.col("met.n").alias("n")))

    won = records["wins"].to_numpy(np.float64)

    def slopes(strength: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wins, growth = expected_wins(table, strength)
        return strength + wins - won, 1 + growth

    records["rating"] = MEAN_RATING + POINTS * solve(slopes, len(won), TOLERANCE / POINTS)
    return spark.createDataFrame([*records.itertuples(index=False, name=None)], "driver STRING, comparisons BIGINT, wins BIGINT, rating DOUBLE")
