"""What tyres lose with age, told apart from drivers and fuel."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import DRIVER_KEY
from gridcast.operators.laps import lap_ms
from gridcast.operators.race_pace import STINT_BLOCK_LAPS, stint_laps

#: Directions along which the squared error changes less than this, of the most, are flat.
FLAT = 1e-11
SUMS = {"n": "1", "l": "lap", "a": "age", "ll": "lap * lap", "la": "lap * age", "aa": "age * age", "y": "ms", "yl": "ms * lap", "ya": "ms * age"}


def tyre_ages(stints: DataFrame) -> DataFrame:
    """Add ``age``, each lap's place in its stint from 1.

    That is its place among the driver's laps less that of the stint's first one.
    Laps are numbered within blocks; what came before a block is added per block."""
    in_block = Window.partitionBy(*DRIVER_KEY, "block").orderBy("lap_number")
    rows = stints.withColumn("place", F.row_number().over(in_block))
    earlier = Window.partitionBy(*DRIVER_KEY).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        rows.groupBy(*DRIVER_KEY, "block")
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.when(F.col("starts"), F.col("place"))).alias("started"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("started_before", F.max(F.col("before") + F.col("started")).over(earlier))
    )
    place = F.col("before") + F.col("place")
    started = F.coalesce(F.max(F.when(F.col("starts"), place)).over(in_block), "started_before")
    return rows.join(blocks.select(*DRIVER_KEY, "block", "before", "started_before"), [*DRIVER_KEY, "block"]).withColumn(
        "age", place - started + 1
    )


def fit_race(cells: pd.DataFrame) -> pd.DataFrame:
    """Least squares from the sums of each driver's laps on each compound."""
    drivers, driver = np.unique(cells["driver"], return_inverse=True)
    compounds, compound = np.unique(cells["compound"], return_inverse=True)
    d, c = len(drivers), len(compounds)
    n, lap, age, lap2, lap_age, age2, y, y_lap, y_age = cells[[*SUMS]].to_numpy(np.float64).T
    # Counting laps and ages from their means changes levels, not slopes.
    lap_0, age_0, y_0 = lap.sum() / n.sum(), age.sum() / n.sum(), y.sum() / n.sum()
    lap2 = lap2 - 2 * lap_0 * lap + n * lap_0**2
    lap_age = lap_age - lap_0 * age - age_0 * lap + n * lap_0 * age_0
    age2 = age2 - 2 * age_0 * age + n * age_0**2
    y_lap = y_lap - y_0 * lap - lap_0 * y + n * lap_0 * y_0
    y_age = y_age - y_0 * age - age_0 * y + n * age_0 * y_0
    lap, age, y = lap - n * lap_0, age - n * age_0, y - n * y_0

    # Unknowns: a level per driver, one per compound, fuel, and wear per compound.
    products, target = np.zeros((d + 2 * c + 1,) * 2), np.zeros(d + 2 * c + 1)
    at = (driver, d + compound, np.full(len(n), d + c), d + c + 1 + compound)
    for i, row in enumerate(((n, n, lap, age), (n, n, lap, age), (lap, lap, lap2, lap_age), (age, age, lap_age, age2))):
        np.add.at(target, at[i], (y, y, y_lap, y_age)[i])
        for j, value in enumerate(row):
            np.add.at(products, (at[i], at[j]), value)
    scale = np.sqrt(np.diag(products))
    scale[scale == 0] = 1
    size, directions = np.linalg.eigh(products / np.outer(scale, scale))
    flat = size <= FLAT * size.max()
    steep = directions[:, ~flat]
    slopes = steep @ (steep.T @ (target / scale) / size[~flat]) / scale / 1000
    slopes[np.abs(directions[:, flat]).max(1, initial=0) > 1e-5] = np.nan
    laps = np.bincount(compound, n, c).astype(np.int64)
    return pd.DataFrame(
        {"race_id": cells["race_id"].iloc[0], "compound": compounds, "laps": laps, "wear_s": slopes[d + c + 1 :], "fuel_s": slopes[d + c]}
    )


def tyre_degradation(laps: DataFrame, lap_status: DataFrame, block_laps: int = STINT_BLOCK_LAPS) -> DataFrame:
    """Per race session and compound, the seconds a lap that its tyres lose with
    every lap of age (``wear_s``), and what the race's fuel does with every lap
    driven (``fuel_s``), over laps without a pit visit, flag or standing start.

    Lap times are explained by a level for each driver and compound, fuel and
    wear, with the least squared error.  Spark reduces the laps to whole-number
    sums for each driver and compound, so a race of any length is solved from a
    few rows.  A slope is NULL where several values fit equally well.
    """
    ages = tyre_ages(stint_laps(laps.where(F.col("session") == "R"), lap_status, block_laps))
    fitted = ages.where((F.col("lap_number") > 1) & F.col("lap_s").isNotNull() & ~F.col("marked"))
    rows = fitted.select(*DRIVER_KEY, "compound", F.col("lap_number").cast("long").alias("lap"), "age", lap_ms("lap_s").alias("ms"))
    sums = rows.groupBy(*DRIVER_KEY, "compound").agg(*[F.sum(F.expr(term)).alias(name) for name, term in SUMS.items()])
    slopes = sums.groupBy("race_id").applyInPandas(fit_race, "race_id BIGINT, compound STRING, laps BIGINT, wear_s DOUBLE, fuel_s DOUBLE")
    return slopes.select("race_id", "compound", "laps", F.nanvl("wear_s", F.lit(None)).alias("wear_s"), F.nanvl("fuel_s", F.lit(None)).alias("fuel_s"))
