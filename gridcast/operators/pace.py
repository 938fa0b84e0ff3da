"""Lasting changes of a driver's race pace."""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import DRIVER_KEY, LAP_KEY
from gridcast.operators.laps import lap_ms, timed

#: Laps this much slower than the driver's median one aren't race pace, in hundredths.
SLOWEST = 107
#: What a phase must save in squared seconds to be worth having.
PHASE_COST = 5.0
PHASES = "race_id BIGINT, driver STRING, phase INT, first_lap INT, last_lap INT, laps BIGINT, mean_lap_s DOUBLE"


def cut_into_phases(seconds: np.ndarray) -> list[int]:
    """The first position of each phase, so that the squared distances to the
    phases' means and ``PHASE_COST`` for each phase add up to the least.

    The best cut of the laps up to each one extends the best cut up to an earlier
    one.  Each possible start of the current phase is kept with the stretches of
    means for which no other is better (Maidstone, Hocking, Rigaill and Fearnhead
    2017).  These are few however long the pace stays the same, so a race takes time
    in proportion to its laps.
    """
    # Distances to the mean don't depend on where times are counted from.
    from_mean = seconds - seconds.mean()
    total = [0.0, *np.cumsum(from_mean).tolist()]
    squares = [0.0, *np.cumsum(from_mean**2).tolist()]
    lowest, highest = float(from_mean.min()) - 1, float(from_mean.max()) + 1
    best, last = [0.0], [0]
    stretches = [(0, lowest, highest)]
    for end in range(1, len(total)):
        costs = []
        for start, _, _ in stretches:
            n = end - start
            mean = (total[end] - total[start]) / n
            costs.append((best[start] + squares[end] - squares[start] - n * mean * mean, start, mean))
        cost, start, _ = min(costs)
        best.append(cost + PHASE_COST)
        last.append(start)
        # A phase that starts after this lap is better where an older one costs more.
        kept, free = [], lowest
        for (start, low, high), (cost, _, mean) in zip(stretches, costs):
            if cost < best[end]:
                reach = sqrt((best[end] - cost) / (end - start))
                low, high = max(low, mean - reach), min(high, mean + reach)
                if low < high:
                    if free < low:
                        kept.append((end, free, low))
                    kept.append((start, low, high))
                    free = high
        if free < highest:
            kept.append((end, free, highest))
        stretches = kept
    phases, end = [], len(seconds)
    while end:
        end = last[end]
        phases.append(end)
    return phases[::-1]


def _phases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phases of many drivers, each with all steady laps in one list."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = batch.column(2)
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        number, ms = (lists.flatten().field(name).to_numpy() for name in ("lap_number", "ms"))
        cuts = [begin + np.array(cut_into_phases(ms[begin:end] / 1000)) for begin, end in zip(bounds, bounds[1:])]
        phases, first = np.array([len(cut) for cut in cuts]), np.concatenate(cuts)
        end = np.append(first[1:], len(ms))
        owner = np.repeat(np.arange(len(cuts)), phases)
        columns = {
            "race_id": batch.column(0).take(pa.array(owner)),
            "driver": batch.column(1).take(pa.array(owner)),
            "phase": pa.array(np.arange(len(first)) - (phases.cumsum() - phases)[owner] + 1, pa.int32()),
            "first_lap": pa.array(number[first], pa.int32()),
            "last_lap": pa.array(number[end - 1], pa.int32()),
            "laps": pa.array(end - first, pa.int64()),
            "mean_lap_s": pa.array(np.add.reduceat(ms, first) / (end - first) / 1000),
        }
        yield pa.RecordBatch.from_pydict(columns)


def pace_changes(laps: DataFrame, lap_status: DataFrame) -> DataFrame:
    """Per driver of each race session, phases of steady pace over laps without a
    standing start, pit visit or flag, leaving out those over 1.07 times the
    median.

    Only a driver's lap numbers and times reach a task together, 12 bytes a lap.
    """
    marked = lap_status.where(F.coalesce("pit_in", "pit_out").isNotNull() | F.col("track_status").isNotNull())
    raced = timed(laps).where((F.col("session") == "R") & (F.col("lap_number") > 1))
    clean = raced.join(marked.select(*LAP_KEY), LAP_KEY, "left_anti").select(*LAP_KEY, lap_ms("lap_s").alias("ms"))
    driven = clean.groupBy(*DRIVER_KEY).agg(
        F.median("ms").alias("median"), F.collect_list(F.struct("lap_number", "ms")).alias("laps")
    )
    steady = F.filter("laps", lambda lap: 100 * lap["ms"] <= SLOWEST * F.col("median"))
    return driven.select(*DRIVER_KEY, F.sort_array(steady).alias("laps")).mapInArrow(_phases, PHASES)
