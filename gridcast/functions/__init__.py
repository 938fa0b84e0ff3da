"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Natural key of one lap, of one race entrant and of one plan entrant.
LAP_KEY = ["race_id", "driver", "lap_number"]
DRIVER_KEY = ["race_id", "driver"]
PLAN_KEY = ["plan_id", "driver"]

SECTOR_MS = ["sector1_ms", "sector2_ms", "sector3_ms"]
DURATION_MS = ["lap_ms", *SECTOR_MS]
SECTOR_S = ["sector1_s", "sector2_s", "sector3_s"]


def ms_to_seconds(col: str | Column) -> Column:
    """Milliseconds (integer) to seconds (double); NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c / F.lit(1000)


def all_not_null(*cols: str) -> Column:
    """True when every named column is non-null."""
    cond = F.lit(True)
    for name in cols:
        cond = cond & F.col(name).isNotNull()
    return cond


def trimmed(col: str | Column) -> Column:
    """Strip surrounding white space (spaces, tabs, line breaks); case is kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def stand_in_prediction(quali_col: str = "quali_s") -> Column:
    """A coarse, closed-form lap prediction used to exercise ranking and
    diagnostics without a fitted model: qualifying time rounded to whole
    milliseconds, floored to 100 ms, plus 4 s.  NULL when qualifying is NULL.
    Ties are frequent on purpose.
    """
    q = F.round(F.col(quali_col) * F.lit(1000)).cast("long")
    return (F.lit(4000) + F.floor(q / F.lit(100)) * F.lit(100)) / F.lit(1000)


def slot_text(ts_col: str | Column) -> Column:
    """A timestamp written the way forecast slots label themselves."""
    return F.date_format(col_or(ts_col), "yyyy-MM-dd HH:mm:ss")


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_hash(seed: str | Column, *keys: str) -> Column:
    """A 64-bit hash of the random seed and a row key, used to order rows for a
    reproducible holdout that does not depend on partitioning."""
    return F.xxhash64(col_or(seed), *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
