"""Reproducible holdout split with an exact test size per plan.

Each plan holds out exactly ``ceil(n * test_share)`` of its ``n`` labelled
rows (the product in double precision).  Rows are ordered by a 64-bit hash of
the plan's ``random_state`` and the row key, so the split depends only on the
seed and the keys, never on partitioning or on other plans.

Picking the ``k`` smallest hashes of a plan is done without sorting the
plan's rows in one task (a lap-level plan can be very large):

1. count rows per plan and hash bucket (the top 16 hash bits), a partial
   aggregation with at most 65,536 rows per plan;
2. a running count over those buckets finds, per plan, the bucket holding
   the k-th row and how many of its rows are still needed;
3. rows below that bucket are test rows, rows above are training rows, and
   only the rows of the boundary bucket are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions import split_hash

BUCKET_SHIFT = 48


def test_size(n: F.Column, share: F.Column) -> F.Column:
    """ceil(n * share) in double precision, as an integer count."""
    return F.ceil(n.cast("double") * share).cast("long")


def holdout_split(rows: DataFrame, plans: DataFrame, key_cols: list[str]) -> DataFrame:
    """Adds ``is_test`` to labelled rows.  ``rows`` must carry ``plan_id`` and
    the key columns; ``plans`` gives ``random_state`` and ``test_share``."""
    settings = plans.select("plan_id", "random_state", "test_share")
    hashed = (
        rows.join(settings, "plan_id")
        .withColumn("_h", split_hash("random_state", *key_cols))
        .withColumn("_b", F.shiftright(F.col("_h"), BUCKET_SHIFT))
    )
    buckets = hashed.groupBy("plan_id", "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.partitionBy("plan_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("plan_id")
    sized = (
        buckets.join(settings, "plan_id")
        .withColumn("_cum", F.sum("_cnt").over(running))
        .withColumn("_k", test_size(F.sum("_cnt").over(whole), F.col("test_share")))
    )
    boundary = (
        sized.where(F.col("_cum") >= F.col("_k"))
        .groupBy("plan_id")
        .agg(F.min_by(F.struct("_b", (F.col("_k") - (F.col("_cum") - F.col("_cnt"))).alias("_need")), "_b").alias("x"))
        .select("plan_id", F.col("x._b").alias("_edge"), F.col("x._need").alias("_need"))
    )
    # Plans whose k is 0 have no boundary row: every row trains.
    marked = hashed.join(boundary, "plan_id", "left")
    below = F.col("_edge").isNotNull() & (F.col("_b") < F.col("_edge"))
    at_edge = F.col("_edge").isNotNull() & (F.col("_b") == F.col("_edge"))
    edge_rows = marked.where(at_edge)
    rank = Window.partitionBy("plan_id").orderBy("_h", *key_cols)
    edge_ranked = edge_rows.withColumn("is_test", F.row_number().over(rank) <= F.col("_need"))
    others = marked.where(~at_edge).withColumn("is_test", below)
    drop = ["_h", "_b", "_edge", "_need", "random_state", "test_share"]
    return others.unionByName(edge_ranked).drop(*drop)


def deal_into_folds(rows: DataFrame, plans: DataFrame, key_cols: list[str], folds: int) -> DataFrame:
    """Adds ``fold`` (0 to ``folds`` - 1) to the rows of every plan that has at
    least ``folds`` of them; a plan's folds differ in size by one row at most.

    Rows are dealt out in the order of their hashes.  A row's place in that order
    is its place in its hash bucket plus the rows of the buckets before, so no
    task sorts a whole plan.
    """
    hashed = (
        rows.join(plans.select("plan_id", "random_state"), "plan_id")
        .withColumn("_h", split_hash("random_state", *key_cols))
        .withColumn("_b", F.shiftright(F.col("_h"), BUCKET_SHIFT))
        .drop("random_state")
    )
    plan = Window.partitionBy("plan_id")
    counts = hashed.groupBy("plan_id", "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(plan.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    starts = counts.select("plan_id", "_b", before.alias("_before"), F.sum("_n").over(plan).alias("_all"))
    place = F.row_number().over(Window.partitionBy("plan_id", "_b").orderBy("_h", *key_cols)) - 1
    return (
        hashed.withColumn("_place", place)
        .join(starts.where(F.col("_all") >= folds), ["plan_id", "_b"])
        .withColumn("fold", ((F.col("_before") + F.col("_place")) % folds).cast("int"))
        .drop("_h", "_b", "_place", "_before", "_all")
    )
