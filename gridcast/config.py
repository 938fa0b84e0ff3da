"""Session settings the library relies on.

The library never invents storage locations on a cluster: durable
intermediate state goes under the directory named by ``spark.checkpoint.dir``
(shared storage on a real cluster) and result tables under
``spark.gridcast.warehouse`` when that is set.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.gridcast.warehouse"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, failing loudly when unset."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or call SparkContext.setCheckpointDir) before running gridcast jobs"
        )
    return path


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint directory and return
    it read back.

    Later plans then start from a file scan: they stay small, nothing is kept
    in executor memory, and the copy survives the loss of executors.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "staged", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def side_by_side(df: DataFrame, *columns: str) -> DataFrame:
    """Deal the partitions that ``columns`` name over the session's shuffle tasks.

    For tables of many small partitions: each gets one file, and several are
    written at a time.  Adaptive execution would leave all of them to one task, as
    their rows are few.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def at_once(jobs: Iterable[Callable[[], object]]) -> None:
    """Run small Spark jobs that don't depend on each other side by side, so
    that their stages fill the cluster together."""
    with ThreadPoolExecutor(8) as pool:
        for done in [pool.submit(job) for job in jobs]:
            done.result()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for result tables written by the jobs."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    return os.path.join(checkpoint_dir(spark), "gridcast-warehouse")


def dataset_tag(data_dir: str) -> str:
    """A short stable name for an input folder, used to keep outputs apart."""
    digest = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{digest}"


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Default location of result table ``name`` for the input folder ``data_dir``."""
    return os.path.join(warehouse_root(spark), dataset_tag(data_dir), name)


def enable_scale_settings(spark: SparkSession) -> None:
    """Settings every gridcast job wants; safe to call repeatedly.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, splits skewed join partitions, and lets dynamic partition overwrite
    replace only the partitions a write touches.  Grouping shuffles on all of
    its keys, so that laps joined by race are then spread by lap and a race
    with very many laps doesn't meet in one task.  Folders of result tables, one
    for each race, are listed many to a task.
    """
    conf = spark.conf
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.requireAllClusterKeysForDistribution", "true")
    conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", "256")
    conf.set("spark.sql.session.timeZone", "UTC")
