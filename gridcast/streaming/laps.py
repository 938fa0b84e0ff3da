"""Incremental lap ingestion with Structured Streaming.

Lap records arriving as files in a landing folder are read as a stream and
upserted into the lap store in micro-batches with ``foreachBatch``.  Each
micro-batch runs the same merge as a batch correction (:func:`merge_laps`),
which is idempotent: if the job stops after writing a batch but before the
stream commits its offsets, the replayed batch changes nothing.  Progress is
kept in the query's checkpoint location, so a restarted job continues with
the files it has not yet seen and no lap is lost or duplicated.

:func:`stream_driver_means` also keeps a per-race, per-driver means table up
to date: after each merge it recomputes the means of the races in the touched
sessions from the store and replaces those sessions, so superseded versions
never count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.config import side_by_side
from gridcast.operators.laps import driver_means
from gridcast.schemas import LAPS
from gridcast.sources.laps import STORE_PARTITIONS, merge_laps, read_store, tag_laps


def lap_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lap records arriving as Parquet files under ``landing_dir``."""
    reader = spark.readStream.schema(LAPS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _start(stream: DataFrame, handler, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_laps_to_store(
    spark: SparkSession,
    landing_dir: str,
    races: DataFrame,
    store_path: str,
    checkpoint_path: str,
    quarantine_path: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that upserts arriving lap files into the store."""

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        merge_laps(batch, races, store_path, quarantine_path)

    return _start(lap_stream(spark, landing_dir, max_files_per_trigger), upsert, checkpoint_path, available_now)


def refresh_means(batch: DataFrame, races: DataFrame, store_path: str, means_path: str) -> None:
    """Recompute driver means of every race in the sessions ``batch`` touches
    and replace those sessions' partitions of the means table.  A calendar has few
    of them, however many races there are.

    A race without a complete lap gets one row without a driver, which replaces
    its old means and which :func:`read_means` leaves out."""
    spark = batch.sparkSession
    touched = tag_laps(batch, races).where(F.col("reason").isNull()).select(*STORE_PARTITIONS).distinct()
    laps = read_store(spark, store_path).join(F.broadcast(touched), STORE_PARTITIONS, "left_semi")
    races_touched = laps.select("race_id", *STORE_PARTITIONS).distinct()
    means = races_touched.join(driver_means(laps), "race_id", "left")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        side_by_side(means, *STORE_PARTITIONS).write.mode("overwrite").partitionBy(*STORE_PARTITIONS).parquet(means_path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def stream_driver_means(
    spark: SparkSession,
    landing_dir: str,
    races: DataFrame,
    store_path: str,
    means_path: str,
    checkpoint_path: str,
    quarantine_path: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that upserts lap files and keeps driver means current."""

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            merge_laps(batch, races, store_path, quarantine_path)
            refresh_means(batch, races, store_path, means_path)
        finally:
            batch.unpersist()

    return _start(lap_stream(spark, landing_dir, max_files_per_trigger), upsert, checkpoint_path, available_now)


def read_means(spark: SparkSession, means_path: str) -> DataFrame:
    df = spark.read.parquet(means_path).where(F.col("driver").isNotNull())
    return df.select(
        "race_id",
        "driver",
        "sector1_s",
        "sector2_s",
        "sector3_s",
        "total_sector_s",
        "mean_lap_s",
        "n_laps",
    )
