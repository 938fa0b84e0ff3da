"""Lap records: validation, current versions and the partitioned lap store.

A lap is identified by ``(race_id, driver, lap_number)``.  The feed resends
records (exact repeats) and corrects them (same key, other times, later
``received_at``).  The *current* version of a lap is the valid record with the
latest ``received_at``; equal arrival times are settled by the smallest lap
time, then sector 1, 2 and 3, missing values last.

The store keeps one row per current lap, times in seconds, partitioned by
``season, round, session`` so that session scans prune partitions and a
rerun or a merge rewrites only the sessions it touches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import DURATION_MS, LAP_KEY, ms_to_seconds, trimmed
from gridcast.schemas import LAP_STORE

STORE_PARTITIONS = ["season", "round", "session"]


def version_rank(durations: list[str]) -> F.Column:
    """Sort key of competing versions of one lap; the smallest wins.

    Latest ``received_at`` first, then the smallest of each duration in turn,
    missing durations last.  Versions that still tie are told apart by compound
    and end of lap, so that every run keeps the same one.
    """
    parts = [F.col("received_at").isNull(), -F.unix_micros("received_at")]
    for name in [*durations, "compound", "lap_end"]:
        parts += [F.col(name).isNull(), F.col(name)]
    return F.struct(*parts)


def tag_laps(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Attach the session columns and a ``reason`` that is NULL for valid rows.

    A row is invalid when its driver is missing, its race is unknown, its lap
    number is below 1, or any present duration is not positive.
    """
    sessions = races.select("race_id", "season", "round", "session", F.lit(True).alias("_known"))
    non_positive = F.lit(False)
    for name in DURATION_MS:
        non_positive = non_positive | F.coalesce(F.col(name) <= 0, F.lit(False))
    reason = (
        F.when(F.col("driver").isNull(), F.lit("missing_driver"))
        .when(F.col("_known").isNull(), F.lit("unknown_race"))
        .when(F.col("lap_number").isNull() | (F.col("lap_number") < 1), F.lit("bad_lap_number"))
        .when(non_positive, F.lit("non_positive_duration"))
    )
    return laps.join(sessions, "race_id", "left").withColumn("reason", reason).drop("_known")


def valid_laps(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Valid raw lap rows with their session columns."""
    return tag_laps(laps, races).where(F.col("reason").isNull()).drop("reason")


def quarantined_laps(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Invalid raw lap rows, each with the reason it was rejected."""
    return tag_laps(laps, races).where(F.col("reason").isNotNull())


def latest_versions(rows: DataFrame, durations: list[str] = DURATION_MS) -> DataFrame:
    """Keep the winning version of each lap key.

    Grouping is by the full lap key, so even a race holding a large share of
    all records spreads over many tasks.  Records are dealt out before they are
    compared: they travel without the sort key, and are sorted once, in the
    smaller parts after the shuffle.  Few are resent, so comparing them within
    each input file first would save little.
    """
    values = [c for c in rows.columns if c not in LAP_KEY]
    best = F.min_by(F.struct(*values), version_rank(durations)).alias("_best")
    return rows.repartition(*LAP_KEY).groupBy(*LAP_KEY).agg(best).select(*LAP_KEY, *[F.col(f"_best.{c}").alias(c) for c in values])


def to_store_rows(rows: DataFrame) -> DataFrame:
    """Project raw-format rows (milliseconds) to the lap-store layout (seconds)."""
    return rows.select(
        "race_id",
        "driver",
        "lap_number",
        "season",
        "round",
        "session",
        ms_to_seconds("lap_ms").alias("lap_s"),
        ms_to_seconds("sector1_ms").alias("sector1_s"),
        ms_to_seconds("sector2_ms").alias("sector2_s"),
        ms_to_seconds("sector3_ms").alias("sector3_s"),
        "compound",
        "lap_end",
        "received_at",
    )


def current_laps(laps: DataFrame, races: DataFrame) -> DataFrame:
    """One row per current lap, in the lap-store layout (times in seconds)."""
    return to_store_rows(latest_versions(valid_laps(laps, races)))


def laps_of_races(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Raw lap rows of the given races only; used to narrow the input before
    versions are resolved, so a single-session scan never sorts other sessions."""
    return laps.join(races.select("race_id"), "race_id", "left_semi")


def sessions_by_round(races: DataFrame, series: str, season: int, round_: int, session: str) -> DataFrame:
    """Races addressed by series, season, round number and session type (exact)."""
    return races.where(
        (F.col("series") == F.lit(series))
        & (F.col("season") == F.lit(season))
        & (F.col("round") == F.lit(round_))
        & (F.col("session") == F.lit(session))
    )


def sessions_by_name(races: DataFrame, season: int, event_name: str, session: str) -> DataFrame:
    """Races addressed by season, event name and session type.  The name is
    compared after trimming surrounding white space, ignoring case; accents
    matter."""
    wanted = trimmed(F.lit(event_name))
    return races.where(
        (F.col("season") == F.lit(season))
        & (F.col("session") == F.lit(session))
        & (F.lower(trimmed("event_name")) == F.lower(wanted))
    )


SCAN_COLUMNS = ["race_id", "driver", "lap_number", "lap_s", "sector1_s", "sector2_s", "sector3_s"]


def scan_sessions(laps: DataFrame, races: DataFrame, matched: DataFrame) -> DataFrame:
    """Current laps of the matched sessions, durations in seconds."""
    narrowed = laps_of_races(laps, matched)
    return current_laps(narrowed, races).select(*SCAN_COLUMNS)


# ---------------------------------------------------------------------------
# The stored lap table


def _spread_for_write(rows: DataFrame) -> DataFrame:
    """Group rows by stored partition before writing.  The rebalance lets
    adaptive execution split a very large session (an endurance race) over
    several tasks and merge small sessions, so files stay near the target
    size instead of one task per session or many tiny files.  Laps in order
    compress better."""
    return rows.hint("rebalance", *STORE_PARTITIONS).sortWithinPartitions(*STORE_PARTITIONS, *LAP_KEY)


def write_store(rows: DataFrame, path: str) -> None:
    """Write store rows, replacing only the session partitions present in ``rows``."""
    spark = rows.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (
            _spread_for_write(rows.select(*[f.name for f in LAP_STORE.fields]))
            .write.mode("overwrite")
            .partitionBy(*STORE_PARTITIONS)
            .parquet(path)
        )
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the lap store back with its declared layout."""
    cols = [f.name for f in LAP_STORE.fields]
    return spark.read.schema(LAP_STORE).parquet(path).select(*cols)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def store_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return fs.exists(hadoop_path)


def write_quarantine(rows: DataFrame, path: str, replace_all: bool = False) -> None:
    """Write rejected rows partitioned by ``batch`` and ``reason``.

    ``batch`` is a digest of the rejected rows themselves (their count and an
    order-independent sum of row hashes), so replaying a batch after a
    failure, or merging the same batch twice, overwrites its own partitions
    instead of adding copies.  ``replace_all`` replaces the whole table (a
    full ingest), which needs no digest."""
    tag = "all"
    if not replace_all:
        digest = rows.select(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("h"),
        ).first()
        if digest["n"] == 0:
            return
        tag = f"{digest['n']}-{int(digest['h'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"
    tagged = rows.withColumn("batch", F.lit(tag))
    writer = tagged.write.mode("overwrite").partitionBy("batch", "reason")
    spark = rows.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static" if replace_all else "dynamic")
    try:
        writer.parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def ingest_laps(laps: DataFrame, races: DataFrame, store_path: str, quarantine_path: str | None = None) -> DataFrame:
    """Validate, deduplicate and store lap records; returns the stored rows of
    the partitions written.

    Rerunning over the same input rewrites the same session partitions with
    the same rows, so the store is unchanged.  Other partitions stay.  A merge
    or ingest that was stopped before is finished first, so that it can't
    replace these laps later.
    """
    spark = laps.sparkSession
    finish_pending(spark, store_path)
    tagged = tag_laps(laps, races)
    if quarantine_path:
        write_quarantine(tagged.where(F.col("reason").isNotNull()), quarantine_path, replace_all=True)
    rows = to_store_rows(latest_versions(tagged.where(F.col("reason").isNull()).drop("reason")))
    # A calendar has few seasons, rounds and sessions.
    written = spark.createDataFrame(replace_sessions(rows, store_path), "season INT, round INT, session STRING")
    return read_store(spark, store_path).join(F.broadcast(written), STORE_PARTITIONS, "left_semi")


_STORE_DURATIONS = ["lap_s", "sector1_s", "sector2_s", "sector3_s"]


def merge_laps(
    batch: DataFrame,
    races: DataFrame,
    store_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Upsert a batch of raw lap rows into the store at ``store_path``.

    Only the sessions the batch touches are read and rewritten.  Within them,
    stored rows and valid batch rows compete by the version order (times in
    seconds order exactly as the milliseconds they came from), so merging the
    same batch twice, or merging batches in any split, gives the store that a
    single ingest of all rows would give.  Invalid batch rows go to the
    quarantine and never replace a stored row.
    """
    spark = batch.sparkSession
    finish_pending(spark, store_path)
    tagged = tag_laps(batch, races)
    if quarantine_path:
        write_quarantine(tagged.where(F.col("reason").isNotNull()), quarantine_path)
    incoming = to_store_rows(tagged.where(F.col("reason").isNull()).drop("reason"))
    if not store_exists(spark, store_path):
        merged = latest_versions(incoming, _STORE_DURATIONS)
    else:
        touched = incoming.select(*STORE_PARTITIONS).distinct()
        stored = read_store(spark, store_path).join(F.broadcast(touched), STORE_PARTITIONS, "left_semi")
        merged = latest_versions(stored.unionByName(incoming), _STORE_DURATIONS)
    replace_sessions(merged, store_path)
    return read_store(spark, store_path)


def _pending_folder(store_path: str) -> str:
    return store_path.rstrip("/") + "_pending"


def replace_sessions(rows: DataFrame, store_path: str) -> list[Row]:
    """Replace the sessions of ``rows`` in the store, surviving a stop, and
    return the partitions written.

    The rows are first saved beside the store, which also lets them be read
    from the store itself.  Replacing a partition deletes its old files before
    the new ones take their place; after a stop in between,
    :func:`finish_pending` writes the saved copy again.  The copy is deleted
    once the store has it.
    """
    spark = rows.sparkSession
    copy = f"{_pending_folder(store_path)}/{uuid.uuid4().hex}"
    rows.write.parquet(copy)
    saved = spark.read.schema(rows.schema).parquet(copy)
    written = saved.select(*STORE_PARTITIONS).distinct().collect()
    write_store(saved, store_path)
    fs, path = _file_system(spark, copy)
    fs.delete(path, True)
    return written


def finish_pending(spark: SparkSession, store_path: str) -> None:
    """Write copies that an earlier run saved completely but may not have put
    in the store.  They are marked as applied and stay where they are."""
    fs, folder = _file_system(spark, _pending_folder(store_path))
    if not fs.exists(folder):
        return
    for status in fs.listStatus(folder):
        copy = status.getPath().toString()
        applied = _file_system(spark, f"{copy}/_APPLIED")[1]
        if store_exists(spark, f"{copy}/_SUCCESS") and not fs.exists(applied):
            write_store(spark.read.parquet(copy), store_path)
            fs.create(applied).close()


# Reference SQL (DuckDB) for the current laps, in the lap-store layout.  Other
# reference queries start from this common table expression.
CURRENT_LAPS_SQL = """
current_laps AS (
    SELECT l.race_id, l.driver, l.lap_number, r.season, r."round", r."session",
           l.lap_ms / 1000.0::DOUBLE AS lap_s, l.sector1_ms / 1000.0::DOUBLE AS sector1_s,
           l.sector2_ms / 1000.0::DOUBLE AS sector2_s, l.sector3_ms / 1000.0::DOUBLE AS sector3_s,
           l.lap_ms, l.sector1_ms, l.sector2_ms, l.sector3_ms,
           l.compound, l.lap_end, l.received_at
    FROM laps l JOIN races r ON l.race_id = r.race_id
    WHERE l.driver IS NOT NULL AND l.lap_number >= 1
      AND coalesce(l.lap_ms > 0, true) AND coalesce(l.sector1_ms > 0, true)
      AND coalesce(l.sector2_ms > 0, true) AND coalesce(l.sector3_ms > 0, true)
    QUALIFY row_number() OVER (
        PARTITION BY l.race_id, l.driver, l.lap_number
        ORDER BY l.received_at DESC, l.lap_ms ASC NULLS LAST, l.sector1_ms ASC NULLS LAST,
                 l.sector2_ms ASC NULLS LAST, l.sector3_ms ASC NULLS LAST,
                 l.compound ASC NULLS LAST, l.lap_end ASC NULLS LAST) = 1
)"""

SCAN_SESSION_BY_ROUND_SQL = (
    "WITH" + CURRENT_LAPS_SQL + """
SELECT c.race_id, c.driver, c.lap_number, c.lap_s, c.sector1_s, c.sector2_s, c.sector3_s
FROM current_laps c JOIN races r ON c.race_id = r.race_id
WHERE r.series = 'Grand Endurance Trophy' AND r.season = 2025 AND r."round" = 1 AND r."session" = 'R'
"""
)

SCAN_SESSION_BY_NAME_SQL = (
    "WITH" + CURRENT_LAPS_SQL + """
SELECT c.race_id, c.driver, c.lap_number, c.lap_s, c.sector1_s, c.sector2_s, c.sector3_s
FROM current_laps c JOIN races r ON c.race_id = r.race_id
WHERE r.season = 2025 AND r."session" = 'R'
  AND lower(trim(r.event_name)) = lower(trim('  grand endurance CLASSIC '))
"""
)
