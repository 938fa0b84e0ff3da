"""Lap validation, version choice, the partitioned store and merges."""

from __future__ import annotations

import os
import re
import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from gridcast.schemas import LAPS, RACES
from gridcast.sources import laps as L
from gridcast.sources.tables import Tables
from gridcast.streaming.laps import read_means, refresh_means
from tests.reference import assert_same

T0 = datetime(2024, 3, 1, 12, 0, tzinfo=timezone.utc)


def _t(minutes: int) -> datetime:
    return T0.replace(minute=minutes)


def _races(spark):
    # Made-up sessions for the test.
    return spark.createDataFrame(
        [
            (1, "Test Series", 2024, 1, "Test GP", "R", T0, None, None),
            (2, "Test Series", 2024, 1, "Test GP", "Q", T0, None, None),
        ],
        RACES,
    )


def _laps(spark, rows):
    return spark.createDataFrame(rows, LAPS)


def test_latest_version_wins_and_ties_prefer_smaller_times(spark):
    rows = [
        # lap 1: a correction arrives later and wins
        (1, "AAA", 1, 91000, 30000, 31000, 30000, "SOFT", _t(1), _t(2)),
        (1, "AAA", 1, 90500, 30000, 30500, 30000, "SOFT", _t(1), _t(9)),
        # lap 2: same arrival time, the smaller lap time wins; a missing time loses
        (1, "AAA", 2, None, 30000, 30500, 30000, "SOFT", _t(3), _t(4)),
        (1, "AAA", 2, 90400, 30000, 30400, 30000, "SOFT", _t(3), _t(4)),
        (1, "AAA", 2, 90600, 30000, 30600, 30000, "SOFT", _t(3), _t(4)),
        # lap 3: exact resend counts once
        (1, "AAA", 3, 92000, 31000, 31000, 30000, "SOFT", _t(5), _t(6)),
        (1, "AAA", 3, 92000, 31000, 31000, 30000, "SOFT", _t(5), _t(6)),
        # invalid rows: unknown race, lap 0, negative sector, missing driver
        (9, "AAA", 1, 90000, 30000, 30000, 30000, "SOFT", _t(1), _t(2)),
        (1, "AAA", 0, 90000, 30000, 30000, 30000, "SOFT", _t(1), _t(2)),
        (1, "BBB", 1, 90000, -5, 30000, 30000, "SOFT", _t(1), _t(2)),
        (1, None, 1, 90000, 30000, 30000, 30000, "SOFT", _t(1), _t(2)),
    ]
    laps = _laps(spark, rows)
    cur = {r["lap_number"]: r for r in L.current_laps(laps, _races(spark)).collect()}
    assert sorted(cur) == [1, 2, 3]
    assert cur[1]["lap_s"] == 90.5
    assert cur[2]["lap_s"] == 90.4
    assert cur[3]["lap_s"] == 92.0 and cur[3]["season"] == 2024 and cur[3]["session"] == "R"
    reasons = sorted(r["reason"] for r in L.quarantined_laps(laps, _races(spark)).collect())
    assert reasons == ["bad_lap_number", "missing_driver", "non_positive_duration", "unknown_race"]


def test_ingest_matches_reference_and_rerun_leaves_the_same_store(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    store = os.path.join(scratch_dir, "store")
    first = L.ingest_laps(t.laps, t.races, store).drop("lap_end", "received_at", "compound")
    sql = "WITH" + L.CURRENT_LAPS_SQL + """
SELECT race_id, driver, lap_number, season, "round", "session", lap_s, sector1_s, sector2_s, sector3_s
FROM current_laps"""
    assert_same(first, sf001, sql)
    before = sorted(map(tuple, L.read_store(spark, store).collect()))
    L.ingest_laps(t.laps, t.races, store)
    after = sorted(map(tuple, L.read_store(spark, store).collect()))
    assert before == after
    # Partitioned by session so scans prune.
    assert any(name.startswith("season=") for name in os.listdir(store))


def _store_rows(spark, path):
    return sorted(map(tuple, L.read_store(spark, path).collect()))


def test_merge_equals_ingest_for_every_cut_and_is_idempotent(spark, odd_dir, scratch_dir):
    t = Tables(spark, odd_dir)
    laps = t.laps.where(F.col("race_id") != 1)
    whole = os.path.join(scratch_dir, "whole")
    L.ingest_laps(laps, t.races, whole)
    expected = _store_rows(spark, whole)
    bounds = laps.agg(F.min("received_at"), F.max("received_at")).first()
    lo, hi = bounds[0], bounds[1]
    for frac in (0.2, 0.7):
        cut = lo + (hi - lo) * frac
        path = os.path.join(scratch_dir, f"merged-{frac}")
        L.ingest_laps(laps.where(F.col("received_at") < F.lit(cut)), t.races, path)
        second = laps.where(F.col("received_at") >= F.lit(cut))
        L.merge_laps(second, t.races, path)
        assert _store_rows(spark, path) == expected
        L.merge_laps(second, t.races, path)
        assert _store_rows(spark, path) == expected


def test_invalid_batch_rows_never_replace_stored_laps(spark, scratch_dir):
    races = _races(spark)
    path = os.path.join(scratch_dir, "store")
    good = _laps(spark, [(1, "AAA", 1, 90000, 30000, 30000, 30000, "SOFT", _t(1), _t(2))])
    L.ingest_laps(good, races, path)
    bad = _laps(spark, [(1, "AAA", 1, 80000, -1, 30000, 30000, "SOFT", _t(1), _t(30))])
    L.merge_laps(bad, races, path, os.path.join(scratch_dir, "quarantine"))
    rows = L.read_store(spark, path).collect()
    assert len(rows) == 1 and rows[0]["lap_s"] == 90.0
    q = spark.read.parquet(os.path.join(scratch_dir, "quarantine")).collect()
    assert [r["reason"] for r in q] == ["non_positive_duration"]


def test_replayed_batch_does_not_duplicate_quarantine_rows(spark, scratch_dir):
    races = _races(spark)
    path = os.path.join(scratch_dir, "store")
    quarantine = os.path.join(scratch_dir, "quarantine")
    good = _laps(spark, [(1, "AAA", 1, 90000, 30000, 30000, 30000, "SOFT", _t(1), _t(2))])
    L.ingest_laps(good, races, path, quarantine)
    bad = _laps(spark, [(1, "AAA", 2, 80000, -1, 30000, 30000, "SOFT", _t(1), _t(30))])
    other = _laps(spark, [(1, "BBB", 3, -5, 30000, 30000, 30000, "SOFT", _t(1), _t(31))])
    for batch in (bad, bad, other, bad):
        L.merge_laps(batch, races, path, quarantine)
    q = spark.read.parquet(quarantine).collect()
    assert sorted((r["driver"], r["lap_number"]) for r in q) == [("AAA", 2), ("BBB", 3)]
    # A full ingest replaces the whole quarantine with its own rejects.
    L.ingest_laps(good.unionByName(other), races, path, quarantine)
    q = spark.read.parquet(quarantine).collect()
    assert [(r["driver"], r["lap_number"]) for r in q] == [("BBB", 3)]


def test_session_scan_by_name_ignores_case_and_spaces(spark):
    races = _races(spark)
    laps = _laps(spark, [(1, "AAA", 1, 90000, 30000, 30000, 30000, "SOFT", _t(1), _t(2))])
    for name in ("Test GP", "  test gp ", "TEST GP"):
        got = L.scan_sessions(laps, races, L.sessions_by_name(races, 2024, name, "R")).collect()
        assert len(got) == 1
    assert L.scan_sessions(laps, races, L.sessions_by_name(races, 2024, "Test GP", "Q")).count() == 0


def _unfinished(store):
    pending = f"{store}_pending"
    return [d for d in os.listdir(pending) if "_APPLIED" not in os.listdir(f"{pending}/{d}")]


@pytest.mark.parametrize("steps", ["merge", "ingest", "merge ingest", "ingest merge", "merge merge ingest ingest"])
def test_no_sequence_of_stops_loses_a_lap(spark, sf001, scratch_dir, monkeypatch, steps):
    """Each step stops after the store's old files are gone; the last one is then
    run again, and one known lap is merged."""
    t = Tables(spark, sf001)
    store = f"{scratch_dir}/store"
    L.merge_laps(t.laps.where("lap_number % 2 = 0"), t.races, store)
    run = {
        "merge": lambda: L.merge_laps(t.laps.where("lap_number % 2 = 1"), t.races, store),
        "ingest": lambda: L.ingest_laps(t.laps, t.races, store),
    }
    write_store = L.write_store
    for step in steps.split():
        finishing = _unfinished(store)

        def stop_after_the_delete(rows, path):
            if finishing:
                finishing.pop()
                return write_store(rows, path)
            for session in os.listdir(path):
                if session.startswith("season="):
                    os.rename(os.path.join(path, session), os.path.join(scratch_dir, f"gone-{uuid.uuid4().hex}"))
            raise InterruptedError

        with monkeypatch.context() as patched:
            patched.setattr(L, "write_store", stop_after_the_delete)
            with pytest.raises(InterruptedError):
                run[step]()
    run[step]()
    merged = L.merge_laps(t.laps.limit(1), t.races, store)
    full = L.current_laps(t.laps, t.races).select(merged.columns)
    assert merged.exceptAll(full).count() == full.exceptAll(merged).count() == 0


def test_ingest_returns_its_own_sessions_and_keeps_the_others(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    race, qualifying = [_laps(spark, [(i, "AAA", 1, 90000, 30000, 30000, 30000, "SOFT", _t(1), _t(2))]) for i in (1, 2)]
    assert [r["race_id"] for r in L.ingest_laps(race, _races(spark), store).collect()] == [1]
    assert [r["race_id"] for r in L.ingest_laps(qualifying, _races(spark), store).collect()] == [2]
    assert len(_store_rows(spark, store)) == 2


def test_a_hot_race_is_deduplicated_by_lap(spark, sf001):
    t = Tables(spark, sf001)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = L.current_laps(t.laps, t.races)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search(r"hashpartitioning\(race_id#\d+L?, driver#\d+, lap_number#\d+", plan)


def test_versions_are_sorted_once(spark):
    laps = L.current_laps(_laps(spark, []), _races(spark))
    plan = laps._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[.*lap_number", plan)) == 1


def test_means_of_many_races_make_one_folder_for_each_session(spark, scratch_dir):
    # Made-up races of one session for the test.
    races = spark.createDataFrame([(n, f"Series {n}", 2024, 1, "Test GP", "R", T0, None, None) for n in range(1, 21)], RACES)
    laps = _laps(spark, [(n, "AAA", 1, 90000 + n, 30000, 30000, 30000, "SOFT", _t(1), _t(2)) for n in range(1, 21)])
    store, means = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "means")
    L.merge_laps(laps, races, store)
    refresh_means(laps, races, store, means)
    refresh_means(laps, races, store, means)
    assert sorted(r["race_id"] for r in read_means(spark, means).collect()) == list(range(1, 21))
    assert len({os.path.dirname(f) for f in spark.read.parquet(means).inputFiles()}) == 1
