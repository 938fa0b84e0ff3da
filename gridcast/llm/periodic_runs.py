"""Passages that repeat one stretch of words over and over.

A run is a passage in which every word equals the one ``period`` words before
it, as long as it can be.  Each run has a Lyndon root: a stretch of one period
that is smaller than all of its rotations, under one of the two orders of the
words.  The first phase of Baier's suffix sorter groups the positions of a text
by the longest Lyndon word that starts there, which gives the roots directly;
where a root is followed by itself, comparing words to both sides gives the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm import words as w

MIN_WORDS = 24
MIN_PERIODS = 3
#: Every stretch of so many words within a run occurs in it again, as a run has
#: at least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods.
REPEATED_WORDS = MIN_WORDS // MIN_PERIODS

FOUND = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_groups(ranks: list[int]) -> tuple[list[int], list[int]]:
    """For each position, the length of the longest Lyndon word that starts
    there, and a group that positions with the same such word share.

    Groups begin as single words and are taken from the highest down.  The next
    lower position to the left of each member has everything in between as its
    Lyndon word already, so that word grows by the group's, once for every member
    it is next to, and its position moves to a group of its own above the old one.
    """
    n = len(ranks)
    group, length, lower_left = list(ranks), [1] * n, [-1] * n
    highest = max(ranks)
    members: list[list[int]] = [[] for _ in range(highest + 1)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    below, above = list(range(-1, highest)), [*range(1, highest + 1), -1]
    taken = [False] * (highest + 1)
    current = highest
    while current >= 0:
        taken[current] = True
        same = [i for i in members[current] if group[i] == current]
        for i in same:
            j = i - 1
            while j >= 0 and taken[group[j]]:
                if group[j] == current:
                    j = lower_left[j]
                    break
                j = lower_left[j]
            lower_left[i] = j
        grown: dict[tuple[int, int], list[int]] = {}
        for j, times in groupby(same, lower_left.__getitem__):
            if j >= 0:
                n_times = len(list(times))
                length[j] += n_times * length[same[0]]
                grown.setdefault((n_times, group[j]), []).append(j)
        for (_, old), positions in sorted(grown.items(), reverse=True):
            new = len(members)
            members.append(positions)
            taken.append(False)
            for j in positions:
                group[j] = new
            over = above[old]
            above.append(over)
            below.append(old)
            above[old] = below[over] = new
        current = below[current]
    return length, group


def equal_words(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two stretches have in common from their start."""
    n, done, step = min(len(left), len(right)), 0, 32
    while done < n:
        different = np.flatnonzero(left[done : min(done + step, n)] != right[done : min(done + step, n)])
        if len(different):
            return done + int(different[0])
        done, step = min(done + step, n), 2 * step
    return n


def find_runs(words: np.ndarray) -> set[tuple[int, int, int]]:
    """All runs of a sequence of word ids 0..k, as (start, length, period)."""
    runs = set()
    for ranks in (words, words.max() - words):
        length, group = map(np.array, lyndon_groups(ranks.tolist()))
        at = np.arange(len(words))
        following = at + length
        again = (following < len(words)) & (group[np.minimum(following, len(words) - 1)] == group)
        # One root of each chain of equal ones is enough.
        chained = (at >= length) & (group[at - length] == group)
        for i in np.flatnonzero(again & ~chained).tolist():
            period = int(length[i])
            right = equal_words(words[i:], words[i + period :])
            left = equal_words(words[:i][::-1], words[: i + period][::-1])
            if (n := left + period + right) >= max(MIN_WORDS, MIN_PERIODS * period):
                runs.add((i - left, n, period))
    return runs


def runs_by_row(hashes: np.ndarray, first: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """The runs of each row's words, by start, then period.

    Only stretches whose words all lie in repeated passages of
    ``REPEATED_WORDS`` words are searched, as no run reaches beyond them.
    """
    found: list[list[tuple[int, int, int]]] = [[] for _ in first[1:]]
    inside = np.zeros(len(hashes) + 1, bool)
    inside[:-1] = w.repeated(hashes, first, REPEATED_WORDS)
    edge = np.zeros(len(hashes) + 1, bool)
    edge[first] = True
    starts = np.flatnonzero(inside & (edge | ~np.roll(inside, 1)))
    stops = np.flatnonzero(~inside | edge)
    ends = stops[np.searchsorted(stops, starts, "right")]
    long = ends - starts >= MIN_WORDS
    rows = np.searchsorted(first, starts, "right") - 1
    for start, end, row in zip(starts[long].tolist(), ends[long].tolist(), rows[long].tolist(), strict=True):
        ids = np.unique(hashes[start:end], return_inverse=True)[1]
        offset = start - int(first[row])
        found[row] += [(offset + a, n, period) for a, n, period in find_runs(ids)]
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def _join_words(data: np.ndarray, words: w.Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by single spaces."""
    starts, ends = words.starts[kept], words.ends[kept].copy()
    count = np.concatenate([[0], np.cumsum(kept)])[words.first]
    followed = np.ones(len(starts), bool)
    followed[count[1:][np.diff(count) > 0] - 1] = False
    # The white space after a word becomes the space before the next one.
    ends[followed] += 1
    size = np.concatenate([[0], np.cumsum(ends - starts)])
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends, -1)
    taken = data[np.cumsum(edges[:-1]) > 0]
    text = np.where(w.NON_SPACE[taken], taken, 32).astype(np.uint8)
    offsets = size[count].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(text)])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Return for each row of ``docs``: doc_id, its n_words, its ``runs`` (start,
    length, period in words, by start, then period) and the ``collapsed`` text,
    which keeps the first period of each run and has single spaces.

    Words are separated by ASCII white space and compared exactly.  A run has at
    least 24 words and three periods, and no neighbouring word continues it.
    Null and empty texts have no words, no runs and an empty collapsed text;
    repeated rows each get their own.
    """
    w.bound_batches(docs.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in w.blocks(batch.column(1)):
                words = w.find_words(data, offsets, w.NON_SPACE)
                runs = runs_by_row(w.hash_ranges(data, words.starts, words.ends), words.first)
                kept = np.ones(len(words.starts), bool)
                for first, found in zip(words.first.tolist(), runs, strict=False):
                    for start, length, period in found:
                        kept[first + start + period : first + start + length] = False
                listed = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs]
                columns = [batch.column(0)[begin:end], pa.array(words.counts()), pa.array(listed, FOUND), _join_words(data, words, kept)]
                columns[3] = columns[3].cast(pa.string())
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    schema = "doc_id BIGINT, n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed STRING"
    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(collapse, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_runs, the run with the most
    periods (the first of several: start, length, period and exponent_milli, null
    without a run), and digests of all runs and of the collapsed text."""
    runs = F.col("runs")
    # The ratio of two such numbers is exact enough to tell any two runs apart.
    ranked = F.transform(runs, lambda r: F.struct((r["length"] / r["period"]).alias("periods"), -r["start"], -r["period"], r.alias("run")))
    best = F.array_max(ranked)["run"]
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        collapse_runs(docs)
        .withColumn("best", best)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "best.*",
            F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
