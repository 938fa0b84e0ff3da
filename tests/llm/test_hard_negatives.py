"""Mined negatives against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import hard_negatives as h

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT, score STRING, positives INT"


def made_up_vectors(seed: int) -> list[tuple]:
    """Invented vectors around few centres, with ties, one very common label and rows that can't take part."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, 20))
    rows = []
    for i in range(400):
        label = int(rng.choice([0, 0, 0, 1, 2, 3]))
        vector = centres[rng.integers(0, 4) if i % 5 == 0 else label] + rng.normal(size=20) * 0.4
        rows.append([i, [float(x) for x in np.round(vector * 4) / 16], label, "x", 1])
    rows[10][2] = None
    rows[20][1] = None
    rows[30][1][3] = None
    rows[40][1][3] = math.nan
    rows[50][1][3] = math.inf
    rows[60][1] = rows[60][1][:7]
    rows[70][1] = []
    rows[81][1] = rows[82][1] = rows[80][1]
    return [*map(tuple, rows), tuple(rows[100]), (None, [1.0], 1, "x", 1), (1000, [0.5] * 20, 9, "x", 1)]


def all_pairs(rows: list[tuple], every: int) -> set[tuple]:
    vectors = {}
    for i, vector, label, *_ in rows:
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            vectors[i] = (label, [math.floor(256 * x) for x in vector])
    found = set()
    for a, (label, anchor) in vectors.items():
        if a % every:
            continue
        scores = {i: sum(x * y for x, y in zip(anchor, v)) for i, (_, v) in vectors.items() if i != a}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if vectors[i][0] == label][:5]:
            near = [i for i in order if vectors[i][0] != label and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(near[:10], 1)}
    return found


@pytest.mark.parametrize(("seed", "block_anchors"), [(1, 16_384), (2, 7)])
def test_negatives_equal_a_comparison_of_all_pairs(spark, monkeypatch, seed, block_anchors):
    monkeypatch.setattr(h, "BLOCK_ANCHORS", block_anchors)
    rows = made_up_vectors(seed)
    found = h.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0).collect()
    want = all_pairs(rows, 10)
    assert len(want) > 100
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_an_empty_table_gives_no_rows(spark):
    assert h.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_most_rows_leave_before_the_last_dimension():
    rng = np.random.default_rng(3)
    columns = np.floor(256 * rng.normal(size=(64, 2000)) / 8)
    anchor = columns[:, 0] * np.geomspace(3, 0.01, 64)
    seen = []

    def needed(least, most):
        seen.append(len(least))
        return most >= h._highest(least, 5, -np.inf)

    rows, scores = h.scan(anchor, columns, np.arange(2000), needed)
    exact = anchor @ columns
    assert set(rows) == set(np.argsort(-exact)[:5]) and np.allclose(scores, exact[rows])
    assert seen[-1] < 200
