"""The learned quality score: its parts, held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.llm import quality_score as q


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 9), st.integers(0, 9)), min_size=1, max_size=12))
def test_isotonic_curve_is_the_nearest_rising_one(steps):
    count = np.array([n for n, _ in steps], float)
    good = np.array([min(n, k) for n, k in steps], float)
    curve = q.isotonic(count, good)
    # The value at a step is the largest, over earlier starts, of the smallest mean up to a later end.
    for i in range(len(steps)):
        means = [min(good[a : b + 1].sum() / count[a : b + 1].sum() for b in range(i, len(steps))) for a in range(i + 1)]
        assert np.isclose(curve[i], max(means))


def test_statistics_of_a_small_text():
    texts = pa.array(["Ab ab | !!\nab. ab. 12", None, "", " \n"])
    found = dict(enumerate(q.statistics(texts)[0]))
    n = len("Abab|!!ab.ab.12") + len("     \n")
    assert np.isclose(found[1] ** 2, 1 / (n - 6)) and np.isclose(found[4] ** 2, 2 / (n - 6))
    shares = [found[len(q.CLASSES) + 1 + k] ** 2 * 7 for k in range(6)]
    # With symbols, without letters, like the word before, in repeated passages, at a sentence's end, new.
    assert np.allclose(shares, [1, 2, 1, 0, 3, 6])
    assert not q.statistics(texts)[1:].any()


def made_up_texts(seed: int, n: int) -> list[tuple]:
    """Invented prose, of which a third is spoilt by symbols, shouting or repetition."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(30, 200))
        good = i % 3 > 0
        if not good:
            spoil = rng.choice([lambda t: t + "$$$", str.upper, lambda t: f"{t} {t} {t}", lambda t: f"{t} |"])
            words = [spoil(t) for t in words]
        rows.append((i, " ".join(words) + ".", int(good)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = [*made_up_texts(1, 400), (400, None, None), (401, "", None), (402, " \n ", 0), (403, "word " * 40_000, None)]
    docs = spark.createDataFrame([(i, t, "x", 1.0) for i, t, _ in [*rows, rows[5], (None, "null id", None)]], "doc_id BIGINT, text STRING, stats STRING, label DOUBLE")
    labels = spark.createDataFrame([(i, k) for i, _, k in [*rows, rows[5]] if i % 4 != 2], "doc_id BIGINT, quality INT")
    described = q.describe(docs.repartition(4))
    model = q.fit(described, labels)
    scored = described.select("doc_id", q.quality_score(described["stats"], model).alias("score")).collect()
    assert len(scored) == len(rows) + 2
    assert all(0 <= r["score"] <= 1 for r in scored)
    score = {r["doc_id"]: r["score"] for r in scored}
    held_out = [(score[i] >= 0.7) == bool(k) for i, _, k in rows if i % 4 == 2 and k is not None]
    assert sum(held_out) >= 0.95 * len(held_out)

    # How rows are spread over partitions doesn't matter, nor does a missing label.
    again = q.fit(described.repartition(7, "doc_id"), labels.repartition(2))
    assert np.allclose(model.weights, again.weights, atol=1e-5)
    unknown = q.fit(described, labels.limit(0))
    assert {r[0] for r in described.select(q.quality_score(described["stats"], unknown)).collect()} == {0.5}
    assert q.describe(docs.limit(0)).count() == 0
