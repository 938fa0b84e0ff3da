"""Runs of repeated words against a search of all periods."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.llm import periodic_runs as p
from gridcast.llm import words as w


def all_runs(words) -> list[tuple[int, int, int]]:
    """Every maximal passage of each period, without those of a shorter one."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(24, 3 * period) and not any(a <= start and a + n >= i and period % q == 0 for a, n, q in found):
                    found.append((start, i - start, period))
                start = i - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(seed: int) -> list[str]:
    """Words of a small alphabet with repeated stretches, some within others."""
    rng = random.Random(seed)
    words: list[str] = []
    for _ in range(rng.randint(1, 5)):
        root = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(1, 12))
        if rng.random() < 0.3:
            root = root * rng.randint(3, 9) + rng.choices("ab", k=rng.randint(1, 3))
        words += root * rng.randint(1, 9) + root[: rng.randint(0, len(root))] + rng.choices("abcdefgh", k=rng.randint(0, 9))
    return words


@settings(max_examples=80, deadline=None)
@given(st.integers(0, 10**9))
def test_runs_equal_a_search_of_all_periods(seed):
    texts = [made_up_words(seed), [], made_up_words(seed + 1)]
    first = np.cumsum([0, *map(len, texts)])
    hashes = np.array([w.hash_word(word) for text in texts for word in text], np.uint64)
    assert p.runs_by_row(hashes, first) == [all_runs(text) for text in texts]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=40))
def test_groups_hold_the_longest_lyndon_word_of_each_position(words):
    ids = np.unique(words, return_inverse=True)[1].tolist()
    length, group = p.lyndon_groups(ids)
    roots = {}
    for i in range(len(ids)):
        smaller = [j for j in range(i + 1, len(ids) + 1) if ids[j:] < ids[i:]]
        assert length[i] == smaller[0] - i
        roots.setdefault(group[i], set()).add(tuple(ids[i : i + length[i]]))
    assert all(len(same) == 1 for same in roots.values()) and len(roots) == len(set.union(*roots.values()))


def test_rows_keep_the_first_period_of_each_run(spark):
    salad = "  buy now\t" * 12 + "ünd \n more "
    long = " ".join(["x", *["a b c"] * 30_000, "y"])
    texts = [salad, None, "", " \n ", "one", "la " * 23, "la " * 24, long, salad]
    docs = spark.createDataFrame([(i % 8, t, 1) for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, runs INT").repartition(3)
    rows = sorted(p.collapse_runs(docs).collect(), key=lambda r: r["doc_id"])
    found = [(r["doc_id"], r["n_words"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in rows]
    assert found == [
        *[(0, 26, [(0, 24, 2)], "buy now ünd more")] * 2,
        (1, 0, [], ""),
        (2, 0, [], ""),
        (3, 0, [], ""),
        (4, 1, [], "one"),
        (5, 23, [], " ".join(["la"] * 23)),
        (6, 24, [(0, 24, 1)], "la"),
        (7, 90_002, [(1, 90_000, 3)], "x a b c y"),
    ]
    assert p.collapse_runs(docs.limit(0)).count() == 0
