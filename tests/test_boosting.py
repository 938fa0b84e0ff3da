"""Properties of the boosting kernel, checked against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridcast.operators import boosting as B


def _fit(x, y, **kw):
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    return B.fit(x, np.ones(len(y)), y, y * y, **kw)


def test_single_stump_matches_worked_example():
    m = _fit([[1], [2], [3], [4]], [10, 10, 20, 20], n_trees=1, learning_rate=0.1, max_depth=1)
    assert m.trees[0].threshold[0] == 2.5
    assert np.allclose(m.predict(np.array([[1.0], [4.0]])), [14.5, 15.5])


def test_constraint_against_the_trend_blocks_the_split():
    m = _fit([[1], [2], [3], [4]], [10, 10, 20, 20], n_trees=1, learning_rate=0.1, max_depth=1, monotone=[-1], l2=1.0)
    assert np.allclose(m.predict(np.array([[1.0], [2.0], [3.0], [4.0]])), 15.0)


def test_cells_give_the_same_model_as_rows():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 5, size=(60, 2)).astype(float)
    y = x[:, 0] * 2 + rng.normal(size=60)
    rows = _fit(x, y, n_trees=20, learning_rate=0.3, max_depth=3)
    keys, inverse = np.unique(x, axis=0, return_inverse=True)
    inverse = inverse.ravel()
    w = np.bincount(inverse).astype(float)
    s = np.bincount(inverse, weights=y)
    q = np.bincount(inverse, weights=y * y)
    cells = B.fit(keys, w, s, q, n_trees=20, learning_rate=0.3, max_depth=3)
    assert np.allclose(rows.predict(keys), cells.predict(keys))
    assert np.allclose(rows.curve, cells.curve)


@settings(max_examples=30, deadline=None)
@given(
    st.integers(min_value=2, max_value=25),
    st.integers(min_value=1, max_value=4),
    st.floats(min_value=0.01, max_value=1.0),
    st.integers(min_value=1, max_value=4),
    st.integers(min_value=0, max_value=10_000),
)
def test_training_error_never_rises(n, p, rate, depth, seed):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 6, size=(n, p)).astype(float)
    y = rng.normal(size=n) * 3 + 80
    m = _fit(x, y, n_trees=25, learning_rate=rate, max_depth=depth)
    curve = np.asarray(m.curve)
    assert np.isclose(curve[0], y.var())
    assert (np.diff(curve) <= 1e-12 * max(curve[0], 1.0)).all()


@settings(max_examples=30, deadline=None)
@given(st.integers(min_value=4, max_value=30), st.integers(min_value=0, max_value=10_000))
def test_monotone_sweeps_never_move_against_the_sign(n, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = 2 * x[:, 0] - x[:, 2] + rng.normal(size=n)
    m = _fit(x, y, n_trees=40, learning_rate=0.9, max_depth=3, monotone=[1, 0, -1], l2=1.0)
    grid = np.linspace(-3, 3, 61)
    for row in x[:5]:
        for j, sign in ((0, 1), (2, -1)):
            probe = np.tile(row, (grid.size, 1))
            probe[:, j] = grid
            steps = np.diff(m.predict(probe)) * sign
            assert (steps >= -1e-12).all()


def test_constant_features_get_no_importance_and_shares_sum_to_one():
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=30), np.full(30, 0.4), np.full(30, 21.0)])
    y = x[:, 0] + rng.normal(size=30) * 0.1
    imp = _fit(x, y, n_trees=30, learning_rate=0.2, max_depth=2).importances()
    assert imp[1] == 0 and imp[2] == 0
    assert np.isclose(imp.sum(), 1.0)


def test_no_split_possible_gives_zero_importances():
    x = np.full((5, 2), 1.0)
    y = np.array([1.0, 2, 3, 4, 5])
    m = _fit(x, y, n_trees=5, learning_rate=0.5, max_depth=2)
    assert (m.importances() == 0).all()
    assert np.allclose(m.predict(x), y.mean())


@pytest.mark.parametrize(("monotone", "l2"), [(None, 0.0), ([1, 0, -1], 1.0)])
def test_ensembles_fitted_together_equal_single_ones(monotone, l2):
    rng = np.random.default_rng(4)
    problems = []
    for number in range(12):
        x = np.unique(rng.integers(0, 7, (int(rng.integers(1, 25)), 3)).astype(float), axis=0)
        w = rng.integers(1, 5, len(x)).astype(float)
        y = 90 + rng.normal(size=len(x))
        asked = rng.integers(0, 7, (number, 3)).astype(float)
        problems.append(B.Problem(x, w, w * y, w * y * y, asked, 20 + number, 0.2, 1 + number % 5))
    for p, answer in zip(problems, B.fit_together(problems, monotone, l2), strict=True):
        model = B.fit(p.x, p.w, p.s, p.q, p.n_trees, p.learning_rate, p.max_depth, monotone, l2)
        np.testing.assert_allclose(answer.guesses[0], model.predict(p.asked), rtol=1e-12)
        np.testing.assert_allclose(answer.curve, model.curve, rtol=1e-9, atol=1e-12)
        np.testing.assert_allclose(answer.importances, model.importances(), atol=1e-9)
        alone = B.fit_together([p], monotone, l2)[0]
        assert np.array_equal(alone.guesses[0], answer.guesses[0])
        assert np.array_equal(alone.curve, answer.curve)


def test_cells_are_sorted_once_for_all_trees(monkeypatch):
    sorts, argsort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda *args, **kwargs: sorts.append(1) or argsort(*args, **kwargs))
    rng = np.random.default_rng(1)
    x, y = rng.normal(size=(20, 3)), rng.normal(size=20)
    problem = B.Problem(x, np.ones(20), y, y * y, x, n_trees=30, learning_rate=0.1, max_depth=3)
    assert len(B.fit_together([problem])[0].curve) == 31
    assert len(sorts) == 1
