"""Squared-loss gradient boosting on weighted cells.

Training rows that share every feature value are merged into one *cell*
holding the row count ``w``, the label sum ``s`` and the sum of squared labels
``q``.  For squared loss these are sufficient statistics: splits, leaf values
and training error computed from cells equal those computed from the rows.
Spark builds the cells; this module boosts one plan's cells inside a task
(Friedman 2001, "Greedy Function Approximation").

Two tree rules are supported:

* plain: leaf value = mean residual, split gain = squared-error reduction;
* constrained: leaf value = residual sum / (count + l2), gain as in
  regularised boosting (Chen and Guestrin 2016), and monotone constraints
  enforced by rejecting splits whose children violate them and passing the
  midpoint of the two child values down as a bound.

Candidate thresholds are midpoints between consecutive distinct values; left
is ``value <= threshold``.  Gain ties go to the earlier feature, then to the
smaller threshold, so the result does not depend on input order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

_EPS = 1e-12
#: Cells and asked rows of problems that are fitted side by side, about.
ROWS_TOGETHER = 10_000


@dataclass
class Tree:
    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)

    def add_leaf(self, value: float) -> int:
        self.feature.append(-1)
        self.threshold.append(float("nan"))
        self.left.append(-1)
        self.right.append(-1)
        self.value.append(float(value))
        self.gain.append(0.0)
        return len(self.value) - 1

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(x.shape[0], dtype=np.int64)
        feature = np.asarray(self.feature)
        threshold = np.asarray(self.threshold)
        left = np.asarray(self.left)
        right = np.asarray(self.right)
        value = np.asarray(self.value)
        for _ in range(len(self.value)):
            f = feature[node]
            inner = f >= 0
            if not inner.any():
                break
            rows = np.nonzero(inner)[0]
            go_left = x[rows, f[rows]] <= threshold[node[rows]]
            node[rows] = np.where(go_left, left[node[rows]], right[node[rows]])
        return value[node]


@dataclass
class Ensemble:
    init: float
    learning_rate: float
    trees: list[Tree]
    # Training MSE after 0, 1, ..., n trees.
    curve: list[float]
    # Total split gain per feature.
    gains: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        out = np.full(x.shape[0], self.init, dtype=np.float64)
        for tree in self.trees:
            out += self.learning_rate * tree.predict(x)
        return out

    def predict_after(self, x: np.ndarray, rounds: list[int]) -> list[np.ndarray]:
        """Predictions of the first trees alone, for each number in ``rounds``."""
        out = np.full(x.shape[0], self.init, dtype=np.float64)
        found = {0: out}
        for number, tree in enumerate(self.trees[: max(rounds)], 1):
            out = out + self.learning_rate * tree.predict(x)
            if number in rounds:
                found[number] = out
        return [found[number] for number in rounds]

    def importances(self) -> np.ndarray:
        total = self.gains.sum()
        if total <= 0:
            return np.zeros_like(self.gains)
        return self.gains / total


def _best_split(x, w, r, idx, n_features, l2, monotone, lo, hi, tol=_EPS):
    """Best split of the cells ``idx``; returns (gain, feature, threshold,
    left_idx, right_idx, left_value, right_value) or None.  Splits gaining no
    more than ``tol`` are not taken.

    All features are searched at once: the node's cells are sorted per
    feature column, and running sums give every candidate's children.
    """
    xs = x[idx]
    order = np.argsort(xs, axis=0, kind="stable")
    xs_sorted = np.take_along_axis(xs, order, axis=0)
    cw = np.cumsum(w[idx][order], axis=0)[:-1]
    cr = np.cumsum(r[idx][order], axis=0)[:-1]
    valid = xs_sorted[1:] > xs_sorted[:-1]
    if not valid.any():
        return None
    w_all = float(w[idx].sum())
    r_all = float(r[idx].sum())
    wr, rr = w_all - cw, r_all - cr
    regularised = l2 > 0 or monotone is not None
    with np.errstate(divide="ignore", invalid="ignore"):
        if regularised:
            parent_w = np.clip(r_all / (w_all + l2), lo, hi)
            parent_gain = 2 * r_all * parent_w - (w_all + l2) * parent_w**2
            vl = np.clip(cr / (cw + l2), lo, hi)
            vr = np.clip(rr / (wr + l2), lo, hi)
            gain = (2 * cr * vl - (cw + l2) * vl**2) + (2 * rr * vr - (wr + l2) * vr**2) - parent_gain
            if monotone is not None:
                c = np.asarray(monotone)[None, :]
                ok = np.where(c > 0, vl <= vr, np.where(c < 0, vl >= vr, True))
                gain = np.where(ok, gain, -np.inf)
        else:
            vl, vr = cr / cw, rr / wr
            gain = cr * cr / cw + rr * rr / wr - r_all * r_all / w_all
    gain = np.where(valid, gain, -np.inf)
    best = float(gain.max())
    if not np.isfinite(best) or best <= tol:
        return None
    # Earliest feature first, then the smallest threshold within it.
    near = gain.T >= best - tol
    flat = int(np.argmax(near.ravel()))
    j, k = divmod(flat, gain.shape[0])
    thr = (xs_sorted[k, j] + xs_sorted[k + 1, j]) / 2.0
    sel = xs[:, j] <= thr
    return (float(gain[k, j]), j, thr, idx[sel], idx[~sel], float(vl[k, j]), float(vr[k, j]))


def _grow(x, w, r, max_depth, l2, monotone, tree_gains, tol):
    tree = Tree()
    n_features = x.shape[1]

    def leaf_value(idx, lo, hi):
        total_w = w[idx].sum()
        value = r[idx].sum() / (total_w + l2)
        return float(np.clip(value, lo, hi))

    def build(idx, depth, lo, hi):
        node = tree.add_leaf(leaf_value(idx, lo, hi))
        if depth >= max_depth or w[idx].sum() < 2 or idx.size < 2:
            return node
        found = _best_split(x, w, r, idx, n_features, l2, monotone, lo, hi, tol)
        if found is None:
            return node
        gain, j, thr, li, ri, vl, vr = found
        tree.feature[node] = j
        tree.threshold[node] = float(thr)
        tree.gain[node] = gain
        tree_gains[j] += gain
        c = monotone[j] if monotone is not None else 0
        l_lo, l_hi, r_lo, r_hi = lo, hi, lo, hi
        if c != 0:
            mid = (vl + vr) / 2.0
            if c > 0:
                l_hi, r_lo = mid, mid
            else:
                l_lo, r_hi = mid, mid
        tree.left[node] = build(li, depth + 1, l_lo, l_hi)
        tree.right[node] = build(ri, depth + 1, r_lo, r_hi)
        return node

    build(np.arange(x.shape[0]), 0, -np.inf, np.inf)
    if len(tree.value) == 1:
        # A tree without a split only shifts every prediction by the mean
        # residual; once that shift no longer reduces the error measurably it
        # is dropped, so converged rounds leave the model unchanged.
        total_w = w.sum()
        if r.sum() ** 2 / (total_w + l2) <= tol:
            tree.value[0] = 0.0
    return tree


def fit(
    x: np.ndarray,
    w: np.ndarray,
    s: np.ndarray,
    q: np.ndarray,
    n_trees: int,
    learning_rate: float,
    max_depth: int,
    monotone: list[int] | None = None,
    l2: float = 0.0,
) -> Ensemble:
    """Boost ``n_trees`` trees on cells ``x`` (features), ``w`` (row counts),
    ``s`` (label sums) and ``q`` (sums of squared labels), starting from the
    mean label."""
    x = np.asarray(x, dtype=np.float64)
    w = np.asarray(w, dtype=np.float64)
    s = np.asarray(s, dtype=np.float64)
    q = np.asarray(q, dtype=np.float64)
    total = w.sum()
    init = float(s.sum() / total)
    pred = np.full(x.shape[0], init)

    # Squared error split into the spread inside cells (fixed) and the
    # distance of each cell mean from its prediction, which stays accurate
    # when the error becomes small.
    mean = s / w
    within = float(np.maximum(q - s * mean, 0.0).sum())

    def sse(p):
        return within + float((w * (mean - p) ** 2).sum())

    curve = [sse(pred) / total]
    gains = np.zeros(x.shape[1])
    trees = []
    for number in range(int(n_trees)):
        residual = s - w * pred
        tol = _EPS * max(curve[-1] * total, 1e-300)
        tree = _grow(x, w, residual, int(max_depth), l2, monotone, gains, tol)
        if tree.value == [0.0]:
            # Nothing left to learn: every further round would repeat this one.
            trees += [tree] * (int(n_trees) - number)
            curve += [curve[-1]] * (int(n_trees) - number)
            break
        trees.append(tree)
        pred = pred + learning_rate * tree.predict(x)
        curve.append(sse(pred) / total)
    return Ensemble(init=init, learning_rate=float(learning_rate), trees=trees, curve=curve, gains=gains)



@dataclass
class Problem:
    """One ensemble to fit: cells as for :func:`fit`, and rows ``asked`` to predict."""

    x: np.ndarray
    w: np.ndarray
    s: np.ndarray
    q: np.ndarray
    asked: np.ndarray
    n_trees: int
    learning_rate: float
    max_depth: int


@dataclass
class Answer:
    # Training MSE after 0, 1, ..., n trees.
    curve: np.ndarray
    # Share of the split gain per feature; zeros without a split.
    importances: np.ndarray
    # Predictions of the asked rows after each of the wanted rounds.
    guesses: list[np.ndarray]


def _padded(parts: list[np.ndarray], fill: float) -> np.ndarray:
    out = np.full((len(parts), max(map(len, parts)), *parts[0].shape[1:]), fill)
    for row, part in zip(out, parts, strict=True):
        row[: len(part)] = part
    return out


def fit_together(
    problems: list[Problem], monotone: list[int] | None = None, l2: float = 0.0, rounds: list[int] | None = None
) -> list[Answer]:
    """The ensembles of :func:`fit` for many small problems with the same
    features, grown side by side, one level of all their trees at a time.

    ``rounds`` are the numbers of trees after which the asked rows are predicted;
    without it, after the last tree.  Running sums are kept for each problem by
    itself, so a problem's answer does not depend on the others.
    """
    answers: dict[int, Answer] = {}
    by_size = sorted(range(len(problems)), key=lambda i: len(problems[i].x) + len(problems[i].asked))
    while by_size:
        largest = len(problems[by_size[-1]].x) + len(problems[by_size[-1]].asked)
        count = max(1, ROWS_TOGETHER // largest)
        by_size, chosen = by_size[:-count], by_size[-count:]
        answers |= zip(chosen, _fit_alike([problems[i] for i in chosen], monotone, l2, rounds), strict=True)
    return [answers[i] for i in range(len(problems))]


def _fit_alike(problems: list[Problem], monotone: list[int] | None, l2: float, rounds: list[int] | None) -> list[Answer]:
    """``fit_together`` for problems of about the same size."""
    n_features = problems[0].x.shape[1]
    n = max(len(p.x) for p in problems)
    x, asked = _padded([p.x for p in problems], np.inf), _padded([p.asked for p in problems], np.inf)
    # A feature that is the same for all cells of each problem never splits.
    useful = np.flatnonzero((np.array([np.ptp(p.x, axis=0) for p in problems]) > 0).any(0))
    useful = useful if len(useful) else np.arange(1)
    signs = None if monotone is None else np.asarray(monotone)[useful]
    rows = np.concatenate([x, asked], axis=1)[:, :, useful]
    w, s, q = (_padded([getattr(p, name) for p in problems], 0.0) for name in "wsq")
    rate = np.array([[p.learning_rate] for p in problems])
    n_trees, depth = np.array([p.n_trees for p in problems]), np.array([p.max_depth for p in problems])
    number = np.arange(len(problems))
    total = w.cumsum(1)[:, -1]
    init = (s.cumsum(1)[:, -1] / total)[:, None]
    # Predictions of the cells, then of the asked rows.
    pred = np.repeat(init, rows.shape[1], 1)
    mean = np.divide(s, w, out=np.zeros_like(s), where=w > 0)
    within = np.maximum(q - s * mean, 0.0).cumsum(1)[:, -1]
    columns = np.ascontiguousarray(rows[:, :n].transpose(0, 2, 1))
    order = np.argsort(columns, axis=2, kind="stable")
    curve = np.zeros((len(problems), int(n_trees.max()) + 1))
    gains = np.zeros((len(problems), len(useful)))
    wanted = [set(rounds or [p.n_trees]) for p in problems]
    found: list[dict[int, np.ndarray]] = [{} for _ in problems]

    def error() -> np.ndarray:
        return (within + (w * (mean - pred[:, :n]) ** 2).cumsum(1)[:, -1]) / total

    now = curve[:, 0] = error()
    cells = _SortedCells.of(columns, order, w)
    for grown in range(int(n_trees.max()) + 1):
        for i, name in enumerate(number):
            if grown in wanted[name]:
                found[name][grown] = pred[i, n:].copy()
        going = grown < n_trees
        if going.any():
            tol = _EPS * np.maximum(now * total, 1e-300)
            step, idle = _grow_level_by_level(rows, w, s - w * pred[:, :n], cells, depth, signs, l2, tol, gains, number, going)
            going &= ~idle
        for i in np.flatnonzero(~going):
            # Nothing left to learn: every further round would repeat this one.
            curve[number[i], grown:] = now[i]
            for later in wanted[number[i]]:
                found[number[i]].setdefault(later, pred[i, n:].copy())
        if not going.any():
            break
        pred = pred + rate * step
        if not going.all():
            rows, w, s, depth, cells = rows[going], w[going], s[going], depth[going], cells.some(going)
            rate, n_trees, number, total, pred = rate[going], n_trees[going], number[going], total[going], pred[going]
            mean, within = mean[going], within[going]
        now = error()
        curve[number, grown + 1] = now
    answers = []
    for i, p in enumerate(problems):
        gain, shares = gains[i].sum(), np.zeros(n_features)
        if gain > 0:
            shares[useful] = gains[i] / gain
        guesses = [found[i][n][: len(p.asked)] for n in rounds or [p.n_trees]]
        answers.append(Answer(curve[i, : p.n_trees + 1], shares, guesses))
    return answers


@dataclass
class _SortedCells:
    """Cells of some problems in the order of each feature, which all trees share."""

    x: np.ndarray
    w: np.ndarray
    # Places of the cells in arrays of all problems' cells.
    place: np.ndarray
    # Whether a threshold fits between a cell and the next.
    cut: np.ndarray

    @classmethod
    def of(cls, columns: np.ndarray, order: np.ndarray, w: np.ndarray) -> _SortedCells:
        place = order + np.arange(len(w))[:, None, None] * w.shape[1]
        x = np.take_along_axis(columns, order, axis=2)
        cut = np.zeros(x.shape, bool)
        cut[:, :, :-1] = (x[:, :, 1:] > x[:, :, :-1]) & np.isfinite(x[:, :, 1:])
        return cls(x, w.ravel()[place], place, cut)

    def some(self, chosen: np.ndarray) -> _SortedCells:
        removed = np.cumsum(~chosen)[chosen] * self.x.shape[2]
        return _SortedCells(self.x[chosen], self.w[chosen], self.place[chosen] - removed[:, None, None], self.cut[chosen])


def _grow_level_by_level(rows, w, r, cells, max_depth, monotone, l2, tol, gains, number, going):
    """Grow one tree for each problem.  Returns the trees' values for ``rows``, of
    which the first are the cells, and which trees change nothing.

    The cells stay in the order of each feature.  A node sees those of other nodes
    as empty, so running sums give the children of every threshold.
    """
    size, n = w.shape
    n_features = rows.shape[2]
    value, idle = np.zeros(rows.shape[:2]), np.zeros(size, bool)
    sorted_r = r.ravel()[cells.place]
    # Nodes of a level are numbered across problems; what has reached a leaf is in none.
    owner = np.flatnonzero(going)
    node = np.full(rows.shape[:2], -1)
    node[owner] = np.arange(len(owner))[:, None]
    low, high = np.full(len(owner), -np.inf), np.full(len(owner), np.inf)
    row_problem, row_place = np.arange(size)[:, None], np.arange(rows.shape[1])
    for depth in range(int(max_depth.max()) + 1):
        if not len(owner):
            break
        inside = (node[:, :n] + 1).ravel()
        w_all, r_all = (np.bincount(inside, of.ravel(), len(owner) + 1)[1:] for of in (w, r))
        leaf = np.clip(r_all / (w_all + l2), low, high)
        split = np.zeros(len(owner), bool)
        feature, threshold, middle = np.zeros(len(owner), np.int64), np.zeros(len(owner)), np.zeros(len(owner))
        may = np.flatnonzero((depth < max_depth[owner]) & (w_all >= 2))
        if len(may):
            its = owner[may]
            own = node[:, :n].ravel()[cells.place][its] == may[:, None, None]
            cw, cr = np.cumsum(cells.w[its] * own, axis=2), np.cumsum(sorted_r[its] * own, axis=2)
            wa, ra = w_all[may][:, None, None], r_all[may][:, None, None]
            wr, rr = wa - cw, ra - cr
            valid = cells.cut[its] & (cw > 0) & (wr > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                if l2 > 0 or monotone is not None:
                    lows, highs = low[may][:, None, None], high[may][:, None, None]
                    parent = np.clip(ra / (wa + l2), lows, highs)
                    vl, vr = np.clip(cr / (cw + l2), lows, highs), np.clip(rr / (wr + l2), lows, highs)
                    gain = (2 * cr * vl - (cw + l2) * vl**2) + (2 * rr * vr - (wr + l2) * vr**2)
                    gain -= 2 * ra * parent - (wa + l2) * parent**2
                    if monotone is not None:
                        c = monotone[None, :, None]
                        valid &= ((c <= 0) | (vl <= vr)) & ((c >= 0) | (vl >= vr))
                else:
                    gain = cr * cr / cw + rr * rr / wr - ra * ra / wa
            gain = np.where(valid, gain, -np.inf).reshape(len(may), n_features * n)
            best = gain.max(1)
            # Earliest feature first, then the smallest threshold within it.
            at = np.argmax(gain >= (best - tol[its])[:, None], axis=1)
            good = np.flatnonzero(best > tol[its])
            chosen, at, its = may[good], at[good], its[good]
            split[chosen] = True
            feature[chosen], cut = np.divmod(at, n)
            after = np.argmax(own[good, feature[chosen]] & (np.arange(n) > cut[:, None]), axis=1)
            threshold[chosen] = (cells.x[its, feature[chosen], cut] + cells.x[its, feature[chosen], after]) / 2.0
            np.add.at(gains, (number[its], feature[chosen]), gain[good, at])
            if monotone is not None:
                middle[chosen] = (vl + vr).reshape(gain.shape)[good, at] / 2.0
        if depth == 0:
            leaf[~split & (r_all**2 <= tol[owner] * (w_all + l2))] = 0.0
            idle[owner[~split & (leaf == 0)]] = True

        # The last entry is for rows that are in no node.
        value += np.append(np.where(split, 0.0, leaf), 0.0)[node]
        right = rows[row_problem, row_place, np.append(feature, 0)[node]] > np.append(threshold, 0.0)[node]
        first_child = np.append(np.where(split, 2 * np.cumsum(split) - 2, -1), -1)[node]
        node = np.where(first_child >= 0, first_child + right, -1)
        owner, low, high = (np.repeat(of[split], 2) for of in (owner, low, high))
        if monotone is not None:
            sign, middle = monotone[feature[split]], middle[split]
            low[0::2] = np.where(sign < 0, middle, low[0::2])
            high[0::2] = np.where(sign > 0, middle, high[0::2])
            low[1::2] = np.where(sign > 0, middle, low[1::2])
            high[1::2] = np.where(sign < 0, middle, high[1::2])
    return value, idle
