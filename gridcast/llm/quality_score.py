"""A learned quality score from kernel ridge regression on document statistics.

Random Fourier features stand in for a Gaussian kernel over a few statistics of
each text, so that the regression has normal equations of a fixed size.  They
are summed over partitions, for each of a few folds; a fold's texts are then
scored by what the other folds say, and an isotonic curve turns those scores
into the share of good texts that such a score stands for.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm import words as w
from gridcast.llm.storage import saved

#: Byte classes whose shares describe a text; non-ASCII letters are one more.
CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-?", b"!", b"#*$%&|<>=_/\\@+~^`{}[]")
SYMBOLS, NON_ASCII = len(CLASSES) - 1, len(CLASSES)
N_STATISTICS = len(CLASSES) + 10

FEATURES = 256
FOLDS = 5
#: Candidate ridge penalties for each labelled text.
PENALTIES = (1e-6, 1e-5, 1e-4, 1e-3, 1e-2)
#: Steps of the raw score that the calibration curve tells apart.
STEPS = 1000

_CLASS = np.full(256, NON_ASCII + 1, np.uint8)
_CLASS[0x80:] = NON_ASCII
for _number, _members in enumerate(CLASSES):
    _CLASS[list(_members)] = _number


def statistics(column: pa.Array) -> np.ndarray:
    """A row of numbers for each text: shares of byte classes, and of words that
    carry symbols, have no letter, repeat, end a sentence or are new; sizes on a
    logarithmic scale.  A text without words has zeros."""
    found = [np.zeros((0, N_STATISTICS))]
    for _, _, data, offsets in w.blocks(column):
        rows = len(offsets) - 1
        words = w.find_words(data, offsets, w.NON_SPACE)
        kind, n = _CLASS[data], words.counts()
        row = np.repeat(np.arange(rows), np.diff(offsets))
        classes = np.bincount(row * (NON_ASCII + 2) + kind, minlength=rows * (NON_ASCII + 2)).reshape(rows, -1)[:, :-1]

        def with_bytes(marked: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(marked)])
            return total[words.ends] > total[words.starts]

        hashes = w.hash_ranges(data, words.starts, words.ends)
        owner = np.repeat(np.arange(rows), n)
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        new = np.zeros(len(hashes), bool)
        new[np.unique(w.mix(hashes + w.mix(owner.astype(np.uint64))), return_index=True)[1]] = True
        ending = np.isin(data[words.ends - 1], list(b".!?"))
        letters = (kind <= 2) | (kind == NON_ASCII)
        marks = (with_bytes(kind == SYMBOLS), ~with_bytes(letters), again, w.repeated(hashes, words.first, 5), ending, new)
        shares = [w.row_sums(mark, words.first) for mark in marks]
        lines = w.row_sums(data == 10, offsets) + 1
        size = classes.sum(1)
        columns = [
            *np.sqrt(classes / np.maximum(size, 1)[:, None]).T,
            *np.sqrt(np.array(shares) / np.maximum(n, 1)),
            np.log1p(n),
            np.log1p(size / np.maximum(n, 1)),
            np.log1p(n / lines),
        ]
        found.append(np.where(n[:, None] > 0, np.stack(columns, 1), 0.0))
    return np.concatenate(found)


def describe(docs: DataFrame) -> DataFrame:
    """Save each row's doc_id and ``statistics``: all that fitting and scoring need."""
    w.bound_batches(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(list(statistics(batch.column(1))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], ["doc_id", "stats"])

    return saved(docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(scan, "doc_id BIGINT, stats ARRAY<DOUBLE>"), "statistics")


class Model(NamedTuple):
    """Centre and scale of the statistics, the random features, their weights,
    and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    share: np.ndarray


def _features(column: pa.Array, model: Model) -> np.ndarray:
    """Random Fourier features of the statistics, and a constant."""
    stats = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, N_STATISTICS)
    waves = np.cos((stats - model.centre) / model.scale @ model.waves + model.phases) * np.sqrt(2 / FEATURES)
    return np.concatenate([waves, np.ones((len(stats), 1))], 1)


def _normal_equations(known: DataFrame, model: Model) -> np.ndarray:
    """For each fold the matrix of products of all features and the label.

    Tasks send one such matrix for each fold; they are added row by row."""
    size = FEATURES + 2

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, size, size))
        for batch in batches:
            both = np.concatenate([_features(batch.column(0), model), batch.column(1).to_numpy()[:, None]], 1)
            fold = batch.column(2).to_numpy()
            for k in range(FOLDS):
                total[k] += both[fold == k].T @ both[fold == k]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FOLDS * size)), pa.array(list(total.reshape(-1, size)))], ["row", "products"])

    def merge(table: pa.Table) -> pa.Table:
        products = table.column("products").combine_chunks().flatten().to_numpy().reshape(-1, size)
        return pa.table({"row": table.column("row")[:1], "products": pa.array([products.sum(0)])})

    schema = "row BIGINT, products ARRAY<DOUBLE>"
    sums = known.select("stats", "label", "fold").mapInArrow(add, schema)
    merged = sums.groupBy("row").applyInArrow(merge, schema).toArrow().sort_by("row")
    total = np.zeros((FOLDS * size, size))
    if len(merged):
        total[merged["row"].to_numpy()] = np.stack(merged["products"].to_numpy())
    return total.reshape(FOLDS, size, size)


def _solve(products: np.ndarray, penalty: float) -> np.ndarray:
    """Ridge weights; the last but one feature is the constant and goes free."""
    n = max(products[-2, -2], 1)
    ridge = np.full(len(products) - 1, penalty * n)
    ridge[-1] = 1e-9
    return np.linalg.solve(products[:-1, :-1] + np.diag(ridge), products[:-1, -1])


def _squared_error(products: np.ndarray, weights: np.ndarray) -> float:
    beta = np.append(weights, -1)
    return float(beta @ products @ beta)


def isotonic(count: np.ndarray, good: np.ndarray) -> np.ndarray:
    """The rising curve nearest to ``good / count``, by pooling neighbours that
    fall."""
    pools: list[list[float]] = []
    for n, k in zip(count.tolist(), good.tolist(), strict=True):
        pools.append([n, k, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.repeat([k / n for n, k, _ in pools], [int(steps) for _, _, steps in pools])


def fit(described: DataFrame, labels: DataFrame, seed: int = 0) -> Model:
    """Fit on all rows of ``described`` that ``labels`` (doc_id, quality) marks 0
    or 1.  Rows without a label are left out; repeated ones count once.  Without
    any label every score is one half."""
    rng = np.random.default_rng(seed)
    marks = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    fold = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), FOLDS).cast("long").alias("fold")
    known = saved(described.join(marks, "doc_id").select("doc_id", "stats", "label", fold).distinct(), "labelled-statistics")

    moments = known.agg(*[f(F.col("stats")[i]) for i in range(N_STATISTICS) for f in (F.avg, F.stddev_pop)]).first()
    moments = np.array([m or 0.0 for m in moments]).reshape(-1, 2)
    waves = rng.normal(0, 1 / np.sqrt(N_STATISTICS), (N_STATISTICS, FEATURES))
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    none = np.zeros(0)
    model = Model(moments[:, 0], np.maximum(moments[:, 1], 1e-3), waves, phases, none, none, none)

    folds = _normal_equations(known, model)
    total = folds.sum(0)
    if not total[-2, -2]:
        return model._replace(weights=np.zeros(FEATURES + 1), raw=np.zeros(1), share=np.full(1, 0.5))
    others = {p: np.stack([_solve(total - fold, p) for fold in folds]) for p in PENALTIES}
    penalty = min(PENALTIES, key=lambda p: sum(map(_squared_error, folds, others[p])))

    @F.arrow_udf("long")
    def unseen_step(stats: pa.Array, fold: pa.Array) -> pa.Array:
        scores = (_features(stats, model) * others[penalty][fold.to_numpy()]).sum(1)
        return pa.array(np.floor(scores.clip(-1, 2) * STEPS).astype(np.int64))

    steps = known.select(unseen_step("stats", "fold").alias("step"), "label").groupBy("step")
    curve = sorted(steps.agg(F.count("label"), F.sum("label")).collect())
    step, count, good = np.array(curve, np.float64).T
    return model._replace(weights=_solve(total, penalty), raw=(step + 0.5) / STEPS, share=isotonic(count, good))


def quality_score(stats: Column, model: Model) -> Column:
    """The share of good texts among those that look alike, from 0 to 1."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.interp(_features(column, model) @ model.weights, model.raw, model.share))

    return score(stats)
