"""Toxicity from averaged subword embeddings and a linear softmax.

A word is the bag of its character n-grams; their vectors are averaged and fed
to a softmax, and vectors and softmax are trained together.  A misspelt or
inflected insult shares most n-grams with the words seen in training.  A few
toxic words are lost in the average of a long text, so the model scores word
by word, and a text is as toxic as its most toxic words.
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

#: Labelled texts of each class that the model is fitted on, at most.
TRAIN_TEXTS = 4000
BUCKETS_LOG2 = 17
DIMENSIONS = 8
NGRAMS = (3, 4, 5, 6)
EPOCHS = 12
RATE = 0.5
TOP_WORDS = 3


def find_words(data: np.ndarray, offsets: np.ndarray) -> w.Words:
    return w.find_words(data, offsets, w.LETTERS_DIGITS)


def fit_words(grams: w.Subwords, toxic: np.ndarray, clean: np.ndarray, seed: int = 0) -> np.ndarray:
    """Train on distinct words, weighted by how many toxic and clean texts have
    each, and return the log odds that every n-gram bucket adds."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BUCKETS_LOG2, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    squares, softmax_squares = np.full(len(vectors), 1e-6, np.float32), 1e-6
    weight = np.sqrt(clean + toxic)
    target = np.stack([clean, toxic], 1) / np.maximum(clean + toxic, 1)[:, None]
    words = len(grams.first) - 1
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(words), max(1, words // 2048)):
            bucket, first = grams.take(batch)
            n = np.diff(first)
            owner = np.repeat(np.arange(len(batch)), n)
            mean = np.add.reduceat(vectors[bucket], first[:-1]) / n[:, None]
            scores = mean @ softmax
            odds = np.exp(scores - scores.max(1, keepdims=True))
            wrong = (odds / odds.sum(1, keepdims=True) - target[batch]) * weight[batch, None] / len(batch)
            step = (wrong @ softmax.T / n[:, None])[owner]
            down = mean.T @ wrong
            softmax_squares += (down**2).mean()
            softmax -= (RATE * down / np.sqrt(softmax_squares)).astype(np.float32)
            used, place = np.unique(bucket, return_inverse=True)
            gradient = np.stack([np.bincount(place, step[:, k], len(used)) for k in range(DIMENSIONS)], 1)
            squares[used] += (gradient**2).mean(1)
            vectors[used] -= (RATE * gradient / np.sqrt(squares[used])[:, None]).astype(np.float32)
    return (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)


class Model(NamedTuple):
    """Log odds by n-gram bucket, and the scale from words to texts."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float


def evidence(column: pa.Array, grams: np.ndarray) -> np.ndarray:
    """The log odds of each text's most toxic words, highest first; a text with
    fewer words repeats the lowest value of any."""
    found = []
    for _, _, data, offsets in w.blocks(column):
        data = w.LOWER[data]
        words = find_words(data, offsets)
        hashes = w.hash_ranges(data, words.starts, words.ends)
        _, once, place = np.unique(hashes, return_index=True, return_inverse=True)
        bags = w.subwords(data, words.starts[once], words.ends[once], NGRAMS, BUCKETS_LOG2)
        odds = np.zeros(0)
        if len(once):
            odds = (np.add.reduceat(grams[bags.buckets], bags.first[:-1]) / np.diff(bags.first))[place]
        rows = np.repeat(np.arange(len(offsets) - 1), words.counts())
        order = np.lexsort((-odds, rows))
        top = np.full((len(offsets) - 1, TOP_WORDS), -10.0)
        for k in range(TOP_WORDS):
            has = words.counts() > k
            top[has, k] = odds[order][words.first[:-1][has] + k]
        found.append(np.clip(top, -10, 10))
    return np.concatenate(found) if found else np.zeros((0, TOP_WORDS))


def fit(docs: DataFrame, labels: DataFrame, seed: int = 0) -> Model:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id,
    toxic) marks: up to ``TRAIN_TEXTS`` of each class, chosen by a hash of the
    doc_id before any text is read.  Rows without a label are left out; with no
    labelled text of one class every score is near that share.  Of texts that
    share a doc_id the smallest counts."""
    w.bound_batches(docs.sparkSession)
    order = F.xxhash64(F.lit(seed), "doc_id")
    known = labels.select("doc_id", "toxic").join(docs.select("doc_id"), "doc_id", "left_semi").distinct()
    first, second = (known.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(TRAIN_TEXTS) for label in (0, 1))
    marks = first.union(second).orderBy("toxic", order, "doc_id").toArrow()
    # Four fifths teach words, the others how words make a text toxic.
    marks = docs.sparkSession.createDataFrame(marks.append_column("teach", pa.array(np.arange(len(marks)) % 5 > 0)))
    chosen = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id").groupBy("doc_id", "toxic", "teach").agg(F.min("text").alias("text"))
    texts = saved(chosen.select(F.col("toxic").cast("long").alias("toxic"), "text", "teach"), "labelled-texts")
    counts = texts.where("teach").select("toxic", "text").mapInArrow(_count_words, "word STRING, toxic BIGINT, clean BIGINT")
    seen = counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow().sort_by("word")
    grams = np.zeros(1 << BUCKETS_LOG2, np.float32)
    if len(seen):
        data, offsets = w.text_bytes(seen.column("word").combine_chunks())
        grams = fit_words(_bags(data, offsets[:-1], offsets[1:]), seen["toxic"].to_numpy(), seen["clean"].to_numpy(), seed=seed)

    def find_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(0), *map(pa.array, evidence(batch.column(1), grams).T)]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", *tops])

    tops = [f"top{k}" for k in range(TOP_WORDS)]
    rest = texts.where("NOT teach").select("toxic", "text")
    found = rest.mapInArrow(find_evidence, ", ".join(["toxic BIGINT", *(f"{top} DOUBLE" for top in tops)])).toArrow()
    return _fit_texts(grams, np.stack([found[top].to_numpy() for top in tops], 1), found["toxic"].to_numpy())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of (toxic, text) rows, and how many toxic and clean
    texts have each; a word can come once for each block of texts."""
    for batch in batches:
        truth = batch.column(0).to_numpy()
        for begin, _, data, offsets in w.blocks(batch.column(1)):
            data = w.LOWER[data]
            words = find_words(data, offsets)
            rows = np.repeat(np.arange(begin, begin + len(offsets) - 1), words.counts())
            hashes = w.hash_ranges(data, words.starts, words.ends)
            _, once, place = np.unique(hashes, return_index=True, return_inverse=True)
            pairs = np.unique(np.stack([place, rows], 1), axis=0)
            seen = [np.bincount(pairs[truth[pairs[:, 1]] == label, 0], minlength=len(once)) for label in (1, 0)]
            raw = data.tobytes()
            found = pa.array([raw[a:b].decode() for a, b in zip(words.starts[once], words.ends[once])], pa.string())
            yield pa.RecordBatch.from_arrays([found, *map(pa.array, seen)], ["word", "toxic", "clean"])


def _bags(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> w.Subwords:
    """The words' n-grams, hashed in slices to bound the memory it takes."""
    cuts = range(0, len(starts), 20_000)
    parts = [w.subwords(data, starts[i : i + 20_000], ends[i : i + 20_000], NGRAMS, BUCKETS_LOG2) for i in cuts]
    sizes = np.concatenate([np.diff(part.first) for part in parts])
    buckets = np.concatenate([part.buckets.astype(np.int32) for part in parts])
    return w.Subwords(buckets, np.concatenate([[0], np.cumsum(sizes)]))


def _fit_texts(grams: np.ndarray, top: np.ndarray, labels: np.ndarray) -> Model:
    """Logistic regression of the label on the top words' log odds, by Newton
    steps; a more toxic word never lowers the score."""
    inputs = np.concatenate([top, np.ones((len(top), 1))], 1)
    beta = np.zeros(TOP_WORDS + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-inputs @ beta))
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(len(beta))
        beta += np.linalg.solve(curve, inputs.T @ (labels - p) - 1e-2 * beta)
        beta[:-1] = np.maximum(beta[:-1], 0)
    return Model(grams, beta[:-1], float(beta[-1]))


def toxicity(text: Column, model: Model) -> Column:
    """A score from 0 to 1 for each text; null and empty texts get the score of
    a text without toxic words."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-(evidence(column, model.grams) @ model.weights + model.bias))))

    return score(text)
