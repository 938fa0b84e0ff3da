"""Language identification with a linear-chain conditional random field.

Every word gets a label.  Its affixes, character n-grams and the word itself
vote for languages, learned transitions make neighbours agree, and
forward-backward gives each word's probabilities, so a text that switches
language is labelled piece by piece.  A text's language is the one most of its
words have.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm import words as w

#: Labelled texts of each language that the model is fitted on, at most.
TRAIN_TEXTS = 400
BUCKETS_LOG2 = 16
NGRAMS = (2, 3, 4)
#: Words of a chain; longer texts are several chains.
CHAIN_WORDS = 32
#: Training chains join runs of this many words from random texts.
RUN_WORDS = 8
CHAINS = 6000
EPOCHS = 4
RATE = 0.2
UNDETERMINED = "und"


class Model(NamedTuple):
    languages: list[str]
    features: np.ndarray
    transitions: np.ndarray


def marginals(votes: np.ndarray, transitions: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``votes`` is [chain, position, label]; ``real`` marks the positions that
    hold words, first in each chain.  Returns the probability of each label at
    each position, and the expected count of each transition.
    """
    here = np.exp(votes - votes.max(2, keepdims=True))
    move = np.exp(transitions)
    forward, backward = np.empty_like(here), np.ones_like(here)
    forward[:, 0] = here[:, 0] / here[:, 0].sum(1, keepdims=True)
    for t in range(1, here.shape[1]):
        step = (forward[:, t - 1] @ move) * here[:, t]
        forward[:, t] = step / step.sum(1, keepdims=True)
    for t in range(here.shape[1] - 2, -1, -1):
        step = (here[:, t + 1] * backward[:, t + 1]) @ move.T
        backward[:, t] = np.where(real[:, t + 1, None], step / step.sum(1, keepdims=True), 1)
    label = forward * backward
    label /= label.sum(2, keepdims=True)
    pairs = forward[:, :-1, :, None] * move * (here * backward)[:, 1:, None, :]
    pairs /= pairs.sum((2, 3), keepdims=True)
    return label, (pairs * real[:, 1:, None, None]).sum((0, 1))


def _add_features(features: np.ndarray, bags: w.Subwords) -> np.ndarray:
    """The votes of each bag of features, averaged over the bag's root size."""
    if len(bags.first) == 1:
        return np.zeros((0, features.shape[1]), np.float32)
    size = np.diff(bags.first)[:, None]
    return np.add.reduceat(features[bags.buckets], bags.first[:-1]) / np.sqrt(size).astype(np.float32)


def fit_chains(texts: pa.Array, labels: np.ndarray, languages: list[str], seed: int = 0) -> Model:
    """Train on chains that switch between runs of words of random texts, each
    word labelled as its text is."""
    rng = np.random.default_rng(seed)
    model = Model(languages, np.zeros((1 << BUCKETS_LOG2, len(languages)), np.float32), np.zeros((len(languages),) * 2))
    data, offsets = w.text_bytes(texts)
    data = w.LOWER[data]
    words = w.find_words(data, offsets, w.LETTERS_DIGITS)
    long = np.flatnonzero(words.counts() >= RUN_WORDS)
    if not len(long):
        return model
    runs = CHAIN_WORDS // RUN_WORDS
    text = long[rng.integers(0, len(long), (CHAINS, runs))]
    # Half of the joints stay in the same text, as most real neighbours do.
    for k in range(1, runs):
        text[:, k] = np.where(rng.random(CHAINS) < 0.5, text[:, k - 1], text[:, k])
    start = words.first[text] + (rng.random(text.shape) * (words.counts()[text] - RUN_WORDS + 1)).astype(np.int64)
    word = (start[:, :, None] + np.arange(RUN_WORDS)).reshape(CHAINS, CHAIN_WORDS)
    truth = np.repeat(labels[text], RUN_WORDS, axis=1)
    used_words, place = np.unique(word, return_inverse=True)
    bag = place.reshape(word.shape)
    all_bags = w.subwords(data, words.starts[used_words], words.ends[used_words], NGRAMS, BUCKETS_LOG2)
    squares, move_squares = np.full((1 << BUCKETS_LOG2, 1), 1e-6, np.float32), 1e-6
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(CHAINS), CHAINS // 64):
            bags = all_bags.take(bag[batch].ravel())
            votes = _add_features(model.features, bags).reshape(len(batch), CHAIN_WORDS, -1)
            real = np.ones(votes.shape[:2], bool)
            label, moves = marginals(votes, model.transitions, real)
            known = np.eye(len(languages))[truth[batch]]
            wrong = (label - known).reshape(len(bags.first) - 1, -1) / np.sqrt(np.diff(bags.first))[:, None]
            owner = np.repeat(np.arange(len(bags.first) - 1), np.diff(bags.first))
            used, where = np.unique(bags.buckets, return_inverse=True)
            down = np.stack([np.bincount(where, wrong[owner, k], len(used)) for k in range(len(languages))], 1)
            squares[used] += (down**2).mean(1, keepdims=True)
            model.features[used] -= RATE * down / np.sqrt(squares[used])
            moved = moves - np.einsum("cta,ctb->ab", known[:, :-1], known[:, 1:])
            move_squares += (moved**2).mean()
            model.transitions[:] -= RATE * moved / np.sqrt(move_squares)
    return model


def fit(labelled: DataFrame, seed: int = 0) -> Model:
    """Fit on ``labelled`` (doc_id, text, lang): up to ``TRAIN_TEXTS`` texts of
    each language, chosen by a hash of the doc_id.  Null languages and texts
    are left out, and so are texts of fewer than ``RUN_WORDS`` words, as chains are
    made of such runs.  Of texts that share a doc_id and language the smallest
    counts.  Without any text the model knows no language."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id"))
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang").distinct()
    chosen = rows.withColumn("_place", place).where(F.col("_place") <= TRAIN_TEXTS).select("doc_id", "lang")
    texts = labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen), ["doc_id", "lang"])
    table = texts.groupBy("doc_id", "lang").agg(F.min("text").alias("text")).select("lang", "text").toArrow()
    table = table.sort_by([("lang", "ascending"), ("text", "ascending")])
    names = table.column("lang").to_pylist()
    languages = sorted(set(names))
    texts = pa.concat_arrays(table.column("text").chunks or [pa.array([], pa.string())])
    return fit_chains(texts, np.array([languages.index(name) for name in names], np.int64), languages, seed)


def word_shares(column: pa.Array, model: Model) -> np.ndarray:
    """The expected share of each language among the words of each text."""
    shares = []
    for _, _, data, offsets in w.blocks(column):
        data = w.LOWER[data]
        words = w.find_words(data, offsets, w.LETTERS_DIGITS)
        n = words.counts()
        _, once, place = np.unique(w.hash_ranges(data, words.starts, words.ends), return_index=True, return_inverse=True)
        bags = w.subwords(data, words.starts[once], words.ends[once], NGRAMS, BUCKETS_LOG2)
        votes = _add_features(model.features, bags)
        chains = -(-n // CHAIN_WORDS)
        chain_row = np.repeat(np.arange(len(n)), chains)
        chain = np.arange(len(chain_row)) - np.repeat(np.cumsum(chains) - chains, chains)
        position = chain[:, None] * CHAIN_WORDS + np.arange(CHAIN_WORDS)
        real = position < n[chain_row][:, None]
        total = np.zeros((len(n), len(model.languages)))
        if len(once):
            word = np.where(real, words.first[:-1][chain_row][:, None] + position, 0)
            label, _ = marginals(votes[place[word]], model.transitions, real)
            np.add.at(total, chain_row, (label * real[:, :, None]).sum(1))
        shares.append(total / np.maximum(n, 1)[:, None])
    return np.concatenate(shares) if shares else np.zeros((0, len(model.languages)))


def language(text: Column, model: Model) -> Column:
    """A struct of ``lang_pred`` and ``score``, the expected share of its words
    in that language.  A null text or one without a letter is ``und``, score 0."""

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        known = [bool(model.languages) and text is not None and any(map(str.isalpha, text)) for text in texts]
        shares = word_shares(column, model) if model.languages else np.zeros((len(texts), 1))
        best = shares.argmax(1)
        names = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known, strict=True)]
        scores = np.where(known, shares.max(1), 0.0).clip(0, 1)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return predict(text)
