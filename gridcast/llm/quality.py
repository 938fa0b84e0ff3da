"""Quality rules from the divergence of a text's statistics.

A text is described by two histograms: the classes of its characters and its
share of common words.  Each is compared by Jensen-Shannon distance with the
same histogram of every reference language, taken from the corpus itself; a
text far from all of them isn't ordinary prose in any.  Every language of the
corpus is a reference for characters; common words are compared where they are
known for the text's language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm import words as w
from gridcast.llm.storage import saved

#: Frequent function words of each reference language.
COMMON_WORDS = {
    "de": "der die und das in den von zu mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that it for was on with as be at by this are from or an",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas plus au avec",
}
#: Character classes by byte; a non-ASCII letter counts by its first byte.
CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\v\f\r", b".,;:'\"()-?", b"!#*$%&|<>=_/\\@+~^`{}[]")
NON_ASCII, UNCOUNTED = len(CLASSES), len(CLASSES) + 1

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 0.2
#: Texts with fewer words have histograms too coarse to compare.
MIN_WORDS_FOR_CLASSES = 30
MIN_WORDS_FOR_COMMON = 60
MAX_CLASS_DISTANCE = 0.25
#: For the shortest texts compared, in parts of the distance of a text without
#: any common word.
MAX_WORD_DISTANCE = 0.95
#: Reference languages, those with the most text first.
MAX_LANGUAGES = 200

VERDICT = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, "
    "base_failed BOOLEAN, class_distance DOUBLE, word_distance DOUBLE, kept BOOLEAN"
)


def _class_table() -> np.ndarray:
    table = np.full(256, UNCOUNTED, np.uint8)
    for i, members in enumerate(CLASSES):
        table[list(members)] = i
    table[0xC0:] = NON_ASCII
    return table


_CLASS = _class_table()
_VOCABULARY = sorted({word for line in COMMON_WORDS.values() for word in line.split()})
_COMMON = np.sort(np.array([w.hash_word(word) for word in _VOCABULARY], np.uint64))


def repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per row, the words that lie in a window of ``WINDOW`` words found twice
    or more in the row; the first occurrence counts too."""
    return w.row_sums(w.repeated(hashes, first, WINDOW), first)


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(column: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Counts of each text, and its histograms of classes and common words."""
    counts, classes, common = [], [], []
    for _, _, data, offsets in w.blocks(column):
        words = w.find_words(data, offsets, w.NON_SPACE)
        hashes = w.hash_ranges(w.LOWER[data], words.starts, words.ends)
        n, rows = words.counts(), np.arange(len(offsets) - 1)
        kind = _CLASS[data].astype(np.int64) + np.repeat(rows * (UNCOUNTED + 1), np.diff(offsets))
        classes.append(np.bincount(kind, minlength=len(rows) * (UNCOUNTED + 1)).reshape(len(rows), -1)[:, :UNCOUNTED])
        place = np.searchsorted(_COMMON, hashes).clip(max=len(_COMMON) - 1)
        place = np.where(_COMMON[place] == hashes, place, len(_COMMON)) + np.repeat(rows * (len(_COMMON) + 1), n)
        common.append(np.bincount(place, minlength=len(rows) * (len(_COMMON) + 1)).reshape(len(rows), -1))
        exact = w.hash_ranges(data, words.starts, words.ends)
        symbols = np.zeros(256, bool)
        symbols[list(SYMBOLS)] = True
        raw = data.tobytes()
        counts.append(
            {
                "n_words": n,
                "word_chars": w.row_sums(w.NON_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
                "n_symbols": w.row_sums(symbols[data], offsets),
                "n_dup_lines": np.array([repeated_lines(raw[a:b]) for a, b in zip(offsets, offsets[1:])], np.int64),
                "n_repeat_words": repeated_words(exact, words.first),
            }
        )
    if not counts:
        return {}, np.zeros((0, UNCOUNTED)), np.zeros((0, len(_COMMON) + 1))
    return {k: np.concatenate([c[k] for c in counts]) for k in counts[0]}, np.concatenate(classes), np.concatenate(common)


def fails_base(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or too many of them in repeated passages."""
    return (counts["n_words"] < MIN_WORDS) | (counts["n_repeat_words"] > MAX_REPEATED * counts["n_words"])


def distance(histograms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row to its nearest reference."""
    p = histograms / np.maximum(histograms.sum(1, keepdims=True), 1)
    nearest = np.ones(len(p))
    for q in references / references.sum(1, keepdims=True):
        middle = (p + q) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
        nearest = np.minimum(nearest, np.sqrt(np.clip(parts.sum(1) / 2, 0, 1)))
    return nearest


def word_limit(n_words: np.ndarray) -> np.ndarray:
    """The largest common-word distance of prose, in parts of the distance of a
    text without any common word.

    A long text must be nearer to a reference than to having no common words:
    one half.  What shorter ones may have beyond that is for the noise of the
    histogram, which shrinks with the square root of the number of words.
    """
    return 0.5 + (MAX_WORD_DISTANCE - 0.5) * np.sqrt(MIN_WORDS_FOR_COMMON / np.maximum(n_words, MIN_WORDS_FOR_COMMON))


def learn_references(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sum the histograms of all texts that pass the base rules, by language.

    Up to ``MAX_LANGUAGES`` languages are references for character classes, and
    those of ``COMMON_WORDS`` for words, so the result is bounded whatever the
    corpus holds.
    """
    w.bound_batches(docs.sparkSession)

    def histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            counts, classes, common = measure(batch.column(1))
            if not counts:
                continue
            good = ~fails_base(counts)
            both = np.concatenate([classes, common], 1)[good]
            langs = np.array(batch.column(0).to_pylist(), dtype=object)[good]
            for lang in {lang for lang in langs if lang is not None}:
                sums[lang] = sums.get(lang, 0) + both[langs == lang].sum(0)
        rows = [(lang, i, int(n)) for lang, total in sums.items() for i, n in enumerate(total) if n]
        yield pa.RecordBatch.from_pylist(
            [{"lang": a, "bin": b, "n": c} for a, b, c in rows],
            pa.schema([("lang", pa.string()), ("bin", pa.int64()), ("n", pa.int64())]),
        )

    sums = docs.select(docs["lang"], docs["text"]).mapInArrow(histograms, "lang STRING, bin BIGINT, n BIGINT")
    sums = saved(sums.groupBy("lang", "bin").agg(F.sum("n").alias("n")), "language-histograms")
    largest = sums.groupBy("lang").agg(F.sum("n").alias("total")).orderBy(F.desc("total"), "lang").limit(MAX_LANGUAGES)
    found = sums.join(largest, "lang", "left_semi").collect()
    langs = sorted({row["lang"] for row in found})
    table = np.zeros((len(langs), UNCOUNTED + len(_COMMON) + 1))
    for row in found:
        table[langs.index(row["lang"]), row["bin"]] = row["n"]
    known = [i for i, lang in enumerate(langs) if lang in COMMON_WORDS]
    return table[:, :UNCOUNTED], table[known, UNCOUNTED:]


def quality(text: Column, lang: Column, references: tuple[np.ndarray, np.ndarray]) -> Column:
    """A struct of the counts, distances and verdict of each text.

    ``base_failed``: under 10 words, or over a fifth of them in repeated
    windows.  Null counts as empty, which fails.  ``kept`` also needs both
    distances within their limits where the text is long enough to compare;
    without any reference nothing is compared, and a text whose ``lang`` has no
    known common words isn't compared by words.
    """
    class_references, word_references = references
    no_common_words = distance(np.eye(len(_COMMON) + 1)[-1:], word_references)[0]

    @F.arrow_udf(f"struct<{VERDICT.replace(' BIGINT', ':bigint').replace(' BOOLEAN', ':boolean').replace(' DOUBLE', ':double')}>")
    def verdict(column: pa.Array, has_common_words: pa.Array) -> pa.Array:
        counts, classes, common = measure(column)
        if not counts:
            return pa.array([], pa.struct([(part.split()[0], pa.null()) for part in VERDICT.split(", ")]))
        failed = fails_base(counts)
        n = counts["n_words"]
        by_words = has_common_words.to_numpy(zero_copy_only=False)
        far = [
            np.where(compared & bool(len(r)), distance(h, r), 0.0)
            for compared, h, r in (
                (n >= MIN_WORDS_FOR_CLASSES, classes, class_references),
                ((n >= MIN_WORDS_FOR_COMMON) & by_words, common, word_references),
            )
        ]
        kept = ~failed & (far[0] <= MAX_CLASS_DISTANCE) & (far[1] <= word_limit(n) * no_common_words)
        values = [*counts.values(), failed, *far, kept]
        return pa.StructArray.from_arrays([pa.array(v) for v in values], [part.split()[0] for part in VERDICT.split(", ")])

    return verdict(text, F.coalesce(lang.isin(*COMMON_WORDS), F.lit(True)))


def judge(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: doc_id and the fields of ``quality``."""
    return docs.select("doc_id", quality(docs["text"], docs["lang"], learn_references(docs)).alias("_q")).select("doc_id", "_q.*")


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    return docs.where(quality(docs["text"], docs["lang"], learn_references(docs))["kept"])
