"""Remove passages that repeat across documents, by sliding sentence spans.

Every run of consecutive sentences that is long enough is hashed, wherever it
starts.  Runs with equal hashes are the same passage; the first one, by doc_id
and place, stays, and the sentences that any other one covers are removed.

Longer sentences are divided at places that only the words around them decide,
so a passage is divided alike in every document, even if it starts and ends in
mid-sentence.  Any passage of ``RUN_WORDS + 2 * SENTENCE_WORDS - 1`` words or
more holds a whole run; fewer than ``2 * SENTENCE_WORDS`` words may stay at either end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm import words as w
from gridcast.llm.storage import saved

#: A run has at least two sentences and this many words.
RUN_WORDS = 25
#: Sentences are divided so that none has more words.
SENTENCE_WORDS = 8
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?")] = True


def _slide(best: np.ufunc, values: np.ndarray, k: int) -> np.ndarray:
    """``best`` (minimum or maximum) of each run of ``k`` consecutive values."""
    span = 1
    while span < k:
        step = min(span, k - span)
        values = best(values[:-step], values[step:])
        span += step
    return values


def divide(hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """``begins`` and the words with the lowest hash of any ``SENTENCE_WORDS``
    consecutive words that no sentence begins within."""
    k = SENTENCE_WORDS
    if len(hashes) < k:
        return begins
    so_far = np.cumsum(begins)
    lowest = np.where(so_far[k - 1 :] == so_far[: len(so_far) - k + 1], _slide(np.minimum, hashes, k), np.uint64(0))
    edge = np.zeros(k - 1, np.uint64)
    return begins | (_slide(np.maximum, np.concatenate([edge, lowest, edge]), k) == hashes)


def find_sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[w.Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words, their hashes, the first word of each sentence (with the total
    last), and the first sentence of each row (with the total last)."""
    words = w.find_words(data, offsets, w.NON_SPACE)
    n = len(words.starts)
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    ends = np.ones(n, bool)
    ends[:-1] = _ENDS[data[words.ends[:-1] - 1]] | (lines[words.starts[1:]] > lines[words.ends[:-1]])
    begins = np.ones(n, bool)
    begins[1:] = ends[:-1]
    begins[words.first[:-1][words.counts() > 0]] = True
    hashes = w.hash_ranges(data, words.starts, words.ends)
    first = np.concatenate([np.flatnonzero(divide(hashes, begins)), [n]])
    return words, hashes, first, np.searchsorted(first[:-1], words.first)


def hash_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first sentence (within the row), number of sentences and hash of
    each shortest run of sentences that is long enough."""
    data = w.LOWER[data]
    words, hashes, first, rows = find_sentences(data, offsets)
    n = len(first) - 1
    if not n:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    place = (np.arange(len(words.starts)) - np.repeat(first[:-1], np.diff(first))).astype(np.uint64)
    sentences = np.add.reduceat(w.mix(hashes + w.mix(place)), first[:-1])
    start = np.arange(n)
    stop = np.maximum(np.searchsorted(first, first[:-1] + RUN_WORDS), start + 2)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    whole = stop <= rows[1:][row]
    start, stop, row = start[whole], stop[whole], row[whole]
    runs = (stop - start).astype(np.uint64)
    for k in range(int((stop - start).max(initial=0))):
        more = start + k < stop
        runs[more] = w.mix(runs[more] * np.uint64(0x9E3779B97F4A7C15) + sentences[start[more] + k])
    return row, start - rows[row], stop - start, runs.view(np.int64)


def repeated_sentences(docs: DataFrame) -> DataFrame:
    """For each document with a repeated passage that isn't the first: doc_id,
    ``text_key`` and ``removed``, the numbers of its covered sentences in ascending
    order.  The key tells texts apart that share a doc_id."""
    w.bound_batches(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0)
            for first, _, data, offsets in w.blocks(batch.column(1)):
                row, start, n, runs = hash_spans(data, offsets)
                own = pa.array(row + first)
                sizes = [pa.array(numbers.astype(np.int32)) for numbers in (start, n)]
                columns = [doc_ids.take(own), batch.column(2).take(own), *sizes, pa.array(runs)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "start", "n", "run"])

    texts = docs.select(docs["doc_id"].cast("long"), docs["text"], F.hash(docs["text"]))
    spans = texts.mapInArrow(scan, "doc_id BIGINT, text_key INT, start INT, n INT, run BIGINT")
    # Hashing the texts again for the join takes less than storing all spans.
    firsts = spans.groupBy("run").agg(F.min(F.struct("doc_id", "text_key", "start")).alias("first"), F.count("*").alias("times"))
    firsts = saved(firsts.where("times > 1").select("run", "first"), "repeated-spans")
    again = spans.join(firsts, "run").where(~F.struct("doc_id", "text_key", "start").eqNullSafe(F.col("first")))
    covered = again.select("doc_id", "text_key", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("sentence"))
    return covered.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("sentence")).alias("removed"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages removed from ``text``, and ``n_removed``,
    the number of sentences that went (in place of a column of that name).

    Null and empty texts stay as they are.  Of equal passages the one in the
    smallest doc_id stays, null counting as the smallest; rows that repeat a
    doc_id and text are one document.  An empty table gives no rows.
    """
    removed = repeated_sentences(docs).toDF("_doc", "_key", "_removed")

    @F.arrow_udf("string")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        kept = []
        for text, gone in zip(texts.to_pylist(), lists.to_pylist(), strict=True):
            if not gone:
                kept.append(text)
                continue
            raw = text.encode()
            data = np.frombuffer(raw, np.uint8)
            words, _, first, _ = find_sentences(w.LOWER[data], np.array([0, len(data)]))
            starts = [*words.starts[first[:-1]].tolist(), len(raw)]
            gone = set(gone)
            parts = [raw[: starts[0]], *(raw[a:b] for i, (a, b) in enumerate(zip(starts, starts[1:])) if i not in gone)]
            kept.append(b"".join(parts).decode())
        return pa.array(kept, pa.string())

    same = docs["doc_id"].eqNullSafe(removed["_doc"]) & (F.hash(docs["text"]) == removed["_key"])
    joined = docs.join(removed, same, "left")
    text = F.when(removed["_removed"].isNull(), docs["text"]).otherwise(cut(docs["text"], removed["_removed"]))
    others = [docs[c] if c != "text" else text.alias("text") for c in docs.columns if c != "n_removed"]
    return joined.select(*others, F.coalesce(F.size(removed["_removed"]), F.lit(0)).cast("long").alias("n_removed"))
