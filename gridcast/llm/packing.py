"""Pack tokenized documents into training sequences by minimum bin slack.

Documents are cut only where they exceed a sequence.  Their remainders are
combined by a subset-sum search over the lengths still to be placed: a bitset
marks every total that can be reached, and walking back through it tells how
many pieces of each length make up the fullest sequence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from gridcast.llm.tokens import encoder, read_tokenizer
from gridcast.llm.words import bound_batches

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_TOKENS = 4_000_000
COLUMNS = "doc_id BIGINT, start BIGINT, length BIGINT, ids BINARY, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT"


class Piece(NamedTuple):
    """``length`` ids of document number ``doc`` from its id ``start``."""

    doc: int
    start: int
    length: int


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many of each length to take for the largest total within
    ``capacity``; ``counts`` says how many there are.  Longer ones go first."""
    reach, steps, goal, limit = 1, [], 1 << capacity, (2 << capacity) - 1
    for length in sorted(counts, reverse=True):
        if length > capacity:
            continue
        steps.append((length, reach))
        for _ in range(min(counts[length], capacity // length)):
            reach |= (reach << length) & limit
            if reach & goal:
                break
        if reach & goal:
            break
    total, taken = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


def pack(lengths: Iterable[int], capacity: int = SEQUENCE_TOKENS) -> Iterator[list[Piece]]:
    """Sequences of pieces that hold every id of the documents once.

    All are full but the last few: the ids left over at the end, fewer than
    ``capacity``, go to sequences whose sizes are powers of two.
    """
    left: dict[int, list[Piece]] = defaultdict(list)
    for doc, length in enumerate(lengths):
        whole = length - length % capacity
        for start in range(0, whole, capacity):
            yield [Piece(doc, start, capacity)]
        if length > whole:
            left[length - whole].append(Piece(doc, whole, length - whole))
    counts = {length: len(pieces) for length, pieces in left.items()}

    def take(length: int) -> Piece:
        counts[length] -= 1
        if not counts[length]:
            del counts[length]
        return left[length].pop()

    remaining = sum(length * n for length, n in counts.items())
    while remaining:
        size = capacity if remaining >= capacity else 1 << remaining.bit_length() - 1
        first = [take(longest)] if (longest := max(counts)) <= size else []
        room = size - sum(piece.length for piece in first)
        sequence = first + [take(length) for length, n in fullest(counts, room).items() for _ in range(n)]
        if slack := size - sum(piece.length for piece in sequence):
            # No set of whole pieces fits, so every one left is longer than the gap.
            piece = take(min(counts))
            sequence.append(piece._replace(length=slack))
            rest = Piece(piece.doc, piece.start + slack, piece.length - slack)
            left[rest.length].append(rest)
            counts[rest.length] = counts.get(rest.length, 0) + 1
        yield sequence
        remaining -= size


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and return the pieces of its training sequences:
    doc_id, start (its document's ids before it), length, ids (unsigned 32-bit
    little-endian), doc_tokens, sequence_id and offset within the sequence.

    Every document ends with id 1, so null and empty texts are one id long.
    Each task packs its own documents in groups of about ``GROUP_TOKENS`` ids,
    which bounds its memory; no rows are shuffled.  Rows that repeat a doc_id
    are documents of their own, and an empty table gives no rows.
    """
    bound_batches(docs.sparkSession)
    tokenizer_json = read_tokenizer(tokenizer)
    end = np.array([END_ID], "<u4").tobytes()

    def packed(ids: list[int | None], tokens: list[bytes], first: int) -> tuple[pa.RecordBatch, int]:
        rows = []
        for sequence in pack([len(t) // 4 for t in tokens]):
            offset = 0
            for doc, start, length in sequence:
                cut = tokens[doc][4 * start : 4 * (start + length)]
                rows.append((ids[doc], start, length, cut, len(tokens[doc]) // 4, first, offset))
                offset += length
            first += 1
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.RecordBatch.from_arrays(columns, names), first

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json).encode
        sequence = TaskContext.get().partitionId() << 40
        ids, tokens, size = [], [], 0
        for batch in batches:
            new = [t + end for t in encode(batch.column(1).to_pylist())]
            ids += batch.column(0).to_pylist()
            tokens += new
            size += sum(map(len, new)) // 4
            if size >= GROUP_TOKENS:
                rows, sequence = packed(ids, tokens, sequence)
                ids, tokens, size = [], [], 0
                yield rows
        if ids:
            yield packed(ids, tokens, sequence)[0]

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(pack_partition, COLUMNS)
