"""Token ids in files compressed by Re-Pair grammars.

Documents are stored in ascending doc_id order, in shards.  Within a shard the
most frequent pairs of symbols are replaced by new symbols, again and again.
The shard keeps the rules and how many ids each symbol stands for, so any range
of ids can be decoded without the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.tokens import encoder, read_tokenizer
from gridcast.llm.words import bound_batches

END_ID = 0
SHARD_TOKENS = 1_000_000
ROUNDS = 10
RULES_PER_ROUND = 1024
#: A rule costs three numbers, so rarer pairs save nothing.
MIN_PAIR_COUNT = 4
_PAIR_BUCKETS_LOG2 = 20

SCHEMA = (
    "shard BIGINT, doc_ids ARRAY<BIGINT>, n_tokens ARRAY<BIGINT>, first_rule BIGINT, "
    "rules BINARY, expansion BINARY, symbols BINARY"
)


class Grammar(NamedTuple):
    """``symbols`` from ``first_rule`` on stand for the pair in ``rules``;
    ``expansion`` says how many ids each rule stands for."""

    first_rule: int
    rules: np.ndarray
    expansion: np.ndarray
    symbols: np.ndarray


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs, up to ``RULES_PER_ROUND`` kinds at a time."""
    symbols = ids.astype(np.uint64)
    first_rule = int(ids.max(initial=0)) + 1
    rules: list[np.ndarray] = []
    n_rules = 0
    shift = np.uint64(64 - _PAIR_BUCKETS_LOG2)
    for _ in range(ROUNDS):
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        bucket = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.int64)
        counts = np.bincount(bucket, minlength=1 << _PAIR_BUCKETS_LOG2)
        frequent = counts[counts >= MIN_PAIR_COUNT]
        least = int(np.partition(frequent, -RULES_PER_ROUND)[-RULES_PER_ROUND]) if len(frequent) > RULES_PER_ROUND else MIN_PAIR_COUNT
        at = np.flatnonzero(counts[bucket] >= least)
        kinds, place, often = np.unique(pairs[at], return_inverse=True, return_counts=True)
        chosen = np.flatnonzero(often >= least)
        if not len(chosen):
            break
        number = np.full(len(kinds), -1)
        number[chosen] = np.arange(len(chosen))
        at, rule = at[number[place] >= 0], number[place][number[place] >= 0]
        # Of pairs that overlap in a row, every other one is replaced.
        begins = np.diff(at, prepend=-2) > 1
        since = np.arange(len(at)) - np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
        at, rule = at[since % 2 == 0], rule[since % 2 == 0]
        symbols[at] = (first_rule + n_rules + rule).astype(np.uint64)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        rules.append(np.stack([kinds[chosen] >> np.uint64(32), kinds[chosen] & np.uint64(0xFFFFFFFF)], 1))
        n_rules += len(chosen)
    table = np.concatenate(rules).astype(np.uint32) if rules else np.zeros((0, 2), np.uint32)
    expansion = np.ones(first_rule + len(table), np.uint32)
    for i, (left, right) in enumerate(table.tolist()):
        expansion[first_rule + i] = expansion[left] + expansion[right]
    return Grammar(first_rule, table, expansion[first_rule:], symbols.astype(np.uint32))


class Decoder:
    """Decodes any range of a shard's ids."""

    def __init__(self, grammar: Grammar):
        self.grammar = grammar
        first = grammar.first_rule
        sizes = np.concatenate([np.ones(first, np.int64), grammar.expansion.astype(np.int64)])
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.ids = np.empty(int(sizes.sum()), np.uint32)
        self.ids[:first] = np.arange(first)
        for i, (left, right) in enumerate(grammar.rules.tolist()):
            at = self.starts[first + i]
            for part in (left, right):
                self.ids[at : at + sizes[part]] = self.ids[self.starts[part] : self.starts[part] + sizes[part]]
                at += sizes[part]
        self.ends = np.cumsum(sizes[grammar.symbols])

    def decode(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        first = int(np.searchsorted(self.ends, start, "right"))
        symbols = self.grammar.symbols[first : int(np.searchsorted(self.ends, stop, "left")) + 1]
        n = self.sizes[symbols]
        total = np.cumsum(n)
        ids = self.ids[np.repeat(self.starts[symbols] - (total - n), n) + np.arange(total[-1])]
        skipped = start - (int(self.ends[first]) - int(n[0]))
        return ids[skipped : skipped + stop - start]


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Tokenize ``docs`` and write their ids to ``path``, in ascending doc_id
    order with null first; id 0 ends each document, so null and empty texts are
    one id long.  Rows that repeat a doc_id are stored one after the other."""
    bound_batches(docs.sparkSession)
    tokenizer_json = read_tokenizer(tokenizer)
    end = np.array([END_ID], "<u4").tobytes()
    kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
    names = [column.split()[0] for column in SCHEMA.split(", ")]

    def shard(number: int, doc_ids: list[int | None], tokens: list[bytes]) -> pa.RecordBatch:
        grammar = compress(np.frombuffer(b"".join(tokens), "<u4"))
        arrays = [array.tobytes() for array in grammar[1:]]
        values = [number, doc_ids, [len(t) // 4 for t in tokens], grammar.first_rule, *arrays]
        return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, kinds, strict=True)], names)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json).encode
        number = TaskContext.get().partitionId() << 32
        doc_ids, tokens, size = [], [], 0
        for batch in batches:
            new = [t + end for t in encode(batch.column(1).to_pylist())]
            for doc_id, ids in zip(batch.column(0).to_pylist(), new, strict=True):
                doc_ids.append(doc_id)
                tokens.append(ids)
                size += len(ids) // 4
                if size >= SHARD_TOKENS:
                    yield shard(number, doc_ids, tokens)
                    doc_ids, tokens, size, number = [], [], 0, number + 1
        if doc_ids:
            yield shard(number, doc_ids, tokens)

    ordered = docs.select(docs["doc_id"].cast("long"), docs["text"]).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode the documents at ``path``: doc_id, start (ids of all documents
    before it), n_tokens and ids (unsigned 32-bit little-endian)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules, expansion, symbols = (np.frombuffer(row[k], np.uint32) for k in ("rules", "expansion", "symbols"))
                decoder = Decoder(Grammar(row["first_rule"], rules.reshape(-1, 2), expansion, symbols))
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                ids = [decoder.decode(a, b).tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"]), pa.array(row["n_tokens"], pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    bound_batches(spark)
    shards = spark.read.schema(SCHEMA).parquet(path)
    # One row for each million ids, so a single window over them stays small.
    sizes = shards.select(F.col("shard").alias("_shard"), F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_shard")) - F.col("_size")
    placed = shards.join(F.broadcast(sizes.select("_shard", before.alias("before"))), F.col("shard") == F.col("_shard")).drop("_shard")
    return placed.mapInArrow(read, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY")
