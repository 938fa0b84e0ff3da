"""Exact Jaccard join of documents by their word shingles, with groups.

Two texts link when their sets of five-word shingles have a Jaccard similarity
of at least 0.8.  Such sets, dealt into small parts by hash, have one of their
rarest parts in common, which sorts documents into candidate clusters.  Within a cluster a token-group matrix
decides: similar documents form groups, each group keeps the union of its
shingles, the overlap of a document with that union bounds its similarity to
every member, and only groups whose bound reaches the threshold are opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm import words as w
from gridcast.llm.components import connected_components
from gridcast.llm.storage import saved

SHINGLE_WORDS = 5
#: Similarity in hundredths, compared in whole numbers.
PERCENT = 80
#: Shingles are counted in a table of this size.  The counts only choose which
#: parts are compared first, so what shares a counter costs time, not links.
COUNTERS_LOG2 = 22
MOST_COUNTED = 65_535
#: The table travels in so many slices.
SLICES = 64
GROUP_DOCUMENTS = 64
#: Shingles that one task compares at a time.
CELL_SHINGLES = 2_000_000
BROADCAST_ROWS = 1_000_000


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order.  A text with
    fewer than five words has one, of all its words; one without words, none."""
    for _, _, data, offsets in w.blocks(column):
        data = w.LOWER[data]
        found = w.find_words(data, offsets, w.NON_SPACE)
        hashes = w.hash_ranges(data, found.starts, found.ends)
        runs = w.hash_runs(hashes, SHINGLE_WORDS)
        for first, end in zip(found.first, found.first[1:]):
            if end - first >= SHINGLE_WORDS:
                yield np.unique(runs[first : end - SHINGLE_WORDS + 1])
            else:
                yield w.hash_runs(hashes[first:end], end - first) if end > first else hashes[:0]


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key that equal sets share."""
    total = np.add.reduce(w.mix(shingles)) + np.uint64(len(shingles))
    return int(w.mix(np.array([total], np.uint64)).view(np.int64)[0])


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS_LOG2)).astype(np.int64)


def summarize(docs: DataFrame) -> DataFrame:
    """Save each row's doc_id, n_shingles and set_key."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(shingles), set_key(shingles)) for shingles in shingle_sets(batch.column(1))]
            sizes, keys = zip(*sets, strict=True) if sets else ((), ())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key"])

    columns = "doc_id BIGINT, n_shingles BIGINT, set_key BIGINT"
    return saved(docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(scan, columns), "shingle-sets")


def _add_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up one slice's counts of all tasks, a batch at a time."""
    total, number = 0, None
    for batch in batches:
        number = batch.column(0)[:1]
        for counts in batch.column(1):
            total = np.minimum(total + np.frombuffer(counts.as_buffer(), np.uint16).astype(np.int64), MOST_COUNTED)
    yield pa.RecordBatch.from_arrays([number, pa.array([total.astype(np.uint16).tobytes()], pa.binary())], ["slice", "counts"])


def count_shingles(docs: DataFrame) -> np.ndarray:
    """How many shingles of all rows fall on each counter, ``MOST_COUNTED`` at most."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTERS_LOG2, np.uint32)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0)):
                np.add.at(counts, _counter(shingles), np.uint32(1))
        for number, part in enumerate(np.split(counts, SLICES)):
            data = np.minimum(part, MOST_COUNTED).astype(np.uint16).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([data], pa.binary())], ["slice", "counts"])

    schema = "slice BIGINT, counts BINARY"
    slices = docs.select("text").mapInArrow(scan, schema).groupBy("slice").applyInArrow(_add_slices, schema).toArrow()
    if not len(slices):
        return np.zeros(1 << COUNTERS_LOG2, np.uint16)
    return np.frombuffer(b"".join(slices.sort_by("slice")["counts"].to_pylist()), np.uint16)


def _weights(counts: np.ndarray) -> np.ndarray:
    """How much a shingle on each counter tells texts apart, from 1 for the most
    frequent: the logarithm of its rarity."""
    return (1 + 8 * np.log2((int(counts.max()) + 1) / (counts + 1.0))).astype(np.int64)


def set_parts(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Keys of some parts of a set, of which a set that links has one in common.

    Sets x and y that link differ in at most (|x| + |y|) / 9 shingles.  Dealt by
    their hashes into more parts than that, they differ in no more parts than
    shingles, and agree in one of the parts that come first in any order that
    both keep, if one more is taken than may differ.  Those with the rarest
    contents come first.  Chance or a common passage seldom makes a part of
    several shingles equal.

    The number of parts must be the same for both, so it depends on the larger
    set's size, rounded down to a power of two.  A set just below the next power
    is dealt for that one too.
    """
    size = len(shingles)
    largest = 100 * size // PERCENT
    level = size.bit_length() - 1
    keys = []
    for level, other in ((level, min(largest, (2 << level) - 1)), (level + 1, largest)):
        if other < 1 << level:
            continue
        n_parts = np.uint64(5 * (1 << level) // 8 + 2)
        # The shingles ascend, so each part is a stretch of them.
        part = ((shingles >> np.uint64(32)) * n_parts >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        rarity = np.zeros(int(n_parts), np.int64)
        content = np.zeros(int(n_parts), np.uint64)
        rarity[part[starts]] = np.add.reduceat(weights[_counter(shingles)], starts)
        content[part[starts]] = np.add.reduceat(w.mix(shingles), starts)
        content = w.mix(content + w.mix(np.arange(int(n_parts), dtype=np.uint64) + (n_parts << np.uint64(32))))
        n = (size + other) * (100 - PERCENT) // (100 + PERCENT) + 1
        keys.append(content[np.lexsort((content, -rarity))[:n]])
    return np.concatenate(keys)


def rare_parts(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """The ``set_parts`` of each distinct set: part, set_key."""
    weights = _weights(counts).astype(np.uint8)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = []
            for shingles in shingle_sets(batch.column(0)):
                if len(shingles) and (key := set_key(shingles)) not in seen:
                    seen.add(key)
                    parts = set_parts(shingles, weights)
                    found.append((parts.view(np.int64), np.full(len(parts), key)))
            if found:
                columns = [pa.array(np.concatenate(column)) for column in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "set_key"])

    return docs.select("text").mapInArrow(scan, "part BIGINT, set_key BIGINT")


def candidate_clusters(parts: DataFrame) -> DataFrame:
    """Cluster the sets that may link, as they have a part in common: rows
    (node, root) as of ``connected_components``."""
    same = Window.partitionBy("part").orderBy("set_key")
    ties = parts.select(F.col("set_key").alias("a"), F.first("set_key").over(same).alias("b")).where("a <> b")
    return connected_components(ties.distinct())


def linked_pairs(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Pairs of positions in ``sets`` that link, by a token-group matrix."""
    order = sorted(range(len(sets)), key=lambda i: int(sets[i][0]))
    sizes = np.array([len(sets[i]) for i in order])
    ends = np.cumsum(sizes)
    shingles = np.concatenate([sets[i] for i in order])
    for first in range(0, len(order), GROUP_DOCUMENTS):
        members = np.arange(first, min(first + GROUP_DOCUMENTS, len(order)))
        start = ends[first] - sizes[first]
        own = shingles[start : ends[members[-1]]]
        union = np.unique(own)
        # Earlier documents have met this group as members of their own.
        rest = shingles[start:]
        place = np.searchsorted(union, rest).clip(max=len(union) - 1)
        hit = union[place] == rest
        bounds = np.concatenate([[0], ends[first:] - start])
        overlap = w.row_sums(hit, bounds)
        matrix = np.zeros((len(members), len(union)), np.float32)
        matrix[np.repeat(members - first, sizes[members]), place[: len(own)]] = 1
        for query in np.flatnonzero(100 * overlap >= PERCENT * sizes[first:]):
            at = slice(bounds[query], bounds[query + 1])
            common = matrix[:, place[at][hit[at]]].sum(1).astype(np.int64)
            similar = 100 * common >= PERCENT * (sizes[members] + sizes[first + query] - common)
            for member in np.flatnonzero(similar):
                if member < query:
                    yield order[first + member], order[first + query]


def _roots(n: int, pairs: Iterator[tuple[int, int]]) -> list[int]:
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(n)]


def verified_links(docs: DataFrame, summary: DataFrame, clusters: DataFrame) -> DataFrame:
    """Links (a, b) between sets that connect what is truly similar.

    A cluster is compared in one cell, or, if it has more shingles than a cell
    may hold, in a cell for each pair of its blocks.
    """
    roots = clusters.select("root").distinct()
    members = clusters.union(roots.select("root", "root"))
    found = summary.groupBy("set_key").agg(F.min("doc_id").alias("_doc"), F.first("n_shingles").alias("_size"))
    found = found.join(members, found["set_key"] == members["node"])
    blocks = found.groupBy(F.col("root").alias("_root")).agg(F.ceil(2 * F.sum("_size") / CELL_SHINGLES).alias("_blocks"))
    found = found.join(blocks, found["root"] == blocks["_root"]).select("_doc", "set_key", "root", "_blocks")
    found = saved(found, "candidates")
    # Where the candidates are few enough to send around, the texts stay where they are.
    chosen = F.broadcast(found) if found.count() <= BROADCAST_ROWS else found
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text").join(chosen, F.col("doc_id").eqNullSafe(F.col("_doc")))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(0)))
            # Another text may have the same doc_id.
            own = [len(s) > 0 and set_key(s) == key for s, key in zip(sets, batch.column(1).to_pylist(), strict=True)]
            columns = [*batch.columns[1:], pa.array([s.tobytes() for s in sets], pa.binary())]
            rows = pa.RecordBatch.from_arrays(columns, ["set_key", "root", "_blocks", "shingles"])
            yield rows.filter(pa.array(own, pa.bool_()))

    sets = texts.select("text", "set_key", "root", "_blocks").mapInArrow(
        read_sets, "set_key BIGINT, root BIGINT, _blocks BIGINT, shingles BINARY"
    )
    own = F.pmod(F.xxhash64("set_key"), F.col("_blocks"))
    cells = F.transform(
        F.sequence(F.lit(0).cast("long"), F.greatest(F.col("_blocks") - 1, F.lit(0))),
        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")),
    )
    sets = sets.withColumn("cell", F.explode(cells)).select("root", "cell.low", "cell.high", "set_key", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        keys = table.column("set_key").to_pylist()
        unique = {key: np.frombuffer(s, np.uint64) for key, s in zip(keys, table.column("shingles").to_pylist(), strict=True)}
        keys = sorted(unique)
        roots = _roots(len(keys), linked_pairs([unique[key] for key in keys]))
        links = [(key, keys[root]) for key, root in zip(keys, roots, strict=True) if keys[root] != key]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return sets.groupBy("root", "low", "high").applyInArrow(compare, "a BIGINT, b BIGINT")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Return for each row of ``docs``: doc_id, n_shingles and component_id, the
    smallest doc_id that links reach from it, itself included.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  Null and empty texts have no shingles and link with nothing.  Rows
    with equal sets link, repeated rows too; a null doc_id never names a
    component unless it has no other.  An empty table gives no rows.
    """
    w.bound_batches(docs.sparkSession)
    summary = summarize(docs)
    clusters = candidate_clusters(rare_parts(docs, count_shingles(docs)))
    components = connected_components(verified_links(docs, summary.where("n_shingles > 0"), clusters))

    some = summary.where("n_shingles > 0")
    nodes = some.groupBy("set_key").agg(F.min("doc_id").alias("first_doc"))
    nodes = nodes.join(components, nodes["set_key"] == components["node"], "left")
    nodes = nodes.select("set_key", "first_doc", F.coalesce("root", "set_key").alias("root"))
    named = nodes.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    nodes = saved(nodes.join(named, "root").select("set_key", "component_id"), "components")
    linked = some.join(nodes, "set_key").select("doc_id", "n_shingles", "component_id")
    alone = summary.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.union(alone)


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id names their component, unchanged;
    repeated rows of one document stay once."""
    named = similar_documents(docs).where("doc_id <=> component_id")
    named = saved(named.groupBy(F.col("doc_id").alias("_doc")).agg(F.count("*").alias("_rows")), "named")

    def rows(of: DataFrame) -> DataFrame:
        return docs.join(of, docs["doc_id"].eqNullSafe(of["_doc"]), "left_semi")

    # Only documents with several rows are compared with each other.
    return rows(named.where("_rows = 1")).union(rows(named.where("_rows > 1")).dropDuplicates(["doc_id", "text"]))
