"""Hard negatives: rows of another label that an anchor is nearly as similar to
as to its own positives.

Anchors are compared with all rows in blocks, by a vertical scan.  A block's
vectors lie by dimension, and each anchor reads the dimensions in which it is
largest first.  What the others can still add is bounded by their least and
greatest values, so after every few dimensions the rows that can't matter any more
leave the candidates, until exact scores decide among the rest.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.storage import saved

#: Components are rounded down to multiples of 1 / SCALE, so that scores are whole
#: numbers and ties are real.
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these parts of the positive's, in hundredths.
WINDOW = (30, 90)
#: Dimensions read between two looks at the candidates.
STEP = 8
#: Bounds on what one task holds.
BLOCK_ROWS = 16_384
BLOCK_ANCHORS = 16_384

MATCHES = "anchor_id BIGINT, positive_id BIGINT, positive_score BIGINT, found_id BIGINT, score BIGINT"


def usable_rows(vectors: DataFrame) -> DataFrame:
    """Rows with a label and a vector of finite numbers, as vec_id, label and the
    scaled ``vector``.  Of rows that share a vec_id the smallest counts."""
    v = F.col("embedding")
    finite = F.forall(v, lambda x: F.abs(x) < float("inf"))
    scaled = F.transform(v, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    least = F.min(F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector")))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(least.alias("row")).select("vec_id", "row.*")


def scan(
    anchor: np.ndarray, columns: np.ndarray, rows: np.ndarray, needed: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """The ``rows`` of ``columns`` (dimensions by rows) that ``needed`` keeps to the
    end, and their scores.  It sees the least and greatest score that each row can
    still get."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor[order] * np.stack([columns.min(1), columns.max(1)])[:, order]
    least, most = (np.append(np.cumsum(end[::-1])[::-1], 0) for end in (ends.min(0), ends.max(0)))
    scores = np.zeros(len(rows))
    for at in range(0, len(order), STEP):
        read = order[at : at + STEP]
        scores += anchor[read] @ columns[read[:, None], rows]
        rest = min(at + STEP, len(order))
        keep = needed(scores + least[rest], scores + most[rest])
        rows, scores = rows[keep], scores[keep]
    return rows, scores


def _highest(values: np.ndarray, k: int, otherwise: float) -> float:
    """The ``k``-th highest value, if there are so many."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else otherwise


def find_positives(anchor: np.ndarray, columns: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows with the highest scores, and those that tie with the last."""
    return scan(anchor, columns, rows, lambda least, most: most >= _highest(least, POSITIVES, -np.inf))


def find_in_windows(
    anchor: np.ndarray, columns: np.ndarray, rows: np.ndarray, windows: list[tuple[int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """The rows with the highest scores within each window."""

    def needed(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(least), bool)
        for low, high in windows:
            surely = least[(least >= low) & (most <= high)]
            keep |= (most >= _highest(surely, NEGATIVES, low)) & (least <= high)
        return keep

    return scan(anchor, columns, rows, needed)


def window(positive_score: int) -> tuple[int, int]:
    """The least and greatest whole score of a hard negative."""
    return -(-WINDOW[0] * positive_score // 100), WINDOW[1] * positive_score // 100


def _matrix(column: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    column = column.combine_chunks()
    size = column.value_lengths().to_numpy()
    out = np.zeros((len(size), dimensions))
    out[np.arange(dimensions) < size[:, None]] = column.flatten().to_numpy()
    return out


def _compare(table: pa.Table) -> pa.Table:
    """Matches of one block of anchors in one block of rows: positives for
    anchors that have none yet, else negatives for each positive."""
    dimensions = max(table.column("vector").combine_chunks().value_lengths().to_pylist(), default=0)
    is_anchor = table.column("positives").is_valid()
    block, anchors = table.filter(pc.invert(is_anchor)), table.filter(is_anchor)
    ids, labels = block.column("vec_id").to_numpy(), block.column("label").to_numpy()
    columns = np.ascontiguousarray(_matrix(block.column("vector"), dimensions).T)
    found = []

    def best(rows: np.ndarray, scores: np.ndarray, k: int, *match: int | None) -> None:
        for i in np.lexsort((ids[rows], -scores))[:k]:
            found.append((*match, int(ids[rows[i]]), int(scores[i])))

    names = ("vec_id", "label", "positives")
    for anchor, (own, label, positives) in zip(
        _matrix(anchors.column("vector"), dimensions), zip(*(anchors.column(n).to_pylist() for n in names), strict=True), strict=True
    ):
        if not len(ids):
            continue
        if not positives:
            rows, scores = find_positives(anchor, columns, np.flatnonzero((labels == label) & (ids != own)))
            best(rows, scores, POSITIVES, own, None, None)
            continue
        windows = [window(p["score"]) for p in positives]
        rows, scores = find_in_windows(anchor, columns, np.flatnonzero(labels != label), windows)
        for positive, (low, high) in zip(positives, windows, strict=True):
            within = (scores >= low) & (scores <= high)
            best(rows[within], scores[within], NEGATIVES, own, positive["id"], positive["score"])
    fields = ("anchor_id", "positive_id", "positive_score", "found_id", "score")
    return pa.Table.from_pylist([dict(zip(fields, row, strict=True)) for row in found], pa.schema([(f, pa.int64()) for f in fields]))


def _search(rows: DataFrame, anchors: DataFrame, n_blocks: int, n_parts: int) -> DataFrame:
    """Compare every anchor with every row, a block of each at a time."""

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def number(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), n).cast("int")

    none = F.lit(None).cast("array<struct<id:bigint,score:bigint>>").alias("positives")
    block = rows.select("vec_id", "label", "vector", none, number(n_blocks).alias("block"), every(n_parts).alias("part"))
    asked = anchors.select("vec_id", "label", "vector", "positives", every(n_blocks).alias("block"), number(n_parts).alias("part"))
    # A given number of partitions, as adaptive execution would join these small blocks in few tasks.
    both = block.unionByName(asked).repartition(n_blocks * n_parts, "block", "part")
    return both.groupBy("block", "part").applyInArrow(_compare, MATCHES)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For each anchor among ``vectors`` (vec_id, embedding, label) and each of its
    positives, the highest-scoring rows of another label within the window:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Scores are inner products of the scaled vectors; ties go to the smaller
    vec_id.  An anchor's positives are its 5 most similar other rows of the same
    label, and each gets up to 10 negatives.  Rows without a label, and those with
    a missing or infinite component, take no part; shorter vectors count as ending
    in zeros.  Anchors without positives, positives without negatives and an empty
    table give no rows.
    """
    rows = saved(usable_rows(vectors), "vectors")
    anchors = rows.where(is_anchor)
    n_rows, n_anchors = rows.count(), anchors.count()
    n_blocks = max(2 * vectors.sparkSession.sparkContext.defaultParallelism, -(-n_rows // BLOCK_ROWS))
    n_parts = max(1, -(-n_anchors // BLOCK_ANCHORS))

    def first(matches: DataFrame, k: int, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
        return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    nothing = F.array().cast("array<struct<id:bigint,score:bigint>>").alias("positives")
    positives = first(_search(rows, anchors.select("*", nothing), n_blocks, n_parts), POSITIVES, "anchor_id")
    own = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("found_id").alias("id"), "score"))).alias("positives")
    )
    asked = saved(anchors.join(own, "vec_id"), "anchors")
    negatives = first(_search(rows, asked, n_blocks, n_parts), NEGATIVES, "anchor_id", "positive_id")
    return negatives.select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
