"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b) to the smallest node of its component:
    rows (node, root), without the roots themselves.

    Alternating large-star and small-star steps, which take a logarithmic
    number of rounds.  Minima are aggregated before they are joined back, so a
    node with very many links is neither gathered nor kept in one task.
    """
    links = saved(_small_star(saved(edges.where("a <> b"), "links")), "links")
    state = None
    while state != (state := _fingerprint(links)):
        links = saved(_small_star(_large_star(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    joined = both.join(least, "a").where("b > a")
    return joined.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).where("a <> b")


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    others = down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least.select("a", F.col("least").alias("b"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
