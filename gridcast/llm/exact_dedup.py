"""Exact deduplication against a persistent index of text digests.

The index is a table of one row per distinct text, bucketed and sorted by
digest.  New documents are reduced to digests, sort-merge anti-joined with the
index, and the digests it lacks are appended, so each load only shuffles its
own digests.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.storage import new_folder, saved

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of the text with A-Z lower-cased; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), 256))


class DigestIndex:
    """Digests of all texts seen so far, with the document that represents each.

    ``path`` is a folder on shared storage; opening it again continues the
    same index.  ``buckets`` is fixed when the index is made.  An index with at
    least as many buckets as the session has shuffle partitions is joined
    without shuffling it.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark = spark
        self.buckets = buckets
        self.table = "digests_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
            f"LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table).hint("merge")

    def add(self, groups: DataFrame) -> None:
        """Append the texts of ``groups`` (digest, newest_id) that the index lacks."""
        fresh = groups.join(self.rows(), "digest", "left_anti").select("digest", "newest_id")
        fresh.repartition(self.buckets, "digest").sortWithinPartitions("digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def find_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add the new documents to ``index`` and return one row for each of them:
    doc_id, keep_id, group_size (among the new documents), kept, text_sha256.

    Null text equals empty text.  Of equal new texts the largest doc_id
    represents the group, unless the index already has the text.  ``kept``
    marks the representative; rows that repeat its doc_id and text are marked
    alike, and a null doc_id represents a text only where all of its doc_ids
    are null.  An empty table gives no rows.  Loading the same documents again
    keeps the same ones.

    The decisions are saved before they are joined to the documents, so that
    adaptive execution can split a digest that very many documents share.
    """
    digests = saved(docs.select("doc_id", text_digest(docs["text"]).alias("digest")), "digests")
    groups = digests.groupBy("digest").agg(F.max("doc_id").alias("newest_id"), F.count("*").alias("group_size"))
    index.add(groups)
    decided = saved(groups.join(index.rows(), "digest").select("digest", "keep_id", "group_size"), "digest-groups")
    return digests.join(decided, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The representatives of the new texts with all their columns; of rows
    that repeat a doc_id and text one stays."""
    kept = find_duplicates(docs, index).where("kept")
    kept = kept.select(F.col("doc_id").alias("_doc"), F.unhex("text_sha256").alias("_digest"))
    same = docs["doc_id"].eqNullSafe(kept["_doc"]) & (text_digest(docs["text"]) == kept["_digest"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a new folder of the cluster's checkpoint directory."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return DigestIndex(spark, new_folder(spark, "digest-index"), buckets)
