"""Each operator applied to the whole ``documents`` table of an input folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    license_scan,
    mixing,
    packing,
    quality,
    quality_score,
    span_dedup,
    token_store,
    toxicity,
)
from gridcast.llm.storage import new_folder


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents into an empty digest index and report what it keeps."""
    return exact_dedup.find_duplicates(documents(spark, data_dir), exact_dedup.new_index(spark))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of all documents, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(documents(spark, data_dir))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixing.mix_sources(documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and verdict of every document."""
    return quality.judge(documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of similar texts that each document belongs to."""
    return jaccard_join.similar_documents(documents(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.license_report(documents(spark, data_dir))


def _fold(folds: int) -> Column:
    """A document's fold, by the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned without fold 2 of 4."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.language(docs["text"], model).alias("_found"))
    return found.select("doc_id", "held_out", "_found.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned without fold 0 of 5."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(_fold(5) == 0, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where("toxic IS NOT NULL").where(~held_out)
    model = toxicity.fit(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality score of every document, without the labels of fold 2 of 4."""
    described = quality_score.describe(documents(spark, data_dir))
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    model = quality_score.fit(described, labels)
    scored = described.select("doc_id", held_out.alias("held_out"), quality_score.quality_score(F.col("stats"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents and check them by reading the files back."""
    path = new_folder(spark, "tokens")
    token_store.write_tokens(documents(spark, data_dir), path)
    return token_store.read_tokens(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return span_dedup.remove_repeats(documents(spark, data_dir)).select("doc_id", "text", "n_removed")
