"""Intermediate tables in the cluster's checkpoint directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.config import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path on shared storage; the first write makes it."""
    return f"{checkpoint_dir(spark)}/{name}-{spark.sql('SELECT uuid()').first()[0]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so that later steps neither
    repeat its work nor depend on the executors that did it."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
