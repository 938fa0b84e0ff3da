"""Reading the input tables.

Every table is read with its declared schema.  Floating-point NaN is turned
into NULL on read so that aggregates skip it the way missing values are
skipped everywhere else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from gridcast.schemas import INPUT_SCHEMAS


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, DoubleType):
            c = F.col(field.name)
            cols.append(F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one Parquet table with a declared schema."""
    return nan_to_null(spark.read.schema(schema).parquet(path))


class Tables:
    """Lazy access to the input tables stored as ``<data_dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.data_dir, f"{name}.parquet")

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.path(name), INPUT_SCHEMAS[name])
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_SCHEMAS:
            return self.get(name)
        raise AttributeError(name)
