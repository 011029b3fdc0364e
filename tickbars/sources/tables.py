"""Reading the stored tables and code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def code_list(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A code table (``stock_codes`` or ``currency_codes``) as distinct, non-null codes."""
    return read_table(spark, folder, name).select("code").where(F.col("code").isNotNull()).distinct()


def mark_known(df: DataFrame, value: F.Column, codes: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``value`` equals one of ``codes`` exactly.

    Case and blanks matter.
    A null value is never known.
    """
    tag = f"__code_{flag}"
    known = codes.select(F.col("code").alias(tag))
    joined = df.join(known, value == F.col(tag), "left")
    return joined.withColumn(flag, F.col(tag).isNotNull()).drop(tag)
