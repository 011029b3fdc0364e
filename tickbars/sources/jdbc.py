"""Reading the account tables from a relational database in parallel slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.schemas import USER_FUNDS, USER_STOCKS, USERS

DECLARED = {"users": USERS, "user_stocks": USER_STOCKS, "user_funds": USER_FUNDS}


def read_account_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                       slices: int = 8, partition_column: str = "id") -> DataFrame:
    """Read ``table`` split into ``slices`` ranges of ``partition_column`` and cast to its declared types.

    The range bounds come from one ``min``/``max`` query. Spark's JDBC reader
    gives the first and last slices open ends, so rows outside the bounds are
    read exactly once as well; filters on the result are pushed into each
    slice's SQL.
    """
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                   f"FROM {table}) b", properties=props).first())
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds["lo"]),
                             upperBound=int(bounds["hi"]) + 1, numPartitions=max(1, slices), properties=props)
    schema = DECLARED.get(table)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
