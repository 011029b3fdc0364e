"""Writing tables so that a rerun of the same batch replaces, never duplicates.

A table is a folder with ``rows``, Parquet files partitioned by batch, run and
the table's own columns, and ``runs``, which names every finished run. A batch
is the label of a load. Each run of it writes new files and is recorded when
all of them are there; readers take the last recorded run of each batch. So a
failed run is never seen, a rerun replaces all rows of its batch, also those of
dates that it no longer has, and no file is ever deleted or overwritten.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

RUNS = "load_batch string, load_run string"


def new_run() -> str:
    """A label for a run; later runs sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def record_run(spark: SparkSession, path: str, batch: str, run: str) -> None:
    """Note in the table at ``path`` that all rows of a run are there."""
    (spark.range(0, 1, 1, 1).select(F.lit(batch).alias("load_batch"), F.lit(run).alias("load_run"))
     .write.mode("append").parquet(path))


def last_runs(spark: SparkSession, path: str) -> DataFrame:
    """``load_batch, load_run``: the last finished run of each batch recorded at ``path``."""
    return spark.read.schema(RUNS).parquet(path).groupBy("load_batch").agg(F.max("load_run").alias("load_run"))


def write_batch(df: DataFrame, path: str, partition_cols: Sequence[str], batch: str) -> None:
    """Write ``df`` as batch ``batch`` of the table at ``path``, replacing that batch's earlier rows.

    Rows are gathered by ``partition_cols`` first, so a date has few files; a
    large date is split over several tasks.
    """
    run = new_run()
    gathered = df.hint("rebalance", *partition_cols) if partition_cols else df
    (gathered.withColumns({"load_batch": F.lit(str(batch)), "load_run": F.lit(run)})
     .write.mode("append").partitionBy("load_batch", "load_run", *partition_cols).parquet(f"{path}/rows"))
    record_run(df.sparkSession, f"{path}/runs", str(batch), run)


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """All rows of a batch-partitioned table with the columns of ``schema``; none if no batch had rows."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    stored = StructType(list(schema.fields)).add("load_batch", StringType()).add("load_run", StringType())
    return (spark.read.schema(stored).parquet(f"{path}/rows")
            .join(last_runs(spark, f"{path}/runs"), ["load_batch", "load_run"], "left_semi").select(*schema.names))


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write a new table snapshot; refuses to write over an existing folder."""
    df.write.mode("errorifexists").parquet(path)
