"""Spark session settings and shared scratch locations."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all timestamp arithmetic and text,
# adaptive execution for partition coalescing and skewed joins.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tickbars",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the setting is absent in a local run, a private folder is created once
    and registered as the checkpoint folder of this session. On a cluster its
    absence is an error, since executors don't share the driver's folders.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            # getCheckpointDir returns a per-application child folder.
            root = os.path.dirname(root.rstrip("/"))
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tickbars-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def bound_long_rows(spark: SparkSession) -> None:
    """Let Parquet writers of this session close a page or row group after any row that fills it.

    By default they look at the size after 100 to 10,000 rows, all of which they hold in memory until then.
    """
    for part in ("page", "block"):
        for bound in ("min", "max"):
            spark.conf.set(f"parquet.{part}.size.row.check.{bound}", "1")


def materialize(df, name: str):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage (a lost executor recomputes from the written table, not
    from the sources) and computes ``df`` exactly once for every later reader.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def in_written_order(df):
    """The rows of ``df``, a table as read from its files, in the order in which they were written.

    A scan deals files to tasks by their size; here, partitions follow the files' names and the rows in them. Rows
    that don't come from files stay as they lie.
    """
    try:
        placed = df.selectExpr("*", "_metadata.file_path as _file", "_metadata.row_index as _row")
    except AnalysisException:
        return df
    return placed.repartitionByRange("_file", "_row").sortWithinPartitions("_file", "_row").drop("_file", "_row")
