"""Reading directories of headerless tick files as numbered lines."""

from __future__ import annotations

import os
import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Only a line feed ends a line; a carriage return before it stays in the line.
LINE_SEPARATOR = "\n"


def path_part(uri_column) -> F.Column:
    """The path of a file URI without scheme and authority, percent-decoding undone."""
    path = F.regexp_replace(uri_column, r"^[a-zA-Z][a-zA-Z0-9+.\-]*:(//[^/]*)?", "")
    # A plus sign in a path stands for itself.
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def root_path(directory: str) -> str:
    """The absolute path of a directory given as a path or URI."""
    root = urlparse(directory).path if ":" in directory.split("/")[0] else os.path.abspath(directory)
    return root.rstrip("/")


def line_places() -> list[F.Column]:
    """What to select from a text scan so that ``number_lines`` can number its lines."""
    return [F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block")]


def number_lines(lines: DataFrame, root: str) -> DataFrame:
    """``source`` (the path below ``root``), ``seq`` (1-based line number) and ``line`` of scanned lines.

    Files are split into blocks and read in parallel. A line's number is its
    position within its block (the reader keeps block order, which
    ``monotonically_increasing_id`` records at the scan) plus the line counts
    of the file's earlier blocks, a small per-block table.
    """
    in_block = Window.partitionBy("_file", "_block").orderBy("_pos")
    numbered = lines.withColumn("_pos", F.monotonically_increasing_id()).withColumn("_n", F.row_number().over(in_block))
    blocks = numbered.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_file", "_block", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_skip"))
    source = F.substring(path_part(F.col("_file")), len(root) + 2, 1 << 30)
    return numbered.join(offsets, ["_file", "_block"]).select(
        source.alias("source"), (F.col("_skip") + F.col("_n")).cast("long").alias("seq"), "line")


# Files that Spark and Hadoop themselves leave beside data.
MARKER = re.compile(r"_SUCCESS|_temporary|\..*\.crc")


def refuse_hidden_files(spark: SparkSession, directory: str) -> None:
    """Raise an error that names files whose lines a scan would leave out.

    Spark passes over names that start with an underscore or a dot.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(directory).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    level, hidden = directory.rstrip("/"), []
    while len(store.globStatus(path(f"{level}/*")) or ()):
        names = [found.getPath() for found in store.globStatus(path(f"{level}/{{_,.}}*")) or ()]
        hidden += [name.toString() for name in names if not MARKER.fullmatch(name.getName())]
        level += "/*"
    if hidden:
        raise ValueError(f"rename these, as Spark reads no names that start with '_' or '.': {sorted(hidden)}")


def scan_tick_files(spark: SparkSession, directory: str) -> DataFrame:
    """Every line of every file under ``directory``: ``source`` (path relative to the directory),
    ``seq`` (1-based line number) and ``line`` (without its line feed). A missing directory raises an error,
    and so do files that Spark would pass over.
    """
    refuse_hidden_files(spark, directory)
    raw = (spark.read.option("lineSep", LINE_SEPARATOR).option("recursiveFileLookup", "true").text(directory)
           .select(*line_places()))
    return number_lines(raw, root_path(directory))
