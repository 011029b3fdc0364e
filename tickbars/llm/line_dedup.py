"""Lines that many documents share, found and removed with levelled sorted runs of line hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm.hot_keys import spread_join
from tickbars.session import materialize, scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"
# Runs of one level that are merged into one run of the next.
FANOUT = 4


def line_hashes(docs: DataFrame, min_chars: int = 40) -> DataFrame:
    """``doc_id, text_hash, line_no, high, low`` for every line of ``docs``.

    A line's key is the line without blanks at its ends and with A-Z lower-cased; ``high`` and ``low`` are two
    independent 64-bit hashes of it, null for keys under ``min_chars`` characters.
    """
    text = F.coalesce("text", F.lit(""))
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                        F.posexplode(F.split(text, "\n", -1)).alias("line_no", "line"))
    key = F.btrim("line", F.lit(BLANKS))
    return lines.select("doc_id", "text_hash", "line_no",
                        F.when(F.length(key) >= min_chars, F.translate(key, UPPER, LOWER)).alias("key")).select(
        "doc_id", "text_hash", "line_no", F.when(F.col("key").isNotNull(), F.xxhash64("key")).alias("high"),
        F.when(F.col("key").isNotNull(), F.xxhash64(F.lit(1), "key")).alias("low"))


class LineRuns:
    """An index of line hashes that grows by sorted runs, merged level by level.

    A run is a Parquet folder with one row per line hash, sorted by it: in how many documents it occurs and
    the largest doc_id among them. ``add`` writes a batch as a run of level 0. When a level has ``fanout``
    runs, they are merged into one run of the next level, so each hash is rewritten a logarithmic number
    of times. Batches must not share documents. ``levels`` lists the live runs; store it to go on later.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = FANOUT, levels: list[list[str]] | None = None):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels = [list(level) for level in levels or []]
        self.written = sum(map(len, self.levels))

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{scratch_path(self.spark, 'run') if not self.folder else self.folder}/level-{level}-run-{self.written}"
        run.sortWithinPartitions("high", "low").write.parquet(path)
        self.written += 1
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fanout:
            merged = self._merged(self.levels[level])
            self.levels[level] = []
            self._write(merged, level + 1)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths).groupBy("high", "low").agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch's ``line_hashes`` as a run of their own."""
        self._write(lines.where("high is not null and doc_id is not null").groupBy("high", "low").agg(
            F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc")), 0)

    def repeated(self, lines: DataFrame, min_docs: int) -> DataFrame:
        """The rows of ``lines`` that the runs hold in ``min_docs`` documents or more, one with a larger doc_id."""
        paths = [path for level in self.levels for path in level]
        if not paths:
            return lines.limit(0)
        common = materialize(self._merged(paths).where(F.col("n_docs") >= min_docs), "common-lines")
        return spread_join(lines, common, ["high", "low"], "n_docs", ["doc_id", "line_no"]) \
            .where("doc_id < last_doc").select(*lines.columns)


def without_common_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 4) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share, but for one document each.

    Returns all columns of ``docs``, with ``text`` made of the lines that stay, and ``n_lines`` and
    ``n_dropped``. A shared line of at least ``min_chars`` characters stays in the document with the largest doc_id
    that holds it. The corpus arrives in ``batches``: each is added to a ``LineRuns`` index, and the
    lines are then looked up in its runs. Short lines take no part in that, and a very common line is spread
    over many tasks.

    A null or empty text is one empty line and comes back empty. Rows without a doc_id stay whole and don't
    count. Rows that repeat a doc_id count as one document. No rows give no rows. Columns named ``n_lines`` or
    ``n_dropped`` are replaced; all others come back as they were.
    """
    lines = materialize(line_hashes(docs, min_chars).where("high is not null and doc_id is not null"), "lines")
    runs = LineRuns(docs.sparkSession, scratch_path(docs.sparkSession, "runs"))
    for batch in range(batches):
        runs.add(lines.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    dropped = runs.repeated(lines, min_docs).groupBy("doc_id", "text_hash").agg(
        F.collect_set("line_no").alias("dropped"))

    text = F.coalesce("text", F.lit(""))
    whole = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), text.alias("text"),
                        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"))
    joined = whole.join(dropped.hint("shuffle_hash"), ["doc_id", "text_hash"], "left") \
        .withColumn("split", F.split("text", "\n", -1))
    stays = F.array_except(F.sequence(F.lit(0), F.size("split") - 1), "dropped")
    rebuilt = F.array_join(F.transform(stays, lambda n: F.get("split", n)), "\n")
    cleaned = joined.select(
        "row", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(rebuilt).alias("text"),
        F.size("split").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
    new = ["text", "n_lines", "n_dropped"]
    return cleaned.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in new], *new)
