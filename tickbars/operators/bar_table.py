"""A stored table of one-minute bars that follows new tick lines, minute by minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators import bars as bar_ops
from tickbars.operators import ticks as tick_ops
from tickbars.sources import sinks

KEY = ["ticker", "currency", "window_start"]
VALUES = ["window_end", "first_ts", "open", "high", "low", "close", "volume"]
TICK = "ticker string, ts timestamp, price decimal(19,3), volume int, currency string, source string, seq bigint"
BAR = ("ticker string, currency string, window_start timestamp, window_end timestamp, first_ts timestamp, "
       "open decimal(19,3), high decimal(19,3), low decimal(19,3), close decimal(19,3), volume bigint")


def add_lines(lines: DataFrame, stock_codes: DataFrame, root: str, load: str) -> None:
    """Take new tick ``lines`` into the tables under ``root`` and rewrite the bars of the minutes they touch.

    Valid ticks are stored by trade date, other lines go to ``quarantine`` with a reason. Only the bars of minutes with
    a new tick are built again, from all stored ticks of these minutes, and written as this load's rows; all
    others stay as they lie. ``load`` labels the lines: the same label again replaces them, and changes nothing if they
    are the same.
    """
    spark = lines.sparkSession
    judged = tick_ops.judge_lines(lines, stock_codes)
    new = tick_ops.valid_ticks(judged).select("ticker", "ts", "price", "volume", "currency", "source", "seq")
    stored = new.withColumns({"load": F.lit(load), "trade_date": F.to_date("ts")})
    sinks.write_batch(stored, f"{root}/ticks", ["trade_date"], load)
    sinks.write_batch(tick_ops.rejected_lines(judged), f"{root}/quarantine", [], load)

    minute = lambda ticks: ticks.withColumn("window_start", F.date_trunc("minute", "ts"))
    ticks = minute(sinks.read_batches(spark, f"{root}/ticks", f"{TICK}, load string, trade_date date"))
    # With the date among the keys, only the touched dates are read.
    touched = ticks.where(F.col("load") == load).select(*KEY, "trade_date").distinct()
    affected = ticks.join(touched, [*KEY, "trade_date"], "left_semi")
    before = affected.where(F.col("load") != load).select(*KEY).distinct().withColumn("change", F.lit("rewritten"))
    bars = bar_ops.ohlcv(affected, 60).join(before, KEY, "left").withColumns(
        {"change": F.coalesce("change", F.lit("new")), "load": F.lit(load), "version": F.lit(sinks.new_run()),
         "trade_date": F.to_date("window_start")})
    sinks.write_batch(bars, f"{root}/bars", ["trade_date"], load)


def read_bars(spark: SparkSession, root: str) -> DataFrame:
    """The bars as they stand, each in its last written version, and what the last load did to it.

    ``change`` is ``new``, ``rewritten`` or, for bars that the last load didn't touch, ``kept``.
    """
    runs = sinks.last_runs(spark, f"{root}/bars/runs")
    last_load = runs.agg(F.max_by("load_batch", "load_run")).first()[0]
    current = sinks.read_batches(spark, f"{root}/bars", f"{BAR}, change string, load string, version string")
    newest = current.groupBy(*KEY).agg(F.max_by(F.struct(*VALUES, "change", "load"), "version").alias("bar"))
    return newest.select(*KEY, *[F.col("bar")[c].alias(c) for c in VALUES],
                         F.when(F.col("bar.load") == last_load, F.col("bar.change")).otherwise("kept").alias("change"))
