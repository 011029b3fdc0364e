"""Repairing a feed after the fact: trades the message log lacks, and bars that closed too early."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions import json_ticks as jt
from tickbars.operators.bars import ohlcv
from tickbars.session import materialize

TRADE = ["ticker", "ts", "price", "volume", "currency"]


def missing_trades(file_ticks: DataFrame, log_ticks: DataFrame) -> DataFrame:
    """The file ticks that the log lacks.

    Ticks with equal ticker, time, price, volume and currency are one trade. If the
    files hold it n times and the log m times, the last n - m lines in (source,
    seq) order are missing. The log is counted before it is joined, so repeated
    trades never multiply.
    """
    known = log_ticks.groupBy(*TRADE).agg(F.count(F.lit(1)).alias("_known"))
    nth = F.row_number().over(Window.partitionBy(*TRADE).orderBy("source", "seq"))
    return (file_ticks.withColumn("_nth", nth).join(known, TRADE, "left")
            .where(F.col("_nth") > F.coalesce("_known", F.lit(0))).drop("_nth", "_known"))


def appended_messages(missing: DataFrame, log: DataFrame, partition: int = 0) -> DataFrame:
    """The missing ticks as messages at the end of ``partition`` of their ticker's topic.

    Offsets go on from the partition's last one in (source, seq) order. They are
    counted per file and carried over the files of a topic, so no task numbers a
    whole topic. ``missing`` should be a stored table, as it is read twice.
    """
    last = (log.where(F.col("partition") == partition).groupBy(F.col("topic").alias("ticker"))
            .agg(F.max("offset").alias("_last")))
    earlier = Window.partitionBy("ticker").orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    files = missing.groupBy("ticker", "source").agg(F.count(F.lit(1)).alias("_n"))
    files = files.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).join(last, "ticker", "left")
    nth = F.row_number().over(Window.partitionBy("ticker", "source").orderBy("seq"))
    value = jt.encode_tick(F.col("ticker"), F.col("ts"), F.col("price"), F.col("currency"), F.col("volume"))
    return missing.withColumn("_nth", nth).join(files, ["ticker", "source"]).select(
        "source", F.col("seq").alias("line_no"), F.col("ticker").alias("topic"), F.col("ticker").alias("key"),
        value.alias("value"), F.lit(partition).cast("int").alias("partition"),
        (F.coalesce("_last", F.lit(-1)) + F.col("_before") + F.col("_nth")).cast("long").alias("offset"))


def flag_late_ticks(ticks: DataFrame) -> DataFrame:
    """Add ``late``: whether the tick's minute had closed when it arrived.

    Event time is taken as ascending, without allowed lateness: a minute closes
    as soon as any tick of a later minute arrives. ``ticks`` need ``arrived``; ticks
    that arrive together are ordered by source and seq. The running maximum is
    computed per minute of arrival and carried over the minutes, of which there
    are few.
    """
    t = ticks.withColumn("_block", F.date_trunc("minute", "arrived"))
    blocks = t.groupBy("_block").agg(F.max("ts").alias("_most")).withColumn("_day", F.to_date("_block"))
    days = blocks.groupBy("_day").agg(F.max("_most").alias("_day_most"))
    past = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_day", F.max("_day_most").over(past(Window.orderBy("_day"))).alias("_past_days"))
    carried = blocks.join(days, "_day").select("_block", F.greatest(
        F.max("_most").over(past(Window.partitionBy("_day").orderBy("_block"))), "_past_days").alias("_carry"))
    seen = F.greatest(F.max("ts").over(past(Window.partitionBy("_block").orderBy("arrived", "source", "seq"))), "_carry")
    closes = F.date_trunc("minute", "ts") + F.expr("INTERVAL 1 MINUTE")
    return (t.join(carried, "_block").withColumn("late", F.coalesce(closes <= seen, F.lit(False)))
            .drop("_block", "_carry"))


BAR = ["ticker", "currency", "window_start"]
VALUES = ["open", "high", "low", "close", "volume"]


def corrected_bars(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All one-minute bars of all ticks, and the corrections: bars with late ticks, old values beside new ones.

    ``flagged`` comes from :func:`flag_late_ticks`. Old values are those of the ticks
    that were in time; they are null for a bar that had none.
    """
    flagged = materialize(flagged, "flagged_ticks")
    bars = materialize(ohlcv(flagged), "corrected_bars")
    late = flagged.where("late").groupBy("ticker", "currency", F.date_trunc("minute", "ts").alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("late_ticks"))
    in_time = flagged.where("not late").withColumn("window_start", F.date_trunc("minute", "ts")) \
        .join(late, BAR, "left_semi").drop("window_start")
    old = ohlcv(in_time).select(*BAR, *[F.col(c).alias(f"old_{c}") for c in VALUES])
    corrections = late.join(old, BAR, "left").join(bars.select(*BAR, *VALUES), BAR).select(
        *BAR, "late_ticks", *[f"old_{c}" for c in VALUES], *VALUES)
    return bars, corrections
