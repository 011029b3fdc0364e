"""Time series over trades: gap-free bars, rolling averages and what a feed missed while it was silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTE = "interval 1 minute"
# Seconds of an instrument's day that one task averages, and of a stretch in which trades are looked up.
BLOCK_SECONDS = 7200
BUCKET_SECONDS = 600


def filled_bars(bars: DataFrame) -> DataFrame:
    """One-minute ``bars`` with a bar for every minute between an instrument's first and last of a day.

    An empty minute repeats the close of the bar before it with volume 0, and ``filled`` is true. Each bar
    makes the empty minutes up to the next one, so nothing is carried over longer stretches.
    """
    day = Window.partitionBy("ticker", "currency", "trade_date").orderBy("window_start")
    upto = F.coalesce(F.lead("window_start").over(day) - F.expr(MINUTE), F.col("window_start"))
    minutes = bars.withColumn("trade_date", F.to_date("window_start")).withColumn("_last", upto).select(
        "*", F.posexplode(F.sequence("window_start", "_last", F.expr(MINUTE))).alias("_n", "_minute"))
    filled = F.col("_n") > 0
    price = lambda name: F.when(filled, F.col("close")).otherwise(F.col(name)).alias(name)
    return minutes.select(
        "ticker", "currency", "trade_date", F.col("_minute").alias("window_start"),
        (F.col("_minute") + F.expr(MINUTE)).alias("window_end"), price("open"), price("high"), price("low"), "close",
        F.when(filled, 0).otherwise(F.col("volume")).cast("long").alias("volume"), filled.alias("filled"))


def rolling_price(ticks: DataFrame, seconds: int = 1800, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """The volume-weighted average price of the last ``seconds`` at each moment at which an instrument trades.

    A tick exactly ``seconds`` old is out, all ticks of the moment itself are in. Trades of one moment are added up
    first. An instrument's time is cut into blocks, which tasks average on their own: moments that later
    blocks look back at are also copied into these. What is in the stretch is the block's running total less the
    total of what is out of it, so a moment costs the same however many trades the stretch has.
    """
    moments = ticks.groupBy("ticker", "ts").agg(
        F.count("*").alias("trades"), F.sum(F.col("volume").cast("long")).alias("volume"),
        F.sum((F.col("price") * F.col("volume")).cast("decimal(38,3)")).alias("turnover"))
    at, size, back = F.unix_micros("ts"), block_seconds * 1_000_000, seconds * 1_000_000
    own = F.floor(at / size)
    placed = moments.withColumn("_at", at).withColumn("_own", own).withColumn(
        "_block", F.explode(F.sequence("_own", F.floor((F.col("_at") + back - 1) / size))))
    block = Window.partitionBy("ticker", "_block").orderBy("_at")
    upto, out = [block.rangeBetween(Window.unboundedPreceding, end) for end in (0, -back)]
    total = {c: F.sum(c).over(upto) - F.coalesce(F.sum(c).over(out), F.lit(0)) for c in ("trades", "volume", "turnover")}
    return placed.select("ticker", "ts", "_own", "_block", *[v.alias(c) for c, v in total.items()]) \
        .where("_own = _block").select(
        "ticker", "ts", "trades", "volume", F.col("turnover").cast("decimal(38,3)").alias("turnover"),
        F.when(F.col("volume") != 0, F.col("turnover").cast("double") / F.col("volume")).alias("vwap"))


def outages(frames: DataFrame, min_gap_seconds: int = 600) -> DataFrame:
    """``conn_id, outage_start, outage_end``: stretches of at least the given length without any frame."""
    connection = Window.partitionBy("conn_id").orderBy("received_at")
    gaps = frames.select("conn_id", "received_at").distinct().select(
        "conn_id", F.col("received_at").alias("outage_start"), F.lead("received_at").over(connection).alias("outage_end"))
    return gaps.where(F.unix_micros("outage_end") - F.unix_micros("outage_start") >= min_gap_seconds * 1_000_000)


def ticks_during(silent: DataFrame, ticks: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Each stretch of ``silent`` with the ticks strictly inside it.

    Both sides are joined by the time buckets that they touch. A tick lies in one bucket, so no pair comes twice.
    """
    bucket = lambda c: F.floor(F.unix_seconds(c) / bucket_seconds)
    spread = silent.withColumn("_bucket", F.explode(F.sequence(bucket("outage_start"), bucket("outage_end"))))
    return spread.join(ticks.withColumn("_bucket", bucket("ts")), "_bucket") \
        .where("ts > outage_start and ts < outage_end") \
        .select("conn_id", "outage_start", "outage_end", "source", "seq", "ticker", "ts", "price", "volume")
