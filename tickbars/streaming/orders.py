"""Orders matched to the trades that follow them, as both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.operators.accounts import decode_bodies


def next_trades(requests: DataFrame, messages: DataFrame, stock_codes: DataFrame, currency_codes: DataFrame,
                seconds: int = 30, delay: str = "1 hour") -> DataFrame:
    """Each valid order among ``requests`` with every trade of its instrument in the ``seconds`` after it.

    Both sides are streams: ``requests`` of the account log and decoded ``messages`` (with ``reason``). A request logged
    twice is one order. Orders and trades may come up to ``delay`` late. Each side is kept only until the
    other's watermark shows that nothing can match it any more, so the state is bounded by time. Both are
    kept by stretches of ``seconds``, each without its first moment and with its last: an order looks at the one or two
    that its trades can lie in, not at the instrument's whole state, and is kept once for each.
    """
    size = int(seconds) * 1_000_000
    stretch = lambda micros: F.floor(micros / size)
    received = F.unix_micros("received_at")
    orders = decode_bodies(requests.where(F.col("op").isin("buy", "sell")), stock_codes, currency_codes) \
        .where("ok").select("req_id", F.col("ticker").alias("wanted"), "received_at") \
        .withWatermark("received_at", delay).dropDuplicates(["req_id", "received_at"]) \
        .withColumn("_look_at", F.explode(F.sequence(stretch(received), stretch(received + size - 1))))
    trades = messages.where(F.col("reason").isNull()) \
        .select("ticker", "topic", "partition", "offset", "ts", "price", "volume").withWatermark("ts", delay) \
        .withColumn("_stretch", stretch(F.unix_micros("ts") - 1))
    soon = F.expr(f"wanted = ticker and _look_at = _stretch and ts > received_at and ts <= received_at + interval {int(seconds)} seconds")
    return orders.join(trades, soon).select(
        "req_id", "ticker", "received_at", "topic", "partition", "offset", "ts", "price", "volume")
