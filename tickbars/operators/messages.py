"""Decoding, flattening and routing JSON tick messages and captured socket frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions import json_ticks as jt
from tickbars.functions.ids import tick_id
from tickbars.functions.json_bodies import encloses_object, enclosed
from tickbars.functions.render import price_text, time_text
from tickbars.schemas import TICK_COLUMNS
from tickbars.sources.tables import mark_known

# Reasons a message is rejected, in the order they are tested.
MESSAGE_REASONS = ("bad_json", "missing_field", "bad_ticker", "bad_time", "bad_price",
                   "bad_currency", "bad_volume")

TICK_FIELDS = ["ticker", "ts", "price", "volume", "currency"]


def judge_values(df: DataFrame, stock_codes: DataFrame, currency_codes: DataFrame,
                 value_col: str = "value") -> DataFrame:
    """Add decoded tick fields and ``reason`` (null when valid) for the JSON text in ``value_col``.

    Decoded fields are null for rejected values. Other columns pass through.
    """
    v = F.col(value_col)
    pieces, plain = F.col("_pieces"), F.col("_pieces").isNotNull()
    staged = df.withColumn("_pieces", jt.plain_pieces(v))
    staged = staged.withColumns({
        "_outer": F.when(~plain, enclosed(v)),
        "_s": F.when(plain, jt.plain_tick(pieces)).otherwise(F.from_json(v, jt.TEXT_TICK)),
    })
    staged = staged.withColumns({
        "_obj": plain | encloses_object(F.col("_outer")),
        "_price_text": F.when(plain, F.col("_s.last.value")).otherwise(jt.price_as_written(F.col("_outer"))),
    }).drop("_outer", "_pieces")
    staged = staged.withColumns({
        "_ticker": F.col("_s.tickerType"),
        "_ts": jt.parse_message_time(F.col("_s.time")),
        "_price": jt.exact_price(F.col("_price_text")),
        "_currency": F.col("_s.last.currency"),
        "_volume": jt.whole_volume(F.col("_s.volume")),
        "_missing": (F.col("_s.tickerType").isNull() | F.col("_s.time").isNull()
                     | F.col("_s.last.value").isNull() | F.col("_s.last.currency").isNull()
                     | F.col("_s.volume").isNull()),
    })
    staged = mark_known(staged, F.col("_ticker"), stock_codes, "_ticker_ok")
    staged = mark_known(staged, F.col("_currency"), currency_codes, "_currency_ok")
    reason = (F.when(~F.col("_obj"), "bad_json")
              .when(F.col("_missing"), "missing_field")
              .when(~F.col("_ticker_ok"), "bad_ticker")
              .when(F.col("_ts").isNull(), "bad_time")
              .when(F.col("_price").isNull(), "bad_price")
              .when(~F.col("_currency_ok"), "bad_currency")
              .when(F.col("_volume").isNull(), "bad_volume"))
    staged = staged.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    out = staged.withColumns({
        "ticker": F.when(ok, F.col("_ticker")),
        "ts": F.when(ok, F.col("_ts")),
        "price": F.when(ok, F.col("_price")),
        "volume": F.when(ok, F.col("_volume")),
        "currency": F.when(ok, F.col("_currency")),
    })
    return out.drop("_obj", "_s", "_price_text", "_ticker", "_ts", "_price", "_currency", "_volume",
                    "_missing", "_ticker_ok", "_currency_ok")


def decode_messages(messages: DataFrame, stock_codes: DataFrame, currency_codes: DataFrame) -> DataFrame:
    """One row per message: position, decoded tick fields (null if rejected) and reason."""
    judged = judge_values(messages.select("topic", "partition", "offset", "value"),
                          stock_codes, currency_codes)
    return judged.select("topic", "partition", "offset", *TICK_FIELDS, "reason")


def message_source(topic: str = "topic", partition: str = "partition"):
    """The tick source of a message: topic, '/', partition number."""
    return F.concat(F.col(topic), F.lit("/"), F.col(partition).cast("string"))


def message_ticks(decoded: DataFrame) -> DataFrame:
    """Accepted messages as ticks: source = topic/partition, seq = offset."""
    return (decoded.where(F.col("reason").isNull())
            .select(*TICK_FIELDS, message_source().alias("source"), F.col("offset").alias("seq"))
            .select(*TICK_COLUMNS))


def true_times(judged: DataFrame) -> DataFrame:
    """Accepted messages with ``true_ts``: their time, moved by 12 hours where it was written on a 12-hour clock.

    Such a clock writes 13:05 as 01:05 and 00:05 as 12:05. No trade happens after its message arrives (``timestamp``): a
    morning time is taken for the afternoon if that had come by then, and a time past noon for the night before if not.
    """
    half = F.expr("interval 12 hours")
    ts, hour, arrived = F.col("ts"), F.hour("ts"), F.col("timestamp")
    true = (F.when(hour.between(1, 11) & (ts + half <= arrived), ts + half)
            .when((hour == 12) & (ts > arrived), ts - half).otherwise(ts))
    return judged.where(F.col("reason").isNull()).withColumn("true_ts", true)


def flatten(decoded: DataFrame) -> DataFrame:
    """Accepted messages as flat rows with a stable id and text forms of time and price."""
    ok = decoded.where(F.col("reason").isNull())
    return ok.select(
        tick_id(message_source(), F.col("offset")).alias("id"),
        "ticker", "ts", time_text(F.col("ts")).alias("time_text"), "price",
        price_text(F.col("price")).alias("price_text"), "volume", "currency",
        "topic", "partition", "offset")


def event_time_millis(messages: DataFrame) -> DataFrame:
    """Epoch milliseconds of each message's time text, null when it is not a valid time."""
    t = F.from_json(F.col("value"), "time string").getField("time")
    ms = F.when(jt.is_json_object(F.col("value")), F.unix_millis(jt.parse_message_time(t)))
    return messages.select("topic", "partition", "offset", ms.alias("event_ms"))


def route(messages: DataFrame, stock_codes: DataFrame, currency_codes: DataFrame) -> DataFrame:
    """Accepted messages with their topic and key named after the decoded ticker, value unchanged."""
    judged = judge_values(messages.select("topic", "partition", "offset", "value"),
                          stock_codes, currency_codes)
    return (judged.where(F.col("reason").isNull())
            .select("topic", "partition", "offset", F.col("ticker").alias("route_topic"),
                    F.col("ticker").alias("route_key"), "value"))


def text_frames(frames: DataFrame) -> DataFrame:
    """Complete text frames only; streamed and binary frames are dropped whatever they hold."""
    return (frames.where((F.col("kind") == "text") & F.col("payload").isNotNull())
            .select("frame_id", "conn_id", "received_at", "payload"))


def reconcile_feeds(file_ticks: DataFrame, msg_ticks: DataFrame) -> DataFrame:
    """Per (ticker, UTC minute): tick counts and volumes of both feeds and whether they match."""
    def per_minute(t: DataFrame, prefix: str) -> DataFrame:
        return (t.select("ticker", F.date_trunc("minute", "ts").alias("window_start"), "volume")
                .groupBy("ticker", "window_start")
                .agg(F.count(F.lit(1)).alias(f"{prefix}_ticks"),
                     F.sum(F.col("volume").cast("long")).alias(f"{prefix}_volume")))

    joined = per_minute(file_ticks, "file").join(per_minute(msg_ticks, "msg"),
                                                 ["ticker", "window_start"], "full")
    filled = joined.select("ticker", "window_start",
                           *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
                             for c in ("file_ticks", "file_volume", "msg_ticks", "msg_volume")])
    match = ((F.col("file_ticks") == F.col("msg_ticks")) & (F.col("file_volume") == F.col("msg_volume")))
    return filled.withColumn("match", match)


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Each tick as one compact JSON message: ``source, seq, json``."""
    return ticks.select("source", "seq", jt.encode_tick(F.col("ticker"), F.col("ts"), F.col("price"),
                                                        F.col("currency"), F.col("volume")).alias("json"))
