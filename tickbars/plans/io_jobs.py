"""Loading jobs: tick and bar tables, quarantines, topic publishing and table creation.

Each job takes the folder of stored input tables and an output root. Reruns
with the same ``batch`` label replace what that batch wrote (see
:mod:`tickbars.sources.sinks`). Without an output root, a fresh folder under
the session's shared checkpoint folder is used.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import ids, render
from tickbars.operators import bars as bar_ops
from tickbars.operators import messages as msg_ops
from tickbars.operators import repair
from tickbars.operators import ticks as tick_ops
from tickbars.plans.tick_jobs import JUDGED_LINES_SQL, MINUTE_BARS_BODY, judged_lines, uuid_sql
from tickbars.session import materialize, scratch_path
from tickbars.sources import sinks, topics
from tickbars.sources.tables import code_list, read_table


def _root(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else scratch_path(spark, name)


def tick_table_rows(ticks: DataFrame) -> DataFrame:
    """Ticks as stored tick-table rows: id, tick columns, trade_date."""
    return ticks.select(ids.tick_id(F.col("source"), F.col("seq")).alias("id"), "ticker", "ts", "price",
                        "volume", "currency", "source", "seq", F.to_date("ts").alias("trade_date"))


def bar_table_rows(bars: DataFrame) -> DataFrame:
    """Bars as stored bar-table rows: id, bar columns, trade_date."""
    return bars.select(ids.bar_id(F.col("ticker"), F.col("currency"), F.col("window_start")).alias("id"), "ticker",
                       "currency", "window_start", "window_end", "first_ts", "open", "high", "low", "close", "volume",
                       F.to_date("window_start").alias("trade_date"))


def store_ticks(spark: SparkSession, folder: str, out: str | None = None, batch: str = "load") -> DataFrame:
    """Store every valid file tick in a tick table partitioned by trade date and read it back."""
    path = _root(spark, out, "tick_table")
    judged = judged_lines(spark, folder)
    rows = tick_table_rows(tick_ops.valid_ticks(judged))
    sinks.write_batch(rows, path, ["trade_date"], batch)
    return sinks.read_batches(spark, path, rows.schema)


def store_bars(spark: SparkSession, folder: str, out: str | None = None, batch: str = "load") -> DataFrame:
    """Append every one-minute bar to a bar table partitioned by trade date and read it back."""
    path = _root(spark, out, "bar_table")
    rows = bar_table_rows(bar_ops.ohlcv(tick_ops.valid_ticks(judged_lines(spark, folder)), 60))
    sinks.write_batch(rows, path, ["trade_date"], batch)
    return sinks.read_batches(spark, path, rows.schema)


def backfill(spark: SparkSession, folder: str, out: str | None = None, batch: str = "backfill") -> DataFrame:
    """Load tick files into the tick table, quarantine bad lines, rebuild the bar table; return the bars.

    The bar table is rebuilt from the whole stored tick table, so files that
    landed late count in their minutes. The judged lines are computed twice
    (valid ticks, then rejects) rather than held in memory.
    """
    root = _root(spark, out, "backfill")
    judged = judged_lines(spark, folder)
    rows = tick_table_rows(tick_ops.valid_ticks(judged))
    sinks.write_batch(rows, f"{root}/ticks", ["trade_date"], batch)
    sinks.write_batch(tick_ops.rejected_lines(judged), f"{root}/quarantine", [], batch)
    stored = sinks.read_batches(spark, f"{root}/ticks", rows.schema)
    bars = bar_table_rows(bar_ops.ohlcv(stored, 60))
    # Every rebuild is one more run of the same batch: until it is recorded, readers see the last one.
    sinks.write_batch(bars, f"{root}/bars", ["trade_date"], "rebuild")
    return sinks.read_batches(spark, f"{root}/bars", bars.schema).select(
        "ticker", "currency", "window_start", "window_end", "first_ts", "open", "high", "low", "close", "volume")


def files_to_topics(spark: SparkSession, folder: str, out: str | None = None, batch: str = "load") -> DataFrame:
    """Validate tick lines, quarantine rejects, publish valid ticks as JSON to one topic per ticker.

    Returns the published records read back: topic, key, value, source, line_no.
    """
    root = _root(spark, out, "files_to_topics")
    judged = judged_lines(spark, folder)
    sinks.write_batch(tick_ops.rejected_lines(judged), f"{root}/quarantine", [], batch)
    valid = tick_ops.valid_ticks(judged)
    ticker = F.get_json_object("json", "$.tickerType")
    records = msg_ops.encode_ticks(valid).select(ticker.alias("topic"), ticker.alias("key"),
                             F.col("json").alias("value"), "source", F.col("seq").alias("line_no"))
    topics.publish(records, f"{root}/topics", order_cols=("source", "line_no"), batch=batch)
    return topics.read_topics(spark, f"{root}/topics").orderBy("topic", "source", "line_no").select(
        "topic", "key", "value", "source", "line_no")


def frames_to_topics(spark: SparkSession, folder: str, out: str | None = None, batch: str = "load") -> DataFrame:
    """Keep complete text frames, quarantine undecodable ones, publish the rest unchanged by ticker."""
    root = _root(spark, out, "frames_to_topics")
    frames = msg_ops.text_frames(read_table(spark, folder, "feed_frames"))
    judged = msg_ops.judge_values(frames, code_list(spark, folder, "stock_codes"),
                                  code_list(spark, folder, "currency_codes"), value_col="payload")
    sinks.write_batch(judged.where(F.col("reason").isNotNull()).select("frame_id", "conn_id", "reason"),
                      f"{root}/quarantine", [], batch)
    good = judged.where(F.col("reason").isNull())
    records = good.select("frame_id", "conn_id", F.col("ticker").alias("topic"), F.col("ticker").alias("key"),
                          F.col("payload").alias("value"))
    topics.publish(records, f"{root}/topics", order_cols=("conn_id", "frame_id"), batch=batch)
    return topics.read_topics(spark, f"{root}/topics").select("frame_id", "topic", "key", "value")


def republish(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish every message of the log unchanged to its named topic and read the topics back."""
    path = _root(spark, out, "topic_sink")
    msgs = read_table(spark, folder, "tick_messages")
    topics.publish(msgs, path, order_cols=("partition", "offset"))
    return topics.read_topics(spark, path).orderBy("topic", "partition", "offset").select("topic", "key", "value")


def repair_topics(spark: SparkSession, folder: str, log_path: str) -> DataFrame:
    """Append the trades of the tick files that the topic log at ``log_path`` lacks; return the new messages.

    Earlier messages stay as they are, and a second run finds nothing to append.
    """
    codes = code_list(spark, folder, "stock_codes"), code_list(spark, folder, "currency_codes")
    log = topics.read_topics(spark, log_path)
    known = msg_ops.message_ticks(msg_ops.decode_messages(log, *codes))
    lines = tick_ops.valid_ticks(judged_lines(spark, folder))
    missing = materialize(repair.missing_trades(lines, known), "missing_trades")
    added = materialize(repair.appended_messages(missing, log), "appended_messages")
    topics.publish(added.withColumn("timestamp", F.current_timestamp()), log_path,
                   order_cols=("partition", "offset", "timestamp"))
    return added


def correct_bars(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rebuild the message feed's bar table with the ticks that came too late; return the corrected bars.

    ``out`` gets the bar table, each bar once; bars without late ticks are as a live run left them.
    """
    log = read_table(spark, folder, "tick_messages")
    judged = msg_ops.judge_values(log.select("topic", "partition", "offset", "value", "timestamp"),
                                  code_list(spark, folder, "stock_codes"), code_list(spark, folder, "currency_codes"))
    ticks = judged.where("reason is null").select(
        *msg_ops.TICK_FIELDS, msg_ops.message_source().alias("source"), F.col("offset").alias("seq"),
        F.col("timestamp").alias("arrived"))
    bars, corrections = repair.corrected_bars(repair.flag_late_ticks(materialize(ticks, "arrived_ticks")))
    sinks.write_batch(bar_table_rows(bars), _root(spark, out, "corrected_bars"), ["trade_date"], "correction")
    return corrections


# Declared columns of the tables the loaders write, as Spark SQL DDL.
TABLE_DDL = {
    "table_ticker": ("id STRING, ticker STRING, ts TIMESTAMP, price DECIMAL(19,3), volume INT, "
                     "currency STRING, source STRING, seq BIGINT, trade_date DATE", "trade_date"),
    "table_ohlc1m": ("id STRING, ticker STRING, currency STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
                     "first_ts TIMESTAMP, open DECIMAL(19,3), high DECIMAL(19,3), low DECIMAL(19,3), "
                     "close DECIMAL(19,3), volume BIGINT, trade_date DATE", "trade_date"),
    "users": ("id BIGINT, uid STRING, first_name STRING, last_name STRING", None),
    "stock": ("code STRING", None),
    "currency": ("code STRING", None),
    "user_stocks": ("id BIGINT, user_id BIGINT, stock STRING, price DECIMAL(19,2), currency STRING, "
                    "quantity INT, deal_time TIMESTAMP", None),
    "user_funds": ("id BIGINT, user_id BIGINT, value DECIMAL(19,2), currency STRING", None),
}


def create_tables(spark: SparkSession, root: str, database: str = "tickbars") -> None:
    """Create every table that is missing under ``root``; existing tables and rows are kept."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, (columns, part) in TABLE_DDL.items():
        partitioned = f" PARTITIONED BY ({part})" if part else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet"
                  f"{partitioned} LOCATION '{root}/{name}'")


def seed_codes(spark: SparkSession, codes: DataFrame, table: str) -> None:
    """Insert the codes the table lacks; a rerun inserts nothing."""
    existing = spark.table(table)
    missing = codes.select("code").distinct().join(existing, "code", "left_anti")
    missing.write.insertInto(table)


def bootstrap(spark: SparkSession, folder: str, out: str | None = None, database: str | None = None) -> DataFrame:
    """Create the tick, bar and account tables where missing and seed the two code tables.

    Without a ``database``, its name follows from the output root, so two roots never share tables.

    Returns the code tables' contents as ``(table_name, code)``.
    """
    root = _root(spark, out, "warehouse")
    database = database or f"tickbars_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    create_tables(spark, root, database)
    seed_codes(spark, code_list(spark, folder, "stock_codes"), f"{database}.stock")
    seed_codes(spark, code_list(spark, folder, "currency_codes"), f"{database}.currency")
    return (spark.table(f"{database}.stock").select(F.lit("stock").alias("table_name"), "code")
            .unionByName(spark.table(f"{database}.currency").select(F.lit("currency").alias("table_name"), "code")))


def tap(df: DataFrame, lines, path: str) -> DataFrame:
    """Write the display lines ``lines(df)`` (columns ``kind, text``) to ``path`` and return ``df`` unchanged.

    The tap is a side output: ``df`` and everything derived from it are the same
    with or without it. ``path`` may be any Parquet folder, and
    the executors write all lines to it. For a stream on a console, use Spark's own console sink.
    """
    lines(df).write.mode("append").parquet(path)
    return df


def tick_lines_of(ticks: DataFrame) -> DataFrame:
    return ticks.select(F.lit("tick").alias("kind"),
                        render.tick_line(F.col("ticker"), F.col("ts"), F.col("price"), F.col("volume"),
                                         F.col("currency")).alias("text"))


def bar_lines_of(bars: DataFrame) -> DataFrame:
    return bars.select(F.lit("bar").alias("kind"),
                       render.bar_line(F.col("ticker"), F.col("first_ts"), F.col("open"), F.col("high"),
                                       F.col("low"), F.col("close"), F.col("volume")).alias("text"))


def tapped_load(spark: SparkSession, folder: str, out: str | None = None, batch: str = "load") -> DataFrame:
    """Load the tick and bar tables while a tap captures every tick and bar as a log line.

    Returns the captured lines ``(kind, text)``.
    """
    root = _root(spark, out, "tapped_load")
    ticks = tap(tick_ops.valid_ticks(judged_lines(spark, folder)), tick_lines_of, f"{root}/tap")
    rows = tick_table_rows(ticks)
    sinks.write_batch(rows, f"{root}/ticks", ["trade_date"], batch)
    stored = sinks.read_batches(spark, f"{root}/ticks", rows.schema)
    bars = tap(bar_ops.ohlcv(stored, 60), bar_lines_of, f"{root}/tap")
    sinks.write_batch(bar_table_rows(bars), f"{root}/bars", ["trade_date"], batch)
    return spark.read.parquet(f"{root}/tap")


# --- reference SQL ----------------------------------------------------------------


STORED_TICKS_SQL = "WITH " + JUDGED_LINES_SQL + """
SELECT """ + uuid_sql("'tick|' || source || '#' || CAST(seq AS VARCHAR)") + """ AS id,
       ticker, ts, price, volume, currency, source, seq, CAST(ts AS DATE) AS trade_date
FROM ticks"""

STORED_BARS_SQL = "WITH " + JUDGED_LINES_SQL + ", bars AS (" + MINUTE_BARS_BODY.format(width=60) + """)
SELECT """ + uuid_sql("'bar|' || ticker || '@' || currency || '@' || strftime(window_start, '%Y-%m-%d %H:%M:%S')") + """ AS id,
       *, CAST(window_start AS DATE) AS trade_date
FROM bars"""

PUBLISHED_TICKS_SQL = "WITH " + JUDGED_LINES_SQL + r"""
SELECT ticker AS topic, ticker AS "key",
       '{"tickerType":"' || ticker || '","time":"' || strftime(ts, '%Y-%m-%d %H:%M:%S')
       || '","last":{"value":' || CAST(price AS VARCHAR) || ',"currency":"RUB"},"volume":'
       || CAST(volume AS VARCHAR) || '}' AS value, source, seq AS line_no
FROM ticks"""

REPUBLISHED_SQL = 'SELECT topic, "key", value FROM tick_messages'

BOOTSTRAP_SQL = """
SELECT DISTINCT 'stock' AS table_name, code FROM stock_codes WHERE code IS NOT NULL
UNION ALL SELECT DISTINCT 'currency', code FROM currency_codes WHERE code IS NOT NULL"""

TAPPED_LINES_SQL = "WITH " + JUDGED_LINES_SQL + r"""
, bars AS (
  SELECT ticker, min(ts) AS first_ts, arg_min(price, (ts, seq, source)) AS o, max(price) AS h, min(price) AS l,
         arg_max(price, (ts, seq, source)) AS c, sum(volume) AS v
  FROM ticks GROUP BY ticker, date_trunc('minute', ts)
)
SELECT 'tick' AS kind,
       ticker || ' ' || strftime(ts, '%Y-%m-%d %H:%M:%S') || ' ' || CAST(price AS VARCHAR) || ' '
       || CAST(volume AS VARCHAR) || ' ' || currency AS text
FROM ticks
UNION ALL
SELECT 'bar', 'OHLC1m[' || ticker || ' , ' || strftime(first_ts, '%Y-%m-%d %H:%M:%S') || ', ' || CAST(o AS VARCHAR)
       || ', ' || CAST(h AS VARCHAR) || ' ' || CAST(l AS VARCHAR) || ' ' || CAST(c AS VARCHAR) || ' '
       || CAST(v AS VARCHAR) || ']'
FROM bars"""
