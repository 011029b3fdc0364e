"""Jobs over the JSON tick message log and captured socket frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import ids
from tickbars.functions import render
from tickbars.operators import bars as bar_ops
from tickbars.operators import messages as msg_ops
from tickbars.operators import ticks as tick_ops
from tickbars.plans.tick_jobs import JUDGED_LINES_SQL, MINUTE_BARS_BODY, file_ticks, uuid_sql
from tickbars.session import materialize, scratch_path
from tickbars.sources.sinks import write_snapshot
from tickbars.sources.tables import code_list, read_table


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message of the log decoded into a typed tick, or the first reason it is rejected."""
    return msg_ops.decode_messages(read_table(spark, folder, "tick_messages"),
                                   code_list(spark, folder, "stock_codes"),
                                   code_list(spark, folder, "currency_codes"))


def log_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid message ticks (source = topic/partition, seq = offset)."""
    return msg_ops.message_ticks(decoded_messages(spark, folder))


def flat_message_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages as flat rows with a stable id and text forms."""
    return msg_ops.flatten(decoded_messages(spark, folder))


def message_event_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's time text as epoch milliseconds, for event-time processing."""
    return msg_ops.event_time_millis(read_table(spark, folder, "tick_messages"))


def routed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted messages with topic and key named after the decoded ticker."""
    return msg_ops.route(read_table(spark, folder, "tick_messages"),
                         code_list(spark, folder, "stock_codes"),
                         code_list(spark, folder, "currency_codes"))


def complete_text_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Captured frames that are complete text frames, unchanged."""
    return msg_ops.text_frames(read_table(spark, folder, "feed_frames"))


def merged_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """File ticks and message ticks in one tick set, duplicates kept."""
    return tick_ops.merge_ticks(file_ticks(spark, folder), log_ticks(spark, folder))


def feed_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per instrument and minute: trade counts and volumes of both feeds and whether they agree."""
    return msg_ops.reconcile_feeds(file_ticks(spark, folder), log_ticks(spark, folder))


def file_tick_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid file tick as one compact JSON message."""
    return msg_ops.encode_ticks(file_ticks(spark, folder))


def row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stable UUID-form ids for every merged tick and every one-minute bar over them."""
    # Both kinds of rows read the ticks; decoding them takes longer than storing them.
    ticks = materialize(merged_ticks(spark, folder), "merged_ticks")
    tick_rows = ticks.select(F.lit("tick").alias("kind"),
                             ids.tick_ref(F.col("source"), F.col("seq")).alias("ref"),
                             ids.tick_id(F.col("source"), F.col("seq")).alias("id"))
    bars = bar_ops.ohlcv(ticks, 60)
    bar_rows = bars.select(F.lit("bar").alias("kind"),
                           ids.bar_ref(F.col("ticker"), F.col("currency"), F.col("window_start")).alias("ref"),
                           ids.bar_id(F.col("ticker"), F.col("currency"), F.col("window_start")).alias("id"))
    return tick_rows.unionByName(bar_rows)


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The one-line log text of every file tick and every one-minute bar over them."""
    ticks = file_ticks(spark, folder)
    tick_rows = ticks.select(
        F.lit("tick").alias("kind"), ids.tick_ref(F.col("source"), F.col("seq")).alias("ref"),
        render.tick_line(F.col("ticker"), F.col("ts"), F.col("price"), F.col("volume"),
                         F.col("currency")).alias("text"))
    bars = bar_ops.ohlcv(ticks, 60)
    bar_rows = bars.select(
        F.lit("bar").alias("kind"),
        F.concat_ws("@", "ticker", render.time_text(F.col("window_start"))).alias("ref"),
        render.bar_line(F.col("ticker"), F.col("first_ts"), F.col("open"), F.col("high"),
                        F.col("low"), F.col("close"), F.col("volume")).alias("text"))
    return tick_rows.unionByName(bar_rows)


def clock_repaired_bars(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One-minute bars of the message trades, with times written on a 12-hour clock put right.

    ``repaired`` counts a bar's trades whose time was changed. ``out`` gets ``bars`` and ``repairs``, each changed
    message with its written and its true time; the message log stays as it is.
    """
    root = out.rstrip("/") if out else scratch_path(spark, "clock_repair")
    judged = msg_ops.judge_values(read_table(spark, folder, "tick_messages"), code_list(spark, folder, "stock_codes"),
                                  code_list(spark, folder, "currency_codes"))
    timed = materialize(msg_ops.true_times(judged.drop("key", "value")), "timed_messages")
    repairs = timed.where("true_ts != ts")
    write_snapshot(repairs.select("topic", "partition", "offset", "ticker", "currency", F.col("ts").alias("written_ts"), "true_ts"),
                   f"{root}/repairs")
    bars = bar_ops.ohlcv(msg_ops.message_ticks(timed.withColumn("ts", F.col("true_ts"))), 60)
    counts = repairs.groupBy("ticker", "currency", F.date_trunc("minute", "true_ts").alias("window_start")).agg(
        F.count("*").alias("repaired"))
    write_snapshot(bars.join(counts, ["ticker", "currency", "window_start"], "left").fillna(0, ["repaired"]), f"{root}/bars")
    return spark.read.parquet(f"{root}/bars")


# --- reference SQL ----------------------------------------------------------------

# Decoded messages. DuckDB reads the price from the JSON text of the number.
DECODED_MESSAGES_CTE = r"""
valid AS (
  SELECT topic, "partition", "offset", CASE WHEN json_valid(value) THEN value END AS jv
  FROM tick_messages
), raw AS (
  SELECT topic, "partition", "offset", CASE WHEN json_type(jv) = 'OBJECT' THEN jv END AS jv,
         coalesce(json_type(jv) = 'OBJECT', false) AS obj
  FROM valid
), fields AS (
  SELECT topic, "partition", "offset", obj,
    json_extract(jv, '$.tickerType') AS j_ticker,
    json_extract(jv, '$.time') AS j_time,
    json_extract(jv, '$.last.value') AS j_price,
    json_extract(jv, '$.last.currency') AS j_currency,
    json_extract(jv, '$.volume') AS j_volume
  FROM raw
), typed AS (
  SELECT *,
    CASE WHEN json_type(j_ticker) = 'VARCHAR' THEN j_ticker ->> '$' END AS s_ticker,
    CASE WHEN json_type(j_time) = 'VARCHAR' THEN j_time ->> '$' END AS s_time,
    CASE WHEN json_type(j_currency) = 'VARCHAR' THEN j_currency ->> '$' END AS s_currency,
    CASE WHEN json_type(j_price) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j_price AS VARCHAR)
         WHEN json_type(j_price) = 'VARCHAR' THEN j_price ->> '$' END AS s_price,
    CASE WHEN json_type(j_volume) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(j_volume AS VARCHAR)
         WHEN json_type(j_volume) = 'VARCHAR' THEN j_volume ->> '$' END AS s_volume
  FROM fields
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(s_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN try_strptime(s_time, '%Y-%m-%d %H:%M:%S') END AS p_ts,
    CASE WHEN regexp_full_match(trim(s_price), '-?[0-9]+(\.[0-9]{1,3}0*)?')
         THEN TRY_CAST(trim(s_price) AS DECIMAL(19,3)) END AS p_price,
    CASE WHEN regexp_full_match(trim(s_volume), '-?[0-9]+(\.0*)?')
         THEN TRY_CAST(TRY_CAST(trim(s_volume) AS DECIMAL(38,6)) AS INTEGER) END AS p_volume
  FROM typed
), msg_judged AS (
  SELECT topic, "partition", "offset", s_ticker, p_ts, p_price, p_volume, s_currency,
    CASE WHEN NOT obj THEN 'bad_json'
         WHEN coalesce(json_type(j_ticker), 'NULL') = 'NULL' OR coalesce(json_type(j_time), 'NULL') = 'NULL'
              OR coalesce(json_type(j_price), 'NULL') = 'NULL' OR coalesce(json_type(j_currency), 'NULL') = 'NULL'
              OR coalesce(json_type(j_volume), 'NULL') = 'NULL' THEN 'missing_field'
         WHEN s_ticker IS NULL OR s_ticker NOT IN (SELECT code FROM stock_codes) THEN 'bad_ticker'
         WHEN p_ts IS NULL THEN 'bad_time'
         WHEN p_price IS NULL THEN 'bad_price'
         WHEN s_currency IS NULL OR s_currency NOT IN (SELECT code FROM currency_codes) THEN 'bad_currency'
         WHEN p_volume IS NULL THEN 'bad_volume' END AS reason
  FROM parsed
), decoded AS (
  SELECT topic, "partition", "offset",
         CASE WHEN reason IS NULL THEN s_ticker END AS ticker,
         CASE WHEN reason IS NULL THEN p_ts END AS ts,
         CASE WHEN reason IS NULL THEN p_price END AS price,
         CASE WHEN reason IS NULL THEN p_volume END AS volume,
         CASE WHEN reason IS NULL THEN s_currency END AS currency, reason
  FROM msg_judged
), msg_ticks AS (
  SELECT ticker, ts, price, volume, currency, topic || '/' || CAST("partition" AS VARCHAR) AS source,
         "offset" AS seq
  FROM decoded WHERE reason IS NULL
)"""

DECODED_MESSAGES_SQL = "WITH " + DECODED_MESSAGES_CTE + "\nSELECT * FROM decoded"

ROUTED_MESSAGES_SQL = "WITH " + DECODED_MESSAGES_CTE + r"""
SELECT d.topic, d."partition", d."offset", d.ticker AS route_topic, d.ticker AS route_key, m.value
FROM decoded d JOIN tick_messages m USING (topic, "partition", "offset") WHERE d.reason IS NULL"""

FLAT_MESSAGE_TICKS_SQL = "WITH " + DECODED_MESSAGES_CTE + """
SELECT """ + uuid_sql("""'tick|' || topic || '/' || CAST("partition" AS VARCHAR) || '#' || CAST("offset" AS VARCHAR)""") + r""" AS id, ticker, ts, strftime(ts, '%Y-%m-%d %H:%M:%S') AS time_text, price,
       CAST(price AS VARCHAR) AS price_text, volume, currency, topic, "partition", "offset"
FROM decoded WHERE reason IS NULL"""

MESSAGE_EVENT_MILLIS_SQL = r"""
SELECT topic, "partition", "offset",
  CASE WHEN json_type(jv, '$.time') = 'VARCHAR'
            AND regexp_full_match(jv ->> '$.time',
                                  '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
       THEN epoch_ms(try_strptime(jv ->> '$.time', '%Y-%m-%d %H:%M:%S')) END AS event_ms
FROM (SELECT topic, "partition", "offset",
             CASE WHEN json_valid(value) AND json_type(CASE WHEN json_valid(value) THEN value END) = 'OBJECT'
                  THEN value END AS jv
      FROM tick_messages)"""

COMPLETE_TEXT_FRAMES_SQL = r"""
SELECT frame_id, conn_id, received_at, payload FROM feed_frames
WHERE kind = 'text' AND payload IS NOT NULL"""

MERGED_TICKS_SQL = ("WITH " + JUDGED_LINES_SQL + ", " + DECODED_MESSAGES_CTE
                    + "\nSELECT * FROM ticks UNION ALL SELECT * FROM msg_ticks")

FEED_COMPARISON_SQL = ("WITH " + JUDGED_LINES_SQL + ", " + DECODED_MESSAGES_CTE + r"""
, f AS (SELECT ticker, date_trunc('minute', ts) AS window_start, count(*) AS n, sum(volume) AS v
        FROM ticks GROUP BY ALL),
  m AS (SELECT ticker, date_trunc('minute', ts) AS window_start, count(*) AS n, sum(volume) AS v
        FROM msg_ticks GROUP BY ALL)
SELECT coalesce(f.ticker, m.ticker) AS ticker, coalesce(f.window_start, m.window_start) AS window_start,
       coalesce(f.n, 0) AS file_ticks, CAST(coalesce(f.v, 0) AS BIGINT) AS file_volume,
       coalesce(m.n, 0) AS msg_ticks, CAST(coalesce(m.v, 0) AS BIGINT) AS msg_volume,
       coalesce(f.n, 0) = coalesce(m.n, 0) AND coalesce(f.v, 0) = coalesce(m.v, 0) AS "match"
FROM f FULL JOIN m ON f.ticker = m.ticker AND f.window_start = m.window_start""")

FILE_TICK_MESSAGES_SQL = "WITH " + JUDGED_LINES_SQL + r"""
SELECT source, seq,
       '{"tickerType":"' || ticker || '","time":"' || strftime(ts, '%Y-%m-%d %H:%M:%S')
       || '","last":{"value":' || CAST(price AS VARCHAR) || ',"currency":"RUB"},"volume":'
       || CAST(volume AS VARCHAR) || '}' AS json
FROM ticks"""

LOG_LINES_SQL = "WITH " + JUDGED_LINES_SQL + r"""
, bars AS (
  SELECT ticker, date_trunc('minute', ts) AS window_start, min(ts) AS first_ts,
         arg_min(price, (ts, seq, source)) AS o, max(price) AS h, min(price) AS l,
         arg_max(price, (ts, seq, source)) AS c, sum(volume) AS v
  FROM ticks GROUP BY ALL
)
SELECT 'tick' AS kind, source || '#' || CAST(seq AS VARCHAR) AS ref,
       ticker || ' ' || strftime(ts, '%Y-%m-%d %H:%M:%S') || ' ' || CAST(price AS VARCHAR) || ' '
       || CAST(volume AS VARCHAR) || ' ' || currency AS text
FROM ticks
UNION ALL
SELECT 'bar', ticker || '@' || strftime(window_start, '%Y-%m-%d %H:%M:%S'),
       'OHLC1m[' || ticker || ' , ' || strftime(first_ts, '%Y-%m-%d %H:%M:%S') || ', ' || CAST(o AS VARCHAR)
       || ', ' || CAST(h AS VARCHAR) || ' ' || CAST(l AS VARCHAR) || ' ' || CAST(c AS VARCHAR) || ' '
       || CAST(v AS VARCHAR) || ']'
FROM bars"""

ROW_IDS_SQL = ("WITH " + JUDGED_LINES_SQL + ", " + DECODED_MESSAGES_CTE + """
, merged AS (SELECT * FROM ticks UNION ALL SELECT * FROM msg_ticks),
refs AS (
  SELECT DISTINCT 'tick' AS kind, source || '#' || CAST(seq AS VARCHAR) AS ref FROM merged
  UNION ALL
  SELECT DISTINCT 'bar', ticker || '@' || currency || '@' || strftime(date_trunc('minute', ts), '%Y-%m-%d %H:%M:%S') FROM merged
)
SELECT kind, ref, """ + uuid_sql("kind || '|' || ref") + " AS id FROM refs")

CLOCK_REPAIRED_BARS_SQL = "WITH " + DECODED_MESSAGES_CTE + r""", timed AS (
  SELECT d.*, CASE WHEN hour(ts) BETWEEN 1 AND 11 AND ts + INTERVAL 12 HOUR <= m."timestamp" THEN ts + INTERVAL 12 HOUR
                   WHEN hour(ts) = 12 AND ts > m."timestamp" THEN ts - INTERVAL 12 HOUR ELSE ts END AS true_ts
  FROM decoded d JOIN tick_messages m USING (topic, "partition", "offset") WHERE reason IS NULL
), ticks AS (
  SELECT ticker, currency, true_ts AS ts, price, volume, "offset" AS seq, topic || '/' || "partition" AS source, true_ts <> ts AS changed
  FROM timed
)""" + MINUTE_BARS_BODY.format(width=60).replace("FROM ticks", ", count(*) FILTER (changed) AS repaired\nFROM ticks")
