"""Jobs over the tick CSV lines: parsing, rejects, bars and their text forms.

The ``*_SQL`` constants state the same results in DuckDB SQL over the stored
tables registered as views under their names; the tests compare both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.functions import fields as fx
from tickbars.functions import render
from tickbars.operators import bars as bar_ops
from tickbars.operators import ticks as tick_ops
from tickbars.session import materialize, scratch_path
from tickbars.sources.sinks import write_snapshot
from tickbars.sources.tables import code_list, read_table


def judged_lines(spark: SparkSession, folder: str, keep: Sequence[str] = ()) -> DataFrame:
    lines = read_table(spark, folder, "tick_lines")
    return tick_ops.judge_lines(lines, code_list(spark, folder, "stock_codes"), keep=keep)


def file_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ticks of the tick files (source = file, seq = line number)."""
    return tick_ops.valid_ticks(judged_lines(spark, folder))


def parsed_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid tick line as a typed trade in RUB, with its file and line number."""
    return file_ticks(spark, folder)


def rejected_tick_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every line that is not a valid trade, with the first reason it fails, to a quarantine table.

    Returns the table as read back from ``out``, a new folder.
    """
    path = out or scratch_path(spark, "quarantine")
    write_snapshot(tick_ops.rejected_lines(judged_lines(spark, folder)), path)
    return spark.read.parquet(path)


def minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One OHLCV bar per instrument and non-empty UTC minute of the file ticks."""
    return bar_ops.ohlcv(file_ticks(spark, folder), 60)


def unkeyed_minute_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One bar per non-empty minute over all instruments, labelled by its first tick."""
    return bar_ops.ohlcv_unkeyed(file_ticks(spark, folder), 60)


def bars_of_width(spark: SparkSession, folder: str, width_seconds: int = 300) -> DataFrame:
    """OHLCV bars of ``width_seconds`` (a divisor of a day), five minutes by default."""
    return bar_ops.ohlcv(file_ticks(spark, folder), width_seconds)


def daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars per instrument rolled up from the one-minute bars."""
    return bar_ops.daily_from_minutes(minute_bars(spark, folder))


def bar_records(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute bars shaped as stored bar records with ids and text prices."""
    return bar_ops.export_rows(minute_bars(spark, folder))


def tick_line_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each tick line split into trimmed comma-separated fields."""
    return tick_ops.split_lines(read_table(spark, folder, "tick_lines"))


def tick_times(spark: SparkSession, folder: str) -> DataFrame:
    """The date and time fields of each line parsed into a UTC timestamp, or null."""
    lines = read_table(spark, folder, "tick_lines")
    line = F.col("line")
    return lines.select("source", "line_no", fx.parse_tick_time(fx.piece(line, 2), fx.piece(line, 3)).alias("ts"))


def tick_prices_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """The price field as exact decimal(19,3) and the volume field as int, or null."""
    lines = read_table(spark, folder, "tick_lines")
    line = F.col("line")
    return lines.select("source", "line_no", fx.parse_price(fx.piece(line, 4)).alias("price"),
                        fx.parse_volume(fx.piece(line, 5)).alias("volume"))


def code_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct instrument and currency name seen, whether it is a known code, and its row count."""
    lines = read_table(spark, folder, "tick_lines")
    stocks = read_table(spark, folder, "user_stocks")
    funds = read_table(spark, folder, "user_funds")
    seen = (lines.select(F.lit("ticker").alias("domain"), fx.piece(F.col("line"), 1).alias("value"))
            .unionByName(stocks.select(F.lit("ticker").alias("domain"), F.col("stock").alias("value")))
            .unionByName(stocks.select(F.lit("currency").alias("domain"), F.col("currency").alias("value")))
            .unionByName(funds.select(F.lit("currency").alias("domain"), F.col("currency").alias("value")))
            .where(F.col("value").isNotNull()))
    counted = seen.groupBy("domain", "value").agg(F.count(F.lit(1)).alias("rows"))
    codes = (code_list(spark, folder, "stock_codes").select(F.lit("ticker").alias("_d"), "code")
             .unionByName(code_list(spark, folder, "currency_codes").select(F.lit("currency").alias("_d"), "code")))
    known = codes
    joined = counted.join(known, (F.col("domain") == F.col("_d")) & (F.col("value") == F.col("code")), "left")
    return joined.select("domain", "value", F.col("code").isNotNull().alias("valid"), "rows")


def tick_time_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each tick's time as message text, on a 24-hour clock and in the literal 12-hour form."""
    t = file_ticks(spark, folder)
    return t.select("source", "seq", render.time_text(F.col("ts")).alias("time_text"),
                    render.time_text_12h(F.col("ts")).alias("time_text_12h"))


def instrument_ticks(spark: SparkSession, folder: str, tickers: Sequence[str] = ("VXAM",)) -> DataFrame:
    """Valid file ticks of the chosen instruments (by default the most traded one, VXAM)."""
    return tick_ops.filter_tickers(file_ticks(spark, folder), tickers)


def window_price_levels(spark: SparkSession, folder: str) -> DataFrame:
    """A caller-style function run over each instrument-minute: one row per distinct price."""
    return bar_ops.apply_window_function(file_ticks(spark, folder), bar_ops.price_levels,
                                         bar_ops.PRICE_LEVELS_SCHEMA)


def volume_quantiles_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th-percentile trade volume per instrument and day."""
    return bar_ops.volume_quantiles(file_ticks(spark, folder))


def time_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Ticks whose time goes backwards within their file and ticker."""
    return tick_ops.order_violations(file_ticks(spark, folder))


def tick_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, valid and rejected counts by reason, time range, landing time, late lines."""
    # Three branches read the judged lines; only these narrow columns are written, and lines are parsed once.
    judged = materialize(judged_lines(spark, folder, keep=("landed_at",)).select(
        "source", "seq", "ticker", "ts", "reason", "landed_at"), "judged_lines")
    violations = tick_ops.order_violations(judged.where(F.col("reason").isNull()))
    return tick_ops.file_audit(judged, violations)


def market_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each instrument's trading days: close and its change, trades, turnover, average price and rank."""
    return bar_ops.day_report(file_ticks(spark, folder))


# --- reference SQL ----------------------------------------------------------------


def uuid_sql(text: str) -> str:
    """DuckDB form of :func:`tickbars.functions.ids.uuid_from_text`."""
    h = f"md5({text})"
    return (f"(substr({h}, 1, 8) || '-' || substr({h}, 9, 4) || '-' || substr({h}, 13, 4) || '-' "
            f"|| substr({h}, 17, 4) || '-' || substr({h}, 21, 12))")



# Valid and rejected tick lines, with tick_parse's splitting and validity rules.
JUDGED_LINES_SQL = r"""
judged AS (
  SELECT source, line_no, line, landed_at, n, ticker, ts, price, volume,
    CASE WHEN n < 5 THEN 'short_line'
         WHEN NOT EXISTS (SELECT 1 FROM stock_codes c WHERE c.code = ticker) THEN 'bad_ticker'
         WHEN ts IS NULL THEN 'bad_time'
         WHEN price IS NULL THEN 'bad_price'
         WHEN volume IS NULL THEN 'bad_volume' END AS reason
  FROM (
    SELECT source, line_no, line, landed_at, len(f) AS n, f[1] AS ticker,
      CASE WHEN regexp_full_match(f[2], '[0-9]{8}')
                AND regexp_full_match(f[3], '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
           THEN try_strptime(f[2] || f[3], '%Y%m%d%H%M%S') END AS ts,
      CASE WHEN regexp_full_match(f[4], '-?[0-9]+(\.[0-9]{1,3})?')
           THEN TRY_CAST(f[4] AS DECIMAL(19,3)) END AS price,
      CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS volume
    FROM (SELECT source, line_no, line, landed_at,
                 list_transform(string_split(line, ','),
                                lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS f
          FROM tick_lines)
  )
), ticks AS (
  SELECT ticker, ts, price, volume, 'RUB' AS currency, source, line_no AS seq
  FROM judged WHERE reason IS NULL
)"""

PARSED_TICKS_SQL = "WITH " + JUDGED_LINES_SQL + "\nSELECT * FROM ticks"

REJECTED_LINES_SQL = ("WITH " + JUDGED_LINES_SQL
                      + "\nSELECT source, line_no, line, reason FROM judged WHERE reason IS NOT NULL")

# One-minute bars over the CTE ``ticks``.
MINUTE_BARS_BODY = r"""
SELECT ticker, currency, time_bucket(INTERVAL '{width} seconds', ts) AS window_start,
       time_bucket(INTERVAL '{width} seconds', ts) + INTERVAL '{width} seconds' AS window_end,
       min(ts) AS first_ts,
       arg_min(price, (ts, seq, source)) AS "open", max(price) AS high, min(price) AS low,
       arg_max(price, (ts, seq, source)) AS "close", CAST(sum(volume) AS BIGINT) AS volume
FROM ticks GROUP BY ALL"""

MINUTE_BARS_SQL = "WITH " + JUDGED_LINES_SQL + MINUTE_BARS_BODY.format(width=60)

BARS_OF_WIDTH_SQL = "WITH " + JUDGED_LINES_SQL + MINUTE_BARS_BODY.format(width=300)

UNKEYED_MINUTE_BARS_SQL = "WITH " + JUDGED_LINES_SQL + r"""
SELECT time_bucket(INTERVAL '60 seconds', ts) AS window_start,
       time_bucket(INTERVAL '60 seconds', ts) + INTERVAL '60 seconds' AS window_end,
       arg_min(ticker, (ts, seq, source)) AS ticker, arg_min(currency, (ts, seq, source)) AS currency,
       min(ts) AS first_ts, arg_min(price, (ts, seq, source)) AS "open", max(price) AS high,
       min(price) AS low, arg_max(price, (ts, seq, source)) AS "close",
       CAST(sum(volume) AS BIGINT) AS volume
FROM ticks GROUP BY ALL"""

DAILY_BARS_SQL = "WITH " + JUDGED_LINES_SQL + r"""
SELECT ticker, currency, CAST(ts AS DATE) AS trade_date, min(ts) AS first_ts,
       arg_min(price, (ts, seq, source)) AS "open", max(price) AS high, min(price) AS low,
       arg_max(price, (ts, seq, source)) AS "close", CAST(sum(volume) AS BIGINT) AS volume,
       count(DISTINCT date_trunc('minute', ts)) AS minutes
FROM ticks GROUP BY ALL"""

MARKET_DAYS_SQL = "WITH " + JUDGED_LINES_SQL + r""", days AS (
  SELECT ticker, currency, CAST(ts AS DATE) AS trade_date, arg_max(price, (ts, seq, source)) AS "close",
         count(*) AS trades, CAST(sum(volume) AS BIGINT) AS volume,
         CAST(sum(CAST(price AS DECIMAL(28,3)) * volume) AS DECIMAL(38,3)) AS turnover
  FROM ticks GROUP BY ALL
), chained AS (
  SELECT *, lag("close") OVER (PARTITION BY ticker, currency ORDER BY trade_date) AS prev_close FROM days
)
SELECT ticker, currency, trade_date, "close", prev_close,
       CASE WHEN prev_close <> 0 THEN 100 * CAST("close" - prev_close AS DOUBLE) / CAST(prev_close AS DOUBLE) END AS change_pct,
       trades, volume, turnover, CASE WHEN volume <> 0 THEN CAST(turnover AS DOUBLE) / volume END AS avg_price,
       row_number() OVER (PARTITION BY trade_date ORDER BY turnover DESC, ticker, currency) AS turnover_rank
FROM chained"""

TICK_LINE_FIELDS_SQL = r"""
SELECT source, line_no, f AS fields, CAST(len(f) AS INTEGER) AS n_fields
FROM (SELECT source, line_no, list_transform(string_split(line, ','),
                                             lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS f
      FROM tick_lines)"""

TICK_TIMES_SQL = r"""
SELECT source, line_no,
  CASE WHEN regexp_full_match(f[2], '[0-9]{8}')
            AND regexp_full_match(f[3], '([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]')
       THEN try_strptime(f[2] || f[3], '%Y%m%d%H%M%S') END AS ts
FROM (SELECT source, line_no, list_transform(string_split(line, ','),
                                             lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS f
      FROM tick_lines)"""

TICK_PRICES_VOLUMES_SQL = r"""
SELECT source, line_no,
  CASE WHEN regexp_full_match(f[4], '-?[0-9]+(\.[0-9]{1,3})?') THEN TRY_CAST(f[4] AS DECIMAL(19,3)) END AS price,
  CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS volume
FROM (SELECT source, line_no, list_transform(string_split(line, ','),
                                             lambda x: trim(x, ' ' || chr(9) || chr(13) || chr(10))) AS f
      FROM tick_lines)"""

CODE_USAGE_SQL = r"""
WITH seen AS (
  SELECT 'ticker' AS domain,
         trim(string_split(line, ',')[1], ' ' || chr(9) || chr(13) || chr(10)) AS value FROM tick_lines
  UNION ALL SELECT 'ticker', stock FROM user_stocks
  UNION ALL SELECT 'currency', currency FROM user_stocks
  UNION ALL SELECT 'currency', currency FROM user_funds
)
SELECT domain, value,
       CASE domain WHEN 'ticker' THEN value IN (SELECT code FROM stock_codes)
                   ELSE value IN (SELECT code FROM currency_codes) END AS valid,
       count(*) AS rows
FROM seen WHERE value IS NOT NULL GROUP BY domain, value"""

TICK_TIME_TEXTS_SQL = "WITH " + JUDGED_LINES_SQL + r"""
SELECT source, seq, strftime(ts, '%Y-%m-%d %H:%M:%S') AS time_text,
       strftime(ts, '%Y-%m-%d %I:%M:%S') AS time_text_12h
FROM ticks"""

INSTRUMENT_TICKS_SQL = "WITH " + JUDGED_LINES_SQL + "\nSELECT * FROM ticks WHERE ticker IN ('VXAM')"

BAR_RECORDS_SQL = "WITH " + JUDGED_LINES_SQL + ", bars AS (" + MINUTE_BARS_BODY.format(width=60) + r"""
)
SELECT """ + uuid_sql("'bar|' || ticker || '@' || currency || '@' || strftime(window_start, '%Y-%m-%d %H:%M:%S')") + """ AS id,
       ticker, currency, first_ts AS start_time, window_start,
       CAST("open" AS VARCHAR) AS "open", CAST(high AS VARCHAR) AS high,
       CAST(low AS VARCHAR) AS low, CAST("close" AS VARCHAR) AS "close", volume
FROM bars"""

WINDOW_PRICE_LEVELS_SQL = "WITH " + JUDGED_LINES_SQL + r"""
, ranked AS (
  SELECT ticker, time_bucket(INTERVAL '60 seconds', ts) AS window_start, price, volume,
         row_number() OVER (PARTITION BY ticker, time_bucket(INTERVAL '60 seconds', ts)
                            ORDER BY ts, seq, source) AS rk
  FROM ticks
)
SELECT ticker, window_start, price, count(*) AS ticks, CAST(sum(volume) AS BIGINT) AS volume,
       CAST(min(rk) AS INTEGER) AS first_rank
FROM ranked GROUP BY ALL"""

TIME_ORDER_VIOLATIONS_SQL = "WITH " + JUDGED_LINES_SQL + r"""
SELECT source, seq, ticker, ts, prev_max_ts FROM (
  SELECT source, seq, ticker, ts,
         max(ts) OVER (PARTITION BY source, ticker ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max_ts
  FROM ticks)
WHERE ts < prev_max_ts"""

TICK_FILE_SUMMARY_SQL = "WITH " + JUDGED_LINES_SQL + r"""
, late AS (
  SELECT source, count(*) AS late_lines FROM (
    SELECT source, ts, max(ts) OVER (PARTITION BY source, ticker ORDER BY seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM ticks) WHERE ts < prev GROUP BY source
)
SELECT j.source, max(landed_at) AS landed_at, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason = 'short_line') AS short_line,
       count(*) FILTER (WHERE reason = 'bad_ticker') AS bad_ticker,
       count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
       count(*) FILTER (WHERE reason = 'bad_price') AS bad_price,
       count(*) FILTER (WHERE reason = 'bad_volume') AS bad_volume,
       min(ts) FILTER (WHERE reason IS NULL) AS first_ts,
       max(ts) FILTER (WHERE reason IS NULL) AS last_ts,
       coalesce(any_value(l.late_lines), 0) AS late_lines
FROM judged j LEFT JOIN late l ON j.source = l.source
GROUP BY j.source"""
