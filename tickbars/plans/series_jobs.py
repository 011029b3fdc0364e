"""Jobs over trades in time and over the stock lots' totals, each with its result in DuckDB SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators import accounts, series
from tickbars.plans.tick_jobs import JUDGED_LINES_SQL, MINUTE_BARS_BODY, file_ticks, minute_bars
from tickbars.sources.tables import read_table


def gap_free_bars(spark: SparkSession, folder: str) -> DataFrame:
    """A one-minute bar for every minute between an instrument's first and last trade of a day."""
    return series.filled_bars(minute_bars(spark, folder))


def rolling_prices(spark: SparkSession, folder: str) -> DataFrame:
    """The average price paid in the last 30 minutes, at every moment an instrument trades."""
    return series.rolling_price(file_ticks(spark, folder))


def missed_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """The trades that happened while a feed connection was silent for ten minutes or more."""
    return series.ticks_during(series.outages(read_table(spark, folder, "feed_frames")), file_ticks(spark, folder))


def lot_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lots, units and turnover by stock, currency and day, and by every combination of them."""
    return accounts.lot_totals(read_table(spark, folder, "user_stocks"))


def sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's requests in sessions that end after 30 minutes without one."""
    return accounts.sessions(accounts.distinct_requests(read_table(spark, folder, "account_requests")))


# --- reference SQL ----------------------------------------------------------------

GAP_FREE_BARS_SQL = "WITH " + JUDGED_LINES_SQL + ", bars AS (" + MINUTE_BARS_BODY.format(width=60) + r"""
), minutes AS (
  SELECT ticker, currency, CAST(window_start AS DATE) AS trade_date,
         unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS minute
  FROM bars GROUP BY ticker, currency, CAST(window_start AS DATE)
)
SELECT m.ticker, m.currency, m.trade_date, m.minute AS window_start, m.minute + INTERVAL 1 MINUTE AS window_end,
       CASE WHEN b.window_start = m.minute THEN b."open" ELSE b."close" END AS "open",
       CASE WHEN b.window_start = m.minute THEN b.high ELSE b."close" END AS high,
       CASE WHEN b.window_start = m.minute THEN b.low ELSE b."close" END AS low, b."close",
       CASE WHEN b.window_start = m.minute THEN b.volume ELSE 0 END AS volume, b.window_start <> m.minute AS filled
FROM minutes m ASOF JOIN bars b ON m.ticker = b.ticker AND m.currency = b.currency AND m.minute >= b.window_start"""

ROLLING_PRICES_SQL = "WITH " + JUDGED_LINES_SQL + r""", sums AS (
  SELECT DISTINCT ticker, ts, count(*) OVER w AS trades, CAST(sum(volume) OVER w AS BIGINT) AS volume,
         CAST(sum(CAST(price AS DECIMAL(28,3)) * volume) OVER w AS DECIMAL(38,3)) AS turnover
  FROM ticks
  WINDOW w AS (PARTITION BY ticker ORDER BY ts RANGE BETWEEN INTERVAL '1799.999999 seconds' PRECEDING AND CURRENT ROW)
)
SELECT *, CASE WHEN volume <> 0 THEN CAST(turnover AS DOUBLE) / volume END AS vwap FROM sums"""

MISSED_TICKS_SQL = "WITH " + JUDGED_LINES_SQL + r""", gaps AS (
  SELECT conn_id, received_at AS outage_start,
         lead(received_at) OVER (PARTITION BY conn_id ORDER BY received_at) AS outage_end
  FROM feed_frames
)
SELECT conn_id, outage_start, outage_end, source, seq, ticker, ts, price, volume
FROM gaps JOIN ticks ON ts > outage_start AND ts < outage_end
WHERE outage_end - outage_start >= INTERVAL 10 MINUTE"""

LOT_TOTALS_SQL = r"""
SELECT GROUPING(stock) = 0 AS by_stock, GROUPING(currency) = 0 AS by_currency, GROUPING(deal_date) = 0 AS by_date,
       stock, currency, deal_date, count(*) AS lots, CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
       CASE WHEN GROUPING(currency) = 0 THEN CAST(coalesce(sum(price * units), 0) AS DECIMAL(38,2)) END AS turnover
FROM (SELECT stock, currency, CAST(deal_time AS DATE) AS deal_date, price, abs(CAST(quantity AS BIGINT)) AS units FROM user_stocks)
GROUP BY CUBE (stock, currency, deal_date)"""

SESSIONS_SQL = r"""
WITH requests AS (
  SELECT lower(u) AS uid, received_at, op FROM (
    SELECT trim(uid, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS u, received_at, op
    FROM (SELECT DISTINCT ON (req_id) * FROM account_requests))
  WHERE regexp_full_match(u, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
), starts AS (
  SELECT *, coalesce(received_at - lag(received_at) OVER (PARTITION BY uid ORDER BY received_at) >= INTERVAL 30 MINUTE, true) AS first
  FROM requests
), numbered AS (
  SELECT *, sum(first::INT) OVER (PARTITION BY uid ORDER BY received_at RANGE UNBOUNDED PRECEDING) AS n FROM starts
)
SELECT uid, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS requests,
       count(*) FILTER (op IN ('buy', 'sell')) AS orders
FROM numbered GROUP BY uid, n"""
