"""Text forms of times, prices, ticks and bars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_TEXT = "yyyy-MM-dd HH:mm:ss"
# Legacy message text: the hour on a 12-hour clock and no AM/PM marker, so 13:05 reads 01:05.
TIME_TEXT_12H = "yyyy-MM-dd hh:mm:ss"


def time_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, hours 00 to 23."""
    return F.date_format(ts, TIME_TEXT)


def time_text_12h(ts: Column) -> Column:
    """The same with the hour on a 12-hour clock (0 shows as 12, 13 as 01)."""
    return F.date_format(ts, TIME_TEXT_12H)


def price_text(price: Column) -> Column:
    """A decimal(19,3) price printed with exactly three decimals, e.g. '9.500', '-0.010'."""
    return price.cast("decimal(19,3)").cast("string")


def tick_line(ticker: Column, ts: Column, price: Column, volume: Column, currency: Column) -> Column:
    """The log line of one tick: ticker, time, price, volume and currency."""
    return F.concat_ws(" ", ticker, time_text(ts), price_text(price), volume.cast("string"), currency)


def bar_line(ticker: Column, first_ts: Column, open_: Column, high: Column, low: Column,
             close: Column, volume: Column) -> Column:
    """The log line of one bar: ``OHLC1m[T , time, open, high low close volume]``."""
    return F.format_string("OHLC1m[%s , %s, %s, %s %s %s %s]", ticker, time_text(first_ts),
                           price_text(open_), price_text(high), price_text(low),
                           price_text(close), volume.cast("string"))
