"""Schemas shared by the operators: flat ticks, bars and account documents."""

from pyspark.sql import types as T

PRICE = T.DecimalType(19, 3)
MONEY = T.DecimalType(19, 2)

# A validated trade. ``source`` is the file or topic-partition it came from and
# ``seq`` its line number or offset there; together they identify the trade and
# break ties between trades in the same second.
TICK = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("price", PRICE),
    T.StructField("volume", T.IntegerType()),
    T.StructField("currency", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("seq", T.LongType()),
])
TICK_COLUMNS = [f.name for f in TICK.fields]

BAR_COLUMNS = ["ticker", "currency", "window_start", "window_end", "first_ts",
               "open", "high", "low", "close", "volume"]

CURRENCY_VALUE = T.StructType([
    T.StructField("value", MONEY),
    T.StructField("currency", T.StringType()),
])
STOCK_LOT = T.StructType([
    T.StructField("tickerType", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("price", CURRENCY_VALUE),
    T.StructField("volume", T.IntegerType()),
])
ACCOUNT_USER = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
])
STOCK_LIST = T.ArrayType(STOCK_LOT)
FUND_LIST = T.ArrayType(CURRENCY_VALUE)

# Declared column types of the stored tables.
USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("uid", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
])
USER_STOCKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("stock", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("deal_time", T.TimestampType()),
])
USER_FUNDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("value", MONEY),
    T.StructField("currency", T.StringType()),
])
CODES = T.StructType([T.StructField("code", T.StringType())])

TICK_TABLE = T.StructType([T.StructField("id", T.StringType())] + list(TICK.fields)
                          + [T.StructField("trade_date", T.DateType())])
BAR_TABLE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("first_ts", T.TimestampType()),
    T.StructField("open", PRICE),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("close", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("trade_date", T.DateType()),
])
