"""Tick line parsing, rejects and bars on hand-made lines with known answers."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickbars.operators import bars as bar_ops
from tickbars.operators import ticks as tick_ops

# Made-up trades: a minute boundary, ties within a second at open and close, a
# repeated line, prices that sort differently as text, an afternoon time, a
# second ticker and one line for each kind of fault.
GOLDEN_LINES = [
    "FXUS,20240304,095958,9.500,4",
    "FXUS,20240304,100000,9.900,1",
    "FXUS,20240304,100000,9.800,2",
    "FXUS,20240304,100000,9.800,2",
    "FXDE,20240304,100010,2.000,7",
    "FXUS,20240304,100059,10.100,3",
    "FXUS,20240304,100059,9.950,5",
    "FXUS,20240304,100100,9.700,6",
    "FXUS,20240304,130005,9.605,8",
    "FXUS,20240304,130006,9.600,2.500",
    "ZZZZ,20240304,130007,9.600,1",
    "FXUS,20240304,1300xx,9.600,1",
    "FXUS,20240304,130009,n/a,1",
    "FXUS,20240304,130010",
]


@pytest.fixture
def codes(spark):
    return spark.createDataFrame([("FXUS",), ("FXDE",), ("FXRU",)], "code string")


@pytest.fixture
def golden(spark):
    return spark.createDataFrame([("golden.csv", i + 1, line) for i, line in enumerate(GOLDEN_LINES)],
                                 "source string, line_no long, line string")


def t(hms):
    return dt.datetime.strptime("2024-03-04 " + hms, "%Y-%m-%d %H:%M:%S")


def test_golden_bars(golden, codes):
    ticks = tick_ops.parse_ticks(golden, codes)
    got = {(r.ticker, r.window_start): r for r in bar_ops.ohlcv(ticks).collect()}
    want = [
        ("FXDE", "10:00:00", "10:00:10", "2.000", "2.000", "2.000", "2.000", 7),
        ("FXUS", "09:59:00", "09:59:58", "9.500", "9.500", "9.500", "9.500", 4),
        ("FXUS", "10:00:00", "10:00:00", "9.900", "10.100", "9.800", "9.950", 13),
        ("FXUS", "10:01:00", "10:01:00", "9.700", "9.700", "9.700", "9.700", 6),
        ("FXUS", "13:00:00", "13:00:05", "9.605", "9.605", "9.605", "9.605", 8),
    ]
    assert len(got) == len(want)
    for ticker, start, first, o, h, lo, c, v in want:
        r = got[(ticker, t(start))]
        assert r.first_ts == t(first)
        assert (r.open, r.high, r.low, r.close) == tuple(Decimal(x) for x in (o, h, lo, c))
        assert r.volume == v
        assert r.window_end == r.window_start + dt.timedelta(minutes=1)


def test_golden_rejects(golden, codes):
    rejects = {r.line_no: r.reason for r in tick_ops.rejected_lines(tick_ops.judge_lines(golden, codes)).collect()}
    assert rejects == {10: "bad_volume", 11: "bad_ticker", 12: "bad_time", 13: "bad_price", 14: "short_line"}


def test_field_rules(spark, codes):
    lines = [
        " FXUS , 20240304 ,100000, 1.5 , 3 \r",   # blanks and a carriage return around fields
        "FXUS,20240304,100000,1.5,3,MAIN,extra",  # extra trailing fields are ignored
        "fxus,20240304,100000,1.5,3",             # case matters for tickers
        "FXUS,20240230,100000,1.5,3",             # no such day
        "FXUS,20240304,240000,1.5,3",             # hour 24
        "FXUS,20240304,100000,1.2345,3",          # four decimals are never rounded
        "FXUS,20240304,100000,-0.010,3",          # negative prices are numbers
        "FXUS,20240304,100000,0,3",               # zero is a valid price
        "FXUS,20240304,100000,1.5,2147483648",    # beyond 32 bits
        "FXUS,20240304,100000,1.5,1e3",
        "FXUS,20240304,100000,1.5,12 000",
        "",
    ]
    df = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)], "source string, line_no long, line string")
    judged = {r.seq: r for r in tick_ops.judge_lines(df, codes).collect()}
    assert [judged[i].reason for i in range(1, 13)] == [
        None, None, "bad_ticker", "bad_time", "bad_time", "bad_price", None, None,
        "bad_volume", "bad_volume", "bad_volume", "short_line"]
    assert judged[1].price == Decimal("1.500") and judged[1].volume == 3
    assert judged[7].price == Decimal("-0.010")
    assert judged[8].price == Decimal("0.000")


def test_every_line_valid_or_rejected_once(spark, sf001):
    from tickbars.plans import tick_jobs
    lines = spark.read.parquet(f"{sf001}/tick_lines.parquet")
    valid = tick_jobs.parsed_ticks(spark, sf001).select("source", F.col("seq").alias("line_no"))
    rejected = tick_jobs.rejected_tick_lines(spark, sf001).select("source", "line_no")
    both = valid.unionByName(rejected)
    assert both.count() == lines.count()
    assert both.distinct().count() == lines.count()


def test_bar_laws_and_partitioning(spark, sf001):
    from tickbars.plans import tick_jobs
    ticks = tick_jobs.file_ticks(spark, sf001)
    bars = bar_ops.ohlcv(ticks)
    bad = bars.where((F.col("low") > F.col("open")) | (F.col("low") > F.col("close"))
                     | (F.col("open") > F.col("high")) | (F.col("close") > F.col("high")))
    assert bad.count() == 0
    total = ticks.agg(F.sum(F.col("volume").cast("long"))).first()[0]
    assert bars.agg(F.sum("volume")).first()[0] == total
    shuffled = bar_ops.ohlcv(ticks.repartition(17).sortWithinPartitions(F.rand(7)))
    assert bars.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(bars).count() == 0


def test_width_60_equals_minute_bars(spark, sf001):
    from tickbars.plans import tick_jobs
    ticks = tick_jobs.file_ticks(spark, sf001)
    a, b = bar_ops.ohlcv(ticks, 60), tick_jobs.minute_bars(spark, sf001)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_rollup_equals_daily_bars_from_ticks(spark, sf001):
    from tickbars.plans import tick_jobs
    ticks = tick_jobs.file_ticks(spark, sf001)
    rolled = bar_ops.daily_from_minutes(bar_ops.ohlcv(ticks)).drop("minutes")
    direct = (bar_ops.ohlcv(ticks, 86400).withColumn("trade_date", F.to_date("window_start"))
              .select("ticker", "currency", "trade_date", "first_ts", "open", "high", "low", "close", "volume"))
    assert rolled.exceptAll(direct).count() == 0 and direct.exceptAll(rolled).count() == 0


def test_unkeyed_bars_mix_instruments(golden, codes):
    rows = {r.window_start: r for r in bar_ops.ohlcv_unkeyed(tick_ops.parse_ticks(golden, codes)).collect()}
    ten = rows[t("10:00:00")]
    assert ten.ticker == "FXUS" and ten.low == Decimal("2.000") and ten.volume == 20


def test_order_violations_and_running_max(spark, codes):
    lines = ["FXUS,20240304,100005,1,1", "FXUS,20240304,100003,1,1", "bad", "FXUS,20240304,100004,1,1",
             "FXUS,20240304,100005,1,1", "FXUS,20240304,100006,1,1"]
    df = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(lines)], "source string, line_no long, line string")
    ticks = tick_ops.parse_ticks(df, codes)
    got = {r.seq: r.prev_max_ts for r in tick_ops.order_violations(ticks, block_lines=2).collect()}
    assert got == {2: t("10:00:05"), 4: t("10:00:05")}


def test_mapper_schema_is_checked_before_rows(spark, golden, codes):
    def broken(lines, c):
        return tick_ops.parse_ticks(lines, c).withColumn("volume", F.col("volume").cast("long"))

    with pytest.raises(ValueError, match="volume"):
        tick_ops.map_lines(golden, broken, codes)


def test_quantiles_within_rank_error(spark, sf001):
    from tickbars.plans import tick_jobs
    ticks = tick_jobs.file_ticks(spark, sf001)
    approx = {(r.ticker, r.trade_date): r for r in bar_ops.volume_quantiles(ticks).collect()}
    groups = ticks.withColumn("d", F.to_date("ts")).groupBy("ticker", "d").agg(
        F.sort_array(F.collect_list("volume")).alias("v")).collect()
    import math
    for g in groups:
        r = approx[(g.ticker, g.d)]
        n = len(g.v)
        assert r.ticks == n
        slack = math.ceil(0.01 * n)
        for q, got in ((0.5, r.p50), (0.99, r.p99)):
            rank = max(1, math.ceil(q * n))
            ok = {g.v[k - 1] for k in range(max(1, rank - slack), min(n, rank + slack) + 1)}
            assert got in ok


def test_odd_tables_parse(spark, odd):
    from tickbars.plans import tick_jobs
    lines = spark.read.parquet(f"{odd}/tick_lines.parquet").count()
    assert tick_jobs.parsed_ticks(spark, odd).count() + tick_jobs.rejected_tick_lines(spark, odd).count() == lines
    assert tick_jobs.minute_bars(spark, odd).count() > 0
