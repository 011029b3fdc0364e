"""Bars, averages, outages, sessions and totals worked out by hand on a few made-up rows."""

import re
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tickbars.operators import accounts, bar_table, series
from tickbars.session import scratch_path
from tests.test_plans import plan_text

TICK = "ticker string, ts timestamp, price decimal(19,3), volume int, currency string, source string, seq bigint"


def at(text, day=4):
    return datetime.fromisoformat(f"2024-03-{day:02} {text}")


def ticks_of(spark, rows):
    return spark.createDataFrame([("VXAM", t, Decimal(p), v, "RUB", "f", k) for k, (t, p, v) in enumerate(rows)], TICK)


def codes(spark):
    return spark.createDataFrame([("VXAM",), ("ABCD",)], "code string")


def lines_of(spark, rows):
    return spark.createDataFrame([(s, n, line, at("20:00:00")) for s, n, line in rows],
                                 "source string, line_no long, line string, landed_at timestamp")


def bars_now(spark, root):
    return {(r.ticker, r.window_start.strftime("%H:%M")): (str(r.open), str(r.close), r.volume, r.change)
            for r in bar_table.read_bars(spark, root).collect()}


def test_new_lines_rewrite_only_the_minutes_they_touch(spark):
    root = scratch_path(spark, "bars")
    first = [("a", 1, "VXAM,20240304,100000,1.000,5"), ("a", 2, "VXAM,20240304,100130,2.000,1"), ("a", 3, "VXAM,20240304,100230,x,1")]
    bar_table.add_lines(lines_of(spark, first), codes(spark), root, "one")
    second = [("a", 4, "VXAM,20240304,100145,3.000,2"), ("b", 1, "ABCD,20240304,100000,7.000,1"), ("b", 2, "no tick")]
    for _ in range(2):  # The same load again changes nothing.
        bar_table.add_lines(lines_of(spark, second), codes(spark), root, "two")
        assert bars_now(spark, root) == {
            ("VXAM", "10:00"): ("1.000", "1.000", 5, "kept"), ("VXAM", "10:01"): ("2.000", "3.000", 3, "rewritten"),
            ("ABCD", "10:00"): ("7.000", "7.000", 1, "new")}
    written = spark.read.parquet(f"{root}/bars/rows").where("load_batch = 'two'")
    assert written.where("ticker = 'VXAM' and minute(window_start) = 0").count() == 0
    # A load without valid lines touches no minute.
    bar_table.add_lines(lines_of(spark, [("c", 1, "no tick")]), codes(spark), root, "three")
    assert {bar[-1] for bar in bars_now(spark, root).values()} == {"kept"}


def test_empty_minutes_repeat_the_last_close_within_a_day(spark):
    rows = [(at("10:00:00"), at("10:01:00"), "1", "4", "1", "3", 5), (at("10:03:00"), at("10:04:00"), "2", "2", "2", "2", 0),
            (at("09:00:00", 5), at("09:01:00", 5), "6", "6", "6", "6", 1)]
    bars = spark.createDataFrame([("VXAM", "RUB", s, e, s, *map(Decimal, p), v) for s, e, *p, v in rows], bar_table.BAR)
    got = [(r.window_start, str(r.open), str(r.close), r.volume, r.filled)
           for r in series.filled_bars(bars).orderBy("window_start").collect()]
    assert got == [(at("10:00:00"), "1.000", "3.000", 5, False), (at("10:01:00"), "3.000", "3.000", 0, True),
                   (at("10:02:00"), "3.000", "3.000", 0, True), (at("10:03:00"), "2.000", "2.000", 0, False),
                   (at("09:00:00", 5), "6.000", "6.000", 1, False)]


def test_rolling_price_equals_a_plain_loop_for_any_block(spark):
    rows = [(datetime.fromtimestamp(at("23:00:00").timestamp() + k * k * 7 % 9000), f"{k % 13}.25", k % 5) for k in range(150)]
    rows += [(at("12:00:00"), "1", 2), (at("12:30:00"), "3", 0), (at("12:29:59.999999"), "5", 1)]
    want = {}
    for t, _, _ in rows:
        own = [(Decimal(p), v) for u, p, v in rows if 0 <= (t - u).total_seconds() < 1800]
        volume, turnover = sum(v for _, v in own), sum(p * v for p, v in own)
        want[t] = len(own), volume, turnover, float(turnover) / volume if volume else None
    for block in (600, 7200, 86400):
        got = series.rolling_price(ticks_of(spark, rows), block_seconds=block).collect()
        assert {r.ts: (r.trades, r.volume, r.turnover, r.vwap) for r in got} == want and len(got) == len(want)


def test_ticks_missed_in_an_outage(spark):
    frames = spark.createDataFrame([("c1", at(t)) for t in ("10:00:00", "10:00:00", "10:10:00", "10:19:59", "10:45:00")]
                                   + [("c2", at("10:05:00"))], "conn_id string, received_at timestamp")
    silent = series.outages(frames)
    assert sorted((r.outage_start, r.outage_end) for r in silent.collect()) == [
        (at("10:00:00"), at("10:10:00")), (at("10:19:59"), at("10:45:00"))]
    ticks = ticks_of(spark, [(at(t), "1", 1) for t in ("10:00:00", "10:00:01", "10:09:59", "10:10:00", "10:15:00", "10:30:00", "10:50:00")])
    assert sorted(r.seq for r in series.ticks_during(silent, ticks).collect()) == [1, 2, 5]


UID = "0a1b2c3d-0a1b-0a1b-0a1b-0a1b2c3d4e5f"


def test_sessions_in_batch_and_as_a_stream(spark):
    rows = [(1, at("10:00:00"), "get", UID), (2, at("10:29:59"), "buy", UID.upper()), (3, at("10:59:59"), "sell", f" {UID}"),
            (4, at("10:10:00"), "get", UID), (5, at("10:00:00"), "get", "no uid"), (6, at("10:00:00"), "get", None)]
    schema = "req_id long, received_at timestamp, op string, uid string"
    want = [(UID, at("10:00:00"), at("10:29:59"), 3, 1), (UID, at("10:59:59"), at("10:59:59"), 1, 1)]
    requests = spark.createDataFrame(rows, schema)
    assert sorted(map(tuple, accounts.sessions(requests).collect())) == want
    path, out = scratch_path(spark, "requests"), scratch_path(spark, "sessions")
    for more in (rows, [(7, at("14:00:00"), "get", UID)], [(8, at("18:00:00"), "get", UID)]):
        spark.createDataFrame(more, schema).write.mode("append").parquet(path)
        stream = spark.readStream.schema(schema).parquet(path).withWatermark("received_at", "1 hour")
        accounts.sessions(stream).writeStream.format("parquet").option("checkpointLocation", f"{out}-state").outputMode("append") \
            .trigger(availableNow=True).start(out).awaitTermination()
    # The stream was stopped twice and wrote each session once, when it had ended.
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == [*want, (UID, at("14:00:00"), at("14:00:00"), 1, 0)]


def test_lot_totals_tell_stored_nulls_from_totals(spark):
    lots = spark.createDataFrame([(None, "RUB", Decimal(2), -3, at("10:00:00")), ("ABCD", "RUB", Decimal(5), 1, None),
                                  ("ABCD", None, None, 4, at("11:00:00"))],
                                 "stock string, currency string, price decimal(19,2), quantity int, deal_time timestamp")
    got = {tuple(r)[:6]: tuple(r)[6:] for r in accounts.lot_totals(lots).collect()}
    assert got[False, False, False, None, None, None] == (3, 8, None)
    assert got[True, False, False, None, None, None] == (1, 3, None)
    assert got[False, True, False, None, "RUB", None] == (2, 4, Decimal("11.00"))
    assert got[False, True, False, None, None, None] == (1, 4, Decimal("0.00"))
    assert got[False, False, True, None, None, date(2024, 3, 4)] == (2, 7, None)
    for ways in {key[:3] for key in got}:
        assert sum(v[0] for k, v in got.items() if k[:3] == ways) == 3


def test_rolling_prices_add_up_each_trade_once(spark):
    plan = plan_text(series.rolling_price(ticks_of(spark, [(at("10:00:00"), "1", 1)])), "simple")
    frames = re.findall(r"RangeFrame, ([^,]+),", plan)
    # A frame with a moving start would be added up anew for every moment.
    assert frames and set(frames) == {"unboundedpreceding$()"}
