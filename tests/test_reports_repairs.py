"""Reports and repairs on small tables worked out by hand. All names, trades and amounts are made up."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest

from tickbars.operators import account_load, bars, repair
from tickbars.plans import account_jobs
from tickbars.schemas import TICK, USER_FUNDS, USER_STOCKS, USERS
from tickbars.sources import sinks

DAY = dt.datetime(2024, 3, 4, 10, tzinfo=dt.timezone.utc)


def at(minutes=0, seconds=0, days=0):
    return DAY + dt.timedelta(days=days, minutes=minutes, seconds=seconds)


def tick_rows(spark, rows):
    """Ticks from (ticker, ts, price, volume, source, seq)."""
    values = [{"ticker": t, "ts": ts, "price": D(p), "volume": v, "currency": "RUB", "source": s, "seq": n}
              for t, ts, p, v, s, n in rows]
    return spark.createDataFrame([tuple(r[f.name] for f in TICK.fields) for r in values], TICK)


@pytest.fixture
def codes(spark):
    return (spark.createDataFrame([("FXUS",), ("FXDE",)], "code string"),
            spark.createDataFrame([("RUB",), ("USD",)], "code string"))


def test_day_report(spark):
    ticks = tick_rows(spark, [
        ("FXUS", at(), "10", 2, "a", 1), ("FXUS", at(), "12", 1, "a", 2), ("FXDE", at(), "8", 4, "b", 1),
        ("FXUS", at(days=3), "9", 0, "c", 1)])
    got = {(r.ticker, r.trade_date.day): r for r in bars.day_report(ticks).collect()}
    first, other, last = got["FXUS", 4], got["FXDE", 4], got["FXUS", 7]
    assert (first.close, first.prev_close, first.trades, first.volume, first.turnover) == (D(12), None, 2, 3, D(32))
    assert first.avg_price == pytest.approx(32 / 3) and first.change_pct is None
    # Equal turnovers are ranked in ticker order.
    assert (other.turnover, other.turnover_rank, first.turnover_rank) == (D(32), 1, 2)
    assert (last.prev_close, last.change_pct, last.avg_price) == (D(12), pytest.approx(-25.0), None)


UID = "0b0e3a0c-1111-4222-8333-44445555666"


DEPOSIT, ORDER = '{"value":%s,"currency":"RUB"}', '{"tickerType":"FXUS","volume":%d}'


def test_account_load_merges_and_rejects(spark, codes, workdir):
    uid = UID + "1"
    users = [(5, uid, "Ada", "Moss"), (3, uid.upper(), "Eda", "Moss"), (7, "no uid", "Bo", "Li"), (8, UID + "2", None, "Li")]
    lots = [(1, 5, "FXUS", "1"), (2, 3, "FXUS", "1"), (3, 7, "FXUS", "1"), (4, 3, "fxus", "1"), (5, 99, "FXUS", "1")]
    lots = [{"id": i, "user_id": u, "stock": s, "price": D(p), "currency": "RUB", "quantity": 1, "deal_time": at()}
            for i, u, s, p in lots]
    funds = [{"id": 1, "user_id": 5, "value": D(1), "currency": "RUB"}, {"id": 2, "user_id": 5, "value": None, "currency": "RUB"}]
    make = lambda rows, schema: spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    tables = {"account_users": spark.createDataFrame(users, USERS), "user_stocks": make(lots, USER_STOCKS),
              "user_funds": make(funds, USER_FUNDS), "stock_codes": codes[0], "currency_codes": codes[1]}
    for name, table in tables.items():
        table.write.parquet(f"{workdir}/in/{name}.parquet")
    report = {(r.table_name, r.id): (r.status, r.user_id)
              for r in account_jobs.load_accounts(spark, f"{workdir}/in", f"{workdir}/out").collect()}
    no = ("rejected", None)
    assert report == {
        ("account_users", 5): ("merged", 3), ("account_users", 3): ("kept", 3), ("account_users", 7): no,
        ("account_users", 8): no, ("user_stocks", 1): ("kept", 3), ("user_stocks", 2): ("kept", 3),
        ("user_stocks", 3): no, ("user_stocks", 4): no, ("user_stocks", 5): no, ("user_funds", 1): ("kept", 3),
        ("user_funds", 2): no}
    quarantine = spark.read.parquet(f"{workdir}/out/quarantine/user_stocks.parquet")
    assert {r.id: r.rules for r in quarantine.collect()} == {
        3: [account_load.OWNER_REJECTED], 4: ["user_stocks.stock"], 5: ["user_stocks.user_id"]}
    # What was loaded breaks no rule, so loading it again changes nothing.
    for name in ("stock_codes", "currency_codes"):
        tables[name].write.parquet(f"{workdir}/out/{name}.parquet")
    assert account_jobs.constraint_breaks(spark, f"{workdir}/out").count() == 0
    again = account_jobs.load_accounts(spark, f"{workdir}/out", f"{workdir}/again").collect()
    assert len(again) == 4 and {r.status for r in again} == {"kept"}


def test_missing_trades_get_the_next_offsets(spark):
    same = ("FXUS", at(), "10", 1)
    files = tick_rows(spark, [(*same, "a", 1), (*same, "a", 2), (*same, "b", 1), ("FXUS", at(1), "10", 1, "b", 2),
                              ("FXDE", at(), "10", 1, "c", 1)])
    log = tick_rows(spark, [(*same, "FXUS/0", 4)])
    missing = repair.missing_trades(files, log)
    assert sorted((r.source, r.seq) for r in missing.collect()) == [("a", 2), ("b", 1), ("b", 2), ("c", 1)]
    positions = spark.createDataFrame([("FXUS", 0, 4), ("FXUS", 1, 90)], "topic string, partition int, offset long")
    added = {(r.source, r.line_no): (r.topic, r.key, r.partition, r.offset)
             for r in repair.appended_messages(missing, positions).collect()}
    assert added == {("a", 2): ("FXUS", "FXUS", 0, 5), ("b", 1): ("FXUS", "FXUS", 0, 6),
                     ("b", 2): ("FXUS", "FXUS", 0, 7), ("c", 1): ("FXDE", "FXDE", 0, 0)}


def test_late_ticks_correct_their_bars(spark):
    from pyspark.sql import functions as F
    ticks = tick_rows(spark, [
        ("FXUS", at(0, 5), "10", 1, "x", 0), ("FXUS", at(1, 0), "11", 1, "x", 1), ("FXUS", at(0, 59), "15", 2, "x", 2),
        ("FXDE", at(0, 7), "3", 4, "x", 3), ("FXUS", at(1, 30), "12", 1, "x", 4)])
    arrived = ticks.withColumn("arrived", F.timestamp_seconds(F.lit(int(at(0).timestamp())) + F.col("seq") * 3600 * 9))
    flagged = repair.flag_late_ticks(arrived)
    assert [r.seq for r in flagged.where("late").collect()] in ([2, 3], [3, 2])
    table, corrections = repair.corrected_bars(flagged)
    assert table.count() == 3
    got = {r.ticker: (r.late_ticks, r.old_close, r.old_volume, r.close, r.volume) for r in corrections.collect()}
    assert got == {"FXUS": (1, D(10), 1, D(15), 3), "FXDE": (1, None, None, D(3), 4)}


def test_rerun_removes_dates_that_vanished(spark, workdir):
    rows = spark.createDataFrame([(1, "x"), (2, "y")], "n int, day string")
    sinks.write_batch(rows, f"{workdir}/t", ["day"], "load")
    sinks.write_batch(rows, f"{workdir}/t", ["day"], "other")
    sinks.write_batch(rows.where("n = 2"), f"{workdir}/t", ["day"], "load")
    assert sorted(r.n for r in sinks.read_batches(spark, f"{workdir}/t", rows.schema).collect()) == [1, 2, 2]
    sinks.write_batch(rows.where("n = 3"), f"{workdir}/t", ["day"], "load")
    assert sorted(r.n for r in sinks.read_batches(spark, f"{workdir}/t", rows.schema).collect()) == [1, 2]
