"""Running settlement, daily worth, name versions, account estimates and clock repair on a few made-up rows."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tickbars.operators import accounts, messages
from tickbars.plans import account_jobs
from tickbars.schemas import TICK, USER_FUNDS, USER_STOCKS, USERS

UIDS = ["0b0e3a0c-1111-4222-8333-444455556666", "0b0e3a0c-1111-4222-8333-444455557777"]
REQUEST = "req_id long, received_at timestamp, op string, uid string, body string"


def at(text, day=4):
    return datetime.fromisoformat(f"2024-03-{day:02} {text}")


def order(volume, ticker="VXAM"):
    return f'{{"tickerType":"{ticker}","volume":{volume}}}'


def deposit(value, currency="RUB"):
    return f'{{"value":{value},"currency":"{currency}"}}'


def market(spark):
    """Users, balances, lots, trades and code lists."""
    ticks = [("VXAM", at("10:00:00"), "2.000", 1), ("VXAM", at("10:00:00"), "2.005", 2), ("VXAM", at("15:30:00"), "3.000", 3),
             ("VXAM", at("09:00:00", 6), "4.000", 4), ("ABCD", at("12:00:00", 6), "1.000", 5)]
    return (spark.createDataFrame([(1, UIDS[0], "Ada", "Moss"), (2, UIDS[1], "Ben", None)], USERS),
            spark.createDataFrame([(1, 1, Decimal("10.00"), "RUB"), (2, 1, Decimal("5.00"), "USD")], USER_FUNDS),
            spark.createDataFrame([(1, 1, "VXAM", Decimal(1), "RUB", 3, at("09:00:00")), (2, 2, "ABCD", None, None, 2, None)], USER_STOCKS),
            spark.createDataFrame([(t, ts, Decimal(p), 1, "RUB", "f", k) for t, ts, p, k in ticks], TICK),
            spark.createDataFrame([("VXAM",), ("ABCD",)], "code string"), spark.createDataFrame([("RUB",), ("USD",)], "code string"))


REQUESTS = [
    (1, at("09:00:00"), "buy", UIDS[0], order(1)), (2, at("10:00:00"), "buy", UIDS[0], order(4)),
    (3, at("11:00:00"), "buy", UIDS[0], order(1)), (4, at("11:30:00"), "sell", UIDS[1], order(1)),
    (5, at("16:00:00"), "sell", UIDS[0].upper(), order(7)), (6, at("16:00:00"), "deposit", UIDS[1], deposit("1.50")),
    (7, at("16:00:00"), "deposit", "no uid", deposit(1)), (8, at("16:00:00"), "buy", UIDS[0][:-1] + "0", order(1)),
    (9, at("08:00:00", 9), "deposit", UIDS[0], deposit(2, "USD")), (10, at("08:00:00", 9), "buy", UIDS[0], order(5, "VXAM")),
    (11, at("09:00:00", 9), "sell", UIDS[0], order(0))]
# status, price, balance and position after each request.
SETTLED = {
    1: ("no_price", None, "10.00", 3), 2: ("ok", "2.005", "1.98", 7), 3: ("insufficient_funds", "2.005", "1.98", 7),
    4: ("insufficient_stock", "2.005", "0.00", 0), 5: ("ok", "3.000", "22.98", 0), 6: ("ok", None, "1.50", None),
    7: ("bad_request", None, None, None), 8: ("unknown_user", "3.000", None, None), 9: ("ok", None, "7.00", None),
    10: ("ok", "4.000", "2.98", 5), 11: ("bad_amount", "4.000", "2.98", 5)}


def test_name_versions_and_the_names_of_a_time(spark):
    users = market(spark)[0]
    rows = [(1, 1, at("10:00:00"), "Ada", "Moss"), (2, 1, at("11:00:00"), "Ida", "Moss"), (4, 1, at("12:00:00"), "Eve", "Moss"),
            (3, 1, at("12:00:00"), "Zoe", "Moss"), (5, 1, at("13:00:00"), "Eve", "Moss"), (6, 1, at("14:00:00", 6), "ada", "Moss"),
            (7, 2, at("10:00:00"), "Ben", "Low")]
    updates = spark.createDataFrame(rows, "req_id long, user_id long, received_at timestamp, new_first string, new_last string")
    versions = accounts.name_versions(updates, users)
    assert sorted(tuple(r)[:3] + (r.valid_from, r.valid_to) for r in versions.collect()) == [
        (1, 1, "Ada", None, at("11:00:00")), (1, 2, "Ida", at("11:00:00"), at("12:00:00")),
        (1, 3, "Eve", at("12:00:00"), at("14:00:00", 6)), (1, 4, "ada", at("14:00:00", 6), None),
        (2, 1, "Ben", None, at("10:00:00")), (2, 2, "Ben", at("10:00:00"), None)]
    asked = [(1, 1, at("08:00:00")), (2, 1, at("10:59:59")), (3, 1, at("11:00:00")), (4, 1, at("11:00:00")), (5, 1, at("12:30:00")),
             (6, 1, at("23:00:00", 5)), (7, 1, at("15:00:00", 20)), (8, 2, at("10:00:00")), (9, 2, at("09:59:59.999999"))]
    gets = spark.createDataFrame(asked, "req_id long, user_id long, received_at timestamp")
    got = {r.req_id: r.version for r in accounts.names_at(gets, versions).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: 2, 5: 3, 6: 3, 7: 4, 8: 2, 9: 1}


def test_accounts_per_period_from_daily_sketches(spark, sf001):
    requests = spark.read.parquet(f"{sf001}/account_requests.parquet").dropDuplicates(["req_id"])
    uid = F.when(F.trim("uid").rlike("(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"), F.lower(F.trim("uid")))
    want = {}
    for name in ("week", "month"):
        exact = requests.groupBy(F.to_date(F.date_trunc(name, "received_at")).alias("start")).agg(
            F.count("*").alias("n"), F.count_distinct(uid).alias("accounts"))
        want |= {(name, r.start): (r.n, r.accounts) for r in exact.collect()}
    got = {(r.period, r.period_start): (r.requests, r.accounts_est) for r in account_jobs.accounts_by_period(spark, sf001).collect()}
    assert got.keys() == want.keys() and len(got) > 4
    for period, (n, accounts_) in want.items():
        assert got[period][0] == n and abs(got[period][1] - accounts_) <= max(1, 0.05 * accounts_)


def test_sketches_merge_in_any_grouping_and_ignore_bad_uids(spark):
    uid = F.format_string("0b0e3a0c-1111-4222-8333-%012d", F.col("id") % 20000)
    day = F.timestamp_seconds(F.lit(1709510400) + F.col("id") % 7 * 86400)  # Monday 2024-03-04 and the six days after it
    requests = spark.range(60000).select(F.col("id").alias("req_id"), day.alias("received_at"), uid.alias("uid"))
    bad = spark.createDataFrame([(-1, at("10:00:00", 12), None), (-2, at("10:00:00", 12), "no uid")], "req_id long, received_at timestamp, uid string")
    got = {(r.period, r.period_start.day): (r.requests, r.accounts_est)
           for r in accounts.accounts_per_period(accounts.daily_account_sketches(requests.union(bad))).collect()}
    assert got["week", 11] == (2, 0)
    for period, n in ((("week", 4), 60000), (("month", 1), 60002)):
        assert got[period][0] == n and abs(got[period][1] - 20000) < 1000


def test_times_of_a_twelve_hour_clock(spark):
    cases = [("01:05:00", "13:05:01", "13:05:00"), ("01:05:00", "13:04:59", "01:05:00"), ("12:05:00", "00:05:02", "00:05:00"),
             ("12:05:00", "12:05:00", "12:05:00"), ("13:00:00", "14:00:00", "13:00:00"), ("00:10:00", "13:00:00", "00:10:00"),
             ("11:59:59", "23:59:59", "23:59:59")]
    rows = spark.createDataFrame([(k, at(ts), at(seen), None) for k, (ts, seen, _) in enumerate(cases)] + [(99, None, at("10:00:00"), "bad_json")],
                                 "k int, ts timestamp, timestamp timestamp, reason string")
    got = {r.k: r.true_ts for r in messages.true_times(rows).collect()}
    assert got == {k: at(true) for k, (*_, true) in enumerate(cases)}
