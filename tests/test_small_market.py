"""Whole jobs over one small made-up market and brokerage, with results worked out by hand."""

import datetime as dt
import json
import tempfile
from decimal import Decimal as D

import pytest

from tickbars.plans import account_jobs, io_jobs, message_jobs, tick_jobs
from tickbars.schemas import USER_FUNDS, USER_STOCKS, USERS

UID = "0b0e3a0c-1111-4222-8333-44445555666"
MINUTE = "date_format(window_start, 'HH:mm')"


def at(minute, second=0, hour=10):
    return dt.datetime(2024, 3, 4, hour, minute, second, tzinfo=dt.timezone.utc)


LINES = ["FXUS,20240304,100000,10.000,2", "FXUS,20240304,100030,11.000,3", "FXUS,20240304,095900,9.000,1",
         "fxus,20240304,100100,9,1", "FXDE,20240304,100000,5.5,4"]
MESSAGES = ['{"tickerType":"FXUS","time":"2024-03-04 10:00:00","last":{"value":10,"currency":"RUB"},"volume":2}',
            '{ "volume":4, "tickerType":"FXUS","time":"2024-03-04 10:00:30","last":{"value":11.5,"currency":"USD"}}', "oops"]
ORDER = '{"tickerType":"FXUS","volume":%d}'
REQUESTS = [
    (1, "signup", "3", '{"firstName":" Cy ","lastName":"Dow"}'), (2, "update", "1", '{"firstName":"Eve","lastName":"Moss"}'),
    (3, "deposit", "1", '{"value":5,"currency":"RUB"}'), (4, "get", "2", None), (5, "get", "9", None),
    (6, "buy", "1", ORDER % 4), (7, "sell", "1", ORDER % 3), (8, "sell", "1", ORDER % 4), (9, "buy", "1", ORDER % 10)]


@pytest.fixture(scope="module")
def market(spark):
    folder = tempfile.mkdtemp(prefix="tickbars-market-")

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    write("stock_codes", [("FXUS",), ("FXDE",)], "code string")
    write("currency_codes", [("RUB",), ("USD",)], "code string")
    write("tick_lines", [("a.csv", i + 1, x, at(0, hour=20)) for i, x in enumerate(LINES)],
          "source string, line_no long, line string, landed_at timestamp")
    write("tick_messages", [("FXUS", 0, i, None, x, at(i)) for i, x in enumerate(MESSAGES)],
          "topic string, partition int, offset long, key string, value string, timestamp timestamp")
    write("account_users", [(1, UID + "1", "Ada", "Moss"), (2, UID + "2", None, "Reed")], USERS)
    lots = [(1, 1, "FXUS", 5), (2, 1, "FXUS", -2), (3, 2, "fxus", 1)]
    lots = [{"id": i, "user_id": u, "stock": s, "price": D(10), "currency": "RUB", "quantity": q, "deal_time": at(0)}
            for i, u, s, q in lots]
    write("user_stocks", [tuple(r[f.name] for f in USER_STOCKS.fields) for r in lots], USER_STOCKS)
    funds = [{"id": i, "user_id": 1, "value": D(v), "currency": c} for i, v, c in [(1, 100, "RUB"), (2, 1, "RUB"), (3, 9, "USD")]]
    write("user_funds", [tuple(r[f.name] for f in USER_FUNDS.fields) for r in funds], USER_FUNDS)
    write("account_requests", [(i, at(i), op, UID + u, body) for i, op, u, body in REQUESTS],
          "req_id long, received_at timestamp, op string, uid string, body string")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.selectExpr(*columns).collect()), key=str)


def test_users_after_requests(spark, market):
    names = "id", "first_name", "last_name"
    assert rows(account_jobs.users_after_updates(spark, market), *names) == [(1, "Eve", "Moss"), (2, None, "Reed")]
    assert rows(account_jobs.users_with_signups(spark, market), *names) == [
        (1, "Ada", "Moss"), (2, None, "Reed"), (3, "Cy", "Dow")]
    document = account_jobs.new_account_documents(spark, market).first()
    assert (document.req_id, tuple(document.user), document.stocks, document.funds) == (1, (UID + "3", "Cy", "Dow"), [], [])
    assert rows(account_jobs.deposit_balance_rows(spark, market), "req_id", "fund_id") == [(3, 1), (3, 2)]


def test_lookups_keep_null_fields(spark, market):
    found, missing = account_jobs.lookup_answers(spark, market).orderBy("req_id").collect()
    account = json.loads(found.account)
    assert account["user"] == {"uid": UID + "2", "firstName": None, "lastName": "Reed"}
    assert [lot["volume"] for lot in account["stocks"]] == [1] and account["funds"] == []
    assert (missing.found, missing.account, missing.message) == (False, None, f"User {UID}9 not found")


def test_both_feeds(spark, market):
    assert rows(message_jobs.feed_comparison(spark, market), "ticker", MINUTE, "file_ticks", "file_volume", "msg_ticks",
                "msg_volume", "match") == [("FXDE", "10:00", 1, 4, 0, 0, False), ("FXUS", "09:59", 1, 1, 0, 0, False),
                                           ("FXUS", "10:00", 2, 5, 2, 6, False)]
    assert rows(message_jobs.merged_ticks(spark, market), "source", "seq") == [
        ("FXUS/0", 0), ("FXUS/0", 1), ("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("a.csv", 5)]
    given = message_jobs.row_ids(spark, market)
    # Ticks and bars read the ticks as decoded once.
    assert not [f for f in given.inputFiles() if "tick_messages" in f or "tick_lines" in f]
    ids = given.collect()
    assert {r.ref for r in ids if r.kind == "bar"} == {
        "FXDE@RUB@2024-03-04 10:00:00", "FXUS@RUB@2024-03-04 09:59:00", "FXUS@RUB@2024-03-04 10:00:00",
        "FXUS@USD@2024-03-04 10:00:00"}
    assert len({r.id for r in ids}) == len(ids) == 10


def test_messages(spark, market):
    assert rows(message_jobs.flat_message_ticks(spark, market), "offset", "time_text", "price_text", "currency") == [
        (0, "2024-03-04 10:00:00", "10.000", "RUB"), (1, "2024-03-04 10:00:30", "11.500", "USD")]
    first = int(at(0).timestamp() * 1000)
    assert rows(message_jobs.message_event_millis(spark, market), "offset", "event_ms") == [
        (0, first), (1, first + 30_000), (2, None)]
    assert rows(message_jobs.routed_messages(spark, market), "offset", "route_topic", "value") == [
        (0, "FXUS", MESSAGES[0]), (1, "FXUS", MESSAGES[1])]


def test_files(spark, market):
    audit = tick_jobs.tick_file_summary(spark, market).first()
    assert (audit.lines, audit.valid, audit.rejected, audit.bad_ticker, audit.late_lines) == (5, 4, 1, 1, 1)
    assert (audit.first_ts.minute, audit.last_ts.second) == (59, 30)
    assert rows(tick_jobs.code_usage(spark, market), "domain", "value", "valid", "rows") == [
        ("currency", "RUB", True, 5), ("currency", "USD", True, 1), ("ticker", "FXDE", True, 1),
        ("ticker", "FXUS", True, 5), ("ticker", "fxus", False, 2)]


def test_loads(spark, market):
    sent = [(r.topic, r.line_no) for r in io_jobs.files_to_topics(spark, market).collect()]
    assert sent == [("FXDE", 5), ("FXUS", 1), ("FXUS", 2), ("FXUS", 3)]
    assert rows(io_jobs.backfill(spark, market), "ticker", MINUTE, "open", "high", "low", "close", "volume") == [
        ("FXDE", "10:00", D("5.5"), D("5.5"), D("5.5"), D("5.5"), 4), ("FXUS", "09:59", D(9), D(9), D(9), D(9), 1),
        ("FXUS", "10:00", D(10), D(11), D(10), D(11), 5)]
    tapped = {r.text for r in io_jobs.tapped_load(spark, market).collect()}
    assert len(tapped) == 7 and "FXUS 2024-03-04 10:00:30 11.000 3 RUB" in tapped
    assert "OHLC1m[FXUS , 2024-03-04 10:00:00, 10.000, 11.000 10.000 11.000 5]" in tapped
