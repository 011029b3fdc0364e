"""Account documents, uid handling, audits and sign-ups on made-up rows."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tickbars.operators import accounts as acc
from tickbars.plans import account_jobs
from tickbars.schemas import USER_FUNDS, USER_STOCKS, USERS

U1 = "0b0e3a0c-1111-4222-8333-444455556666"
U2 = "1b0e3a0c-1111-4222-8333-444455556666"


@pytest.fixture
def tables(spark):
    # Made-up users: two share one uid in different letter case; one has no rows.
    users = spark.createDataFrame([(1, U1, "Ada", "Moss"), (2, U1.upper(), "Bo", "Lind"), (3, U2, "Cy", "Ng")], USERS)
    stocks = spark.createDataFrame([
        (11, 1, "FXUS", Decimal("9.50"), "RUB", 3, dt.datetime(2024, 1, 2)),
        (10, 1, "FXDE", Decimal("2.00"), "RUB", -1, dt.datetime(2024, 1, 3)),
        (12, 9, "FXUS", Decimal("1.00"), "RUB", 1, dt.datetime(2024, 1, 3)),
    ], USER_STOCKS)
    funds = spark.createDataFrame([(21, 1, Decimal("5.00"), "RUB"), (20, 1, Decimal("7.00"), "RUB"),
                                   (22, 2, None, "usd")], USER_FUNDS)
    return users, stocks, funds


def test_lists_are_ordered_and_never_null(tables):
    users, stocks, funds = tables
    rows = {r.user_id: r for r in acc.account_lists(users, stocks, funds).collect()}
    assert [s.tickerType for s in rows[1].stocks] == ["FXDE", "FXUS"]
    assert [f.value for f in rows[1].funds] == [Decimal("7.00"), Decimal("5.00")]
    assert rows[3].stocks == [] and rows[3].funds == []
    assert rows[2].funds[0].value is None


def test_view_keeps_one_row_per_user(tables):
    users, stocks, funds = tables
    view = acc.account_view(users, stocks, funds)
    assert view.count() == 3
    r = view.where(F.col("id") == 1).first()
    assert len(r.stocks) == 2 and len(r.funds) == 2
    assert r.revenue.value == Decimal("0.00") and r.revenue.currency == "USD"


def test_uid_resolves_to_smallest_id(spark, tables):
    users, _, _ = tables
    reqs = spark.createDataFrame([(1, "get", "  " + U1.upper() + " "), (2, "get", "{" + U1 + "}"), (3, "get", None),
                                  (1, "get", "  " + U1.upper() + " ")], "req_id long, op string, uid string")
    got = {r.req_id: r for r in acc.users_by_uid(reqs, users).collect()}
    assert list(got) == [1] and got[1].user_id == 1 and got[1].uid == U1
    missing = {r.req_id: r.message for r in acc.not_found(reqs, users).collect()}
    assert missing == {2: "User {" + U1 + "} not found", 3: "User null not found"}


def test_orphans_and_constraints(spark, tables):
    users, stocks, funds = tables
    codes_s = spark.createDataFrame([("FXUS",), ("FXDE",)], "code string")
    codes_c = spark.createDataFrame([("RUB",), ("USD",), ("EUR",)], "code string")
    orphans = {(r.table_name, r.id, r.rule) for r in acc.orphans(users, stocks, funds, codes_s, codes_c).collect()}
    assert orphans == {("user_stocks", 12, "user_stocks.user_id"), ("user_funds", 22, "user_funds.currency")}
    broken = {(r.table_name, r.id, r.rule) for r in acc.constraints(users, stocks, funds).collect()}
    assert ("account_users", 1, "unique:uid") in broken and ("account_users", 2, "unique:uid") in broken
    assert ("user_funds", 22, "not_null:value") in broken
    assert not any(r[2] == "primary_key" for r in broken)


def test_signups(spark, tables):
    users, _, _ = tables
    codes = spark.createDataFrame([("FXUS",)], "code string"), spark.createDataFrame([("RUB",)], "code string")
    new = "2b0e3a0c-1111-4222-8333-444455556666"
    t0 = dt.datetime(2024, 3, 4, 10)
    reqs = spark.createDataFrame([
        (5, t0, "signup", new.upper(), '{"firstName":" Ann ","lastName":"Lee"}'),
        (6, t0 - dt.timedelta(seconds=1), "signup", new, '{"firstName":"Ann","lastName":"Early"}'),
        (7, t0, "signup", U2, '{"firstName":"X","lastName":"Y"}'),
        (8, t0, "signup", "not-a-uuid", '{"firstName":"X","lastName":"Y"}'),
        (9, t0, "signup", "3b0e3a0c-1111-4222-8333-444455556666", '{"firstName":"  ","lastName":"Y"}'),
        (10, t0, "signup", "4b0e3a0c-1111-4222-8333-444455556666", '{"firstName":1,"lastName":"Y"}'),
    ], "req_id long, received_at timestamp, op string, uid string, body string")
    judged = {r.req_id: r.reason for r in acc.judge_signups(reqs, users, *codes).collect()}
    assert judged == {5: "duplicate_uid", 6: None, 7: "uid_taken", 8: "bad_uid", 9: "bad_name", 10: "bad_body"}
    accepted = acc.accepted_signups(acc.judge_signups(reqs, users, *codes), users).collect()
    assert [(r.req_id, r.uid, r.last_name) for r in accepted] == [(6, new, "Early")]
    assert accepted[0].id > 3


def test_late_flag_across_blocks(spark):
    t0 = dt.datetime(2024, 3, 4, 10)
    rows = [(1, t0), (2, t0 + dt.timedelta(seconds=5)), (3, t0 + dt.timedelta(seconds=1)), (4, t0 + dt.timedelta(seconds=9)),
            (5, t0 + dt.timedelta(seconds=6)), (5, t0 + dt.timedelta(seconds=6))]
    reqs = spark.createDataFrame([(i, t, "get", None, None) for i, t in rows],
                                 "req_id long, received_at timestamp, op string, uid string, body string")
    got = {r.req_id: r.late for r in acc.flag_late(reqs, block=2).collect()}
    assert got == {1: False, 2: False, 3: True, 4: False, 5: True}


def test_odd_account_tables(spark, odd):
    users = spark.read.parquet(f"{odd}/account_users.parquet").count()
    assert account_jobs.account_documents(spark, odd).count() == users
    assert account_jobs.lookup_answers(spark, odd).count() > 0


def test_daily_account_estimate_within_five_percent(spark, sf001):
    from tickbars.functions.ids import normalize_uid
    reqs = spark.read.parquet(f"{sf001}/account_requests.parquet").distinct()
    exact = {r.day: (r.n, r.k) for r in reqs.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct(normalize_uid(F.col("uid"))).alias("k")).collect()}
    got = account_jobs.daily_accounts(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, k = exact[r.day]
        assert r.requests == n
        assert abs(r.accounts_est - k) <= round(0.05 * k)


def test_answers_are_written_a_few_documents_at_a_time(spark, workdir):
    # Made-up account with a long document that is asked for 60 times.
    day = dt.datetime(2024, 1, 2)
    tables = {
        "account_users": spark.createDataFrame([(1, U1, "Ada", "Moss")], USERS),
        "user_funds": spark.createDataFrame([], USER_FUNDS),
        "user_stocks": spark.createDataFrame([(k, 1, "FXUS", Decimal(k), "RUB", k, day) for k in range(2000)], USER_STOCKS),
        "account_requests": spark.range(60).select(
            (F.col("id") * 5000).alias("req_id"), F.lit(day).alias("received_at"), F.lit("get").alias("op"),
            F.lit(U1).alias("uid"), F.lit(None).cast("string").alias("body"))}
    for name, rows in tables.items():
        rows.write.parquet(f"{workdir}/{name}.parquet")
    answers = account_jobs.lookup_answers(spark, workdir)
    answers.coalesce(1).write.option("parquet.block.size", 1 << 20).parquet(f"{workdir}/answers")
    file, = Path(workdir, "answers").glob("*.parquet")
    written = pq.ParquetFile(file).metadata
    assert written.num_rows == 60
    assert max(written.row_group(k).num_rows for k in range(written.num_row_groups)) < 30
    assert spark.read.parquet(f"{workdir}/answers").select("found", F.length("account") > 100_000).distinct().count() == 1
