"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb

TABLES = ["tick_lines", "tick_messages", "feed_frames", "account_users", "user_stocks", "user_funds",
          "account_requests", "stock_codes", "currency_codes"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        if name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.normalize()) if v == v else "nan")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("n", str(decimal.Decimal(v).normalize()))
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return Counter(tuple(norm(x) for x in row) for row in df.collect())


def duck_rows(con, sql):
    return Counter(tuple(norm(x) for x in row) for row in con.execute(sql).fetchall())


def assert_same(df, con, sql, columns_only=None):
    cols = columns_only or df.columns
    got = spark_rows(df.select(*cols))
    rel = con.sql(sql)
    want = Counter(tuple(norm(x) for x in row) for row in rel.select(*[f'"{c}"' for c in cols]).fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
    return sum(got.values())
