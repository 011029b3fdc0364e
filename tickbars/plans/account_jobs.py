"""Jobs over the account tables and the account request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.operators import account_load
from tickbars.operators import accounts as acc
from tickbars.session import bound_long_rows, materialize, scratch_path
from tickbars.sources.sinks import write_snapshot
from tickbars.sources.tables import code_list, read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _codes(spark: SparkSession, folder: str):
    return code_list(spark, folder, "stock_codes"), code_list(spark, folder, "currency_codes")


def account_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's lots and balance rows as two lists in id order."""
    return acc.account_lists(_t(spark, folder, "account_users"), _t(spark, folder, "user_stocks"),
                             _t(spark, folder, "user_funds"))


def account_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The full account document of every user."""
    return acc.account_view(_t(spark, folder, "account_users"), _t(spark, folder, "user_stocks"),
                            _t(spark, folder, "user_funds"))


def unknown_account_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Account lookups whose uid matches no user, with the not-found message."""
    return acc.not_found(_t(spark, folder, "account_requests"), _t(spark, folder, "account_users"))


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the lot and balance tables that break a foreign key."""
    stocks, currencies = _codes(spark, folder)
    return acc.orphans(_t(spark, folder, "account_users"), _t(spark, folder, "user_stocks"),
                       _t(spark, folder, "user_funds"), stocks, currencies)


def constraint_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the account tables that break a key, not-null, length or uid rule."""
    return acc.constraints(_t(spark, folder, "account_users"), _t(spark, folder, "user_stocks"),
                           _t(spark, folder, "user_funds"))


def load_accounts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the account tables into new ones that keep every rule; return what became of each row.

    ``out`` gets a folder per table, with users of one uid merged, and beside them
    ``quarantine`` with the rejected rows of each table and the rules they break.
    """
    root = out.rstrip("/") if out else scratch_path(spark, "account_tables")
    judged = account_load.judge_rows(_t(spark, folder, "account_users"), _t(spark, folder, "user_stocks"),
                                     _t(spark, folder, "user_funds"), *_codes(spark, folder))
    for table, rows in judged.items():
        write_snapshot(account_load.loaded_rows(rows), f"{root}/{table}.parquet")
        write_snapshot(account_load.rejected_rows(rows), f"{root}/quarantine/{table}.parquet")
    return account_load.load_report(judged)


def uid_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct caller-supplied uid: whether it is UUID text and its canonical form."""
    return acc.uid_forms(_t(spark, folder, "account_requests"))


def request_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct request's body decoded into typed fields for its operation."""
    stocks, currencies = _codes(spark, folder)
    reqs = acc.distinct_requests(_t(spark, folder, "account_requests"))
    d = acc.decode_bodies(reqs, stocks, currencies)
    return d.select("req_id", "op", "ok", "first_name", "last_name", "amount", "currency", "ticker", "volume")


def request_users(spark: SparkSession, folder: str) -> DataFrame:
    """Each request whose uid resolves, with the resolved user."""
    return acc.users_by_uid(_t(spark, folder, "account_requests"), _t(spark, folder, "account_users"))


def user_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Every stock lot of an existing user, named as in the account document."""
    return acc.lots_of_known_users(_t(spark, folder, "user_stocks"), _t(spark, folder, "account_users"))


def user_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Every cash balance row of an existing user, unsummed."""
    return acc.funds_of_known_users(_t(spark, folder, "user_funds"), _t(spark, folder, "account_users"))


def deposit_balance_rows(spark: SparkSession, folder: str) -> DataFrame:
    """For each valid deposit request, the user's stored balance rows in the deposit's currency."""
    stocks, currencies = _codes(spark, folder)
    reqs = acc.distinct_requests(_t(spark, folder, "account_requests").where(F.col("op") == "deposit"))
    d = acc.decode_bodies(reqs, stocks, currencies).where(F.col("ok"))
    r = acc.resolve_uids(d.drop("first_name", "last_name"), _t(spark, folder, "account_users"))
    r = r.where(F.col("user_id").isNotNull()).select("req_id", "user_id", "currency")
    funds = _t(spark, folder, "user_funds").select(F.col("id").alias("fund_id"), "user_id", "currency", "value")
    return r.join(funds, ["user_id", "currency"]).select("req_id", "fund_id", "user_id", "currency", "value")


def user_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's lots netted into one position per instrument."""
    stocks, _ = _codes(spark, folder)
    return acc.positions(_t(spark, folder, "user_stocks"), _t(spark, folder, "account_users"), stocks)


def clean_request_log(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request id, flagged when logged out of time order."""
    return acc.flag_late(_t(spark, folder, "account_requests"))


def daily_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: exact request count and estimated distinct valid account uids."""
    return acc.daily_active_accounts(_t(spark, folder, "account_requests"))


def judged_signups(spark: SparkSession, folder: str) -> DataFrame:
    stocks, currencies = _codes(spark, folder)
    return acc.judge_signups(_t(spark, folder, "account_requests"), _t(spark, folder, "account_users"),
                             stocks, currencies)


def signup_users(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted sign-ups with their new user ids."""
    return acc.accepted_signups(judged_signups(spark, folder), _t(spark, folder, "account_users"))


def new_account_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The new-account document of each accepted sign-up."""
    return acc.new_accounts(signup_users(spark, folder))


def lookup_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Every 'get' request answered with the account document or a not-found message.

    Documents can be very long, so Parquet writes of the session look at their size after every row from here on.
    """
    bound_long_rows(spark)
    return acc.lookups(_t(spark, folder, "account_requests"), _t(spark, folder, "account_users"),
                       _t(spark, folder, "user_stocks"), _t(spark, folder, "user_funds"))


def name_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every version of each user's names, when it was valid and how many lookups came in that time.

    ``out`` gets ``history`` and ``answers``, the names that each resolved lookup would have seen.
    """
    root, users = out.rstrip("/") if out else scratch_path(spark, "names"), _t(spark, folder, "account_users")
    requests = _t(spark, folder, "account_requests")
    versions = materialize(acc.name_versions(acc.applicable_updates(requests, users, *_codes(spark, folder)), users), "versions")
    gets = acc.resolve_uids(acc.distinct_requests(requests.where("op = 'get'")), users).where("user_id is not null")
    write_snapshot(acc.names_at(gets, versions), f"{root}/answers")
    asked = spark.read.parquet(f"{root}/answers").groupBy("user_id", "version").agg(F.count("*").alias("gets"))
    write_snapshot(versions.join(asked, ["user_id", "version"], "left").fillna(0, ["gets"]), f"{root}/history")
    return spark.read.parquet(f"{root}/history")


def accounts_by_period(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Requests and estimated accounts per week and month, from the daily summaries stored in ``out``."""
    path = out or scratch_path(spark, "daily_accounts")
    write_snapshot(acc.daily_account_sketches(acc.distinct_requests(_t(spark, folder, "account_requests"))), path)
    return acc.accounts_per_period(spark.read.parquet(path))


# --- reference SQL ----------------------------------------------------------------

DISTINCT_REQUESTS_CTE = r"""
reqs AS (SELECT DISTINCT ON (req_id) * FROM account_requests),
norm AS (
  SELECT *, CASE WHEN regexp_full_match(trim(uid, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)),
                         '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                 THEN lower(trim(uid, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) END AS uid_norm
  FROM reqs
),
owners AS (
  SELECT lower(u.uid) AS uid_key, u.id AS user_id, u.first_name, u.last_name
  FROM account_users u
  JOIN (SELECT lower(uid) AS k, min(id) AS id FROM account_users GROUP BY 1) m ON m.id = u.id
),
resolved AS (SELECT n.*, o.user_id, o.first_name, o.last_name FROM norm n LEFT JOIN owners o ON n.uid_norm = o.uid_key)"""

LISTS_CTE = r"""
lots AS (
  SELECT user_id, list({'tickerType': stock, 'time': deal_time, 'price': {'value': price, 'currency': currency},
                        'volume': quantity} ORDER BY id) AS stocks
  FROM user_stocks GROUP BY user_id
),
cash AS (
  SELECT user_id, list({'value': value, 'currency': currency} ORDER BY id) AS funds
  FROM user_funds GROUP BY user_id
)"""

ACCOUNT_LISTS_SQL = "WITH " + LISTS_CTE + r"""
SELECT u.id AS user_id, coalesce(l.stocks, []) AS stocks, coalesce(c.funds, []) AS funds
FROM (SELECT DISTINCT id FROM account_users) u LEFT JOIN lots l ON l.user_id = u.id
LEFT JOIN cash c ON c.user_id = u.id"""

ACCOUNT_DOCUMENTS_SQL = "WITH " + LISTS_CTE + r"""
SELECT u.id, {'uid': u.uid, 'firstName': u.first_name, 'lastName': u.last_name} AS "user",
       coalesce(l.stocks, []) AS stocks, coalesce(c.funds, []) AS funds,
       {'value': CAST(0 AS DECIMAL(19,2)), 'currency': 'USD'} AS revenue
FROM account_users u LEFT JOIN lots l ON l.user_id = u.id LEFT JOIN cash c ON c.user_id = u.id"""

UNKNOWN_ACCOUNT_LOOKUPS_SQL = "WITH " + DISTINCT_REQUESTS_CTE + r"""
SELECT req_id, uid, 'User ' || coalesce(uid, 'null') || ' not found' AS message
FROM resolved WHERE op = 'get' AND user_id IS NULL"""

ORPHAN_ROWS_SQL = r"""
SELECT 'user_stocks' AS table_name, id, 'user_stocks.user_id' AS rule FROM user_stocks
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM account_users)
UNION ALL SELECT 'user_stocks', id, 'user_stocks.stock' FROM user_stocks
  WHERE stock IS NOT NULL AND stock NOT IN (SELECT code FROM stock_codes)
UNION ALL SELECT 'user_stocks', id, 'user_stocks.currency' FROM user_stocks
  WHERE currency IS NOT NULL AND currency NOT IN (SELECT code FROM currency_codes)
UNION ALL SELECT 'user_funds', id, 'user_funds.user_id' FROM user_funds
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM account_users)
UNION ALL SELECT 'user_funds', id, 'user_funds.currency' FROM user_funds
  WHERE currency IS NOT NULL AND currency NOT IN (SELECT code FROM currency_codes)"""

CONSTRAINT_BREAKS_SQL = r"""
SELECT 'account_users' AS table_name, id, 'not_null:id' AS rule FROM account_users WHERE id IS NULL
UNION ALL SELECT 'account_users', id, 'not_null:uid' FROM account_users WHERE uid IS NULL
UNION ALL SELECT 'account_users', id, 'not_null:first_name' FROM account_users WHERE first_name IS NULL
UNION ALL SELECT 'account_users', id, 'not_null:last_name' FROM account_users WHERE last_name IS NULL
UNION ALL SELECT 'account_users', id, 'length:first_name' FROM account_users WHERE length(first_name) > 64
UNION ALL SELECT 'account_users', id, 'length:last_name' FROM account_users WHERE length(last_name) > 64
UNION ALL SELECT 'account_users', id, 'uuid:uid' FROM account_users
  WHERE uid IS NOT NULL AND NOT regexp_full_match(uid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
UNION ALL SELECT 'account_users', id, 'unique:uid' FROM account_users
  WHERE lower(uid) IN (SELECT lower(uid) FROM account_users GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'account_users', id, 'primary_key' FROM account_users
  WHERE id IN (SELECT id FROM account_users GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'user_stocks', id, 'not_null:' || c FROM (
  SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN user_id IS NULL THEN 'user_id' END,
                     CASE WHEN stock IS NULL THEN 'stock' END, CASE WHEN price IS NULL THEN 'price' END,
                     CASE WHEN currency IS NULL THEN 'currency' END, CASE WHEN quantity IS NULL THEN 'quantity' END,
                     CASE WHEN deal_time IS NULL THEN 'deal_time' END]) AS c FROM user_stocks) WHERE c IS NOT NULL
UNION ALL SELECT 'user_stocks', id, 'length:stock' FROM user_stocks WHERE length(stock) > 8
UNION ALL SELECT 'user_stocks', id, 'length:currency' FROM user_stocks WHERE length(currency) > 8
UNION ALL SELECT 'user_stocks', id, 'primary_key' FROM user_stocks
  WHERE id IN (SELECT id FROM user_stocks GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'user_funds', id, 'not_null:' || c FROM (
  SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN user_id IS NULL THEN 'user_id' END,
                     CASE WHEN value IS NULL THEN 'value' END, CASE WHEN currency IS NULL THEN 'currency' END]) AS c
  FROM user_funds) WHERE c IS NOT NULL
UNION ALL SELECT 'user_funds', id, 'length:currency' FROM user_funds WHERE length(currency) > 8
UNION ALL SELECT 'user_funds', id, 'primary_key' FROM user_funds
  WHERE id IN (SELECT id FROM user_funds GROUP BY 1 HAVING count(*) > 1)"""

UID_CHECKS_SQL = r"""
SELECT raw, n IS NOT NULL AS valid, n AS uid FROM (
  SELECT raw, CASE WHEN regexp_full_match(trim(raw, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)),
                         '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                   THEN lower(trim(raw, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) END AS n
  FROM (SELECT DISTINCT uid AS raw FROM account_requests WHERE uid IS NOT NULL))"""

REQUEST_USERS_SQL = "WITH " + DISTINCT_REQUESTS_CTE + r"""
SELECT req_id, uid_norm AS uid, user_id, first_name, last_name FROM resolved WHERE user_id IS NOT NULL"""

USER_LOTS_SQL = r"""
SELECT user_id, id AS lot_id, stock AS ticker_type, deal_time AS time, price, currency, quantity AS volume
FROM user_stocks WHERE user_id IN (SELECT id FROM account_users)"""

USER_BALANCES_SQL = r"""
SELECT user_id, id AS fund_id, value, currency FROM user_funds WHERE user_id IN (SELECT id FROM account_users)"""

USER_POSITIONS_SQL = r"""
SELECT user_id, stock, CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS lots
FROM user_stocks
WHERE quantity IS NOT NULL AND user_id IN (SELECT id FROM account_users) AND stock IN (SELECT code FROM stock_codes)
GROUP BY ALL"""

CLEAN_REQUEST_LOG_SQL = r"""
SELECT req_id, received_at, op, uid, body,
       coalesce(received_at < max(received_at) OVER (ORDER BY req_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                false) AS late
FROM (SELECT DISTINCT ON (req_id) * FROM account_requests)"""

# Request bodies decoded per operation, over the CTE ``norm`` of distinct requests.
BODIES_CTE = r"""
bodies AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
                      AND trim(body, ' ' || chr(9) || chr(10) || chr(13)) LIKE '{%}' THEN body END AS j
  FROM norm
), fields AS (
  SELECT *,
    CASE WHEN json_type(j, '$.firstName') = 'VARCHAR' THEN j ->> '$.firstName' END AS b_first,
    CASE WHEN json_type(j, '$.lastName') = 'VARCHAR' THEN j ->> '$.lastName' END AS b_last,
    CASE WHEN json_type(j, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN TRY_CAST(CAST(json_extract(j, '$.value') AS VARCHAR) AS DECIMAL(38,18))
         WHEN json_type(j, '$.value') = 'VARCHAR' THEN TRY_CAST(trim(j ->> '$.value') AS DECIMAL(38,18)) END AS b_amount,
    CASE WHEN json_type(j, '$.currency') = 'VARCHAR' THEN j ->> '$.currency' END AS b_currency,
    CASE WHEN json_type(j, '$.tickerType') = 'VARCHAR' THEN j ->> '$.tickerType' END AS b_ticker,
    CASE WHEN json_type(j, '$.volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN TRY_CAST(CAST(json_extract(j, '$.volume') AS VARCHAR) AS DECIMAL(38,18))
         WHEN json_type(j, '$.volume') = 'VARCHAR' THEN TRY_CAST(trim(j ->> '$.volume') AS DECIMAL(38,18)) END AS b_vnum
  FROM bodies
), decoded AS (
  SELECT *,
    CASE WHEN b_vnum = floor(b_vnum) AND b_vnum BETWEEN -2147483648 AND 2147483647
         THEN CAST(b_vnum AS INTEGER) END AS b_volume
  FROM fields
), judged_bodies AS (
  SELECT *,
    CASE WHEN op = 'get' THEN true
         WHEN op IN ('signup', 'update') THEN j IS NOT NULL AND b_first IS NOT NULL AND b_last IS NOT NULL
         WHEN op = 'deposit' THEN j IS NOT NULL AND b_amount IS NOT NULL
                                  AND coalesce(b_currency IN (SELECT code FROM currency_codes), false)
         WHEN op IN ('buy', 'sell') THEN j IS NOT NULL AND b_volume IS NOT NULL
                                  AND coalesce(b_ticker IN (SELECT code FROM stock_codes), false)
         ELSE false END AS ok
  FROM decoded
)"""

REQUEST_BODIES_SQL = "WITH " + DISTINCT_REQUESTS_CTE + ", " + BODIES_CTE + r"""
SELECT req_id, op, ok,
       CASE WHEN ok AND op IN ('signup', 'update') THEN b_first END AS first_name,
       CASE WHEN ok AND op IN ('signup', 'update') THEN b_last END AS last_name,
       CASE WHEN ok AND op = 'deposit' THEN b_amount END AS amount,
       CASE WHEN ok AND op = 'deposit' THEN b_currency END AS currency,
       CASE WHEN ok AND op IN ('buy', 'sell') THEN b_ticker END AS ticker,
       CASE WHEN ok AND op IN ('buy', 'sell') THEN b_volume END AS volume
FROM judged_bodies"""

DEPOSIT_BALANCE_ROWS_SQL = "WITH " + DISTINCT_REQUESTS_CTE.replace(
    "resolved AS (SELECT n.*", "resolved AS (SELECT n.* EXCLUDE (uid_norm), n.uid_norm") + ", " + BODIES_CTE.replace(
    "FROM norm\n", "FROM resolved\n") + r"""
SELECT r.req_id, f.id AS fund_id, r.user_id, f.currency, f.value
FROM judged_bodies r JOIN user_funds f ON f.user_id = r.user_id AND f.currency = r.b_currency
WHERE r.op = 'deposit' AND r.ok AND r.user_id IS NOT NULL"""

SIGNUP_CTE = r"""
su AS (
  SELECT req_id, received_at, uid_norm, b_first, b_last, ok,
         trim(b_first, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS f1,
         trim(b_last, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS l1
  FROM judged_bodies WHERE op = 'signup'
), su_judged AS (
  SELECT *, CASE WHEN uid_norm IS NULL THEN 'bad_uid' WHEN NOT ok THEN 'bad_body'
                 WHEN length(f1) = 0 OR length(l1) = 0 OR length(f1) > 64 OR length(l1) > 64 THEN 'bad_name'
                 WHEN uid_norm IN (SELECT lower(uid) FROM account_users WHERE uid IS NOT NULL) THEN 'uid_taken' END AS r0
  FROM su
), su_first AS (
  SELECT *, CASE WHEN r0 IS NULL AND row_number() OVER (PARTITION BY uid_norm, r0 IS NULL
                                                        ORDER BY received_at, req_id) > 1
                 THEN 'duplicate_uid' ELSE r0 END AS reason
  FROM su_judged
), accepted AS (
  SELECT req_id, uid_norm AS uid, f1 AS first_name, l1 AS last_name,
         (SELECT max(id) FROM account_users) + 1 + req_id - min(req_id) OVER () AS id
  FROM su_first WHERE reason IS NULL
)"""

SIGNUP_USERS_SQL = ("WITH " + DISTINCT_REQUESTS_CTE + ", " + BODIES_CTE + ", " + SIGNUP_CTE
                    + "\nSELECT req_id, id, uid, first_name, last_name FROM accepted")


def load_signups(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Accept sign-ups, quarantine rejected ones with a reason, write a new users snapshot.

    Returns the accepted sign-ups with their new ids. The stored users table is
    left unchanged; the new snapshot is written beside the quarantine.
    """
    root = out.rstrip("/") if out else scratch_path(spark, "signups")
    users = _t(spark, folder, "account_users")
    judged = judged_signups(spark, folder)
    write_snapshot(judged.select("req_id", "received_at", "uid", "uid_norm", "first_name", "last_name", "reason"),
                   f"{root}/judged")
    judged = spark.read.parquet(f"{root}/judged")
    accepted = acc.accepted_signups(judged, users)
    write_snapshot(acc.rejected_signups(judged), f"{root}/rejected")
    write_snapshot(acc.insert_users(users, accepted).drop("is_new"), f"{root}/users")
    return accepted


def users_with_signups(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The new users table after the accepted sign-ups are inserted, read back from its snapshot."""
    root = out.rstrip("/") if out else scratch_path(spark, "user_insert")
    users = _t(spark, folder, "account_users")
    accepted = acc.accepted_signups(judged_signups(spark, folder), users)
    write_snapshot(acc.insert_users(users, accepted), f"{root}/users")
    return spark.read.parquet(f"{root}/users")


def users_after_updates(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The new users table with each user's latest valid name update applied, read back from its snapshot."""
    root = out.rstrip("/") if out else scratch_path(spark, "user_update")
    stocks, currencies = _codes(spark, folder)
    updated = acc.apply_updates(_t(spark, folder, "account_requests"), _t(spark, folder, "account_users"),
                                stocks, currencies)
    write_snapshot(updated, f"{root}/users")
    return spark.read.parquet(f"{root}/users")

USERS_WITH_SIGNUPS_SQL = ("WITH " + DISTINCT_REQUESTS_CTE + ", " + BODIES_CTE + ", " + SIGNUP_CTE + """
SELECT id, uid, first_name, last_name, false AS is_new FROM account_users
UNION ALL SELECT id, uid, first_name, last_name, true FROM accepted""")

NEW_ACCOUNT_DOCUMENTS_SQL = ("WITH " + DISTINCT_REQUESTS_CTE + ", " + BODIES_CTE + ", " + SIGNUP_CTE + """
SELECT req_id, {'uid': uid, 'firstName': first_name, 'lastName': last_name} AS "user",
       [] AS stocks, [] AS funds, {'value': CAST(0 AS DECIMAL(19,2)), 'currency': 'USD'} AS revenue
FROM accepted""")

USERS_AFTER_UPDATES_SQL = ("WITH " + DISTINCT_REQUESTS_CTE.replace(
    "resolved AS (SELECT n.*, o.user_id, o.first_name, o.last_name",
    "resolved AS (SELECT n.* EXCLUDE (uid_norm), n.uid_norm, o.user_id") + ", " + BODIES_CTE.replace(
    "FROM norm\n", "FROM resolved\n") + r"""
, upd AS (
  SELECT user_id, received_at, req_id, trim(b_first, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS f1,
         trim(b_last, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS l1
  FROM judged_bodies WHERE op = 'update' AND ok AND user_id IS NOT NULL
), win AS (
  SELECT user_id, arg_max(f1, (received_at, req_id)) AS f1, arg_max(l1, (received_at, req_id)) AS l1
  FROM upd WHERE length(f1) BETWEEN 1 AND 64 AND length(l1) BETWEEN 1 AND 64 GROUP BY user_id
)
SELECT u.id, u.uid, CASE WHEN w.user_id IS NULL THEN u.first_name ELSE w.f1 END AS first_name,
       CASE WHEN w.user_id IS NULL THEN u.last_name ELSE w.l1 END AS last_name
FROM account_users u LEFT JOIN win w ON w.user_id = u.id""")

NAME_HISTORY_SQL = USERS_AFTER_UPDATES_SQL[:USERS_AFTER_UPDATES_SQL.index(", win AS (")] + r""", names AS (
  SELECT id AS user_id, NULL AS valid_from, first_name, last_name FROM account_users
  UNION ALL
  SELECT user_id, received_at, arg_max(f1, req_id), arg_max(l1, req_id) FROM upd
  WHERE length(f1) BETWEEN 1 AND 64 AND length(l1) BETWEEN 1 AND 64 GROUP BY user_id, received_at
), changes AS (
  SELECT *, lag(first_name) OVER w AS old_first, lag(last_name) OVER w AS old_last
  FROM names WINDOW w AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
), versions AS (
  SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS version, first_name, last_name, valid_from,
         lead(valid_from) OVER w AS valid_to
  FROM changes WHERE valid_from IS NULL OR first_name IS DISTINCT FROM old_first OR last_name IS DISTINCT FROM old_last
  WINDOW w AS (PARTITION BY user_id ORDER BY valid_from NULLS FIRST)
)
SELECT v.*, count(r.req_id) AS gets
FROM versions v LEFT JOIN resolved r ON r.op = 'get' AND r.user_id = v.user_id
  AND (v.valid_from IS NULL OR r.received_at >= v.valid_from) AND (v.valid_to IS NULL OR r.received_at < v.valid_to)
GROUP BY ALL"""
