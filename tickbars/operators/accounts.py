"""Account documents, lookups and audits over users, stock lots and cash balances.

Request logs may repeat a request (same ``req_id``); every operator that reads
the log first keeps one row per ``req_id``. Account ids (``uid``) are compared
in canonical lower-case form. When several users share a uid, the one with the
smallest id answers for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions import ids
from tickbars.functions import json_bodies as jb
from tickbars.schemas import FUND_LIST, MONEY, STOCK_LIST
from tickbars.sources.tables import mark_known

NAME_MAX = 64
CODE_MAX = 8


# --- the request log -----------------------------------------------------------------

def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``req_id``; rows with one req_id are copies of one request.

    Because the copies are identical, a distinct over all columns keeps the
    same rows as a per-id choice, and plans as a map-side-combined hash
    aggregate instead of a sort-based ``first`` per id.
    """
    return requests.distinct()


def uid_forms(requests: DataFrame) -> DataFrame:
    """Each distinct non-null uid text: whether it is UUID text and its canonical form."""
    raw = requests.select(F.col("uid").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    norm = ids.normalize_uid(F.col("raw"))
    return raw.select("raw", norm.isNotNull().alias("valid"), norm.alias("uid"))


def decode_bodies(requests: DataFrame, stock_codes: DataFrame, currency_codes: DataFrame) -> DataFrame:
    """Typed body fields per request and ``ok``, whether the op's needs are all met.

    signup/update need string firstName and lastName; deposit a numeric value and
    a known currency; buy/sell a known tickerType and a whole 32-bit volume; get
    needs nothing. Unused or failed fields are null.
    """
    v = jb.parse_body(F.col("body"))
    staged = requests.withColumn("_v", v).withColumns({
        "_first": jb.string_field(F.col("_v"), "firstName"),
        "_last": jb.string_field(F.col("_v"), "lastName"),
        "_amount": jb.number_field(F.col("_v"), "value"),
        "_currency": jb.string_field(F.col("_v"), "currency"),
        "_ticker": jb.string_field(F.col("_v"), "tickerType"),
        "_volume": jb.int_field(F.col("_v"), "volume"),
    })
    staged = mark_known(staged, F.col("_ticker"), stock_codes, "_ticker_ok")
    staged = mark_known(staged, F.col("_currency"), currency_codes, "_currency_ok")
    op = F.col("op")
    names = op.isin("signup", "update")
    money = op == "deposit"
    order = op.isin("buy", "sell")
    has_obj = F.col("_v").isNotNull()
    ok = (F.when(op == "get", F.lit(True))
          .when(names, has_obj & F.col("_first").isNotNull() & F.col("_last").isNotNull())
          .when(money, has_obj & F.col("_amount").isNotNull() & F.col("_currency_ok"))
          .when(order, has_obj & F.col("_ticker_ok") & F.col("_volume").isNotNull())
          .otherwise(F.lit(False)))
    staged = staged.withColumn("ok", ok)
    good = F.col("ok")
    return staged.select(
        *[c for c in requests.columns],
        "ok",
        F.when(good & names, F.col("_first")).alias("first_name"),
        F.when(good & names, F.col("_last")).alias("last_name"),
        F.when(good & money, F.col("_amount")).alias("amount"),
        F.when(good & money, F.col("_currency")).alias("currency"),
        F.when(good & order, F.col("_ticker")).alias("ticker"),
        F.when(good & order, F.col("_volume")).alias("volume"),
    )


# --- resolving uids -------------------------------------------------------------------

def uid_owners(users: DataFrame) -> DataFrame:
    """``uid_key`` (lower-cased uid) -> the smallest user id holding it, with that user's names."""
    owner = users.groupBy(F.lower("uid").alias("uid_key")).agg(F.min("id").alias("user_id"))
    return owner.join(users.select(F.col("id").alias("user_id"), "first_name", "last_name"),
                      "user_id").select("uid_key", "user_id", "first_name", "last_name")


def resolve_uids(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Requests with ``uid_norm`` (canonical uid or null) and, when it resolves, the user's id and names.

    A left join: unresolved requests keep null ``user_id``. The most active
    account makes one join key hot; adaptive execution splits that partition.
    """
    staged = requests.withColumn("uid_norm", ids.normalize_uid(F.col("uid")))
    owners = uid_owners(users)
    return staged.join(owners, staged["uid_norm"] == owners["uid_key"], "left").drop("uid_key")


def users_by_uid(requests: DataFrame, users: DataFrame) -> DataFrame:
    """One row per request whose uid resolves: req_id, canonical uid, user id and names."""
    resolved = resolve_uids(distinct_requests(requests), users)
    return (resolved.where(F.col("user_id").isNotNull())
            .select("req_id", F.col("uid_norm").alias("uid"), "user_id", "first_name", "last_name"))


# --- child rows and documents -----------------------------------------------------------

def lots_of_known_users(stocks: DataFrame, users: DataFrame) -> DataFrame:
    """Stock lots of existing users, fields named as in the account document."""
    known = stocks.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return known.select("user_id", F.col("id").alias("lot_id"), F.col("stock").alias("ticker_type"),
                        F.col("deal_time").alias("time"), "price", "currency",
                        F.col("quantity").alias("volume"))


def funds_of_known_users(funds: DataFrame, users: DataFrame) -> DataFrame:
    """Cash balance rows of existing users, unsummed."""
    known = funds.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    return known.select("user_id", F.col("id").alias("fund_id"), "value", "currency")


def _empty(array_type) -> Column:
    return F.array().cast(array_type)


def account_lists(users: DataFrame, stocks: DataFrame, funds: DataFrame) -> DataFrame:
    """Per user id: lots and balance rows as lists in id order; empty lists, never null.

    Each child table is gathered per user first and then joined, so lots and
    balances never multiply each other.
    """
    lot = F.struct(F.col("id"), F.struct(
        F.col("stock").alias("tickerType"), F.col("deal_time").alias("time"),
        F.struct(F.col("price").alias("value"), F.col("currency").alias("currency")).alias("price"),
        F.col("quantity").alias("volume")).alias("lot"))
    lots = (stocks.groupBy("user_id").agg(F.array_sort(F.collect_list(lot)).alias("_l"))
            .select("user_id", F.transform("_l", lambda x: x["lot"]).alias("stocks")))
    fund = F.struct(F.col("id"), F.struct(F.col("value"), F.col("currency")).alias("fund"))
    cash = (funds.groupBy("user_id").agg(F.array_sort(F.collect_list(fund)).alias("_f"))
            .select("user_id", F.transform("_f", lambda x: x["fund"]).alias("funds")))
    ids_ = users.select(F.col("id").alias("user_id"))
    return (ids_.join(lots, "user_id", "left").join(cash, "user_id", "left")
            .select("user_id", F.coalesce("stocks", _empty(STOCK_LIST)).alias("stocks"),
                    F.coalesce("funds", _empty(FUND_LIST)).alias("funds")))


def revenue() -> Column:
    """Revenue is not computed by the account model; it is always 0.00 USD."""
    return F.struct(F.lit(0).cast(MONEY).alias("value"), F.lit("USD").alias("currency"))


def user_struct(uid: Column, first: Column, last: Column) -> Column:
    return F.struct(uid.alias("uid"), first.alias("firstName"), last.alias("lastName"))


def account_view(users: DataFrame, stocks: DataFrame, funds: DataFrame) -> DataFrame:
    """The account document of every user row: user, lots, balances and revenue."""
    lists = account_lists(users.select("id").distinct(), stocks, funds)
    return (users.join(lists, users["id"] == lists["user_id"], "left")
            .select("id", user_struct(F.col("uid"), F.col("first_name"), F.col("last_name")).alias("user"),
                    F.coalesce("stocks", _empty(STOCK_LIST)).alias("stocks"),
                    F.coalesce("funds", _empty(FUND_LIST)).alias("funds"),
                    revenue().alias("revenue")))


def not_found_message(uid: Column) -> Column:
    return F.concat(F.lit("User "), F.coalesce(uid, F.lit("null")), F.lit(" not found"))


def lookups(requests: DataFrame, users: DataFrame, stocks: DataFrame, funds: DataFrame) -> DataFrame:
    """Answer every distinct 'get' request with the account document as JSON, or a not-found message.

    Documents are built only for users that some request resolves to. The answers to a very active user hold a long
    document many times, so each block of request ids gets its own copy and many tasks share these answers.
    """
    gets = distinct_requests(requests.where(F.col("op") == "get"))
    resolved = resolve_uids(gets, users).withColumn("_block", F.floor(F.col("req_id") / F.lit(REQUEST_BLOCK)))
    asked = resolved.select("user_id", "_block").where(F.col("user_id").isNotNull()).distinct()
    wanted = asked.select("user_id").distinct()
    wanted_users = users.join(wanted.select(F.col("user_id").alias("id")), "id", "left_semi")
    docs = account_view(
        wanted_users,
        stocks.join(wanted, "user_id", "left_semi"),
        funds.join(wanted, "user_id", "left_semi"),
    ).select(F.col("id").alias("user_id"),
             F.to_json(F.struct("user", "stocks", "funds", "revenue"),
                       {"ignoreNullFields": "false"}).alias("account"))
    out = resolved.join(asked.join(docs, "user_id"), ["user_id", "_block"], "left")
    found = F.col("user_id").isNotNull()
    return out.select("req_id", "uid", found.alias("found"), F.when(found, F.col("account")).alias("account"),
                      F.when(~found, not_found_message(F.col("uid"))).alias("message"))


def not_found(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct 'get' requests whose uid resolves to no user, with the not-found message."""
    gets = distinct_requests(requests.where(F.col("op") == "get"))
    resolved = resolve_uids(gets, users)
    return (resolved.where(F.col("user_id").isNull())
            .select("req_id", "uid", not_found_message(F.col("uid")).alias("message")))


# --- audits -----------------------------------------------------------------------------

def orphans(users: DataFrame, stocks: DataFrame, funds: DataFrame, stock_codes: DataFrame,
            currency_codes: DataFrame) -> DataFrame:
    """Rows breaking one of the five foreign keys: ``(table_name, id, rule)``.

    Matching is exact; a null value breaks no foreign key.
    """
    user_ids = users.select(F.col("id").alias("_ref")).distinct()

    def broken(child: DataFrame, table: str, column: str, parent: DataFrame) -> DataFrame:
        c = child.select("id", F.col(column).alias("_v")).where(F.col("_v").isNotNull())
        miss = c.join(parent, c["_v"] == parent["_ref"], "left_anti")
        return miss.select(F.lit(table).alias("table_name"), "id", F.lit(f"{table}.{column}").alias("rule"))

    stock_ref = stock_codes.select(F.col("code").alias("_ref"))
    cur_ref = currency_codes.select(F.col("code").alias("_ref"))
    parts = [
        broken(stocks, "user_stocks", "user_id", user_ids),
        broken(stocks, "user_stocks", "stock", stock_ref),
        broken(stocks, "user_stocks", "currency", cur_ref),
        broken(funds, "user_funds", "user_id", user_ids),
        broken(funds, "user_funds", "currency", cur_ref),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _row_rules(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    tagged = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    return (df.select("id", F.explode(tagged).alias("rule"))
            .select(F.lit(table).alias("table_name"), "id", "rule"))


def _repeated(df: DataFrame, table: str, key: Column, rule: str) -> DataFrame:
    """Rows whose ``key`` value is held by more than one row of ``df``."""
    keyed = df.select("id", key.alias("_k")).where(F.col("_k").isNotNull())
    dup = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return (keyed.join(dup.select("_k"), "_k", "left_semi")
            .select(F.lit(table).alias("table_name"), "id", F.lit(rule).alias("rule")))


def constraints(users: DataFrame, stocks: DataFrame, funds: DataFrame) -> DataFrame:
    """Rows breaking key, not-null, length or uid rules: ``(table_name, id, rule)``."""
    def not_null(df: DataFrame) -> list[tuple[str, Column]]:
        return [(f"not_null:{c}", F.col(c).isNull()) for c in df.columns]

    def too_long(column: str, limit: int) -> tuple[str, Column]:
        return (f"length:{column}", F.length(column) > limit)

    uid_ok = F.col("uid").rlike(ids.UUID_TEXT)
    parts = [
        _row_rules(users, "account_users", not_null(users) + [
            too_long("first_name", NAME_MAX), too_long("last_name", NAME_MAX),
            ("uuid:uid", F.col("uid").isNotNull() & ~uid_ok)]),
        _row_rules(stocks, "user_stocks", not_null(stocks) + [
            too_long("stock", CODE_MAX), too_long("currency", CODE_MAX)]),
        _row_rules(funds, "user_funds", not_null(funds) + [too_long("currency", CODE_MAX)]),
        _repeated(users, "account_users", F.col("id"), "primary_key"),
        _repeated(stocks, "user_stocks", F.col("id"), "primary_key"),
        _repeated(funds, "user_funds", F.col("id"), "primary_key"),
        _repeated(users, "account_users", F.lower("uid"), "unique:uid"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- positions --------------------------------------------------------------------------

def positions(stocks: DataFrame, users: DataFrame, stock_codes: DataFrame) -> DataFrame:
    """Net quantity and lot count per (user, stock) over lots of known users and stocks."""
    lots = (stocks.where(F.col("quantity").isNotNull())
            .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
            .join(stock_codes.select(F.col("code").alias("stock")), "stock", "left_semi"))
    return lots.groupBy("user_id", "stock").agg(
        F.sum(F.col("quantity").cast("long")).alias("quantity"), F.count(F.lit(1)).alias("lots"))


# --- request log cleaning -----------------------------------------------------------------

REQUEST_BLOCK = 65_536


def flag_late(requests: DataFrame, block: int = REQUEST_BLOCK) -> DataFrame:
    """Distinct requests with ``late``: some smaller req_id was received later.

    A global running maximum in req_id order, computed per block of req_ids in
    parallel and carried across blocks through the small table of block maxima,
    which is itself cut into spans, so no task sees all blocks.
    """
    reqs = distinct_requests(requests).withColumn("_block", F.floor(F.col("req_id") / F.lit(block)))
    blocks = (reqs.groupBy("_block").agg(F.max("received_at").alias("_bmax"))
              .withColumn("_span", F.floor(F.col("_block") / F.lit(block))))
    spans = blocks.groupBy("_span").agg(F.max("_bmax").alias("_smax")).select("_span", F.max("_smax").over(
        Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)).alias("_past"))
    carried = blocks.join(spans, "_span").select("_block", F.greatest(F.max("_bmax").over(
        Window.partitionBy("_span").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)), "_past").alias("_carry"))
    within = Window.partitionBy("_block").orderBy("req_id").rowsBetween(Window.unboundedPreceding, -1)
    run = reqs.withColumn("_run", F.max("received_at").over(within))
    prev = F.greatest("_run", "_carry")
    # One row per block of ids; adaptive execution broadcasts it.
    out = run.join(carried, "_block", "left")
    return out.select("req_id", "received_at", "op", "uid", "body",
                      F.coalesce(F.col("received_at") < prev, F.lit(False)).alias("late"))


def daily_active_accounts(requests: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per UTC day: exact request count and an estimate of distinct valid account uids (HyperLogLog++)."""
    reqs = distinct_requests(requests)
    return (reqs.withColumn("day", F.to_date("received_at"))
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("requests"),
                F.approx_count_distinct(ids.normalize_uid(F.col("uid")), relative_error).alias("accounts_est")))


# --- sign-ups and name updates ---------------------------------------------------------------

def _clean_name(name: Column) -> Column:
    return F.btrim(name, F.lit(ids.BLANKS))


def _names_ok(first: Column, last: Column) -> Column:
    return ((F.length(first) > 0) & (F.length(last) > 0)
            & (F.length(first) <= NAME_MAX) & (F.length(last) <= NAME_MAX))


def _time_key(ts: str, seq: str) -> Column:
    from tickbars.operators.bars import order_key
    return order_key(ts, seq)


def judge_signups(requests: DataFrame, users: DataFrame, stock_codes: DataFrame,
                  currency_codes: DataFrame) -> DataFrame:
    """Every distinct sign-up with ``uid_norm``, trimmed names and ``reason`` (null when accepted).

    Reasons, first that applies: ``bad_uid``, ``bad_body``, ``bad_name`` (empty
    after trimming or over 64 characters), ``uid_taken`` (a user holds the uid,
    compared in lower case), ``duplicate_uid`` (an earlier sign-up by
    ``(received_at, req_id)`` claims the same uid).
    """
    s = distinct_requests(requests.where(F.col("op") == "signup"))
    d = decode_bodies(s, stock_codes, currency_codes)
    d = d.withColumns({"uid_norm": ids.normalize_uid(F.col("uid")),
                       "first_clean": _clean_name(F.col("first_name")),
                       "last_clean": _clean_name(F.col("last_name"))})
    taken = users.select(F.lower("uid").alias("uid_norm")).where(F.col("uid_norm").isNotNull()).distinct()
    taken = taken.withColumn("_taken", F.lit(True))
    d = d.join(taken, "uid_norm", "left")
    early = (F.when(F.col("uid_norm").isNull(), "bad_uid")
             .when(~F.col("ok"), "bad_body")
             .when(~_names_ok(F.col("first_clean"), F.col("last_clean")), "bad_name")
             .when(F.col("_taken").isNotNull(), "uid_taken"))
    d = d.withColumn("reason", early).withColumn("_key", _time_key("received_at", "req_id"))
    firsts = (d.where(F.col("reason").isNull()).groupBy("uid_norm").agg(F.min("_key").alias("_first_key")))
    d = d.join(firsts, "uid_norm", "left")
    reason = F.coalesce(F.col("reason"), F.when(F.col("_key") != F.col("_first_key"), F.lit("duplicate_uid")))
    return d.select("req_id", "received_at", "uid", "uid_norm", F.col("first_clean").alias("first_name"),
                    F.col("last_clean").alias("last_name"), reason.alias("reason"))


def accepted_signups(judged: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted sign-ups with new user ids above every stored id.

    Ids are ``max(stored id) + 1 + (req_id - least accepted req_id)``: unique,
    stable across reruns and free of a global ordering step.
    """
    ok = judged.where(F.col("reason").isNull())
    max_id = users.agg(F.max("id")).first()[0] or 0
    min_req = ok.agg(F.min("req_id")).first()[0] or 0
    return ok.select("req_id", (F.lit(max_id + 1) + F.col("req_id") - F.lit(min_req)).alias("id"),
                     F.col("uid_norm").alias("uid"), "first_name", "last_name")


def rejected_signups(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select("req_id", "uid", "reason")


def insert_users(users: DataFrame, accepted: DataFrame) -> DataFrame:
    """The users table with the accepted sign-ups appended (``is_new`` marks them)."""
    old = users.select("id", "uid", "first_name", "last_name", F.lit(False).alias("is_new"))
    new = accepted.select("id", "uid", "first_name", "last_name", F.lit(True).alias("is_new"))
    return old.unionByName(new)


def new_accounts(accepted: DataFrame) -> DataFrame:
    """The new-account document of each accepted sign-up: empty lists and zero revenue."""
    return accepted.select("req_id", user_struct(F.col("uid"), F.col("first_name"), F.col("last_name")).alias("user"),
                           _empty(STOCK_LIST).alias("stocks"), _empty(FUND_LIST).alias("funds"),
                           revenue().alias("revenue"))


def applicable_updates(requests: DataFrame, users: DataFrame, stock_codes: DataFrame,
                       currency_codes: DataFrame) -> DataFrame:
    """Each distinct name update that applies, with its ``user_id``, ``new_first`` and ``new_last``.

    An update applies when its uid resolves and its names are non-empty after trimming and at most 64 characters.
    """
    u = distinct_requests(requests.where(F.col("op") == "update"))
    d = decode_bodies(u, stock_codes, currency_codes)
    d = d.withColumns({"new_first": _clean_name(F.col("first_name")),
                       "new_last": _clean_name(F.col("last_name"))}).drop("first_name", "last_name")
    d = resolve_uids(d, users)
    return d.where(F.col("user_id").isNotNull() & F.col("ok") & _names_ok(F.col("new_first"), F.col("new_last")))


def apply_updates(requests: DataFrame, users: DataFrame, stock_codes: DataFrame,
                  currency_codes: DataFrame) -> DataFrame:
    """The users table with names replaced by each user's latest applicable update.

    The greatest ``(received_at, req_id)`` wins.
    """
    good = applicable_updates(requests, users, stock_codes, currency_codes)
    latest = (good.withColumn("_key", _time_key("received_at", "req_id"))
              .groupBy("user_id").agg(F.max_by(F.struct("new_first", "new_last"), "_key").alias("_win")))
    out = users.join(latest, users["id"] == latest["user_id"], "left")
    return out.select("id", "uid",
                      F.when(F.col("_win").isNotNull(), F.col("_win.new_first")).otherwise(F.col("first_name"))
                      .alias("first_name"),
                      F.when(F.col("_win").isNotNull(), F.col("_win.new_last")).otherwise(F.col("last_name"))
                      .alias("last_name"))


def name_versions(updates: DataFrame, users: DataFrame) -> DataFrame:
    """Every version of each user's names: ``user_id, version, first_name, last_name, valid_from, valid_to``.

    Version 1 has the stored names and no start. Each of the applicable ``updates`` that changes the names opens the
    next version; of several at one moment, the one with the greatest ``req_id`` counts.
    """
    changes = updates.groupBy("user_id", F.col("received_at").alias("valid_from")).agg(
        F.max(F.struct("req_id", "new_first", "new_last")).alias("_last")).select(
        "user_id", "valid_from", F.col("_last.new_first").alias("first_name"), F.col("_last.new_last").alias("last_name"))
    stored = users.select(F.col("id").alias("user_id"), F.lit(None).cast("timestamp").alias("valid_from"), "first_name", "last_name")
    in_time = Window.partitionBy("user_id").orderBy("valid_from")
    names = F.struct("first_name", "last_name")
    new = F.col("valid_from").isNull() | ~names.eqNullSafe(F.lag(names).over(in_time))
    versions = stored.unionByName(changes).withColumn("_new", new).where("_new")
    return versions.select("user_id", F.row_number().over(in_time).alias("version"), "first_name", "last_name",
                           "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"))


def names_at(gets: DataFrame, versions: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """``req_id, user_id, version, first_name, last_name``: the names valid when each resolved request came.

    A user's time is cut into buckets, so that the requests of a very active one are answered by many tasks. The
    version in force when a bucket starts is carried over from the buckets before.
    """
    bucket = lambda at: F.coalesce(F.floor(F.unix_seconds(at) / bucket_seconds), F.lit(-1 << 62)).alias("_bucket")
    names = F.struct("version", "first_name", "last_name")
    opened = versions.select("user_id", bucket("valid_from"), F.col("valid_from").alias("_at"),
                             F.lit(None).cast("long").alias("req_id"), names.alias("_names"))
    asked = gets.select("user_id", bucket("received_at"), F.col("received_at").alias("_at"), "req_id")
    events = opened.unionByName(asked, allowMissingColumns=True)
    before = F.max("_last").over(Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    carried = events.groupBy("user_id", "_bucket").agg(F.max("_names").alias("_last")).select(
        "user_id", "_bucket", before.alias("_before"))
    # At one moment a version, which has no req_id, comes before the requests.
    inside = F.last("_names", ignorenulls=True).over(Window.partitionBy("user_id", "_bucket").orderBy("_at", "req_id"))
    return (events.withColumn("_inside", inside).where("req_id is not null").join(carried, ["user_id", "_bucket"])
            .select("req_id", "user_id", F.coalesce("_inside", "_before").alias("_valid"))
            .select("req_id", "user_id", "_valid.*"))


def daily_account_sketches(requests: DataFrame, log2_size: int = 14) -> DataFrame:
    """``day, requests, accounts``: each UTC day's requests, counted, and its valid uids as a mergeable HyperLogLog sketch.

    ``requests`` holds each request once. A sketch takes at most 2**log2_size bytes; 14 gives a standard error of 0.8 %.
    """
    return requests.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count("*").alias("requests"), F.hll_sketch_agg(ids.normalize_uid(F.col("uid")), log2_size).alias("accounts"))


def accounts_per_period(daily: DataFrame) -> DataFrame:
    """Requests and estimated accounts of each week (from Monday) and month, merged from daily sketches."""
    period = lambda name: F.struct(F.lit(name).alias("period"), F.trunc("day", name).alias("period_start"))
    return daily.select("*", F.inline(F.array(period("week"), period("month")))).groupBy("period", "period_start").agg(
        F.sum("requests").alias("requests"), F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("accounts_est"))


def lot_totals(stocks: DataFrame) -> DataFrame:
    """Lots, units and turnover grouped by some, all or none of stock, currency and day, in one pass.

    The ``by_`` columns tell a stored null, which is a group of its own, from a total. Turnover is null in totals over
    currencies.
    """
    units = F.abs(F.col("quantity").cast("long"))
    lots = stocks.select("stock", "currency", F.to_date("deal_time").alias("deal_date"), units.alias("units"),
                         (F.col("price") * units).cast("decimal(38,2)").alias("turnover"))
    grouped = lambda c: F.grouping(c) == 0
    return lots.cube("stock", "currency", "deal_date").agg(
        grouped("stock").alias("by_stock"), grouped("currency").alias("by_currency"), grouped("deal_date").alias("by_date"),
        F.count("*").alias("lots"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("turnover"), F.lit(0)).cast("decimal(38,2)").alias("turnover")).select(
        "by_stock", "by_currency", "by_date", "stock", "currency", "deal_date", "lots", "units",
        F.when(F.col("by_currency"), F.col("turnover")).alias("turnover"))


def sessions(requests: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Requests of one valid uid that follow each other in less than ``gap_seconds``, as one row per session.

    ``requests`` holds each request once. It may be a stream with a watermark on ``received_at``; a session is then
    written once, when no more requests can join it.
    """
    # Spark lets a session go on at the very moment its gap ends; here that starts a new one.
    gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    known = requests.withColumn("uid", ids.normalize_uid(F.col("uid"))).where("uid is not null")
    return known.groupBy("uid", F.session_window("received_at", gap).alias("_session")).agg(
        F.min("received_at").alias("session_start"), F.max("received_at").alias("session_end"),
        F.count("*").alias("requests"), F.count_if(F.col("op").isin("buy", "sell")).alias("orders")).drop("_session")
