"""Loading account tables so that every declared rule holds in the result.

Users that share a uid become one user, the one with the smallest id, and take
their lots and balances along. Rows that break a rule, and rows of users that
do, are rejected with the rules they break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.operators import accounts as acc
from tickbars.session import materialize

OWNER_REJECTED = "owner_rejected"


def judge_rows(users: DataFrame, stocks: DataFrame, funds: DataFrame, stock_codes: DataFrame,
               currency_codes: DataFrame) -> dict[str, DataFrame]:
    """Each table's rows with ``rules``, the broken ones or null, and ``home``, the user they belong to now.

    Keys are the table names. ``home`` is null for rejected rows. A shared uid is
    no reason to reject a user.
    """
    breaks = acc.constraints(users, stocks, funds).where("rule != 'unique:uid'").unionByName(
        acc.orphans(users, stocks, funds, stock_codes, currency_codes))
    # Each table looks up its own rows, so the audits run once.
    broken = materialize(breaks.groupBy("table_name", "id").agg(F.sort_array(F.collect_set("rule")).alias("rules")),
                         "broken_rows")

    def with_rules(rows: DataFrame, table: str) -> DataFrame:
        own = broken.where(F.col("table_name") == table).select(F.col("id").alias("_broken"), "rules")
        return rows.join(own, F.col("id").eqNullSafe(F.col("_broken")), "left").drop("_broken")

    judged = with_rules(users, "account_users").withColumn(
        "_uid", F.when(F.col("rules").isNull(), F.lower("uid")))
    kept = judged.where("_uid is not null").groupBy("_uid").agg(F.min("id").alias("home"))
    judged = materialize(judged.join(kept, "_uid", "left").drop("_uid"), "judged_users")
    homes = judged.where("home is not null").select(F.col("id").alias("_owner"), "home")

    def of_users(rows: DataFrame, table: str) -> DataFrame:
        joined = with_rules(rows, table).join(homes, F.col("user_id") == F.col("_owner"), "left").drop("_owner")
        rules = F.coalesce("rules", F.when(F.col("home").isNull(), F.array(F.lit(OWNER_REJECTED))))
        return materialize(joined.withColumn("rules", rules).withColumn(
            "home", F.when(F.col("rules").isNull(), F.col("home"))), f"judged_{table}")

    return {"account_users": judged, "user_stocks": of_users(stocks, "user_stocks"),
            "user_funds": of_users(funds, "user_funds")}


def loaded_rows(judged: DataFrame) -> DataFrame:
    """The accepted rows of one judged table with its own columns; lots and balances under their new user."""
    rows = judged.where("home is not null")
    if "user_id" in judged.columns:
        return rows.withColumn("user_id", F.col("home")).drop("rules", "home")
    return rows.where("id = home").drop("rules", "home")


def rejected_rows(judged: DataFrame) -> DataFrame:
    """The rejected rows of one judged table with the rules they break."""
    return judged.where("rules is not null").drop("home")


def load_report(judged: dict[str, DataFrame]) -> DataFrame:
    """``table_name, id, status, user_id`` for every row: kept, merged (users only) or rejected."""
    def report(table: str, rows: DataFrame) -> DataFrame:
        merged = F.col("id") != F.col("home") if table == "account_users" else F.lit(False)
        status = F.when(F.col("home").isNull(), "rejected").when(merged, "merged").otherwise("kept")
        return rows.select(F.lit(table).alias("table_name"), "id", status.alias("status"), F.col("home").alias("user_id"))

    first, *rest = [report(table, rows) for table, rows in judged.items()]
    for part in rest:
        first = first.unionByName(part)
    return first
