"""Joins that stay balanced when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this share of all rows is dealt over several parts.
SHARE = 10_000
# Fewer rows than this are never worth dealing.
LEAST_ROWS = 1000


def spread_join(rows: DataFrame, facts: DataFrame, keys: list[str], count: str, deal_by: list[str]) -> DataFrame:
    """The inner join of ``rows`` with ``facts`` on ``keys``, without one task getting all rows of a common key.

    ``facts`` is a written table with one row per key; ``count`` tells how many of ``rows`` hold the key, and
    the counts add up to no more than all rows. Rows of a common key are dealt over parts by a hash of the columns
    ``deal_by``, and its facts are repeated for each part. Only the common keys are broadcast: as each holds more
    than one ``SHARE``-th of all rows, there are fewer than ``SHARE`` of them. Rows with a null key join nothing.
    """
    total = facts.agg(F.sum(count)).first()[0] or 0
    share = max(total // SHARE, LEAST_ROWS)
    parts = F.ceil(F.col(count) / share).cast("int")
    common = facts.where(F.col(count) > share).select(*keys, parts.alias("_parts"))
    for key in keys:
        rows = rows.where(F.col(key).isNotNull())
    dealt = rows.join(F.broadcast(common), keys, "left").withColumn(
        "_part", F.coalesce(F.pmod(F.xxhash64(*deal_by), "_parts"), F.lit(0)).cast("int")).drop("_parts")
    repeated = facts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
    return dealt.join(repeated, [*keys, "_part"]).drop("_part")
