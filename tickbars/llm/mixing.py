"""Mixing sources to target weights by temperature, realised as permutations of blocks within a budget."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.session import materialize

# Blocks that each source's documents are dealt over: a budget is met to about half of one.
BLOCKS = 1024
# Exponents tried in one pass over the sources.
GRID = 32


def word_count(text: str = "text"):
    """The number of words of a text column: runs without blanks; at least 1, so that each document counts."""
    return F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1)).cast("long")


def solve_exponent(shares: DataFrame, target_entropy: float | None, max_repeats: float | None) -> float:
    """The exponent from 0 (all sources alike) to 1 (as they are) at which the weights just meet the target.

    ``shares`` holds each source's ``share`` of the tokens; weights are in proportion to share^exponent.
    Entropy (in nats) falls as the exponent grows, and so does the most frequent source's repetition, which
    is measured when every source is used whole at least once: of the two targets, the entropy asks for the
    largest exponent that reaches it, the repetition limit for the smallest that keeps it. Each pass over the sources narrows the
    exponent's interval to one of ``GRID`` parts, and only that many numbers reach the driver.
    """
    low, high = 0.0, 1.0
    for _ in range(5):
        grid = [low + (high - low) * k / GRID for k in range(GRID + 1)]
        sums = []
        for a in grid:
            sums += [F.sum(F.pow("share", F.lit(a))), F.sum(F.pow("share", F.lit(a)) * F.log("share"))]
        row = shares.agg(F.max("share"), F.min("share"), *sums).first()
        if row[0] is None:
            return 1.0
        if max_repeats is not None:
            meets = [(row[0] / row[1]) ** (1 - a) <= max_repeats * (1 + 1e-12) for a in grid]
            at = meets.index(True) if True in meets else GRID
            low, high = grid[max(0, at - 1)], grid[at]
        else:
            entropy = [math.log(z) - a * s / z for a, z, s in zip(grid, row[2::2], row[3::2])]
            meets = [h >= target_entropy - 1e-12 for h in entropy]
            at = GRID - meets[::-1].index(True) if True in meets else 0
            low, high = grid[at], grid[min(GRID, at + 1)]
        if low == high:
            break
    return high if max_repeats is not None else low


def mix_sources(docs: DataFrame, tokens, max_repeats: float | None = 2.0, target_entropy: float | None = None,
                budget: float | None = None, seed: int = 11) -> DataFrame:
    """``docs`` drawn so that sources have tempered weights: some rows come several times, with new order.

    ``docs`` needs ``doc_id`` and ``source``; ``tokens`` is a column with a row's length. Returns all columns
    of ``docs`` as the struct ``doc``, and ``tokens, weight`` (of the source), ``block``, ``pass`` (0 for a row's first
    use) and ``mix_at``, from 0 to 1: in its order, every stretch of the output has the target weights.

    Method: a source's weight is in proportion to its share of all tokens to the power of an exponent, found
    by ``solve_exponent`` for ``target_entropy`` or, if none is given, for ``max_repeats``.
    The budget of tokens defaults to the least with which every source is used whole, so no document is
    lost. A source's documents are dealt over a fixed number of blocks by a hash. Each pass permutes the
    blocks anew, and the last pass stops at the block nearest to the source's budget.

    Null sources are a source of their own. Rows that repeat an id, or have none, are used like others.
    No rows give no rows.
    """
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "source"), F.lit(BLOCKS)).cast("int")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), F.col("source").alias("mix_source"),
                       tokens.cast("long").alias("tokens"), block.alias("block"))
    blocks = materialize(rows.groupBy("mix_source", "block").agg(F.sum("tokens").alias("held")), "blocks")
    sources = blocks.groupBy(F.col("mix_source").alias("of_source")).agg(F.sum("held").cast("double").alias("own"))
    total = sources.agg(F.sum("own")).first()[0] or 1.0
    shares = sources.withColumn("share", F.col("own") / total)
    exponent = solve_exponent(shares, target_entropy, None if target_entropy is not None else max_repeats)
    norm, scarce = shares.agg(F.sum(F.pow("share", F.lit(exponent))),
                              F.max(F.pow("share", F.lit(1 - exponent)))).first()
    budget = budget if budget is not None else total * (norm or 1.0) * (scarce or 1.0)
    weights = shares.withColumn("weight", F.pow("share", F.lit(exponent)) / (norm or 1.0)) \
        .withColumn("goal", F.col("weight") * budget)

    # Within rounding, a whole number of passes needs no further one.
    passes = F.ceil(F.col("goal") / F.col("own") - 1e-9)
    plan = blocks.join(weights, F.col("mix_source").eqNullSafe(F.col("of_source"))) \
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(passes, F.lit(1)).cast("int") - 1)))
    order = Window.partitionBy("mix_source", "pass").orderBy(F.xxhash64(F.lit(seed), "pass", "block"), "block")
    plan = plan.withColumn("start", F.col("pass") * F.col("own") + F.sum("held").over(order) - F.col("held")) \
        .where(F.col("start") + F.col("held") / 2 <= F.col("goal") * (1 + 1e-9)) \
        .select(F.col("mix_source").alias("plan_source"), F.col("block").alias("plan_block"), "pass", "weight",
                F.least(F.col("start") / F.col("goal"), F.lit(1.0)).alias("mix_at"))
    return rows.join(plan, F.col("mix_source").eqNullSafe(F.col("plan_source"))
                     & (F.col("block") == F.col("plan_block"))) \
        .select("doc", "tokens", "weight", "block", "pass", "mix_at")


def mixed_documents(docs: DataFrame, max_repeats: float = 2.0) -> DataFrame:
    """``docs`` with their own columns only, each row as often as the mix uses it, sorted by its place in the mix.

    Every stretch of the result has the target weights, and the uses of a document lie apart.
    """
    uses = mix_sources(docs, word_count(), max_repeats).select("doc", "pass", "mix_at")
    return uses.orderBy("mix_at", F.xxhash64("doc.doc_id", "pass")).select(
        *[F.col("doc")[c].alias(c) for c in docs.columns])
