"""Parsing, validating, merging and auditing tick CSV lines.

Every step is a built-in Column expression, so a line is parsed inside
whole-stage code generation and the scan reads only the columns it needs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.functions import fields as fx
from tickbars.schemas import TICK_COLUMNS
from tickbars.sources.tables import mark_known

# Reasons a line is rejected, in the order they are tested.
REJECT_REASONS = ("short_line", "bad_ticker", "bad_time", "bad_price", "bad_volume")


# 1-based positions of the tick fields in a CSV tick line.
CSV_POSITIONS = {"ticker": 1, "date": 2, "time": 3, "price": 4, "volume": 5}


def judge_lines(lines: DataFrame, stock_codes: DataFrame, currency: str = "RUB",
                source_col: str = "source", seq_col: str = "line_no", line_col: str = "line",
                keep: Sequence[str] = (), separator: str = ",",
                positions: dict[str, int] | None = None) -> DataFrame:
    """Parse every line and give it either typed tick fields or the first reason it fails.

    Lines are split at every ``separator`` (no quoting) and each piece is
    stripped of blanks; ``positions`` says which piece holds which field (CSV
    order by default). Output: ``source, seq, line, ticker, ts, price, volume,
    currency, reason`` and the ``keep`` columns; ``reason`` is null exactly for
    valid lines. Pieces beyond the five fields are ignored.
    """
    pos = positions or CSV_POSITIONS
    sep = re.escape(separator)
    line = F.col(line_col)

    def piece(name: str) -> Column:
        return fx.piece(line, pos[name], sep)

    staged = lines.select(
        F.col(source_col).alias("source"),
        F.col(seq_col).cast("long").alias("seq"),
        line.alias("line"),
        F.size(fx.raw_pieces(line, sep)).alias("_n"),
        piece("ticker").alias("_ticker"),
        fx.parse_tick_time(piece("date"), piece("time")).alias("_ts"),
        fx.parse_price(piece("price")).alias("_price"),
        fx.parse_volume(piece("volume")).alias("_volume"),
        *keep,
    )
    staged = mark_known(staged, F.col("_ticker"), stock_codes, "_known")
    reason = (F.when(F.col("_n") < len(pos), "short_line")
              .when(~F.col("_known"), "bad_ticker")
              .when(F.col("_ts").isNull(), "bad_time")
              .when(F.col("_price").isNull(), "bad_price")
              .when(F.col("_volume").isNull(), "bad_volume"))
    return staged.select(
        "source", "seq", "line",
        F.col("_ticker").alias("ticker"), F.col("_ts").alias("ts"),
        F.col("_price").alias("price"), F.col("_volume").alias("volume"),
        F.lit(currency).alias("currency"), reason.alias("reason"), *keep,
    )


def valid_ticks(judged: DataFrame) -> DataFrame:
    """The accepted lines of :func:`judge_lines` as ticks."""
    return judged.where(F.col("reason").isNull()).select(*TICK_COLUMNS)


def rejected_lines(judged: DataFrame) -> DataFrame:
    """The refused lines of :func:`judge_lines`: ``source, line_no, line, reason``."""
    return (judged.where(F.col("reason").isNotNull())
            .select("source", F.col("seq").alias("line_no"), "line", "reason"))


def parse_ticks(lines: DataFrame, stock_codes: DataFrame, currency: str = "RUB") -> DataFrame:
    """Valid ticks of raw tick lines ``(source, line_no, line)``."""
    return valid_ticks(judge_lines(lines, stock_codes, currency))


def split_lines(lines: DataFrame) -> DataFrame:
    """``source, line_no, fields, n_fields`` for each line."""
    f = fx.line_fields(F.col("line"))
    return lines.select("source", "line_no", f.alias("fields"), F.size(f).alias("n_fields"))


def filter_tickers(ticks: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Ticks whose ticker is one of ``tickers``, matched exactly. An empty list keeps nothing."""
    if not tickers:
        return ticks.where(F.lit(False))
    return ticks.where(F.col("ticker").isin(list(tickers)))


def merge_ticks(*feeds: DataFrame) -> DataFrame:
    """Union of tick sets by column name; duplicates and each feed's (source, seq) are kept."""
    merged = feeds[0].select(*TICK_COLUMNS)
    for feed in feeds[1:]:
        merged = merged.unionByName(feed.select(*TICK_COLUMNS))
    return merged


# Lines per block when a running maximum is split over one file.
ORDER_BLOCK_LINES = 65_536


def order_violations(ticks: DataFrame, block_lines: int = ORDER_BLOCK_LINES) -> DataFrame:
    """Ticks earlier than the greatest ts of earlier ticks with the same source and ticker.

    A running maximum in ``seq`` order. A large file is cut into blocks of
    ``block_lines`` line numbers so that its blocks run in parallel: each block
    starts from the maximum of all earlier blocks (a prefix maximum over the
    small table of per-block maxima), then continues with its own running maximum.
    """
    t = ticks.select("source", "seq", "ticker", "ts",
                     F.floor(F.col("seq") / F.lit(block_lines)).alias("_block"))
    blocks = t.groupBy("source", "ticker", "_block").agg(F.max("ts").alias("_block_max"))
    before = (Window.partitionBy("source", "ticker").orderBy("_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = blocks.select("source", "ticker", "_block",
                            F.max("_block_max").over(before).alias("_carry"))
    within = (Window.partitionBy("source", "ticker", "_block").orderBy("seq")
              .rowsBetween(Window.unboundedPreceding, -1))
    running = t.withColumn("_run", F.max("ts").over(within))
    prev = F.greatest(F.col("_run"), F.col("_carry"))
    return (running.join(carried, ["source", "ticker", "_block"], "left")
            .select("source", "seq", "ticker", "ts", prev.alias("prev_max_ts"))
            .where(F.col("ts") < F.col("prev_max_ts")))


def file_audit(judged: DataFrame, violations: DataFrame) -> DataFrame:
    """One summary row per source: line counts, reject counts, time range, late lines.

    ``judged`` is :func:`judge_lines` output keeping ``landed_at``.
    """
    counts = judged.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS],
        F.min(F.when(F.col("reason").isNull(), F.col("ts"))).alias("first_ts"),
        F.max(F.when(F.col("reason").isNull(), F.col("ts"))).alias("last_ts"),
        F.max("landed_at").alias("landed_at"),
    )
    late = violations.groupBy("source").agg(F.count(F.lit(1)).alias("late_lines"))
    return (counts.join(late, "source", "left")
            .select("source", "landed_at", "lines", "valid", "rejected", *REJECT_REASONS,
                    "first_ts", "last_ts", F.coalesce("late_lines", F.lit(0)).cast("long").alias("late_lines")))


def map_lines(lines: DataFrame, mapper, *args) -> DataFrame:
    """Run a caller-supplied line mapper and refuse its output unless it has the tick schema.

    ``mapper(lines, *args)`` returns ticks. The schema is checked on the plan,
    before any row is computed or written.
    """
    ticks = mapper(lines, *args)
    check_tick_schema(ticks)
    return ticks.select(*TICK_COLUMNS)


def check_tick_schema(df: DataFrame) -> None:
    """Refuse a DataFrame that lacks a tick column or has one of another type."""
    from tickbars.schemas import TICK
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in TICK.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError("tick mapper output does not match the tick schema: " + "; ".join(problems))

