"""Open/high/low/close/volume bars.

Open and close are the prices of the first and last tick in ``(ts, seq, source)``
order; several prices in one second are ordered by ``seq``. The batch aggregate
runs in two hash-aggregate stages:

1. per bar and ``source``: within one source ``(ts, seq)`` is unique, so the
   order is one packed ``decimal(38,0)`` key and every aggregation buffer is
   numeric, which keeps the stage a map-side-combined ``HashAggregate``;
2. per bar: the (usually single) per-source partials are combined, breaking
   ties on the packed key by ``source``. This stage sees one row per bar and
   source, not one per tick.

The streaming form (:func:`bar_aggregates`) is one stage with a struct order key,
because a streaming aggregation with a watermark takes a single grouping.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# 10**20 separates the timestamp from the shifted seq in the packed order key.
_SEQ_SPAN = "100000000000000000000BD"
_SEQ_SHIFT = "9223372036854775808BD"


def order_key(ts: str = "ts", seq: str = "seq") -> Column:
    """``(ts, seq)`` packed into one decimal(38,0) that sorts the same way."""
    return F.expr(f"CAST(unix_micros({ts}) AS DECIMAL(38,0)) * {_SEQ_SPAN}"
                  f" + (CAST({seq} AS DECIMAL(38,0)) + {_SEQ_SHIFT})")


def window_of(ts: Column, width_seconds: int) -> Column:
    """Tumbling ``[start, end)`` windows aligned to 1970-01-01 00:00:00 UTC."""
    return F.window(ts, f"{int(width_seconds)} seconds")


def _stage_one(ticks: DataFrame, keys: Sequence[str], width_seconds: int, ts: str) -> DataFrame:
    """Per (keys, window, source) partial bars with numeric buffers only."""
    staged = ticks.select(*keys, "source", "price", "volume", F.col(ts).alias("_ts"),
                          window_of(F.col(ts), width_seconds).alias("_w"),
                          order_key(ts, "seq").alias("_k"))
    return staged.groupBy(*keys, "_w", "source").agg(
        F.min("_ts").alias("first_ts"),
        F.min("_k").alias("_ok"),
        F.min_by("price", "_k").alias("open"),
        F.max("_k").alias("_ck"),
        F.max_by("price", "_k").alias("close"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum(F.col("volume").cast("long")).alias("volume"),
    )


def _stage_two(partials: DataFrame, keys: Sequence[str], labels: Sequence[str] = ()) -> DataFrame:
    first = F.struct("_ok", "source")
    last = F.struct("_ck", "source")
    return partials.groupBy(*keys, "_w").agg(
        *[F.min_by(c, first).alias(c) for c in labels],
        F.min("first_ts").alias("first_ts"),
        F.min_by("open", first).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", last).alias("close"),
        F.sum("volume").alias("volume"),
    )


def ohlcv(ticks: DataFrame, width_seconds: int = 60, ts: str = "ts") -> DataFrame:
    """One bar per (ticker, currency, window) holding at least one tick.

    ``ticks`` needs ``ticker, currency, price, volume, source, seq`` and the time
    column ``ts``. Laws: ``low <= open, close <= high``; volumes add up.
    """
    keys = ["ticker", "currency"]
    bars = _stage_two(_stage_one(ticks, keys, width_seconds, ts), keys)
    return bars.select("ticker", "currency", F.col("_w.start").alias("window_start"),
                       F.col("_w.end").alias("window_end"), "first_ts", "open", "high", "low",
                       "close", "volume")


def ohlcv_unkeyed(ticks: DataFrame, width_seconds: int = 60) -> DataFrame:
    """One bar per window over all instruments, labelled by its first tick's ticker and currency.

    Prices of different instruments are mixed, as a window with no key does.
    """
    labels = ["ticker", "currency"]
    partials = _stage_one(ticks, labels, width_seconds, "ts")
    bars = _stage_two(partials, [], labels)
    return bars.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                       "ticker", "currency", "first_ts", "open", "high", "low", "close", "volume")


def trade_order(order: Sequence[str] = ("ts", "seq", "source")) -> Column:
    """The order of trades within a bar, as one comparable struct."""
    return F.struct(*[F.col(c) for c in order])


def open_close(order: Column) -> list[Column]:
    """Open and close: the prices of the first and last trade in ``order`` (never first()/last())."""
    return [F.min_by("price", order).alias("open"), F.max_by("price", order).alias("close")]


def high_low() -> list[Column]:
    """High and low: the greatest and least price, compared as numbers."""
    return [F.max("price").alias("high"), F.min("price").alias("low")]


def total_volume() -> Column:
    """Traded volume as a 64-bit sum, so it cannot wrap."""
    return F.sum(F.col("volume").cast("long")).alias("volume")


def first_labels(ts: str, order: Column, labels: Sequence[str] = ()) -> list[Column]:
    """Time of the first trade, and the ``labels`` columns taken from the first trade."""
    return [F.min(ts).alias("first_ts"), *[F.min_by(c, order).alias(c) for c in labels]]


def bar_aggregates(ts: str = "ts", order: Sequence[str] = ("ts", "seq", "source"),
                   labels: Sequence[str] = ()) -> list[Column]:
    """The bar aggregate as one stage (used by streaming queries), built from the four parts."""
    o = trade_order(order)
    oc = open_close(o)
    hl = high_low()
    return [*first_labels(ts, o, labels), oc[0], hl[0], hl[1], oc[1], total_volume()]


def daily_from_minutes(bars: DataFrame) -> DataFrame:
    """Roll bars up to one bar per (ticker, currency, UTC trade date).

    Open is the earliest bar's open and close the latest bar's close; bars of
    one instrument never share a window start, so the window start orders them.
    """
    return (bars.withColumn("trade_date", F.to_date("window_start"))
            .groupBy("ticker", "currency", "trade_date").agg(
                F.min("first_ts").alias("first_ts"),
                F.min_by("open", "window_start").alias("open"),
                F.max("high").alias("high"),
                F.min("low").alias("low"),
                F.max_by("close", "window_start").alias("close"),
                F.sum("volume").alias("volume"),
                F.count(F.lit(1)).alias("minutes"),
            ))


def day_report(ticks: DataFrame) -> DataFrame:
    """One row per (ticker, currency, UTC trade date): close, change, trades, volume, turnover and rank.

    ``prev_close`` is the close of the instrument's latest earlier trading day.
    ``turnover`` is the exact sum of price times volume; days are ranked by it,
    equal turnovers in ticker order. The ticks are aggregated once, per source
    and then per day, as for bars; windows see one row per instrument and day.
    """
    keys = ["ticker", "currency", "trade_date"]
    turnover = F.col("price") * F.col("volume")
    parts = (ticks.select("ticker", "currency", F.to_date("ts").alias("trade_date"), "source", "price", "volume",
                          order_key().alias("_k"))
             .groupBy(*keys, "source").agg(
                 F.max("_k").alias("_ck"), F.max_by("price", "_k").alias("close"), F.count(F.lit(1)).alias("trades"),
                 F.sum(F.col("volume").cast("long")).alias("volume"), F.sum(turnover).alias("turnover")))
    days = parts.groupBy(*keys).agg(
        F.max_by("close", F.struct("_ck", "source")).alias("close"), F.sum("trades").alias("trades"),
        F.sum("volume").alias("volume"), F.sum("turnover").cast("decimal(38,3)").alias("turnover"))
    prev = F.lag("close").over(Window.partitionBy("ticker", "currency").orderBy("trade_date"))
    rank = F.row_number().over(Window.partitionBy("trade_date").orderBy(F.desc("turnover"), "ticker", "currency"))
    change = (F.col("close") - F.col("prev_close")).cast("double") * 100 / F.col("prev_close").cast("double")
    return days.withColumn("prev_close", prev).select(
        *keys, "close", "prev_close", F.when(F.col("prev_close") != 0, change).alias("change_pct"), "trades", "volume",
        "turnover", F.when(F.col("volume") != 0, F.col("turnover").cast("double") / F.col("volume")).alias("avg_price"),
        rank.alias("turnover_rank"))


def export_rows(bars: DataFrame) -> DataFrame:
    """Bars as stored bar records: id, first tick time, prices as text."""
    from tickbars.functions.ids import bar_id
    from tickbars.functions.render import price_text
    return bars.select(
        bar_id(F.col("ticker"), F.col("currency"), F.col("window_start")).alias("id"), "ticker", "currency",
        F.col("first_ts").alias("start_time"), "window_start",
        *[price_text(F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
        "volume",
    )


def volume_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 99th-percentile trade volume per (ticker, UTC trade date).

    ``percentile_approx`` keeps a mergeable sketch per group, so a very large
    group is combined from map-side partials; its rank error is at most
    ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("volume", [0.5, 0.99], accuracy)
    return (ticks.withColumn("trade_date", F.to_date("ts"))
            .groupBy("ticker", "trade_date")
            .agg(F.count(F.lit(1)).alias("ticks"), q.alias("_q"))
            .select("ticker", "trade_date", "ticks", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p99")))


def apply_window_function(ticks: DataFrame, fn: Callable[[pa.Table], pa.Table],
                          schema: T.StructType | str, width_seconds: int = 60) -> DataFrame:
    """Run ``fn`` over each (ticker, window) group of ticks in (ts, seq, source) order.

    ``fn`` receives one Arrow table per group with the tick columns plus
    ``window_start`` and ``window_end`` and returns an Arrow table of ``schema``
    with any number of rows. A group is one instrument's ticks of one window.

    Groups are hash-partitioned by (ticker, window start) and sorted within
    each partition by group and trade order; ``mapInArrow`` then walks the
    partition's Arrow batches, cutting them at group boundaries and carrying
    only the last, possibly unfinished group into the next batch. Each call
    sees exactly one whole group, and no per-group serialization round trip
    is paid. :func:`pandas_window_function` adapts a pandas function.
    """
    w = window_of(F.col("ts"), width_seconds)
    staged = ticks.select("ticker", "ts", "price", "volume", "currency", "source", "seq",
                          w.start.alias("window_start"), w.end.alias("window_end"))
    arranged = (staged.repartition("ticker", "window_start")
                .sortWithinPartitions("ticker", "window_start", "ts", "seq", "source"))
    out_schema = schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if carry is not None:
                table = pa.concat_tables([carry, table])
            if table.num_rows == 0:
                continue
            starts = _group_starts(table)
            # Results of one input batch go back to the JVM as one batch.
            outs = [fn(table.slice(a, b - a)) for a, b in zip(starts[:-1], starts[1:])]
            if outs:
                yield from pa.concat_tables(outs).combine_chunks().to_batches()
            carry = table.slice(starts[-1])
        if carry is not None and carry.num_rows:
            yield from fn(carry).to_batches()

    return arranged.mapInArrow(run, out_schema)


def _group_starts(table: pa.Table) -> list[int]:
    """Row positions where a new (ticker, window_start) group begins, sorted input assumed."""
    ticker = table.column("ticker").to_numpy(zero_copy_only=False)
    start = table.column("window_start").cast(pa.int64()).to_numpy()
    change = np.flatnonzero((ticker[1:] != ticker[:-1]) | (start[1:] != start[:-1])) + 1
    return [0, *change.tolist()]


def pandas_window_function(fn: Callable[[pd.DataFrame], pd.DataFrame],
                           schema: T.StructType) -> Callable[[pa.Table], pa.Table]:
    """Adapt a pandas group function for :func:`apply_window_function`."""
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow_schema = to_arrow_schema(schema)

    def run(table: pa.Table) -> pa.Table:
        out = fn(table.to_pandas())
        return pa.Table.from_pandas(out, schema=arrow_schema, preserve_index=False)

    return run


PRICE_LEVELS_SCHEMA = ("ticker string, window_start timestamp, price decimal(19,3), "
                       "ticks long, volume long, first_rank int")


def price_levels(group: pa.Table) -> pa.Table:
    """One row per distinct price of a window: tick count, volume and first position (1-based)."""
    encoded = pc.dictionary_encode(group.column("price")).combine_chunks()
    codes = encoded.indices.to_numpy()
    m = len(encoded.dictionary)
    ticks = np.bincount(codes, minlength=m)
    volume = np.zeros(m, dtype="int64")
    np.add.at(volume, codes, group.column("volume").to_numpy().astype("int64"))
    # Dictionary codes follow first appearance, so each price's first position
    # is the least position holding its code.
    first = np.full(m, len(codes), dtype="int64")
    np.minimum.at(first, codes, np.arange(len(codes)))
    return pa.table({
        "ticker": pa.repeat(group.column("ticker")[0], m),
        "window_start": pa.repeat(group.column("window_start")[0], m),
        "price": encoded.dictionary,
        "ticks": pa.array(ticks, pa.int64()),
        "volume": pa.array(volume, pa.int64()),
        "first_rank": pa.array(first + 1, pa.int32()),
    })
