"""Hard negatives for contrastive training, from blocks of vectors in Hilbert order with zone maps."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.top_k import MOST, inner_products
from tickbars.session import materialize

# Vectors of a block, blocks that one task reads for a group of anchors, and anchors of a group on average.
BLOCK_ROWS = 512
CHUNK_BLOCKS = 16
GROUP_ANCHORS = 1024
# The curve runs through the dimensions that vary most, with so many bits each.
CURVE_DIMENSIONS, CURVE_BITS = 8, 4

ANCHOR = "anchor_id long, length int, label string, block long, vector array<long>, lows array<long>, highs array<long>"
BLOCK = "length int, label string, ids array<long>, marks array<boolean>, vectors array<long>, low array<long>, high array<long>"


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point on a Hilbert curve through a grid with 2^``bits`` steps in each dimension.

    Neighbours on the curve are neighbours in the grid. From the largest cube to the smallest, the axes are turned
    and mirrored as the curve enters each cube; the Gray code of what is left gives the place.
    """
    axes = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        rest = (1 << bit) - 1
        for axis in axes:
            mirrored = (axis >> bit & 1).astype(bool)
            swapped = np.where(mirrored, 0, (axes[0] ^ axis) & rest)
            axes[0] ^= np.where(mirrored, rest, swapped)
            axis ^= swapped
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= (axes[-1] >> bit & 1) * ((1 << bit) - 1)
    axes ^= turn
    return reduce(lambda place, digit: place << 1 | digit, (axis >> bit & 1 for bit in range(bits - 1, -1, -1) for axis in axes))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _placer(ranges: dict[int, list[tuple]]):
    """An Arrow function that adds each vector's place on the curve; ``ranges`` has (dimension, low, high) by length."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, places = batch.column("length").to_numpy(), np.zeros(batch.num_rows, np.int64)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                if ranges.get(int(length)):
                    at, low, high = (np.array(x) for x in zip(*ranges[int(length)]))
                    values = _matrix(batch.column("vector").take(pa.array(rows)))[:, at].astype(float)
                    steps = (values - low.astype(float)) / np.maximum(high.astype(float) - low, 1) * (1 << CURVE_BITS)
                    places[rows] = hilbert_index(np.clip(steps, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield batch.append_column("place", pa.array(places))

    return place


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows into blocks of one label, each with the least and greatest value of every dimension."""
    for batch in batches:
        lengths, labels = batch.column("length").to_numpy(), batch.column("label").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((lengths[1:] != lengths[:-1]) | (labels[1:] != labels[:-1])) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
            for at in range(start, stop, BLOCK_ROWS):
                part = batch.slice(at, min(BLOCK_ROWS, stop - at))
                vectors, one = _matrix(part.column("vector")), lambda v: pa.ListArray.from_arrays([0, len(v)], v)
                yield pa.record_batch({
                    "length": pa.array([lengths[at]], pa.int32()), "label": pa.array([labels[at]], pa.string()),
                    "ids": one(part.column("vec_id")), "marks": one(part.column("anchor")),
                    "vectors": one(pa.array(vectors.reshape(-1))), "low": one(pa.array(vectors.min(axis=0))),
                    "high": one(pa.array(vectors.max(axis=0)))})


def _first_look(k: int):
    """An Arrow function that gives each anchor of a block and the k-th best score of its label within the block."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                ids, marks = np.array(block["ids"]), np.array(block["marks"])
                vectors = np.array(block["vectors"], np.int64).reshape(len(ids), -1)
                scores = inner_products(vectors[marks], vectors)
                scores = np.where(ids[marks][:, None] == ids, -MOST - 1, scores)
                least = np.sort(scores, axis=1)[:, -k] if len(ids) > k else np.full(marks.sum(), -MOST - 1)
                for own, vector, bound in zip(ids[marks], vectors[marks], least):
                    yield pa.record_batch({
                        "anchor_id": pa.array([own]), "length": pa.array([block["length"]], pa.int32()),
                        "label": pa.array([block["label"]], pa.string()), "block": pa.array([block["block"]]), "vector": pa.array([vector]),
                        "lows": pa.array([[bound]], pa.list_(pa.int64())), "highs": pa.array([[MOST]], pa.list_(pa.int64()))})

    return look


def _windows(anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The bounds of all windows, padded with empty ones."""
    lows, highs = anchors["lows"].to_pylist(), anchors["highs"].to_pylist()
    width = max(map(len, lows), default=0)
    pad = lambda rows, fill: np.array([r + [fill] * (width - len(r)) for r in rows], np.int64).reshape(len(rows), width)
    return pad(lows, MOST), pad(highs, -MOST - 1)


def _chooser(same_label: bool):
    """A function that gives the blocks whose zone maps allow a score in a window of one of the anchors."""

    def choose(key: tuple, anchors: pa.Table, zones: pa.Table) -> pa.Table:
        wanted = np.zeros(zones.num_rows, bool)
        if anchors.num_rows and zones.num_rows:
            vectors = _matrix(anchors["vector"].combine_chunks()).astype(float)
            low, high = (_matrix(zones[c].combine_chunks()).astype(float).T for c in ("low", "high"))
            up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
            # Intervals are widened by what rounding may take.
            slack = np.abs(vectors) @ np.maximum(np.abs(low), np.abs(high)) * (len(low) + 2) * 2.0 ** -51 + 1
            least, most = up @ low + down @ high - slack, up @ high + down @ low + slack
            allowed = (anchors["label"].to_numpy()[:, None] == zones["label"].to_numpy()) == same_label
            for lows, highs in zip(*(x.T.astype(float)[:, :, None] for x in _windows(anchors))):
                # A score beyond 64 bits counts as the nearest number within.
                wanted |= (allowed & (lows <= highs) & (np.maximum(most, -2.0 ** 63) >= lows) & (np.minimum(least, 2.0 ** 63) <= highs)).any(axis=0)
        return pa.table({"group": pa.array(np.full(wanted.sum(), key[1].as_py()), pa.int32()), "block": zones["block"].filter(pa.array(wanted))})

    return choose


def _searcher(k: int, same_label: bool):
    """A function that gives the ``k`` best rows of the given blocks in each window of each anchor."""

    def search(key: tuple, anchors: pa.Table, blocks: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and blocks.num_rows:
            own, labels = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy()
            vectors, (lows, highs) = _matrix(anchors["vector"].combine_chunks()), _windows(anchors)
            ids = blocks["ids"].combine_chunks().flatten().to_numpy()
            of = np.repeat(blocks["label"].to_numpy(), [len(x) for x in blocks["ids"]])
            candidates = blocks["vectors"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            order = np.argsort(ids, kind="stable")
            ids, of, candidates = ids[order], of[order], candidates[order]
            for start in range(0, len(own), 256):
                scores = inner_products(vectors[start: start + 256], candidates)
                for row, mine in enumerate(scores, start):
                    at = np.flatnonzero(((of == labels[row]) == same_label) & (ids != own[row]))
                    at = at[np.argsort(~mine[at], kind="stable")]
                    falling = ~mine[at]
                    for window, (low, high) in enumerate(zip(lows[row], highs[row])):
                        first, stop = np.searchsorted(falling, ~high), np.searchsorted(falling, ~low, side="right")
                        best = at[first: min(stop, first + k)]
                        found.append((np.full(len(best), own[row]), np.full(len(best), window), ids[best], mine[best]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [[]] * 4
        return pa.table({n: pa.array(x, pa.int64()) for n, x in zip(("anchor_id", "window", "vec_id", "score"), columns)})

    return search


def _best_in_windows(anchors: DataFrame, blocks: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``anchor_id, window, rank, vec_id, score``: the best ``k`` of each anchor's windows, over the blocks they need."""
    n_groups = (anchors.agg(F.max("group")).first()[0] or 0) + 1
    every = F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
    n_chunks = -(-blocks.count() // CHUNK_BLOCKS) or 1
    chunk = F.pmod(F.xxhash64("block"), F.lit(n_chunks)).cast("int")
    spread = anchors.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1)))).groupBy("length", "group", "chunk")
    zones = blocks.select("length", "label", "block", "low", "high", chunk.alias("chunk"), every.alias("group"))
    needed = spread.cogroup(zones.groupBy("length", "group", "chunk")).applyInArrow(_chooser(same_label), "group int, block long")
    read = blocks.select("length", "label", "block", "ids", "vectors", chunk.alias("chunk")).join(needed, "block")
    found = spread.cogroup(read.groupBy("length", "group", "chunk")).applyInArrow(
        _searcher(k, same_label), "anchor_id long, window long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``vectors`` has ``vec_id`` (long), ``label`` (string), ``vector`` (array<long>) and ``anchor``, true for rows that
    ask. Scores are inner products; higher ones come first, ties by smaller vec_id. An anchor's positives are
    its best rows of the same label. For each of them, the result has the first ``negatives`` rows of other labels
    that score from ``least`` to ``most`` percent of it:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Method: vectors are written in blocks of one label, in the order of a Hilbert curve, with the least and greatest value
    of each dimension. By interval arithmetic, these bound an anchor's scores with a whole block. A group of
    neighbouring anchors reads only those blocks that may hold a score in one of its windows.
    The first look for positives is in an anchor's own block, and its k-th best score bounds the search in others.

    Rows with a null id, label or vector take no part; ids are expected once. Vectors are compared with those of equal
    length. A score beyond 64 bits counts as the nearest number within. Without anchors or vectors there are no rows.
    """
    rows = vectors.where("vec_id is not null and label is not null and size(vector) > 0").select(
        "vec_id", "label", "vector", F.coalesce("anchor", F.lit(False)).alias("anchor"), F.size("vector").alias("length"))
    values = rows.select("length", F.posexplode("vector").alias("at", "value"))
    spans = values.groupBy("length", "at").agg(F.min("value").alias("low"), F.max("value").alias("high"), F.stddev("value").alias("spread"))
    widest = Window.partitionBy("length").orderBy(F.desc("spread"), "at")
    ranges: dict[int, list[tuple]] = {}
    for r in spans.withColumn("n", F.row_number().over(widest)).where(F.col("n") <= CURVE_DIMENSIONS).orderBy("length", "n").collect():
        ranges.setdefault(r.length, []).append((r["at"], r.low, r.high))
    order = ["length", "label", "place", "vec_id"]
    placed = rows.mapInArrow(_placer(ranges), "vec_id long, label string, vector array<long>, anchor boolean, length int, place long")
    blocks = materialize(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks, BLOCK)
                         .withColumn("block", F.monotonically_increasing_id()), "blocks")

    n_anchors = blocks.agg(F.sum(F.size(F.filter("marks", lambda m: m)))).first()[0] or 0
    asked = materialize(
        blocks.where(F.exists("marks", lambda m: m)).mapInArrow(_first_look(positives), ANCHOR)
        .repartitionByRange(-(-n_anchors // GROUP_ANCHORS) or 1, "block").withColumn("group", F.spark_partition_id()), "anchors")
    near = materialize(_best_in_windows(asked, blocks, positives, True).select(
        "anchor_id", F.struct("rank", F.col("vec_id").alias("id"), "score").alias("positive")), "positives")
    # Percentages of whole numbers without leaving 64 bits.
    part = lambda s, percent, rounded: rounded(s.cast("decimal(20,0)") * percent / 100).cast("long")
    windows = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list("positive")).alias("near")).select(
        "anchor_id", "near", F.transform("near", lambda p: part(p["score"], least, F.ceil)).alias("lows"),
        F.transform("near", lambda p: part(p["score"], most, F.floor)).alias("highs"))
    asked = materialize(asked.drop("lows", "highs").join(windows, "anchor_id"), "windows")
    found = _best_in_windows(asked.drop("near"), blocks, negatives, False)
    return found.join(asked.select("anchor_id", "near"), "anchor_id").withColumn(
        "positive", F.get("near", F.col("window").cast("int"))).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"))
