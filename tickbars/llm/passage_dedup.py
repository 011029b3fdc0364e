"""Passages that an earlier document already holds, found by a count-min sketch and exact grouping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.arrow_text import flat_words, text_slices

# An odd multiplier whose low powers differ from 1 in a low bit, so that hardly any hash bits are lost.
STEP = np.uint64(0x9E3779B97F4A7C13)
MIX = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))
# Cells of one sketch row: some for each gram that is counted, within these bounds (as powers of two).
CELLS_PER_BYTE = 0.12
LEAST_BITS, MOST_BITS = 20, 28
# Bytes of a bit map that are merged and sent together.
SEGMENT = 1 << 17


def _rolled(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive word hashes."""
    total = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        total *= STEP
        total += words[k: len(words) - n + 1 + k]
    return total


class Windows:
    """All windows of ``n`` consecutive words within one text each: ``owner`` (row of the text) and ``start``.

    ``first`` and ``second`` are independent hashes of a window's words. ``gram`` is the least hash among its
    grams of about half as many words, so equal windows have equal grams. Neighbours often share theirs:
    ``change`` marks the windows whose gram is not the one before.
    """

    def __init__(self, texts: pa.Array, n: int):
        words, self.counts = flat_words(texts)
        ends = np.cumsum(self.counts)
        owners = np.repeat(np.arange(len(self.counts)), self.counts)
        places = np.flatnonzero(ends[owners] - np.arange(len(words)) >= n)
        self.owner, self.start = owners[places], places - (ends - self.counts)[owners[places]]
        self.first = self.second = self.gram = np.zeros(0, np.uint64)
        self.change = np.zeros(0, bool)
        if len(places):
            digests = b"".join(map(xxhash.xxh3_128_digest, words.dictionary.to_numpy(zero_copy_only=False)))
            one, two = np.ascontiguousarray(np.frombuffer(digests, np.uint64).reshape(-1, 2)[words.indices.to_numpy()].T)
            self.first, self.second = _rolled(one, n)[places], _rolled(two, n)[places]
            k = n // 2 + 1
            grams = _rolled(one, k) * MIX[0]
            grams ^= grams >> np.uint64(32)
            least = grams[: len(one) - n + 1].copy()
            for at in range(1, n - k + 1):
                np.minimum(least, grams[at: at + len(least)], out=least)
            self.gram = least[places]
            self.change = np.r_[True, (self.gram[1:] != self.gram[:-1]) | (self.owner[1:] != self.owner[:-1])]


class Sketch:
    """A count-min sketch whose counters stop at two, kept as two bit maps per row: at least one, at least two."""

    def __init__(self, bits: int):
        self.bits = bits
        self.once, self.twice = (np.zeros((2, 1 << (bits - 3)), np.uint8) for _ in range(2))

    def _cells(self, keys: np.ndarray) -> list[np.ndarray]:
        return [((keys * mix) >> np.uint64(64 - self.bits)).astype(np.int64) for mix in MIX]

    @staticmethod
    def _held(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
        return (bitmap[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 > 0

    @staticmethod
    def _set(bitmap: np.ndarray, cells: np.ndarray) -> None:
        """Set the bits of sorted cells."""
        if len(cells):
            places = cells >> 3
            starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
            bitmap[places[starts]] |= np.bitwise_or.reduceat(np.uint8(1) << (cells & 7).astype(np.uint8), starts)

    def add(self, keys: np.ndarray) -> None:
        for row, cells in enumerate(self._cells(keys)):
            cells.sort()
            again = np.r_[False, cells[1:] == cells[:-1]]
            self._set(self.twice[row], cells[again | self._held(self.once[row], cells)])
            self._set(self.once[row], cells)

    def repeated(self, keys: np.ndarray) -> np.ndarray:
        """Whether the count of each key is estimated as two or more; never false if it is."""
        a, b = self._cells(keys)
        return self._held(self.twice[0], a) & self._held(self.twice[1], b)


def _sketcher(n: int, bits: int):
    """An Arrow function that sketches a partition's windows and returns the sketch in segments."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Sketch(bits)
        size = min(own.once.shape[1], SEGMENT)
        for batch in text_slices(batches):
            windows = Windows(batch.column("text"), n)
            own.add(windows.gram[windows.change])
        for row in range(2):
            for at in range(0, own.once.shape[1], size):
                once, twice = own.once[row, at: at + size], own.twice[row, at: at + size]
                if once.any():
                    yield pa.record_batch({
                        "row": pa.array([row], pa.int32()), "at": pa.array([at], pa.int64()),
                        "size": pa.array([size], pa.int32()),
                        "once": pa.array([pa.compress(once.tobytes(), "zstd", asbytes=True)]),
                        "twice": pa.array([pa.compress(twice.tobytes(), "zstd", asbytes=True)])})

    return sketch


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the segments of all partitions, each held once, and return the cells that count two or more."""
    held: dict[tuple, list[np.ndarray]] = {}
    for batch in batches:
        for part in batch.to_pylist():
            once, twice = (np.frombuffer(pa.decompress(part[c], part["size"], "zstd"), np.uint8) for c in ("once", "twice"))
            key = part["row"], part["at"]
            if key in held:
                held[key][1] |= twice | (held[key][0] & once)
                held[key][0] |= once
            else:
                held[key] = [once.copy(), twice.copy()]
    for (row, at), (_, twice) in held.items():
        if twice.any():
            yield pa.record_batch({"row": pa.array([row], pa.int32()), "at": pa.array([at], pa.int64()),
                                   "twice": pa.array([pa.compress(twice.tobytes(), "zstd", asbytes=True)])})


def corpus_sketch(texts: DataFrame, n: int, most_bits: int = MOST_BITS) -> Sketch:
    """The merged sketch of the grams of all windows in ``text``; only ``repeated`` may be asked of it.

    Partitions are sketched on their own and merged segment by segment on the executors. What reaches the driver
    is at most a bit for each cell, 2^(most_bits - 2) bytes.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(most_bits, max(LEAST_BITS, int(size * CELLS_PER_BYTE).bit_length()))
    merged = Sketch(bits)
    parts = texts.select("text").mapInArrow(_sketcher(n, bits), "row int, at long, size int, once binary, twice binary") \
        .repartition("row", "at").mapInArrow(_merge, "row int, at long, twice binary")
    length = min(merged.twice.shape[1], SEGMENT)
    for part in parts.toLocalIterator():
        merged.twice[part["row"], part["at"]: part["at"] + length] = np.frombuffer(
            pa.decompress(bytes(part["twice"]), length, "zstd"), np.uint8)
    merged.once = None
    return merged


def _finder(n: int, sketch):
    """An Arrow function that returns the windows which other texts may hold.

    A window that occurs in several documents of a slice is sent on for the first of them only. In the others it is
    known to be repeated: such windows come as stretches, with ``n`` windows from ``start`` on, and with a
    ``high`` that belongs to no window and spreads them.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=4 << 20):
            windows = Windows(batch.column("text"), n)
            maybe = sketch.value.repeated(windows.gram[windows.change])[np.cumsum(windows.change) - 1]
            owner, start, high, low = (x[maybe] for x in (windows.owner, windows.start, windows.first, windows.second))
            docs = batch.column("doc").to_numpy()
            order = np.lexsort((docs[owner], low, high))
            new = np.r_[True, (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])][: len(order)]
            earliest = docs[owner[order]][new][np.cumsum(new) - 1]
            known = np.empty(len(order), bool)
            known[order] = docs[owner[order]] > earliest
            # Windows lie in the order of the text, so known ones that follow each other are one stretch.
            at = np.flatnonzero(known)
            begins = np.r_[True, (start[at][1:] != start[at][:-1] + 1) | (owner[at][1:] != owner[at][:-1])][: len(at)]
            lengths = np.diff(np.r_[np.flatnonzero(begins), len(at)])
            rows = np.r_[np.flatnonzero(~known), at[begins]]
            spread = docs[owner[at[begins]]].astype(np.uint64) * STEP + start[at[begins]].astype(np.uint64)
            single = len(rows) - len(spread)
            yield pa.record_batch({
                "doc": pa.array(docs[owner[rows]]), "text_hash": batch.column("text_hash").take(pa.array(owner[rows])),
                "start": pa.array(start[rows], pa.int32()), "n": pa.array(np.r_[np.zeros(single, np.int32), lengths], pa.int32()),
                "high": pa.array(np.r_[high[rows[:single]], spread].view(np.int64)),
                "low": pa.array(np.r_[low[rows[:single]], spread].view(np.int64))})

    return find


def _remover(n: int):
    """An Arrow function that takes ``stretches`` of windows, each a start and a number of windows, out of each text."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, counts = flat_words(batch.column("text"))
            begins = np.cumsum(counts) - counts
            lists = batch.column("stretches")
            stretches = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.int64)
            starts = (stretches >> 32) + np.repeat(begins, pc.fill_null(pc.list_value_length(lists), 0).to_numpy())
            stops = starts + (stretches & 0xFFFFFFFF) + n - 1
            edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(stops, minlength=len(words) + 1)
            stays = np.cumsum(edges)[: len(words)] == 0
            kept = np.r_[0, np.cumsum(stays)][np.r_[0, np.cumsum(counts)]]
            left = words.filter(pa.array(stays)).dictionary_decode().cast(pa.string())
            lists = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), left)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text": pc.binary_join(lists, " "),
                "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(counts - np.diff(kept), pa.int64())})

    return remove


def without_repeated_passages(docs: DataFrame, n: int = 13, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` without the passages of ``n`` words or more that a document with a smaller doc_id also holds.

    Returns ``doc_id, text, n_words`` (before) and ``n_removed`` for each row. Words are separated by blanks and
    otherwise taken as they are. A word goes if it lies in a window of ``n`` consecutive words that also stand
    in an earlier document; all windows are judged on the input. The words that stay are joined by one blank.

    Method: a count-min sketch is merged from one sketch per partition. It counts one short gram for each window, the
    same one for equal windows, so it may count a window too often but never too rarely. A second pass groups only the
    windows that it takes for repeated, by 128-bit hashes, and loses none. Each slice of text sends a window once,
    however many of its documents hold it, so no group is much larger than the number of slices.
    The sketch grows with the text up to 2^``most_bits`` cells a row (128 MB in a task, 64 MB broadcast).
    Beyond about 5 GB of different text it lets more and more single windows through, unless ``most_bits`` is
    raised, which costs time but changes no result.

    Null, empty and blank texts have no words and come back empty. A row without a doc_id comes after all others.
    Rows with the same doc_id don't take words from each other. No rows give no rows. Other columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    rows = rows.withColumn("doc", F.coalesce("doc_id", F.lit(2 ** 63 - 1)))
    sketch = docs.sparkSession.sparkContext.broadcast(corpus_sketch(rows, n, most_bits))
    windows = rows.select("doc", "text_hash", "text").mapInArrow(
        _finder(n, sketch), "doc long, text_hash long, start int, n int, high long, low long")
    earliest = F.min("doc").over(Window.partitionBy("high", "low"))
    stretches = windows.withColumn("earliest", earliest).where("n > 0 or earliest < doc").groupBy("doc", "text_hash").agg(
        F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + F.greatest("n", F.lit(1))).alias("stretches"))
    return rows.join(stretches.hint("shuffle_hash"), ["doc", "text_hash"], "left").select("doc_id", "text", "stretches") \
        .mapInArrow(_remover(n), "doc_id long, text string, n_words long, n_removed long")
