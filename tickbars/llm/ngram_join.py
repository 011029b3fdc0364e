"""Documents whose sets of word n-grams are alike, by MinHash banding and exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.arrow_text import flat_words, key_runs, text_slices
from tickbars.llm.components import connected_components
from tickbars.session import materialize

# Odd 64-bit multipliers that mix word hashes into n-gram hashes.
GRAM_STEP = np.uint64(0x9E3779B97F4A7C15)
GRAM_MIX = np.uint64(0xD6E8FEB86659FD93)
# What one comparison task holds of each side at most, on average: documents and n-grams.
CELL_DOCUMENTS = 1000
CELL_GRAMS = 2_000_000


def choose_bands(similarity: float, recall: float, max_hashes: int = 256) -> tuple[int, int]:
    """Bands and rows per band: the most rows with which ``max_hashes`` still reach the recall.

    A pair of Jaccard similarity s shares one of b bands of r rows with probability 1 - (1 - s^r)^b.
    """
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        hit = similarity ** rows
        bands = 1 if hit >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-hit))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def gram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's word n-grams.

    Words are separated by blanks; case, punctuation and words without a letter or digit don't count.
    A text of fewer than ``n`` words, but at least one, has one n-gram of all its words.
    """
    words, lengths = flat_words(texts)
    plain = pc.replace_substring_regex(pc.utf8_lower(words.dictionary), r"[^\pL\pN]+", "")
    hashes = np.array([xxhash.xxh3_64_intdigest(w) if w else 0 for w in plain.to_pylist()], dtype=np.uint64)
    flat = hashes[words.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    counted = flat != 0
    flat, owner = flat[counted], owner[counted]
    lengths = np.bincount(owner, minlength=len(lengths))
    padded = np.where(lengths > 0, np.maximum(lengths, n), 0)
    starts = np.cumsum(padded) - padded
    line = np.zeros(int(padded.sum()) + n, dtype=np.uint64)
    line[starts[owner] + np.arange(len(flat)) - (np.cumsum(lengths) - lengths)[owner]] = flat
    grams = line[: len(line) - n + 1].copy()
    for k in range(1, n):
        grams *= GRAM_STEP
        grams += line[k: len(line) - n + 1 + k]
    grams ^= grams >> np.uint64(32)
    grams *= GRAM_MIX
    grams ^= grams >> np.uint64(29)
    return [np.unique(grams[s: s + max(0, p - n + 1)]) for s, p in zip(starts, padded)]


def _signer(n: int, bands: int, rows: int):
    """An Arrow function giving each document its n-gram count, set fingerprint and band hashes."""
    rng = np.random.default_rng(5)
    times = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)[:, None] | np.uint32(1)
    plus = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)[:, None]
    salt = rng.integers(0, 1 << 63, bands, dtype=np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = gram_sets(batch.column("text"), n)
            keys = np.zeros((len(sets), bands), dtype=np.uint64)
            for row, grams in enumerate(sets):
                least = np.full(bands * rows, 0xFFFFFFFF, dtype=np.uint32)
                for start in range(0, len(grams), 4096):
                    part = (grams[start: start + 4096] >> np.uint64(32)).astype(np.uint32)
                    np.minimum(least, (part * times + plus).min(axis=1), out=least)
                key = salt.copy()
                for column in least.reshape(bands, rows).T:
                    key = (key ^ column) * GRAM_STEP
                    key ^= key >> np.uint64(31)
                keys[row] = key
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "n_grams": pa.array([len(s) for s in sets], pa.int64()),
                "fingerprint": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                                        pa.binary()),
                "bands": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32),
                                                  pa.array(keys.reshape(-1).view(np.int64)))})

    return sign


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of every two sets.

    Elements in many sets are counted by matrix products, those in a few sets by pairing their owners,
    so neither a passage in all sets nor many rare elements make the count slow.
    """
    k = len(sets)
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(k), [len(s) for s in sets])
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    new = np.r_[True, flat[1:] != flat[:-1]]
    element = np.cumsum(new) - 1
    spread = np.diff(np.r_[np.flatnonzero(new), len(flat)])[element]
    counts = np.zeros((k, k), dtype=np.int64)
    few = (spread > 1) & (spread <= 24)
    e, o = element[few], owner[few]
    for step in range(1, 24):
        same = e[step:] == e[:-step]
        if not same.any():
            break
        pairs = np.bincount(o[:-step][same] * k + o[step:][same], minlength=k * k).reshape(k, k)
        counts += pairs + pairs.T
    many = spread > 24
    if many.any():
        columns, column = np.unique(element[many], return_inverse=True)
        o = owner[many]
        width = max(1, (8 << 20) // k)
        cuts = np.searchsorted(column, np.arange(0, len(columns) + width, width))
        for start, stop in zip(cuts, cuts[1:]):
            part = np.zeros((k, width), dtype=np.float32)
            part[o[start:stop], column[start:stop] % width] = 1
            counts += (part @ part.T).astype(np.int64)
    np.fill_diagonal(counts, [len(s) for s in sets])
    return counts


def local_roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches through a symmetric link matrix."""
    roots = ids.copy()
    rows, columns = np.nonzero(linked)
    while len(rows):
        nearer = roots.copy()
        np.minimum.at(nearer, rows, roots[columns])
        if (nearer == roots).all():
            break
        roots = nearer
    return roots


def _comparer(similarity: float):
    """An Arrow function that compares the sets of each cell pair and gives links per document."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_runs(batches, ["family", "i", "j"]):
            _, first = np.unique(group["doc_id"].to_numpy(), return_index=True)
            group = group.take(first)
            if group.num_rows < 2:
                continue
            ids = group["doc_id"].to_numpy()
            cells = group["cell"].to_numpy()
            copies = group["copies"].to_numpy()
            sets = [np.frombuffer(s, dtype=np.uint64) for s in group["grams"].to_pylist()]
            sizes = np.array([len(s) for s in sets])
            common = overlaps(sets)
            linked = common / (sizes[:, None] + sizes[None, :] - common) >= similarity
            np.fill_diagonal(linked, False)
            if group["i"][0] != group["j"][0]:
                linked &= cells[:, None] != cells[None, :]
            links = linked @ copies
            some = links > 0
            if some.any():
                yield pa.record_batch({"doc_id": pa.array(ids[some]), "links": pa.array(links[some], pa.int64()),
                                       "root": pa.array(local_roots(linked, ids)[some])})

    return compare


def ngram_groups(docs: DataFrame, n: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of at least ``similarity``.

    Takes ``doc_id`` and ``text`` of ``docs`` and returns one row for each row:
    ``doc_id, n_grams, class_id, n_links, group_id``. ``class_id`` is the smallest doc_id with the same
    n-gram set, ``n_links`` the number of other documents that are similar enough, copies included, and
    ``group_id`` the smallest doc_id reachable over such links.

    Method: copies are one class, and only one document of a class goes on. MinHash signatures are cut
    into bands, whose number and length follow from ``recall`` at the threshold. Classes that share a
    band hash are candidates, and candidates that hang together form a family. The full n-gram sets of a
    family are compared exactly inside tasks, which return counts instead of pairs. A large family is
    dealt over cells, and each pair of cells is a task's work, so no task holds a whole family.

    Null, empty and wordless texts, and rows without a doc_id, link with nothing and are their own group.
    Rows that repeat a doc_id are one document. No rows give no rows. Other columns are ignored.
    """
    bands, rows = choose_bands(similarity, recall)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    signed = materialize(texts.mapInArrow(
        _signer(n, bands, rows), "doc_id long, n_grams long, fingerprint binary, bands array<long>"), "signatures")
    classes = materialize(
        signed.where("fingerprint is not null and doc_id is not null").groupBy("fingerprint")
        .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"), F.max("n_grams").alias("n_grams"),
             F.min_by("bands", "doc_id").alias("bands")), "classes")

    banded = classes.select("class_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("class_id").alias("first"), F.max("class_id").alias("last"))
    candidates = banded.join(shared.where("first < last"), "band").where("class_id != first")
    families = connected_components(candidates, "class_id", "first") \
        .select(F.col("id").alias("class_id"), F.col("component").alias("family"))

    members = families.join(classes.drop("bands"), "class_id")
    cells = members.groupBy("family").agg(F.greatest(
        F.ceil(F.sum("n_grams") / CELL_GRAMS), F.ceil(F.count("*") / CELL_DOCUMENTS)).cast("int").alias("cells"))
    members = members.join(cells, "family").select(
        F.col("class_id").alias("doc_id"), "copies", "family", "cells",
        F.pmod(F.xxhash64("class_id"), F.col("cells")).cast("int").alias("cell")).dropDuplicates(["doc_id"])
    found = texts.join(members.hint("shuffle_hash"), "doc_id").mapInArrow(
        _set_writer(n), "doc_id long, copies long, family long, cells int, cell int, grams binary")
    other = F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
    dealt = found.select("doc_id", "copies", "family", "cell", "grams", other.alias("other")).select(
        "doc_id", "copies", "family", "cell", "grams", F.least("cell", "other").alias("i"),
        F.greatest("cell", "other").alias("j"))
    links = materialize(
        dealt.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j", "doc_id", "grams")
        .mapInArrow(_comparer(similarity), "doc_id long, links long, root long"), "links")

    groups = connected_components(links, "doc_id", "root").withColumnRenamed("id", "class_id")
    counts = links.groupBy(F.col("doc_id").alias("class_id")).agg(F.sum("links").alias("links"))
    of_class = classes.select("fingerprint", "class_id", "copies").join(counts, "class_id", "left") \
        .join(groups, "class_id", "left")
    return signed.select("doc_id", "n_grams", "fingerprint").join(of_class, "fingerprint", "left").select(
        "doc_id", "n_grams", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.when(F.col("doc_id").isNull(), 0)
        .otherwise(F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class_id", "doc_id")).alias("group_id"))


def _set_writer(n: int):
    """An Arrow function that replaces each text by its n-gram set."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            columns = {name: batch.column(name) for name in ("doc_id", "copies", "family", "cells", "cell")}
            grams = pa.array([s.tobytes() for s in gram_sets(batch.column("text"), n)], pa.binary())
            yield pa.record_batch(columns | {"grams": grams})

    return write


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the document with the smallest doc_id.

    Rows without a doc_id stay. ``options`` are those of ``ngram_groups``.
    """
    copies = ngram_groups(docs, **options).where("doc_id != group_id").select("doc_id").distinct()
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti")
