"""Near-equal embeddings by random-hyperplane hashing, exact cosine checks and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.arrow_text import key_runs
from tickbars.llm.components import connected_components
from tickbars.llm.ngram_join import local_roots
from tickbars.session import materialize

# Sign bits of a table's hash, number of tables, and vectors of one bucket that a task compares with others.
BITS = 16
TABLES = 28
CELL_ROWS = 1000


def hyperplanes(length: int, bits: int, tables: int) -> np.ndarray:
    """The same random directions in every task, for vectors of one length."""
    return np.random.default_rng([length, bits, tables]).normal(size=(length, bits * tables))


def sign_hashes(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One integer per vector and table, whose bits say on which side of each plane the vector lies."""
    sides = (vectors @ hyperplanes(vectors.shape[1], bits, tables) > 0).reshape(len(vectors), tables, bits)
    return sides @ (1 << np.arange(bits))


def _hasher(bits: int, tables: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array(batch.column("vector").value_lengths())
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                vectors = rows.column("vector").flatten().to_numpy().reshape(-1, length)
                keys = sign_hashes(vectors, bits, tables).astype(np.int32)
                yield pa.record_batch({
                    "rep": rows.column("rep"), "label": rows.column("label"), "length": pa.array(lengths[lengths == length], pa.int32()),
                    "signs": pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32),
                                                      pa.array(keys.reshape(-1)))})

    return hashed


def _comparer(similarity: float, bits: int, tables: int):
    """An Arrow function that compares the vectors of each bucket's cell pair and gives links per vector.

    A pair that meets in several tables is counted in the first of them, so nothing has to be made distinct.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_runs(batches, ["bucket", "i", "j"]):
            if group.num_rows < 2:
                continue
            ids, copies, cells, place = (group[n].to_numpy() for n in ("rep", "copies", "cell", "place"))
            raw = group["vector"].combine_chunks()
            vectors = raw.flatten().to_numpy().reshape(len(raw), -1)
            unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
            linked = np.triu(unit @ unit.T >= similarity, 1)
            if group["i"][0] != group["j"][0]:
                linked &= cells[:, None] != cells[None, :]
            a, b = np.nonzero(linked)
            if not len(a):
                continue
            signs = sign_hashes(vectors, bits, tables)
            counted = np.zeros(len(a), dtype=bool)
            for start in range(0, len(a), 1 << 18):
                part = slice(start, start + (1 << 18))
                counted[part] = (signs[a[part]] == signs[b[part]]).argmax(axis=1) == place[0]
            a, b = a[counted], b[counted]
            linked = np.zeros(linked.shape, dtype=bool)
            linked[a, b] = linked[b, a] = True
            some = linked.any(axis=1)
            if some.any():
                yield pa.record_batch({"rep": pa.array(ids[some]), "links": pa.array((linked @ copies)[some], pa.int64()),
                                       "root": pa.array(local_roots(linked, ids)[some])})

    return compare


def vector_groups(vectors: DataFrame, similarity: float = 0.98, bits: int = BITS, tables: int = TABLES) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``similarity``, and group what hangs together.

    Takes ``vec_id, embedding, label`` and returns one row per row: ``vec_id, n_links`` (other vectors
    linked directly), ``component_id`` (the smallest vec_id reachable, itself included) and ``kept``.

    Method: equal vectors are one class that goes on once. Each of ``tables`` hash tables puts a vector into
    the bucket of its signs against ``bits`` random planes; vectors at the threshold share no bucket in about
    one of 160,000 cases with the defaults. Only buckets with two classes or more get vectors. Their cosines
    are computed in double precision inside tasks, which return counts. A large bucket is dealt over cells
    and each pair of cells is a task's work.

    Vectors that are null, empty, zero or hold null or non-finite components, and rows without a label or
    id, link with nothing. Rows that repeat a vec_id are copies of each other. No rows give no rows.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    valid = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          wide.alias("vector"))
    usable = rows.where(valid)
    classes = materialize(usable.groupBy("label", "vector").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vectors")
    signed = materialize(classes.select("rep", "label", "vector").mapInArrow(
        _hasher(bits, tables), "rep long, label string, length int, signs array<int>"), "signs")
    placed = signed.select("rep", "label", "length", F.posexplode("signs").alias("place", "sign")).select(
        "rep", "place", F.xxhash64("label", "length", "place", "sign").alias("bucket"))
    full = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / CELL_ROWS).cast("int").alias("cells"))
    dealt = placed.join(full, "bucket").withColumn("cell", F.pmod(F.xxhash64("rep"), F.col("cells")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1))) \
        .select("rep", "place", "bucket", "cell", F.least("cell", "other").alias("i"),
                F.greatest("cell", "other").alias("j"))
    links = materialize(
        dealt.join(classes.select("rep", "copies", "vector"), "rep")
        .repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j", "rep")
        .mapInArrow(_comparer(similarity, bits, tables), "rep long, links long, root long"), "links")

    groups = connected_components(links, "rep", "root").withColumnRenamed("id", "rep")
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    of_class = classes.join(counts, "rep", "left").join(groups, "rep", "left") \
        .select("label", "vector", "rep", "copies", "links", "component")
    linked = usable.join(of_class, ["label", "vector"]).select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"))
    alone = rows.where(~F.coalesce(valid, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
