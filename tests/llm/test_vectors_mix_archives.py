"""Vector search and grouping, source mixing, web archives and the whole pipeline, against plain versions."""

import hashlib
import io
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tickbars.llm import queries
from tickbars.llm.top_k import exact_top_k, whole_steps
from tickbars.llm.warc import archive_pages, read_records, register_warc
from tickbars.session import  scratch_path

VECTOR = "vec_id long, embedding array<float>, label int"


def steps(vector):
    return [math.floor(1024 * float(x)) for x in vector]


def expected_top(rows, k=10, every=100):
    good = {i: steps(v) for i, v, *_ in rows if i is not None and v is not None
            and all(x is not None and math.isfinite(x) for x in v)}
    want = {}
    for q in (i for i in good if i % every == 0):
        # Scores beyond 64 bits count as the nearest number within.
        within = lambda v: min(2 ** 63 - 1, max(-2 ** 63, sum(a * b for a, b in zip(good[q], v))))
        scores = sorted((-within(v), i) for i, v in good.items() if i != q and len(v) == len(good[q]))
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return want


def test_best_matches_of_the_small_table(spark, tables):
    rows = [(r["vec_id"], r["embedding"]) for r in pq.read_table(os.path.join(tables, "embeddings.parquet")).to_pylist()]
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in queries.nearest_vectors(spark, tables).collect()}
    assert got == expected_top(rows)


def test_best_matches_with_ties_tiles_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr("tickbars.llm.top_k.TILE_ROWS", 40)
    rng = np.random.default_rng(2)
    rows = [(k, rng.integers(-3, 4, 4).astype(float).tolist(), 0) for k in range(230)]
    rows += [(300 + k, [1.0, 1.0, 1.0, 1.0], 0) for k in range(60)]
    rows += [(400, None, 0), (401, [None, 1.0, 1.0, 1.0], 0), (402, [math.nan] * 4, 0), (500, [math.inf, 0.0, 0.0, 0.0], 0),
             (600, [1.0, 2.0], 0), (601, [5.0, 2.0], 0), (None, [9.0] * 4, 0), (700, [6e5, -6e5, 6e5, 0.0], 0)]
    # Long vectors, whose scores fit 64 bits, some only because their terms cancel out.
    rows += [(701, [2.0 ** 40, 0.0, 0.0, 0.0], 0), (800, [2.0 ** 41, -(2.0 ** 41), 1.0, 0.0], 0),
             (801, [-1e9, 3e9, 0.0, 7.0], 0), (802, [2.0 ** 44, 2.0 ** 44, 0.0, 0.0], 0), (603, [1.2e9], 0), (900, [3.0], 0)]
    vectors = spark.createDataFrame(rows, VECTOR).select("vec_id", whole_steps("embedding", 1024).alias("vector"))
    asked = vectors.where("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in exact_top_k(asked, vectors).collect()}
    assert got == expected_top(rows)
    assert exact_top_k(asked.limit(0), vectors).count() == exact_top_k(asked, vectors.limit(0)).count() == 0


def expected_pages(rows):
    first = {}
    for i, html in sorted((i, html or "") for i, html in rows):
        first.setdefault(html, i)
    result = {}
    for i, html in rows:
        data = (html or "").encode()
        origin = first[html or ""]
        again = len(data) >= 100 and origin != i
        result[i] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", origin if again else None)
    return result


def test_archives_of_the_small_pages(spark, tables):
    rows = [(r["page_id"], r["html"]) for r in pq.read_table(os.path.join(tables, "pages.parquet")).to_pylist()]
    got = {r.page_id: tuple(r)[1:] for r in queries.archived_pages(spark, tables).collect()}
    assert got == expected_pages(rows)


def test_archives_of_odd_pages_and_filters(spark):
    long_page = "<p>é\r\n\r\nWARC/1.1\r\n" * 20000
    rows = [(1, "http://a.example/x y", long_page), (2, "http://b.example/\r\nWARC-Type: fake", long_page), (3, None, None),
            (4, "u", ""), (5, "u", "é" * 50), (6, "u", "é" * 50), (7, "u", "é" * 49), (8, "u", "é" * 49)]
    register_warc(spark)
    path = scratch_path(spark, "archives")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive_pages(pages).repartition(3).write.format("warc").mode("append").save(path)
    read = spark.read.format("warc").load(path)
    got = {int(r.record_id.rpartition(":")[2]): r for r in read.collect()}
    want = expected_pages([(i, html) for i, _, html in rows])
    assert {i: r.record_type for i, r in got.items()} == {i: w[2] for i, w in want.items()}
    assert got[1].payload == long_page.encode() and got[2].payload is None and got[2].payload_bytes == len(long_page.encode())
    assert got[3].target_uri is None and got[2].refers_to == "urn:page:1"
    assert read.where("record_type = 'revisit'").count() == 2
    assert read.where("target_uri like 'http://a%' and payload_bytes > 5").count() == 1
    bare = spark.read.format("warc").option("payload", "false").option("header", "WARC-Type: response").load(path)
    assert [r.payload for r in bare.collect()] == [None] * 6
    empty = scratch_path(spark, "archives")
    archive_pages(pages.limit(0)).write.format("warc").mode("append").save(empty)
    assert spark.read.format("warc").load(empty).count() == 0


def test_archives_of_several_writes(spark):
    register_warc(spark)
    path = scratch_path(spark, "archives")

    def write(page, mode):
        pages = spark.createDataFrame([(page, "u", f"page {page}")], "page_id long, url string, html string")
        archive_pages(pages).write.format("warc").mode(mode).save(path)
        return sorted(r.record_id for r in spark.read.format("warc").load(path).collect())

    assert write(1, "append") == ["urn:page:1"]
    assert write(2, "append") == ["urn:page:1", "urn:page:2"]
    assert write(3, "overwrite") == ["urn:page:3"]
    assert write(4, "overwrite") == ["urn:page:4"]
    assert write(5, "append") == ["urn:page:4", "urn:page:5"]


def test_plain_archives_are_read_without_their_payloads():
    block = b"x" * 3_000_000
    record = lambda kind, n: b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:n:%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        kind, n, len(block), block)

    class Counted(io.BytesIO):
        taken = 0

        def read(self, size=-1):
            data = super().read(size)
            self.taken += len(data)
            return data

    file = Counted(b"".join(record(b"resource" if n == 3 else b"request", n) for n in range(5)))
    rows = list(read_records(file, lambda row, headers: row["record_type"] == "resource", True))
    assert [(r["record_id"], r["payload"] == block) for r in rows] == [("urn:n:3", True)]
    assert file.taken < 9_000_000


def test_pipeline_runs_on_the_small_tables(spark, tables):
    assert corpus_pipeline.run(spark, tables).count() > 500
