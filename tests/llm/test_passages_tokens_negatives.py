"""Repeated passages, aligned tokenizers and hard negatives against plain versions of what they compute."""

import itertools
import math
import os
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tickbars.llm import queries
from tickbars.llm.hard_negatives import hard_negatives, hilbert_index
from tickbars.llm.passage_dedup import Sketch
from tickbars.llm.token_alignment import byte_level, gallop, vocabulary_paths


def expected_passages(texts, n=13):
    """``texts`` as (doc_id, text); the words of each that no earlier document holds in a window of n words."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts]
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, words in split:
        for k in range(len(words) - n + 1):
            key = tuple(words[k: k + n])
            first[key] = min(first.get(key, float("inf")), order(i))
    out = []
    for i, words in split:
        gone = {k + j for k in range(len(words) - n + 1) if first[tuple(words[k: k + n])] < order(i) for j in range(n)}
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


def test_a_sketch_never_counts_too_little():
    keys = np.random.default_rng(1).integers(0, 1 << 64, 30_000, dtype=np.uint64)
    sketch = Sketch(20)
    for part in np.split(keys, 3):
        sketch.add(part)
    assert sketch.repeated(keys).mean() < 0.01
    sketch.add(keys[:100])
    sketch.add(np.repeat(keys[200:201], 2))
    assert sketch.repeated(keys[:100]).all() and sketch.repeated(keys[200:201]).all()


@pytest.fixture(scope="module")
def plain_tokens():
    """A function giving the (id, end byte) lists of a text for both vocabularies, or None if either spells it wrong."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a_path, b_path = vocabulary_paths()
    a, b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    a.encode_special_tokens = True
    table = byte_level()

    def tokens(text):
        if not text:
            return None
        spelled = [[(i, bytes(table[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
                   [(i, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("\u2581", " ").encode())
                    for i, p in ((i, b.id_to_piece(i)) for i in b.encode(text))]]
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in spelled):
            return None
        return [list(zip([i for i, _ in side], np.cumsum([len(t) for _, t in side]).tolist())) for side in spelled]

    return tokens


def expected_alignment(texts, tokens):
    rows, held = [], Counter()
    for i, text in texts:
        sides = tokens(text)
        if not sides:
            rows.append((i, 0, 0, "", [], 0))
            continue
        a, b = sides
        last = [{e: t for t, e in side} for side in sides]
        both = sorted(last[0].keys() & last[1].keys())
        parts = [[[] for _ in both] for _ in sides]
        for side, part in zip(sides, parts):
            for t, e in side:
                part[bisect_left(both, e)].append(str(t))
        groups = [",".join(x) + "|" + ",".join(y) for x, y in zip(*parts)]
        links = [(last[0][e], last[1][e]) for e in both]
        held.update(links)
        rows.append((i, len(a), len(b), ";".join(groups), links, len(a) + len(b) - len(both)))
    most = Counter()
    for (_, b), n in held.items():
        most[b] = max(most[b], n)
    return [(i, n_a, n_b, len(links), len(links), sum(held[x] == most[x[1]] for x in links), sum(held[x] for x in links),
             groups, overlaps) for i, n_a, n_b, groups, links, overlaps in rows]


def test_aligned_tokens_of_the_small_table(spark, tables, documents, plain_tokens):
    got = sorted(map(tuple, queries.aligned_tokens(spark, tables).drop("groups_sha256").collect()))
    want = [row[:7] + row[8:] for row in expected_alignment([(d["doc_id"], d["text"]) for d in documents], plain_tokens)]
    assert got == sorted(want) and sum(row[3] for row in got) > 0


def test_galloping_finds_every_place_from_any_guess():
    rng = np.random.default_rng(6)
    ends = np.unique(rng.integers(0, 5000, 900))
    values = rng.integers(-5, 5010, 4000)
    low = np.zeros(4000, np.int64)
    found = gallop(values, ends, rng.integers(0, len(ends), 4000), low, low + len(ends))
    assert found.tolist() == np.searchsorted(ends, values).tolist()


def expected_negatives(rows):
    """Brute force over (vec_id, label, whole-number vector, anchor)."""
    rows = [r for r in rows if r[0] is not None and r[1] is not None and r[2]]
    out = []
    for anchor, label, vector, asks in rows:
        if not asks:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, own, v, _ in rows
                        if i != anchor and len(v) == len(vector))
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [(i, n) for n, i, own in scores if own != label and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(anchor, positive, rank, i, -p, -n) for rank, (i, n) in enumerate(fits[:10], 1)]
    return sorted(out)


def test_negatives_of_the_small_table(spark, tables):
    rows = [(r["vec_id"], r["label"], r["embedding"]) for r in pq.read_table(os.path.join(tables, "embeddings.parquet")).to_pylist()]
    whole = [(i, (label + 1) % 10 if label is not None and i % 7 == 0 else label,
              v and all(x is not None and math.isfinite(x) for x in v) and [math.floor(256 * x) for x in v], i % 100 == 0)
             for i, label, v in rows]
    got = sorted(map(tuple, queries.mined_negatives(spark, tables).collect()))
    assert got == expected_negatives(whole) and got


def test_negatives_with_blocks_ties_and_odd_vectors(spark, monkeypatch):
    for name, value in (("BLOCK_ROWS", 16), ("CHUNK_BLOCKS", 3), ("GROUP_ANCHORS", 5)):
        monkeypatch.setattr(f"tickbars.llm.hard_negatives.{name}", value)
    rng = np.random.default_rng(8)
    centers = rng.integers(-40, 40, (4, 6))
    rows = [(k, "abcd"[k % 4], (centers[k % 5 % 4] + rng.integers(-9, 9, 6)).tolist(), k % 10 == 0) for k in range(300)]
    rows += [(400 + k, "b", [5] * 6, k == 0) for k in range(40)] + [(500, None, [1] * 6, True), (501, "a", None, True)]
    rows += [(502, "lone", [3] * 6, True), (503, "a", [1, 2], True), (504, "a", [2, 2], None), (505, "b", [1, 1], False),
             (506, "a", [], True), (None, "a", [1] * 6, True), (507, "a", [0] * 6, True), (508, "c", [10 ** 8] * 6, True)]
    vectors = spark.createDataFrame(rows, "vec_id long, label string, vector array<long>, anchor boolean")
    assert sorted(map(tuple, hard_negatives(vectors).collect())) == expected_negatives(rows)
    assert hard_negatives(vectors.limit(0)).count() == hard_negatives(vectors.where("not anchor")).count() == 0


def test_the_curve_visits_neighbours():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    places = hilbert_index(points, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()
