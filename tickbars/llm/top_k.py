"""Exact top-k search by integer inner product, selecting each query's k-th score with global histograms."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbars.session import materialize

# Rows of each side that one scoring task holds on average, and bits by which a histogram round narrows scores.
TILE_ROWS = 8192
ROUND_BITS = 9
MOST = 2 ** 63 - 1


def whole_steps(vector: str, steps: int):
    """``vector`` with each component x as floor(steps * x); null if any component is null or not finite."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(wide, lambda x: F.floor(x * steps)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _scores(queries: pa.Table, candidates: pa.Table):
    """Slices of queries with their integer scores against all candidates and a mask of pairs that count."""
    q, c = _matrix(queries["vector"]), _matrix(candidates["vector"])
    q_ids, c_ids = queries["query_id"].to_numpy(), candidates["vec_id"].to_numpy()
    for start in range(0, len(q), 256):
        part = slice(start, start + 256)
        yield part, inner_products(q[part], c), q_ids[part, None] != c_ids[None, :]


def inner_products(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """The whole-number inner products of the rows of ``q`` with those of ``c``, bounded to 64 bits."""
    most = lambda x: np.abs(x.max(initial=0).astype(float)) + np.abs(x.min(initial=0).astype(float))
    largest = most(q) * most(c) * max(1, q.shape[1])
    # Products of doubles are exact below 2^53 and much faster.
    kind = np.float64 if largest < 2 ** 53 else np.int64
    scores = (q.astype(kind) @ c.astype(kind).T).astype(np.int64)
    return _bounded(scores, q, c) if largest >= 2 ** 62 else scores


def _bounded(scores: np.ndarray, q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """``scores``, computed modulo 2^64, with those that don't fit 64 bits replaced by the nearest number that does.

    Products of doubles tell which scores fit. Where rounding leaves that open, whole numbers of any size decide.
    """
    a, b = q.astype(float), c.astype(float).T
    rough, slack = a @ b, np.abs(a) @ np.abs(b) * (q.shape[1] + 2) * 2.0 ** -50
    scores = np.where(np.abs(rough) - slack >= 2.0 ** 63, np.where(rough > 0, MOST, -MOST - 1), scores)
    for i, j in zip(*np.nonzero(np.abs(np.abs(rough) - 2.0 ** 63) <= slack)):
        scores[i, j] = min(MOST, max(-MOST - 1, sum(x * y for x, y in zip(q[i].tolist(), c[j].tolist()))))
    return scores


def _counter(shift: int, n_bins: int):
    """A function that counts a tile's scores in ``n_bins`` bins of 2^shift from each query's lower bound on."""

    def count(key: tuple, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, bins, counts = [], [], []
        if queries.num_rows and candidates.num_rows:
            q_ids, low, need = (queries[n].to_numpy() for n in ("query_id", "low", "need"))
            for part, scores, others in _scores(queries, candidates):
                place = (scores - low[part, None]) >> shift
                place[~others | (place < 0) | (place >= n_bins)] = -1
                # The k-th score overall is never under the k-th of one tile, so lower bins don't matter.
                most = int(need[part].max())
                if place.shape[1] > most:
                    place = np.partition(place, place.shape[1] - most, axis=1)[:, -most:]
                rows, columns = np.nonzero(place >= 0)
                code, n = np.unique((rows << ROUND_BITS) + place[rows, columns], return_counts=True)
                ids.append(q_ids[part][code >> ROUND_BITS])
                bins.append(code & ((1 << ROUND_BITS) - 1))
                counts.append(n)
        join = lambda x: pa.array(np.concatenate(x) if x else [], pa.int64())
        return pa.table({"query_id": join(ids), "bin": join(bins), "n": join(counts)})

    return count


def _chooser(k: int):
    """A function that gives a tile's rows at or above each query's k-th score, at most its own k best."""

    def choose(key: tuple, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and candidates.num_rows:
            q_ids, low, c_ids = queries["query_id"].to_numpy(), queries["low"].to_numpy(), candidates["vec_id"].to_numpy()
            for part, scores, others in _scores(queries, candidates):
                for row, (own, query, least) in enumerate(zip(scores, q_ids[part], low[part])):
                    at = np.flatnonzero((own >= least) & others[row])
                    at = at[np.lexsort((c_ids[at], -own[at]))[:k]]
                    found.append((np.full(len(at), query), c_ids[at], own[at]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [[], [], []]
        return pa.table({n: pa.array(x, pa.int64()) for n, x in zip(("query_id", "vec_id", "score"), columns)})

    return choose


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """For each query the ``k`` candidates with the highest inner product, ties to the smaller id.

    ``queries`` has ``query_id, vector`` and ``candidates`` ``vec_id, vector``, with ids of type long and
    vectors of type array<long>. Returns ``query_id, rank`` (from 1), ``vec_id, score``.

    Method: both sides are dealt over tiles, blocks of queries against blocks of candidates, and a tile is
    a task's work. Each round scores everything and adds the tiles' histograms up to one histogram per
    query, which narrows the range that holds the query's k-th score. When the range is one value, the rows
    at or above it are selected and ties are broken by id. The rounds follow from the largest component.

    A candidate with the query's own id is not counted. Vectors are compared only with those of equal
    length. Rows with a null id or vector take no part; ids are expected once per side. Vectors so long that inner
    products could exceed 64 bits are left out of the histograms: tiles give their best matches directly, and a score
    beyond 64 bits counts as the nearest number within. A query with fewer than ``k`` candidates gets them all;
    without candidates it gets no row.
    """
    largest = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))
    # No inner product of two vectors exceeds the larger of these.
    reach = F.coalesce(largest * largest * F.size("vector"), F.lit(0.0))

    def usable(side: DataFrame, key: str) -> DataFrame:
        return materialize(side.where(F.col(key).isNotNull() & F.col("vector").isNotNull()).select(
            key, "vector", F.size("vector").alias("length"), reach.alias("reach")), key)

    queries, candidates = usable(queries, "query_id"), usable(candidates, "vec_id")
    fits, exceeds = F.col("reach") < 2.0 ** 61, F.col("reach") >= 2.0 ** 61
    every_query, long_queries, long_candidates = queries, queries.where(exceeds), candidates.where(exceeds)
    sizes = [F.count("*"), F.max(F.when(fits, F.col("reach"))), F.count_if(exceeds)]
    n_queries, query_reach, n_long_queries = queries.agg(*sizes).first()
    n_candidates, candidate_reach, n_long_candidates = candidates.agg(*sizes).first()
    queries, candidates = queries.where(fits), candidates.where(fits)
    query_blocks, candidate_blocks = -(-n_queries // TILE_ROWS) or 1, -(-n_candidates // TILE_ROWS) or 1
    bound = max(1, int(max(query_reach or 0, candidate_reach or 0)))

    block = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    tile = ["length", "query_block", "candidate_block"]
    found = "query_id long, vec_id long, score long"

    def tiles(asked: DataFrame, offered: DataFrame):
        left = asked.withColumn("query_block", block("query_id", query_blocks)) \
            .withColumn("candidate_block", every(candidate_blocks)).drop("reach")
        right = offered.withColumn("candidate_block", block("vec_id", candidate_blocks)) \
            .withColumn("query_block", every(query_blocks)).drop("reach")
        return left.groupBy(*tile).cogroup(right.groupBy(*tile))

    # The k-th score lies in [low, low + 2^bits); need: how many more rows the range has to give.
    bits = (2 * bound).bit_length()
    bounds = queries.select("query_id", F.lit(-bound).alias("low"), F.lit(k).cast("long").alias("need"))
    while bits > 0:
        shift = max(0, bits - ROUND_BITS)
        counts = tiles(queries.join(bounds, "query_id"), candidates) \
            .applyInArrow(_counter(shift, 1 << (bits - shift)), "query_id long, bin long, n long") \
            .groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        located = counts.withColumn("total", F.sum("n").over(down)).join(bounds, "query_id") \
            .where("total >= need and total - n < need") \
            .select("query_id", (F.col("low") + F.col("bin") * (1 << shift)).alias("low"),
                    (F.col("need") - F.col("total") + F.col("n")).alias("need"))
        # A query with too few candidates keeps the lowest bound, so all of them are chosen.
        bounds = materialize(bounds.select("query_id", F.col("low").alias("old"), F.col("need").alias("old_need"))
                             .join(located, "query_id", "left")
                             .select("query_id", F.coalesce("low", "old").alias("low"),
                                     F.coalesce("need", "old_need").alias("need")), "bounds")
        bits = shift
    chosen = tiles(queries.join(bounds, "query_id"), candidates).applyInArrow(_chooser(k), found)
    lowest = F.lit(-MOST - 1).alias("low")
    if n_long_candidates:
        chosen = chosen.union(tiles(every_query.select("*", lowest), long_candidates).applyInArrow(_chooser(k), found))
    if n_long_queries:
        chosen = chosen.union(tiles(long_queries.select("*", lowest), candidates).applyInArrow(_chooser(k), found))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return chosen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
