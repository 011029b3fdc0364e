"""Credentials in text, judged by how many owners share each value."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.arrow_text import text_slices
from tickbars.llm.hot_keys import spread_join
from tickbars.session import materialize

# What a credential looks like, and the fewest characters of the whole match or, for assignments, of the value.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_LEAST = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# A bare word that may be a key: letters and digits mixed, and no other word character beside it.
BARE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
BARE_ENTROPY = 3.0
KINDS = ("assign", "access", "hex", "bare")

FOUND = "array<struct<kind:string,start:int,end:int,value:long,text:string>>"


def entropy(value: str) -> float:
    """Bits per character of the value's own characters."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def find_candidates(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` of everything in a text that may be a credential, by start and kind.

    A bare word is left out where a known form already covers it, and if it repeats few characters.
    """
    found = []
    if ":" in text or "=" in text:
        found += [("assign", m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LEAST]
    if "AKIA" in text:
        found += [("access", m.start(), m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), m[0]) for m in HEX.finditer(text)]
    known = sorted((start, end) for _, start, end, _ in found)
    starts, ends = [start for start, _ in known], list(accumulate((end for _, end in known), max))

    def covered(start: int, end: int) -> bool:
        """Whether a known form that starts before ``end`` reaches beyond ``start``."""
        before = bisect_left(starts, end)
        return before > 0 and ends[before - 1] > start

    found += [("bare", m.start(), m.end(), m[0]) for m in BARE.finditer(text)
              if not covered(m.start(), m.end()) and entropy(m[0]) >= BARE_ENTROPY]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("value", pa.int64()), ("text", pa.string())]))
    for batch in text_slices(batches):
        found = [[{"kind": k, "start": s, "end": e, "value": xxhash.xxh3_64_intdigest(v) - (1 << 63), "text": v}
                  for k, s, e, v in find_candidates(text or "")] for text in batch.column("text").to_pylist()]
        columns = {name: batch.column(name) for name in ("doc_id", "repository", "owner")}
        yield pa.record_batch(columns | {"found": pa.array(found, kind)})


def scan_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                 example_owners: int = 3, example_repositories: int = 100) -> DataFrame:
    """The credentials of every text, each with the number of repositories and owners that hold its value.

    Returns a row per row of ``docs``: ``doc_id`` and ``secrets``, an array of ``kind, start, end`` (code
    points, end exclusive), ``text`` (the value), ``n_repositories, n_owners`` and ``verdict``, in the order
    of start and kind. The verdict is ``example`` for values that ``example_owners`` or more owners hold, or that stand in
    ``example_repositories`` or more repositories, whoever owns them: they are copied from manuals. Others are ``live``. Known forms stay in the list with either verdict; a bare
    word is kept only when live.

    The texts are read once. Values are counted over the whole corpus by their hashes, first per repository
    and owner, so a value that is everywhere is summed up before it is shuffled. Its places are dealt over several tasks. Null texts are empty; a
    null repository or owner counts as none; rows without a doc_id and repeated rows keep their own spans.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.col(repository).cast("string").alias("repository"),
                       F.col(owner).cast("string").alias("owner"))
    scanned = materialize(rows.mapInArrow(
        _scan, f"doc_id long, repository string, owner string, found {FOUND}")
        .withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = scanned.select("row", "repository", "owner", F.explode("found").alias("s"))
    held = each.groupBy(F.col("s.value").alias("value"), "repository", "owner").agg(F.count("*").alias("places"))
    spread = materialize(held.groupBy("value").agg(
        F.count_distinct("repository").alias("n_repositories"), F.count_distinct("owner").alias("n_owners"),
        F.sum("places").alias("places")), "secret_owners")
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("s.kind"))
    copied = (F.col("n_owners") >= example_owners) | (F.col("n_repositories") >= example_repositories)
    placed = each.select("row", "s", F.col("s.value").alias("value"))
    judged = spread_join(placed, spread, ["value"], "places", ["row", "s.start"]).withColumn(
        "verdict", F.when(copied, "example").otherwise("live")) \
        .where("s.kind != 'bare' or verdict = 'live'") \
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
            F.col("s.start").alias("start"), order.alias("order"), F.col("s.kind").alias("kind"),
            F.col("s.end").alias("end"), F.col("s.text").alias("text"), "n_repositories", "n_owners",
            "verdict"))).alias("secrets"))
    return scanned.select("row", "doc_id").join(judged, "row", "left").select(
        "doc_id", F.coalesce("secrets", F.array()).alias("secrets"))


def span_text(secrets, bare: bool):
    """The spans of a ``secrets`` column as text, ``kind:start:end`` joined by commas; ``bare``: all kinds."""
    chosen = secrets if bare else F.filter(secrets, lambda s: s["kind"] != "bare")
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
