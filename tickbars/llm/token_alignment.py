"""Aligning the tokens of two vocabularies over the same text, by the bytes at which both end."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickbars.llm.arrow_text import text_slices
from tickbars.llm.token_cache import TokenCache
from tickbars.session import materialize

REMEMBERED = 100_000
# New words that are encoded in one piece of text.
TOGETHER = 256
# A word that ends in a blank, or holds the mark that stands for one, isn't encoded apart from its neighbours.
BOUND = r"^$|[\s\pZ\x{85}\x{1c}-\x{1f}]$|\x{2581}"


def byte_level() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for their own byte, those from U+0100 on for the other bytes in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """Encodes texts and knows each token's bytes; ``many`` gives the ids of a list of texts, a blank before each."""

    def __init__(self, many, tokens: list[bytes]):
        self.many = many
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.begins, self.data = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(tokens), np.uint8)

    @staticmethod
    def load(path: str) -> Vocabulary:
        """Read a byte-level ``.json`` vocabulary or a sentencepiece ``.model``."""
        if path.endswith(".model"):
            pieces = SentencePieceProcessor(model_file=path)
            text = lambda i: pieces.id_to_piece(i)
            return Vocabulary(lambda texts: pieces.encode(texts, num_threads=1), [
                bytes([int(text(i)[3:5], 16)]) if pieces.is_byte(i) else text(i).replace("▁", " ").encode()
                for i in range(pieces.get_piece_size())])
        # A task has one core; more threads cost memory and time.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer, table = Tokenizer.from_file(path), byte_level()
        tokenizer.encode_special_tokens = True
        own = {i: token for token, i in tokenizer.get_vocab().items()}
        return Vocabulary(
            lambda texts: [e.ids for e in tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)],
            [bytes(table[c] for c in own.get(i, "")) for i in range(max(own) + 1)])

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each word, and the ids of all of them in a row.

        Many words are encoded as one text, whose ids are cut where words end. If that doesn't work out, since a word
        isn't spelled out as it is, each word of the text is encoded alone.
        """
        parts = [words[k: k + TOGETHER] for k in range(0, len(words), TOGETHER)]
        counts, ids = [], []
        for part, found in zip(parts, self.many([" ".join(p) for p in parts])):
            found = np.asarray(found, np.uint32)
            ends, upto = np.cumsum(self.sizes[found]), np.cumsum([len(w.encode()) + 1 for w in part])
            cuts = np.searchsorted(ends, upto)
            if ends[-1] == upto[-1] and (ends[cuts] == upto).all():
                counts.append(np.diff(np.r_[-1, cuts]))
                ids.append(found)
            else:
                alone = self.many(part)
                counts.append(np.array([len(i) for i in alone]))
                ids += [np.asarray(i, np.uint32) for i in alone]
        return np.concatenate(counts), np.concatenate(ids)

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of tokens in a row."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.data[np.repeat(self.begins[ids] - ends + sizes, sizes) + np.arange(sizes.sum())]


class Encoder:
    """Token ids of whole texts in several vocabularies."""

    def __init__(self, vocabularies: list[Vocabulary]):
        self.vocabularies, self.cache = vocabularies, TokenCache([v.words for v in vocabularies], REMEMBERED)

    def encode(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vocabulary the ids of all texts in a row and their number for each text.

        No token reaches over a blank from one word to the next, so words are encoded once. Texts with several
        blanks in a row are encoded whole.
        """
        split = pc.split_pattern(texts, " ")
        words, counts = split.flatten().dictionary_encode(), pc.list_value_length(split).to_numpy().astype(np.int64)
        bound = pc.match_substring_regex(words.dictionary, BOUND).to_numpy(zero_copy_only=False)[words.indices.to_numpy()]
        whole = np.bincount(np.repeat(np.arange(len(counts)), counts)[bound], minlength=len(counts)) > 0
        if whole.any():
            own = texts.filter(pa.array(whole)).to_pylist()
            rest = [] if whole.all() else [np.split(ids, np.cumsum(n)[:-1]) for ids, n in self.encode(texts.filter(pa.array(~whole)))]
            out = []
            for k, v in enumerate(self.vocabularies):
                found, others = iter(v.many(own)), iter(rest[k] if rest else ())
                parts = [np.asarray(next(found if w else others), np.uint32) for w in whole]
                out.append((np.concatenate(parts), np.array([len(p) for p in parts])))
            return out
        upto = np.r_[0, np.cumsum(counts)]
        found = self.cache.lookup(words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy())
        return [(ids, np.diff(np.r_[0, ends][upto])) for ids, ends in found]


def gallop(values: np.ndarray, ends: np.ndarray, guess: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each value, the first place from ``low`` to ``high`` of the sorted ``ends`` that isn't less than it.

    From ``guess`` on, steps double until they enclose the place, and halving finds it. All values are searched for
    at the same time. The place is ``high`` if all ends before are less.
    """
    low, high = low.copy(), high.copy()
    up = ends[guess] < values
    for rising in (True, False):
        lanes, step = np.flatnonzero(up == rising), 1
        at = guess[lanes]
        while len(lanes):
            less = ends[at] < values[lanes]
            low[lanes[less]] = at[less] + 1
            high[lanes[~less]] = at[~less]
            at = at + step if rising else at - step
            on = (less == rising) & (low[lanes] < high[lanes])
            lanes, at, step = lanes[on], np.clip(at[on], low[lanes[on]], high[lanes[on]] - 1), 2 * step
    lanes = np.flatnonzero(low < high)
    while len(lanes):
        at = (low[lanes] + high[lanes]) // 2
        less = ends[at] < values[lanes]
        low[lanes[less]] = at[less] + 1
        high[lanes[~less]] = at[~less]
        lanes = lanes[low[lanes] < high[lanes]]
    return low


def common_ends(ends: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places in both lists of the ends that they share, and the number of overlapping tokens for each text.

    In each text the shorter list is looked up in the longer. A token overlaps those of the other list from the rank
    of its start to the rank of its end.
    """
    begins = [np.cumsum(n) - n for n in counts]
    partner, overlaps = np.full(len(ends[0]), -1), np.zeros(len(counts[0]), np.int64)
    for short, long in ((0, 1), (1, 0)):
        chosen = counts[short] <= counts[long] if short == 0 else counts[short] < counts[long]
        own, size = np.where(chosen, counts[short], 0), counts[long]
        text = np.repeat(np.arange(len(own)), own)
        if not len(text):
            continue
        rank = np.arange(len(text)) - (np.cumsum(own) - own)[text]
        driver = begins[short][text] + rank
        first = begins[long][text]
        at = gallop(ends[short][driver], ends[long], first + rank * size[text] // own[text], first, first + size[text])
        shared = ends[long][np.minimum(at, len(ends[long]) - 1)] == ends[short][driver]
        pair = driver[shared], at[shared]
        partner[pair[short]] = pair[long]
        before = np.where(rank > 0, np.r_[0, (at + shared)[:-1]], first)
        overlaps += np.bincount(text, at - before + 1, minlength=len(own)).astype(np.int64)
    places = np.flatnonzero(partner >= 0)
    return places, partner[places], overlaps


@lru_cache(1)
def encoder_of(a_path: str, b_path: str) -> Encoder:
    """The encoder of two vocabularies, kept by a Python worker from task to task."""
    return Encoder([Vocabulary.load(a_path), Vocabulary.load(b_path)])


def _lists(values: pa.Array, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), values)


def _aligner(a_path: str, b_path: str):
    """An Arrow function that encodes texts with both vocabularies and cuts their tokens into groups."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(a_path, b_path)
        vocabularies = encoder.vocabularies
        for batch in text_slices(batches):
            texts = batch.column("text")
            sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
            sizes += sizes > 0
            encoded = encoder.encode(texts)
            same = sizes > 0
            for v, (ids, n) in zip(vocabularies, encoded):
                same &= np.bincount(np.repeat(np.arange(len(n)), n), v.sizes[ids], minlength=len(n)) == sizes
            # Only texts that both spell out byte by byte have tokens.
            wanted = np.frombuffer(b"".join(b" " + t.encode() for t in texts.filter(pa.array(same)).to_pylist()), np.uint8)
            owner = np.repeat(np.flatnonzero(same), sizes[same])
            for v, (ids, n) in zip(vocabularies, encoded):
                wrong = np.unique(owner[v.spelled(ids[np.repeat(same, n)]) != wanted])
                if len(wrong):
                    stays = ~np.isin(owner, wrong)
                    same[wrong], wanted, owner = False, wanted[stays], owner[stays]
            ids = [i[np.repeat(same, n)] for i, n in encoded]
            counts = [np.where(same, n, 0) for _, n in encoded]
            a, b, overlaps = common_ends([np.cumsum(v.sizes[i]) for v, i in zip(vocabularies, ids)], counts)
            groups = np.searchsorted(a, np.cumsum(counts[0]))
            joined = [pc.binary_join(_lists(pa.array(i).cast(pa.string()), at + 1), ",") for i, at in zip(ids, (a, b))]
            pairs = (ids[0][a].astype(np.int64) << 32) + ids[1][b]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_a": pa.array(counts[0], pa.int64()), "n_b": pa.array(counts[1], pa.int64()),
                "n_groups": pa.array(np.diff(np.r_[0, groups]), pa.int64()), "n_overlaps": pa.array(overlaps),
                "groups": pc.binary_join(_lists(pc.binary_join_element_wise(*joined, "|"), groups), ";"),
                "links": _lists(pa.array(pairs), groups)})

    return align


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Align the tokens of two vocabularies over each text of ``docs``, with a blank put before it.

    ``a_path`` and ``b_path`` name a byte-level ``.json`` vocabulary or a sentencepiece ``.model`` each. Returns
    ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_overlaps`` (pairs of tokens that share a byte), ``groups`` and
    ``links`` for each row. A group ends where tokens of both sides end: ``groups`` lists the ids of both as
    ``a1,a2|b1;a3|b2,b3``. ``links`` holds the two tokens that end a group, as a * 2^32 + b.

    Method: each token's end is a byte offset. The shorter list of ends is looked up in the longer by galloping, and
    the ends in both cut the tokens into groups.

    Null and empty texts, and texts that either vocabulary can't give back byte by byte, have no tokens: zeros, an
    empty text and an empty list. Special tokens' names in a text are plain text. Each row stands alone, whatever
    its doc_id. No rows give no rows. Other columns are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(_aligner(a_path, b_path), "doc_id long, n_a long, n_b long, n_groups long, n_overlaps long, "
                                                     "groups string, links array<long>")


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned``, as ``align_tokens`` gives it, with each row's links weighed by how often all texts hold them.

    Adds ``n_links``, ``n_best`` (links whose pair of ids is the most frequent one of its second id, ties included)
    and ``count_sum`` (the counts of all links added up), and keeps the other columns.

    One of two linked tokens is always the end of the other. So there are fewer pairs than the two
    vocabularies have bytes, a few hundred thousand, however large the corpus: their counts are broadcast.
    """
    aligned = materialize(aligned, "aligned")
    counted = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")) \
        .orderBy("pair").toArrow()
    pairs, n = (counted[c].to_numpy() for c in ("pair", "n"))
    most = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, pairs & 0xFFFFFFFF, n)
    table = aligned.sparkSession.sparkContext.broadcast((pairs, n, n == most[pairs & 0xFFFFFFFF]))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = table.value
        # A batch may hold millions of links, so its rows are weighed in small parts.
        for batch in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
            links = batch.column("links")
            sizes = pc.list_value_length(links).to_numpy()
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            upto = np.r_[0, np.cumsum(sizes)]
            total = lambda x: pa.array(np.diff(np.r_[0, np.cumsum(x[at])][upto]), pa.int64())
            columns = {c: batch.column(c) for c in batch.schema.names}
            yield pa.record_batch(columns | {"n_links": pa.array(sizes, pa.int64()), "n_best": total(best), "count_sum": total(n)})

    return aligned.mapInArrow(weigh, ", ".join(f"`{c}` {t}" for c, t in aligned.dtypes)
                              + ", n_links long, n_best long, count_sum long")


def vocabulary_paths(folder: str | None = None) -> tuple[str, str]:
    """The byte-level and the piece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
