"""Packing token sequences under limits on tokens, segments and loss-bearing tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tickbars.llm.arrow_text import flat_words, text_slices
from tickbars.llm.token_cache import TokenCache

# Lower-case Latin letters that normalisation leaves alone, and the marks that may follow a word.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
MARKS = ".,"
# Words whose ids a task remembers, and pieces among which it looks for the best fit.
REMEMBERED = 300_000
POOL = 256


@dataclass(frozen=True)
class Limits:
    """What one training sequence holds at most."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class WordEncoder:
    """Token ids of whole texts, looked up word by word.

    The vocabulary splits at blanks, so a text's ids are its words' ids in a row, and each distinct word
    is encoded once. Plain words go straight to the vocabulary's merges, all others through the whole
    tokenizer, which also finds its special tokens in them.
    """

    def __init__(self, path: str):
        # A task has one core; more threads cost memory and time.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.table = {ord(c): level.pre_tokenize_str(c)[0][0] for c in LETTERS}
        self.marks = {c: self.tokenizer.encode(c, add_special_tokens=False).ids for c in MARKS}
        self.cache = TokenCache([self._word_ids], REMEMBERED)

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.match_substring_regex(pa.array(words, pa.string()), f"^[{LETTERS}]+[{MARKS}]?$") \
            .to_numpy(zero_copy_only=False).tolist()
        rest = [w for w, p in zip(words, plain) if not p]
        encoded = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        tokenize, table, marks, found = self.model.tokenize, self.table, self.marks, []
        for word, is_plain in zip(words, plain):
            if not is_plain:
                found.append(next(encoded).ids)
            elif word[-1] in marks:
                found.append([t.id for t in tokenize(word[:-1].translate(table))] + marks[word[-1]])
            else:
                found.append([t.id for t in tokenize(word.translate(table))])
        return np.fromiter(map(len, found), np.int64, len(found)), np.fromiter(chain.from_iterable(found), np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        words, counts = flat_words(texts)
        distinct = pc.ascii_lower(words.dictionary).to_numpy(zero_copy_only=False).tolist()
        for token in self.special:
            # Special tokens are found in their own letter case only.
            if pc.any(pc.match_substring(texts, token, ignore_case=True)).as_py():
                distinct = [word if token in low else low for word, low in zip(words.dictionary.to_pylist(), distinct)]
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(len(counts), np.int64)
        [(ids, ends)] = self.cache.lookup(distinct, words.indices.to_numpy())
        return ids, np.r_[0, ends][np.cumsum(counts)]


class Packer:
    """Places pieces of documents into sequences by the dot product of what is free and what is needed.

    While a piece fits whole, the one whose needs best match the free room is placed. When none does, one is
    cut so that the sequence is full. ``done`` receives ``(row, start, length, sequence, offset)``.
    """

    def __init__(self, limits: Limits):
        self.limits = limits
        self.most = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=np.float64)
        self.rows: list[tuple] = []
        self.needs = np.zeros((2 * POOL, 3))
        self.sequence = 0
        self.done: list[tuple] = []

    def _need(self, start: int, length: int, loss_start: int) -> tuple[int, int, int]:
        return length, 1, max(0, start + length - max(start, loss_start))

    def add(self, row, length: int, loss_start: int = 0) -> None:
        """Take a document of ``length`` ids, whose ids bear loss from ``loss_start`` on."""
        start = 0
        while length - start >= self.limits.tokens:
            size = self._room(start, length - start, loss_start, self.limits.tokens, self.limits.loss_tokens)
            self._close([(row, start, size)])
            start += size
        if start < length:
            self._keep((row, start, length - start, loss_start))
        while len(self.rows) >= POOL:
            self._fill()

    def _keep(self, piece: tuple) -> None:
        self.needs[len(self.rows)] = self._need(*piece[1:])
        self.rows.append(piece)

    def _take(self, at: int) -> tuple:
        piece, last = self.rows[at], self.rows.pop()
        if at < len(self.rows):
            self.rows[at] = last
            self.needs[at] = self.needs[len(self.rows)]
        return piece

    @staticmethod
    def _room(start: int, length: int, loss_start: int, tokens: int, loss: int) -> int:
        """How many of a piece's ids fit into so many free tokens and loss-bearing tokens."""
        return min(length, tokens, max(0, loss_start - start) + loss)

    def _fill(self) -> None:
        """Fill one sequence from the pool."""
        free, placed = self.most.copy(), []
        while self.rows and free[0] > 0 and free[1] > 0:
            needs = self.needs[: len(self.rows)]
            match = needs @ (free / self.most ** 2)
            match[(needs > free).any(axis=1)] = -1
            best = int(match.argmax())
            if match[best] < 0:
                rooms = [self._room(*piece[1:], int(free[0]), int(free[2])) for piece in self.rows]
                best = int(np.argmax(rooms))
                size = rooms[best]
                if size <= 0:
                    break
                row, start, length, loss_start = self._take(best)
                self._keep((row, start + size, length - size, loss_start))
            else:
                row, start, size, loss_start = self._take(best)
            placed.append((row, start, size))
            free -= self._need(start, size, loss_start)
        self._close(placed)

    def _close(self, placed: list[tuple]) -> None:
        """Number a sequence. One that isn't full is cut at powers of two, which need no padding."""
        left = sum(size for _, _, size in placed)
        if left == self.limits.tokens:
            target = left
        else:
            target = 1 << (left.bit_length() - 1)
        offset = 0
        for row, start, size in placed:
            while size:
                part = min(size, target - offset)
                self.done.append((row, start, part, self.sequence, offset))
                start, size, offset, left = start + part, size - part, offset + part, left - part
                if offset == target:
                    self.sequence, offset = self.sequence + 1, 0
                    target = 1 << (left.bit_length() - 1) if left else 0

    def finish(self) -> None:
        """Place what is left in the pool."""
        while self.rows:
            self._fill()


PIECE = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _packed(tokenizer: str, limits: Limits, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = WordEncoder(tokenizer), Packer(limits)
        first = TaskContext.get().partitionId() << 40

        def pieces() -> pa.RecordBatch:
            done, packer.done = packer.done, []
            rows, starts, sizes, sequences, offsets = zip(*done)
            return pa.record_batch({
                "doc_id": pa.array([doc for doc, _ in rows], pa.int64()), "start": pa.array(starts, pa.int64()),
                "length": pa.array(sizes, pa.int64()),
                "ids": pa.array([ids[s: s + n].tobytes() for (_, ids), s, n in zip(rows, starts, sizes)], pa.binary()),
                "doc_tokens": pa.array([len(ids) for _, ids in rows], pa.int64()),
                "sequence_id": pa.array([first + s for s in sequences], pa.int64()),
                "offset": pa.array(offsets, pa.int64())})

        for batch in text_slices(batches):
            ids, ends = encoder.encode(batch.column("text"))
            loss = batch.column("loss_start").to_pylist()
            start = 0
            for doc, end, loss_start in zip(batch.column("doc_id").to_pylist(), ends.tolist(), loss):
                own = np.append(ids[start:end], np.uint32(end_id)).astype("<u4")
                packer.add((doc, own), len(own), loss_start or 0)
                start = end
            if packer.done:
                yield pieces()
        packer.finish()
        if packer.done:
            yield pieces()

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = 1,
                   loss_start: str | None = None) -> DataFrame:
    """Tokenize ``doc_id, text`` of ``docs`` and pack every id into sequences, with hardly any padding.

    ``tokenizer`` is the path of a vocabulary that drops blanks between words; each document ends with
    ``end_id``. Returns one row per piece: ``doc_id, start`` (ids of the document before it), ``length, ids``
    (little-endian unsigned 32-bit numbers), ``doc_tokens, sequence_id`` and ``offset`` in the sequence.
    ``loss_start`` may name a column with the first id that bears loss, as an answer after its prompt.

    Each task packs the documents it reads, keeps a bounded pool of pieces and no more than the last one's
    sequences short, so nothing is shuffled. A sequence that can't be filled is cut at powers of two.

    Null and empty texts have only the end id. Rows without a doc_id and repeated rows are packed like
    others. No rows give no rows.
    """
    loss = F.coalesce(F.col(loss_start).cast("long"), F.lit(0)) if loss_start else F.lit(0).cast("long")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", loss.alias("loss_start")).mapInArrow(
        _packed(tokenizer, limits, end_id), f"doc_id long, {PIECE}")
