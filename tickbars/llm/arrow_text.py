"""Helpers for Arrow functions that run inside tasks: bounded slices, words and runs of equal keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``max_bytes``; a longer text is a slice alone.

    Memory in a task then depends on the longest text, not on how many long texts meet in a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The blank-separated words of all texts, dictionary-encoded, and the number of words of each text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten()
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    encoded = words.dictionary_encode()
    # Leading and trailing blanks give empty words.
    empty = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    if empty >= 0:
        codes = encoded.indices.to_numpy()
        blank = codes == empty
        owner = np.repeat(np.arange(len(counts)), counts)
        counts = counts - np.bincount(owner[blank], minlength=len(counts))
        encoded = pa.DictionaryArray.from_arrays(pa.array(codes[~blank], pa.int32()), encoded.dictionary)
    return encoded, counts


def key_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables holding all rows of one key each, from batches sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows, dtype=bool)
        for values in columns:
            change[1:] |= values[1:] != values[:-1]
        starts = [0, *np.flatnonzero(change), batch.num_rows]
        first = tuple(values[0] for values in columns)
        for n, (start, stop) in enumerate(zip(starts, starts[1:])):
            if held and (n or first != last):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
        last = tuple(values[-1] for values in columns)
    if held:
        yield pa.Table.from_batches(held)
