"""Token ids of words, each word encoded once."""

from __future__ import annotations

from array import array
from collections.abc import Callable
from itertools import repeat

import numpy as np


class TokenCache:
    """Remembers the token ids of words in flat arrays, for one or more vocabularies.

    Each of ``encoders`` gives the number of ids of each new word in a list, and the ids of all of them in a row. The
    words are forgotten when there are more than ``most_words``.
    """

    def __init__(self, encoders: list[Callable[[list[str]], tuple[np.ndarray, np.ndarray]]], most_words: int):
        self.encoders, self.most_words = encoders, most_words
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        # For each vocabulary: where a word's ids start, their number, and all ids.
        self.held = [(array("q"), array("q"), array("I")) for _ in self.encoders]

    def _learn(self, words: list[str]) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        for encode, (starts, sizes, ids) in zip(self.encoders, self.held):
            own, found = encode(words)
            starts.frombytes((len(ids) + np.cumsum(own) - own).tobytes())
            sizes.frombytes(own.astype(np.int64).tobytes())
            ids.frombytes(found.astype(np.uint32).tobytes())

    def lookup(self, distinct: list[str], codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vocabulary the ids of the words ``distinct[codes]`` in a row, and where each word's ids end."""
        if len(self.known) > self.most_words:
            self._forget()
        places = np.fromiter(map(self.known.get, distinct, repeat(-1)), np.int64, len(distinct))
        missing = [distinct[k] for k in np.flatnonzero(places < 0)]
        if missing:
            self._learn(list(dict.fromkeys(missing)))
            places[places < 0] = [self.known[w] for w in missing]
        places, out = places[codes], []
        for starts, sizes, ids in self.held:
            # Views, not copies: the cache is much larger than a slice.
            begins, lengths = np.frombuffer(starts, np.int64)[places], np.frombuffer(sizes, np.int64)[places]
            ends = np.cumsum(lengths)
            out.append((np.frombuffer(ids, np.uint32)[np.repeat(begins - ends + lengths, lengths)
                                                      + np.arange(lengths.sum())], ends))
        return out
