"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.arrow_text import text_slices

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 4, 6)
FILTERS = 12


@dataclass
class ByteNetwork:
    """Filters of several widths over bytes, max pooling over a window, then softmax.

    ``filters`` has, for each width, a weight for each place, byte value and filter; a filter's response at
    a position is the sum of the weights that its bytes select.
    """

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def pair_table(self) -> np.ndarray:
        """The summed weights of every two neighbouring bytes, for all places and filters side by side."""
        parts = [w[k][:, None] + w[k + 1][None, :] for w in self.filters for k in range(0, len(w), 2)]
        return np.concatenate(parts, axis=2).reshape(65536, -1)


def _responses(windows: np.ndarray, filters: list[np.ndarray]) -> list[np.ndarray]:
    length = windows.shape[1]
    return [sum(w[k][windows[:, k: length - len(w) + 1 + k]] for k in range(len(w))) for w in filters]


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def text_windows(texts: list[str]) -> np.ndarray:
    """The first window of each text as bytes, padded with zeros."""
    raw = b"".join(t.encode()[:WINDOW].ljust(WINDOW, b"\0") for t in texts)
    return np.frombuffer(raw, dtype=np.uint8).reshape(-1, WINDOW)


def train_network(texts: list[str], labels: list[str], epochs: int = 4, batch: int = 64, rate: float = 0.02,
                  seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled snippets by mini-batch gradient descent with per-weight step sizes."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    n = FILTERS * len(WIDTHS)
    model = ByteNetwork(languages, filters, np.zeros(n, np.float32),
                        rng.normal(0, 0.3, (n, len(languages))).astype(np.float32),
                        np.zeros(len(languages), np.float32))
    if len(languages) < 2:
        return model
    windows = text_windows(texts)
    wanted = np.searchsorted(languages, labels)
    weights = [*model.filters, model.bias, model.dense, model.dense_bias]
    squares = [np.full_like(w, 1e-6) for w in weights]
    for epoch in range(epochs):
        order = rng.permutation(len(windows))
        for start in range(0, len(order), batch):
            rows = order[start: start + batch]
            x = windows[rows]
            peaks, tops = [], []
            for response in _responses(x, model.filters):
                at = response.argmax(axis=1)
                peaks.append(at)
                tops.append(np.take_along_axis(response, at[:, None], axis=1)[:, 0])
            pooled = np.concatenate(tops, axis=1) + model.bias
            hidden = np.maximum(pooled, 0)
            slope = _softmax(hidden @ model.dense + model.dense_bias)
            slope[np.arange(len(rows)), wanted[rows]] -= 1
            slope /= len(rows)
            back = (slope @ model.dense.T) * (pooled > 0)
            slopes = []
            for k, (w, at) in enumerate(zip(model.filters, peaks)):
                slope_w = np.zeros_like(w)
                part = back[:, k * FILTERS: (k + 1) * FILTERS]
                for place in range(len(w)):
                    picked = np.take_along_axis(x, at + place, axis=1)
                    np.add.at(slope_w[place], (picked, np.arange(FILTERS)[None, :]), part)
                slopes.append(slope_w)
            slopes += [back.sum(axis=0), hidden.T @ slope, slope.sum(axis=0)]
            for w, g, s in zip(weights, slopes, squares):
                s += g * g
                w -= rate * g / np.sqrt(s)
    return model


def labelled_snippets(docs: DataFrame, per_language: int) -> DataFrame:
    """``lang, snippet``: about ``per_language`` windows of text for each label, each from another document.

    Documents are drawn by a hash of their id at a rate that follows from the label's number of documents,
    and the window by a hash of the text, so the choice repeats and no text is shuffled. The driver holds
    one rate per label, as the model has one output per label.
    """
    labelled = docs.where("lang is not null and text is not null and doc_id is not null")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return labelled.select("lang", F.col("text").alias("snippet"))
    rates = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], per_language / row["count"])])
    last = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    return labelled.where(draw < rates[F.col("lang")]).select(
        "lang", F.substring("text", F.pmod(F.xxhash64("text"), last).cast("int") + 1, F.lit(WINDOW)).alias("snippet"))


def learn_languages(docs: DataFrame, per_language: int = 4000) -> ByteNetwork:
    """Train the network on labelled documents (``doc_id``, ``text`` and ``lang``).

    ``per_language`` bounds, up to the draw's spread, the snippets of ``WINDOW`` characters that the driver
    gathers for each label. Rows with a null in one of the columns teach nothing.
    """
    rows = labelled_snippets(docs, per_language).toArrow().sort_by([("lang", "ascending"), ("snippet", "ascending")])
    return train_network(rows["snippet"].to_pylist(), rows["lang"].to_pylist())


def _window_scores(batch: pa.Array, table: np.ndarray, model: ByteNetwork) -> np.ndarray:
    """The mean log probability of each language over all windows of each text."""
    sizes = pc.binary_length(batch).to_numpy(zero_copy_only=False).astype(np.int64)
    windows = np.maximum(1, -(-sizes // WINDOW))
    starts = (np.cumsum(windows) - windows) * WINDOW
    line = np.zeros(int(windows.sum()) * WINDOW, dtype=np.uint8)
    source = np.frombuffer(b"".join(batch.cast(pa.large_binary()).to_pylist()), dtype=np.uint8)
    at = 0
    for start, size in zip(starts.tolist(), sizes.tolist()):
        line[start: start + size] = source[at: at + size]
        at += size
    line = line.reshape(-1, WINDOW)
    logs = np.empty((len(line), len(model.languages)))
    for start in range(0, len(line), 256):
        x = line[start: start + 256].astype(np.int32)
        pairs = table[x[:, :-1] * 256 + x[:, 1:]]
        tops, column = [], 0
        for width in WIDTHS:
            stop = WINDOW - width + 1
            response = pairs[:, :stop, column: column + FILTERS]
            for k in range(2, width, 2):
                column += FILTERS
                response = response + pairs[:, k: stop + k, column: column + FILTERS]
            column += FILTERS
            tops.append(response.max(axis=1))
        hidden = np.maximum(np.concatenate(tops, axis=1) + model.bias, 0)
        logs[start: start + 256] = np.log(_softmax(hidden @ model.dense + model.dense_bias) + 1e-9)
    return np.add.reduceat(logs, starts // WINDOW, axis=0) / windows[:, None]


def _predictor(model: ByteNetwork):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.pair_table()
        for batch in text_slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            known = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            names = np.full(len(texts), UNDETERMINED, dtype=object)
            scores = np.zeros(len(texts))
            if model.languages and known.any():
                chances = _softmax(_window_scores(texts.filter(pa.array(known)), table, model))
                names[known] = np.array(model.languages, dtype=object)[chances.argmax(axis=1)]
                scores[known] = chances.max(axis=1)
            rest = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            yield pa.record_batch(rest | {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores)})

    return predict


def predict_languages(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs``, from all windows of its whole text.

    The text's bytes are cut into windows of ``WINDOW`` bytes, and the windows' log probabilities averaged;
    ``score`` is the chosen language's share, from 0 to 1. A text that is null or has no letter gets ``und``
    and 0, as does every text if the model knows no language. No other column takes part.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _predictor(model), "doc_id long, lang_pred string, score double")


def identified_documents(docs: DataFrame, model: ByteNetwork, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the model's languages, unchanged.

    A text goes if it is null or has no letter, or if no language reaches ``least_score``. If the model knows no
    language, as after learning from a table without labels, every text with a letter stays. Rows are judged
    where they lie, so rows that repeat an id, and rows without one, are each judged by their own text.
    """
    columns = docs.columns
    predict = _predictor(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            if not model.languages:
                yield batch.filter(pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\pL"), False))
                continue
            judged = next(predict(iter([batch.select(["text"])])))
            sure = pc.and_(pc.not_equal(judged["lang_pred"], UNDETERMINED),
                           pc.greater_equal(judged["score"], least_score))
            yield batch.filter(sure)

    return docs.select(*columns).mapInArrow(keep, docs.schema)
