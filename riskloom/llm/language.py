"""Language identification by a small convolutional network over bytes.

Each byte has a short learned vector.  Filters two to five bytes wide slide over
windows of fixed length, the largest response of each filter is kept, and a
softmax over languages follows.  The network is trained in numpy on windows of
labelled texts, and applied in batches to all windows of every text; a text's
score is the mean over its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm import words

WIDTHS, FILTERS, DEPTH = (2, 3, 4, 5), 8, 8
REACH = max(WIDTHS)
#: Bytes in a window; the last REACH - 1 are shared with the next window, and the
#: positions in between come in groups of four.
WINDOW = 256
STEP = WINDOW - REACH + 1
LETTER = regex.compile(r"\p{L}")
SLICE_BYTES = 4 << 20
BLOCK = 256


@dataclass
class ByteNetwork:
    """The languages and the weights of each layer."""

    languages: list[str]
    vectors: np.ndarray  # 256 x DEPTH; byte 0 pads and stays at zero
    filters: np.ndarray  # REACH * DEPTH x filters; narrow ones have zeros at the end
    bias: np.ndarray
    last: np.ndarray
    last_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """All filters at every position of each window of bytes."""
        n, count = len(windows), self.filters.shape[1]
        # Four neighbouring positions share one product with a banded matrix.
        banded = np.zeros((8 * DEPTH, 4 * count), np.float32)
        for k in range(4):
            banded[k * DEPTH : (k + REACH) * DEPTH, k * count : (k + 1) * count] = self.filters
        x = self.vectors[windows].reshape(n, WINDOW * DEPTH)
        groups = np.lib.stride_tricks.sliding_window_view(x, 8 * DEPTH, axis=1)[:, :: 4 * DEPTH]
        return (np.ascontiguousarray(groups).reshape(-1, 8 * DEPTH) @ banded).reshape(n, STEP, count)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(windows), len(self.languages)), np.float32)
        for i in range(0, len(windows), BLOCK):
            top = np.maximum(self.responses(windows[i : i + BLOCK]).max(axis=1) + self.bias, 0)
            out[i : i + BLOCK] = softmax(top @ self.last + self.last_bias)
        return out


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of each text, padded with zeros, and the text of each."""
    length = np.diff(ends)
    count = np.maximum(-(-(length - REACH + 1) // STEP), (length > 0).astype(np.int64))
    row = np.repeat(np.arange(len(length)), count)
    start = ends[row] + (np.arange(len(row)) - (np.cumsum(count) - count)[row]) * STEP
    padded = np.concatenate([raw, np.zeros(WINDOW, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[start]
    short = np.flatnonzero(start + WINDOW > ends[row + 1])
    windows[short] *= np.arange(WINDOW) < (ends[row[short] + 1] - start[short])[:, None]
    return windows, row


def labelled_windows(docs: DataFrame, max_rows: int) -> tuple[np.ndarray, list[str]]:
    """A window from each of at most ``max_rows`` labelled texts, chosen by hash."""
    chosen = docs.where("lang is not null and doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    room = F.greatest(F.length("text") - WINDOW, F.lit(1))
    at = (F.pmod(F.xxhash64("doc_id", F.lit(1)), room) + 1).cast("int")
    some = docs.where("text is not null and lang is not null").join(F.broadcast(chosen.distinct()), "doc_id")
    got = some.select(F.substring("text", at, F.lit(WINDOW)).alias("text"), "lang").where(F.col("text").rlike(r"\p{L}")).toArrow()
    raw, ends = words.text_bytes(got.column("text").combine_chunks())
    windows, row = cut_windows(raw, ends)
    first = np.concatenate([[True], row[1:] != row[:-1]]) if len(row) else np.zeros(0, bool)
    return windows[first], got.column("lang").to_pylist()


def train(windows: np.ndarray, labels: list[str], steps: int = 500, batch: int = 96, rate: float = 0.01, seed: int = 7) -> ByteNetwork:
    """Fit the network by Adam on windows of labelled text."""
    languages = sorted(set(labels))
    y = np.array([languages.index(label) for label in labels], np.int64)
    rng = np.random.default_rng(seed)
    count = FILTERS * len(WIDTHS)
    used = np.zeros((REACH * DEPTH, count), np.float32)
    for i, width in enumerate(WIDTHS):
        used[: width * DEPTH, i * FILTERS : (i + 1) * FILTERS] = 1
    draw = lambda *shape, size: (rng.standard_normal(shape) * size).astype(np.float32)
    net = ByteNetwork(languages, draw(256, DEPTH, size=0.5), draw(REACH * DEPTH, count, size=0.3) * used, np.zeros(count, np.float32), draw(count, len(languages), size=0.2), np.zeros(len(languages), np.float32))
    net.vectors[0] = 0
    if len(languages) < 2:
        return net
    names = ("vectors", "filters", "bias", "last", "last_bias")
    mean, spread = ({n: np.zeros_like(getattr(net, n)) for n in names} for _ in range(2))
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(windows), batch)
        x = windows[pick]
        out = net.responses(x)
        best = out.argmax(axis=1)
        top = np.maximum(np.take_along_axis(out, best[:, None], axis=1)[:, 0] + net.bias, 0)
        error = softmax(top @ net.last + net.last_bias)
        error[np.arange(batch), y[pick]] -= 1
        error /= batch
        back = (error @ net.last.T) * (top > 0)
        # Only the position where a filter responded most passes the error on.
        seen = x[np.arange(batch)[:, None, None], best[:, :, None] + np.arange(REACH)]
        inputs = net.vectors[seen].reshape(batch, count, REACH * DEPTH)
        vectors = np.zeros_like(net.vectors)
        np.add.at(vectors, seen.reshape(-1), (back[:, :, None] * net.filters.T).reshape(-1, DEPTH))
        vectors[0] = 0
        slopes = {"vectors": vectors, "filters": np.einsum("bf,bfk->kf", back, inputs) * used, "bias": back.sum(0), "last": top.T @ error, "last_bias": error.sum(0)}
        pace = rate * min(1, 2 * (1 - step / (steps + 1)))
        for n in names:
            mean[n] = 0.9 * mean[n] + 0.1 * slopes[n]
            spread[n] = 0.99 * spread[n] + 0.01 * slopes[n] ** 2
            setattr(net, n, getattr(net, n) - pace * (mean[n] / (1 - 0.9**step)) / (np.sqrt(spread[n] / (1 - 0.99**step)) + 1e-7))
    return net


def fit_languages(docs: DataFrame, max_rows: int = 6_000) -> ByteNetwork | None:
    """Train on ``docs`` (doc_id, text, lang); None if no row has text and lang.

    At most ``max_rows`` labelled rows are used, chosen by a hash of doc_id, with
    one window from a random place of each.
    """
    windows, labels = labelled_windows(docs, max_rows)
    return train(windows, labels) if len(labels) else None


def identify(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` to ``docs`` from the whole ``text``.

    Texts that are null or have no letter get ``und`` and a score of 0, as do all
    without a network.  Every row and column is kept; columns of these two names
    are replaced.
    """
    rest = docs.drop("lang_pred", "lang_score")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.slices(batch, "text", SLICE_BYTES):
                raw, ends = words.text_bytes(rows.column("text"))
                names, scores = np.full(rows.num_rows, "und", object), np.zeros(rows.num_rows)
                if len(raw) and net:
                    windows, row = cut_windows(raw, ends)
                    chance = net.probabilities(windows)
                    sums = np.stack([np.bincount(row, chance[:, k], rows.num_rows) for k in range(chance.shape[1])], axis=1)
                    mean = sums / np.maximum(np.bincount(row, minlength=rows.num_rows), 1)[:, None]
                    lettered = np.array([bool(t) and LETTER.search(t) is not None for t in rows.column("text").to_pylist()])
                    names[lettered] = np.array(net.languages, object)[mean.argmax(axis=1)[lettered]]
                    scores[lettered] = np.clip(mean.max(axis=1)[lettered], 0, 1)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(names, pa.string()), pa.array(scores)], [*rows.schema.names, "lang_pred", "lang_score"])

    return rest.mapInArrow(work, T.StructType([*rest.schema, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType())]))
