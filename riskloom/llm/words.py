"""Vectorised word handling over Arrow text columns, used inside Python tasks.

Words are runs of bytes other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  All
functions work on whole columns with numpy, so their cost per word stays small
and their memory is a few arrays per byte of text; ``slices`` keeps the amount
of text in work at once bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with at most ``max_bytes`` of text, or one row."""
    if not batch.num_rows:
        return
    ends = text_bytes(batch.column(column))[1]
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the rows' bounds in them; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, bounds, data = column.buffers()
    ends = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def word_spans(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word."""
    solid = ~SPACE[raw]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    cuts = ends[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    first[cuts] = solid[cuts]
    last[cuts - 1] = solid[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(ends, starts, side="right") - 1


def as_strings(raw: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Adjoining byte ranges as an Arrow binary array that shares ``raw``."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(raw)]
    )


def spaced_words(
    raw: np.ndarray, ends: np.ndarray, breaks: np.ndarray, gaps: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words with A-Z in lower case and one space between two of the same piece.

    ``breaks`` and ``gaps`` tell for each byte whether it ends a piece, or only a
    word; a piece also ends with its row.  Returns the bytes, each word's start
    and end in them, its row, and whether it begins a piece.
    """
    raw = LOWER[raw]
    solid = ~(breaks | gaps)[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[ends] = True
    starts = np.flatnonzero(solid & (edge[:-1] | ~np.concatenate([[False], solid])[:-1]))
    stops = np.flatnonzero(solid & (edge[1:] | ~np.concatenate([solid, [False]])[1:])) + 1
    row = np.searchsorted(ends, starts, side="right") - 1
    piece = np.cumsum(breaks[raw])[starts] + row
    first = np.ones(len(starts), bool)
    first[1:] = piece[1:] != piece[:-1]
    # The byte after a word that isn't its piece's last is a gap and becomes the space.
    kept = solid.copy()
    between = stops[:-1][~first[1:]]
    raw[between], kept[between] = 32, True
    place = np.concatenate([[0], np.cumsum(kept)])
    return raw[kept], place[starts], place[stops], row, first


def strings(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Byte ranges, which may overlap, as strings."""
    size = stops - starts
    bounds = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(starts - bounds[:-1], size) + np.arange(bounds[-1])
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(raw[at])]
    return pa.Array.from_buffers(pa.string(), len(size), buffers)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(raw: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, from sums of position-dependent byte codes.

    Each eight-byte group of a word is read as one integer, so the work per
    word is a few vector operations and long words cost no more per byte.
    """
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    groups = np.lib.stride_tricks.as_strided(padded, (len(raw) + 1, 8), (1, 1))
    size = stops - starts
    out = mixed(size.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    live, at = np.arange(len(starts)), starts
    while len(live):
        left = np.minimum(stops[live] - at, 8)
        value = np.ascontiguousarray(groups[at]).view(np.uint64).ravel()
        value = value & (np.uint64(0xFFFFFFFFFFFFFFFF) >> ((8 - left).astype(np.uint64) * np.uint64(8)))
        out[live] = mixed(out[live] * np.uint64(0x9E3779B97F4A7C15) + mixed(value + np.uint64(0x632BE59BD9B4E019)))
        more = left == 8
        more &= stops[live] - at > 8
        live, at = live[more], at[more] + 8
    return out
