"""Token ids of whole text columns under a byte-level BPE vocabulary.

The split pattern of these vocabularies never lets a piece run from a
non-space character into white space, so a text can be cut before every run of
white space and its parts encoded apart.  A column repeats few distinct parts
many times; each is encoded once and its ids are dealt back to where it stands.
"""

from __future__ import annotations

import base64
import json
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from riskloom.llm import words

#: The pattern that cuts a text into the pieces that are encoded one by one.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` or else in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ids of a ``.tiktoken`` rank file or a byte-level BPE JSON file."""
    if path.endswith(".tiktoken"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    # Such files spell each byte as one printable character: printable Latin-1
    # bytes stand for themselves, the others count up from U+0100.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    spelt = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {t["content"] for t in tokenizer["added_tokens"]}
    return {bytes(spelt[c] for c in token): i for token, i in tokenizer["model"]["vocab"].items() if token not in special}


class ColumnEncoder:
    """Encodes Arrow text columns, and remembers the parts that it met first.

    At most ``keep`` parts are remembered, so its memory is bounded; others are
    encoded again in each column that holds them.
    """

    def __init__(self, ranks: dict[bytes, int], keep: int = 400_000):
        import tiktoken

        self.encoding = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.size = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.size[rank] = len(token)
        self.keep, self.known = keep, {}
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column in a row, and the rows' bounds in them."""
        raw, ends = words.text_bytes(column)
        if not len(raw):
            return np.zeros(0, np.int32), np.zeros(len(ends), np.int64)
        starts, coded = parts_of(raw, ends)
        parts = coded.dictionary.to_pylist()
        place = np.fromiter((self.known.get(p, -1) for p in parts), np.int64, len(parts))
        fresh = np.flatnonzero(place < 0)
        ids, bounds = self.distinct([parts[i] for i in fresh.tolist()])
        place[fresh] = len(self.bounds) - 1 + np.arange(len(fresh))
        ids, bounds = np.concatenate([self.ids, ids]), np.concatenate([self.bounds, self.bounds[-1] + bounds[1:]])
        if len(self.known) < self.keep:
            self.known.update(zip((parts[i] for i in fresh.tolist()), place[fresh].tolist(), strict=True))
            self.ids, self.bounds = ids, bounds
        part = place[coded.indices.to_numpy(zero_copy_only=False)]
        count = np.diff(bounds)[part]
        total = np.concatenate([[0], np.cumsum(count)])
        at = np.repeat((bounds[part] - total[:-1]).astype(np.int32), count)
        at += np.arange(len(at), dtype=np.int32)
        return ids[at], total[np.searchsorted(starts, ends)]

    def distinct(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each part and their bounds.

        Parts that begin with white space and end with a word are encoded as
        one long text and told apart by their lengths; the few others alone.
        """
        if not parts:
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        raw = np.frombuffer(b"".join(parts), np.uint8)
        length = np.fromiter(map(len, parts), np.int64, len(parts))
        stops = np.cumsum(length)
        joined = words.SPACE[raw[stops - length]] & ends_word(raw)[stops - 1]
        run = self.encoding.encode_ordinary(b"".join(p for p, j in zip(parts, joined.tolist(), strict=True) if j).decode())
        run = np.array(run, np.int32)
        count = np.zeros(len(parts), np.int64)
        last = np.searchsorted(np.cumsum(self.size[run]), np.cumsum(length[joined])) + 1
        count[joined] = np.diff(last, prepend=0)
        alone = {i: self.encoding.encode_ordinary(parts[i].decode()) for i in np.flatnonzero(~joined).tolist()}
        for i, own in alone.items():
            count[i] = len(own)
        bounds = np.concatenate([[0], np.cumsum(count)])
        ids = np.zeros(bounds[-1], np.int32)
        ids[np.repeat(joined, count)] = run
        for i, own in alone.items():
            ids[bounds[i] : bounds[i + 1]] = own
        return ids, bounds


class SharedRanks:
    """A rank table for tasks, where each Python worker builds one encoder of it."""

    encoders: dict[str, ColumnEncoder] = {}

    def __init__(self, spark: SparkSession, path: str, kind: type[ColumnEncoder] = ColumnEncoder):
        ranks = read_ranks(path)
        self.name, self.kind = f"{kind.__name__}:{path}:{zlib.crc32(repr(ranks).encode())}", kind
        self.ranks = spark.sparkContext.broadcast(ranks)

    def encoder(self) -> ColumnEncoder:
        if self.name not in SharedRanks.encoders:
            SharedRanks.encoders.clear()
            SharedRanks.encoders[self.name] = self.kind(self.ranks.value)
        return SharedRanks.encoders[self.name]


def parts_of(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Where the parts of all texts start, and the parts by number."""
    start = np.zeros(len(raw), bool)
    start[1:] = words.SPACE[raw[1:]] & ends_word(raw)[:-1]
    start[ends[:-1][ends[:-1] < len(raw)]] = True
    starts = np.flatnonzero(start)
    return starts, words.as_strings(raw, np.append(starts, len(raw))).dictionary_encode()


def ends_word(raw: np.ndarray) -> np.ndarray:
    """True at bytes that surely end a character other than white space.

    White space beyond ASCII has two bytes after 0xC2 or three after 0xE1 to
    0xE3; bytes that could end one are left out, which only makes parts longer.
    """
    sure = ~words.SPACE[raw]
    sure[1:] &= (raw[:-1] != 0xC2) | (raw[1:] < 0x80)
    sure[2:] &= (raw[:-2] < 0xE1) | (raw[:-2] > 0xE3) | (raw[2:] < 0x80)
    return sure
