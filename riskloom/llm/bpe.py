"""Byte-level BPE encoding and decoding of whole text columns.

Texts repeat few distinct pieces many times.  Each run of documents lists its
distinct pieces, folds ranked merges over their bytes, all pieces at once, and
deals the ids back to where the pieces stand.  Nothing is shuffled, so the work
of a task depends only on the text that it reads.  Decoding looks up the bytes
of each id in a literal table and joins them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm import tokens, words
from riskloom.llm.columns import bound

SLICE_BYTES = 8 << 20
NEVER = np.int32(2**31 - 1)
SPLIT = regex.compile(tokens.PIECES.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


class MergeEncoder(tokens.ColumnEncoder):
    """Encodes distinct pieces by merging the adjoining pair of lowest rank, again and again."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__(ranks)
        self.byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id of each pair's merger, which is also its rank, or NEVER."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NEVER)

    def distinct(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [SPLIT.findall(p.decode()) for p in parts]
        coded = pa.array([x for p in pieces for x in p], pa.large_string()).dictionary_encode()
        ids, bounds = self.merge(coded.dictionary)
        piece = coded.indices.to_numpy(zero_copy_only=False)
        count = np.diff(bounds)[piece]
        total = np.concatenate([[0], np.cumsum(count)])
        at = np.repeat(bounds[piece] - total[:-1], count) + np.arange(total[-1])
        return ids[at], total[np.concatenate([[0], np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))])]

    def merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each piece and their bounds.

        Each round merges, in every piece, all pairs of its lowest rank from
        left to right.  A merger only makes pairs of higher rank, so this is
        the order of one merge at a time.  Finished pieces leave the rounds.
        """
        raw, ends = words.text_bytes(pieces)
        ids, row = self.byte[raw], np.repeat(np.arange(len(pieces)), np.diff(ends))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.full(len(ids), NEVER)
        inner = np.flatnonzero(row[1:] == row[:-1])
        rank[inner] = self.rank(ids[inner], ids[inner + 1])
        while len(ids):
            first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
            low = np.minimum.reduceat(rank, first)
            length = np.diff(np.append(first, len(ids)))
            live = np.repeat(low != NEVER, length)
            if not live.all():
                done.append((row[~live], ids[~live]))
                ids, row, rank, low, length = ids[live], row[live], rank[live], low[low != NEVER], length[low != NEVER]
                if not len(ids):
                    break
            hit = rank == np.repeat(low, length)
            # Of adjoining hits, as in a run of one letter, every other one merges.
            place = np.arange(len(ids))
            opening = np.maximum.accumulate(np.where(hit, 0, place + 1))
            hit &= (place - opening) % 2 == 0
            at = np.flatnonzero(hit)
            ids[at] = rank[at]
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            at -= np.arange(len(at))
            ids, row, rank = ids[kept], row[kept], rank[kept]
            for pair in (at, at[at > 0] - 1):
                inside = np.append(row[1:] == row[:-1], False)[pair]
                rank[pair[~inside]] = NEVER
                pair = pair[inside]
                rank[pair] = self.rank(ids[pair], ids[pair + 1])
        row, ids = (np.concatenate([d[k] for d in done]) if done else np.zeros(0, np.int64) for k in (0, 1))
        order = np.argsort(row, kind="stable")
        return ids[order].astype(np.int32), np.searchsorted(row[order], np.arange(len(pieces) + 1))


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``ids``, the token ids of ``text``, to ``docs``.

    ``vocabulary`` is the path of a byte-level rank file.  Null and empty texts
    have no ids.  Every row and column is kept; a column ``ids`` is replaced.
    """
    shared = tokens.SharedRanks(docs.sparkSession, vocabulary, MergeEncoder)
    rest = docs.drop("ids")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.encoder()
        for batch in batches:
            for rows in words.slices(batch, "text", SLICE_BYTES):
                ids, bounds = encoder(rows.column("text"))
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "ids"])

    return rest.mapInArrow(work, T.StructType([*rest.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(ids: Column, vocabulary: str) -> Column:
    """The bytes that ``ids`` stand for.  Ids beyond the vocabulary stand for nothing."""
    ranks = tokens.read_ranks(vocabulary)
    spelt = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        spelt[rank] = token.hex()
    table = F.split(F.lit(",".join(spelt)), ",")
    return bound(table, lambda t: F.unhex(F.array_join(F.transform(ids, lambda i: F.get(t, i)), "")))
