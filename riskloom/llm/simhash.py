"""Near-duplicate groups by 64-bit fingerprints that differ in a few bits.

A fingerprint is cut into segments, so few that one of them differs by at most one
bit between two linked fingerprints: four differing bits leave at most one for the
best of three segments.  Each segment is indexed once for every bit of it, with
that bit left out.  Linked fingerprints then share at least one entry, and an
equality join finds them; every pair is verified on all 64 bits.

Equal fingerprints are folded into one first.  Of the links within an entry only
enough are kept to hold its groups together, so large groups of copies give as many
links as members.  An entry with very many fingerprints is dealt out in blocks, and
each two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm import words
from riskloom.llm.near_dedup import components
from riskloom.session import broadcast_if_small, cut_lineage

SLICE_BYTES = 2 << 20
SEED = 42
#: Fingerprints are linked at so many differing bits or fewer.
DISTANCE = 4
#: First bit of each segment, and the end: with DISTANCE // 2 + 1 segments, one of
#: them differs by at most one bit.
SEGMENTS = (0, 21, 42, 64)
#: Fingerprints of one entry that a task holds at most, twice over.
BLOCK = 1 << 20
#: Entries with so many fingerprints or fewer are compared many at a time.
SHORT = 48
#: Rows that a task looks at together.
GATHERED = 1 << 18


def fingerprints(column: pa.Array, size: int = 4) -> np.ndarray:
    """Each text's fingerprint: the bits that over half its shingle hashes have.

    A shingle is ``size`` adjoining words with A-Z in lower case, joined by spaces; a
    text with fewer words has one of them all, a text without words gives zero.
    """
    raw, starts, stops, row, _ = words.spaced_words(*words.text_bytes(column), np.zeros(256, bool), words.SPACE)
    n, out = len(row), np.zeros(len(column), np.uint64)
    if not n:
        return out
    first, end = np.searchsorted(row, row), np.searchsorted(row, row, side="right")
    begin = np.flatnonzero((np.arange(n) + size <= end) | (np.arange(n) == first))
    last = np.minimum(begin + size, end[begin]) - 1
    text, digest = memoryview(raw), xxhash.xxh64_intdigest
    hashes = np.array([digest(text[a:b], SEED) for a, b in zip(starts[begin].tolist(), stops[last].tolist())], np.uint64)
    live, at = np.unique(row[begin], return_index=True)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.add.reduceat(bits, at, axis=0, dtype=np.int64)
    most = 2 * ones > np.diff(np.append(at, len(hashes)))[:, None]
    out[live] = np.packbits(most, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprinted(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, and the text's fingerprint as a long."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.slices(batch, "text", SLICE_BYTES):
                marks = fingerprints(rows.column("text")).view(np.int64)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(marks)], ["doc_id", "mark"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, mark long")


def entries(mark: Column) -> Column:
    """The index entries of a fingerprint: for each bit, its segment without it."""
    out = []
    for low, high in zip(SEGMENTS, SEGMENTS[1:]):
        segment = F.shiftrightunsigned(mark, low).bitwiseAND((1 << (high - low)) - 1)
        for bit in range(low, high):
            left = segment.bitwiseAND(((1 << (high - low)) - 1) ^ (1 << (bit - low)))
            out.append(left.bitwiseOR(bit << 22).cast("int"))
    return F.array(*out)


def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= DISTANCE


def forest(marks: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that hold together all groups in ``marks``, at most one per fingerprint.

    Each fingerprint that is reached looks for others among those not yet reached.
    """
    links = []
    while len(marks):
        reached, marks = [marks[0]], marks[1:]
        while reached and len(marks):
            one = reached.pop()
            close = near(marks, one)
            if close.any():
                found = marks[close]
                links.append((np.full(len(found), one), found))
                reached.extend(found)
                marks = marks[~close]
    return links


def linked(run: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of each run, whose numbers in ``run`` are equal."""
    links = []
    begin = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
    size = np.diff(np.append(begin, len(run)))
    for a, n in zip(begin[size > SHORT].tolist(), size[size > SHORT].tolist()):
        links += forest(marks[a : a + n])
    # Short runs all at once: each fingerprint with the next one, then the one after it.
    left = np.repeat(np.where(size > SHORT, 0, begin + size), size) - np.arange(len(run))
    at = np.flatnonzero(left > 1)
    for step in range(1, SHORT):
        at = at[left[at] > step]
        if not len(at):
            break
        close = at[near(marks[at], marks[at + step])]
        links.append((marks[close], marks[close + step]))
    return tuple(np.concatenate([x[k] for x in links] or [marks[:0]]) for k in (0, 1))


def links(index: DataFrame) -> DataFrame:
    """Linked pairs (a, b) among the fingerprints of equal entries, enough for all groups."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rest = [], np.zeros((0, 3), np.int64)

        def give(rows: np.ndarray) -> pa.RecordBatch:
            run = np.cumsum(np.append(False, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)))
            a, b = linked(run, rows[:, 2])
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            held.append(np.stack([batch.column(k).to_numpy().astype(np.int64) for k in range(3)], axis=1))
            if sum(map(len, held)) < GATHERED:
                continue
            rows = np.concatenate([rest, *held])
            # The last run may go on in the next batch.
            last = int(np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(axis=1)).max(initial=-1)) + 1
            held, rest = [], rows[last:]
            if last:
                yield give(rows[:last])
        rows = np.concatenate([rest, *held])
        if len(rows):
            yield give(rows)

    tally = index.groupBy("entry").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    hot = cut_lineage(tally.select("entry", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    placed = index.join(broadcast_if_small(hot), "entry", "left")
    # A fingerprint in block i meets the other blocks j in the tasks of the pairs (i, j).
    own = F.pmod(F.xxhash64("mark"), F.col("blocks")).cast("int")
    pair = lambda j: F.least(own, j) * F.col("blocks") + F.greatest(own, j)
    meets = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), pair))
    dealt = placed.select("entry", F.explode(meets).alias("pair"), "mark")
    return dealt.repartition("entry", "pair").sortWithinPartitions("entry", "pair").mapInArrow(work, "a long, b long").distinct()


def similar_marks(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by fingerprints within DISTANCE bits.

    Returns doc_id, mark (the fingerprint) and component_id, the smallest doc_id
    that a text reaches over links.

    Null, empty and blank texts have fingerprint zero and are linked like any other.
    Rows without doc_id come back with a null component_id, though their texts link
    others; rows that repeat a doc_id are each placed by their own text.  Texts of
    any length are hashed whole.
    """
    rows = cut_lineage(fingerprinted(docs))
    classes = cut_lineage(rows.groupBy("mark").agg(F.min("doc_id").alias("first_id")))
    found = cut_lineage(links(classes.select(F.explode(entries(F.col("mark"))).alias("entry"), "mark")))
    groups = components(classes.select(F.col("mark").alias("node")), found).toDF("mark", "label")
    placed = cut_lineage(classes.join(groups, "mark"))
    smallest = placed.groupBy("label").agg(F.min("first_id").alias("component_id"))
    known = rows.join(placed.join(smallest, "label").select("mark", "component_id"), "mark")
    return known.select("doc_id", "mark", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
