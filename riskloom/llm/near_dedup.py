"""Near-duplicate groups by fast similarity sketching, banding and exact checks.

A text's set of word shingles is thrown into a fixed number of bins in rounds:
each round places every shingle in one bin by a fresh hash and each bin keeps
the smallest value.  Values of later rounds are larger, so a set stops once all
its bins are filled; after as many rounds as bins, each further round fills one
bin for certain.  Two sets agree in a bin with a probability near their Jaccard
similarity, with the concentration of truly random sampling.

Bins are grouped in bands, and texts that agree in a whole band are candidates.
Exact copies are folded into classes first.  A band's members are then linked to
one of them, not to each other, and every link is confirmed on the full sets.
Members that this leaves in different groups are compared in a second pass, so
large groups of copies cost as many pairs as members and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm import words
from riskloom.session import cut_lineage

SLICE_BYTES = 8 << 20
#: The first BANDS * ROWS bins make up the bands; two hash bits of every bin are
#: kept in MARKS 64-bit words to estimate similarity.
BINS, BANDS, ROWS = 768, 64, 6
MARKS = 2 * BINS // 64


def shingle_sets(column: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's distinct shingles, and the rows' bounds in them.

    A shingle is ``size`` adjoining words with A-Z in lower case; a text with
    fewer words has one shingle of them all, a text without words none.
    """
    raw, ends = words.text_bytes(column)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    raw = words.LOWER[raw]
    starts, stops, row = words.word_spans(raw, ends)
    hashed = words.word_hashes(raw, starts, stops)
    count = np.bincount(row, minlength=len(ends) - 1)
    first = np.cumsum(count) - count
    left = (first + count)[row] - np.arange(len(row))
    begins = (left >= size) | (np.arange(len(row)) == first[row])
    at, own, reach = np.flatnonzero(begins), row[begins], np.minimum(left[begins], size)
    value = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashed, np.zeros(size, np.uint64)])
    for k in range(size):
        value = np.where(k < reach, words.mixed(value * np.uint64(0x9E3779B97F4A7C15) + padded[at + k]), value)
    order = np.lexsort((value, own))
    value, own = value[order], own[order]
    fresh = np.ones(len(value), bool)
    fresh[1:] = (value[1:] != value[:-1]) | (own[1:] != own[:-1])
    value, own = value[fresh], own[fresh]
    return value, np.searchsorted(own, np.arange(len(ends)))


def sketches(value: np.ndarray, bounds: np.ndarray, bins: int = BINS) -> np.ndarray:
    """The sketch of each set as a row of ``bins`` values; 0 rows for empty sets."""
    count = np.diff(bounds)
    live = np.flatnonzero(count)
    out = np.full((len(count), bins), np.iinfo(np.uint64).max, np.uint64)
    for turn in range(2 * bins):
        if not len(live):
            break
        n = count[live]
        at = np.repeat(bounds[live] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        h = words.mixed(value[at] ^ words.mixed(np.full(1, turn + 1, np.uint64)))
        place = (h >> np.uint64(32)) % np.uint64(bins) if turn < bins else np.full(len(h), turn - bins, np.uint64)
        kept = (words.mixed(h) >> np.uint64(11)) | np.uint64(turn << 53)
        np.minimum.at(out.reshape(-1), np.repeat(live, n) * bins + place.astype(np.int64), kept)
        live = live[(out[live] == np.iinfo(np.uint64).max).any(axis=1)]
    out[count == 0] = 0
    return out


def sketched(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles, whole (the set's digest), bands, marks."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.slices(batch, "text", SLICE_BYTES):
                value, bounds = shingle_sets(rows.column("text"))
                n = np.diff(bounds)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mixed(value + np.uint64(k)))]) for k in (1, 2)]
                whole = np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], axis=1)
                sketch = sketches(value, bounds)
                bands = np.zeros((len(n), BANDS), np.uint64)
                bands += np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    bands = words.mixed(bands * np.uint64(0x9E3779B97F4A7C15) + sketch[:, k * BANDS : (k + 1) * BANDS])
                spread = words.mixed(sketch)
                bits = np.concatenate([np.packbits((spread & np.uint64(k)) > 0, axis=1) for k in (1, 2)], axis=1).view(np.uint64)
                lists = lambda x: pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(n.astype(np.int64)), lists(whole), lists(bands), lists(bits)],
                    ["doc_id", "n_shingles", "whole", "bands", "marks"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_shingles long, whole array<long>, bands array<long>, marks array<long>"
    return docs.select("doc_id", "text").mapInArrow(work, schema)


def alike(a: Column, b: Column, n_a: Column, n_b: Column, threshold: float) -> Column:
    """False only for pairs that almost surely fall short of ``threshold``.

    Sets' sizes bound their similarity.  Two bits of a bin agree in both sketches
    with probability (1 + 3 * similarity) / 4; pairs more than 4.5 standard
    deviations below what the threshold gives are left out, which happens to
    about 3 in a million of those at the threshold.
    """
    chance = (1 + 3 * threshold) / 4
    most = BINS * (1 - chance) + 4.5 * (BINS * chance * (1 - chance)) ** 0.5
    apart = lambda k: F.get(a, k).bitwiseXOR(F.get(b, k))
    half = MARKS // 2
    differ = reduce(add, (F.bit_count(apart(k).bitwiseOR(apart(k + half))) for k in range(half)))
    return (F.least(n_a, n_b) >= threshold * F.greatest(n_a, n_b)) & (differ <= most)


def confirmed(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) of doc_ids whose full shingle sets are similar enough."""
    percent = round(100 * threshold)
    texts = docs.select("doc_id", "text")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.slices(batch, "text_a", SLICE_BYTES):
                sets = [shingle_sets(rows.column(c)) for c in ("text_a", "text_b")]
                row = np.concatenate([np.repeat(np.arange(rows.num_rows), np.diff(b)) for _, b in sets])
                value = np.concatenate([v for v, _ in sets])
                order = np.lexsort((value, row))
                value, row = value[order], row[order]
                shared = np.bincount(row[1:][(value[1:] == value[:-1]) & (row[1:] == row[:-1])], minlength=rows.num_rows)
                union = np.bincount(row, minlength=rows.num_rows) - shared
                linked = pa.array((100 * shared >= percent * union) & (union > 0))
                yield rows.select(["a", "b"]).filter(linked)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return both.select("a", "b", "text_a", "text_b").mapInArrow(check, f"a {kind}, b {kind}")


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Per node the smallest node that it reaches over ``links`` (a, b).

    Each round every node takes the smallest label around it, and then the label
    of that label, so long chains shrink by half or more.  Rounds end when no
    label changes.  Labels are kept in the checkpoint folder between rounds.
    """
    ways = cut_lineage(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = cut_lineage(ways.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")))
    while True:
        around = ways.join(labels.toDF("b", "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        nearer = labels.join(around, "node").select("node", "label", F.least("label", "near").alias("near"))
        jumps = labels.toDF("near", "far")
        moved = cut_lineage(nearer.join(jumps, "near", "left").select("node", "label", F.least("near", "far").alias("next")))
        labels = moved.select("node", F.col("next").alias("label"))
        if moved.where("next <> label").isEmpty():
            break
    return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def near_duplicates(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by near-equal texts.

    Texts are linked if their shingle sets have a Jaccard similarity of at least
    ``threshold``, a whole number of hundredths.  Returns doc_id, n_shingles and
    component_id, the smallest doc_id that a text reaches over links.

    Null, empty and blank texts have no shingles and are linked with nothing;
    rows without doc_id come back with a null component_id.  Rows that repeat a
    doc_id share one component.
    """
    rows = cut_lineage(sketched(docs))
    classes = cut_lineage(
        rows.where("n_shingles > 0 and doc_id is not null")
        .groupBy("whole", "n_shingles")
        .agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"), F.min_by("marks", "doc_id").alias("marks"))
    )
    shapes = classes.select("node", "n_shingles", "marks")
    members = classes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    crowded = cut_lineage(members.join(shared, "band"))
    # The original of a group of edited copies is closer to them than they are to
    # each other, so it meets the most others; such texts become the bands' centres.
    met = crowded.groupBy("node").agg(F.sum("n").alias("met"))
    ranked = crowded.select("band", "node").join(met, "node")
    centres = ranked.groupBy("band").agg(F.max(F.struct("met", "node"))["node"].alias("a"))

    def plausible(pairs: DataFrame) -> DataFrame:
        left, right = (shapes.toDF(x, f"n_{x}", f"marks_{x}") for x in "ab")
        near = alike(F.col("marks_a"), F.col("marks_b"), F.col("n_a"), F.col("n_b"), threshold)
        return pairs.distinct().join(left, "a").join(right, "b").where(near).select("a", "b")

    spokes = crowded.select("band", "node").join(centres, "band").where("node <> a")
    stars = cut_lineage(plausible(spokes.select("a", F.col("node").alias("b"))))
    links = cut_lineage(confirmed(stars, docs, threshold))
    groups = cut_lineage(components(classes.select("node"), links))

    # Bands whose members are still in different groups: compare across groups,
    # each pair in the first band that it shares.
    placed = crowded.select("band", "node").join(groups, "node")
    mixed = placed.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("band")
    open_rows = cut_lineage(placed.join(mixed, "band").join(classes.select("node", "n_shingles", "marks", "bands"), "node").select("band", "node", "label", "n_shingles", "marks", "bands"))
    left, right = (open_rows.toDF("band", f"node_{x}", f"label_{x}", f"n_{x}", f"marks_{x}", f"bands_{x}") for x in "ab")
    near = alike(F.col("marks_a"), F.col("marks_b"), F.col("n_a"), F.col("n_b"), threshold)
    first = F.get(F.filter("bands_a", lambda x, k: x == F.get("bands_b", k)), 0) == F.col("band")
    across = left.join(right, "band").where((F.col("label_a") < F.col("label_b")) & near & first).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    tried = stars.union(stars.select("b", "a"))
    more = cut_lineage(confirmed(across.join(tried, ["a", "b"], "left_anti"), docs, threshold))
    # What the second pass adds joins whole groups.
    label = lambda x: groups.toDF(x, f"label_{x}")
    joined = more.join(label("a"), "a").join(label("b"), "b").select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
    merged = components(groups.select(F.col("label").alias("node")).distinct(), joined).toDF("label", "final")
    groups = groups.join(merged, "label").select("node", F.col("final").alias("label"))

    final = classes.select("whole", "n_shingles", "node").join(groups, "node").select("whole", "n_shingles", "label")
    out = rows.select("doc_id", "n_shingles", "whole").join(final, ["whole", "n_shingles"], "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id")).alias("component_id"))
