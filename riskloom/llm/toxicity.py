"""Toxicity scores from a linear model that identity terms cannot sway.

The model sees which words, and which beginnings of words, a text holds.  It
is fitted on labelled texts by proximal gradient steps with an L1 penalty, so
that few features count.  A second penalty is counterfactual: wherever a
labelled text names a group of people, the name is swapped for that of another
group, and the squared change of the score is added to the loss.  Neutral
mentions of a group therefore don't raise the score, even where the labelled
texts happen to mention it mostly in toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm import words

#: Names of groups of people; those in a line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("african", "european", "american", "mexican", "chinese", "arab"),
    ("immigrants", "refugees", "natives", "locals"),
    ("disabled", "deaf", "blind", "autistic"),
    ("old", "young"),
)
STEMS = (4, 5, 6)
SLICE_BYTES = 8 << 20


def features_of(word: str) -> list[str]:
    """The word in lower case without punctuation around it, and its beginnings."""
    word = word.lower().strip(".,;:!?\"'()[]{}<>|*#%&$-_")
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) > n)] if word else []


def distinct_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Row and word number of every word that stands in a row, and the words."""
    raw, ends = words.text_bytes(column)
    if not len(raw):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), []
    starts, _, row = words.word_spans(raw, ends)
    coded = words.as_strings(raw, np.append(starts, len(raw))).dictionary_encode()
    number = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    return row, number, [w.decode("utf-8", "ignore").rstrip() for w in coded.dictionary.to_pylist()]


@dataclass
class ToxicityModel:
    """Weights by feature, and the intercept."""

    weights: dict[str, float]
    intercept: float

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        row, number, listed = distinct_words(column)
        names = {f: i for i, f in enumerate(self.weights)}
        held = [[names[f] for f in features_of(w) if f in names] for w in listed]
        count = np.fromiter(map(len, held), np.int64, len(held))
        flat = np.array([f for h in held for f in h], np.int64)
        first = np.cumsum(count) - count
        hits = count[number] > 0 if len(number) else np.zeros(0, bool)
        row, number = row[hits], number[hits]
        times = count[number]
        at = np.repeat(first[number] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        pairs = np.unique(np.repeat(row, times) * (len(names) + 1) + flat[at])
        weight = np.fromiter(self.weights.values(), float, len(names))
        total = np.bincount(pairs // (len(names) + 1), weight[pairs % (len(names) + 1)], len(column)) if len(pairs) else np.zeros(len(column))
        return 1 / (1 + np.exp(-(total + self.intercept)))


def labelled_features(labelled: DataFrame) -> DataFrame:
    """Per labelled text: toxic, features and swapped (the counterfactual's)."""
    partner = {t: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, t in enumerate(group)}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.slices(batch, "text", SLICE_BYTES):
                row, number, listed = distinct_words(rows.column("text"))
                held = [features_of(w) for w in listed]
                changed = [features_of(partner[h[0]]) if h and h[0] in partner else h for h in held]
                out: list[tuple[list[str], list[str]]] = []
                cuts = np.searchsorted(row, np.arange(rows.num_rows + 1))
                for i in range(rows.num_rows):
                    own = np.unique(number[cuts[i] : cuts[i + 1]]).tolist()
                    plain = {f for n in own for f in held[n]}
                    swapped = {f for n in own for f in changed[n]}
                    out.append((sorted(plain), sorted(swapped) if swapped != plain else []))
                kind = pa.list_(pa.string())
                yield pa.RecordBatch.from_arrays([rows.column("toxic"), pa.array([p for p, _ in out], kind), pa.array([s for _, s in out], kind)], ["toxic", "features", "swapped"])

    return labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(extract, "toxic int, features array<string>, swapped array<string>")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 6_000, max_features: int = 2_000, l1: float = 2e-4, swap_penalty: float = 5.0, steps: int = 300
) -> ToxicityModel:
    """Fit the model on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    At most ``max_rows`` labels are used, chosen by a hash of their doc_id, and
    of the texts' features the ``max_features`` that tell the labels apart best
    and stand in three texts at least.  Rows without a text or label are left
    out.  If all labels are alike, every text gets that label; without any, 0.
    """
    usable = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    labelled = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    got = labelled_features(labelled).toArrow()
    y = got.column("toxic").to_numpy().astype(float)
    if not len(y) or y.min() == y.max():
        return ToxicityModel({}, 30.0 if len(y) and y[0] else -30.0)

    def entries(name: str) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        lists = got.column(name).combine_chunks()
        flat = lists.flatten().dictionary_encode()
        count = np.diff(lists.offsets.to_numpy())
        return np.repeat(np.arange(len(y)), count), flat.indices.to_numpy(zero_copy_only=False), flat.dictionary

    row, col, names = entries("features")
    seen = np.bincount(col, minlength=len(names))
    toxic = np.bincount(col, y[row], len(names))
    share = y.mean()
    strength = np.abs(toxic - share * seen) / np.sqrt(share * (1 - share) * seen + 1)
    best = np.argsort(-np.where(seen >= 3, strength, -1), kind="stable")[:max_features]
    best = best[seen[best] >= 3]
    place = np.full(len(names), -1)
    place[best] = np.arange(len(best))
    chosen = names.take(pa.array(best)).to_pylist()
    number = {name: i for i, name in enumerate(chosen)}

    x = np.zeros((len(y), len(best)), np.float32)
    x[row[place[col] >= 0], place[col][place[col] >= 0]] = 1
    srow, scol, snames = entries("swapped")
    splace = np.array([number.get(n, -1) for n in snames.to_pylist()], np.int64)
    swapped_rows = np.unique(srow)
    delta = np.zeros((len(swapped_rows), len(best)), np.float32)
    if len(swapped_rows):
        kept = splace[scol] >= 0
        delta[np.searchsorted(swapped_rows, srow[kept]), splace[scol][kept]] = 1
        delta = x[swapped_rows] - delta

    # Accelerated proximal gradient steps; the step size comes from the largest
    # curvature, found by power iteration.
    v = np.ones(len(best), np.float32)
    top = 1.0
    for _ in range(20):
        v = x.T @ (x @ v) / (4 * len(y)) + 2 * swap_penalty * (delta.T @ (delta @ v)) / max(len(delta), 1)
        top = float(np.linalg.norm(v)) or 1.0
        v /= top
    rate = 1 / (1.2 * top + 0.5)
    w, b = np.zeros(len(best), np.float32), float(np.log(share / (1 - share)))
    ahead, ahead_b, t = w, b, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(x @ ahead + ahead_b))) - y
        slope = x.T @ error.astype(np.float32) / len(y) + 2 * swap_penalty * (delta.T @ (delta @ ahead)) / max(len(delta), 1)
        new = ahead - rate * slope
        new = np.sign(new) * np.maximum(np.abs(new) - rate * l1, 0)
        new_b = ahead_b - rate * float(error.mean())
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, ahead_b = new + (t - 1) / t_next * (new - w), new_b + (t - 1) / t_next * (new_b - b)
        w, b, t = new, new_b, t_next
    return ToxicityModel({n: float(c) for n, c in zip(chosen, w, strict=True) if c}, b)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that ``text`` is toxic, to ``docs``.

    Null and empty texts get the score of a text without words.  All rows and
    columns are kept; a column ``toxicity`` is replaced.
    """
    rest = docs.drop("toxicity")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.slices(batch, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(model.score(rows.column("text")))], [*rows.schema.names, "toxicity"])

    return rest.mapInArrow(score, T.StructType([*rest.schema, T.StructField("toxicity", T.DoubleType())]))
