"""Encoding of sentence texts that the vector cache lacks.

An encoder turns texts into vectors.  Any model can be plugged in; the default one is
fitted on the cached sentences.  It learns a vector for each hashed word piece by least
squares, so that the vectors of a text's pieces add up to the cached vector.  The sums
that this needs are made on Spark, and their size depends on parameters alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.vectors import usable_vector

#: Name of the fitted encoder's vectors in the cache.
FITTED_MODEL = "word-pieces-1"
BUCKETS = 1024
#: Weight of the pull towards zero, in texts.
RIDGE = 1.0
WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Encoder:
    """``encode`` turns a list of texts into one row of numbers each.

    A text's row may not depend on the other texts in the list.
    """

    model: str
    encode: Callable[[list[str]], np.ndarray]


def pieces(text: str, buckets: int = BUCKETS) -> list[int]:
    """Hashed buckets of a text's words and of the four-letter pieces in them.

    Bucket 0 is in every text and stands for what all have in common.
    """
    found = [0]
    for word in WORD.findall(text.lower()):
        edged = f"<{word}>"
        parts = [edged] + [edged[i : i + 4] for i in range(len(edged) - 3) if len(edged) > 4]
        found += [1 + zlib.crc32(p.encode("utf-8", "replace")) % (buckets - 1) for p in parts]
    return found


def features(texts: list[str], buckets: int = BUCKETS) -> np.ndarray:
    """One row per text: each bucket's share of its pieces, and 1 in bucket 0."""
    out = np.zeros((len(texts), buckets))
    for row, text in zip(out, texts):
        found = pieces(text, buckets)
        np.add.at(row, found, 1.0 / max(1, len(found) - 1))
        row[0] = 1.0
    return out


def fitted_encoder(known: DataFrame, buckets: int = BUCKETS, model: str = FITTED_MODEL) -> Encoder | None:
    """An encoder fitted on ``known`` (sentence, vector), or None with nothing to fit on.

    Texts count once.  Only vectors of the most common length are learnt from, as an
    encoder's vectors need one length; zero vectors have no direction and are left out.
    """
    usable = known.where(usable_vector(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    texts = usable.groupBy("sentence").agg(F.max("vector").alias("vector"))
    common = texts.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((buckets, buckets + common["size"]))
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                x = features(part.column(0).to_pylist(), buckets)
                y = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(part.num_rows, -1)
                total += x.T @ np.hstack([x, y / np.linalg.norm(y, axis=1, keepdims=True)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(list(total))], ["bucket", "sums"])

    dealt = texts.where(F.size("vector") == common["size"]).select("sentence", "vector").mapInArrow(sums, "bucket long, sums array<double>")
    added = dealt.groupBy("bucket").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
    table = np.array([r["sums"] for r in added.orderBy("bucket").collect()])
    weights = np.linalg.solve(table[:, :buckets] + RIDGE * np.eye(buckets) / buckets, table[:, buckets:])

    def encode(texts: list[str]) -> np.ndarray:
        # Each text alone: a product over many rows may round differently.
        return np.array([row @ weights for row in features(texts, buckets)]).reshape(len(texts), -1)

    return Encoder(model, encode)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows at length one; those without a direction point along the first axis."""
    rows = np.nan_to_num(np.asarray(rows, float), posinf=0.0, neginf=0.0)
    size = np.linalg.norm(rows, axis=1, keepdims=True)
    first = np.eye(1, rows.shape[1])
    return np.where(size > 0, rows / np.where(size > 0, size, 1.0), first).astype(np.float32)


def encode_texts(texts: DataFrame, encoder: Encoder) -> DataFrame:
    """``texts`` (text_sha256, sentence) with model and a vector of length one."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = unit_rows(encoder.encode(batch.column(1).to_pylist()))
                model = pa.array([encoder.model] * batch.num_rows)
                yield pa.RecordBatch.from_arrays([*batch.columns, model, pa.array(list(vectors), pa.list_(pa.float32()))], ["text_sha256", "sentence", "model", "vector"])

    return texts.select("text_sha256", "sentence").mapInArrow(work, "text_sha256 string, sentence string, model string, vector array<float>")
