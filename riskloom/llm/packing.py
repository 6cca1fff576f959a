"""Packing of documents into training sequences: concatenate, then cut.

A first pass tokenises every document once, stores its ids and counts tokens
by partition.  Prefix sums over the partition totals, of which there are as
many as partitions, give each partition its place in one long stream of ids,
and so every document its global offset.  A second pass cuts the stream at
every multiple of the sequence length.  Only the last sequence is not full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm import tokens, words
from riskloom.session import work_dir

SLICE_BYTES = 8 << 20


def token_stream(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """Each document's ids and its place in its partition's part of the stream.

    Columns: part, doc_id, first (ids before it in the partition), ids (binary,
    32-bit little-endian, with ``end_id`` last).  Null text counts as empty.
    """
    shared = tokens.SharedRanks(docs.sparkSession, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = shared.encoder(), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in words.slices(batch, "text", SLICE_BYTES):
                ids, bounds = encoder(rows.column("text"))
                n = rows.num_rows
                stream = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(n + 1)
                binary = pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(bounds * 4), pa.py_buffer(stream)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, part, np.int32)), rows.column("doc_id"), pa.array(first + bounds[:-1]), binary.cast(pa.binary())],
                    ["part", "doc_id", "first", "ids"],
                )
                first += int(bounds[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"part int, doc_id {kind}, first long, ids binary")


def pack(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of ``length`` ids.

    ``vocabulary`` is the path of a byte-level BPE file.  Returns one row for
    each piece of a document in a sequence: doc_id, start (ids of the document
    before it), length, ids (binary, 32-bit little-endian), doc_tokens,
    sequence_id and offset in the sequence.  Pieces of a sequence adjoin.

    Null and empty texts are packed as the end id alone.  Repeated rows and
    null doc_ids are packed like any other row; an empty table gives no rows.
    Other columns are ignored.  The ids are stored once below the shared
    checkpoint folder, so a lost executor costs no second tokenisation.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "token_stream")
    token_stream(docs, vocabulary, end_id).write.option("compression", "zstd").parquet(path)
    stream = spark.read.parquet(path).withColumn("n", (F.octet_length("ids") / 4).cast("long"))
    totals = stream.groupBy("part").agg(F.sum("n").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    placed = stream.join(F.broadcast(bases), "part").withColumn("at", F.col("base") + F.col("first"))

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("at"), F.lit(0))
        stop = F.least((sequence + 1) * length - F.col("at"), F.col("n"))
        return F.struct(
            start.alias("start"),
            (stop - start).alias("length"),
            F.substring(F.col("ids"), (start * 4 + 1).cast("int"), ((stop - start) * 4).cast("int")).alias("ids"),
            F.col("n").alias("doc_tokens"),
            sequence.alias("sequence_id"),
            (F.col("at") + start - sequence * length).alias("offset"),
        )

    spans = F.sequence(F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("n") - 1) / length))
    return placed.select("doc_id", F.explode(F.transform(spans, piece)).alias("piece")).select("doc_id", "piece.*")
