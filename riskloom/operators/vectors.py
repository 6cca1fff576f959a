"""Sentence embeddings from the vector cache.

The cache is keyed by (model, SHA-256 of the sentence text).  Compaction
keeps one usable vector per key with a grouped ``max_by``; sentences look
their vector up with one equi-join on the hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import text as tx

ENCODER_MODEL = "enc-mini-v2"


def usable_vector(c: F.Column) -> F.Column:
    """A vector is usable when it is not NULL and has no NaN or NULL element.
    Zero vectors are usable."""
    return c.isNotNull() & ~F.exists(c, lambda x: x.isNull() | F.isnan(x))


def compact_vector_cache(cache: DataFrame, model: str | None = None) -> DataFrame:
    """One usable vector per (text_sha256, model): latest created_at, ties by
    greatest vector compared element-wise.  Columns: text_sha256, model,
    vector, dims, created_at."""
    c = cache.where(usable_vector(F.col("vector")))
    keys = ["text_sha256", "model"]
    if model is not None:
        # Spread by text hash alone, the result needs no further shuffle to be looked up by it.
        c, keys = c.where(F.col("model") == model), ["text_sha256"]
    # The greatest row is itself the value, so no vector is shuffled a second time as a sort key.
    g = c.groupBy(*keys).agg(F.max(F.struct("created_at", "vector")).alias("w"))
    return g.select(
        "text_sha256", F.lit(model).alias("model") if model is not None else "model", F.col("w.vector").alias("vector"),
        F.size("w.vector").cast("int").alias("dims"), F.col("w.created_at").alias("created_at"),
    )


def dimension_report(cache: DataFrame) -> DataFrame:
    """Health of the embedding cache per (model, vector length).

    One row per model and length (``dims`` NULL for NULL vectors): rows,
    distinct text hashes, zero vectors, vectors with a NaN, infinite or NULL
    element, usable rows and the latest ``created_at``.  All counts are
    partial aggregates that combine map-side, so a model holding most of the
    cache is reduced before the shuffle.
    """
    v = F.col("vector")
    zero = (F.size(v) > 0) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (x != 0))
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return cache.groupBy("model", F.size(v).cast("int").alias("dims")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("text_sha256").alias("distinct_texts"),
        F.count_if(zero).alias("zero_vectors"),
        F.count_if(bad).alias("non_finite_vectors"),
        F.count_if(usable_vector(v)).alias("usable_rows"),
        F.max("created_at").alias("latest_created_at"),
    )


def attach_vectors(sentences: DataFrame, cache: DataFrame, model: str = ENCODER_MODEL) -> DataFrame:
    """The sentence table plus ``vector`` (NULL when the cache has no usable
    vector for the text under ``model``), ``cached`` and ``dims``."""
    best = compact_vector_cache(cache, model).select(
        F.col("text_sha256").alias("_h"), F.col("vector")
    )
    s = sentences.withColumn("_h", tx.text_hash(sentences)).drop("text_sha256")
    j = s.join(best, "_h", "left")
    return j.withColumn("cached", F.col("vector").isNotNull()).withColumn(
        "dims", F.size("vector").cast("int")
    ).withColumn("dims", F.when(F.col("cached"), F.col("dims"))).withColumnRenamed("_h", "text_sha256")


def sentence_vectors(sentences: DataFrame, cache: DataFrame, model: str = ENCODER_MODEL) -> DataFrame:
    """One row per sentence: sentence_uid, vector, cached, dims."""
    return attach_vectors(sentences, cache, model).select("sentence_uid", "vector", "cached", "dims")


def vector_cache_misses(sentences: DataFrame, cache: DataFrame, model: str = ENCODER_MODEL) -> DataFrame:
    """Distinct sentence texts without a usable cached vector, with their number
    of uses and first use by (year, ticker).

    Sentences are reduced to distinct texts before they meet the cache, so a
    text that many filings share counts as one row in the join.
    """
    texts = sentences.groupBy("sentence").agg(
        F.count(F.lit(1)).alias("uses"), F.min(F.struct("year", "ticker")).alias("_first")
    ).withColumn("text_sha256", tx.sha256_hex(F.col("sentence")))
    usable = cache.where((F.col("model") == model) & usable_vector(F.col("vector")))
    return texts.join(usable.select("text_sha256"), "text_sha256", "left_anti").select(
        "text_sha256", "sentence", "uses",
        F.col("_first.ticker").alias("first_ticker"), F.col("_first.year").cast("smallint").alias("first_year"),
    )
