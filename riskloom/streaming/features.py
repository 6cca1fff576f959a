"""Incremental refresh of the filing text feature table.

Every stored feature row carries the fingerprint of the inputs it was built
from: its own sentences, tone scores and vectors, and those of its previous
filing (novelty compares against it).  A run fingerprints the current input
(one aggregation pass, no novelty), finds the filings whose fingerprints
differ from the stored ones, or that are new or gone, and recomputes only
those, together with their previous filings as novelty context.  Work is
committed in chunks of (year, ticker bucket) partitions with staged
overwrites, and each partition's rows always agree with the fingerprints
stored in them; a run stopped midway leaves finished chunks in place and the
next run picks up exactly the filings still out of date.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import text as tx
from riskloom.operators import features as ft
from riskloom.operators import novelty as nv
from riskloom.operators import sections, sentiment, vectors
from riskloom.operators import sentences as sn
from riskloom.session import broadcast_if_small, cut_lineage
from riskloom.streaming import merge

KEY = ["ticker", "year"]
PARTITIONS = ("year", merge.BUCKET_COL)
STATE = ("fingerprint", "previous_year", "previous_fingerprint")


def scored_sentences(responses: DataFrame, sentiment_outputs: DataFrame, cache: DataFrame) -> DataFrame:
    """Current risk sentences with tone score and cached vector, and with their text's
    hash and first character in place of the text."""
    sents = tx.hashed_text(sn.split_sentences(sections.current_section_text(responses)))
    scored = sentiment.with_sentiment(sents, sentiment_outputs)
    return vectors.attach_vectors(scored, cache)


def _feature_inputs(scored: DataFrame) -> DataFrame:
    """What features and fingerprints need of the scored sentences, materialised, so that
    no chunk splits and scores texts again.  The text itself is hashed; features only
    count it."""
    h = F.xxhash64("sentence_uid", tx.text_hash(scored), "sentiment_score", "vector", "word_count")
    return cut_lineage(scored.select(
        *KEY, "sentence_uid", "sentence_idx", F.when(F.col("sentence").isNotNull(), "").alias("sentence"), "word_count",
        "contains_risk", "contains_uncertainty", "sentiment_score", "vector", h.alias("row_hash"),
    ))


def fingerprints(scored: DataFrame) -> DataFrame:
    """Per filing: an order-independent fingerprint of everything its
    features depend on, and its previous filing with that one's fingerprint."""
    fp = scored.groupBy(*KEY).agg(F.bit_xor("row_hash").alias("_x"), F.count(F.lit(1)).alias("_n"))
    fp = fp.select(*KEY, F.xxhash64("_x", "_n").alias("fingerprint"))
    prev = nv.previous_filing(fp.select(*KEY))
    p = fp.select("ticker", F.col("year").alias("previous_year"), F.col("fingerprint").alias("previous_fingerprint"))
    return fp.join(prev, KEY).join(p, ["ticker", "previous_year"], "left").select(*KEY, *STATE)


def _with_partitions(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.col("year").cast("int")).withColumn(merge.BUCKET_COL, merge.bucket_of(F.col("ticker")))


def refresh_filing_features(spark: SparkSession, scored: DataFrame, table: str, staging: str,
                            chunk_partitions: int = 32, stop_after_chunks: int | None = None) -> int:
    """Bring ``table`` up to date with ``scored``; returns the filings recomputed.

    ``stop_after_chunks`` ends the run early after that many committed chunks
    (a planned stop; a crash behaves the same way).
    """
    scored = _feature_inputs(scored)
    current = cut_lineage(_with_partitions(fingerprints(scored)))
    stored = _read_stored(spark, table)
    if stored is None:
        dirty = current.select(*KEY, merge.BUCKET_COL)
    else:
        same = current.join(
            stored.select(*KEY, *STATE), [current[c].eqNullSafe(stored[c]) for c in KEY + list(STATE)], "left_semi"
        )
        changed = current.join(same.select(*KEY), KEY, "left_anti").select(*KEY, merge.BUCKET_COL)
        gone = stored.where("fingerprint is not null").select(*KEY, merge.BUCKET_COL).join(current.select(*KEY), KEY, "left_anti")
        dirty = changed.unionByName(gone)
    # Checkpointed: the chunks below rewrite the table this set was read from.
    dirty = cut_lineage(dirty.distinct())
    # One row per touched partition: bounded by years x buckets.
    parts = sorted((r["year"], r[merge.BUCKET_COL]) for r in dirty.select(*PARTITIONS).distinct().collect())
    done = 0
    for i in range(0, len(parts), chunk_partitions):
        if stop_after_chunks is not None and i // chunk_partitions >= stop_after_chunks:
            break
        chunk = spark.createDataFrame(parts[i:i + chunk_partitions], "year int, bucket int")
        todo = dirty.join(F.broadcast(chunk), list(PARTITIONS), "left_semi").select(*KEY)
        done += _refresh_chunk(spark, scored, current, todo, chunk, table, staging)
    return done


def _read_stored(spark: SparkSession, table: str) -> DataFrame | None:
    if not merge.exists(spark, table):
        return None
    return spark.read.parquet(table).withColumn("year", F.col("year").cast("int"))


def _refresh_chunk(spark, scored, current, todo, chunk, table, staging) -> int:
    stored = _read_stored(spark, table)
    todo = todo.persist()
    try:
        n = todo.count()
        live = current.join(todo, KEY, "left_semi")
        context = live.select(*KEY).unionByName(
            live.where(F.col("previous_year").isNotNull()).select("ticker", F.col("previous_year").alias("year"))
        ).distinct()
        # One row per filing, so the sentences needn't be shuffled to find theirs.
        context = broadcast_if_small(context)
        sub = scored.join(context, [scored["ticker"] == context["ticker"],
                                    scored["year"].cast("int") == context["year"]], "left_semi")
        feats = ft.filing_text_features(sub, nv.sentence_novelty(sub), fill=True)
        feats = _with_partitions(feats.withColumn("year", F.col("year").cast("int"))).join(live.select(*KEY, *STATE), KEY)

        def build():
            # A filing that lost all its sentences leaves a row without features,
            # so that its partition is rewritten even if nothing else is in it.
            gone = _with_partitions(todo.join(current.select(*KEY), KEY, "left_anti"))
            fresh = feats.unionByName(gone, allowMissingColumns=True).select(*sorted(feats.columns))
            if stored is None:
                return fresh
            keep = stored.join(F.broadcast(chunk), list(PARTITIONS), "left_semi").join(todo, KEY, "left_anti")
            return keep.select(*sorted(feats.columns)).unionByName(fresh)

        merge.staged_overwrite(spark, build, table, staging, f"refresh={uuid.uuid4().hex}", PARTITIONS)
        return n
    finally:
        todo.unpersist()


def read_feature_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored features in the columns of the batch feature job."""
    t = spark.read.parquet(table).where("fingerprint is not null")
    return t.select("ticker", F.col("year").cast("smallint").alias("year"), *ft.TEXT_FEATURES)
