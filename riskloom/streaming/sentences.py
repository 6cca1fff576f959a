"""Streaming ingest of section-extraction responses into the sentence table.

Responses land as Parquet files.  For each micro-batch the accepted risk
section responses are reduced to the winning response per filing (latest
fetched_at, ties by greatest response_id, as in the batch job).  Filings whose
winner is later than the stored one are split, and their rows are added to the
table; a late response that loses changes nothing.  All rows of a response are
written by one task into one file, so they appear together, and readers take
each filing's latest response.  A batch therefore costs what its own responses
cost, and a replayed batch adds only what the first try didn't store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators import sections
from riskloom.operators import sentences as sn
from riskloom.session import broadcast_if_small
from riskloom.sources.landed import SCHEMAS
from riskloom.streaming import merge

PARTITIONS = ("year", merge.BUCKET_COL)
KEY = ["ticker", "year"]
SENTENCE_COLUMNS = ("paragraph_idx", "sentence_idx", "sentence", "sentence_uid")

STORED_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("paragraph_idx", T.IntegerType()),
    T.StructField("sentence_idx", T.IntegerType()),
    T.StructField("sentence", T.StringType()),
    T.StructField("sentence_uid", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField(merge.BUCKET_COL, T.IntegerType()),
])


def _with_partitions(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.col("year").cast("int")).withColumn(
        merge.BUCKET_COL, merge.bucket_of(F.col("ticker"))
    )


def _versions(stored: DataFrame) -> DataFrame:
    """Each stored response of each filing, from its first row (its only one without sentences)."""
    first = (F.coalesce("paragraph_idx", F.lit(0)) == 0) & (F.coalesce("sentence_idx", F.lit(0)) == 0)
    return stored.where(first).select(*KEY, F.struct("fetched_at", "response_id").alias("_version"))


def ingest_batch(spark: SparkSession, responses: DataFrame, table: str, staging: str | None = None,
                 batch_id: int | None = None, item: str = sections.RISK_ITEM) -> None:
    """Apply one micro-batch of landed responses to the stored table.

    What is stored tells what a batch still has to add, so ``staging`` and ``batch_id``
    aren't needed; callers may still pass them.
    """
    changed = _with_partitions(sections.current_section_text(responses, item))
    if merge.exists(spark, table):
        stored = spark.read.schema(STORED_SCHEMA).parquet(table)
        current = _versions(stored).groupBy(*KEY).agg(F.max("_version").alias("_cur"))
        changed = changed.join(current, KEY, "left").where(
            F.col("_cur").isNull() | (F.struct("fetched_at", "response_id") > F.col("_cur"))
        ).drop("_cur")
    changed = changed.persist()
    try:
        if changed.isEmpty():
            return
        # Whole filings are dealt to tasks, and nothing moves their sentences afterwards.
        dealt = changed.repartitionByRange(*PARTITIONS, "ticker")
        rows = sn.split_sentences(dealt, carry=("response_id", "fetched_at", merge.BUCKET_COL), keep_empty=True)
        rows.select(*[F.col(f.name).cast(f.dataType) for f in STORED_SCHEMA]).write.mode("append").partitionBy(*PARTITIONS).parquet(table)
    finally:
        changed.unpersist()


def start_sentence_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True):
    """Start the ingest stream from the ``landing`` folder into ``table``."""
    reader = spark.readStream.schema(SCHEMAS["section_responses"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        reader.parquet(landing).writeStream
        .foreachBatch(lambda df, bid: ingest_batch(spark, df, table))
        .option("checkpointLocation", f"{checkpoint}/progress")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_sentence_table(spark: SparkSession, table: str) -> DataFrame:
    """The current sentences: ticker, year (smallint), paragraph_idx,
    sentence_idx, sentence, sentence_uid."""
    cols = ["ticker", F.col("year").cast("smallint").alias("year"), *SENTENCE_COLUMNS]
    if not merge.exists(spark, table):
        return spark.createDataFrame([], STORED_SCHEMA).select(*cols)
    stored = spark.read.schema(STORED_SCHEMA).parquet(table)
    versions = _versions(stored).distinct()
    latest = versions.groupBy(*KEY).agg(F.max("_version").alias("_latest"))
    replaced = versions.join(latest, KEY).where(F.col("_version") < F.col("_latest")).select(*KEY, "_version.*")
    current = stored.join(broadcast_if_small(replaced), [*KEY, "fetched_at", "response_id"], "left_anti")
    return current.where(F.col("sentence_idx").isNotNull()).select(*cols)
