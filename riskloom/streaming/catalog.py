"""Streaming upkeep of the search-hit catalog as search responses land.

State is the table of hit candidates, one row per (ticker, requested_year,
accession_no) with the delivery it came from; the catalog is the top ten
per (ticker, requested_year) over that table, exactly as the batch job
ranks them.  A micro-batch merges its candidates into the partitions it
touches (requested year x ticker bucket) with a staged overwrite, so a
repeated response or a replayed batch changes nothing.  Bodies that are not
valid JSON are written to a quarantine folder under the batch id (replays
overwrite their own folder) and never stop the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators import catalog as cat
from riskloom.sources.landed import SCHEMAS
from riskloom.streaming import merge

YEAR_PART = "request_part"
PARTITIONS = (YEAR_PART, merge.BUCKET_COL)

STORED_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("requested_year", T.IntegerType()),
    T.StructField("accession_no", T.StringType()),
    T.StructField("cik", T.StringType()),
    T.StructField("form_type", T.StringType()),
    T.StructField("filing_date", T.DateType()),
    T.StructField("filing_year", T.IntegerType()),
    T.StructField("filed_instant", T.TimestampType()),
    T.StructField("filing_detail_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("response_id", T.LongType()),
    T.StructField(YEAR_PART, T.IntegerType()),
    T.StructField(merge.BUCKET_COL, T.IntegerType()),
])


def _with_partitions(df: DataFrame) -> DataFrame:
    # A request without a year is stored under partition value 0, so the
    # partition join never compares NULLs.
    return df.withColumn(YEAR_PART, F.coalesce(F.col("requested_year"), F.lit(0)).cast("int")).withColumn(
        merge.BUCKET_COL, merge.bucket_of(F.col("ticker"))
    )


def catalog_batch(spark: SparkSession, responses: DataFrame, table: str, quarantine: str, staging: str,
                  batch_id: int) -> None:
    """Quarantine invalid bodies and merge one micro-batch of hits."""
    responses = responses.persist()
    try:
        bad = cat.quarantined_responses(responses)
        if not bad.isEmpty():
            bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        incoming = _with_partitions(cat.search_hit_candidates(responses)).persist()
        try:
            if incoming.isEmpty():
                return
            touched = incoming.select(*PARTITIONS).distinct()
            stored = merge.read_partitions(spark, table, STORED_SCHEMA, touched, PARTITIONS)

            def build():
                rows = incoming if stored is None else incoming.unionByName(stored)
                return _with_partitions(cat.latest_candidates(rows.drop(*PARTITIONS)))

            merge.staged_overwrite(spark, build, table, staging, f"batch={batch_id}", PARTITIONS)
        finally:
            incoming.unpersist()
    finally:
        responses.unpersist()


def start_filing_catalog(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True):
    """Start the catalog stream from the ``landing`` folder into ``table``;
    invalid bodies go to ``<checkpoint>/quarantine``."""
    reader = spark.readStream.schema(SCHEMAS["search_responses"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    quarantine, staging = f"{checkpoint}/quarantine", f"{checkpoint}/staging"
    writer = (
        reader.parquet(landing).writeStream
        .foreachBatch(lambda df, bid: catalog_batch(spark, df, table, quarantine, staging, bid))
        .option("checkpointLocation", f"{checkpoint}/progress")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_catalog(spark: SparkSession, table: str, k: int = 10) -> DataFrame:
    """The current catalog: the ``k`` newest hits per (ticker, requested_year)."""
    if not merge.exists(spark, table):
        stored = spark.createDataFrame([], STORED_SCHEMA)
    else:
        stored = spark.read.schema(STORED_SCHEMA).parquet(table)
    return cat.top_hits(stored.drop(*PARTITIONS), k)


def read_quarantine(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Every quarantined response body written by the stream."""
    path = f"{checkpoint}/quarantine"
    if not merge.exists(spark, path):
        return spark.createDataFrame([], SCHEMAS["search_responses"])
    return spark.read.schema(SCHEMAS["search_responses"]).parquet(path)
