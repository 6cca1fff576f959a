"""Streaming upsert of vendor price deliveries into the clean daily price table.

Deliveries land as Parquet files in a folder.  Each micro-batch is reduced
to the current bar per (ticker, Date), merged with the stored bars of the
partitions it touches (year of Date x ticker bucket) and written back with a
staged partition overwrite.  Because the bar order is total, the stored
table always equals the batch merge of every delivery seen so far: a later
fetched_at replaces a bar, an older delivery arriving late loses, and exact
repeats change nothing.  Progress is checkpointed by Structured Streaming;
a restarted query replays at most the unfinished batch, which is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators import market as mk
from riskloom.sources.landed import SCHEMAS
from riskloom.streaming import merge

PARTITIONS = ("year", merge.BUCKET_COL)
BAR_COLUMNS = tuple(d for _, d in mk.PRICE_COLUMNS)

STORED_SCHEMA = T.StructType(
    [T.StructField("ticker", T.StringType()), T.StructField("Date", T.DateType()),
     T.StructField("fetched_at", T.TimestampType())]
    + [T.StructField(d, T.LongType() if d == "Volume" else T.DoubleType()) for d in BAR_COLUMNS]
    + [T.StructField("year", T.IntegerType()), T.StructField(merge.BUCKET_COL, T.IntegerType())]
)


def _with_partitions(bars: DataFrame) -> DataFrame:
    return bars.withColumn("year", F.year("Date")).withColumn(merge.BUCKET_COL, merge.bucket_of(F.col("ticker")))


def upsert_batch(spark: SparkSession, deliveries: DataFrame, table: str, staging: str, batch_id: int) -> None:
    """Merge one micro-batch of raw deliveries into the stored table."""
    incoming = _with_partitions(mk.merge_price_deliveries(deliveries)).persist()
    try:
        touched = incoming.select(*PARTITIONS).distinct()
        stored = merge.read_partitions(spark, table, STORED_SCHEMA, touched, PARTITIONS)

        def build():
            rows = incoming if stored is None else incoming.unionByName(stored)
            bars = mk.latest_bars(rows.drop(*PARTITIONS))
            return _with_partitions(bars)

        merge.staged_overwrite(spark, build, table, staging, f"batch={batch_id}", PARTITIONS)
    finally:
        incoming.unpersist()


def start_price_upsert(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True):
    """Start the upsert stream from the ``landing`` folder into ``table``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running.  Returns the StreamingQuery.
    """
    reader = spark.readStream.schema(SCHEMAS["prices"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    staging = f"{checkpoint}/staging"
    writer = (
        reader.parquet(landing).writeStream
        .foreachBatch(lambda df, bid: upsert_batch(spark, df, table, staging, bid))
        .option("checkpointLocation", f"{checkpoint}/progress")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_clean_prices(spark: SparkSession, table: str) -> DataFrame:
    """The stored clean price table in the columns of the batch merge."""
    if not merge.exists(spark, table):
        return spark.createDataFrame([], STORED_SCHEMA).select("ticker", "Date", *BAR_COLUMNS)
    return spark.read.schema(STORED_SCHEMA).parquet(table).select("ticker", "Date", *BAR_COLUMNS)
