"""Idempotent partition upserts for micro-batch and incremental jobs.

A stored table is partitioned by a coarse time column and a hash bucket of
its entity key, so one micro-batch rewrites only the few partitions it
touches.  Each rewrite is staged: the complete new content of the touched
partitions is written under ``staging/<run key>`` first, and only then
copied over the target with dynamic partition overwrite.  If the process
stops at any point, re-running the same batch either recomputes the stage
(the target is untouched) or, when the stage finished, re-applies it; the
result is the same either way, so batches are neither lost nor doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 16
BUCKET_COL = "bucket"


def bucket_of(key: Column, buckets: int = BUCKETS) -> Column:
    """Stable hash bucket of an entity key, as an int partition value."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this job wrote in the same run."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def read_partitions(spark: SparkSession, target: str, schema, touched: DataFrame, partition_by) -> DataFrame | None:
    """The stored rows of the partitions listed in ``touched``, or None if the
    table does not exist yet.  Any error in reading it stops the batch, which
    would otherwise replace rows that it could not see.  The semi-join on partition columns lets
    dynamic partition pruning skip every other partition."""
    if not exists(spark, target):
        return None
    stored = spark.read.schema(schema).parquet(target)
    return stored.join(F.broadcast(touched.select(*partition_by).distinct()), list(partition_by), "left_semi")


def staged_overwrite(spark: SparkSession, build, target: str, staging_root: str, run_key: str,
                     partition_by) -> None:
    """Replace the partitions present in ``build()`` with its rows.

    Rows are computed only when no finished stage for ``run_key`` exists.  A
    batch without rows leaves the table as it is.  Rows of a partition are brought
    together first, or every task would write a file into every partition.
    """
    stage = f"{staging_root}/{run_key}"
    made_here = False
    rows = build()
    if not exists(spark, f"{stage}/_SUCCESS"):
        rows.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(stage)
        made_here = True
    staged = spark.read.schema(rows.schema).parquet(stage)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(target)
    )
    if made_here:
        remove_own(spark, stage)
