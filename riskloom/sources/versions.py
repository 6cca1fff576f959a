"""Stored tables that are replaced as a whole.

Each version of a table is a folder of its own.  Spark marks a folder when all of it is
written, and readers take the newest marked one, so they see the old rows or the new
ones, never a part.  Older versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any store that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """The completely written versions below ``path``, oldest first."""
    if not exists(spark, path):
        return []
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    names = sorted(s.getPath().getName() for s in listed if s.isDirectory())
    return [f"{path}/{n}" for n in names if n.startswith("v") and exists(spark, f"{path}/{n}/_SUCCESS")]


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version, or None if there is none yet."""
    found = complete_versions(spark, path)
    return spark.read.parquet(found[-1]) if found else None


def replace(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the new version of the table at ``path`` and read it back.

    ``df`` may read the current version.  If the write fails, that one stays current.
    """
    spark = df.sparkSession
    found = complete_versions(spark, path)
    number = int(found[-1].rsplit("/v", 1)[1].split("-")[0]) + 1 if found else 1
    df.write.parquet(f"{path}/v{number:08d}-{uuid.uuid4().hex}")
    return read_current(spark, path)
