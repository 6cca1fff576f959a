"""Feature releases: a filing feature table with the topics behind it.

A release is a folder with the feature table (``features``), the topic
information (``topic_info``) and the fitted topic model (``topic_model``), all
from one fit, so that shares, names and later assignments belong together.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import topics as tp

TOPICS = "array<struct<topic:int,name:string,share:double>>"
OVERVIEW = f"ticker string, year smallint, total_sentences long, num_distinct_topics long, topics {TOPICS}"


def write_release(features: DataFrame, info: DataFrame, model: tp.TopicModel, path: str) -> bool:
    """Store a release in the new folder ``path``; without features nothing is stored.

    The feature table comes last, so a folder that has it is complete.
    Returns whether a release was stored.
    """
    if features.isEmpty():
        return False
    tp.save_topic_model(model, f"{path}/topic_model")
    tp.write_topic_info(info, f"{path}/topic_info")
    features.write.option("compression", "zstd").parquet(f"{path}/features")
    return True


def topic_of(column: str) -> int | None:
    """The topic whose share a feature column holds, if it holds one."""
    for special in (tp.OUTLIER, tp.NOT_MODELLED):
        if column == tp.share_column(special):
            return special
    found = re.fullmatch(r"topic_(\d+)_prop", column)
    return int(found[1]) if found else None


def read_release(spark: SparkSession, path: str) -> DataFrame:
    """Each filing of a stored release with its topics, by falling share.

    Columns: ticker, year, total_sentences, num_distinct_topics and topics, an
    array of (topic, name, share) for shares above 0.  Outliers and sentences
    that weren't modelled have no name.  Without topic columns it is empty.
    """
    stored = spark.read.parquet(f"{path}/features")
    info = spark.read.schema("topic_id int, sentences long, name string, representation string, representative_sentences string")
    names = info.option("header", True).csv(f"{path}/topic_info").where("topic_id >= 0").select(F.col("topic_id").alias("topic"), "name")
    shares = [F.struct(F.lit(t).alias("topic"), F.col(c).cast("double").alias("share")) for c in stored.columns if (t := topic_of(c)) is not None]
    head = stored.select("ticker", F.col("year").cast("smallint").alias("year"), F.col("total_sentences").cast("long").alias("total_sentences"),
                         F.col("num_distinct_topics").cast("long").alias("num_distinct_topics"),
                         (F.array(*shares) if shares else F.array().cast("array<struct<topic:int,share:double>>")).alias("held"))
    each = head.select("ticker", "year", F.explode("held").alias("h")).select("ticker", "year", "h.*").where("share > 0").join(names, "topic", "left")
    listed = each.groupBy("ticker", "year").agg(F.array_sort(F.collect_list(F.struct((-F.col("share")).alias("rank"), "topic", "name", "share"))).alias("t"))
    topics = F.transform("t", lambda x: F.struct(x["topic"].alias("topic"), x["name"].alias("name"), x["share"].alias("share")))
    return head.drop("held").join(listed, ["ticker", "year"], "left").select(
        "ticker", "year", "total_sentences", "num_distinct_topics", F.coalesce(topics, F.array().cast(TOPICS)).alias("topics")
    )
