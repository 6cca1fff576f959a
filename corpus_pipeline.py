"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  Its result is
written as Parquet below the shared checkpoint folder and read again, so that a
lost executor never costs more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import near_dedup, packing, quality, queries, secrets, tokens, toxicity
from riskloom.session import work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, data_dir))
    return scored.where("toxicity < 0.5").select(*docs.columns)


def of_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    labels = queries.read(spark, data_dir, "labels")
    return quality.filter_rules(docs, labels, "lang")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id."""
    copies = near_dedup.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of every secret in the texts."""
    found = secrets.find_secrets(docs, tokens.tokenizer_file("byte_bpe_50k.tiktoken"))
    clean = secrets.redact(found)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences, one row a piece."""
    return packing.pack(docs, tokens.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", of_quality),
    ("near-duplicates", without_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = queries.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
