"""Corpus jobs over the landed tables: each applies one operator to all documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import bpe, fingerprints, language, near_dedup, packing, phrases, quality, secrets, simhash, tokens, toxicity, whitening


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 ids, one row a piece."""
    pieces = packing.pack(read(spark, data_dir, "documents"), tokens.tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with counts and digests of the pattern findings."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, tokens.tokenizer_file("byte_bpe_50k.tiktoken"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secrets.listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        secrets.listed(F.col("secrets")).alias("spans"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The model fitted on labelled documents outside the held-out fifth."""
    labels = read(spark, data_dir, "labels").select("doc_id", "toxic").where(fold(F.col("doc_id"), 5) != 0)
    return toxicity.fit_toxicity(read(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted outside the held-out fifth."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts of every document, and whether the quality rules keep it."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    judged = quality.apply_rules(docs, read(spark, data_dir, "labels"), "lang")
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "rejected_by")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates; one of each is kept."""
    groups = near_dedup.near_duplicates(read(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    path = tokens.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode(read(spark, data_dir, "documents").select("doc_id", "text"), path)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network trained outside the held-out third."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    found = language.identify(docs.select("doc_id", "text"), language.fit_languages(docs.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, of a half-edited version, and their likeness."""
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = fingerprints.with_next(read(spark, data_dir, "documents").select("doc_id", "text"), blocks)
    edited = pairs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("edited", fingerprints.half_edited(F.col("text"), F.col("next_text")))
    sides = ["text", "edited", "next_text"]
    sums = edited.select("row", "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    # Digests travel without the rest, so that both uses of them share one shuffle.
    digested = edited.select("row", *(fingerprints.passages(F.col(c)).alias(f"{c}_digests") for c in sides))
    near = fingerprints.with_likeness(digested, {"near_edited": ("text", "edited"), "near_next": ("text", "next_text")}).join(sums, "row")
    mark = lambda side: fingerprints.as_text(fingerprints.fixed_table(F.col(f"{side}_digests")))
    return near.select("doc_id", "n_chars", "edited_sha256", mark("text").alias("fingerprint"), mark("edited").alias("edited_fingerprint"), "near_edited", "near_next")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2000 phrases of each language whose words keep together."""
    return phrases.mine_phrases(read(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on its first 32 whitened components."""
    white = whitening.whiten(read(spark, data_dir, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").cast("long"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of fingerprints within four bits."""
    groups = simhash.similar_marks(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")
