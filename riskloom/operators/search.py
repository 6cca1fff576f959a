"""Ranked retrieval of disclosed sentences for free-text questions (BM25).

Every distinct sentence text is one document.  An index row (posting) tells how often
a word occurs in a document; a question reads only the postings of its own words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Saturation of repeated words, and how much long documents are marked down.
K1, B = 1.2, 0.75


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit("[A-Za-z0-9]+"), F.lit(0)), F.lower)


def disclosed_texts(sentences: DataFrame) -> DataFrame:
    """Each distinct sentence text with its words, companies and years of use."""
    return (
        sentences.where("sentence is not null")
        .groupBy("sentence")
        .agg(
            F.count_distinct("ticker").alias("tickers"),
            F.min("year").cast("smallint").alias("first_year"),
            F.max("year").cast("smallint").alias("last_year"),
        )
        .withColumn("words", words(F.col("sentence")))
    )


def postings(texts: DataFrame, among: Sequence[str] | None = None) -> DataFrame:
    """The inverted index: word, sentence, occurrences, length.

    With ``among``, only the postings of these words, so that a search doesn't
    explode the whole corpus.
    """
    kept = F.col("words") if among is None else F.filter("words", lambda w: w.isin(list(among)))
    length = F.size("words").alias("length")
    return texts.select("sentence", length, F.explode(kept).alias("word")).groupBy("word", "sentence", "length").agg(F.count("*").alias("occurrences"))


def search(sentences: DataFrame, questions: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` best-matching sentence texts for each question.

    Columns: question, rank, sentence, score, tickers, first_year, last_year.  Case,
    order and repetition of a question's words don't matter; equal questions are
    answered once, and a question without a word found anywhere has no rows.  Ties go
    to the sentence that comes first in code point order.
    """
    spark = sentences.sparkSession
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(questions) if q is not None], "question string")
    asked = asked.select("question", F.explode(F.array_distinct(words(F.col("question")))).alias("word"))
    vocabulary = sorted({r["word"] for r in asked.select("word").collect()})
    texts = disclosed_texts(sentences)
    total = texts.agg(F.count("*").alias("documents"), F.avg(F.size("words")).alias("mean_length"))
    found = postings(texts, vocabulary)
    spread = found.groupBy("word").agg(F.count("*").alias("n"))

    rarity = F.log(1 + (F.col("documents") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    f = F.col("occurrences")
    part = rarity * f * (K1 + 1) / (f + K1 * (1 - B + B * F.col("length") / F.col("mean_length")))
    # The questions' words and the totals have as many rows as the questions have words.
    weighed = asked.join(spread, "word").crossJoin(total)
    scored = found.join(F.broadcast(weighed), "word").select("question", "sentence", "word", part.alias("part"))
    # Parts are added in the order of their words, so that equal sums are equal to the last bit.
    parts = F.transform(F.array_sort(F.collect_list(F.struct("word", "part"))), lambda x: x["part"])
    scores = scored.groupBy("question", "sentence").agg(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b).alias("score"))
    order = Window.partitionBy("question").orderBy(F.desc("score"), "sentence")
    best = scores.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return best.join(texts.drop("words"), "sentence").select("question", "rank", "sentence", "score", "tickers", "first_year", "last_year")
