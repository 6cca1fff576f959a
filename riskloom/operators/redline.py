"""Sentence-level comparison of a filing with the company's previous one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.novelty import previous_filing
from riskloom.session import cut_lineage


def distinct_words(sentence: Column) -> Column:
    """The distinct non-empty pieces between spaces, longest first.

    Long words are the rarer ones, so the first words of two sentences seldom
    agree unless the sentences are alike.
    """
    pieces = F.array_distinct(F.filter(F.split(sentence, " "), lambda w: w != ""))
    ranked = F.array_sort(F.transform(pieces, lambda w: F.struct((-F.length(w)).alias("rank"), w.alias("word"))))
    return F.transform(ranked, lambda x: x["word"])


def filing_redline(sentences: DataFrame, min_similarity: float = 0.75) -> DataFrame:
    """Sentences added, reworded or removed since the company's previous filing.

    ``sentences`` has ticker, year and sentence.  Texts that stand in both
    filings give no row, however often they occur.  A new text is reworded if a
    text that only the previous filing has shares at least ``min_similarity``
    of their distinct words (those in both / those in either); the most similar
    one is its previous_sentence, ties by the least text.  Old texts that
    nothing was reworded from are removed, under the year of the current filing.

    Two sets that are similar enough must share one of their first
    n - ceil(min_similarity * n) + 1 words in any fixed order, so only texts
    that do are compared.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    texts = cut_lineage(sentences.select("ticker", "year", "sentence").distinct())
    follows = previous_filing(texts).where(F.col("previous_year").isNotNull())
    new = texts.join(follows, ["ticker", "year"]).select("ticker", "year", "sentence", F.lit(True).alias("new"))
    before = texts.withColumnRenamed("year", "previous_year")
    old = before.join(follows, ["ticker", "previous_year"]).select("ticker", "year", "sentence", F.lit(False).alias("new"))
    sides = new.union(old).groupBy("ticker", "year", "sentence").agg(F.min("new").alias("new"), F.max("new").alias("_any"))
    changed = cut_lineage(
        sides.where(F.col("new") == F.col("_any")).select("ticker", "year", "sentence", "new", distinct_words(F.col("sentence")).alias("words"))
    )
    added, removed = changed.where("new"), changed.where("not new")

    n = F.size("words")
    # The small allowance keeps rounding from shortening the list of first words.
    first = F.slice("words", 1, (n - F.ceil(n * min_similarity - 1e-9) + 1).cast("int"))
    heads = lambda side, text, words: side.where(n > 0).select("ticker", "year", F.explode(first).alias("word"), F.col("sentence").alias(text), F.col("words").alias(words))
    pairs = heads(added, "sentence", "_new").join(heads(removed, "previous_sentence", "_old"), ["ticker", "year", "word"])
    shared = F.size(F.array_intersect("_new", "_old"))
    scored = pairs.withColumn("similarity", shared / (F.size("_new") + F.size("_old") - shared)).where(F.col("similarity") >= min_similarity)
    best = cut_lineage(
        scored.groupBy("ticker", "year", "sentence")
        .agg(F.min(F.struct((-F.col("similarity")).alias("rank"), "previous_sentence")).alias("b"))
        .select("ticker", "year", "sentence", F.col("b.previous_sentence").alias("previous_sentence"), (-F.col("b.rank")).alias("similarity"))
    )
    kind = F.when(F.col("previous_sentence").isNotNull(), "reworded").otherwise("added").alias("change")
    current = added.join(best, ["ticker", "year", "sentence"], "left").select("ticker", "year", "sentence", kind, "previous_sentence", "similarity")
    used = best.select("ticker", "year", F.col("previous_sentence").alias("sentence"))
    gone = removed.join(used, ["ticker", "year", "sentence"], "left_anti").select(
        "ticker", "year", "sentence", F.lit("removed").alias("change"), F.lit(None).cast("string").alias("previous_sentence"), F.lit(None).cast("double").alias("similarity")
    )
    return current.union(gone)
