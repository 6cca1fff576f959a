"""Section text to numbered, flagged sentences, and per-filing keyword tallies.

Text is split with array expressions and ``posexplode``: each filing's rows
are generated inside the task that holds its text, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import text as tx

SENTENCE_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("year", T.ShortType()),
    T.StructField("cik", T.StringType()),
    T.StructField("paragraph_idx", T.IntegerType()),
    T.StructField("sentence_idx", T.IntegerType()),
    T.StructField("sentence", T.StringType()),
    T.StructField("word_count", T.IntegerType()),
    T.StructField("contains_risk", T.BooleanType()),
    T.StructField("contains_uncertainty", T.BooleanType()),
    T.StructField("risk_keywords", T.ArrayType(T.StringType())),
    T.StructField("sentence_uid", T.StringType()),
])

KEY = ["ticker", "year"]


def sentence_uid(ticker="ticker", year="year", para="paragraph_idx", sent="sentence_idx"):
    return F.concat_ws("_", F.col(ticker), F.col(year), F.col(para), F.col(sent))


def split_sentences(
    filing_text: DataFrame,
    text_col: str = "body",
    keep_paragraphs: bool = False,
    lexicon=tx.RISK_LEXICON,
    uncertainty_terms=tx.UNCERTAINTY_TERMS,
    carry: tuple[str, ...] = (),
    keep_empty: bool = False,
) -> DataFrame:
    """Scored sentence rows from a table of (ticker, year, cik, text).

    By default cleaning removes line breaks, so each filing is one paragraph;
    ``keep_paragraphs=True`` splits at blank lines first.  Columns named in ``carry``
    follow the others.  With ``keep_empty``, text without sentences gives a row whose
    sentence is NULL.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    raw = F.col(text_col)
    paras = (
        tx.split_paragraphs_keep_breaks(raw)
        if keep_paragraphs
        else tx.paragraphs(tx.clean_section_text(raw))
    )
    p = filing_text.select(
        tx.norm_ticker(F.col("ticker")).alias("ticker"),
        F.col("year").cast("smallint").alias("year"),
        F.col("cik"),
        *carry,
        explode(paras).alias("paragraph_idx", "_para"),
    )
    s = p.select(
        "ticker", "year", "cik", "paragraph_idx", *carry,
        explode(tx.sentences(F.col("_para"))).alias("sentence_idx", "sentence"),
    )
    return s.select(
        "ticker", "year", "cik",
        F.col("paragraph_idx").cast("int"),
        F.col("sentence_idx").cast("int"),
        "sentence",
        tx.word_count(F.col("sentence")).alias("word_count"),
        tx.contains_risk(F.col("sentence")).alias("contains_risk"),
        tx.contains_uncertainty(F.col("sentence"), uncertainty_terms).alias("contains_uncertainty"),
        tx.lexicon_words(F.col("sentence"), lexicon).alias("risk_keywords"),
        sentence_uid().alias("sentence_uid"),
        *carry,
    )


def keyword_tallies(sentences: DataFrame, lexicon=tx.RISK_LEXICON, keys=KEY) -> DataFrame:
    """Per filing, ``keyword_counts``: array of (keyword, count) with count >= 1,
    ordered by count descending then keyword.

    One aggregation with a ``count_if`` per lexicon word: a single shuffle,
    map-side combined, whatever the skew of the keys.
    """
    counts = [
        F.count_if(F.array_contains(F.col("risk_keywords"), w)).alias(f"_k{i}")
        for i, w in enumerate(lexicon)
    ]
    g = sentences.groupBy(*keys).agg(*counts)
    pairs = F.array(*[
        F.struct((-F.col(f"_k{i}")).alias("neg"), F.lit(w).alias("keyword"))
        for i, w in enumerate(lexicon)
    ])
    ordered = F.sort_array(F.filter(pairs, lambda x: x["neg"] < 0))
    kc = F.transform(
        ordered,
        lambda x: F.struct(x["keyword"].alias("keyword"), (-x["neg"]).cast("long").alias("count")),
    )
    return g.select(*keys, kc.alias("keyword_counts"))


def sentence_keyword_counts(sentences: DataFrame, lexicon=tx.RISK_LEXICON) -> DataFrame:
    """One row per (ticker, year, keyword) with the number of sentences holding it."""
    t = keyword_tallies(sentences, lexicon)
    return t.select("ticker", "year", F.inline("keyword_counts")).select(
        "ticker", "year", "keyword", F.col("count").alias("sentence_count")
    )
