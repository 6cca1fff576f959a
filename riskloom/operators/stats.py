"""Yearly risk-language statistics, their year-over-year changes and rollups.

Everything is keyed by (ticker, year).  The per-filing measures and the
keyword tallies come out of one grouped aggregation over the sentence table;
year-over-year changes use a ``lag`` window per ticker over one row per
filing, so a window partition holds at most one row per filing year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import text as tx
from riskloom.functions.numeric import pct, round_half_even

MEASURES = (
    "total_sentences", "total_paragraphs", "avg_sentence_length", "risk_sentence_count",
    "uncertainty_sentence_count", "risk_sentence_pct", "uncertainty_sentence_pct",
    "avg_sentiment_score",
)


def _stat_aggs():
    return [
        F.min_by("cik", F.struct("paragraph_idx", "sentence_idx")).alias("cik"),
        F.count(F.lit(1)).alias("total_sentences"),
        F.countDistinct("paragraph_idx").alias("total_paragraphs"),
        F.avg("word_count").alias("_avg_len"),
        F.count_if("contains_risk").alias("risk_sentence_count"),
        F.count_if("contains_uncertainty").alias("uncertainty_sentence_count"),
        F.avg("sentiment_score").alias("_avg_sent"),
    ]


def _finish_stats(g: DataFrame, keys) -> DataFrame:
    return g.select(
        *keys[:2],
        "cik",
        *keys[2:],
        "total_sentences",
        "total_paragraphs",
        round_half_even(F.col("_avg_len"), 2).alias("avg_sentence_length"),
        "risk_sentence_count",
        "uncertainty_sentence_count",
        pct(F.col("risk_sentence_count"), F.col("total_sentences")).alias("risk_sentence_pct"),
        pct(F.col("uncertainty_sentence_count"), F.col("total_sentences")).alias("uncertainty_sentence_pct"),
        F.coalesce(round_half_even(F.col("_avg_sent"), 4), F.lit(0.0)).alias("avg_sentiment_score"),
    )


def yearly_risk_stats(scored: DataFrame, top_k: int = 10, lexicon=tx.RISK_LEXICON) -> DataFrame:
    """Per (ticker, year): volume, risk and uncertainty shares, mean sentiment
    and the ``top_k`` keywords by sentence count (ties by keyword).

    ``scored`` is the sentence table with a ``sentiment_score`` column.
    """
    keys = ["ticker", "year"]
    counts = [
        F.count_if(F.array_contains(F.col("risk_keywords"), w)).alias(f"_k{i}")
        for i, w in enumerate(lexicon)
    ]
    g = scored.groupBy(*keys).agg(*_stat_aggs(), *counts)
    pairs = F.array(*[
        F.struct((-F.col(f"_k{i}")).alias("neg"), F.lit(w).alias("keyword"))
        for i, w in enumerate(lexicon)
    ])
    top = F.slice(F.sort_array(F.filter(pairs, lambda x: x["neg"] < 0)), 1, top_k)
    top = F.transform(
        top, lambda x: F.struct(x["keyword"].alias("keyword"), (-x["neg"]).cast("long").alias("count"))
    )
    base = _finish_stats(g.withColumn("_top", top), keys + ["_top"])
    cols = [c for c in base.columns if c != "_top"]
    return base.select(*cols, F.col("_top").alias("top_risk_keywords"))


def section_stats(scored: DataFrame, keys=("ticker", "year", "section")) -> DataFrame:
    """The yearly statistics for any grouping keys (for example with ``section``)."""
    keys = list(keys)
    return _finish_stats(scored.groupBy(*keys).agg(*_stat_aggs()), keys)


def year_over_year(stats: DataFrame, measures=MEASURES) -> DataFrame:
    """delta_x (4 dp, NULL without a previous filing) and pct_change_x (2 dp;
    0 without a previous filing or on a zero previous value) for each measure,
    against the same ticker's previous available year."""
    w = Window.partitionBy("ticker").orderBy("year")
    cols = [F.lag("year").over(w).alias("previous_year")]
    for m in measures:
        prev = F.lag(F.col(m)).over(w).cast("double")
        cur = F.col(m).cast("double")
        cols.append(round_half_even(cur - prev, 4).alias(f"delta_{m}"))
        change = F.when(prev.isNotNull() & (prev != 0), (cur / prev - 1.0) * 100.0)
        cols.append(F.coalesce(round_half_even(change, 2), F.lit(0.0)).alias(f"pct_change_{m}"))
    return stats.select("*", *cols)


def risk_trend_report(stats: DataFrame) -> DataFrame:
    """The published columns of the trend report: keys, previous year and changes."""
    yoy = year_over_year(stats)
    change_cols = []
    for m in MEASURES:
        change_cols += [f"delta_{m}", f"pct_change_{m}"]
    return yoy.select("ticker", "year", "previous_year", *change_cols)


def with_sector(df: DataFrame, companies: DataFrame, unknown: str | None = "Unknown") -> DataFrame:
    """Attach each ticker's sector (trimmed upper-cased key); unknown → ``unknown``.

    The company list is a small dimension with one row per company; it is
    de-duplicated on the key so the join cannot multiply fact rows.
    """
    dim = (
        companies.select(tx.norm_ticker(F.col("ticker")).alias("ticker"), "sector")
        .groupBy("ticker").agg(F.max("sector").alias("sector"))
    )
    j = df.join(dim, "ticker", "left")
    if unknown is not None:
        j = j.withColumn("sector", F.coalesce(F.col("sector"), F.lit(unknown)))
    return j


def sector_risk_rollup(stats: DataFrame, companies: DataFrame) -> DataFrame:
    """Risk and uncertainty shares by (sector, year), sector subtotals and a
    grand total, via ``rollup``."""
    s = with_sector(stats, companies)
    g = s.rollup("sector", "year").agg(
        F.count(F.lit(1)).alias("filings"),
        F.sum("total_sentences").alias("sentences"),
        F.sum("risk_sentence_count").alias("_risk"),
        F.sum("uncertainty_sentence_count").alias("_unc"),
        F.grouping_id().alias("_gid"),
    )
    # rollup emits (sector, year), (sector, NULL) and (NULL, NULL)
    return g.select(
        "sector",
        F.col("year").cast("smallint").alias("year"),
        "filings",
        F.col("sentences").cast("long"),
        pct(F.col("_risk"), F.col("sentences")).alias("risk_pct"),
        pct(F.col("_unc"), F.col("sentences")).alias("uncertainty_pct"),
    )


def keyword_sector_trends(keyword_counts: DataFrame, stats: DataFrame, companies: DataFrame) -> DataFrame:
    """Share of sentences mentioning each keyword by (sector, year), 4 dp."""
    tot = with_sector(stats.select("ticker", "year", "total_sentences"), companies)
    tot = tot.groupBy("sector", "year").agg(F.sum("total_sentences").alias("_tot"))
    kc = with_sector(keyword_counts, companies).groupBy("sector", "year", "keyword").agg(
        F.sum("sentence_count").cast("long").alias("sentence_count")
    )
    return kc.join(tot, ["sector", "year"], "left").select(
        "sector", "year", "keyword", "sentence_count",
        pct(F.col("sentence_count"), F.col("_tot"), 4).alias("share_pct"),
    )


def risk_language_movers(trend: DataFrame, stats: DataFrame, k: int = 10) -> DataFrame:
    """Per year, the ``k`` companies whose risk sentence share rose most since
    their previous filing (ties by ticker), ranked from 1."""
    j = trend.select("ticker", "year", "previous_year", "delta_risk_sentence_pct").join(
        stats.select("ticker", "year", "risk_sentence_pct"), ["ticker", "year"]
    )
    j = j.where(F.col("previous_year").isNotNull() & (F.col("delta_risk_sentence_pct") > 0))
    w = Window.partitionBy("year").orderBy(F.col("delta_risk_sentence_pct").desc(), F.col("ticker"))
    r = j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return r.select(
        "year", F.col("rank").cast("int"), "ticker", "risk_sentence_pct", "delta_risk_sentence_pct"
    )


def boilerplate_sentences(sentences: DataFrame, min_tickers: int = 10) -> DataFrame:
    """Sentence texts reused word for word by at least ``min_tickers`` tickers.

    Grouped on a hash of the text so the shuffle key is fixed-width.  Distinct
    tickers and filings are counted by nesting groupings (text and filing,
    then text and ticker, then text) instead of distinct aggregates, so every
    level combines map-side and no row is duplicated per distinct count; the
    text itself rides along once per group.
    """
    s = sentences.select(tx.sha256_hex(F.col("sentence")).alias("_h"), "sentence", "ticker", "year")
    per_filing = s.groupBy("_h", "ticker", "year").agg(
        F.first("sentence").alias("sentence"), F.count(F.lit(1)).alias("_occ")
    )
    per_ticker = per_filing.groupBy("_h", "ticker").agg(
        F.first("sentence").alias("sentence"),
        F.count(F.lit(1)).alias("_filings"),
        F.sum("_occ").alias("_occ"),
        F.min("year").alias("_lo"),
        F.max("year").alias("_hi"),
    )
    g = per_ticker.groupBy("_h").agg(
        F.first("sentence").alias("sentence"),
        F.count(F.lit(1)).alias("tickers"),
        F.sum("_filings").alias("filings"),
        F.sum("_occ").alias("occurrences"),
        F.min("_lo").alias("first_year"),
        F.max("_hi").alias("last_year"),
    )
    return g.where(F.col("tickers") >= min_tickers).select(
        "sentence", "tickers", "filings", "occurrences",
        F.col("first_year").cast("smallint"), F.col("last_year").cast("smallint"),
    )
