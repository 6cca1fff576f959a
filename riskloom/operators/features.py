"""One feature row per filing, and changes against the previous filing.

Sentence-level measures and novelty are aggregated separately by
(ticker, year) and joined as filing-level rows, so the sentence table is
never joined to the novelty table row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import round_half_even
from riskloom.operators.stats import with_sector
from riskloom.session import broadcast_if_small

KEYS = ["ticker", "year"]
NEG_THRESHOLD = -0.1
POS_THRESHOLD = 0.1
NOVEL_THRESHOLD = 0.5
HIST_BINS = 20

TEXT_FEATURES = (
    "total_sentences", "total_words", "avg_sentence_length", "sentiment_score_mean",
    "sentiment_score_std", "sentiment_score_min", "sentiment_score_max", "pct_sentiment_neg",
    "pct_sentiment_pos", "risk_mention_pct", "uncertainty_mention_pct", "novelty_score_mean",
    "novelty_score_std", "novelty_score_max", "pct_novelty_gt_0_5",
)


def _share(cond: F.Column) -> F.Column:
    """Share of all rows of the group meeting ``cond`` x 100, 2 dp."""
    return round_half_even(F.count_if(cond) * 100.0 / F.count(F.lit(1)), 2)


def volume_and_tone(scored: DataFrame) -> DataFrame:
    """Per filing: volume, tone distribution and risk/uncertainty shares."""
    s = F.col("sentiment_score")
    return scored.groupBy(*KEYS).agg(
        F.count("sentence").alias("total_sentences"),
        F.coalesce(F.sum("word_count"), F.lit(0)).cast("long").alias("total_words"),
        F.avg("word_count").alias("avg_sentence_length"),
        F.avg(s).alias("sentiment_score_mean"),
        F.stddev_samp(s).alias("sentiment_score_std"),
        F.min(s).cast("double").alias("sentiment_score_min"),
        F.max(s).cast("double").alias("sentiment_score_max"),
        _share(s < F.lit(NEG_THRESHOLD).cast("float")).alias("pct_sentiment_neg"),
        _share(s > F.lit(POS_THRESHOLD).cast("float")).alias("pct_sentiment_pos"),
        _share(F.col("contains_risk")).alias("risk_mention_pct"),
        _share(F.col("contains_uncertainty")).alias("uncertainty_mention_pct"),
    )


def novelty_stats(novelty: DataFrame) -> DataFrame:
    """Per filing: novelty mean, sample deviation and maximum over non-NULL
    scores, and the share of all rows above 0.5."""
    n = F.col("novelty_score")
    return novelty.groupBy(*KEYS).agg(
        F.avg(n).alias("novelty_score_mean"),
        F.stddev_samp(n).alias("novelty_score_std"),
        F.max(n).cast("double").alias("novelty_score_max"),
        _share(n > F.lit(NOVEL_THRESHOLD).cast("float")).alias("pct_novelty_gt_0_5"),
    )


def filing_text_features(scored: DataFrame, novelty: DataFrame, fill: bool = True) -> DataFrame:
    """Text features per (ticker, year); with ``fill`` every NULL becomes 0, so a
    first filing shows novelty 0."""
    f = volume_and_tone(scored).join(novelty_stats(novelty), KEYS, "left")
    f = f.select(*KEYS, *TEXT_FEATURES)
    if fill:
        f = f.fillna(0, subset=list(TEXT_FEATURES))
    return f


def novelty_by_sector(features_raw: DataFrame, previous: DataFrame, companies: DataFrame) -> DataFrame:
    """Mean and maximum filing novelty by (sector, year) over filings that have
    a previous filing and a novelty mean."""
    f = features_raw.join(previous, KEYS).where(
        F.col("previous_year").isNotNull() & F.col("novelty_score_mean").isNotNull()
    )
    return with_sector(f, companies).groupBy("sector", "year").agg(
        F.count(F.lit(1)).alias("filings"),
        F.avg("novelty_score_mean").alias("mean_novelty"),
        F.max("novelty_score_mean").alias("max_novelty"),
    )


# Sector-year totals hold one row per (sector, year): sectors times years.
SECTOR_YEARS_MAX = 100_000


def sector_peer_novelty(features_raw: DataFrame, previous: DataFrame, companies: DataFrame) -> DataFrame:
    """Per filing with a novelty mean, the mean novelty of the other filings of
    its sector in the same year, and its own distance from that mean.

    Peers are every other filing of the (sector, year) with a previous filing
    and a novelty mean.  The peer mean is (sector-year sum - own) / (count - 1):
    one grouped aggregation that combines map-side, joined back through a
    size-checked broadcast, so a sector holding most filings never gathers in
    one task and no filing is paired with another.  NULL when a filing has no
    peer.
    """
    f = features_raw.join(previous, KEYS).where(
        F.col("previous_year").isNotNull() & F.col("novelty_score_mean").isNotNull()
    )
    f = with_sector(f, companies).select(*KEYS, "sector", "novelty_score_mean")
    totals = f.groupBy("sector", "year").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("novelty_score_mean").alias("_s")
    )
    j = f.join(broadcast_if_small(totals, SECTOR_YEARS_MAX), ["sector", "year"])
    peer_mean = F.when(
        F.col("_n") > 1, (F.col("_s") - F.col("novelty_score_mean")) / (F.col("_n") - 1)
    )
    return j.select(
        *KEYS, "sector", "novelty_score_mean",
        (F.col("_n") - 1).alias("peer_filings"),
        peer_mean.alias("peer_novelty_mean"),
        (F.col("novelty_score_mean") - peer_mean).alias("novelty_vs_peers"),
    )


def sentiment_histograms(scored: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """Per filing, the share of sentences in each of ``bins`` equal-width tone
    bins over [-1, 1]."""
    b = F.least(F.floor((F.col("sentiment_score") + 1.0) / (2.0 / bins)), F.lit(bins - 1)).cast("int")
    g = scored.where(F.col("sentiment_score").isNotNull()).groupBy(*KEYS).agg(
        *[F.count_if(b == i).alias(f"_b{i}") for i in range(bins)], F.count(F.lit(1)).alias("_n")
    )
    return g.select(*KEYS, F.array(*[F.col(f"_b{i}") / F.col("_n") for i in range(bins)]).alias("hist"))


def sentiment_shift(features_raw: DataFrame, previous: DataFrame, hist: DataFrame) -> DataFrame:
    """Change of tone mean and deviation and the total-variation distance between
    the tone histograms of a filing and its previous filing."""
    cur = features_raw.select(*KEYS, "sentiment_score_mean", "sentiment_score_std").join(previous, KEYS, "left")
    cur = cur.join(hist, KEYS, "left")
    prev = features_raw.select(
        "ticker", F.col("year").alias("previous_year"),
        F.col("sentiment_score_mean").alias("_pm"), F.col("sentiment_score_std").alias("_ps"),
    ).join(hist.select("ticker", F.col("year").alias("previous_year"), F.col("hist").alias("_ph")),
           ["ticker", "previous_year"], "left")
    j = cur.join(prev, ["ticker", "previous_year"], "left")
    tv = F.aggregate(
        F.zip_with(F.col("hist"), F.col("_ph"), lambda a, b: F.abs(a - b)), F.lit(0.0), lambda acc, x: acc + x
    ) * 0.5
    has_prev = F.col("previous_year").isNotNull()
    return j.select(
        "ticker", "year", "previous_year",
        F.when(has_prev, F.col("sentiment_score_mean") - F.col("_pm")).alias("delta_sentiment_mean"),
        F.when(has_prev, F.col("sentiment_score_std") - F.col("_ps")).alias("delta_sentiment_std"),
        F.when(has_prev, F.coalesce(tv, F.when(F.col("hist").isNull() & F.col("_ph").isNull(), F.lit(0.0))))
        .alias("hist_distance"),
    )
