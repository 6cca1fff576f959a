"""Jobs over sentence vectors: cache upkeep, novelty, similarity, filing features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import text as tx
from riskloom.operators import features as ft
from riskloom.operators import novelty as nv
from riskloom.operators import encoding, sentiment, vectors
from riskloom.plans import disclosures
from riskloom.session import cut_lineage, work_dir
from riskloom.sources import sinks, versions
from riskloom.sources.landed import SCHEMAS, Landed


def sentences_with_vectors(spark: SparkSession, data_dir: str, whole_text: bool = True) -> DataFrame:
    """Risk sentences with their cached vector (NULL when not cached).

    Without ``whole_text`` they keep their text's hash and first character.
    """
    t = Landed(spark, data_dir)
    sents = disclosures.risk_sentences(spark, data_dir)
    return vectors.attach_vectors(sents if whole_text else tx.hashed_text(sents), t.vector_cache)


def sentence_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sentence: the cached vector of its text, whether one was found, its length."""
    return sentences_with_vectors(spark, data_dir).select("sentence_uid", "vector", "cached", "dims")


def vector_cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sentence texts still needing an embedding."""
    return vectors.vector_cache_misses(disclosures.risk_sentences(spark, data_dir), Landed(spark, data_dir).vector_cache)


def vector_cache_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable vector per (text hash, model), stored in place of the cache table.

    The landed table stays as it is; its replacement is the first version of a table in
    a fresh work folder.
    """
    return replace_vector_cache(Landed(spark, data_dir).vector_cache, work_dir(spark, "vector_cache"))


def vector_dimension_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cached vectors per encoder model and length, with zero and non-finite counts."""
    return vectors.dimension_report(Landed(spark, data_dir).vector_cache)


def replace_vector_cache(cache: DataFrame, path: str) -> DataFrame:
    """Store the compacted ``cache`` as the current version of the table at ``path``.

    ``cache`` may read that table.  Readers see the old rows or the new ones.
    """
    return versions.replace(vectors.compact_vector_cache(cache), path)


def fill_vector_cache(misses: DataFrame, added_path: str, encoder: encoding.Encoder | None, parts: int = 8) -> DataFrame:
    """Encode the texts in ``misses`` and append their vectors to the cache.

    ``added_path`` is the folder of the cache table that new vectors are appended to.
    Texts that it already has under the encoder's name are not encoded again.  The rest
    is stored in ``parts`` steps, so that a run that was stopped goes on where it ended.
    Returns text_sha256, sentence, model and vector for every row of ``misses``; without
    an encoder the last two are NULL and nothing is stored.
    """
    spark = misses.sparkSession
    wanted = cut_lineage(misses.select("text_sha256", "sentence"))
    if encoder is None:
        return wanted.select("*", F.lit(None).cast("string").alias("model"), F.lit(None).cast("array<float>").alias("vector"))
    schema = SCHEMAS["vector_cache"]

    def stored() -> DataFrame:
        added = spark.read.schema(schema).parquet(added_path) if versions.exists(spark, added_path) else spark.createDataFrame([], schema)
        return added.where(F.col("model") == encoder.model)

    missing = cut_lineage(wanted.join(stored().select("text_sha256"), "text_sha256", "left_anti"))
    if not missing.isEmpty():
        for part in range(parts):
            texts = missing.where(F.pmod(F.xxhash64("text_sha256"), F.lit(parts)) == part)
            rows = encoding.encode_texts(texts, encoder).withColumn("created_at", F.current_timestamp())
            rows.select(*schema.fieldNames()).write.mode("append").parquet(added_path)
    # Two runs at the same time may both store a text; its greatest vector counts.
    found = stored().groupBy("text_sha256").agg(F.max("model").alias("model"), F.max("vector").alias("vector"))
    return wanted.join(found, "text_sha256").select("text_sha256", "sentence", "model", "vector")


def vector_cache_fill(spark: SparkSession, data_dir: str, added_path: str | None = None) -> DataFrame:
    """Vectors for all sentence texts that the cache lacks, appended to it.

    The encoder is fitted on the sentences that have a cached vector.  By default the
    new vectors go to a fresh work folder, so the landed table stays as it is.
    """
    known = cut_lineage(sentences_with_vectors(spark, data_dir).select("sentence", "ticker", "year", "vector"))
    misses = vectors.vector_cache_misses(known, Landed(spark, data_dir).vector_cache)
    return fill_vector_cache(misses, added_path or work_dir(spark, "vector_cache_fill"), encoding.fitted_encoder(known))


def previous_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each filing year paired with the company's previous available filing year."""
    return nv.previous_filing(disclosures.risk_sentences(spark, data_dir))


def sentence_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sentence: how new it is against the company's previous filing."""
    return nv.sentence_novelty(cut_lineage(sentences_with_vectors(spark, data_dir)))


def novelty_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate novelty deciles per filing year."""
    n = sentence_novelty(spark, data_dir).where(F.col("novelty_score").isNotNull())
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    g = n.groupBy("year").agg(F.percentile_approx("novelty_score", qs, accuracy).alias("d"))
    return g.select("year", F.col("d").cast("array<float>").alias("deciles"))


def similar_disclosures(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five most similar sentences from earlier years for every sentence."""
    return nv.similar_disclosures(sentences_with_vectors(spark, data_dir), k)


def similar_disclosures_approx(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Approximate five most similar earlier sentences, through an inverted-file index."""
    return nv.similar_disclosures_approx(sentences_with_vectors(spark, data_dir), k)


def text_features_from(spark: SparkSession, data_dir: str, with_vectors: DataFrame, fill: bool = True) -> DataFrame:
    """Filing text features from a sentence table that already carries its
    vectors, so a job that also needs the vectors splits the text only once."""
    t = Landed(spark, data_dir)
    sents = with_vectors.drop("vector", "cached", "dims")
    scored = sentiment.with_sentiment(sents, t.sentiment_outputs)
    nov = nv.sentence_novelty(with_vectors)
    return ft.filing_text_features(scored, nov, fill=fill)


def _features(spark: SparkSession, data_dir: str, fill: bool) -> DataFrame:
    # Tone, volume and both sides of the novelty comparison read the sentences.
    return text_features_from(spark, data_dir, cut_lineage(sentences_with_vectors(spark, data_dir, whole_text=False)), fill)


def filing_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text feature row per filing (volume, tone, risk shares, novelty)."""
    return _features(spark, data_dir, fill=True)


def filing_text_features_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filing text features before the zero fill (NULL stays NULL)."""
    return _features(spark, data_dir, fill=False)


def write_filing_text_features(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the filing feature table as Parquet; nothing is written when empty."""
    df = filing_text_features(spark, data_dir)
    sinks.write_parquet(df, out_dir)
    return df


def novelty_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average filing novelty by sector and year over filings with a predecessor."""
    t = Landed(spark, data_dir)
    raw = cut_lineage(filing_text_features_raw(spark, data_dir))
    return ft.novelty_by_sector(raw, nv.previous_filing(raw.select("ticker", "year")), t.companies)


def sector_peer_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each filing's novelty against the mean of its sector's other filings that year."""
    t = Landed(spark, data_dir)
    raw = cut_lineage(filing_text_features_raw(spark, data_dir))
    return ft.sector_peer_novelty(raw, nv.previous_filing(raw.select("ticker", "year")), t.companies)


def sentiment_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tone change of each filing against the company's previous filing."""
    t = Landed(spark, data_dir)
    sents = disclosures.risk_sentences(spark, data_dir)
    scored = sentiment.with_sentiment(sents, t.sentiment_outputs)
    raw = ft.volume_and_tone(scored).select("ticker", "year", "sentiment_score_mean", "sentiment_score_std")
    prev = nv.previous_filing(raw.select("ticker", "year"))
    return ft.sentiment_shift(raw, prev, ft.sentiment_histograms(scored))


# Reference SQL (DuckDB) for vector_cache_compaction.
VECTOR_CACHE_COMPACTION_SQL = """
WITH u AS (
  SELECT * FROM vector_cache
  WHERE vector IS NOT NULL
    AND NOT coalesce(list_bool_or(list_transform(vector, lambda x: isnan(x) OR x IS NULL)), false)),
r AS (
  SELECT *, row_number() OVER (PARTITION BY text_sha256, model ORDER BY created_at DESC, vector DESC) AS rn FROM u)
SELECT text_sha256, model, vector, len(vector)::INTEGER AS dims, created_at FROM r WHERE rn = 1
"""

# Reference SQL (DuckDB) for previous_filing.
PREVIOUS_FILING_SQL = (
    "WITH rs AS (" + disclosures.RISK_SENTENCES_SQL + "), k AS (SELECT DISTINCT ticker, year FROM rs) "
    "SELECT ticker, year, lag(year) OVER (PARTITION BY ticker ORDER BY year) AS previous_year FROM k"
)

# Reference SQL (DuckDB) for sentence_vectors.
SENTENCE_VECTORS_SQL = (
    "WITH rs AS (" + disclosures.RISK_SENTENCES_SQL + "), vc AS (" + VECTOR_CACHE_COMPACTION_SQL + ") "
    """SELECT rs.sentence_uid, vc.vector, vc.vector IS NOT NULL AS cached,
         CASE WHEN vc.vector IS NOT NULL THEN len(vc.vector)::INTEGER END AS dims
       FROM rs LEFT JOIN vc ON vc.model = 'enc-mini-v2' AND vc.text_sha256 = sha256(rs.sentence)"""
)

# Reference SQL (DuckDB) for sentence_novelty: an all-pairs join per filing
# and its previous filing, cosines in double precision, zero vectors at 0.
SENTENCE_NOVELTY_SQL = (
    "WITH rs AS (" + disclosures.RISK_SENTENCES_SQL + "), sv AS (" + SENTENCE_VECTORS_SQL + "), "
    "pf AS (" + PREVIOUS_FILING_SQL + "), "
    """s AS (SELECT rs.sentence_uid, rs.ticker, rs.year, sv.vector::DOUBLE[] AS v FROM rs JOIN sv USING (sentence_uid)),
cur AS (SELECT s.*, pf.previous_year FROM s JOIN pf USING (ticker, year)),
pairs AS (
  SELECT c.sentence_uid,
         max(CASE WHEN list_dot_product(c.v, c.v) = 0 OR list_dot_product(p.v, p.v) = 0 THEN 0.0
                  ELSE list_cosine_similarity(c.v, p.v) END) AS mx
  FROM cur c JOIN s p
    ON p.ticker = c.ticker AND p.year = c.previous_year AND p.v IS NOT NULL AND c.v IS NOT NULL
   AND len(p.v) = len(c.v)
  GROUP BY c.sentence_uid)
SELECT cur.sentence_uid, cur.ticker, cur.year,
  CASE WHEN mx IS NULL THEN NULL
       WHEN greatest(0.0, least(1.0, 1.0 - mx)) < 1e-9 THEN CAST(0.0 AS FLOAT)
       ELSE CAST(greatest(0.0, least(1.0, 1.0 - mx)) AS FLOAT) END AS novelty_score
FROM cur LEFT JOIN pairs USING (sentence_uid)"""
)

# Reference SQL (DuckDB) for filing_text_features, over the sentence, tone and
# novelty references.
FILING_TEXT_FEATURES_SQL = (
    "WITH rs AS (" + disclosures.RISK_SENTENCES_SQL + "), ss AS (" + disclosures.SENTENCE_SENTIMENT_SQL + "), "
    "nv AS (" + SENTENCE_NOVELTY_SQL + "), "
    """s AS (
  SELECT rs.ticker, rs.year, rs.sentence, rs.word_count, rs.contains_risk, rs.contains_uncertainty,
         ss.sentiment_score, nv.novelty_score
  FROM rs JOIN ss USING (sentence_uid) JOIN nv USING (sentence_uid))
SELECT ticker, year,
  count(sentence)::BIGINT AS total_sentences,
  coalesce(sum(word_count), 0)::BIGINT AS total_words,
  coalesce(avg(word_count), 0) AS avg_sentence_length,
  coalesce(avg(sentiment_score::DOUBLE), 0) AS sentiment_score_mean,
  coalesce(stddev_samp(sentiment_score::DOUBLE), 0) AS sentiment_score_std,
  coalesce(min(sentiment_score)::DOUBLE, 0) AS sentiment_score_min,
  coalesce(max(sentiment_score)::DOUBLE, 0) AS sentiment_score_max,
  round_even(count_if(sentiment_score < CAST(-0.1 AS FLOAT))::DOUBLE * 100 / count(*) * 100, 0) / 100 AS pct_sentiment_neg,
  round_even(count_if(sentiment_score > CAST(0.1 AS FLOAT))::DOUBLE * 100 / count(*) * 100, 0) / 100 AS pct_sentiment_pos,
  round_even(count_if(contains_risk)::DOUBLE * 100 / count(*) * 100, 0) / 100 AS risk_mention_pct,
  round_even(count_if(contains_uncertainty)::DOUBLE * 100 / count(*) * 100, 0) / 100 AS uncertainty_mention_pct,
  coalesce(avg(novelty_score::DOUBLE), 0) AS novelty_score_mean,
  coalesce(stddev_samp(novelty_score::DOUBLE), 0) AS novelty_score_std,
  coalesce(max(novelty_score)::DOUBLE, 0) AS novelty_score_max,
  coalesce(round_even(count_if(novelty_score > CAST(0.5 AS FLOAT))::DOUBLE * 100 / count(*) * 100, 0) / 100, 0)
    AS pct_novelty_gt_0_5
FROM s GROUP BY ticker, year"""
)

# Reference SQL (DuckDB) for novelty_by_sector, from the unfilled novelty means.
NOVELTY_BY_SECTOR_SQL = (
    "WITH nv AS (" + SENTENCE_NOVELTY_SQL + "), pf AS (" + PREVIOUS_FILING_SQL + "), "
    """co AS (SELECT upper(trim(ticker)) AS ticker, max(sector) AS sector FROM companies GROUP BY 1),
f AS (SELECT ticker, year, avg(novelty_score::DOUBLE) AS m FROM nv GROUP BY ticker, year),
s AS (SELECT coalesce(co.sector, 'Unknown') AS sector, f.year, f.m
      FROM f JOIN pf USING (ticker, year) LEFT JOIN co USING (ticker)
      WHERE pf.previous_year IS NOT NULL AND f.m IS NOT NULL)
SELECT sector, year, count(*)::BIGINT AS filings, avg(m) AS mean_novelty, max(m) AS max_novelty
FROM s GROUP BY sector, year"""
)

# Reference SQL (DuckDB) for vector_cache_misses.
VECTOR_CACHE_MISSES_SQL = (
    "WITH rs AS (" + disclosures.RISK_SENTENCES_SQL + "), sv AS (" + SENTENCE_VECTORS_SQL + "), "
    """m AS (SELECT rs.* FROM rs JOIN sv USING (sentence_uid) WHERE NOT sv.cached)
SELECT sha256(sentence) AS text_sha256, sentence, count(*)::BIGINT AS uses,
  arg_min(ticker, (year, ticker)) AS first_ticker, min(year)::SMALLINT AS first_year
FROM m GROUP BY sentence"""
)

# Reference SQL (DuckDB) for sector_peer_novelty: the peer mean as a plain
# average over the other filings of the sector and year.
SECTOR_PEER_NOVELTY_SQL = (
    "WITH nv AS (" + SENTENCE_NOVELTY_SQL + "), pf AS (" + PREVIOUS_FILING_SQL + "), "
    """co AS (SELECT upper(trim(ticker)) AS ticker, max(sector) AS sector FROM companies GROUP BY 1),
f AS (SELECT ticker, year, avg(novelty_score::DOUBLE) AS m FROM nv GROUP BY ticker, year),
s AS (SELECT f.ticker, f.year, coalesce(co.sector, 'Unknown') AS sector, f.m
      FROM f JOIN pf USING (ticker, year) LEFT JOIN co USING (ticker)
      WHERE pf.previous_year IS NOT NULL AND f.m IS NOT NULL),
p AS (
  SELECT a.ticker, a.year, count(b.m) AS n, avg(b.m) AS pm
  FROM s a LEFT JOIN s b ON b.sector = a.sector AND b.year = a.year AND b.ticker <> a.ticker
  GROUP BY a.ticker, a.year)
SELECT s.ticker, s.year, s.sector, s.m AS novelty_score_mean, p.n::BIGINT AS peer_filings,
       p.pm AS peer_novelty_mean, s.m - p.pm AS novelty_vs_peers
FROM s JOIN p USING (ticker, year)"""
)

# Reference SQL (DuckDB) for vector_dimension_report.
VECTOR_DIMENSION_REPORT_SQL = """
SELECT model, len(vector)::INTEGER AS dims, count(*)::BIGINT AS rows,
  count(DISTINCT text_sha256)::BIGINT AS distinct_texts,
  count(*) FILTER (WHERE len(vector) > 0
    AND NOT list_bool_or(list_transform(vector, lambda x: x IS NULL OR isnan(x) OR x <> 0)))::BIGINT AS zero_vectors,
  count(*) FILTER (WHERE list_bool_or(list_transform(vector, lambda x: x IS NULL OR isnan(x) OR isinf(x))))::BIGINT
    AS non_finite_vectors,
  count(*) FILTER (WHERE vector IS NOT NULL
    AND NOT coalesce(list_bool_or(list_transform(vector, lambda x: isnan(x) OR x IS NULL)), false))::BIGINT AS usable_rows,
  max(created_at) AS latest_created_at
FROM vector_cache GROUP BY model, len(vector)
"""
