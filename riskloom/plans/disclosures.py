"""Jobs over the risk-factor text: sentences, tone, yearly statistics, trends.

Each job takes a SparkSession and the folder of landed tables and returns a
DataFrame; writing jobs take an output folder as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import text as tx
from riskloom.operators import search, sections, sentences as sn, sentiment, stats
from riskloom.session import cut_lineage, work_dir
from riskloom.sources import sinks
from riskloom.sources.landed import Landed


def filing_texts(spark: SparkSession, data_dir: str, item: str = sections.RISK_ITEM) -> DataFrame:
    """Current accepted section text per (ticker, year) for ``item``."""
    return sections.current_section_text(Landed(spark, data_dir).section_responses, item)


def risk_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered, flagged sentences of each filing's current risk-factor text."""
    return sn.split_sentences(filing_texts(spark, data_dir))


def write_risk_sentences(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Build the sentence table, archive the raw texts and write both.

    Sentences go to ``out_dir/sentences`` (ZSTD Parquet by ticker and year),
    raw texts to ``out_dir/raw_text``.  A rerun replaces only its ticker-years.
    """
    texts = filing_texts(spark, data_dir)
    sinks.archive_section_text(texts, f"{out_dir}/raw_text")
    sents = sn.split_sentences(texts)
    sinks.write_sentences(sents, f"{out_dir}/sentences")
    return sents


def filing_text_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every filing's uncleaned text, one file each, and read the files back.

    The archive is a new folder below the shared checkpoint folder.
    """
    path = work_dir(spark, "raw_text")
    texts = filing_texts(spark, data_dir)
    if texts.isEmpty():
        return spark.createDataFrame([], "ticker string, year int, file_name string, text string")
    sinks.archive_section_text(texts, path)
    return sinks.read_section_archive(spark, path)


def sentence_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (ticker, year, keyword): sentences containing the keyword as a whole word."""
    return sn.sentence_keyword_counts(risk_sentences(spark, data_dir))


def sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sentence: tone score, label and model from the cached model outputs."""
    t = Landed(spark, data_dir)
    return sentiment.sentence_sentiment(risk_sentences(spark, data_dir), t.sentiment_outputs)


def scored_sentences(spark: SparkSession, data_dir: str, item: str = sections.RISK_ITEM) -> DataFrame:
    """Sentences of ``item`` with their sentiment_score."""
    t = Landed(spark, data_dir)
    return sentiment.with_sentiment(sn.split_sentences(filing_texts(spark, data_dir, item)), t.sentiment_outputs)


def yearly_risk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (ticker, year): volume, risk/uncertainty shares, mean tone, top keywords."""
    return stats.yearly_risk_stats(scored_sentences(spark, data_dir))


def risk_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year changes of each company's yearly statistics."""
    return stats.risk_trend_report(yearly_risk_stats(spark, data_dir))


def write_risk_trend_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write per-ticker CSV, Parquet and JSON trend reports under ``out_dir``."""
    report = stats.year_over_year(yearly_risk_stats(spark, data_dir))
    sinks.write_trend_report(report, out_dir)
    return report


def section_acceptance(spark: SparkSession, data_dir: str, item: str = sections.RISK_ITEM) -> DataFrame:
    """Per (document_url, item): accepted text, attempts and last status."""
    return sections.section_acceptance(Landed(spark, data_dir).section_responses, item)


def section_acceptance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extraction response with whether it was usable, accepted, superseded or failed."""
    return sections.acceptance_history(Landed(spark, data_dir).section_responses)


def late_section_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filings whose accepted text was replaced by a different later extraction."""
    return sections.late_section_revisions(Landed(spark, data_dir).section_responses)


def section_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly text statistics of item 1A and item 7, keyed by section."""
    parts = [
        scored_sentences(spark, data_dir, item).withColumn("section", F.lit(item))
        for item in (sections.RISK_ITEM, sections.MDA_ITEM)
    ]
    g = stats.section_stats(parts[0].unionByName(parts[1]))
    return g.select(
        "ticker", "year", "section", "total_sentences", "avg_sentence_length",
        "risk_sentence_pct", "uncertainty_sentence_pct", "avg_sentiment_score",
    )


def sector_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk-language shares by sector and year, sector subtotals and a grand total."""
    t = Landed(spark, data_dir)
    st = stats.section_stats(risk_sentences(spark, data_dir).withColumn("sentiment_score", F.lit(None).cast("float")),
                             keys=("ticker", "year"))
    return stats.sector_risk_rollup(st, t.companies)


def keyword_sector_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sentences mentioning each lexicon keyword by sector and year."""
    t = Landed(spark, data_dir)
    sents = risk_sentences(spark, data_dir)
    kc = sn.sentence_keyword_counts(sents)
    tot = sents.groupBy("ticker", "year").agg(F.count(F.lit(1)).alias("total_sentences"))
    return stats.keyword_sector_trends(kc, tot, t.companies)


def risk_language_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the ten companies whose risk sentence share rose most."""
    ys = yearly_risk_stats(spark, data_dir)
    return stats.risk_language_movers(stats.risk_trend_report(ys), ys)


def boilerplate_sentences(spark: SparkSession, data_dir: str, min_tickers: int = 10) -> DataFrame:
    """Sentences reused word for word by at least ``min_tickers`` companies."""
    return stats.boilerplate_sentences(risk_sentences(spark, data_dir), min_tickers)


def disclosure_search(
    spark: SparkSession,
    data_dir: str,
    questions: tuple[str, ...] = ("regulatory sanctions", "supply chain shortage", "competitive pricing"),
    k: int = 10,
) -> DataFrame:
    """The best-matching risk statements for each free-text question, and who made them."""
    return search.search(cut_lineage(risk_sentences(spark, data_dir).select("sentence", "ticker", "year")), questions, k)


def distinct_sentences_approx(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct sentence texts per year (HyperLogLog++, ``rsd``)."""
    s = risk_sentences(spark, data_dir)
    return s.groupBy("year").agg(F.approx_count_distinct("sentence", rsd).cast("long").alias("approx_distinct"))


def sentence_length_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 99th percentile of sentence length per year."""
    s = risk_sentences(spark, data_dir).withColumn("_len", F.length("sentence"))
    q = F.percentile_approx("_len", [0.25, 0.5, 0.75, 0.99], accuracy)
    g = s.groupBy("year").agg(q.alias("_q"))
    return g.select(
        "year", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])]
    )


def sentence_validation(spark: SparkSession, data_dir: str, max_year: int | None = None) -> DataFrame:
    """Every rule violation of the sentence table, one row per (sentence_uid, rule)."""
    from riskloom.operators.validation import validate_sentences

    t = Landed(spark, data_dir)
    scored = sentiment.with_sentiment(risk_sentences(spark, data_dir), t.sentiment_outputs)
    return validate_sentences(scored, max_year)


# Reference SQL (DuckDB) for the per-filing statistics, over a view
# ``sentences`` holding the sentence table with sentiment_score.
YEARLY_STATS_FROM_SENTENCES_SQL = """
SELECT ticker, year,
       arg_min(cik, paragraph_idx * 1000000 + sentence_idx) AS cik,
       count(*)::BIGINT AS total_sentences,
       count(DISTINCT paragraph_idx)::BIGINT AS total_paragraphs,
       round_even(avg(word_count) * 100, 0) / 100 AS avg_sentence_length,
       count_if(contains_risk)::BIGINT AS risk_sentence_count,
       count_if(contains_uncertainty)::BIGINT AS uncertainty_sentence_count,
       round_even(count_if(contains_risk) * 100.0 / count(*) * 100, 0) / 100 AS risk_sentence_pct,
       round_even(count_if(contains_uncertainty) * 100.0 / count(*) * 100, 0) / 100 AS uncertainty_sentence_pct,
       coalesce(round_even(avg(sentiment_score) * 10000, 0) / 10000, 0.0) AS avg_sentiment_score
FROM sentences GROUP BY ticker, year
"""


KEYWORD_TEXT = ", ".join(tx.RISK_LEXICON)

# Reference SQL (DuckDB) for section_acceptance over the landed tables.
SECTION_ACCEPTANCE_SQL = r"""
WITH r AS (
  SELECT *, (status_code = 200 AND body IS NOT NULL
             AND length(regexp_replace(body, '[\s\x0b\x1c-\x1f\x85\p{Z}]', '', 'g')) > 0) AS acc
  FROM section_responses WHERE item = '1A'),
la AS (
  SELECT document_url, item, body AS text,
         row_number() OVER (PARTITION BY document_url, item ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM r WHERE acc),
lo AS (
  SELECT document_url, item, status_code,
         row_number() OVER (PARTITION BY document_url, item ORDER BY fetched_at DESC, response_id DESC) AS rn,
         count(*) OVER (PARTITION BY document_url, item) AS n
  FROM r)
SELECT lo.document_url, lo.item, la.text IS NOT NULL AS accepted, la.text,
       lo.n::BIGINT AS attempts, lo.status_code AS last_status
FROM lo LEFT JOIN la ON la.document_url = lo.document_url AND la.item = lo.item AND la.rn = 1
WHERE lo.rn = 1
"""


# Reference SQL (DuckDB) for risk_sentences.  DuckDB's regular expressions
# have no lookbehind, so a sentence break is marked with chr(1) after the
# punctuation and the text is split on it.
RISK_SENTENCES_SQL = r"""
WITH acc AS (
  SELECT upper(trim(ticker)) AS ticker, year, cik, body, fetched_at, response_id
  FROM section_responses
  WHERE item = '1A' AND status_code = 200
    AND length(regexp_replace(coalesce(body, ''), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', '', 'g')) > 0),
cur AS (
  SELECT ticker, year, arg_max(cik, (fetched_at, response_id)) AS cik,
         arg_max(body, (fetched_at, response_id)) AS body
  FROM acc GROUP BY ticker, year),
cleaned AS (
  SELECT ticker, year, cik,
    trim(regexp_replace(regexp_replace(
      trim(regexp_replace(coalesce(body, ''), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g')),
      '(?i)table of contents', '', 'g'), '[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]', '', 'g')) AS para
  FROM cur),
kept AS (
  SELECT ticker, year, cik,
    list_filter(list_transform(string_split(regexp_replace(para, '([.!?]) +', '\1' || chr(1), 'g'), chr(1)),
                lambda x: trim(x)), lambda x: length(x) > 10) AS sents
  FROM cleaned WHERE length(para) > 50),
s AS (
  SELECT ticker, year, cik, unnest(sents) AS sentence, unnest(range(len(sents))) AS sentence_idx FROM kept)
SELECT ticker, year::SMALLINT AS year, cik, 0 AS paragraph_idx, sentence_idx::INTEGER AS sentence_idx, sentence,
  len(regexp_extract_all(sentence, '[^ ]+'))::INTEGER AS word_count,
  contains(lower(sentence), 'risk') AS contains_risk,
  (contains(lower(sentence), 'could') OR contains(lower(sentence), 'may') OR contains(lower(sentence), 'might')
   OR contains(lower(sentence), 'potential') OR contains(lower(sentence), 'uncertain')
   OR contains(lower(sentence), 'adverse')) AS contains_uncertainty,
  list_sort(list_distinct(list_filter(regexp_extract_all(lower(sentence), '[\p{L}\p{N}_]+'),
    lambda x: list_contains(['adverse', 'breach', 'competitive', 'compliance', 'cybersecurity', 'debt', 'decline',
      'delay', 'disruption', 'downturn', 'economic', 'failure', 'fluctuation', 'inflationary', 'lawsuit',
      'liability', 'litigation', 'negative', 'pandemic', 'recession', 'regulatory', 'risk', 'shortage',
      'uncertainty', 'volatility'], x)))) AS risk_keywords,
  concat_ws('_', ticker, year, 0, sentence_idx) AS sentence_uid
FROM s
"""

# Reference SQL (DuckDB) for sentence_keyword_counts, over the sentence SQL above.
SENTENCE_KEYWORD_COUNTS_SQL = (
    "WITH rs AS (" + RISK_SENTENCES_SQL + "), k AS (SELECT ticker, year, unnest(risk_keywords) AS keyword FROM rs) "
    "SELECT ticker, year, keyword, count(*)::BIGINT AS sentence_count FROM k GROUP BY ticker, year, keyword"
)

# Reference SQL (DuckDB) for sentence_sentiment, over the sentence SQL above.
SENTENCE_SENTIMENT_SQL = (
    "WITH rs AS (" + RISK_SENTENCES_SQL + r"""),
o AS (
  SELECT text_sha256, model, labels, logits,
         CASE model WHEN 'tone-fin-2' THEN 2 WHEN 'tone-base-1' THEN 1 END AS pref
  FROM sentiment_outputs),
r AS (
  SELECT *, row_number() OVER (PARTITION BY text_sha256 ORDER BY pref DESC, logits DESC NULLS LAST) AS rn
  FROM o WHERE pref IS NOT NULL),
j AS (
  SELECT rs.sentence_uid, rs.sentence, r.model, r.labels, r.logits,
         (r.logits IS NOT NULL AND len(r.logits) > 0 AND length(rs.sentence) > 0) AS ok
  FROM rs LEFT JOIN r ON r.rn = 1 AND r.text_sha256 = sha256(rs.sentence)),
e AS (
  SELECT *, list_transform(logits, lambda x: exp(x::DOUBLE - list_max(logits)::DOUBLE)) AS ex FROM j),
p AS (
  SELECT *, list_transform(ex, lambda x: x / list_sum(ex)) AS probs FROM e)
SELECT sentence_uid,
  CASE WHEN ok THEN CAST(coalesce(probs[list_position(labels, 'positive')], 0.0)
                         - coalesce(probs[list_position(labels, 'negative')], 0.0) AS FLOAT)
       ELSE CAST(0.0 AS FLOAT) END AS sentiment_score,
  CASE WHEN ok AND len(list_filter(probs, lambda x: x = list_max(probs))) = 1
       THEN labels[list_position(probs, list_max(probs))] ELSE 'neutral' END AS sentiment_label,
  CASE WHEN ok THEN model END AS model
FROM p
""")

# Reference SQL (DuckDB) for yearly_risk_stats, over the two queries above.
YEARLY_RISK_STATS_SQL = (
    "WITH rs AS (" + RISK_SENTENCES_SQL + "), ss AS (" + SENTENCE_SENTIMENT_SQL + r"""),
s AS (SELECT rs.*, ss.sentiment_score FROM rs JOIN ss USING (sentence_uid)),
kc AS (
  SELECT ticker, year, keyword, count(*) AS n FROM (SELECT ticker, year, unnest(risk_keywords) AS keyword FROM s)
  GROUP BY ticker, year, keyword),
kr AS (
  SELECT ticker, year, keyword, n,
         row_number() OVER (PARTITION BY ticker, year ORDER BY n DESC, keyword) AS rk FROM kc),
top AS (
  SELECT ticker, year, list({'keyword': keyword, 'count': n::BIGINT} ORDER BY rk) AS top_risk_keywords
  FROM kr WHERE rk <= 10 GROUP BY ticker, year),
g AS (
  SELECT ticker, year, arg_min(cik, (paragraph_idx, sentence_idx)) AS cik,
         count(*)::BIGINT AS total_sentences, count(DISTINCT paragraph_idx)::BIGINT AS total_paragraphs,
         avg(word_count) AS avg_len, count_if(contains_risk)::BIGINT AS risk_sentence_count,
         count_if(contains_uncertainty)::BIGINT AS uncertainty_sentence_count, avg(sentiment_score::DOUBLE) AS avg_sent
  FROM s GROUP BY ticker, year)
SELECT g.ticker, g.year, cik, total_sentences, total_paragraphs,
  round_even(avg_len * 100, 0) / 100 AS avg_sentence_length,
  risk_sentence_count, uncertainty_sentence_count,
  round_even(risk_sentence_count::DOUBLE / total_sentences * 100 * 100, 0) / 100 AS risk_sentence_pct,
  round_even(uncertainty_sentence_count::DOUBLE / total_sentences * 100 * 100, 0) / 100 AS uncertainty_sentence_pct,
  coalesce(round_even(avg_sent * 10000, 0) / 10000, 0.0) AS avg_sentiment_score,
  coalesce(top.top_risk_keywords, []) AS top_risk_keywords
FROM g LEFT JOIN top USING (ticker, year)
""")

_TREND_MEASURES = (
    "total_sentences", "total_paragraphs", "avg_sentence_length", "risk_sentence_count",
    "uncertainty_sentence_count", "risk_sentence_pct", "uncertainty_sentence_pct", "avg_sentiment_score",
)


def _trend_columns() -> str:
    out = []
    for m in _TREND_MEASURES:
        out.append(f"round_even(({m}::DOUBLE - p_{m}::DOUBLE) * 10000, 0) / 10000 AS delta_{m}")
        out.append(f"coalesce(CASE WHEN p_{m} IS NOT NULL AND p_{m} <> 0 "
                   f"THEN round_even(({m}::DOUBLE / p_{m}::DOUBLE - 1) * 100 * 100, 0) / 100 END, 0.0) AS pct_change_{m}")
    return ",\n  ".join(out)


# Reference SQL (DuckDB) for risk_trend_report, over yearly_risk_stats.
RISK_TREND_REPORT_SQL = (
    "WITH ys AS (" + YEARLY_RISK_STATS_SQL + "), l AS (SELECT *, lag(year) OVER w AS previous_year, "
    + ", ".join(f"lag({m}) OVER w AS p_{m}" for m in _TREND_MEASURES)
    + " FROM ys WINDOW w AS (PARTITION BY ticker ORDER BY year))\nSELECT ticker, year, previous_year,\n  "
    + _trend_columns() + "\nFROM l"
)

_SECTORS = "co AS (SELECT upper(trim(ticker)) AS ticker, max(sector) AS sector FROM companies GROUP BY 1)"

# Reference SQL (DuckDB) for sector_risk_rollup.
SECTOR_RISK_ROLLUP_SQL = (
    "WITH ys AS (" + YEARLY_RISK_STATS_SQL + "), " + _SECTORS + ", "
    """s AS (SELECT ys.*, coalesce(co.sector, 'Unknown') AS sector FROM ys LEFT JOIN co USING (ticker))
SELECT sector, year, count(*)::BIGINT AS filings, sum(total_sentences)::BIGINT AS sentences,
  round_even(sum(risk_sentence_count)::DOUBLE / sum(total_sentences) * 100 * 100, 0) / 100 AS risk_pct,
  round_even(sum(uncertainty_sentence_count)::DOUBLE / sum(total_sentences) * 100 * 100, 0) / 100 AS uncertainty_pct
FROM s GROUP BY ROLLUP (sector, year)"""
)

# Reference SQL (DuckDB) for keyword_sector_trends.
KEYWORD_SECTOR_TRENDS_SQL = (
    "WITH ys AS (" + YEARLY_RISK_STATS_SQL + "), kc AS (" + SENTENCE_KEYWORD_COUNTS_SQL + "), " + _SECTORS + ", "
    """tot AS (SELECT coalesce(co.sector, 'Unknown') AS sector, year, sum(total_sentences) AS t
         FROM ys LEFT JOIN co USING (ticker) GROUP BY 1, 2),
k AS (SELECT coalesce(co.sector, 'Unknown') AS sector, year, keyword, sum(sentence_count)::BIGINT AS sentence_count
      FROM kc LEFT JOIN co USING (ticker) GROUP BY 1, 2, 3)
SELECT k.sector, k.year, keyword, sentence_count,
  round_even(sentence_count::DOUBLE / t * 100 * 10000, 0) / 10000 AS share_pct
FROM k LEFT JOIN tot USING (sector, year)"""
)

# Reference SQL (DuckDB) for risk_language_movers.
RISK_LANGUAGE_MOVERS_SQL = (
    "WITH tr AS (" + RISK_TREND_REPORT_SQL + "), ys AS (" + YEARLY_RISK_STATS_SQL + "), "
    """j AS (SELECT tr.ticker, tr.year, tr.delta_risk_sentence_pct, ys.risk_sentence_pct
         FROM tr JOIN ys USING (ticker, year)
         WHERE tr.previous_year IS NOT NULL AND tr.delta_risk_sentence_pct > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY delta_risk_sentence_pct DESC, ticker) AS rk FROM j)
SELECT year, rk::INTEGER AS rank, ticker, risk_sentence_pct, delta_risk_sentence_pct FROM r WHERE rk <= 10"""
)


def _clean_sql(body: str) -> str:
    """DuckDB expression of the cleaned section text (one paragraph)."""
    ws = r"'[\s\x0b\x1c-\x1f\x85\p{Z}]+'"
    return (f"trim(regexp_replace(regexp_replace(trim(regexp_replace(coalesce({body}, ''), {ws}, ' ', 'g')), "
            r"'(?i)table of contents', '', 'g'), '[\x00-\x08\x0b\x0c\x0e-\x1f\x7f]', '', 'g'))")


def _sentence_count_sql(body: str) -> str:
    """DuckDB expression of the number of sentences a body yields."""
    p = _clean_sql(body)
    split = (f"list_filter(list_transform(string_split(regexp_replace({p}, '([.!?]) +', '\\1' || chr(1), 'g'), "
             f"chr(1)), lambda x: trim(x)), lambda x: length(x) > 10)")
    return f"CASE WHEN length({p}) > 50 THEN len({split}) ELSE 0 END"


# Reference SQL (DuckDB) for late_section_revisions.
LATE_SECTION_REVISIONS_SQL = r"""
WITH acc AS (
  SELECT upper(trim(ticker)) AS ticker, year, body, fetched_at, response_id
  FROM section_responses
  WHERE item = '1A' AND status_code = 200
    AND length(regexp_replace(coalesce(body, ''), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', '', 'g')) > 0),
n AS (SELECT *, """ + _sentence_count_sql("body") + r""" AS ns, sha256(body) AS h FROM acc)
SELECT ticker, year, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
  count(DISTINCT h)::BIGINT AS versions,
  (arg_max(ns, (fetched_at, response_id)) - arg_min(ns, (fetched_at, response_id)))::BIGINT AS sentence_delta
FROM n GROUP BY ticker, year HAVING count(DISTINCT h) >= 2
"""


def _for_item(sql: str, item: str) -> str:
    """The same reference SQL over the accepted texts of another section item."""
    return sql.replace("WHERE item = '1A'", f"WHERE item = '{item}'")


# Reference SQL (DuckDB) for section_features: the yearly statistics of
# items 1A and 7, side by side.
SECTION_FEATURES_SQL = "\nUNION ALL\n".join(
    f"SELECT ticker, year, '{item}' AS section, total_sentences, avg_sentence_length, risk_sentence_pct, "
    f"uncertainty_sentence_pct, avg_sentiment_score FROM ({_for_item(YEARLY_RISK_STATS_SQL, item)})"
    for item in (sections.RISK_ITEM, sections.MDA_ITEM)
)


def boilerplate_sentences_sql(min_tickers: int = 10) -> str:
    """Reference SQL (DuckDB) for boilerplate_sentences, over the sentence SQL above."""
    return (
        "WITH rs AS (" + RISK_SENTENCES_SQL + ") "
        "SELECT sentence, count(DISTINCT ticker)::BIGINT AS tickers, "
        "count(DISTINCT (ticker, year))::BIGINT AS filings, count(*)::BIGINT AS occurrences, "
        "min(year)::SMALLINT AS first_year, max(year)::SMALLINT AS last_year "
        f"FROM rs GROUP BY sentence HAVING count(DISTINCT ticker) >= {int(min_tickers)}"
    )


BOILERPLATE_SENTENCES_SQL = boilerplate_sentences_sql()

# Reference SQL (DuckDB) for section_acceptance_history, with ranking windows.
SECTION_ACCEPTANCE_HISTORY_SQL = r"""
WITH r AS (
  SELECT *, status_code = 200
            AND length(regexp_replace(coalesce(body, ''), '[\s\x0b\x1c-\x1f\x85\p{Z}]+', '', 'g')) > 0 AS usable
  FROM section_responses),
k AS (
  SELECT *,
    row_number() OVER (PARTITION BY document_url, item, usable ORDER BY fetched_at DESC, response_id DESC) = 1
      AND usable AS accepted,
    row_number() OVER (PARTITION BY document_url, item ORDER BY fetched_at DESC, response_id DESC) = 1 AS latest
  FROM r)
SELECT document_url, item, response_id, upper(trim(ticker)) AS ticker, year, fetched_at, status_code,
  length(body)::INTEGER AS body_chars, usable, accepted, latest,
  CASE WHEN accepted THEN 'accepted' WHEN usable THEN 'superseded'
       WHEN status_code = 200 THEN 'empty' ELSE 'failed' END AS outcome
FROM k
"""


# Reference SQL (DuckDB) for disclosure_search with its default questions.
DISCLOSURE_SEARCH_SQL = (
    "WITH rs AS (" + RISK_SENTENCES_SQL + r"""),
d AS (
  SELECT sentence, count(DISTINCT ticker) AS tickers, min(year)::SMALLINT AS first_year, max(year)::SMALLINT AS last_year,
         list_transform(regexp_extract_all(sentence, '[A-Za-z0-9]+'), lambda w: lower(w)) AS words
  FROM rs GROUP BY sentence),
q AS (
  SELECT question, unnest(string_split(question, ' ')) AS word
  FROM (VALUES ('regulatory sanctions'), ('supply chain shortage'), ('competitive pricing')) v(question)),
total AS (SELECT count(*) AS documents, avg(len(words)) AS mean_length FROM d),
p AS (
  SELECT sentence, len(words) AS length, q.question, q.word, len(list_filter(words, lambda w: w = q.word)) AS f
  FROM d, q WHERE list_contains(words, q.word)),
r AS (SELECT word, count(DISTINCT sentence) AS n FROM p GROUP BY word),
s AS (
  SELECT question, sentence,
    sum(ln(1 + (documents - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * length / mean_length)) ORDER BY word) AS score
  FROM p JOIN r USING (word), total GROUP BY question, sentence),
ranked AS (SELECT *, row_number() OVER (PARTITION BY question ORDER BY round(score, 9) DESC, sentence) AS rank FROM s)
SELECT question, rank::INTEGER AS rank, sentence, score, tickers::BIGINT AS tickers, first_year, last_year
FROM ranked JOIN d USING (sentence) WHERE rank <= 10"""
)
