"""Jobs that follow how a company's risk section changes from filing to filing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import redline
from riskloom.plans import disclosures, embeddings


def filing_redline(spark: SparkSession, data_dir: str, min_similarity: float = 0.75) -> DataFrame:
    """Sentences added, reworded or removed since the company's previous filing."""
    return redline.filing_redline(disclosures.risk_sentences(spark, data_dir), min_similarity)


# Reference SQL (DuckDB) for filing_redline: every changed text against every other.
FILING_REDLINE_SQL = (
    "WITH rs AS MATERIALIZED (" + disclosures.RISK_SENTENCES_SQL + "), pf AS (" + embeddings.PREVIOUS_FILING_SQL + "), "
    """t AS (SELECT DISTINCT ticker, year, sentence FROM rs),
cur AS (SELECT t.* FROM t JOIN pf USING (ticker, year) WHERE previous_year IS NOT NULL),
prv AS (SELECT t.ticker, pf.year, t.sentence FROM t JOIN pf ON pf.ticker = t.ticker AND pf.previous_year = t.year),
w AS (SELECT *, list_distinct(list_filter(string_split(sentence, ' '), lambda x: x <> '')) AS words FROM
  (SELECT *, true AS new FROM (SELECT * FROM cur EXCEPT SELECT * FROM prv)
   UNION ALL SELECT *, false FROM (SELECT * FROM prv EXCEPT SELECT * FROM cur))),
p AS (
  SELECT a.ticker, a.year, a.sentence, b.sentence AS previous_sentence,
         len(list_intersect(a.words, b.words)) / len(list_distinct(list_concat(a.words, b.words))) AS similarity
  FROM w a JOIN w b ON a.ticker = b.ticker AND a.year = b.year AND a.new AND NOT b.new),
best AS (
  SELECT * FROM p WHERE similarity >= 0.75
  QUALIFY row_number() OVER (PARTITION BY ticker, year, sentence ORDER BY similarity DESC, previous_sentence) = 1)
SELECT w.ticker, w.year, w.sentence, CASE WHEN best.sentence IS NULL THEN 'added' ELSE 'reworded' END AS change,
       best.previous_sentence, best.similarity
FROM w LEFT JOIN best USING (ticker, year, sentence) WHERE w.new
UNION ALL
SELECT ticker, year, sentence, 'removed', NULL, NULL FROM w
WHERE NOT new AND (ticker, year, sentence) NOT IN (SELECT (ticker, year, previous_sentence) FROM best)"""
)
