"""Search of disclosed sentences against a plain BM25 scorer."""

import math
import re

from riskloom.operators import search
from riskloom.plans import disclosures
from tests.compare import duck, rows_equal

# Statements made up for the test.
TEXTS = [
    ("A", 2020, "Supply of steel may stop."), ("B", 2021, "Supply of steel may stop."), ("B", 2019, "Steel, steel and more STEEL!"),
    ("C", 2022, "Our supply chain is long and our supply is short."), ("C", 2022, ""), ("C", 2022, None), ("D", 2022, "Nothing to say."),
    ("D", 2023, "Étain supply"), ("D", 2023, "Supply étain"),
]


def plain(texts, question, k):
    docs = {t: re.findall("[a-z0-9]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) for _, _, t in texts if t is not None}
    mean = sum(map(len, docs.values())) / len(docs)
    scores = {}
    for word in sorted(set(re.findall("[a-z0-9]+", question.lower()))):
        n = sum(word in w for w in docs.values())
        for text, found in docs.items():
            if f := found.count(word):
                part = math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(found) / mean))
                scores[text] = scores.get(text, 0) + part
    return sorted(scores.items(), key=lambda x: (-round(x[1], 12), x[0]))[:k]


def test_search_equals_a_plain_scorer(spark):
    table = spark.createDataFrame(TEXTS, "ticker string, year int, sentence string")
    questions = ["supply steel", "STEEL supply steel", "chain", "unheard of words", "chain", "?", None]
    got = search.search(table, questions, k=3).orderBy("question", "rank").collect()
    for q in set(questions[:6]):
        rows = [r for r in got if r.question == q]
        want = plain(TEXTS, q, 3)
        assert [r.sentence for r in rows] == [t for t, _ in want] and [r["rank"] for r in rows] == list(range(1, len(want) + 1))
        assert all(math.isclose(r.score, s) for r, (_, s) in zip(rows, want))
    best = next(r for r in got if r.sentence == TEXTS[0][2])
    assert (best.tickers, best.first_year, best.last_year) == (2, 2020, 2021)
    assert search.search(table.limit(0), ["steel"]).count() == 0 and search.search(table, []).count() == 0


def test_default_questions_equal_the_reference_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        got = disclosures.disclosure_search(spark, folder)
        columns, want = duck(folder, disclosures.DISCLOSURE_SEARCH_SQL)
        assert got.columns == columns and len(want) == 30
        rows_equal(got.collect(), want)
