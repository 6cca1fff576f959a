import pandas as pd
import pytest

from tests import brute
from riskloom.operators import sentences as sn
from riskloom.plans import disclosures as d


def _expected(path):
    resp = pd.read_parquet(f"{path}/section_responses.parquet").to_dict("records")
    out = {}
    for (ticker, year), r in brute.current_texts(resp).items():
        for i, s in enumerate(brute.split(r["body"])):
            row = brute.sentence_row(s)
            row.update(ticker=ticker, year=year, cik=r["cik"], paragraph_idx=0, sentence_idx=i)
            out[f"{ticker}_{year}_0_{i}"] = row
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_risk_sentences_match_plain_python(spark, request, which):
    path = request.getfixturevalue(which)
    expected = _expected(path)
    got = {r["sentence_uid"]: r.asDict() for r in d.risk_sentences(spark, path).collect()}
    assert len(got) > 100
    assert set(got) == set(expected)
    for uid, e in expected.items():
        g = got[uid]
        for k, v in e.items():
            assert g[k] == v, (uid, k, g[k], v)


def test_hand_worked_cleaning(spark):
    # made-up section text with page breaks and control characters
    text = " A\n\nB TABLE OF\nCONTENTS C\x07 "
    df = spark.createDataFrame([(text,)], "t string")
    from riskloom.functions import text as tx
    from pyspark.sql import functions as F
    assert df.select(tx.clean_section_text(F.col("t"))).first()[0] == "A B  C"


def test_hand_worked_split_and_flags(spark):
    body = "Demand in the U.S. may fall sharply. Too short. Our debt could grow! " \
           "The mayor took brisk risks. Risk-free DEBT, debt and delay_x."
    df = spark.createDataFrame([("abc ", 2020, "1", body)], "ticker string, year int, cik string, body string")
    rows = sn.split_sentences(df).orderBy("sentence_idx").collect()
    assert [r.sentence for r in rows] == [
        "Demand in the U.S.", "may fall sharply.", "Our debt could grow!",
        "The mayor took brisk risks.", "Risk-free DEBT, debt and delay_x.",
    ]
    assert rows[0].ticker == "ABC" and rows[0].sentence_uid == "ABC_2020_0_0"
    assert rows[3].contains_risk and rows[3].contains_uncertainty and rows[3].risk_keywords == []
    assert rows[4].contains_risk and not rows[4].contains_uncertainty
    assert rows[4].risk_keywords == ["debt", "risk"]


def test_paragraph_threshold(spark):
    fifty = "x" * 45 + " abc."
    df = spark.createDataFrame([("A", 2020, None, fifty), ("B", 2020, None, fifty + "d")],
                               "ticker string, year int, cik string, body string")
    got = {r.ticker for r in sn.split_sentences(df).collect()}
    assert got == {"B"}


def test_keep_paragraphs(spark):
    block = "Our results may decline because of many external factors."
    df = spark.createDataFrame([("A", 2020, None, block + "\n\n" + block)],
                               "ticker string, year int, cik string, body string")
    assert {r.paragraph_idx for r in sn.split_sentences(df).collect()} == {0}
    assert {r.paragraph_idx for r in sn.split_sentences(df, keep_paragraphs=True).collect()} == {0, 1}
