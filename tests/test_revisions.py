"""Redlines between filings on small built rows."""

import pytest

from riskloom.operators.redline import filing_redline

SENTENCES = "ticker string, year smallint, sentence string"


def redline(spark, rows, **options):
    found = filing_redline(spark.createDataFrame(rows, SENTENCES), **options).collect()
    return sorted((r["ticker"], r["year"], r["sentence"], r["change"], r["previous_sentence"], r["similarity"]) for r in found)


def test_added_reworded_and_removed(spark):
    # made-up sentences; the company skips 2020, and the other one has a single filing
    rows = [
        ("AAA", 2019, "a b c d"), ("AAA", 2019, "b a c d"), ("AAA", 2019, "kept as it is"), ("AAA", 2019, "gone for good"),
        ("AAA", 2021, "a b c"), ("AAA", 2021, "kept as it is"), ("AAA", 2021, "kept as it is"), ("AAA", 2021, "a b x y"), ("AAA", 2021, "   "),
        ("BBB", 2021, "a b c d"),
    ]
    assert redline(spark, rows) == [
        ("AAA", 2021, "   ", "added", None, None),
        ("AAA", 2021, "a b c", "reworded", "a b c d", 0.75),
        ("AAA", 2021, "a b x y", "added", None, None),
        ("AAA", 2021, "b a c d", "removed", None, None),
        ("AAA", 2021, "gone for good", "removed", None, None),
    ]


def test_same_filing_and_empty_table_give_no_rows(spark):
    assert redline(spark, [("AAA", y, s) for y in (2019, 2020) for s in ("one", "two", "two")]) == []
    assert redline(spark, []) == []


@pytest.mark.parametrize("least", [0.3, 0.5, 0.9])
def test_no_similar_text_is_missed(spark, least):
    old = {f"{a} {b} {c} {d}" for a in "pq" for b in "rs" for c in "tuu" for d in ("long", "longer", "v")}
    new = {f"{a} {b} {c} {d} end" for a in "pw" for b in "rx" for c in "ty" for d in ("long", "v")}
    got = redline(spark, [("AAA", 2019, s) for s in old] + [("AAA", 2020, s) for s in new], min_similarity=least)
    words = lambda s: set(s.split())
    for _, _, sentence, change, previous, similarity in got:
        if change == "removed":
            continue
        scores = sorted((-len(words(sentence) & words(o)) / len(words(sentence) | words(o)), o) for o in old)
        expected = scores[0] if -scores[0][0] >= least else None
        assert (change, previous, similarity) == (("reworded", expected[1], -expected[0]) if expected else ("added", None, None))
    assert {g[2] for g in got if g[3] != "removed"} == new
    assert {g[2] for g in got if g[3] == "removed"} == old - {g[4] for g in got}


def test_similarity_of_zero_is_refused(spark):
    with pytest.raises(ValueError):
        redline(spark, [], min_similarity=0)
