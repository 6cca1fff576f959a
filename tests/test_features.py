import pytest

from riskloom.operators.features import sector_peer_novelty


def test_sector_peer_novelty_by_hand(spark):
    # made-up filings: two sectors, a lone filing, a first filing and an unknown company
    raw = spark.createDataFrame(
        [("AAA", 2020, 0.2), ("BBB", 2020, 0.4), ("CCC", 2020, 0.9), ("DDD", 2020, 0.5),
         ("EEE", 2020, 0.3), ("AAA", 2019, None), ("ZZZ", 2020, 0.7), ("FFF", 2020, None)],
        "ticker string, year smallint, novelty_score_mean double",
    )
    prev = spark.createDataFrame(
        [("AAA", 2020, 2019), ("BBB", 2020, 2019), ("CCC", 2020, 2019), ("DDD", 2020, 2018),
         ("EEE", 2020, None), ("AAA", 2019, None), ("ZZZ", 2020, 2019), ("FFF", 2020, 2019)],
        "ticker string, year smallint, previous_year smallint",
    )
    companies = spark.createDataFrame(
        [(" aaa", "Tech"), ("BBB", "Tech"), ("CCC", "Tech"), ("DDD", "Energy"), ("EEE", "Energy"), ("FFF", "Tech")],
        "ticker string, sector string",
    )
    got = {r["ticker"]: r for r in sector_peer_novelty(raw, prev, companies).collect()}
    assert set(got) == {"AAA", "BBB", "CCC", "DDD", "ZZZ"}
    assert got["AAA"]["peer_filings"] == 2
    assert got["AAA"]["peer_novelty_mean"] == pytest.approx(0.65)
    assert got["AAA"]["novelty_vs_peers"] == pytest.approx(-0.45)
    assert got["CCC"]["peer_novelty_mean"] == pytest.approx(0.3)
    # EEE has no previous filing, so DDD stands alone in its sector
    assert got["DDD"]["peer_filings"] == 0 and got["DDD"]["peer_novelty_mean"] is None
    assert got["ZZZ"]["sector"] == "Unknown" and got["ZZZ"]["novelty_vs_peers"] is None
