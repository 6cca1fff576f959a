"""Alignment, portfolios and their returns on small built tables, by hand."""

import datetime as dt
import math

import pytest

from riskloom.operators import modeling, portfolio

DAYS = [d for i in range(90) if (d := dt.date(2021, 1, 1) + dt.timedelta(days=i)).weekday() < 5]


@pytest.fixture()
def bench(spark):
    return spark.createDataFrame([(d, 100.0) for d in DAYS], "Date date, Adj_Close double")


def test_filings_are_anchored_without_looking_ahead(spark, bench):
    filed = {2018: dt.date(2020, 12, 31), 2019: dt.date(2021, 1, 5), 2020: dt.date(2021, 1, 9), 2021: dt.date(2021, 4, 30), 2022: None}
    catalog = spark.createDataFrame([("AAA", y, d) for y, d in filed.items()], "ticker string, year int, filing_date date")
    got = {r["year"]: (r["anchor_date"], r["target_start_date"]) for r in modeling.align_filings(catalog, bench).collect()}
    assert got == {
        2018: (None, None),  # before the first trading day
        2019: (dt.date(2021, 1, 5), dt.date(2021, 1, 6)),
        2020: (dt.date(2021, 1, 8), dt.date(2021, 1, 11)),  # a Saturday
        2021: (DAYS[-1], None),  # after the last trading day
    }


def test_long_short_returns_after_costs(spark, bench):
    # made-up signals: five companies known in January; in March the first falls behind all others
    start, later = dt.date(2021, 1, 11), dt.date(2021, 2, 10)
    signals = [(f"T{i}", 2020, 5.0 - i, start) for i in range(5)] + [("T0", 2021, 0.5, later), ("T9", 2020, None, start)]
    features = spark.createDataFrame([s[:3] for s in signals], "ticker string, year smallint, novelty_score_mean double")
    aligned = spark.createDataFrame([(t, y, d) for t, y, _, d in signals], "ticker string, year int, target_start_date date")
    weights = portfolio.quintile_portfolios(features, aligned, bench)
    january, february, march = dt.date(2021, 1, 29), dt.date(2021, 2, 26), DAYS[-1]
    assert sorted((r["rebalance_date"], r["ticker"], r["bucket"], r["weight"]) for r in weights.collect()) == [
        (january, "T0", 1, 1.0), (january, "T4", 5, -1.0),
        (february, "T0", 5, -1.0), (february, "T1", 1, 1.0),
        (march, "T0", 5, -1.0), (march, "T1", 1, 1.0),
    ]

    gain = {"T0": 0.01, "T1": 0.002, "T4": 0.004}
    returns = spark.createDataFrame([(t, d, g) for t, g in gain.items() for d in DAYS], "ticker string, Date date, daily_return double")
    daily = portfolio.portfolio_returns(weights, returns, bench, cost_bps=10.0)
    expected = {}
    for d in DAYS:
        if january < d <= february:
            expected[d] = (0.006, 2.0 if d == dt.date(2021, 2, 1) else 0.0)
        elif d > february:
            # T0 turns from long to short, T1 is bought and T4 bought back.
            expected[d] = (-0.008, 4.0 if d == dt.date(2021, 3, 1) else 0.0)
    got = {r["Date"]: r for r in daily.collect()}
    assert got.keys() == expected.keys()
    for d, (gross, turnover) in expected.items():
        assert (got[d]["gross_return"], got[d]["turnover"]) == pytest.approx((gross, turnover))
        assert got[d]["net_return"] == pytest.approx(gross - turnover * 0.001)

    net = [g - t * 0.001 for g, t in expected.values()]
    mean = sum(net) / len(net)
    deviation = math.sqrt(sum((x - mean) ** 2 for x in net) / (len(net) - 1))
    (decay,) = portfolio.signal_decay(daily).collect()
    assert decay["days"] == len(net)
    assert decay["ann_return"] == pytest.approx(252 * mean)
    assert decay["sharpe"] == pytest.approx(math.sqrt(252) * mean / deviation)
