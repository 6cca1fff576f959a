"""Overlap weights, slippage and topic survival against plain versions and by hand."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from riskloom.operators import modeling, portfolio

START = dt.date(2020, 1, 1)
DAY = dt.timedelta(days=1)


def test_overlap_weights_equal_a_nested_loop(spark):
    rng = random.Random(3)
    windows = {(f"T{i}", 2020): (START + DAY * rng.randrange(300), rng.randrange(1, 40)) for i in range(40)}
    windows[("LONE", 2020)] = (START + DAY * 900, 30)
    rows = [(t, y, s, s + DAY * n) for (t, y), (s, n) in windows.items()] + [("NONE", 2020, START, None), ("TEST", 2020, START, START + DAY * 400)]
    folds = [(f, t, y, "train") for f in (0, 1) for t, y, *_ in rows[:-1] if f == 0 or t in ("T1", "T2")] + [(0, "TEST", 2020, "test")]
    got = modeling.target_overlap_weights(
        spark.createDataFrame(folds, "fold int, ticker string, year smallint, role string"),
        spark.createDataFrame(rows, "ticker string, year smallint, target_start_date date, window_end_date date"),
    ).collect()
    days = {t: {s + DAY * k for k in range(1, (e - s).days + 1)} for t, _, s, e in rows if e is not None}
    assert len(got) == sum(r == "train" for *_, r in folds)
    for fold in (0, 1):
        train = {t: days[t] for f, t, _, role in folds if f == fold and role == "train" and t in days}
        unique = {t: sum(1 / sum(d in o for o in train.values()) for d in w) / len(w) for t, w in train.items()}
        mean = sum(unique.values()) / len(unique)
        for r in (r for r in got if r.fold == fold):
            if r.ticker == "NONE":
                assert (r.overlapping_rows, r.uniqueness, r.weight) == (None, None, None)
                continue
            assert r.overlapping_rows == sum(bool(w & train[r.ticker]) for t, w in train.items() if t != r.ticker)
            assert (r.uniqueness, r.weight) == pytest.approx((unique[r.ticker], unique[r.ticker] / mean))
            assert (r.uniqueness == 1) == (r.overlapping_rows == 0)


def test_slippage_grows_with_the_trade_and_its_share_of_the_volume(spark):
    january, february, march = dt.date(2021, 1, 29), dt.date(2021, 2, 26), dt.date(2021, 3, 31)
    held = [(january, "A", 1.0), (january, "B", -1.0), (february, "A", 1.0), (february, "C", -1.0), (march, "B", 1.0)]
    weights = spark.createDataFrame([("monthly", d, t, 1, w) for d, t, w in held], "frequency string, rebalance_date date, ticker string, bucket int, weight double")
    days = [january + DAY * k for k in range(1, 62)]
    assert days[-1] == march
    daily = spark.createDataFrame(
        [("monthly", d, 0.001, {january + DAY: 2.0, february + DAY: 2.0}.get(d, 0.0)) for d in days], "frequency string, Date date, gross_return double, turnover double"
    )
    bars = [("A", january - DAY * k, 10.0, 100) for k in range(1, 22)] + [("A", january - DAY * 40, 10.0, 10**6), ("A", january, None, 5), ("B", february, 2.0, 50), ("B", january - DAY * 3, 2.0, 500), ("C", february, 3.0, 0)]
    clean = spark.createDataFrame(bars, "ticker string, Date date, Close double, Volume long")
    got = {r.capital: r for r in portfolio.implementation_shortfall(weights, daily, clean, [100.0, 1000.0], cost_bps=10).collect()}
    # A and B are traded in January, B and C in February; C has no volume.  The last rebalance isn't traded.
    slipped = lambda capital: sum(capital * 0.1 * capital / v for v in (1000.0, 1000.0, (100.0 + 1000.0) / 2))
    for capital, r in got.items():
        assert (r.trades, r.unpriced_trades) == (4, 1)
        assert r.ann_gross == pytest.approx(0.252) and r.ann_cost == pytest.approx(4 * 0.001 * 252 / 61)
        assert r.ann_slippage == pytest.approx(slipped(capital) / capital * 252 / 61)
        assert r.ann_net == pytest.approx(r.ann_gross - r.ann_cost - r.ann_slippage)
    (free,) = portfolio.implementation_shortfall(weights, daily, clean, [100.0], cost_bps=10, impact=0.0).collect()
    net = daily.withColumn("net_return", F.col("gross_return") - F.col("turnover") * 0.001)
    assert free.ann_net == pytest.approx(portfolio.signal_decay(net).first().ann_return)
