"""Drift of model features and filing residuals on small built rows."""

import datetime as dt
import math
import random
import statistics

import pytest

from riskloom.operators import modeling


def test_drift_equals_a_search_over_all_values(spark):
    rng = random.Random(4)
    pick = lambda: rng.choice([None, float("nan"), -1.0, 0.0, 0.5, 2.0, rng.random()])
    data = [(f"T{i}", 2010 + i % 4, pick(), None if i % 4 == 3 else 1.0) for i in range(60)]
    folds = [(f, t, y, "test" if y == 2012 + f else "train") for f in (0, 1) for t, y, _, _ in data if y <= 2012 + f]
    got = modeling.feature_drift(
        spark.createDataFrame(data, "ticker string, year smallint, a double, b double"),
        spark.createDataFrame(folds, "fold int, ticker string, year smallint, role string"), ("a", "b"),
    ).collect()
    assert len(got) == 4
    for r in got:
        rows = {t: (a if r["feature"] == "a" else b) for t, _, a, b in data}
        side = {role: [rows[t] for f, t, _, x in folds if f == r["fold"] and x == role] for role in ("train", "test")}
        known = {k: [v for v in vs if v is not None and v == v] for k, vs in side.items()}
        share = lambda k, x: sum(v <= x for v in known[k]) / len(known[k])
        for k in side:
            assert r[f"{k}_rows"] == len(side[k])
            assert r[f"{k}_null_share"] == pytest.approx(1 - len(known[k]) / len(side[k]))
        if all(known.values()):
            assert r["distance"] == pytest.approx(max(abs(share("train", x) - share("test", x)) for vs in known.values() for x in vs))
        else:
            assert r["distance"] is None


def test_filing_residuals_remove_what_the_factors_explain(spark):
    # made-up returns: 0.5 x market + 0.2 x size + a drift of 0.001 a day
    rng, window = random.Random(7), 20
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(60)]
    factor = {d: [rng.uniform(-0.02, 0.02) for _ in range(5)] + [0.0001] for d in days}
    price, prices = 100.0, []
    for d in days:
        mkt, smb, *_, rf = factor[d]
        price *= 1 + rf + 0.5 * mkt + 0.2 * smb + 0.001
        prices.append(("AAA", d, price))
    # One filing with enough history, one with too little, one without a full target window, one without an anchor.
    at = {2020: 25, 2019: 10, 2021: 40}
    filings = [("AAA", y, days[i], days[i + 1]) for y, i in at.items()] + [("AAA", 2018, None, None), ("BBB", 2020, days[25], days[26])]
    got = modeling.filing_residual_alpha(
        spark.createDataFrame(filings, "ticker string, year int, anchor_date date, target_start_date date"),
        spark.createDataFrame(prices, "ticker string, Date date, Adj_Close double"),
        spark.createDataFrame([(d, *f) for d, f in factor.items()], "Date date, Mkt_RF double, SMB double, HML double, RMW double, CMA double, RF double"),
        window,
    ).collect()
    rows = {(r["ticker"], r["year"], r["model"]): r for r in got}
    assert len(got) == len(rows) == 12

    ahead = days[27:57]
    grown = [math.prod(1 + factor[d][k] for d in ahead) - 1 for k in range(6)]
    total = prices[56][2] / prices[26][2] - 1
    for model in ("FamaFrench3", "FamaFrench5"):
        r = rows["AAA", 2020, model]
        assert r["market_loading"] == pytest.approx(0.5)
        assert r["residual_alpha_30d"] == pytest.approx(total - grown[5] - 0.5 * grown[0] - 0.2 * grown[1])
    x = [factor[d][0] for d in days[6:26]]
    y = [0.5 * factor[d][0] + 0.2 * factor[d][1] for d in days[6:26]]
    slope = statistics.linear_regression(x, y).slope
    assert rows["AAA", 2020, "CAPM"]["market_loading"] == pytest.approx(slope)
    assert rows["AAA", 2020, "CAPM"]["residual_alpha_30d"] == pytest.approx(total - grown[5] - slope * grown[0])
    assert rows["AAA", 2019, "CAPM"]["market_loading"] is None
    assert rows["AAA", 2021, "CAPM"]["market_loading"] is not None
    for key in (("AAA", 2019), ("AAA", 2021), ("BBB", 2020)):
        assert rows[(*key, "CAPM")]["residual_alpha_30d"] is None


def test_importance_fits_no_baseline(spark):
    from riskloom.operators import modeling

    # made-up rows of one fold; the target follows the first feature
    rows = [(0, f"T{i}", 2020 + i % 2, "test" if i % 2 else "train", float(i % 7), float(i % 3), float(i % 7)) for i in range(40)]
    d = spark.createDataFrame(rows, "fold int, ticker string, year smallint, role string, vol_30d double, vol_60d double, y double")
    folds = d.select("fold", "ticker", "year", "role")
    data = d.drop("fold", "role").cache()
    (fit,) = modeling.fit_fold_models(data, folds, ["vol_30d", "vol_60d"], "y", max_iter=2, with_baseline=False)
    assert fit[0] == 0 and fit[3] is None
    found = {r["feature"]: r["importance"] for r in modeling.feature_importance(data, folds, ["vol_30d", "vol_60d"], "y").collect()}
    assert found["vol_30d"] > found["vol_60d"]
