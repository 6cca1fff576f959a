"""Changes between filings, model rows, folds and their comparison, by hand."""

import datetime as dt

import pytest

from riskloom.operators import features, market, modeling


def test_folds_drop_training_rows_that_reach_into_the_test_year(spark):
    ends = {("AAA", y): dt.date(y, 6, 1) for y in range(2010, 2017)}
    ends |= {("BBB", 2014): dt.date(2015, 1, 1), ("CCC", 2014): dt.date(2014, 12, 31), ("DDD", 2014): None, ("EEE", 2018): dt.date(2018, 6, 1)}
    rows = spark.createDataFrame([(*k, end) for k, end in ends.items()], "ticker string, year smallint, window_end_date date")
    got = modeling.walk_forward_folds(rows, train=5, test=1).collect()
    want = []
    for fold, first in enumerate((2010, 2011)):
        begin = dt.date(first + 5, 1, 1)
        for (ticker, year), end in ends.items():
            if first <= year < first + 5 and (end is None or end < begin):
                want.append((fold, ticker, year, "train"))
            elif year == first + 5:
                want.append((fold, ticker, year, "test"))
    assert sorted(map(tuple, got)) == sorted(want)
    # Its target ends on the first day of 2015, so it only trains the fold that tests 2016.
    assert [r.fold for r in got if r.ticker == "BBB"] == [1]
    assert modeling.walk_forward_folds(rows.limit(0)).count() == 0


def test_gain_over_the_baseline(spark):
    rows = [(0, 1.0, 1.0, 2.0), (0, 3.0, 2.0, 2.0), (1, 2.0, 2.0, 4.0), (1, 6.0, 6.0, 4.0), (1, None, 9.0, 9.0), (2, 5.0, 4.0, 4.0)]
    got = {r.fold: tuple(r)[1:] for r in modeling.compare_to_baseline(spark.createDataFrame(rows, "fold int, actual double, prediction double, baseline_prediction double")).collect()}
    assert got[0] == pytest.approx((2, 0.5, 0.0, 0.5))
    assert got[1] == pytest.approx((2, 1.0, 0.0, 1.0))
    # One value has no spread to explain.
    assert got[2] == (1, None, None, None)
    spread = sum((x - 3.4) ** 2 for x in (1, 3, 2, 6, 5))
    assert got[None] == pytest.approx((5, 1 - 2 / spread, 1 - 11 / spread, 9 / spread))


def test_model_rows_take_prices_of_their_own_days(spark):
    anchor, start = dt.date(2020, 3, 2), dt.date(2020, 3, 3)
    text = ", ".join(f"{c} double" for c in modeling.TEXT_COLUMNS)
    raw = spark.createDataFrame([("AAA", 2020, *[None] * len(modeling.TEXT_COLUMNS)), ("BBB", 2020, *[1.0] * len(modeling.TEXT_COLUMNS))], f"ticker string, year smallint, {text}")
    aligned = spark.createDataFrame([("AAA", 2020, anchor, start)], "ticker string, year int, anchor_date date, target_start_date date")
    companies = spark.createDataFrame([("aaa", "Energy")], "ticker string, sector string")
    daily = lambda names: spark.createDataFrame([("AAA", day, *[value] * len(names)) for day, value in ((anchor, 1.0), (start, 2.0))], "ticker string, Date date, " + ", ".join(f"{n} double" for n in names))
    ahead = daily(["forward_volatility_30d", "forward_return_30d"]).selectExpr("*", "date_add(Date, 42) as window_end_date")
    got = modeling.model_dataset(raw, aligned, companies, daily(["vol_30d", "vol_60d", "vol_90d"]), daily(["beta_252d"]), daily(["mom_21d", "mom_252d"]), ahead, keep_window_end=True)
    a, b = got.orderBy("ticker").collect()
    assert (a.sector, a.anchor_date, a.window_end_date) == ("Energy", anchor, start + dt.timedelta(days=42))
    assert {a[c] for c in modeling.MARKET_COLUMNS} == {1.0} and a.forward_return_30d == a.forward_volatility_30d == 2.0
    assert {a[c] for c in modeling.TEXT_COLUMNS} == {None} and {b[c] for c in modeling.TEXT_COLUMNS} == {1.0}
    assert (b.sector, b.anchor_date, b.vol_30d, b.forward_return_30d) == (None, None, None, None)


def test_window_features_are_shuffled_by_ticker_alone(spark):
    first = dt.date(2020, 1, 1)
    days = [first + dt.timedelta(days=k) for k in range(40)]
    clean = spark.createDataFrame([(t, d, 1.0 + (d.day % 3)) for t in ("AAA", "BBB", "CCC", None) for d in days], "ticker string, Date date, Adj_Close double")
    asked = [("AAA", days[35]), ("AAA", days[35]), ("AAA", days[38]), ("AAA", None), ("BBB", dt.date(2019, 1, 1)), (None, days[35]), ("NONE", days[35])]
    filings = spark.createDataFrame(asked, "ticker string, anchor_date date")
    got = modeling.on_filing_days(market.trailing_volatility(clean), filings, "anchor_date")
    # One shuffle of the prices for their windows and one of the filings.
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted((r.ticker, r.Date) for r in got.collect()) == [("AAA", days[35]), ("AAA", days[38])]


PREVIOUS = "ticker string, year smallint, previous_year smallint"


def test_tone_shift_between_filings(spark):
    tone = spark.createDataFrame([("AAA", 2018, 0.2, 0.1), ("AAA", 2020, 0.5, 0.4), ("BBB", 2019, None, None), ("BBB", 2020, None, None)],
                                 "ticker string, year smallint, sentiment_score_mean double, sentiment_score_std double")
    before = spark.createDataFrame([("AAA", 2018, None), ("AAA", 2020, 2018), ("BBB", 2019, None), ("BBB", 2020, 2019)], PREVIOUS)
    shares = spark.createDataFrame([("AAA", 2018, [1.0, 0.0, 0.0]), ("AAA", 2020, [0.5, 0.25, 0.25])], "ticker string, year smallint, hist array<double>")
    got = {(r.ticker, r.year): tuple(r)[3:] for r in features.sentiment_shift(tone, before, shares).collect()}
    assert got[("AAA", 2020)] == pytest.approx((0.3, 0.3, 0.5))
    assert got[("BBB", 2020)] == (None, None, 0.0)
    assert got[("AAA", 2018)] == got[("BBB", 2019)] == (None, None, None)
