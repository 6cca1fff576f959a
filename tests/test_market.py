"""Rolling beta on small built series against brute-force least squares."""

import datetime as dt
import random

import numpy as np
import pytest

from riskloom.operators import market as mk
from riskloom.plans import market as market_jobs


def _series(spark, bench_prices, stock_prices):
    d0 = dt.date(2020, 1, 1)
    days = [d0 + dt.timedelta(days=i) for i in range(len(bench_prices))]
    bench = spark.createDataFrame([(d, p) for d, p in zip(days, bench_prices)], "Date date, Adj_Close double")
    clean = spark.createDataFrame([("AAAA", d, p) for d, p in zip(days, stock_prices)],
                                  "ticker string, Date date, Adj_Close double")
    return days, bench, clean


def test_beta_matches_least_squares(spark):
    rnd = random.Random(3)
    b, s = [100.0], [50.0]
    for _ in range(40):
        m = rnd.gauss(0, 0.01)
        b.append(b[-1] * (1 + m))
        s.append(s[-1] * (1 + 1.5 * m + rnd.gauss(0, 0.005)))
    days, bench, clean = _series(spark, b, s)
    got = {r["Date"]: r["beta_5d"] for r in mk.rolling_beta(clean, bench, window=5).collect()}
    mr = np.diff(b) / np.array(b[:-1])
    sr = np.diff(s) / np.array(s[:-1])
    for i in range(len(days)):
        if i < 5:
            assert got[days[i]] is None  # the first row has no return, so 5 pairs end on day 5
            continue
        x, y = mr[i - 5:i], sr[i - 5:i]
        want = np.polyfit(x, y, 1)[0]
        assert got[days[i]] == pytest.approx(want, rel=1e-9)


def test_constant_benchmark_return_gives_null(spark):
    b = [100.0 * 1.01 ** i for i in range(20)]
    s = [50.0 + i * 0.3 for i in range(20)]
    _, bench, clean = _series(spark, b, s)
    assert all(r["beta_5d"] is None for r in mk.rolling_beta(clean, bench, window=5).collect())


def test_price_defects_by_hand(spark):
    day = lambda n: dt.date(2020, 1, n)
    calendar = spark.createDataFrame([(day(n),) for n in (2, 3, 6, 7, 8)], "date date")
    nan = float("nan")
    # AAA: a repeated row, a revised day, a Saturday and two missing days; BBB: one bar
    rows = [("AAA", day(2), 1.0, 5), ("AAA", day(2), 1.0, 5), ("AAA", day(4), nan, 5), ("AAA", day(7), 1.0, 0), ("AAA", day(7), 2.0, 5), (" bbb", day(8), None, 5)]
    raw = spark.createDataFrame(rows, "ticker string, date date, close double, volume long")
    got = {r["ticker"]: tuple(r)[1:] for r in mk.price_quality_report(raw, calendar).collect()}
    # rows, repeated_rows, revised_keys, nan_close, zero_volume, off_calendar, missing_days
    assert got == {"AAA": (5, 1, 1, 1, 1, 1, 2), "BBB": (1, 0, 0, 1, 0, 0, 0)}


def test_missing_numbers_are_null_and_never_nan(spark, odd):
    for job in (market_jobs.clean_prices, market_jobs.benchmark_series, market_jobs.risk_free_rate):
        table = job(spark, odd)
        numbers = [name for name, kind in table.dtypes if kind == "double"]
        assert numbers and table.where(" or ".join(f"isnan(`{name}`)" for name in numbers)).count() == 0
