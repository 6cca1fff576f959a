"""Market tables: merged daily bars, benchmark, rates, factors and price features.

Vendor deliveries are merged with a grouped ``max_by`` per (ticker, date),
which partially aggregates before the shuffle, so a ticker re-delivered many
times is reduced inside each map task.  After the merge every ticker holds at
most one row per day, so the per-ticker windows below are bounded by the
length of the calendar, not by the size of the landed data.

Calendar-sized tables (the benchmark's trading days and lookups derived from
them) grow with the date range only; they are broadcast behind a row-count
check.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import text as tx
from riskloom.functions.numeric import nan_to_null
from riskloom.session import broadcast_if_small

BENCHMARK_SYMBOL = "^BRX500"
TRADING_DAYS = 252
CALENDAR_ROWS_MAX = 200_000

PRICE_COLUMNS = (
    ("open", "Open"), ("high", "High"), ("low", "Low"), ("close", "Close"),
    ("adj_close", "Adj_Close"), ("volume", "Volume"), ("dividends", "Dividends"),
    ("stock_splits", "Stock_Splits"),
)


def _date_range(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(col) < F.lit(end).cast("date"))
    return df


def _vendor_columns(df: DataFrame, pairs) -> list:
    """Vendor columns matched by name in any case and renamed; NaN → NULL."""
    lower = {c.lower(): c for c in df.columns}
    out = []
    for src, dst in pairs:
        c = F.col(lower[src]) if src in lower else F.lit(None)
        if dst == "Volume":
            out.append(c.cast("long").alias(dst))
        else:
            out.append(nan_to_null(c.cast("double")).alias(dst))
    return out


def merge_price_deliveries(raw: DataFrame, tickers=None, start=None, end=None) -> DataFrame:
    """Current bar per (ticker, date) from landed deliveries, with fetched_at.

    The latest fetched_at wins; among equal fetched_at the greatest adj_close,
    NULL and NaN lowest.  Exact repeats count once.
    """
    p = raw.withColumn("ticker", tx.norm_ticker(F.col("ticker")))
    p = _date_range(p, "date", start, end)
    if tickers is not None:
        p = p.where(F.col("ticker").isin([t.strip().upper() for t in tickers]))
    cols = _vendor_columns(p, PRICE_COLUMNS)
    p = p.select("ticker", F.col("date").alias("Date"), "fetched_at", *cols)
    return latest_bars(p)


def latest_bars(p: DataFrame) -> DataFrame:
    """Reduce renamed bars (ticker, Date, fetched_at, price columns) to the
    current one per (ticker, Date).  The order is total over all columns, so
    the reduction is associative: merging stored bars with new deliveries
    gives the same result as merging all deliveries at once."""
    adj = F.col("Adj_Close")
    order = F.struct(
        F.col("fetched_at"), adj.isNotNull().cast("int"), F.coalesce(adj, F.lit(0.0)),
        F.struct(*[F.col(d) for _, d in PRICE_COLUMNS]),
    )
    vals = F.struct("fetched_at", *[d for _, d in PRICE_COLUMNS])
    g = p.groupBy("ticker", "Date").agg(F.max_by(vals, order).alias("w"))
    return g.select("ticker", "Date", "w.*")


def clean_prices(raw: DataFrame, tickers=None, start=None, end=None) -> DataFrame:
    """One current daily bar per (ticker, Date) with the vendor columns renamed."""
    return merge_price_deliveries(raw, tickers, start, end).drop("fetched_at")


def benchmark_series(index: DataFrame, symbol: str = BENCHMARK_SYMBOL, start=None, end=None) -> DataFrame:
    """Bars of ``symbol`` in [start, end), one per Date, symbol without '^'."""
    b = _date_range(index.where(F.col("symbol") == symbol), "date", start, end)
    cols = _vendor_columns(b, [p for p in PRICE_COLUMNS if p[0] not in ("dividends", "stock_splits")])
    b = b.select(F.replace(F.col("symbol"), F.lit("^"), F.lit("")).alias("symbol"), F.col("date").alias("Date"), *cols)
    g = b.groupBy("Date").agg(F.max(F.struct(*[c for c in b.columns if c != "Date"])).alias("w"))
    return g.select(F.col("w.symbol").alias("symbol"), "Date", *[f"w.{c}" for c in b.columns if c not in ("Date", "symbol")])


def risk_free_rate(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Risk_Free_Rate = close / 100 (still an annual yield) per Date in [start, end)."""
    if "close" not in [c.lower() for c in raw.columns]:
        return raw.sparkSession.createDataFrame([], "Date date, Risk_Free_Rate double")
    r = _date_range(raw, "date", start, end)
    close = [c for c in raw.columns if c.lower() == "close"][0]
    return r.select(F.col("date").alias("Date"), (nan_to_null(F.col(close).cast("double")) / 100.0).alias("Risk_Free_Rate"))


FACTOR_COLUMNS = (("mkt_rf", "Mkt_RF"), ("smb", "SMB"), ("hml", "HML"), ("rmw", "RMW"), ("cma", "CMA"), ("rf", "RF"))


def factor_returns(raw: DataFrame, start=None, end=None, zero_row: bool = False) -> DataFrame:
    """Daily factor returns in decimals keyed by Date; invalid periods dropped.

    With ``zero_row`` the output is instead one all-zero row dated ``start``.
    """
    spark = raw.sparkSession
    if zero_row:
        if start is None:
            raise ValueError("zero_row needs a start date")
        return spark.range(1).select(
            F.lit(start).cast("date").alias("Date"), *[F.lit(0.0).alias(d) for _, d in FACTOR_COLUMNS]
        )
    d = F.when(F.col("period").rlike(r"^\d{8}$"), F.try_to_date(F.col("period"), "yyyyMMdd"))
    f = raw.select(d.alias("Date"), *[(nan_to_null(F.col(s).cast("double")) / 100.0).alias(t) for s, t in FACTOR_COLUMNS])
    f = f.where(F.col("Date").isNotNull())
    return _date_range(f, "Date", start, end)


# ---------------------------------------------------------------- calendar

def trading_calendar(bench: DataFrame) -> DataFrame:
    """Trading days (Date, idx from 0, next_date), from the benchmark's dates.

    Bounded by the number of trading days in the range.
    """
    w = Window.orderBy("Date")
    cal = bench.select("Date").distinct()
    return cal.select(
        "Date", (F.row_number().over(w) - 1).alias("idx"), F.lead("Date").over(w).alias("next_date")
    )


def asof_trading_day(df: DataFrame, date_col: str, cal: DataFrame, out_col: str = "anchor_date") -> DataFrame:
    """Adds the greatest trading day <= ``date_col`` (NULL when none).

    A daily lookup from the first trading day to the last date needed is
    built from the calendar, so the as-of join becomes a broadcast equi-join
    on the date.
    """
    u = cal.select(F.col("Date").alias("_x"), F.lit(True).alias("_t")).unionByName(
        df.select(F.col(date_col).alias("_x"), F.lit(False).alias("_t"))
    )
    bounds = u.agg(F.min(F.when(F.col("_t"), F.col("_x"))).alias("lo"), F.max("_x").alias("hi"))
    days = bounds.select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("_day"))
    w = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    lookup = days.join(cal.select(F.col("Date").alias("_day"), F.col("Date").alias("_t")), "_day", "left").select(
        "_day", F.last("_t", ignorenulls=True).over(w).alias(out_col)
    )
    lookup = broadcast_if_small(lookup, CALENDAR_ROWS_MAX)
    return df.join(lookup, df[date_col] == lookup["_day"], "left").drop("_day")


def period_end_days(cal: DataFrame, frequency: str) -> DataFrame:
    """The last trading day of each month, quarter or year."""
    if frequency == "monthly":
        key = F.date_trunc("month", "Date")
    elif frequency == "quarterly":
        key = F.date_trunc("quarter", "Date")
    elif frequency == "annual":
        key = F.date_trunc("year", "Date")
    else:
        raise ValueError(frequency)
    return cal.groupBy(key.alias("_p")).agg(F.max("Date").alias("rebalance_date")).select("rebalance_date")


# ---------------------------------------------------------------- price features

def _w(ticker: str = "ticker"):
    return Window.partitionBy(ticker).orderBy("Date")


def daily_returns(clean: DataFrame) -> DataFrame:
    """Rows with non-NULL Adj_Close and daily_return = Adj_Close / previous - 1."""
    p = clean.where(F.col("Adj_Close").isNotNull())
    prev = F.lag("Adj_Close").over(_w())
    return p.withColumn("daily_return", F.try_divide(F.col("Adj_Close"), prev) - 1.0)


def trailing_volatility(clean: DataFrame, windows=(30, 60, 90)) -> DataFrame:
    """Annualised sample deviation of the n returns ending at each row."""
    r = daily_returns(clean)
    cols = []
    for n in windows:
        fw = _w().rowsBetween(1 - n, 0)
        vol = F.stddev_samp("daily_return").over(fw) * math.sqrt(TRADING_DAYS)
        cols.append(F.when(F.count("daily_return").over(fw) == n, vol).alias(f"vol_{n}d"))
    return r.select("ticker", "Date", "daily_return", *cols)


def price_momentum(clean: DataFrame, windows=(21, 63, 126, 252)) -> DataFrame:
    """mom_n = Adj_Close / Adj_Close n rows earlier - 1."""
    p = clean.where(F.col("Adj_Close").isNotNull())
    cols = [(F.try_divide(F.col("Adj_Close"), F.lag("Adj_Close", n).over(_w())) - 1.0).alias(f"mom_{n}d") for n in windows]
    return p.select("ticker", "Date", *cols)


def forward_targets(clean: DataFrame, horizon: int = 30) -> DataFrame:
    """Forward volatility and return over the next ``horizon`` rows, with the
    date the window ends; NULL when fewer rows follow."""
    r = daily_returns(clean)
    fw = _w().rowsBetween(1, horizon)
    end = F.lead("Date", horizon).over(_w())
    full = end.isNotNull()
    return r.select(
        "ticker", "Date",
        F.when(full, F.stddev_samp("daily_return").over(fw) * math.sqrt(TRADING_DAYS)).alias(f"forward_volatility_{horizon}d"),
        F.when(full, F.try_divide(F.lead("Adj_Close", horizon).over(_w()), F.col("Adj_Close")) - 1.0).alias(f"forward_return_{horizon}d"),
        end.alias("window_end_date"),
    )


def benchmark_returns(bench: DataFrame) -> DataFrame:
    w = Window.orderBy("Date")
    b = bench.where(F.col("Adj_Close").isNotNull()).select("Date", "Adj_Close")
    return b.select("Date", (F.try_divide(F.col("Adj_Close"), F.lag("Adj_Close").over(w)) - 1.0).alias("market_return"))


def rolling_beta(clean: DataFrame, bench: DataFrame, window: int = TRADING_DAYS) -> DataFrame:
    """Least-squares slope of stock on benchmark daily return over the last
    ``window`` paired dates; NULL with fewer pairs or zero benchmark variance.

    The window sums come from running totals minus the totals ``window`` rows
    earlier, so each row costs O(1) instead of re-aggregating its whole frame.
    A pair with a missing or NaN return does not count; a benchmark variance
    within 1e-12 of its raw second moment is treated as zero.
    """
    r = daily_returns(clean).select("ticker", "Date", "daily_return")
    m = broadcast_if_small(benchmark_returns(bench), CALENDAR_ROWS_MAX)
    j = r.join(m, "Date")
    y, x = F.col("daily_return"), F.col("market_return")
    ok = y.isNotNull() & x.isNotNull() & ~F.isnan(y) & ~F.isnan(x)
    x0, y0 = F.when(ok, x).otherwise(0.0), F.when(ok, y).otherwise(0.0)
    terms = {"n": F.when(ok, 1).otherwise(0), "sx": x0, "sy": y0, "sxx": x0 * x0, "sxy": x0 * y0}
    run = _w().rowsBetween(Window.unboundedPreceding, 0)
    j = j.select("ticker", "Date", *[F.sum(e).over(run).alias(f"_r{k}") for k, e in terms.items()])
    win = {k: F.col(f"_r{k}") - F.coalesce(F.lag(f"_r{k}", window).over(_w()), F.lit(0)) for k in terms}
    j = j.select("ticker", "Date", *[v.alias(f"_w{k}") for k, v in win.items()])
    n = F.col("_wn")
    sxx = F.col("_wsxx") - F.col("_wsx") * F.col("_wsx") / n
    sxy = F.col("_wsxy") - F.col("_wsx") * F.col("_wsy") / n
    varies = sxx > F.lit(1e-12) * F.col("_wsxx")
    return j.select("ticker", "Date", F.when((n == window) & varies, sxy / sxx).alias(f"beta_{window}d"))


def price_quality_report(raw: DataFrame, index: DataFrame) -> DataFrame:
    """Per ticker: defects absorbed by the price merge."""
    p = raw.withColumn("ticker", tx.norm_ticker(F.col("ticker")))
    base = p.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.isnan("close") | F.col("close").isNull()).alias("nan_close"),
        F.count_if(F.col("volume") == 0).alias("zero_volume"),
        F.min("date").alias("_first"), F.max("date").alias("_last"),
    )
    distinct = p.distinct()
    per_key = distinct.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("_n"))
    keyed = per_key.groupBy("ticker").agg(
        F.sum("_n").alias("_distinct_rows"), F.count_if(F.col("_n") >= 2).alias("revised_keys"),
        F.count(F.lit(1)).alias("_days"),
    )
    cal = index.select(F.col("date")).distinct()
    calb = broadcast_if_small(cal.withColumn("_on", F.lit(True)), CALENDAR_ROWS_MAX)
    days = per_key.select("ticker", "date").join(calb, "date", "left").groupBy("ticker").agg(
        F.count_if(F.col("_on").isNull()).alias("off_calendar"),
        F.count_if(F.col("_on").isNotNull()).alias("_on_days"),
    )
    # Trading days in [first, last]: those up to last, less those before first.
    # The running count has one row per date, whatever the number of tickers.
    reach = base.agg(F.date_sub(F.min("_first"), 1).alias("a"), F.max("_last").alias("b")).where("a is not null")
    dates = reach.select(F.explode(F.sequence("a", "b")).alias("date")).join(calb, "date", "left")
    upto = dates.select("date", F.count("_on").over(Window.orderBy("date")).alias("_c"))
    span = (
        base.select("ticker", "_last", F.date_sub("_first", 1).alias("_before"))
        .join(upto.toDF("_last", "_c_last"), "_last")
        .join(upto.toDF("_before", "_c_before"), "_before")
        .select("ticker", (F.col("_c_last") - F.col("_c_before")).alias("_span"))
    )
    out = base.join(keyed, "ticker").join(days, "ticker").join(span, "ticker", "left")
    return out.select(
        "ticker", "rows", (F.col("rows") - F.col("_distinct_rows")).cast("long").alias("repeated_rows"),
        F.col("revised_keys").cast("long"), F.col("nan_close").cast("long"), F.col("zero_volume").cast("long"),
        F.col("off_calendar").cast("long"),
        (F.coalesce(F.col("_span"), F.lit(0)) - F.col("_on_days")).cast("long").alias("missing_days"),
    )
