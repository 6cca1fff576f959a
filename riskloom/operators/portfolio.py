"""Quintile long-short portfolios on the text signal and their returns.

Rebalancing dates come from the benchmark calendar (a few per year); each
filing's signal holds from its target start date until the ticker's next
signal, so signals are expanded only over the rebalancing dates inside that
interval.  Daily positions are joined to daily returns by (ticker, date).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators import market as mk
from riskloom.session import broadcast_if_small

FREQUENCIES = ("monthly", "quarterly", "annual")
BUCKETS = 5


def rebalance_dates(bench: DataFrame, frequency: str) -> list:
    """Last benchmark trading day of each period.  The list is bounded by the
    calendar (at most twelve dates a year), so it is small enough to inline."""
    cal = bench.select("Date").distinct()
    return [r[0] for r in mk.period_end_days(cal, frequency).orderBy("rebalance_date").collect()]


def quintile_portfolios(features: DataFrame, aligned: DataFrame, bench: DataFrame,
                        signal: str = "novelty_score_mean", frequency: str = "monthly") -> DataFrame:
    """Equal-weight long bucket 1 and short bucket 5 at each rebalancing date,
    on each ticker's latest known non-NULL signal (known from the filing's
    target start date)."""
    dates = rebalance_dates(bench, frequency)
    sig = features.select("ticker", F.col("year").cast("int").alias("year"), F.col(signal).alias("_s")).where(
        F.col("_s").isNotNull() & ~F.isnan("_s")
    ).join(aligned.select("ticker", "year", F.col("target_start_date").alias("_known")), ["ticker", "year"]).where(
        F.col("_known").isNotNull()
    )
    # latest filing per ticker and known date, then the interval until the next one
    sig = sig.groupBy("ticker", "_known").agg(F.max_by("_s", "year").alias("_s"))
    w = Window.partitionBy("ticker").orderBy("_known")
    sig = sig.withColumn("_until", F.lead("_known").over(w))
    if not dates:
        return features.sparkSession.createDataFrame(
            [], "frequency string, rebalance_date date, ticker string, bucket int, weight double")
    arr = F.array(*[F.lit(d) for d in dates])
    active = F.filter(arr, lambda d: (d >= F.col("_known")) & (F.col("_until").isNull() | (d < F.col("_until"))))
    held = sig.select("ticker", "_s", F.explode(active).alias("rebalance_date"))
    rk = Window.partitionBy("rebalance_date").orderBy(F.col("_s").desc(), F.col("ticker"))
    b = held.withColumn("bucket", F.ntile(BUCKETS).over(rk))
    size = Window.partitionBy("rebalance_date", "bucket")
    b = b.where(F.col("bucket").isin(1, BUCKETS)).withColumn("_n", F.count(F.lit(1)).over(size))
    weight = F.when(F.col("bucket") == 1, 1.0 / F.col("_n")).otherwise(-1.0 / F.col("_n"))
    return b.select(
        F.lit(frequency).alias("frequency"), "rebalance_date", "ticker", F.col("bucket").cast("int"), weight.alias("weight")
    )


def weight_changes(weights: DataFrame) -> DataFrame:
    """Per rebalance and ticker the new weight less that of the rebalance before;
    a ticker without a position has weight 0."""
    rb = weights.select("frequency", "rebalance_date").distinct()
    rw = Window.partitionBy("frequency").orderBy("rebalance_date")
    prev = rb.withColumn("_prev", F.lag("rebalance_date").over(rw))
    new = weights.select("frequency", "rebalance_date", "ticker", F.col("weight").alias("_new"))
    old = weights.join(prev.withColumnRenamed("rebalance_date", "_r").withColumnRenamed("_prev", "rebalance_date"),
                       ["frequency", "rebalance_date"]).select(
        "frequency", F.col("_r").alias("rebalance_date"), "ticker", F.col("weight").alias("_old"))
    change = F.coalesce(F.col("_new"), F.lit(0.0)) - F.coalesce(F.col("_old"), F.lit(0.0))
    return new.join(old, ["frequency", "rebalance_date", "ticker"], "full").select(
        "frequency", "rebalance_date", "ticker", change.alias("change"))


def portfolio_returns(weights: DataFrame, returns: DataFrame, bench: DataFrame, cost_bps: float = 5.0) -> DataFrame:
    """Daily gross and net long-short returns per frequency.

    Weights set at a rebalancing date apply from the next trading day to the
    next rebalancing date inclusive; turnover is charged on the first day
    after each rebalance.
    """
    cal = bench.select("Date").distinct()
    rb = weights.select("frequency", "rebalance_date").distinct()
    # each trading day's applicable rebalance: the latest one strictly before it
    # The frequencies are a handful of names; every trading day is repeated once per frequency.
    freqs = [r[0] for r in rb.select("frequency").distinct().collect()]
    ev = cal.select(F.col("Date"), F.explode(F.array(*[F.lit(f) for f in freqs])).alias("frequency")).join(
        rb.withColumnRenamed("rebalance_date", "Date").withColumn("_is_rb", F.lit(True)), ["frequency", "Date"], "left")
    w = Window.partitionBy("frequency").orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    days = ev.select(
        "frequency", "Date",
        F.last(F.when(F.col("_is_rb"), F.col("Date")), ignorenulls=True).over(w).alias("rebalance_date"),
    ).where(F.col("rebalance_date").isNotNull())
    days = broadcast_if_small(days, 4 * mk.CALENDAR_ROWS_MAX)
    pos = weights.select("frequency", "rebalance_date", "ticker", "weight").join(days, ["frequency", "rebalance_date"])
    r = returns.select("ticker", "Date", "daily_return")
    g = pos.join(r, ["ticker", "Date"], "left").groupBy("frequency", "Date").agg(
        F.sum(F.col("weight") * F.coalesce(F.col("daily_return"), F.lit(0.0))).alias("gross_return")
    )
    # turnover per rebalance: |new - old| summed over tickers
    to = weight_changes(weights).groupBy("frequency", "rebalance_date").agg(F.sum(F.abs("change")).alias("turnover"))
    first_day = days.groupBy("frequency", "rebalance_date").agg(F.min("Date").alias("Date"))
    to = to.join(first_day, ["frequency", "rebalance_date"]).select("frequency", "Date", "turnover")
    out = days.select("frequency", "Date").join(g, ["frequency", "Date"], "left").join(to, ["frequency", "Date"], "left")
    gross = F.coalesce(F.col("gross_return"), F.lit(0.0))
    turn = F.coalesce(F.col("turnover"), F.lit(0.0))
    return out.select(
        "frequency", "Date", gross.alias("gross_return"), turn.alias("turnover"),
        (gross - turn * cost_bps / 10000.0).alias("net_return"),
    )


def signal_decay(daily: DataFrame) -> DataFrame:
    """Annualised post-cost return, volatility and Sharpe ratio per frequency."""
    g = daily.groupBy("frequency").agg(
        F.count(F.lit(1)).alias("days"), F.avg("net_return").alias("_m"), F.stddev_samp("net_return").alias("_s")
    )
    ann_r = F.col("_m") * mk.TRADING_DAYS
    ann_v = F.col("_s") * math.sqrt(mk.TRADING_DAYS)
    return g.select(
        "frequency", "days", ann_r.alias("ann_return"), ann_v.alias("ann_volatility"),
        F.when(ann_v > 0, ann_r / ann_v).alias("sharpe"),
    )


def traded_value(clean: DataFrame, dates: list, days: int = 21) -> DataFrame:
    """Per ticker and date in ``dates`` the mean of Close x Volume over the last ``days``
    bars up to it that have both.

    A bar counts until the ticker's next one, so each date meets one bar and the prices
    aren't joined.  Tickers without such a bar have no row.
    """
    bars = clean.select("ticker", "Date", (F.col("Close") * F.col("Volume")).alias("value")).where("value is not null")
    order = Window.partitionBy("ticker").orderBy("Date")
    held = bars.select("ticker", "Date", F.avg("value").over(order.rowsBetween(1 - days, 0)).alias("daily_volume"), F.lead("Date").over(order).alias("next"))
    inside = F.filter(F.array(*map(F.lit, dates)).cast("array<date>"), lambda d: (d >= F.col("Date")) & (F.col("next").isNull() | (d < F.col("next"))))
    return held.select("ticker", F.explode(inside).alias("rebalance_date"), "daily_volume")


def implementation_shortfall(weights: DataFrame, daily: DataFrame, clean: DataFrame, capitals: list[float],
                             cost_bps: float = 5.0, impact: float = 0.1) -> DataFrame:
    """What fixed costs and slippage leave of the paper return, for each invested capital.

    A trade's slippage is its value x ``impact`` x its share of the daily traded value,
    so it grows with the square of the trade.  Trades in tickers without a traded value
    have none and are counted as unpriced.  ``daily`` are the portfolio's daily returns.

    Columns: frequency, capital, trades, unpriced_trades, ann_gross, ann_cost,
    ann_slippage, ann_net.
    """
    dates = [r[0] for r in weights.select("rebalance_date").distinct().orderBy("rebalance_date").collect()]
    # A rebalance on the last day is never traded.
    last = daily.groupBy("frequency").agg(F.max("Date").alias("last"))
    trades = weight_changes(weights).where("change <> 0").join(last, "frequency").where("rebalance_date < last")
    priced = trades.join(traded_value(clean, dates), ["ticker", "rebalance_date"], "left")
    each = priced.withColumn("capital", F.explode(F.array(*(F.lit(float(c)) for c in capitals))))
    value = F.abs("change") * F.col("capital")
    slippage = F.when(F.col("daily_volume") > 0, value * impact * value / F.col("daily_volume"))
    costs = each.groupBy("frequency", "capital").agg(
        F.count("*").alias("trades"), F.count_if(slippage.isNull()).alias("unpriced_trades"), F.sum(slippage).alias("slippage"))
    paper = daily.groupBy("frequency").agg(F.count("*").alias("n"), F.avg("gross_return").alias("gross"), F.sum("turnover").alias("turnover"))
    gross = F.col("gross") * mk.TRADING_DAYS
    cost = F.col("turnover") * cost_bps / 10000 * mk.TRADING_DAYS / F.col("n")
    slipped = F.coalesce("slippage", F.lit(0.0)) / F.col("capital") * mk.TRADING_DAYS / F.col("n")
    return costs.join(paper, "frequency").select(
        "frequency", "capital", "trades", "unpriced_trades", gross.alias("ann_gross"), cost.alias("ann_cost"),
        slipped.alias("ann_slippage"), (gross - cost - slipped).alias("ann_net"))
