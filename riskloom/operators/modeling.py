"""Filing-to-market alignment, modelling rows, walk-forward folds and fits.

Nothing here looks ahead: a filing is anchored on the last trading day on
or before its filing date, its market features are read at the anchor, its
targets start on the next trading day, and training rows whose target
window reaches into a test year are purged.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators import market as mk
from riskloom.session import broadcast_if_small, cut_lineage, ship_by_value

ship_by_value(sys.modules[__name__])

TEXT_COLUMNS = ("novelty_score_mean", "sentiment_score_mean", "risk_mention_pct")
MARKET_COLUMNS = ("vol_30d", "vol_60d", "vol_90d", "beta_252d", "mom_21d", "mom_252d")
HISTORY_COLUMNS = ("vol_30d", "vol_60d", "vol_90d")
TARGET = "forward_volatility_30d"


def align_filings(catalog: DataFrame, bench: DataFrame) -> DataFrame:
    """anchor_date: greatest trading day <= filing_date; target_start_date:
    least trading day > anchor_date.  One row per (ticker, year) with a date."""
    cal = mk.trading_calendar(bench)
    f = catalog.where(F.col("filing_date").isNotNull()).select("ticker", "year", "filing_date")
    a = mk.asof_trading_day(f, "filing_date", cal, "anchor_date")
    nxt = broadcast_if_small(
        cal.select(F.col("Date").alias("anchor_date"), F.col("next_date").alias("target_start_date")),
        mk.CALENDAR_ROWS_MAX,
    )
    return a.join(nxt, "anchor_date", "left").select(
        "ticker", "year", "filing_date", "anchor_date", "target_start_date"
    )


def filing_event_returns(aligned: DataFrame, clean: DataFrame, bench: DataFrame, h: int = 5) -> DataFrame:
    """Stock and benchmark returns from the anchor to the h-th trading day after."""
    cal = mk.trading_calendar(bench)
    b = bench.select("Date", F.col("Adj_Close").alias("_m"))
    days = cal.join(b, "Date", "left")
    later = days.select(F.col("idx").alias("_idx_h"), F.col("Date").alias("_date_h"), F.col("_m").alias("_m_h"))
    look = days.join(later, F.col("idx") + h == F.col("_idx_h"), "left").select(
        F.col("Date").alias("anchor_date"), F.col("_m").alias("_m_a"), "_date_h", "_m_h"
    )
    look = broadcast_if_small(look, mk.CALENDAR_ROWS_MAX)
    f = aligned.where(F.col("anchor_date").isNotNull()).join(look, "anchor_date", "left")
    px = clean.select("ticker", "Date", "Adj_Close")
    f = f.join(px.select("ticker", F.col("Date").alias("anchor_date"), F.col("Adj_Close").alias("_p_a")),
               ["ticker", "anchor_date"], "left")
    f = f.join(px.select("ticker", F.col("Date").alias("_date_h"), F.col("Adj_Close").alias("_p_h")),
               ["ticker", "_date_h"], "left")

    def ret(later_c, base_c):
        ok = (F.col(later_c) != 0) & (F.col(base_c) != 0)
        return F.when(ok, F.col(later_c) / F.col(base_c) - 1.0)

    s, m = ret("_p_h", "_p_a"), ret("_m_h", "_m_a")
    return f.select(
        "ticker", "year", "anchor_date", s.alias("stock_return"), m.alias("market_return"),
        (s - m).alias("excess_return"),
    )


def forward_market_terms(bench: DataFrame, rf: DataFrame, horizon: int = 30) -> DataFrame:
    """Per trading day: the summed daily risk-free return and the benchmark
    return over the next ``horizon`` trading days."""
    b = bench.select("Date", "Adj_Close").join(rf, "Date", "left")
    w = Window.orderBy("Date")
    fw = w.rowsBetween(1, horizon)
    daily_rf = F.coalesce(F.col("Risk_Free_Rate"), F.lit(0.0)) / mk.TRADING_DAYS
    full = F.lead("Date", horizon).over(w).isNotNull()
    return b.select(
        "Date",
        F.when(full, F.sum(daily_rf).over(fw)).alias("rf_fwd"),
        F.when(full, F.try_divide(F.lead("Adj_Close", horizon).over(w), F.col("Adj_Close")) - 1.0).alias("mkt_fwd"),
    )


def capm_forward_alpha(fwd: DataFrame, beta: DataFrame, bench: DataFrame, rf: DataFrame, horizon: int = 30) -> DataFrame:
    """alpha = (forward return - rf) - beta x (market forward return - rf)."""
    terms = broadcast_if_small(forward_market_terms(bench, rf, horizon), mk.CALENDAR_ROWS_MAX)
    j = fwd.select("ticker", "Date", f"forward_return_{horizon}d").join(beta, ["ticker", "Date"]).join(terms, "Date", "left")
    b = F.col(f"beta_{mk.TRADING_DAYS}d")
    alpha = (F.col(f"forward_return_{horizon}d") - F.col("rf_fwd")) - b * (F.col("mkt_fwd") - F.col("rf_fwd"))
    return j.select("ticker", "Date", alpha.alias(f"alpha_{horizon}d"))


FACTOR_SETS = {
    "capm": ("Mkt_RF",),
    "ff3": ("Mkt_RF", "SMB", "HML"),
    "ff5": ("Mkt_RF", "SMB", "HML", "RMW", "CMA"),
}

ALPHA_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("Date", T.DateType()),
    T.StructField("model", T.StringType()),
    T.StructField("alpha_30d", T.DoubleType()),
])


def _rolling_alpha_factory(factors, model: str, window: int, horizon: int):
    k = len(factors)

    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("Date")
        y = pdf["excess"].to_numpy(dtype="float64")
        X = np.column_stack([np.ones(len(pdf))] + [pdf[f].to_numpy(dtype="float64") for f in factors])
        n = len(pdf)
        alpha = np.full(n, np.nan)
        valid = np.isfinite(y) & np.isfinite(X).all(axis=1)
        Xv = np.where(valid[:, None], X, 0.0)
        yv = np.where(valid, y, 0.0)
        xtx = np.cumsum(Xv[:, :, None] * Xv[:, None, :], axis=0)
        xty = np.cumsum(Xv * yv[:, None], axis=0)
        cnt = np.cumsum(valid.astype(int))
        fy = np.concatenate([np.cumsum(yv), [0.0]])
        fx = np.cumsum(Xv[:, 1:], axis=0)
        for t in range(window - 1, n - horizon):
            lo = t - window
            A = xtx[t] - (xtx[lo] if lo >= 0 else 0.0)
            bvec = xty[t] - (xty[lo] if lo >= 0 else 0.0)
            c = cnt[t] - (cnt[lo] if lo >= 0 else 0)
            fc = cnt[t + horizon] - cnt[t]
            if c < window or fc < horizon:
                continue
            try:
                coef = np.linalg.solve(A, bvec)
            except np.linalg.LinAlgError:
                continue
            fwd_y = fy[t + horizon] - fy[t]
            fwd_f = fx[t + horizon] - fx[t]
            alpha[t] = fwd_y - float(coef[1:] @ fwd_f)
        return pd.DataFrame({
            "ticker": pdf["ticker"].to_numpy(), "Date": pdf["Date"].to_numpy(),
            "model": model, "alpha_30d": np.where(np.isfinite(alpha), alpha, np.nan),
        })

    return kernel


def residual_alpha(returns: DataFrame, factors: DataFrame, model: str = "ff3",
                   window: int = mk.TRADING_DAYS, horizon: int = 30) -> DataFrame:
    """Forward excess return net of trailing factor loadings x forward factor
    returns.  Loadings: least squares of daily excess return on the model's
    factors over the trailing ``window`` days; forward terms: sums over the
    next ``horizon`` days.  Each ticker's history (bounded by the calendar)
    is one Arrow batch solved with rolling normal equations."""
    fs = FACTOR_SETS[model]
    fb = broadcast_if_small(factors.select("Date", "RF", *fs), mk.CALENDAR_ROWS_MAX)
    j = returns.select("ticker", "Date", "daily_return").join(fb, "Date")
    j = j.select("ticker", "Date", (F.col("daily_return") - F.col("RF")).alias("excess"), *fs)
    out = j.groupBy("ticker").applyInPandas(_rolling_alpha_factory(fs, model, window, horizon), ALPHA_SCHEMA)
    return out.withColumn("alpha_30d", F.when(~F.isnan("alpha_30d"), F.col("alpha_30d")))


#: Risk factors by model; the smaller models use the first ones of the largest.
FILING_MODELS = {"CAPM": 1, "FamaFrench3": 3, "FamaFrench5": 5}
RISK_FACTORS = FACTOR_SETS["ff5"]


def factor_loadings(returns: DataFrame, filings: DataFrame, window: int = mk.TRADING_DAYS) -> DataFrame:
    """Per filing and model, the least-squares loadings known at the anchor date.

    ``returns`` has ticker, Date, excess and the risk factors, without NULLs;
    ``filings`` has ticker, year and anchor_date.  Columns: ticker, year, model,
    loadings (NULL with under ``window`` dates or without a unique solution).
    A ticker's history is bounded by the calendar, and so is each task's group.
    """

    def solve(history: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("day")
        day, y = history["day"].to_numpy(), history["excess"].to_numpy()
        x = np.column_stack([np.ones(len(history)), history[list(RISK_FACTORS)].to_numpy()])
        out = []
        for f in asked.itertuples():
            stop = int(np.searchsorted(day, f.day, side="right"))
            for model, k in FILING_MODELS.items():
                found = None
                if stop >= window:
                    coef, _, rank, _ = np.linalg.lstsq(x[stop - window:stop, :k + 1], y[stop - window:stop], rcond=None)
                    found = coef[1:].tolist() if rank == k + 1 else None
                out.append((f.ticker, f.year, model, found))
        return pd.DataFrame(out, columns=["ticker", "year", "model", "loadings"])

    r = returns.select("ticker", F.unix_date("Date").alias("day"), "excess", *RISK_FACTORS)
    f = filings.select("ticker", "year", F.unix_date("anchor_date").alias("day"))
    r = r.join(f.select("ticker").distinct(), "ticker", "left_semi")
    return r.groupBy("ticker").cogroup(f.groupBy("ticker")).applyInPandas(
        solve, "ticker string, year int, model string, loadings array<double>")


def filing_residual_alpha(aligned: DataFrame, clean: DataFrame, factors: DataFrame, window: int = mk.TRADING_DAYS) -> DataFrame:
    """The 30-day return after each filing that trailing factor loadings don't explain.

    One row per filing with an anchor date and model.  The residual is the
    forward return, less the risk-free return and each loading times its
    factor's return, all compounded over the factor rows of the target window.
    It is NULL if any part is unknown.  Factor rows with an unknown value don't
    count; of rows that repeat a date, the one with the greatest values does.
    """
    names = ["RF", *RISK_FACTORS]
    days = factors.dropna(subset=names).groupBy("Date").agg(F.max(F.struct(*names)).alias("f")).select("Date", "f.*")
    days = broadcast_if_small(days, mk.CALENDAR_ROWS_MAX)
    filings = aligned.where(F.col("anchor_date").isNotNull()).select("ticker", F.col("year").cast("int").alias("year"), "anchor_date", "target_start_date")
    returns = mk.daily_returns(clean).where(F.col("daily_return").isNotNull()).join(days, "Date")
    loadings = factor_loadings(returns.withColumn("excess", F.col("daily_return") - F.col("RF")), filings, window)

    targets = mk.forward_targets(clean).select("ticker", F.col("Date").alias("target_start_date"), "forward_return_30d", "window_end_date")
    ahead = filings.join(targets, ["ticker", "target_start_date"]).where("window_end_date is not null")
    each = ahead.select("ticker", "year", "forward_return_30d", F.explode(F.sequence(F.date_add("target_start_date", 1), "window_end_date")).alias("Date"))
    grown = each.join(days, "Date").groupBy("ticker", "year").agg(
        F.first("forward_return_30d").alias("total"), *[(F.product(F.col(c) + 1.0) - 1.0).alias(c) for c in names]
    )
    terms = grown.select("ticker", "year", (F.col("total") - F.col("RF")).alias("excess"), F.array(*RISK_FACTORS).alias("factors"))
    parts = F.zip_with("loadings", F.slice("factors", 1, F.size("loadings")), lambda a, b: a * b)
    explained = F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)
    known = F.col("loadings").isNotNull() & F.col("factors").isNotNull()
    return filings.join(loadings, ["ticker", "year"]).join(terms, ["ticker", "year"], "left").select(
        "ticker", "year", "model", "anchor_date", F.get("loadings", F.lit(0)).alias("market_loading"),
        F.when(known, F.col("excess") - explained).alias("residual_alpha_30d"),
    )


def on_filing_days(daily: DataFrame, filings: DataFrame, day: str) -> DataFrame:
    """The rows of ``daily`` (ticker, Date, ...) on the ``day`` of one of the ticker's filings.

    Window features have a row per stock and day, of which filings need few.  They are
    spread by ticker already, so a join on the ticker alone drops the others before
    anything is shuffled.  A ticker has about one filing a year, so its days are few.
    """
    days = filings.groupBy("ticker").agg(F.collect_set(day).alias("_days"))
    return daily.join(days, "ticker").where(F.array_contains("_days", F.col("Date"))).drop("_days")


def model_dataset(features_raw: DataFrame, aligned: DataFrame, companies: DataFrame, vol: DataFrame,
                  beta: DataFrame, mom: DataFrame, fwd: DataFrame, keep_window_end: bool = False) -> DataFrame:
    """One modelling row per filing feature row: text features (NULL kept),
    market features at the anchor date, sector, forward targets from the
    target start date."""
    from riskloom.operators.stats import with_sector

    al = aligned.select("ticker", F.col("year").cast("smallint").alias("year"), "anchor_date", "target_start_date")
    d = features_raw.join(al, ["ticker", "year"], "left")
    d = with_sector(d, companies, unknown=None)
    for daily, day, cols in (
        (vol, "anchor_date", ["vol_30d", "vol_60d", "vol_90d"]),
        (beta, "anchor_date", ["beta_252d"]),
        (mom, "anchor_date", ["mom_21d", "mom_252d"]),
        (fwd, "target_start_date", ["forward_volatility_30d", "forward_return_30d", "window_end_date"]),
    ):
        daily = on_filing_days(daily.select("ticker", "Date", *cols), al, day)
        d = d.join(daily.withColumnRenamed("Date", day), ["ticker", day], "left")
    cols = ["ticker", "year", "sector", "anchor_date", *TEXT_COLUMNS, *MARKET_COLUMNS,
            "forward_volatility_30d", "forward_return_30d"]
    if keep_window_end:
        cols.append("window_end_date")
    return d.select(*cols)


def fold_plan(years: set[int], train: int = 5, test: int = 1, step: int = 1):
    """[(fold, train_start, train_end, test_start, test_end)] while test years exist."""
    out, f = [], 0
    while years:
        ts = min(years) + f * step
        te = ts + train - 1
        qs, qe = te + 1, te + test
        if not years.issuperset(range(qs, qe + 1)):
            break
        out.append((f, ts, te, qs, qe))
        f += 1
    return out


def walk_forward_folds(dataset: DataFrame, train: int = 5, test: int = 1, step: int = 1) -> DataFrame:
    """(fold, ticker, year, role) for rolling yearly folds, purging training rows
    whose target window ends on or after January 1 of the first test year.

    Folds end before the first test year without rows.  Only the distinct years
    reach the driver; fold membership is computed per row with array expressions.
    """
    years = {int(r["year"]) for r in dataset.select("year").where("year is not null").distinct().collect()}
    plan = fold_plan(years, train, test, step)
    if not plan:
        return dataset.sparkSession.createDataFrame([], "fold int, ticker string, year smallint, role string")
    folds = F.array(*[
        F.struct(F.lit(f).alias("fold"), F.lit(ts).alias("ts"), F.lit(te).alias("te"),
                 F.lit(qs).alias("qs"), F.lit(qe).alias("qe"))
        for f, ts, te, qs, qe in plan
    ])
    y = F.col("year")
    we = F.col("window_end_date")

    def member(x):
        is_train = (y >= x["ts"]) & (y <= x["te"]) & (we.isNull() | (we < F.make_date(x["qs"], F.lit(1), F.lit(1))))
        is_test = (y >= x["qs"]) & (y <= x["qe"])
        return F.struct(
            x["fold"].alias("fold"),
            F.when(is_train, "train").when(is_test, "test").alias("role"),
        )

    m = F.filter(F.transform(folds, member), lambda s: s["role"].isNotNull())
    return dataset.select("ticker", "year", F.explode(m).alias("m")).select(
        F.col("m.fold").cast("int").alias("fold"), "ticker", F.col("year").cast("smallint"), F.col("m.role").alias("role")
    )


def feature_drift(dataset: DataFrame, folds: DataFrame, features=TEXT_COLUMNS + MARKET_COLUMNS) -> DataFrame:
    """Per fold and feature: how far test values have moved from training values.

    ``distance`` is the greatest difference between the two cumulative
    distributions (0 alike, 1 apart), NULL when a side has no values.  NaN
    counts as NULL.  Equal values are counted together before they are ranked.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in features]))
    long = folds.join(dataset, ["ticker", "year"]).select("fold", "role", cells.alias("c"))
    values = long.groupBy("fold", F.col("c.feature").alias("feature"), F.when(~F.isnan("c.x"), F.col("c.x")).alias("x")).agg(
        *[F.count_if(F.col("role") == r).alias(r) for r in ("train", "test")]
    )
    every = Window.partitionBy("fold", "feature")
    upto = every.orderBy("x").rowsBetween(Window.unboundedPreceding, 0)

    def share(role):
        known = F.when(F.col("x").isNotNull(), F.col(role))
        return F.try_divide(F.sum(known).over(upto), F.sum(known).over(every))

    def null_share(role):
        return F.try_divide(F.sum(F.when(F.col("x").isNull(), F.col(role)).otherwise(0)), F.sum(role))

    return values.withColumn("gap", F.abs(share("train") - share("test"))).groupBy("fold", "feature").agg(
        F.sum("train").alias("train_rows"), F.sum("test").alias("test_rows"),
        null_share("train").alias("train_null_share"), null_share("test").alias("test_null_share"),
        F.max("gap").alias("distance"),
    )


def _impute(df: DataFrame, train: DataFrame, cols):
    """Fill NULL features with means of the fold's training rows (0 when none)."""
    means = train.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return df.select(*[c for c in df.columns if c not in cols],
                     *[F.coalesce(F.col(c), F.lit(float(means[c]) if means[c] is not None else 0.0)).alias(c) for c in cols])


def fit_fold_models(dataset: DataFrame, folds: DataFrame, features=TEXT_COLUMNS + MARKET_COLUMNS,
                    target: str = TARGET, max_iter: int = 20, seed: int = 42, parallelism: int = 4,
                    with_baseline: bool = True):
    """Per fold: a boosted-tree model on the fold's training rows and, unless it isn't
    wanted, a history-only baseline.  Returns [(fold, imputed_test, model, baseline)].

    Folds are few (one per test year) and each fit is itself a distributed
    job; up to ``parallelism`` folds are fitted at once from driver threads,
    as MLlib's cross-validator does, so small fits do not leave the cluster idle.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    features = list(features)
    d = dataset.join(folds, ["ticker", "year"])
    fold_ids = [r["fold"] for r in folds.select("fold").distinct().orderBy("fold").collect()]

    def fit_one(f):
        part = d.where(F.col("fold") == f)
        tr = part.where((F.col("role") == "train") & F.col(target).isNotNull())
        te = part.where(F.col("role") == "test")
        if tr.isEmpty() or te.isEmpty():
            return None
        tr_i = _impute(tr, tr, features)
        te_i = _impute(te, tr, features)
        va = VectorAssembler(inputCols=features, outputCol="features")
        vb = VectorAssembler(inputCols=list(HISTORY_COLUMNS), outputCol="features")
        gbt = GBTRegressor(labelCol=target, featuresCol="features", maxIter=max_iter, maxDepth=3, seed=seed)
        model = gbt.fit(va.transform(tr_i))
        if not with_baseline:
            return f, te_i, (va, model), None
        base = GBTRegressor(labelCol=target, featuresCol="features", maxIter=max_iter, maxDepth=3, seed=seed).fit(
            vb.transform(tr_i))
        return f, te_i, (va, model), (vb, base)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fitted = list(pool.map(fit_one, fold_ids))
    return [x for x in fitted if x is not None]


PRED_SCHEMA = "fold int, ticker string, year smallint, actual double, prediction double, baseline_prediction double"


def target_overlap_weights(folds: DataFrame, windows: DataFrame) -> DataFrame:
    """Weights of training rows by how little their target windows overlap.

    ``windows`` has target_start_date and window_end_date per ticker and year; a window
    is every day after the first up to the second.  Rows that share their days with
    many others tell the model little that is new.

    Columns: fold, ticker, year, overlapping_rows (others that share a day), uniqueness
    (mean over the window's days of 1 / rows with that day) and weight (uniqueness over
    the fold's mean).  Rows without a window have NULL in all three and don't count.
    """
    rows = folds.where("role = 'train'").select("fold", "ticker", "year").join(windows, ["ticker", "year"], "left")
    held = rows.where("window_end_date > target_start_date").withColumn("first_day", F.date_add("target_start_date", 1))
    # Sweep over the days on which windows begin and end: one row per fold and day.
    begun = held.groupBy("fold", F.col("first_day").alias("day")).agg(F.count("*").alias("begin"), F.lit(0).cast("long").alias("end"))
    ended = held.groupBy("fold", F.col("window_end_date").alias("day")).agg(F.lit(0).cast("long").alias("begin"), F.count("*").alias("end"))
    events = begun.union(ended).groupBy("fold", "day").agg(F.sum("begin").alias("begin"), F.sum("end").alias("end"))
    span = events.groupBy("fold").agg(F.min("day").alias("low"), F.max("day").alias("high"))
    days = span.select("fold", F.explode(F.sequence(F.date_sub("low", 1), "high")).alias("day")).join(events, ["fold", "day"], "left")
    so_far = Window.partitionBy("fold").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    swept = cut_lineage(days.select("fold", "day", total("begin").alias("begun"), total("end").alias("ended"), F.coalesce("end", F.lit(0)).alias("end")))
    swept = swept.withColumn("open", F.col("begun") - F.col("ended") + F.col("end")).drop("end")

    # The table of days is bounded by folds x calendar.
    keys = ["fold", "ticker", "year"]
    each = held.select(*keys, F.explode(F.sequence("first_day", "window_end_date")).alias("day")).join(broadcast_if_small(swept), ["fold", "day"])
    found = each.groupBy(*keys).agg(
        F.avg(1 / F.col("open")).alias("uniqueness"), F.max("begun").alias("begun"))
    before = swept.select("fold", F.col("day").alias("target_start_date"), F.col("ended").alias("ended_before"))
    counted = held.join(broadcast_if_small(before), ["fold", "target_start_date"]).select(*keys, "ended_before").join(found, keys)
    mean = counted.groupBy("fold").agg(F.avg("uniqueness").alias("mean"))
    weighed = counted.join(mean, "fold").select(
        *keys, (F.col("begun") - F.col("ended_before") - 1).alias("overlapping_rows"), "uniqueness", (F.col("uniqueness") / F.col("mean")).alias("weight"))
    return rows.select(*keys).join(weighed, keys, "left")


def fit_predict(dataset: DataFrame, folds: DataFrame, target: str = TARGET) -> DataFrame:
    """Out-of-sample predictions of the text model and of the history-only
    baseline for every test row of every fold."""
    out = None
    for f, te, (va, model), (vb, base) in fit_fold_models(dataset, folds, target=target):
        p = model.transform(va.transform(te)).select("ticker", "year", F.col(target).alias("actual"), "prediction")
        q = base.transform(vb.transform(te)).select("ticker", "year", F.col("prediction").alias("baseline_prediction"))
        r = p.join(q, ["ticker", "year"]).select(F.lit(f).cast("int").alias("fold"), "ticker", "year",
                                                 "actual", "prediction", "baseline_prediction")
        out = r if out is None else out.unionByName(r)
    if out is None:
        return dataset.sparkSession.createDataFrame([], PRED_SCHEMA)
    return out


def compare_to_baseline(predictions: DataFrame) -> DataFrame:
    """Out-of-sample R² of the text model and the baseline, per fold and overall
    (fold NULL), with the gain."""
    p = predictions.where(F.col("actual").isNotNull())
    g = p.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("actual") - F.col("prediction")) ** 2).alias("sse"),
        F.sum((F.col("actual") - F.col("baseline_prediction")) ** 2).alias("sse_base"),
        F.sum(F.col("actual") ** 2).alias("sy2"), F.sum("actual").alias("sy"),
    )
    tot = p.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("actual") - F.col("prediction")) ** 2).alias("sse"),
        F.sum((F.col("actual") - F.col("baseline_prediction")) ** 2).alias("sse_base"),
        F.sum(F.col("actual") ** 2).alias("sy2"), F.sum("actual").alias("sy"),
    ).select(F.lit(None).cast("int").alias("fold"), "*")
    u = g.unionByName(tot)
    sst = F.col("sy2") - F.col("sy") * F.col("sy") / F.col("n")
    r2 = 1 - F.try_divide(F.col("sse"), sst)
    r2b = 1 - F.try_divide(F.col("sse_base"), sst)
    return u.select("fold", "n", r2.alias("r2_model"), r2b.alias("r2_baseline"), (r2 - r2b).alias("r2_gain"))


def feature_importance(dataset: DataFrame, folds: DataFrame, features=TEXT_COLUMNS + MARKET_COLUMNS,
                       target: str = TARGET, seed: int = 7) -> DataFrame:
    """Per fold and feature: increase of test MSE when that feature's values are
    permuted across the fold's test rows.  All features of a fold are scored
    in one transform over a stacked, permuted copy of the test rows."""
    features = list(features)
    out = None
    for f, te, (va, model), _ in fit_fold_models(dataset, folds, features, target, with_baseline=False):
        te = te.where(F.col(target).isNotNull())
        w_id = Window.orderBy("ticker", "year")
        w_perm = Window.orderBy(F.xxhash64("ticker", "year", F.lit(seed)), "ticker", "year")
        base = te.withColumn("_rn", F.row_number().over(w_id))
        perm = te.select(*[F.col(c).alias("_p_" + c) for c in features], F.row_number().over(w_perm).alias("_rn"))
        j = base.join(perm, "_rn")
        copies = [j.select(*[c for c in te.columns], F.lit("__none__").alias("feature"))]
        for c in features:
            cols = [F.col("_p_" + c).alias(c) if x == c else F.col(x) for x in te.columns]
            copies.append(j.select(*cols, F.lit(c).alias("feature")))
        stacked = copies[0]
        for c in copies[1:]:
            stacked = stacked.unionByName(c)
        scored = model.transform(va.transform(stacked))
        mse = scored.groupBy("feature").agg(F.avg((F.col(target) - F.col("prediction")) ** 2).alias("mse"))
        mse = mse.withColumn("fold", F.lit(f).cast("int"))
        ref = mse.where(F.col("feature") == "__none__").select("fold", F.col("mse").alias("_ref"))
        r = mse.where(F.col("feature") != "__none__").join(F.broadcast(ref), "fold").select(
            "fold", "feature", (F.col("mse") - F.col("_ref")).alias("importance")
        )
        out = r if out is None else out.unionByName(r)
    if out is None:
        return dataset.sparkSession.createDataFrame([], "fold int, feature string, importance double")
    return out


def novelty_volatility_link(dataset: DataFrame, x: str = "novelty_score_mean", y: str = TARGET,
                            min_rows: int = 3) -> DataFrame:
    """Per filing year: Spearman rank correlation (average ranks for ties)."""
    d = dataset.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select("year", x, y)

    def avg_rank(c):
        w = Window.partitionBy("year").orderBy(c)
        ties = Window.partitionBy("year", c)
        return F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0

    r = d.select("year", avg_rank(x).alias("rx"), avg_rank(y).alias("ry"))
    g = r.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("rx", "ry").alias("c"),
        F.var_pop("rx").alias("vx"), F.var_pop("ry").alias("vy"),
    )
    rho = F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.col("c") / F.sqrt(F.col("vx") * F.col("vy")))
    return g.where(F.col("n") >= min_rows).select("year", "n", rho.alias("spearman"))
