"""Jobs joining filing features to market data: alignment, modelling, portfolios."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import catalog as cat
from riskloom.operators import market as mk
from riskloom.operators import modeling as md
from riskloom.operators import portfolio as pf
from riskloom.plans import embeddings, market
from riskloom.session import cut_lineage
from riskloom.sources.landed import Landed

FIRST_FILING_YEAR = 1993


def align_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchor and target start trading days of every catalogued filing."""
    t = Landed(spark, data_dir)
    catalog = cat.filing_catalog(
        cat.request_grid(t.companies, FIRST_FILING_YEAR, _dt.date.today().year),
        cat.filing_search_hits(t.search_responses),
        cat.listing_filing_rows(t.listing_pages),
        cat.company_cik(t.listing_pages),
        cat.primary_document(t.index_pages),
    )
    return md.align_filings(catalog, market.benchmark_series(spark, data_dir))


def filing_event_returns(spark: SparkSession, data_dir: str, h: int = 5) -> DataFrame:
    """Stock, benchmark and excess returns over the h trading days after filing."""
    return md.filing_event_returns(align_filings(spark, data_dir), market.clean_prices(spark, data_dir),
                                   market.benchmark_series(spark, data_dir), h)


def capm_forward_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward 30-day one-factor residual return per stock and day."""
    clean = market.clean_prices(spark, data_dir)
    bench = market.benchmark_series(spark, data_dir)
    return md.capm_forward_alpha(mk.forward_targets(clean), mk.rolling_beta(clean, bench), bench,
                                 market.risk_free_rate(spark, data_dir))


def residual_alpha(spark: SparkSession, data_dir: str, model: str = "ff3") -> DataFrame:
    """Forward excess return net of trailing factor loadings (capm, ff3 or ff5)."""
    clean = market.clean_prices(spark, data_dir)
    return md.residual_alpha(mk.daily_returns(clean), market.factor_returns(spark, data_dir), model)


def filing_residual_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per filing and factor model, the 30-day return that its loadings don't explain."""
    # The alignment and the merged prices are each read more than once.
    return md.filing_residual_alpha(cut_lineage(align_filings(spark, data_dir)), cut_lineage(market.clean_prices(spark, data_dir)),
                                    market.factor_returns(spark, data_dir))


def model_dataset_full(spark: SparkSession, data_dir: str, aligned: DataFrame | None = None) -> DataFrame:
    """The modelling rows plus the target window end date used for purging.

    One row per filing, checkpointed: folds, fits and correlations read it
    many times, and its lineage (catalog, text features, price windows) is
    long.  ``aligned`` may pass the already materialised alignment.
    """
    t = Landed(spark, data_dir)
    # Every market feature reads the merged prices.
    clean = cut_lineage(market.clean_prices(spark, data_dir))
    bench = market.benchmark_series(spark, data_dir)
    if aligned is None:
        aligned = cut_lineage(align_filings(spark, data_dir))
    return cut_lineage(md.model_dataset(
        embeddings.filing_text_features_raw(spark, data_dir), aligned, t.companies,
        mk.trailing_volatility(clean), mk.rolling_beta(clean, bench), mk.price_momentum(clean),
        mk.forward_targets(clean), keep_window_end=True,
    ))


def model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """One modelling row per filing: text and market features, sector, targets."""
    return model_dataset_full(spark, data_dir).drop("window_end_date")


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling yearly train/test folds without look-ahead leakage."""
    return md.walk_forward_folds(model_dataset_full(spark, data_dir))


def _dataset_and_folds(spark, data_dir):
    d = model_dataset_full(spark, data_dir)
    return d, cut_lineage(md.walk_forward_folds(d))


def fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-sample forward-volatility predictions per fold."""
    d, f = _dataset_and_folds(spark, data_dir)
    return md.fit_predict(d, f)


def compare_to_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-sample R² gain of the text model over a history-only model."""
    return md.compare_to_baseline(fit_predict(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold permutation importance of each model feature."""
    d, f = _dataset_and_folds(spark, data_dir)
    return md.feature_importance(d, f)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold and feature, how far test values have moved from training values,
    to decide when to refit."""
    d, f = _dataset_and_folds(spark, data_dir)
    return md.feature_drift(d, f)


def novelty_volatility_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, Spearman correlation of filing novelty and forward volatility."""
    return md.novelty_volatility_link(model_dataset_full(spark, data_dir))


def _signals(spark, data_dir):
    """Filing features and anchors, checkpointed: every frequency reads them."""
    feats = cut_lineage(embeddings.filing_text_features(spark, data_dir))
    return feats, cut_lineage(align_filings(spark, data_dir)), market.benchmark_series(spark, data_dir)


def quintile_portfolios(spark: SparkSession, data_dir: str, signal: str = "novelty_score_mean",
                        frequencies=pf.FREQUENCIES) -> DataFrame:
    """Long best / short worst quintile weights per rebalancing date and frequency."""
    feats, aligned, bench = _signals(spark, data_dir)
    out = None
    for fq in frequencies:
        q = pf.quintile_portfolios(feats, aligned, bench, signal, fq)
        out = q if out is None else out.unionByName(q)
    return out


def portfolio_returns(spark: SparkSession, data_dir: str, cost_bps: float = 5.0) -> DataFrame:
    """Daily long-short returns net of turnover costs per frequency."""
    # Checkpointed: positions, rebalance dates and turnover all read the weights.
    weights = cut_lineage(quintile_portfolios(spark, data_dir))
    clean = market.clean_prices(spark, data_dir)
    return pf.portfolio_returns(weights, mk.daily_returns(clean), market.benchmark_series(spark, data_dir), cost_bps)


def signal_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised return, volatility and Sharpe ratio per rebalancing frequency."""
    return pf.signal_decay(portfolio_returns(spark, data_dir))


def implementation_shortfall(spark: SparkSession, data_dir: str, capitals: tuple[float, ...] = (1e6, 1e7, 1e8),
                             cost_bps: float = 5.0, impact: float = 0.1) -> DataFrame:
    """What is left of the text strategy's return after costs, as the invested capital grows."""
    weights = cut_lineage(quintile_portfolios(spark, data_dir))
    clean = cut_lineage(market.clean_prices(spark, data_dir))
    daily = cut_lineage(pf.portfolio_returns(weights, mk.daily_returns(clean), market.benchmark_series(spark, data_dir), cost_bps))
    return pf.implementation_shortfall(weights, daily, clean, list(capitals), cost_bps, impact)


def target_overlap_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training weights that keep crowded filing seasons from dominating a fit."""
    # The dataset and the windows both read the alignment.
    aligned = cut_lineage(align_filings(spark, data_dir))
    dataset = model_dataset_full(spark, data_dir, aligned)
    starts = aligned.select("ticker", F.col("year").cast("smallint").alias("year"), "target_start_date")
    windows = cut_lineage(dataset.select("ticker", "year", "window_end_date").join(starts, ["ticker", "year"]))
    return md.target_overlap_weights(cut_lineage(md.walk_forward_folds(dataset)), windows)
