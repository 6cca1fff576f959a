"""Jobs over the landed market files and the price features built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import market as mk
from riskloom.sources import sinks
from riskloom.sources.landed import Landed


def clean_prices(spark: SparkSession, data_dir: str, tickers=None, start=None, end=None) -> DataFrame:
    """One current daily bar per ticker and date from all vendor deliveries."""
    return mk.clean_prices(Landed(spark, data_dir).prices, tickers, start, end)


def benchmark_series(spark: SparkSession, data_dir: str, symbol: str = mk.BENCHMARK_SYMBOL, start=None, end=None) -> DataFrame:
    """Benchmark bars for the date range, symbol stored without its caret."""
    return mk.benchmark_series(Landed(spark, data_dir).market_index, symbol, start, end)


def risk_free_rate(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Treasury yield in percent turned into a Risk_Free_Rate column."""
    # Read with the file's own columns: without a close there is nothing to return.
    return mk.risk_free_rate(spark.read.parquet(f"{data_dir}/risk_free.parquet"), start, end)


def factor_returns(spark: SparkSession, data_dir: str, start=None, end=None, zero_row: bool = False) -> DataFrame:
    """Daily factor returns in decimals keyed by date."""
    return mk.factor_returns(Landed(spark, data_dir).factors, start, end, zero_row)


def _market_parts(spark, data_dir, start, end):
    return {
        "clean_prices": clean_prices(spark, data_dir, start=start, end=end),
        "benchmark_series": benchmark_series(spark, data_dir, start=start, end=end),
        "risk_free_rate": risk_free_rate(spark, data_dir, start, end),
        "factor_returns": factor_returns(spark, data_dir, start, end),
    }


def market_tables(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Every market output row tagged by table name, ticker or symbol, and date."""
    parts = _market_parts(spark, data_dir, start, end)
    rows = [
        parts["clean_prices"].select(F.lit("clean_prices").alias("table_name"), "ticker", "Date"),
        parts["benchmark_series"].select(F.lit("benchmark_series").alias("table_name"), F.col("symbol").alias("ticker"), "Date"),
        parts["risk_free_rate"].select(F.lit("risk_free_rate").alias("table_name"), F.lit(None).cast("string").alias("ticker"), "Date"),
        parts["factor_returns"].select(F.lit("factor_returns").alias("table_name"), F.lit(None).cast("string").alias("ticker"), "Date"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def write_market_tables(spark: SparkSession, data_dir: str, out_dir: str, start=None, end=None) -> dict:
    """Write one Parquet table per series; prices are partitioned by ticker.

    Each table is written by its own job, so a failure in one series is
    reported in the returned status map without stopping the others; within
    prices, a ticker without rows is simply absent.
    """
    status = {}
    for name, df in _market_parts(spark, data_dir, start, end).items():
        try:
            sinks.write_parquet(df, f"{out_dir}/{name}", partition_by=["ticker"] if name == "clean_prices" else None,
                                skip_empty=False)
            status[name] = "written"
        except Exception as e:  # one series failing must not stop the rest
            status[name] = f"failed: {type(e).__name__}"
    return status


def price_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the vendor-data defects the price merge absorbs."""
    t = Landed(spark, data_dir)
    return mk.price_quality_report(t.prices, t.market_index)


def trailing_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised 30/60/90-day trailing volatility per stock and day."""
    return mk.trailing_volatility(clean_prices(spark, data_dir))


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 252-day beta on the benchmark per stock and day."""
    return mk.rolling_beta(clean_prices(spark, data_dir), benchmark_series(spark, data_dir))


def price_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """21/63/126/252-day price momentum per stock and day."""
    return mk.price_momentum(clean_prices(spark, data_dir))


def forward_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward 30-day volatility and return per stock and day."""
    return mk.forward_targets(clean_prices(spark, data_dir))


def _nn(c: str, alias: str) -> str:
    # some NaN bit patterns escape isnan(); their text form still reads 'nan'
    return f'CASE WHEN isnan({c}) OR {c}::VARCHAR ILIKE \'%nan%\' THEN NULL ELSE {c} END AS "{alias}"'


# Reference SQL (DuckDB) for clean_prices over the landed tables.
CLEAN_PRICES_SQL = f"""
WITH p AS (
  SELECT upper(trim(ticker)) AS ticker, date AS "Date", fetched_at,
         {_nn('open', 'Open')}, {_nn('high', 'High')}, {_nn('low', 'Low')}, {_nn('close', 'Close')},
         {_nn('adj_close', 'Adj_Close')}, volume AS "Volume", {_nn('dividends', 'Dividends')},
         {_nn('stock_splits', 'Stock_Splits')}
  FROM prices),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, "Date"
            ORDER BY fetched_at DESC, ("Adj_Close" IS NOT NULL) DESC, "Adj_Close" DESC,
                     "Open" DESC NULLS LAST, "High" DESC NULLS LAST, "Low" DESC NULLS LAST,
                     "Close" DESC NULLS LAST, "Adj_Close" DESC NULLS LAST, "Volume" DESC NULLS LAST,
                     "Dividends" DESC NULLS LAST, "Stock_Splits" DESC NULLS LAST) AS rn
  FROM p)
SELECT ticker, "Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume", "Dividends", "Stock_Splits"
FROM r WHERE rn = 1
"""

# Reference SQL (DuckDB) for benchmark_series with the default symbol.
BENCHMARK_SERIES_SQL = f"""
SELECT DISTINCT replace(symbol, '^', '') AS symbol, date AS "Date",
       {_nn('open', 'Open')}, {_nn('high', 'High')}, {_nn('low', 'Low')}, {_nn('close', 'Close')},
       {_nn('adj_close', 'Adj_Close')}, volume AS "Volume"
FROM market_index WHERE symbol = '^BRX500'
"""

# Reference SQL (DuckDB) for risk_free_rate.
RISK_FREE_RATE_SQL = """
SELECT date AS "Date", CASE WHEN isnan(close) OR close::VARCHAR ILIKE '%nan%' THEN NULL ELSE close / 100 END
       AS "Risk_Free_Rate"
FROM risk_free
"""

# Reference SQL (DuckDB) for factor_returns.
FACTOR_RETURNS_SQL = r"""
SELECT try_strptime(period, '%Y%m%d')::DATE AS "Date",
       mkt_rf / 100 AS "Mkt_RF", smb / 100 AS "SMB", hml / 100 AS "HML",
       rmw / 100 AS "RMW", cma / 100 AS "CMA", rf / 100 AS "RF"
FROM factors
WHERE regexp_full_match(period, '\d{8}') AND try_strptime(period, '%Y%m%d') IS NOT NULL
"""

_RETURNS_CTE = f"""
WITH c AS ({CLEAN_PRICES_SQL}),
r AS (
  SELECT ticker, "Date", "Adj_Close",
         "Adj_Close" / NULLIF(lag("Adj_Close") OVER (PARTITION BY ticker ORDER BY "Date"), 0) - 1 AS daily_return
  FROM c WHERE "Adj_Close" IS NOT NULL)
"""


def _vol(n: int) -> str:
    w = f'(PARTITION BY ticker ORDER BY "Date" ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)'
    return (f"CASE WHEN count(daily_return) OVER {w} = {n} "
            f"THEN stddev_samp(daily_return) OVER {w} * sqrt(252) END AS vol_{n}d")


# Reference SQL (DuckDB) for trailing_volatility.
TRAILING_VOLATILITY_SQL = _RETURNS_CTE + f"""
SELECT ticker, "Date", daily_return, {_vol(30)}, {_vol(60)}, {_vol(90)} FROM r
"""


def _mom(n: int) -> str:
    return (f'"Adj_Close" / NULLIF(lag("Adj_Close", {n}) OVER (PARTITION BY ticker ORDER BY "Date"), 0) - 1 '
            f"AS mom_{n}d")


# Reference SQL (DuckDB) for price_momentum.
PRICE_MOMENTUM_SQL = _RETURNS_CTE + f"""
SELECT ticker, "Date", {_mom(21)}, {_mom(63)}, {_mom(126)}, {_mom(252)} FROM r
"""

# Reference SQL (DuckDB) for forward_targets.
FORWARD_TARGETS_SQL = _RETURNS_CTE + """
SELECT ticker, "Date",
  CASE WHEN lead("Date", 30) OVER w IS NOT NULL THEN stddev_samp(daily_return) OVER (
    PARTITION BY ticker ORDER BY "Date" ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING) * sqrt(252) END
    AS forward_volatility_30d,
  CASE WHEN lead("Date", 30) OVER w IS NOT NULL THEN lead("Adj_Close", 30) OVER w / NULLIF("Adj_Close", 0) - 1 END
    AS forward_return_30d,
  lead("Date", 30) OVER w AS window_end_date
FROM r
WINDOW w AS (PARTITION BY ticker ORDER BY "Date")
"""

# Reference SQL (DuckDB) for rolling_beta.
ROLLING_BETA_SQL = _RETURNS_CTE + f""",
bs AS ({BENCHMARK_SERIES_SQL}),
b AS (
  SELECT "Date", "Adj_Close" / NULLIF(lag("Adj_Close") OVER (ORDER BY "Date"), 0) - 1 AS market_return
  FROM bs WHERE "Adj_Close" IS NOT NULL),
j AS (SELECT r.ticker, r."Date", r.daily_return, b.market_return FROM r JOIN b USING ("Date"))
SELECT ticker, "Date",
  CASE WHEN regr_count(daily_return, market_return) OVER w = 252
       THEN regr_slope(daily_return, market_return) OVER w END AS beta_252d
FROM j
WINDOW w AS (PARTITION BY ticker ORDER BY "Date" ROWS BETWEEN 251 PRECEDING AND CURRENT ROW)
"""

# Reference SQL (DuckDB) for capm_forward_alpha, over the references above.
CAPM_FORWARD_ALPHA_SQL = f"""
WITH ft AS ({FORWARD_TARGETS_SQL}),
rb AS ({ROLLING_BETA_SQL}),
bs AS ({BENCHMARK_SERIES_SQL}),
rf AS ({RISK_FREE_RATE_SQL}),
t AS (
  SELECT bs."Date",
    CASE WHEN lead(bs."Date", 30) OVER w IS NOT NULL THEN sum(coalesce(rf."Risk_Free_Rate", 0) / 252) OVER (
      ORDER BY bs."Date" ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING) END AS rf_fwd,
    CASE WHEN lead(bs."Date", 30) OVER w IS NOT NULL THEN lead(bs."Adj_Close", 30) OVER w / NULLIF(bs."Adj_Close", 0) - 1 END
      AS mkt_fwd
  FROM bs LEFT JOIN rf USING ("Date")
  WINDOW w AS (ORDER BY bs."Date"))
SELECT ft.ticker, ft."Date", (ft.forward_return_30d - t.rf_fwd) - rb.beta_252d * (t.mkt_fwd - t.rf_fwd) AS alpha_30d
FROM ft JOIN rb USING (ticker, "Date") LEFT JOIN t USING ("Date")
"""
