"""Schemas and readers of the landed raw tables.

Every table is read with an explicit schema so that Parquet column pruning and
filter pushdown apply from the first scan, and so that a missing file or a
changed writer cannot silently re-type a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, F32 = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.FloatType()
TS, DT = T.TimestampType(), T.DateType()


def _st(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "companies": _st(("ticker", S), ("name", S), ("cik", S), ("sector", S), ("listed_on", DT)),
    "search_responses": _st(
        ("response_id", L), ("ticker", S), ("year", I), ("fetched_at", TS), ("body", S)
    ),
    "listing_pages": _st(
        ("page_id", L), ("ticker", S), ("year", I), ("url", S), ("fetched_at", TS), ("html", S)
    ),
    "index_pages": _st(("page_id", L), ("url", S), ("fetched_at", TS), ("html", S)),
    "section_responses": _st(
        ("response_id", L), ("ticker", S), ("year", I), ("cik", S), ("document_url", S),
        ("item", S), ("status_code", I), ("fetched_at", TS), ("body", S),
    ),
    "vector_cache": _st(
        ("text_sha256", S), ("model", S), ("vector", T.ArrayType(F32, True)), ("created_at", TS)
    ),
    "sentiment_outputs": _st(
        ("text_sha256", S), ("model", S), ("labels", T.ArrayType(S, True)),
        ("logits", T.ArrayType(F32, True)),
    ),
    "prices": _st(
        ("ticker", S), ("date", DT), ("open", D), ("high", D), ("low", D), ("close", D),
        ("adj_close", D), ("volume", L), ("dividends", D), ("stock_splits", D), ("fetched_at", TS),
    ),
    "market_index": _st(
        ("symbol", S), ("date", DT), ("open", D), ("high", D), ("low", D), ("close", D),
        ("adj_close", D), ("volume", L),
    ),
    "risk_free": _st(("date", DT), ("close", D)),
    "factors": _st(
        ("period", S), ("mkt_rf", D), ("smb", D), ("hml", D), ("rmw", D), ("cma", D), ("rf", D)
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Landed:
    """Attribute access to the landed tables of one data folder.

    ``Landed(spark, path).section_responses`` reads that table lazily.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_landed(self.spark, self.data_dir, name)
