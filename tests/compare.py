"""Row-set comparison of Spark results with DuckDB reference SQL."""

import datetime as dt
import math

import duckdb

TABLES = (
    "companies", "search_responses", "listing_pages", "index_pages", "section_responses",
    "vector_cache", "sentiment_outputs", "prices", "market_index", "risk_free", "factors",
)


def duck(path, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        # DuckDB returns a struct as a dict in field order; Spark returns a Row.
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_equal(spark_rows, duck_rows, digits=6):
    a = sorted((tuple(_norm(v, digits) for v in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(v, digits) for v in r) for r in duck_rows), key=repr)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
