"""Novelty against the previous filing, and nearest earlier disclosures.

Both compare sentence vectors with blocked matrix products inside
``cogroup().applyInPandas`` tasks, so no sentence pair ever becomes a row.
Large filings are split into chunks of current sentences, each chunk
receiving its own copy of the previous filing's vectors, which bounds the
work of any one task by the chunk size rather than by the filing size.
"""

from __future__ import annotations

import functools
import math
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import ship_by_value, store

ship_by_value(sys.modules[__name__])

DEFAULT_CHUNK = 2048
_COL_BLOCK = 4096


def _fresh(*cols):
    """Re-aliased columns, so both sides of a self-cogroup have distinct lineage."""
    out = []
    for c in cols:
        src, dst = c if isinstance(c, tuple) else (c, c)
        out.append(F.col(src).alias(dst))
    return out


def previous_filing(sentences: DataFrame) -> DataFrame:
    """Each (ticker, year) with sentences paired with the same ticker's
    greatest smaller year with sentences; gaps are bridged."""
    keys = sentences.select("ticker", "year").distinct()
    w = Window.partitionBy("ticker").orderBy("year")
    return keys.withColumn("previous_year", F.lag("year").over(w))


def _unit_rows(m: np.ndarray) -> np.ndarray:
    n = np.linalg.norm(m, axis=1, keepdims=True)
    with np.errstate(invalid="ignore", divide="ignore"):
        u = np.where(n > 0, m / np.where(n > 0, n, 1.0), 0.0)
    return u


def _stack(vectors) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=np.float64) for v in vectors])


def max_cosine(current: np.ndarray, previous: np.ndarray) -> np.ndarray:
    """Row-wise maximum cosine of ``current`` against all of ``previous``,
    computed in column blocks; a zero vector has cosine 0 with everything."""
    cu = _unit_rows(current)
    best = np.full(cu.shape[0], -np.inf)
    for s in range(0, previous.shape[0], _COL_BLOCK):
        pu = _unit_rows(previous[s:s + _COL_BLOCK])
        best = np.maximum(best, (cu @ pu.T).max(axis=1))
    return best


NOVELTY_SCHEMA = T.StructType([
    T.StructField("sentence_uid", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("year", T.ShortType()),
    T.StructField("novelty_score", T.FloatType()),
])


def _novelty_kernel(cur: pd.DataFrame, prev: pd.DataFrame) -> pd.DataFrame:
    if cur.empty:
        return pd.DataFrame(columns=[f.name for f in NOVELTY_SCHEMA.fields])
    out = pd.Series(np.nan, index=cur.index, dtype="float64")
    has = cur["vector"].notna()
    if has.any() and not prev.empty:
        pv = prev["vector"][prev["vector"].notna()]
        plen = pv.map(len)
        clen = cur["vector"][has].map(len)
        for d in sorted(set(clen.unique()) & set(plen.unique())):
            ci = clen.index[clen == d]
            P = _stack(pv[plen == d])
            C = _stack(cur.loc[ci, "vector"])
            nov = np.clip(1.0 - max_cosine(C, P), 0.0, 1.0)
            nov[nov < 1e-9] = 0.0
            out.loc[ci] = nov
    return pd.DataFrame({
        "sentence_uid": cur["sentence_uid"].values,
        "ticker": cur["ticker"].values,
        "year": cur["year"].astype("int16").values,
        "novelty_score": out.astype("float32").values,
    })


def sentence_novelty(with_vectors: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Per sentence: 1 - max cosine against every sentence vector of the same
    ticker's previous filing with the same length, clipped to [0, 1], as float.

    NULL for a first filing, a missing vector or no comparable previous
    vector.  ``with_vectors`` holds sentence_uid, ticker, year, sentence_idx
    and vector.
    """
    base = with_vectors.select("sentence_uid", "ticker", "year", "sentence_idx", "vector")
    prev = previous_filing(base)
    cur = base.join(prev, ["ticker", "year"], "left").withColumn(
        "chunk", (F.col("sentence_idx") / F.lit(chunk)).cast("int")
    )
    # one copy of the previous filing's vectors per chunk of the current filing
    chunks = cur.groupBy("ticker", "year", "previous_year").agg(F.max("chunk").alias("_maxc")).where(
        F.col("previous_year").isNotNull()
    )
    fan = chunks.select(
        "ticker", F.col("previous_year").alias("_py"), F.col("year").alias("_cy"),
        F.explode(F.sequence(F.lit(0), F.col("_maxc"))).alias("chunk"),
    )
    pv = base.where(F.col("vector").isNotNull()).select(
        "ticker", F.col("year").alias("_py"), "vector"
    )
    prev_rep = pv.join(fan, ["ticker", "_py"]).select(
        *_fresh("ticker", ("_cy", "year"), "chunk", "vector")
    )
    return (
        cur.select(*_fresh("ticker", "year", "chunk", "sentence_uid", "vector"))
        .groupBy("ticker", "year", "chunk")
        .cogroup(prev_rep.groupBy("ticker", "year", "chunk"))
        .applyInPandas(_novelty_kernel, NOVELTY_SCHEMA)
    )


_QUERY_CHUNK = 1024
#: Lists that a query is copied to in one pass, at most, while all queries are searching.
_PASS_LISTS = 32
#: Queries that are scored against a block of candidates, as a multiple of its most rows.
_QUERY_BLOCKS = 4
#: Allowance for rounding wherever a cosine is compared with a bound.
_SLACK = 1e-9
_NO_LIMIT = 2**31 - 1


def _unit_matrix(vectors) -> np.ndarray:
    """Unit rows of an Arrow column of vectors that have one length."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False) if isinstance(vectors, pa.Array) else pc.list_flatten(vectors).to_numpy()
    n = len(vectors)
    return _unit_rows(flat.astype(np.float64).reshape(n, len(flat) // n if n else 0))


def _topk_rows(sims: np.ndarray, k: int, bar: np.ndarray):
    """Row-wise top ``k`` entries of ``sims`` that reach the row's ``bar``, by value
    (rounded to 12 places) descending, ties by smaller column index (columns are in
    uid order).  Only entries that can be among them are rounded and sorted."""
    low = bar - _SLACK
    free = np.flatnonzero(low < -1)
    if len(free):
        kk = min(k, sims.shape[1])
        low[free] = np.partition(sims[free], sims.shape[1] - kk, axis=1)[:, sims.shape[1] - kk] - _SLACK
    rows, cols = np.nonzero(sims >= low[:, None])
    vals = np.round(sims[rows, cols], 12)
    fits = np.isfinite(vals) & (vals >= bar[rows])
    rows, cols, vals = rows[fits], cols[fits], vals[fits]
    order = np.lexsort((cols, -vals, rows))
    rows, cols, vals = rows[order], cols[order], vals[order]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left") < k
    return rows[keep], cols[keep], vals[keep]


FOUND = "query string, far double, match_uid string"


def _search_factory(k: int):
    """Scores a block of queries against a block of one list's candidates."""
    def search(q: pa.Table, c: pa.Table) -> pa.Table:
        outs = [(np.array([], object), np.array([], np.float64), np.array([], object))]
        if q.num_rows and c.num_rows:
            c = c.sort_by("sentence_uid")
            uid, cy, C = c["sentence_uid"].to_numpy(), c["year"].to_numpy(), _unit_matrix(c["vector"])
            name, qy, bar, V = q["query"].to_numpy(), q["year"].to_numpy(), q["bar"].to_numpy(), q["vector"].combine_chunks()
            for year in np.unique(qy):
                earlier = np.flatnonzero(cy < year)
                asked = np.flatnonzero(qy == year)
                if len(earlier) == 0:
                    continue
                E = C[earlier].T
                for s in range(0, len(asked), _QUERY_CHUNK):
                    rows = asked[s:s + _QUERY_CHUNK]
                    sims = _unit_matrix(V.take(pa.array(rows))) @ E
                    # a vector with an infinite entry has no cosine
                    sims[np.isnan(sims)] = -np.inf
                    r, col, val = _topk_rows(sims, k, bar[rows])
                    outs.append((name[rows[r]], 0.0 - val, uid[earlier[col]]))
        names, far, uids = (np.concatenate(x) for x in zip(*outs))
        return pa.table({"query": pa.array(names, pa.string()), "far": far, "match_uid": pa.array(uids, pa.string())})

    return search


def _bar_factory(k: int):
    """Finds how near the ``k``-th best match of each query of a block is within that block.

    That is its ``bar``: what is further away can't be among its ``k`` best matches.
    With fewer than ``k`` candidates it is -2, which everything reaches.
    """
    def bars(t: pa.Table) -> pa.Table:
        year, U = t["year"].to_numpy(), _unit_matrix(t["vector"])
        asks = np.flatnonzero(t["nth"].to_numpy() == 1)
        bar = np.full(len(year), -2.0)
        for y in np.unique(year[asks]):
            E = U[year < y].T
            if E.shape[1] < k:
                continue
            mine = asks[year[asks] == y]
            for s in range(0, len(mine), _QUERY_CHUNK):
                rows = mine[s:s + _QUERY_CHUNK]
                sims = U[rows] @ E
                sims[np.isnan(sims)] = -np.inf
                kth = np.round(np.partition(sims, E.shape[1] - k, axis=1)[:, E.shape[1] - k], 12)
                bar[rows] = np.where(np.isfinite(kth), kth, -2.0)
        return t.select(["query", "year", "vector", "list"]).append_column("bar", pa.array(bar)).take(pa.array(asks))

    return bars


def _file_factory(centres: np.ndarray, dims: int):
    """Adds each vector's ``list``: that of its nearest centre, one more for vectors
    without a direction, and ``-length - 1`` for vectors of another length."""
    def file(batches):
        for b in batches:
            size = pc.list_value_length(b["vector"]).to_numpy(zero_copy_only=False)
            lists = (-size - 1).astype(np.int32)
            main = np.flatnonzero(size == dims)
            for s in range(0, len(main), _QUERY_CHUNK):
                rows = main[s:s + _QUERY_CHUNK]
                u = _unit_matrix(b["vector"].take(pa.array(rows)))
                directed = np.isfinite(u).all(axis=1) & u.any(axis=1)
                lists[rows] = np.where(directed, np.argmax(np.nan_to_num(u) @ centres.T, axis=1), len(centres))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(lists)], [*b.schema.names, "list"])
    return file


def _choose_factory(centres: np.ndarray, width: int):
    """Sets ``lists`` to the next lists, at most ``width``, that may hold a match as good
    as the query's k-th best so far (``bar``).

    A list holds what is nearer to its centre than to any other.  The plane halfway
    between two centres therefore bounds the cosine of a query on one side with all
    vectors on the other.  Lists are taken by the distance of their centre from the
    query's own list; ``seen`` tells how far in that order a query has come.
    """
    n = len(centres)
    orders: dict[int, np.ndarray] = {}

    def order(own: int) -> np.ndarray:
        if own not in orders:
            near = np.argsort(-(centres @ centres[own]), kind="stable") if own < n else np.arange(n)
            orders[own] = np.append(near[near != own], [n] if own < n else []).astype(np.int32)
        return orders[own]

    def choose(batches):
        for b in batches:
            own, bar = b["list"].to_numpy(), b["bar"].to_numpy()
            seen, left = b["seen"].to_numpy().copy(), b["left"].to_numpy().copy()
            lists = [[]] * len(own)
            active = np.flatnonzero((own >= 0) & (seen < n) & (left > 0))
            for s in range(0, len(active), _QUERY_CHUNK):
                rows = active[s:s + _QUERY_CHUNK]
                mine, at = own[rows], np.arange(len(rows))
                directed = mine < n
                home = centres[np.minimum(mine, n - 1)]
                sims = np.nan_to_num(_unit_matrix(b["vector"].take(pa.array(rows)))) @ centres.T
                apart = np.sqrt(np.maximum(2.0 - 2.0 * (home @ centres.T), 1e-12))
                beyond = np.clip((sims[at, np.minimum(mine, n - 1)][:, None] - sims) / apart, 0.0, 1.0)
                best = np.where(directed[:, None], np.sqrt(1.0 - beyond * beyond), 0.0)
                may = np.column_stack([best, np.zeros(len(rows))]) >= bar[rows][:, None] - _SLACK
                may[at, mine] = False
                found, cols = np.nonzero(may)
                ends = np.searchsorted(found, np.arange(len(rows) + 1))
                for i, row in enumerate(rows):
                    most = min(width, left[row])
                    if seen[row] == 0 and ends[i + 1] - ends[i] <= most:
                        lists[row], seen[row] = cols[ends[i]:ends[i + 1]].tolist(), n
                    else:
                        rest = order(int(mine[i]))[seen[row]:]
                        hits = np.flatnonzero(may[i, rest])
                        lists[row] = rest[hits[:most]].tolist()
                        seen[row] = seen[row] + hits[most - 1] + 1 if len(hits) > most else n
                    left[row] -= len(lists[row])
            new = {"seen": pa.array(seen), "left": pa.array(left), "lists": pa.array(lists, pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_arrays([new.get(c, b[c]) for c in b.schema.names], b.schema.names)
    return choose


def _list_centres(v: DataFrame, dims: int, n: int, nlist: int, seed: int) -> np.ndarray:
    """Unit centres of at most ``nlist`` lists.

    They only route searches, so k-means is fitted on some 50 different vectors a list;
    every vector is filed, wherever the centres lie.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Normalizer
    from pyspark.ml.functions import array_to_vector

    if nlist == 1 or dims == 0:
        return np.eye(1, dims)
    parts = max(1, n // (50 * nlist))
    part = v.where((F.size("vector") == dims) & (F.pmod(F.xxhash64("vector", F.lit(seed)), F.lit(parts)) == 0))
    part = part.where(F.exists("vector", lambda x: x != 0) & ~F.exists("vector", lambda x: F.abs(x) == float("inf")))
    feats = Normalizer(inputCol="_v", outputCol="features").transform(part.select("vector").distinct().select(array_to_vector("vector").alias("_v"))).persist()
    try:
        if feats.isEmpty():
            return np.eye(1, dims)
        km = KMeans(k=nlist, seed=seed, maxIter=5, initMode="random").fit(feats)
    finally:
        feats.unpersist()
    centres = _unit_rows(np.array([np.asarray(c, dtype=np.float64) for c in km.clusterCenters()]))
    return np.unique(centres[centres.any(axis=1)], axis=0)


def _nearest_earlier(with_vectors: DataFrame, k: int, nlist: int | None, nprobe: int | None, block_rows: int, seed: int) -> DataFrame:
    """The ``k`` nearest earlier sentences of each sentence, through an inverted-file index.

    Sentences of a year with equal vectors have equal matches, so one of them searches,
    and only the ``k`` with the smallest uids can be matches.  The list that a query is
    filed under tells how near its ``k``-th best match is at least.  The query is then
    copied to that list and to those that may hold something as near, in passes, until
    none is left or it has searched ``nprobe`` lists.  What a pass shuffles is bounded by
    ``_PASS_LISTS`` copies of the queries; lists are split into blocks of at most
    ``block_rows`` rows.
    """
    alike = Window.partitionBy("vector", "year").orderBy("sentence_uid")
    v = store(with_vectors.where(F.col("vector").isNotNull()).select(
        "sentence_uid", "year", "vector", F.first("sentence_uid").over(alike).alias("query"), F.row_number().over(alike).alias("nth")), "similar")
    top = v.groupBy(F.size("vector").alias("d")).agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), F.desc("d")).first()
    if top is None:
        return v.select("sentence_uid", F.lit(1).alias("rank"), F.col("sentence_uid").alias("match_uid"), F.lit(0.0).alias("cosine"))
    dims, n = int(top["d"]), int(top["count"])
    if nlist is None:
        # Long lists: the first one shows nearly how near the matches are, and few others reach as near.
        nlist = 1 if n <= block_rows else math.ceil(2 * n / block_rows)
    centres = _list_centres(v, dims, n, max(1, min(nlist, n)), seed)
    rows = v.where(F.col("nth") <= k)
    index = store(rows.mapInArrow(_file_factory(centres, dims), T.StructType([*rows.schema.fields, T.StructField("list", T.IntegerType())])), "similar")
    # One row per list: bounded by nlist plus the odd vector lengths.
    csize = index.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("_cs"))

    block = F.pmod(F.xxhash64("sentence_uid"), F.col("_cs")).cast("int").alias("sub")
    near = index.join(F.broadcast(csize), "list").select("query", "year", "vector", "nth", "list", block).groupBy("list", "sub").applyInArrow(
        _bar_factory(k), T.StructType([*index.select("query", "year", "vector", "list").schema.fields, T.StructField("bar", T.DoubleType())]))
    # Nothing is earlier than the first year.
    near = near.where(F.col("year") > index.agg(F.min("year")).first()[0])
    # Vectors without a direction are as near to one list as to another; they are few.
    limit = F.when(F.col("list") == len(centres), _NO_LIMIT).otherwise((nprobe or _NO_LIMIT) - 1)
    state = near.select("*", F.lit(0).alias("seen"), limit.cast("int").alias("left"), F.array("list").alias("lists"))
    width = min(_PASS_LISTS, len(centres) + 1)
    state = store(state.mapInArrow(_choose_factory(centres, width), state.schema), "similar")
    more = (F.col("list") >= 0) & (F.col("seen") < len(centres)) & (F.col("left") > 0)
    total = state.count()
    asking = state.withColumn("lists", F.concat(F.array("list"), "lists"))
    passes = []
    while True:
        asked = asking.select("query", "year", "vector", "bar", F.explode("lists").alias("list"))
        qsize = asked.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / (_QUERY_BLOCKS * block_rows)).cast("int").alias("_qs"))
        sizes = F.broadcast(csize.join(qsize, "list"))
        cand = index.join(sizes, "list").select(
            *_fresh("sentence_uid", "year", "vector", "list"), block,
            F.explode(F.sequence(F.lit(0), F.col("_qs") - 1)).alias("qb"),
        )
        qry = asked.join(sizes, "list").select(
            *_fresh("query", "year", "vector", "bar", "list"),
            F.pmod(F.xxhash64("query", F.lit(seed)), F.col("_qs")).cast("int").alias("qb"),
            F.explode(F.sequence(F.lit(0), F.col("_cs") - 1)).alias("sub"),
        )
        found = qry.groupBy("list", "sub", "qb").cogroup(cand.groupBy("list", "sub", "qb")).applyInArrow(_search_factory(k), FOUND)
        state = state.where(more)
        searching = state.count()
        if not searching:
            passes.append(found)
            break
        passes.append(store(found, "similar"))
        best = _best_of(passes, k).select("query", F.when(F.size("best") == k, -F.element_at("best", k)["far"]).alias("_bar"))
        state = state.join(best, "query", "left").withColumn("bar", F.greatest("bar", "_bar")).drop("_bar")
        # The fewer queries are left, the more lists each may search at once.
        width = min(_PASS_LISTS * total // searching, len(centres) + 1)
        state = asking = store(state.mapInArrow(_choose_factory(centres, width), state.schema), "similar")

    return v.select("sentence_uid", "query").join(_best_of(passes, k), "query").select("sentence_uid", F.posexplode("best").alias("rank", "m")).select(
        "sentence_uid", (F.col("rank") + 1).alias("rank"), "m.match_uid", (0.0 - F.col("m.far")).alias("cosine"))


def _best_of(passes: list[DataFrame], k: int) -> DataFrame:
    """Each query's ``k`` best matches of all passes, best first."""
    found = functools.reduce(DataFrame.union, passes).groupBy("query").agg(F.collect_list(F.struct("far", "match_uid")).alias("_all"))
    return found.select("query", F.slice(F.sort_array("_all"), 1, k).alias("best"))


def similar_disclosures(with_vectors: DataFrame, k: int = 5, block_rows: int = 20_000) -> DataFrame:
    """For each sentence, the ``k`` most similar sentences of earlier years (any
    ticker) by cosine, ties by candidate uid, ranked from 1.

    Exact: a list of the index is left out only where no vector in it can be as near as
    the matches found.  With vectors of few effective dimensions that leaves a few
    lists per query; in the worst case every pair is scored, pass by pass.
    """
    return _nearest_earlier(with_vectors, k, None, None, block_rows, 42)


def similar_disclosures_approx(with_vectors: DataFrame, k: int = 5, nlist: int | None = None,
                               nprobe: int | None = None, block_rows: int = 20_000,
                               seed: int = 42) -> DataFrame:
    """Approximate :func:`similar_disclosures` for large query sets.

    A query searches at most ``nprobe`` (default 2 sqrt(nlist)) of the ``nlist`` lists
    (default sqrt(n)), so matches filed in further ones can be missed.  Every returned
    cosine is exact.  Output as :func:`similar_disclosures`.
    """
    if nprobe is None:
        lists = nlist or math.sqrt(with_vectors.where(F.col("vector").isNotNull()).count())
        nprobe = max(1, math.ceil(2 * math.sqrt(lists)))
    return _nearest_earlier(with_vectors, k, nlist, nprobe, block_rows, seed)
