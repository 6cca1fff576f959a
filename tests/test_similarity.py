"""The approximate similarity search against the exact one."""

import math

from pyspark.sql import functions as F

from riskloom.plans import embeddings


def test_approx_recall_and_exact_cosines(spark, sf001):
    exact = embeddings.similar_disclosures(spark, sf001).collect()
    approx_df = embeddings.similar_disclosures_approx(spark, sf001)
    approx = approx_df.collect()
    assert len(exact) > 0 and len(approx) > 0
    want = {(r["sentence_uid"], r["match_uid"]) for r in exact}
    got = {(r["sentence_uid"], r["match_uid"]) for r in approx}
    recall = len(want & got) / len(want)
    assert recall >= 0.9, recall

    # every match is an earlier-year sentence with a vector, and its cosine is the true one
    vec = embeddings.sentences_with_vectors(spark, sf001).where(F.col("vector").isNotNull()).select(
        "sentence_uid", "year", "vector"
    )
    q = vec.select(F.col("sentence_uid"), F.col("year").alias("qy"), F.col("vector").alias("qv"))
    m = vec.select(F.col("sentence_uid").alias("match_uid"), F.col("year").alias("my"), F.col("vector").alias("mv"))
    j = approx_df.join(q, "sentence_uid").join(m, "match_uid").collect()
    assert len(j) == len(approx)
    for r in j:
        assert r["my"] < r["qy"]
        a, b = r["qv"], r["mv"]
        na, nb = math.sqrt(sum(x * x for x in a)), math.sqrt(sum(x * x for x in b))
        cos = 0.0 if na == 0 or nb == 0 else sum(x * y for x, y in zip(a, b)) / (na * nb)
        assert abs(cos - r["cosine"]) <= 1e-5

    # ranks run 1.. in descending cosine
    by_q = {}
    for r in approx:
        by_q.setdefault(r["sentence_uid"], []).append((r["rank"], r["cosine"]))
    for lst in by_q.values():
        lst.sort()
        assert [x[0] for x in lst] == list(range(1, len(lst) + 1))
        cs = [x[1] for x in lst]
        assert all(cs[i] >= cs[i + 1] for i in range(len(cs) - 1))


def _brute_topk(rows, k):
    """Plain nested loops: earlier-year candidates of the same length, cosine
    rounded to 12 places (zero vectors score 0), ties by smaller uid."""
    out = {}
    for uid, year, v in rows:
        cands = []
        for cu, cy, cv in rows:
            if cy >= year or len(cv) != len(v):
                continue
            na, nb = math.sqrt(sum(x * x for x in v)), math.sqrt(sum(x * x for x in cv))
            cos = 0.0 if na == 0 or nb == 0 else sum(x * y for x, y in zip(v, cv)) / (na * nb)
            cands.append((-round(cos, 12), cu))
        cands.sort()
        out[uid] = [(cu, -c) for c, cu in cands[:k]]
    return out


def test_exact_search_matches_brute_force(spark):
    import random

    from riskloom.operators import novelty

    # made-up vectors over four years: exact duplicates for ties, a zero vector,
    # a vector of another length and a first year with no earlier candidates
    rnd = random.Random(7)
    rows = []
    for i in range(60):
        year = 2018 + i % 4
        v = [rnd.uniform(-1, 1) for _ in range(4)]
        rows.append((f"s{i:03d}", year, v))
    rows.append(("dup_a", 2019, rows[2][2]))
    rows.append(("dup_b", 2019, rows[2][2]))
    rows.append(("zero", 2020, [0.0, 0.0, 0.0, 0.0]))
    rows.append(("short", 2021, [0.5, 0.5]))
    rows.append(("short_old", 2018, [0.1, 0.9]))
    df = spark.createDataFrame(rows, "sentence_uid string, year smallint, vector array<float>")
    # float32 storage is what the job sees
    stored = [(r["sentence_uid"], r["year"], list(r["vector"])) for r in df.collect()]
    want = _brute_topk(stored, 5)
    got = {}
    for r in novelty.similar_disclosures(df, k=5, block_rows=7).collect():
        got.setdefault(r["sentence_uid"], []).append((r["rank"], r["match_uid"], r["cosine"]))
    want = {u: m for u, m in want.items() if m}
    assert set(got) == set(want)
    for uid, matches in want.items():
        g = sorted(got[uid])
        assert [x[0] for x in g] == list(range(1, len(matches) + 1))
        assert [x[1] for x in g] == [m[0] for m in matches], uid
        for (_, _, cos), (_, wc) in zip(g, matches):
            assert abs(cos - wc) <= 1e-9


def test_copies_and_far_groups_are_searched_exactly_in_few_lists(spark):
    import random

    import numpy as np
    import pyarrow as pa

    from riskloom.operators import novelty

    # made-up vectors: eight far-apart groups, one vector that many sentences share, and zero vectors
    rnd = random.Random(3)
    rows = [(f"g{i:03d}", 2019 + i % 3, [float(i % 8 == j) + rnd.uniform(0, 0.1) for j in range(8)]) for i in range(120)]
    rows += [(f"c{i:02d}", 2019 + i % 3, rows[0][2]) for i in range(40)] + [(f"z{i}", 2019 + i % 3, [0.0] * 8) for i in range(9)]
    df = spark.createDataFrame(rows, "sentence_uid string, year smallint, vector array<float>")
    want = _brute_topk([(r["sentence_uid"], r["year"], list(r["vector"])) for r in df.collect()], 5)
    got = {}
    for r in novelty.similar_disclosures(df, k=5, block_rows=15).orderBy("sentence_uid", "rank").collect():
        got.setdefault(r["sentence_uid"], []).append(r["match_uid"])
    assert got == {u: [m[0] for m in found] for u, found in want.items() if found}

    # a query goes on to all lists without matches so far, and to none after near ones
    centres = np.eye(8)
    batch = pa.RecordBatch.from_pydict({
        "vector": pa.array([[1.0] + [0.0] * 7] * 2, pa.list_(pa.float32())), "list": pa.array([0, 0], pa.int32()), "bar": [0.9, -2.0],
        "seen": pa.array([0, 0], pa.int32()), "left": pa.array([99, 99], pa.int32()), "lists": pa.array([[0], [0]], pa.list_(pa.int32())),
    })
    (out,) = novelty._choose_factory(centres, 99)([batch])
    assert [sorted(x) for x in out["lists"].to_pylist()] == [[], [1, 2, 3, 4, 5, 6, 7, 8]]


def test_queries_are_copied_to_few_lists(spark, monkeypatch):
    import random

    from riskloom.operators import novelty

    # made-up vectors that differ in three directions
    rnd = random.Random(5)
    rows = [(f"s{i:04d}", 2018 + i % 3, [rnd.gauss(0, 1) for _ in range(3)]) for i in range(6000)]
    stored = []
    store = novelty.store
    monkeypatch.setattr(novelty, "store", lambda df, name: stored.append(store(df, name)) or stored[-1])
    found = novelty.similar_disclosures(spark.createDataFrame(rows, "sentence_uid string, year smallint, vector array<float>"), block_rows=600)
    assert found.count() == 5 * 4000
    states = [s for s in stored if "lists" in s.columns]
    # the first year has nothing to search; the others go on to less than two more lists on average
    assert states[0].count() == 4000
    assert sum(s.agg(F.sum(F.size("lists"))).first()[0] for s in states) < 2 * 4000
