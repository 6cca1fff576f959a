"""Filling and replacing the vector cache, on sentences made up for the test."""

import datetime as dt
import random

import numpy as np
import pytest

from riskloom.operators import encoding
from riskloom.plans import embeddings
from riskloom.sources import versions

WORDS = [f"{a}{b}" for a in ("steel", "cyber", "credit", "supply", "labor", "climate") for b in ("risk", "cost", "loss", "gap")]


def sentence(rng):
    return " ".join(rng.choice(WORDS) for _ in range(8))


@pytest.fixture(scope="module")
def known(spark):
    """Texts whose vectors are sums of a vector for each word: alike if their words are."""
    rng, space = random.Random(1), np.random.default_rng(1)
    meaning = {w: space.standard_normal(6) for w in WORDS}
    texts = sorted({sentence(rng) for _ in range(500)})
    rows = [(t, (sum(meaning[w] for w in t.split()) / 8).tolist()) for t in texts]
    odd = [("no vector", None), ("nan", [float("nan")] * 6), ("zero", [0.0] * 6), ("short", [1.0, 2.0]), rows[0]]
    return rows, spark.createDataFrame(rows[:400] + odd, "sentence string, vector array<float>")


def test_vectors_of_texts_left_out_are_close_to_the_cached_ones(known):
    rows, table = known
    encoder = encoding.fitted_encoder(table)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    want, mean = unit(np.array([v for _, v in rows[400:]])), unit(unit(np.array([v for _, v in rows[:400]])).mean(axis=0))
    got = encoding.unit_rows(encoder.encode([t for t, _ in rows[400:]]))
    assert (got * want).sum(axis=1).mean() > max(0.8, (want @ mean).mean() + 0.2)
    assert np.array_equal(got[7], encoding.unit_rows(encoder.encode([rows[407][0]]))[0])
    assert encoding.fitted_encoder(table.limit(0)) is None


def test_a_stopped_fill_goes_on_and_a_second_one_stores_nothing(spark, scratch):
    texts = [(f"{i:064x}", f"text {i}") for i in range(40)] + [("f" * 64, "")]
    misses = spark.createDataFrame(texts, "text_sha256 string, sentence string")
    path = f"{scratch}/added"

    def failing(found):
        if "text 17" in found:
            raise ValueError("the model stopped")
        return np.ones((len(found), 3))

    with pytest.raises(Exception, match="the model stopped"):
        embeddings.fill_vector_cache(misses, path, encoding.Encoder("test", failing))
    before = {r.text_sha256 for r in spark.read.parquet(path).collect()}
    assert 0 < len(before) < len(texts)
    done = {t for h, t in texts if h in before}

    def resumed(found):
        assert not done & set(found), "encoded again"
        return np.array([[len(t), 0.0, float("nan")] for t in found])

    got = embeddings.fill_vector_cache(misses, path, encoding.Encoder("test", resumed)).collect()
    assert sorted(r.text_sha256 for r in got) == sorted(h for h, _ in texts)
    assert all(abs(np.linalg.norm(r.vector) - 1) < 1e-6 for r in got)
    done |= {t for _, t in texts}
    embeddings.fill_vector_cache(misses, path, encoding.Encoder("test", resumed))
    assert spark.read.parquet(path).count() == len(texts)
    assert [r.vector for r in embeddings.fill_vector_cache(misses, f"{scratch}/none", None).collect()] == [None] * len(texts)
    assert not versions.exists(spark, f"{scratch}/none")


def test_all_misses_get_a_vector(spark, sf001):
    got = embeddings.vector_cache_fill(spark, sf001).collect()
    assert {r.text_sha256 for r in got} == {r.text_sha256 for r in embeddings.vector_cache_misses(spark, sf001).collect()}
    assert {(r.model, len(r.vector)) for r in got} == {(encoding.FITTED_MODEL, 8)}


def test_readers_see_whole_versions_of_a_replaced_cache(spark, scratch):
    when = [dt.datetime(2024, 1, d) for d in (1, 2)]
    kind = "text_sha256 string, model string, vector array<float>, created_at timestamp"
    rows = [("a", "m", [1.0], when[0]), ("a", "m", [2.0], when[1]), ("b", "m", None, when[0]), ("b", "n", [3.0], when[0])]
    path = f"{scratch}/cache"
    assert versions.read_current(spark, path) is None
    first = embeddings.replace_vector_cache(spark.createDataFrame(rows, kind), path)
    assert sorted((r.text_sha256, r.model, r.vector) for r in first.collect()) == [("a", "m", [2.0]), ("b", "n", [3.0])]
    # A version whose write was stopped: rows, but no mark.
    first.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/v00000002-stopped")
    assert versions.read_current(spark, path).count() == 2
    more = versions.read_current(spark, path).drop("dims").union(spark.createDataFrame([("c", "m", [4.0], when[1])], kind))
    embeddings.replace_vector_cache(more, path)
    assert versions.read_current(spark, path).count() == 3 and first.count() == 2
