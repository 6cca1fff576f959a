import datetime as dt

from riskloom.functions import text as tx
from riskloom.operators.sentiment import with_sentiment
from riskloom.operators.vectors import attach_vectors, compact_vector_cache, dimension_report, vector_cache_misses


def test_dimension_report_by_hand(spark):
    # made-up cache rows: repeats, zero, NaN, infinite, NULL-element, empty and NULL vectors
    t = dt.datetime(2024, 1, 1)
    nan, inf = float("nan"), float("inf")
    rows = [
        ("h1", "m2", [1.0, 0.0], t),
        ("h1", "m2", [0.6, 0.8], t + dt.timedelta(days=1)),
        ("h2", "m2", [0.0, 0.0], t),
        ("h3", "m2", [nan, 0.0], t),
        ("h4", "m2", [inf, 0.0], t),
        ("h5", "m2", [None, 0.0], t),
        ("h6", "m2", None, t),
        ("h7", "m1", [], t),
        ("h7", "m1", [0.5, 0.5, 0.5], t),
    ]
    df = spark.createDataFrame(rows, "text_sha256 string, model string, vector array<float>, created_at timestamp")
    got = {(r["model"], r["dims"]): tuple(r)[2:] for r in dimension_report(df).collect()}
    assert got == {
        ("m2", 2): (6, 5, 1, 3, 4, t + dt.timedelta(days=1)),
        ("m2", None): (1, 1, 0, 0, 0, t),
        ("m1", 0): (1, 1, 0, 0, 1, t),
        ("m1", 3): (1, 1, 0, 0, 1, t),
    }


def test_misses_count_every_use_of_a_text(spark):
    # made-up sentences: one cached, one with only unusable vectors, one cached by another model
    rows = [("Known.", "AAA", 2019), ("Broken.", "BBB", 2020), ("Broken.", "CCC", 2018), ("Broken.", "AAA", 2020), ("Other.", "BBB", 2021)]
    sentences = spark.createDataFrame(rows, "sentence string, ticker string, year smallint")
    cached = [("Known.", "m2", [1.0]), ("Known.", "m2", [0.5]), ("Broken.", "m2", [float("nan")]), ("Broken.", "m2", None), ("Other.", "m1", [1.0])]
    cache = spark.createDataFrame(cached, "text string, model string, vector array<float>").withColumn("text_sha256", tx.sha256_hex("text"))
    got = vector_cache_misses(sentences, cache, "m2").drop("text_sha256").collect()
    assert sorted(map(tuple, got)) == [("Broken.", 3, "CCC", 2018), ("Other.", 1, "BBB", 2021)]


def test_a_cached_vector_is_shuffled_once(spark):
    # made-up cache rows: a later one wins, then the greater vector; other models and unusable vectors don't count
    t = dt.datetime(2024, 1, 1)
    later = t + dt.timedelta(days=1)
    rows = [
        ("One.", "m2", [9.0], t), ("One.", "m2", [1.0], later), ("One.", "m2", [2.0], later), ("One.", "m1", [7.0], later),
        ("Two.", "m2", [3.0], None), ("Two.", "m2", [float("nan")], later), ("Three.", "m1", [4.0], t),
    ]
    cache = spark.createDataFrame(rows, "text string, model string, vector array<float>, created_at timestamp").withColumn("text_sha256", tx.sha256_hex("text"))
    sentences = spark.createDataFrame([("One.",), ("One.",), ("Two.",), ("Three.",), (None,)], "sentence string")
    got = attach_vectors(sentences, cache, "m2")
    # The cache and the sentences are each spread by text hash, and nothing else is.
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted((r.sentence or "", r.vector) for r in got.collect()) == [("", None), ("One.", [2.0]), ("One.", [2.0]), ("Three.", None), ("Two.", [3.0])]
    best = {(r.text_sha256, r.model): r.vector for r in compact_vector_cache(cache).collect()}
    assert sorted(best.values()) == [[2.0], [3.0], [4.0], [7.0]]
    assert {r.model for r in compact_vector_cache(cache, "m2").collect()} == {"m2"}


def test_sentences_are_scored_by_the_hash_of_their_text(spark):
    # made-up sentences and cached outputs
    texts = ["Sales may fall.", "Sales may rise.", "", None]
    sentences = spark.createDataFrame([(str(i), x) for i, x in enumerate(texts)], "sentence_uid string, sentence string")
    known = spark.createDataFrame([(x,) for x in texts[:3]], "text string").withColumn("text_sha256", tx.sha256_hex("text"))
    tones = known.selectExpr("text_sha256", "'tone-fin-2' as model", "array('positive', 'negative', 'neutral') as labels", "array(float(length(text)), 14f, 0f) as logits")
    cache = known.selectExpr("text_sha256", "'enc-mini-v2' as model", "array(float(ascii(substr(text, 11)))) as vector", "timestamp'2024-01-01' as created_at")
    score = lambda s: attach_vectors(with_sentiment(s, tones), cache)
    short = score(tx.hashed_text(sentences))
    assert sorted((r.sentence_uid, r.sentence) for r in short.collect()) == [("0", "S"), ("1", "S"), ("2", ""), ("3", None)]
    columns = ["sentence_uid", "sentiment_score", "vector", "text_sha256"]
    assert short.select(columns).orderBy("sentence_uid").collect() == score(sentences).select(columns).orderBy("sentence_uid").collect()
