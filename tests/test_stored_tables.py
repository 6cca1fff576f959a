"""Stored tables and reports survive reruns, empty batches and vanished filings."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import market, modeling
from riskloom.plans import disclosures
from riskloom.sources import sinks
from riskloom.sources.landed import SCHEMAS, Landed
from riskloom.streaming import features, prices, sentences


def bar(spark, ticker, close):
    day, at = dt.date(2020, 1, 2), dt.datetime(2020, 1, 3)
    values = {"ticker": ticker, "date": day, "fetched_at": at, "close": close, "open": close, "volume": 5}
    return spark.createDataFrame([tuple(values.get(f.name) for f in SCHEMAS["prices"])], SCHEMAS["prices"])


def test_price_batches_keep_other_rows_and_may_be_empty(spark, scratch):
    table, staging = f"{scratch}/prices", f"{scratch}/staging"
    for batch, rows in enumerate([bar(spark, "AAA", 1.0), bar(spark, "AAA", 1.0).limit(0), bar(spark, "BBB", 2.0)]):
        prices.upsert_batch(spark, rows, table, staging, batch)
    assert {r["ticker"] for r in prices.read_clean_prices(spark, table).collect()} == {"AAA", "BBB"}


def test_a_table_that_cannot_be_read_stops_the_batch(spark, scratch):
    with open(f"{scratch}/prices", "w") as file:
        file.write("made up for the test: not a table")
    with pytest.raises(Exception):
        prices.upsert_batch(spark, bar(spark, "AAA", 1.0), f"{scratch}/prices", f"{scratch}/staging", 0)


def test_a_filing_without_sentences_leaves_the_feature_table(spark, data_root, scratch):
    landed = Landed(spark, f"{data_root}/sf0.001")
    scored = features.scored_sentences(landed.section_responses, landed.sentiment_outputs, landed.vector_cache).cache()
    table, staging = f"{scratch}/features", f"{scratch}/staging"
    features.refresh_filing_features(spark, scored, table, staging)
    before = {(r["ticker"], r["year"]) for r in features.read_feature_table(spark, table).collect()}
    lost = min(before)
    rest = scored.where((F.col("ticker") != lost[0]) | (F.col("year") != lost[1]))
    features.refresh_filing_features(spark, rest, table, staging)
    assert {(r["ticker"], r["year"]) for r in features.read_feature_table(spark, table).collect()} == before - {lost}
    assert features.refresh_filing_features(spark, rest, table, staging) == 0


def test_archived_texts_come_back_whole(spark, scratch):
    # made-up texts with every kind of line break, control characters and outer white space
    first = [("AAA", 2020, " one\r\ntwo\rthree\n\n"), ("AAA", 2021, "\x00\ufeffé\u2028\x85\t"), ("BRK/B", 2020, "no break"), ("_A +%", 2020, "\ufefffirst"), (".", 2020, "x"), ("", 2020, "y")]
    kind = "ticker string, year int, body string"
    read = lambda: {(r["ticker"], r["year"]): r["text"] for r in sinks.read_section_archive(spark, scratch).collect()}
    for _ in range(2):
        sinks.archive_section_text(spark.createDataFrame(first, kind), scratch)
        assert read() == {(t, y): text for t, y, text in first}
    sinks.archive_section_text(spark.createDataFrame([("AAA", 2020, "later")], kind), f"file:{scratch}")
    assert read() == {(t, y): text for t, y, text in first} | {("AAA", 2020): "later"}
    assert "AAA_2020_10K_risk_factors_raw.txt" in os.listdir(scratch)


def test_every_filing_is_archived(spark, odd):
    expected = {(r["ticker"], r["year"]): r["body"] for r in disclosures.filing_texts(spark, odd).collect()}
    got = disclosures.filing_text_archive(spark, odd).collect()
    assert len(got) == len(expected) > 0
    assert {(r["ticker"], r["year"]): r["text"] for r in got} == expected


def test_reports_of_other_companies_stay(spark, scratch):
    kind = "ticker string, year int, top_risk_keywords array<struct<keyword:string,count:long>>"
    for ticker in ("AAA", "BBB"):
        sinks.write_trend_report(spark.createDataFrame([(ticker, 2020, [("risk", 2)])], kind), scratch)
    assert {r["ticker"] for r in spark.read.parquet(f"{scratch}/parquet").collect()} == {"AAA", "BBB"}


def test_folds_end_before_a_year_without_rows():
    assert [p[3] for p in modeling.fold_plan({*range(2009, 2015), 2016, 2017})] == [2014]
    assert modeling.fold_plan(set()) == []


def test_no_close_column_gives_no_risk_free_rate(spark):
    raw = spark.createDataFrame([(dt.date(2020, 1, 2),)], "date date")
    assert market.risk_free_rate(raw).count() == 0


def files_by_folder(table):
    return {folder: n for folder, _, names in os.walk(table) if (n := sum(x.endswith(".parquet") for x in names))}


def test_a_price_batch_writes_one_file_into_each_partition(spark, scratch):
    days = spark.range(400).select(F.expr("date_add(date'2020-06-01', int(id))").alias("date"))
    rows = bar(spark, "AAA", 1.0).drop("date").crossJoin(days).select(*SCHEMAS["prices"].fieldNames())
    prices.upsert_batch(spark, rows, f"{scratch}/prices", f"{scratch}/staging", 0)
    assert list(files_by_folder(f"{scratch}/prices").values()) == [1, 1]
    assert prices.read_clean_prices(spark, f"{scratch}/prices").count() == 400


def test_a_filing_is_stored_as_one_file(spark, scratch):
    # a made-up filing; its header and its sentences come from different tasks
    values = {"response_id": 1, "ticker": "AAA", "year": 2020, "item": "1A", "status_code": 200, "document_url": "u",
              "fetched_at": dt.datetime(2021, 1, 3), "body": "Our sales may fall because of strong competition. " * 60}
    schema = SCHEMAS["section_responses"]
    rows = spark.createDataFrame([tuple(values.get(f.name) for f in schema)], schema)
    sentences.ingest_batch(spark, rows, f"{scratch}/sentences", f"{scratch}/staging", 0)
    assert list(files_by_folder(f"{scratch}/sentences").values()) == [1]
    assert sentences.read_sentence_table(spark, f"{scratch}/sentences").count() > 0


def test_a_batch_writes_only_its_own_filings(spark, scratch):
    # made-up responses: AAA is extracted again later and has no sentences then, an older one of BBB comes late
    schema, text = SCHEMAS["section_responses"], "Our sales may fall because of strong competition. " * 3
    def ingest(number, ticker, day, body):
        values = {"response_id": number, "ticker": ticker, "year": 2020, "item": "1A", "status_code": 200, "document_url": "u", "fetched_at": dt.datetime(2021, 1, day), "body": body}
        sentences.ingest_batch(spark, spark.createDataFrame([tuple(values.get(f.name) for f in schema)], schema), f"{scratch}/table")
        files = {os.path.join(folder, x) for folder, _, names in os.walk(f"{scratch}/table") for x in names if x.endswith(".parquet")}
        return files, sorted(r["sentence_uid"] for r in sentences.read_sentence_table(spark, f"{scratch}/table").collect())

    first, _ = ingest(1, "AAA", 3, text)
    second, both = ingest(2, "BBB", 3, text)
    assert first < second and both == [f"{t}_2020_0_{i}" for t in ("AAA", "BBB") for i in range(3)]
    assert ingest(3, "BBB", 2, text * 2) == (second, both)
    third, left = ingest(4, "AAA", 4, "Not applicable.")
    assert second < third and left == both[3:]
    assert ingest(1, "AAA", 3, text) == (third, left)


def test_a_refresh_reads_its_sentences_once(spark, scratch):
    rows = [(t, y, f"{t}_{y}_{i}", i, f"Sentence {i}.", False, True, 0.5, [1.0, float(i)]) for t in ("AAA", "BBB") for y in (2020, 2021) for i in range(3)]
    kind = "ticker string, year smallint, sentence_uid string, sentence_idx int, sentence string, contains_risk boolean, contains_uncertainty boolean, sentiment_score float, vector array<float>"
    read = spark.sparkContext.accumulator(0)

    def count(_):
        read.add(1)
        return 2

    scored = spark.createDataFrame(rows, kind).withColumn("word_count", F.udf(count, "int")("sentence"))
    assert features.refresh_filing_features(spark, scored, f"{scratch}/features", f"{scratch}/staging", chunk_partitions=1) == 4
    assert read.value == len(rows)
