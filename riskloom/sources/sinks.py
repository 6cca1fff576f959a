"""Writers for the derived tables and reports.

Partitioned tables are written with dynamic partition overwrite, so a rerun
replaces exactly the partitions present in its input and leaves the others.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.sentences import SENTENCE_SCHEMA
from riskloom.session import ship_by_value

ship_by_value(sys.modules[__name__])

ARCHIVE_SUFFIX = "_10K_risk_factors_raw.txt"


def _dynamic(writer):
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def write_sentences(sentences: DataFrame, path: str) -> bool:
    """Write the sentence table as ZSTD Parquet partitioned by ticker and year.

    A rerun replaces only the ticker-years it carries.  Empty input writes
    no files.  Returns whether anything was written.
    """
    if sentences.isEmpty():
        return False
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in SENTENCE_SCHEMA.fields]
    out = sentences.select(*cols).repartition("ticker", "year")
    _dynamic(out.write).partitionBy("ticker", "year").option("compression", "zstd").parquet(path)
    return True


def read_sentences(spark: SparkSession, path: str, tickers=None, years=None, columns=None) -> DataFrame:
    """Read the sentence table back with its declared types.

    Partition columns are pruned by the ticker and year filters; files that
    cannot be read are skipped.
    """
    df = (
        spark.read.schema(SENTENCE_SCHEMA)
        .option("ignoreCorruptFiles", "true")
        .parquet(path)
    )
    if tickers is not None:
        df = df.where(F.col("ticker").isin(list(tickers)))
    if years is not None:
        df = df.where(F.col("year").isin([int(y) for y in years]))
    if columns is not None:
        df = df.select(*columns)
    return df


def archive_name(ticker: str, year: int) -> str:
    """The name of a filing's text file.  Characters of the ticker that a file
    name can't hold or begin with are percent-encoded."""
    name = quote(ticker or " ", safe="")
    if name[0] in "._":
        name = f"%{ord(name[0]):02X}{name[1:]}"
    return f"{name}_{year}{ARCHIVE_SUFFIX}"


def archive_section_text(filing_text: DataFrame, path: str, text_col: str = "body") -> None:
    """Archive each filing's uncleaned section text as one UTF-8 file in ``path``.

    ``filing_text`` has one row per ticker and year.  Tasks write the files; each
    takes its final name once it is whole, in place of an older text of the same
    filing.  Files of other filings stay.  ``path`` is a folder or URI that the
    executors share.
    """

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(path)
        files.create_dir(root)
        for batch in batches:
            for ticker, year, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                name = archive_name(ticker, year)
                part = f"{root}/.{uuid.uuid4().hex}"
                with files.open_output_stream(part, compression=None) as out:
                    out.write(text.encode())
                files.move(part, f"{root}/{name}")
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["stored"])

    rows = filing_text.select("ticker", "year", F.col(text_col).alias("text")).where("text is not null")
    rows.mapInArrow(store, "stored long").agg(F.sum("stored")).collect()


def read_section_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived section texts: ticker, year, file_name and text, one row per file."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}").load(path)
    name = F.element_at(F.split("path", "/"), -1)
    part = lambda k: F.regexp_extract("file_name", rf"^(.*)_(-?\d+){ARCHIVE_SUFFIX}$", k)
    return files.select(name.alias("file_name"), F.decode("content", "UTF-8").alias("text")).select(
        F.trim(F.url_decode(part(1))).alias("ticker"), part(2).cast("int").alias("year"), "file_name", "text"
    )


def write_trend_report(report: DataFrame, path: str) -> None:
    """Per-ticker trend reports: CSV with keywords as a JSON string, ZSTD
    Parquet without keywords, and JSON of year -> keyword -> count.  Reports of
    other tickers in the folder stay."""
    kw = F.col("top_risk_keywords")
    csv = report.withColumn(
        "top_risk_keywords", F.to_json(F.map_from_entries(F.transform(kw, lambda x: F.struct(x["keyword"], x["count"]))))
    )
    _dynamic(csv.write).partitionBy("ticker").option("header", "true").csv(f"{path}/csv")
    (_dynamic(report.drop("top_risk_keywords").write).partitionBy("ticker")
     .option("compression", "zstd").parquet(f"{path}/parquet"))
    by_year = report.groupBy("ticker").agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.col("year").cast("string"),
            F.map_from_entries(F.transform(kw, lambda x: F.struct(x["keyword"], x["count"]))),
        ))).alias("keywords_by_year")
    )
    _dynamic(by_year.write).partitionBy("ticker").json(f"{path}/json")


def write_parquet(df: DataFrame, path: str, partition_by=None, skip_empty: bool = True) -> bool:
    """Write ``df`` as ZSTD Parquet; empty input is skipped.

    With ``partition_by``, only the partitions present in ``df`` are replaced.
    """
    if skip_empty and df.isEmpty():
        return False
    w = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        w = _dynamic(w).partitionBy(*partition_by)
    w.parquet(path)
    return True


def write_json(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").json(path)
