"""Section-extraction responses: acceptance, the current text per filing, revisions.

Responses are reduced with grouped ``max_by`` aggregations instead of a
ranking window: partial aggregation keeps only the best row per key in each
map task, so a key re-delivered many times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import text as tx

RISK_ITEM = "1A"
MDA_ITEM = "7"


def _recency() -> F.Column:
    return F.struct(F.col("fetched_at"), F.col("response_id"))


def accepted_flag(status_col: str = "status_code", body_col: str = "body") -> F.Column:
    """A response is accepted when its status is 200 and its body is not blank."""
    return (F.col(status_col) == 200) & ~tx.is_blank(F.col(body_col))


def section_acceptance(responses: DataFrame, item: str = RISK_ITEM) -> DataFrame:
    """One row per (document_url, item) with any response for ``item``.

    accepted: an accepted row exists; text: the latest accepted body (ties by
    greatest response_id); attempts: all rows; last_status: status of the
    latest row overall.
    """
    r = responses.where(F.col("item") == item).withColumn("_acc", accepted_flag())
    return r.groupBy("document_url", "item").agg(
        F.max(F.col("_acc").cast("int")).cast("boolean").alias("accepted"),
        F.max_by(F.col("body"), F.when(F.col("_acc"), _recency())).alias("text"),
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.col("status_code"), _recency()).alias("last_status"),
    )


def acceptance_history(responses: DataFrame, item: str | None = None) -> DataFrame:
    """Every extraction response with its fate, to audit retries and re-extractions.

    One row per response (all items, or ``item`` only): usable (status 200
    and a non-blank body), accepted (its text is the one
    ``section_acceptance`` attaches), latest (the newest response of its
    (document_url, item), ties by greatest response_id) and outcome:
    'accepted', 'superseded' (usable but replaced by a later usable one),
    'failed' (status other than 200) or 'empty' (status 200, blank body).

    The winning ids come from a grouped ``max_by`` that combines map-side and
    are flagged back through a join on the unique response_id, so a document
    retried many times is never gathered into one task.
    """
    r = responses if item is None else responses.where(F.col("item") == item)
    # Bodies are reduced to their length here, so no text is shuffled.
    r = r.select(
        "document_url", "item", "response_id", tx.norm_ticker(F.col("ticker")).alias("ticker"), "year",
        "fetched_at", "status_code", F.length("body").alias("body_chars"), accepted_flag().alias("usable"),
    )
    win = r.groupBy("document_url", "item").agg(
        F.max_by(F.col("response_id"), F.when(F.col("usable"), _recency())).alias("_acc"),
        F.max_by(F.col("response_id"), _recency()).alias("_last"),
    )
    flags = (
        win.select(F.col("_acc").alias("response_id"), F.lit(True).alias("accepted"), F.lit(False).alias("latest"))
        .unionByName(win.select(F.col("_last").alias("response_id"), F.lit(False).alias("accepted"), F.lit(True).alias("latest")))
        .where(F.col("response_id").isNotNull())
        .groupBy("response_id").agg(F.max("accepted").alias("accepted"), F.max("latest").alias("latest"))
    )
    j = r.join(flags, "response_id", "left")
    acc = F.coalesce(F.col("accepted"), F.lit(False))
    outcome = (
        F.when(acc, "accepted").when(F.col("usable"), "superseded")
        .when(F.col("status_code") == 200, "empty").otherwise("failed")
    )
    return j.select(
        "document_url", "item", "response_id", "ticker", "year", "fetched_at", "status_code", "body_chars",
        "usable", acc.alias("accepted"), F.coalesce(F.col("latest"), F.lit(False)).alias("latest"),
        outcome.alias("outcome"),
    )


def current_section_text(responses: DataFrame, item: str = RISK_ITEM) -> DataFrame:
    """The accepted text of ``item`` per (trimmed upper-cased ticker, year).

    Among accepted rows the latest fetched_at wins, ties by greatest
    response_id.  Columns: ticker, year, cik, document_url, response_id,
    fetched_at, body.
    """
    r = (
        responses.where((F.col("item") == item) & accepted_flag())
        .withColumn("ticker", tx.norm_ticker(F.col("ticker")))
    )
    best = r.groupBy("ticker", "year").agg(
        F.max_by(
            F.struct("cik", "document_url", "response_id", "fetched_at", "body"), _recency()
        ).alias("w")
    )
    return best.select("ticker", "year", "w.*")


def sentence_count(body: F.Column) -> F.Column:
    """Number of sentences a section body yields under the sentence rules."""
    paras = tx.paragraphs(tx.clean_section_text(body))
    return F.aggregate(paras, F.lit(0), lambda acc, p: acc + F.size(tx.sentences(p)))


def late_section_revisions(responses: DataFrame, item: str = RISK_ITEM) -> DataFrame:
    """Filings whose accepted text was replaced by a different later extraction.

    One row per (ticker, year) with two or more distinct accepted bodies:
    first/last accepted fetch time, number of distinct bodies and the sentence
    count of the latest body minus that of the earliest.
    """
    r = (
        responses.where((F.col("item") == item) & accepted_flag())
        .withColumn("ticker", tx.norm_ticker(F.col("ticker")))
        .withColumn("_n", sentence_count(F.col("body")))
        .withColumn("_h", tx.sha256_hex(F.col("body")))
    )
    g = r.groupBy("ticker", "year").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.countDistinct("_h").alias("versions"),
        F.max_by("_n", _recency()).alias("_last_n"),
        F.min_by("_n", _recency()).alias("_first_n"),
    )
    return g.where(F.col("versions") >= 2).select(
        "ticker", "year", "first_fetched_at", "last_fetched_at", "versions",
        (F.col("_last_n") - F.col("_first_n")).cast("long").alias("sentence_delta"),
    )
