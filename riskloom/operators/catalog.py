"""Filing catalog from landed search responses and fetched pages.

Search responses are flattened with ``from_json`` + ``explode``; listing and
index pages are parsed with regular-expression array expressions.  Choosing
one filing per company-year is a left join from the request grid to the
ranked search hits and listing rows: no per-request loop, and the grid is
generated per company row with ``explode(sequence())`` rather than a join.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions import html as hx
from riskloom.functions import text as tx

ANNUAL_FORM = "10-K"

FILING_ELEMENT = T.StructType([
    T.StructField(n, T.StringType()) for n in (
        "accessionNo", "cik", "ticker", "companyName", "formType", "filedAt",
        "periodOfReport", "linkToFilingDetails",
    )
])
SEARCH_BODY = T.StructType([
    T.StructField("filings", T.ArrayType(FILING_ELEMENT)),
    T.StructField("_corrupt", T.StringType()),
])

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _iso_date(s: F.Column) -> F.Column:
    """A 'YYYY-MM-DD' string as a date; NULL when it is not a valid date."""
    return F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def parse_search_bodies(responses: DataFrame) -> DataFrame:
    """Adds ``_parsed`` (the body as a struct) and ``valid_json``."""
    parsed = F.from_json(
        F.col("body"), SEARCH_BODY, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    )
    return responses.withColumn("_parsed", parsed).withColumn(
        "valid_json", F.col("_parsed").isNotNull() & F.col("_parsed._corrupt").isNull()
    )


def quarantined_responses(responses: DataFrame) -> DataFrame:
    """Search responses whose body is not valid JSON, kept whole for inspection."""
    return parse_search_bodies(responses).where(~F.col("valid_json")).drop("_parsed", "valid_json")


def search_filings(responses: DataFrame) -> DataFrame:
    """Every filing element of the valid responses, one row each.

    Columns: ticker (of the request, trimmed upper-cased), requested_year,
    response_id, fetched_at, accession_no, cik ('' when missing), form_type,
    filed_at (the raw string), filing_date (the date written before 'T'),
    filing_year, filed_instant, period_end, filing_detail_url.
    """
    p = parse_search_bodies(responses).where(F.col("valid_json"))
    e = p.select(
        tx.norm_ticker(F.col("ticker")).alias("ticker"),
        F.col("year").alias("requested_year"),
        "response_id", "fetched_at",
        F.explode("_parsed.filings").alias("f"),
    )
    d = _iso_date(F.substring_index(F.col("f.filedAt"), "T", 1))
    return e.select(
        "ticker", "requested_year", "response_id", "fetched_at",
        F.col("f.accessionNo").alias("accession_no"),
        F.coalesce(F.col("f.cik"), F.lit("")).alias("cik"),
        F.col("f.formType").alias("form_type"),
        F.col("f.filedAt").alias("filed_at"),
        d.alias("filing_date"),
        F.year(d).alias("filing_year"),
        F.expr("try_cast(f.filedAt AS TIMESTAMP)").alias("filed_instant"),
        _iso_date(F.col("f.periodOfReport")).alias("period_end"),
        F.col("f.linkToFilingDetails").alias("filing_detail_url"),
    )


def filing_search_hits(responses: DataFrame, form: str = ANNUAL_FORM, k: int = 10) -> DataFrame:
    """The ``k`` newest annual reports per (ticker, requested year).

    Elements need an accession number and a date; the form must equal
    ``form`` exactly and, when the request named a year, the filing year must
    equal it.  Repeated deliveries of a hit count once.  Newest means latest
    filedAt instant, ties by accession number ascending.
    """
    return top_hits(search_hit_candidates(responses, form), k)


HIT_KEYS = ("ticker", "requested_year", "accession_no")
HIT_VALUES = ("cik", "form_type", "filing_date", "filing_year", "filed_instant", "filing_detail_url")


def search_hit_candidates(responses: DataFrame, form: str = ANNUAL_FORM) -> DataFrame:
    """Every matching hit of the valid responses, one row per
    (ticker, requested_year, accession_no), with the fetched_at and
    response_id of the delivery it was taken from."""
    f = search_filings(responses).where(
        F.col("accession_no").isNotNull() & (F.col("accession_no") != "")
        & F.col("filing_date").isNotNull()
        & (F.col("form_type") == form)
        & (F.col("requested_year").isNull() | (F.col("filing_year") == F.col("requested_year")))
    )
    return latest_candidates(f)


def latest_candidates(f: DataFrame) -> DataFrame:
    """One row per hit key: the values of its latest delivery (latest
    fetched_at, ties by greatest response_id).  The reduction is associative,
    so stored candidates can be merged with new deliveries."""
    w = F.max_by(F.struct(*HIT_VALUES, "fetched_at", "response_id"), F.struct("fetched_at", "response_id"))
    return f.groupBy(*HIT_KEYS).agg(w.alias("w")).select(*HIT_KEYS, "w.*")


def top_hits(candidates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest candidates per (ticker, requested_year): latest filedAt
    instant, ties by accession number ascending."""
    w = Window.partitionBy("ticker", "requested_year").orderBy(
        F.col("filed_instant").desc_nulls_last(), F.col("accession_no")
    )
    top = candidates.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    return top.select(
        "ticker", "requested_year", "accession_no", "cik", "form_type", "filing_date",
        "filing_year", "filing_detail_url", (F.col("_rank") - 1).cast("int").alias("position"),
        "filed_instant",
    )


def filing_timeliness(responses: DataFrame, form: str = ANNUAL_FORM) -> DataFrame:
    """Days from period end to filing date per (ticker, accession number)."""
    f = search_filings(responses).where(
        (F.col("form_type") == form) & F.col("accession_no").isNotNull() & (F.col("accession_no") != "")
        & F.col("filing_date").isNotNull() & F.col("period_end").isNotNull()
    )
    g = f.groupBy("ticker", "accession_no").agg(
        F.max_by(F.struct("period_end", "filing_date"), F.struct("fetched_at", "response_id")).alias("w")
    )
    return g.select(
        "ticker", "accession_no", "w.period_end", "w.filing_date",
        F.datediff("w.filing_date", "w.period_end").cast("int").alias("days_to_file"),
    )


def pad_cik(c: F.Column) -> F.Column:
    """Digits of a CIK left-padded with zeros to 10; longer values kept whole;
    NULL for NULL or empty input."""
    d = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(d != "", F.when(F.length(d) < 10, F.lpad(d, 10, "0")).otherwise(d))


def latest_page_per_key(pages: DataFrame, keys) -> DataFrame:
    """One page per key: the latest fetched_at, ties by greatest page_id."""
    cols = [c for c in pages.columns if c not in keys]
    g = pages.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id")).alias("w")
    )
    return g.select(*keys, "w.*")


def company_cik(listing_pages: DataFrame) -> DataFrame:
    """CIK per (ticker, year) from the first 'CIK=' digits of the listing page."""
    p = latest_page_per_key(
        listing_pages.withColumn("ticker", tx.norm_ticker(F.col("ticker"))), ["ticker", "year"]
    )
    digits = F.regexp_extract(F.col("html"), r"CIK=(\d+)", 1)
    return p.select("ticker", "year", pad_cik(digits).alias("cik"))


def listing_filing_rows(listing_pages: DataFrame, form: str = ANNUAL_FORM, root: str = hx.SITE_ROOT) -> DataFrame:
    """Candidate annual-report rows of each listing page, numbered from 0.

    First ``tableFile2`` table, header row skipped; kept rows have 4+ cells,
    cell 0 equal to ``form``, a cell 3 date in the page's year and a link in
    cell 1.
    """
    table = hx.table_with_class(F.col("html"), "tableFile2")
    parsed = F.transform(
        F.filter(hx.rows(table), lambda _, i: i > 0),
        lambda r: F.struct(
            F.size(hx.cells(r)).alias("n"),
            hx.cell_text(F.get(hx.cells(r), 0)).alias("form"),
            hx.first_href(F.get(hx.cells(r), 1)).alias("href"),
            _iso_date(hx.cell_text(F.get(hx.cells(r), 3))).alias("date"),
        ),
    )
    kept = F.filter(
        parsed,
        lambda x: (x["n"] >= 4) & (x["form"] == form) & x["href"].isNotNull()
        & (F.year(x["date"]) == F.col("year")),
    )
    p = listing_pages.select(
        "page_id", tx.norm_ticker(F.col("ticker")).alias("ticker"), "year", "fetched_at",
        F.posexplode(kept).alias("position", "r"),
    )
    return p.select(
        "page_id", "ticker", "year", F.col("position").cast("int"),
        F.col("r.date").alias("filing_date"),
        hx.site_url(F.col("r.href"), root).alias("index_url"),
        "fetched_at",
    )


def primary_document(index_pages: DataFrame, form: str = ANNUAL_FORM, root: str = hx.SITE_ROOT) -> DataFrame:
    """Primary document link per index page url.

    First ``tableFile`` table; first row with 4+ cells, cell 3 text equal to
    ``form`` and a cell 2 link text ending in .htm/.html (any case).  Without
    one, the page url itself when it ends in '.htm'.
    """
    p = latest_page_per_key(index_pages, ["url"])
    table = hx.table_with_class(F.col("html"), "tableFile")
    parsed = F.transform(
        hx.rows(table),
        lambda r: F.struct(
            F.size(hx.cells(r)).alias("n"),
            hx.cell_text(F.get(hx.cells(r), 3)).alias("type"),
            hx.first_link_text(F.get(hx.cells(r), 2)).alias("text"),
            hx.first_href(F.get(hx.cells(r), 2)).alias("href"),
        ),
    )
    match = F.filter(
        parsed,
        lambda x: (x["n"] >= 4) & (x["type"] == form) & x["text"].rlike(r"(?i)\.html?$") & x["href"].isNotNull(),
    )
    href = F.get(match, 0)["href"]
    doc = F.coalesce(
        hx.resolve_against(href, F.col("url"), root),
        F.when(F.col("url").endswith(".htm"), F.col("url")),
    )
    return p.select("url", doc.alias("document_url")).withColumn(
        "xbrl_compliant", F.col("document_url").contains("/ix?doc=")
    )


def request_grid(companies: DataFrame, start_year: int = 2018, end_year: int | None = None) -> DataFrame:
    """(ticker, year) for every company and every year in [start, end]."""
    if end_year is None:
        end_year = _dt.date.today().year
    t = companies.select(tx.norm_ticker(F.col("ticker")).alias("ticker")).distinct()
    if end_year < start_year:
        return t.select("ticker", F.lit(None).cast("int").alias("year")).where(F.lit(False))
    return t.select("ticker", F.explode(F.sequence(F.lit(start_year), F.lit(end_year))).alias("year"))


def api_index_url(cik: F.Column, accession: F.Column, root: str = hx.SITE_ROOT) -> F.Column:
    """Index page URL of a search hit; NULL when the CIK or accession is empty."""
    c = F.regexp_replace(cik, r"^0+", "")
    a = F.regexp_replace(accession, "-", "")
    url = F.concat(F.lit(root + "/Archives/edgar/data/"), c, F.lit("/"), a, F.lit("/"), accession, F.lit("-index.htm"))
    return F.when((F.coalesce(cik, F.lit("")) != "") & (F.coalesce(accession, F.lit("")) != ""), url)


def filing_catalog(
    grid: DataFrame, hits: DataFrame, listing_rows: DataFrame, ciks: DataFrame, documents: DataFrame,
    root: str = hx.SITE_ROOT,
) -> DataFrame:
    """One filing per grid (ticker, year): the newest search hit ('api'), else
    the first listing row of the latest listing page ('scraping').

    A hit with an empty CIK keeps method 'api' and gets no index URL.
    """
    api = hits.where(F.col("position") == 0).select(
        "ticker", F.col("requested_year").alias("year"),
        F.lit("api").alias("method"), "accession_no", "cik", "filing_date",
        api_index_url(F.col("cik"), F.col("accession_no"), root).alias("index_url"),
    )
    latest = listing_rows.groupBy("ticker", "year").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )
    scr = (
        listing_rows.where(F.col("position") == 0)
        .join(latest, ["ticker", "year", "page_id"], "left_semi")
        .join(ciks, ["ticker", "year"], "left")
        .select(
            "ticker", "year", F.lit("scraping").alias("method"),
            F.lit(None).cast("string").alias("accession_no"), "cik", "filing_date", "index_url",
        )
    )
    chosen = (
        grid.join(api, ["ticker", "year"], "left")
        .join(
            scr.select("ticker", "year", *[F.col(c).alias("s_" + c) for c in
                                            ("method", "accession_no", "cik", "filing_date", "index_url")]),
            ["ticker", "year"], "left",
        )
    )
    use_api = F.col("method").isNotNull()
    pick = lambda c: F.when(use_api, F.col(c)).otherwise(F.col("s_" + c)).alias(c)
    cat = chosen.select(
        "ticker", "year", pick("method"), pick("accession_no"), pick("cik"), pick("filing_date"), pick("index_url")
    )
    docs = documents.select(F.col("url").alias("index_url"), "document_url")
    out = cat.join(docs, "index_url", "left")
    return out.select(
        "ticker", "year", "method", "accession_no", "cik", "filing_date", "index_url", "document_url",
        F.col("document_url").contains("/ix?doc=").alias("xbrl_compliant"),
    )


def filing_status(catalog: DataFrame, index_pages: DataFrame, acceptance: DataFrame, sentence_counts: DataFrame) -> DataFrame:
    """One outcome per grid row, set by the first stage that fails.

    ``acceptance`` is the item-1A section acceptance table; ``sentence_counts``
    holds (ticker, year, sentences).
    """
    pages = index_pages.select(F.col("url").alias("index_url")).distinct().withColumn("_page", F.lit(True))
    acc = acceptance.where(F.col("accepted")).select("document_url", F.lit(True).alias("_section"))
    j = (
        catalog.join(pages, "index_url", "left")
        .join(acc, "document_url", "left")
        .join(sentence_counts, ["ticker", "year"], "left")
    )
    err = (
        F.when(F.col("method").isNull(), "no filing")
        .when(F.col("index_url").isNull(), "no index url")
        .when(F.col("_page").isNull(), "no index page")
        .when(F.col("document_url").isNull(), "no document url")
        .when(F.col("_section").isNull(), "no section")
        .when(F.coalesce(F.col("sentences"), F.lit(0)) == 0, "no sentences")
    )
    j = j.withColumn("error", err)
    ok = F.col("error").isNull()
    return j.select(
        "ticker", "year", "cik",
        F.when(ok, "success").otherwise("failed").alias("status"),
        "method", "error",
        F.when(ok, F.col("sentences")).otherwise(F.lit(0)).cast("long").alias("sentences"),
        "xbrl_compliant",
    )


def company_run_summary(status: DataFrame, run_ts=None) -> DataFrame:
    """Per ticker: requested, succeeded and analysed years, sentences and methods."""
    ok = F.col("status") == "success"
    g = status.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("years_requested"),
        F.count_if(ok).alias("years_processed_successfully"),
        F.count_if(ok & (F.col("sentences") > 0)).alias("years_with_data_for_analysis"),
        F.sort_array(F.collect_list(F.when(ok, F.col("year")))).alias("years_covered_success"),
        F.coalesce(F.sum(F.when(ok, F.col("sentences"))), F.lit(0)).cast("long").alias("total_sentences_success"),
        F.map_from_entries(F.collect_list(F.when(ok, F.struct(F.col("year"), F.col("method"))))).alias("methods_used"),
    )
    ts = F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")
    return g.select(
        "ticker",
        F.when(F.col("years_processed_successfully") > 0, "success").otherwise("failed").alias("status"),
        "years_requested", "years_processed_successfully", "years_with_data_for_analysis",
        "total_sentences_success",
        (F.col("years_with_data_for_analysis") > 0).alias("analysis_performed"),
        F.col("years_covered_success").cast("array<int>"),
        F.col("methods_used").cast("map<int,string>"),
        ts.alias("last_updated"),
    )


def batch_run_summary(summary: DataFrame) -> DataFrame:
    """Company and year totals of a run with success rates (1 dp, 0 on zero)."""
    from riskloom.functions.numeric import round_half_even

    g = summary.agg(
        F.count(F.lit(1)).alias("companies"),
        F.count_if(F.col("status") == "success").alias("companies_succeeded"),
        F.coalesce(F.sum("years_requested"), F.lit(0)).cast("long").alias("years_requested"),
        F.coalesce(F.sum("years_processed_successfully"), F.lit(0)).cast("long").alias("years_succeeded"),
        F.coalesce(F.sum("total_sentences_success"), F.lit(0)).cast("long").alias("total_sentences"),
    )
    rate = lambda a, b: F.coalesce(round_half_even(F.try_divide(F.col(a) * 100.0, F.col(b)), 1), F.lit(0.0))
    return g.select(
        "companies", "companies_succeeded", rate("companies_succeeded", "companies").alias("company_success_rate"),
        "years_requested", "years_succeeded", rate("years_succeeded", "years_requested").alias("year_success_rate"),
        "total_sentences",
    )


def cik_reconciliation(companies: DataFrame, hits: DataFrame, ciks: DataFrame, responses: DataFrame) -> DataFrame:
    """Per ticker, the CIKs seen across the company list, search hits, listing
    pages and extraction responses, compared after zero-padding."""
    src = [
        companies.select(tx.norm_ticker(F.col("ticker")).alias("ticker"), pad_cik(F.col("cik")).alias("cik"), F.lit(0).alias("src")),
        hits.select("ticker", pad_cik(F.col("cik")).alias("cik"), F.lit(1).alias("src")),
        ciks.select("ticker", pad_cik(F.col("cik")).alias("cik"), F.lit(2).alias("src")),
        responses.select(tx.norm_ticker(F.col("ticker")).alias("ticker"), pad_cik(F.col("cik")).alias("cik"), F.lit(3).alias("src")),
    ]
    u = src[0].unionByName(src[1]).unionByName(src[2]).unionByName(src[3])
    g = u.groupBy("ticker").agg(
        F.max(F.when(F.col("src") == 0, F.col("cik"))).alias("company_cik"),
        F.countDistinct("cik").alias("distinct_ciks"),
        F.countDistinct(F.when(F.col("cik").isNotNull(), F.col("src"))).cast("int").alias("sources"),
    )
    return g.withColumn("consistent", F.col("distinct_ciks") <= 1)
